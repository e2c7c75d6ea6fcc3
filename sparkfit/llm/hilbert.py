"""Shards cut from a Hilbert-curve order over several metadata columns.

Each column is quantised to cells that hold about equally many rows.  Neighbours on the
curve are alike in every column, so a shard covers a small range of each of them, and
readers that filter on any of the columns can skip most files.
"""

from __future__ import annotations

from functools import reduce
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Bits for each column: 16 cells.
BITS = 4
# Parts into which each curve cell is split for ranking, so that no group is large.
PARTS = 256


def sortable(name: str, column: Column, shared: int | None) -> Column:
    """A number ordered as the column; null sorts first.

    ``shared`` is None for a number.  For a string it is how many bytes all values start
    with alike: the six bytes after those count.
    """
    if shared is not None:
        column = F.conv(F.rpad(F.substring(F.hex(column), 2 * shared + 1, 12), 12, "0"), 16, 10)
    return F.coalesce(column.cast("double"), F.lit(-1.0)).alias(name)


def shared_starts(docs: DataFrame, names: list[str]) -> dict[str, int]:
    """Bytes that all values of a string column have in common at their start, as web addresses do."""
    texts = [name for name in names if isinstance(docs.schema[name].dataType, StringType)]
    if not texts:
        return {}
    filled = [F.nullif(F.col(name), F.lit("")) for name in texts]
    ends = docs.agg(*[f(column) for column in filled for f in (F.min, F.max)]).first()
    return {name: len(commonprefix([(ends[2 * i + k] or "").encode() for k in (0, 1)])) for i, name in enumerate(texts)}


def hilbert_index(cells: list[Column]) -> Column:
    """Position on the Hilbert curve of a point with ``BITS`` bits in each coordinate."""
    n = len(cells)
    names = [f"x{i}" for i in range(n)]

    def unrotate(state: Column, bit: Column) -> Column:
        x = [state[name] for name in names]
        low = bit - 1
        for i in range(n):
            flip = x[i].bitwiseAND(bit) != 0
            swap = x[0].bitwiseXOR(x[i]).bitwiseAND(low)
            rest = x[i]
            x[0] = F.when(flip, x[0].bitwiseXOR(low)).otherwise(x[0].bitwiseXOR(swap) if i else x[0])
            if i:
                x[i] = F.when(flip, rest).otherwise(rest.bitwiseXOR(swap))
        return F.struct(*[v.alias(name) for v, name in zip(x, names)])

    def interleave(state: Column) -> Column:
        gray = [reduce(Column.bitwiseXOR, [state[name] for name in names[: i + 1]]) for i in range(n)]
        turn = reduce(
            Column.bitwiseXOR,
            [F.when(gray[-1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0) for b in range(1, BITS)],
        )
        bits = [
            F.shiftleft(F.shiftright(gray[i].bitwiseXOR(turn), b).bitwiseAND(1), b * n + n - 1 - i)
            for b in range(BITS)
            for i in range(n)
        ]
        return reduce(Column.bitwiseOR, bits)

    steps = F.array(*[F.lit(1 << b) for b in range(BITS - 1, 0, -1)])
    start = F.struct(*[c.cast("int").alias(name) for c, name in zip(cells, names)])
    return F.aggregate(steps, start, unrotate, interleave)


def shard(
    docs: DataFrame, n_shards: int, dimensions: list[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal all rows to ``n_shards`` runs of the curve whose row counts differ by one at most.

    Columns: ``id_col``, size (UTF-8 bytes of the text plus 8), text_crc32, curve, shard and
    slot, the gapless position in the shard.  The curve runs through ``dimensions`` and the
    size.  Null texts have no bytes; nulls in a dimension sort first.  Ties are broken by a
    hash of the id, the text's checksum and the id, so repeated rows only swap equal
    places.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    shared = shared_starts(docs, dimensions)
    keys = [sortable(f"d{i}", F.col(name), shared.get(name)) for i, name in enumerate(dimensions)]
    names = [f"d{i}" for i in range(len(keys))] + ["size"]
    rows = docs.select(F.col(id_col).alias("id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *keys)

    quantiles = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = rows.agg(*[F.percentile_approx(name, quantiles).alias(name) for name in names]).first()
    cells = [
        sum((F.col(name) > F.lit(cut)).cast("int") for cut in cuts[name]) if cuts[name] else F.lit(0) for name in names
    ]
    rows = rows.select("id", "size", "text_crc32", *[c.alias(f"c{i}") for i, c in enumerate(cells)])
    placed = rows.select(
        "id", "size", "text_crc32",
        hilbert_index([F.col(f"c{i}") for i in range(len(cells))]).alias("curve"),
        F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part"),
    )

    # Rows before each part of a cell; there are at most 2 ** (BITS * dimensions) cells.
    parts = placed.groupBy("curve", "part").agg(F.count("*").alias("n"))
    totals = parts.groupBy("curve").agg(F.sum("n").alias("n"))
    before = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select(
        "curve", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("cell_start"), F.sum("n").over(whole).alias("total")
    )
    inside = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("curve", "part", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("part_start")).join(
        totals, "curve"
    )

    own = Window.partitionBy("curve", "part").orderBy("text_crc32", "id", "size")
    ranked = placed.withColumn("row", F.row_number().over(own) - 1).join(starts, ["curve", "part"])
    rank = F.col("cell_start") + F.col("part_start") + F.col("row")
    ranked = ranked.withColumn("rank", rank).withColumn("shard", F.expr(f"rank * {n_shards} div total").cast("int"))
    first = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    return ranked.select(
        F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard", (F.col("rank") - first).cast("long").alias("slot")
    )
