"""CSV records whose quoted fields may hold line breaks, read by many tasks per file.

Spark cuts a large file into blocks of lines.  A block starts inside a quoted field exactly
when the blocks before it hold an odd number of quotes, so one count for each block tells
every task where its first record starts.  Only records that cross a block's end are put
together from their pieces afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.session import ship_package


def parse_record(record: str) -> list[str] | None:
    """Fields of one record, line breaks in quotes kept; None for a blank line."""
    csv.field_size_limit(1 << 31)
    return next(csv.reader([record]), None) or None


def cut_records(lines: Iterator[tuple[str, int, bool, str]]) -> Iterator[tuple[str, int, int, str, bool, bool]]:
    """Join lines to records; ``lines`` are (file, block, block starts in quotes, text) in file order.

    Yields file, block, number of the record in its block, text, and whether its start and
    its end lie in the block.
    """
    at, number, held, starts, is_open = None, 0, [], True, False
    for file, block, in_quotes, text in lines:
        if at != (file, block):
            if held:
                yield *at, number, "\n".join(held), starts, False
            at, number, held, starts, is_open = (file, block), 0, [], not in_quotes, in_quotes
        held.append(text)
        is_open ^= text.count('"') % 2 == 1
        if not is_open:
            yield *at, number, "\n".join(held), starts, True
            number, held, starts = number + 1, [], True
    if held:
        yield *at, number, "\n".join(held), starts, False


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files under ``path`` as ``fields`` (array of text), headers left out.

    Fields with a comma, a quote or a line break must be quoted, with inner quotes doubled.
    Blank lines are skipped.
    """
    ship_package(spark)
    place = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        place["file_path"].alias("file"), place["file_block_start"].alias("block"), F.col("value").alias("text")
    )
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("n")).select(
        "file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("in_quotes")
    ).where("in_quotes").persist()
    try:
        crossed = blocks.count() > 0
        # One row for each block of a file at most; the join must keep the lines' order.
        known = lines.join(F.broadcast(spark.createDataFrame(blocks.toArrow())), ["file", "block"], "left") if crossed else lines.withColumn("in_quotes", F.lit(False))
    finally:
        blocks.unpersist()
    known = known.select("file", "block", F.coalesce("in_quotes", F.lit(False)).alias("in_quotes"), "text")

    def rows(batches):
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("file", "block", "in_quotes", "text")))

    def whole(batches):
        records = cut_records(rows(batches))
        wanted = (r[3] for r in records if r[4] and r[5] and (r[1] or r[2]))
        yield from _batches(({"fields": fields} for fields in map(parse_record, wanted) if fields), ["fields"])

    def pieces(batches):
        records = (r for r in cut_records(rows(batches)) if not (r[4] and r[5]))
        names = ["file", "block", "number", "text", "starts"]
        yield from _batches((dict(zip(names, r)) for r in records), names)

    found = known.mapInArrow(whole, "fields array<string>")
    if not crossed:
        return found

    # At most two pieces for each block.
    parts = known.mapInArrow(pieces, "file string, block long, number long, text string, starts boolean")
    order = Window.partitionBy("file").orderBy("block", "number")
    records = parts.withColumn("record", F.sum(F.col("starts").cast("int")).over(order)).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "number", "text"))).alias("parts")
    )
    is_header = (F.col("parts")[0]["block"] == 0) & (F.col("parts")[0]["number"] == 0)
    joined = records.where(~is_header).select(F.array_join(F.col("parts.text"), "\n").alias("text"))

    def parsed(batches):
        texts = (text for batch in batches for text in batch.column("text").to_pylist())
        yield from _batches(({"fields": fields} for fields in map(parse_record, texts) if fields), ["fields"])

    return found.unionByName(joined.mapInArrow(parsed, "fields array<string>"))


KINDS = {"fields": "list", "file": "string", "block": "int64", "number": "int64", "text": "string", "starts": "bool"}


def _batches(rows: Iterator[dict], names: list[str], size: int = 4096):
    """Arrow batches of at most ``size`` rows or about 16 MB of text."""
    import pyarrow as pa

    kinds = {"list": pa.list_(pa.string()), "string": pa.string(), "int64": pa.int64(), "bool": pa.bool_()}
    schema = pa.schema([(name, kinds[KINDS[name]]) for name in names])
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(map(len, row["fields"])) if "fields" in row else len(row["text"])
        if len(held) == size or length > 16 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)
