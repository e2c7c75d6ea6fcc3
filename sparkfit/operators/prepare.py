"""Cleaning and encoding: fill values, code dictionaries, projections and de-duplication.

Fill values are learned by aggregation (a few scalars reach the driver) and applied
with ``coalesce`` in a narrow projection.  Code dictionaries are DataFrames joined back
to the rows, broadcast only when their counted size is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.functions import nan_to_null, require_columns
from sparkfit.operators.ranking import rank_within

# Largest dictionary (in rows) that is broadcast to every task when it is applied.
BROADCAST_DICTIONARY_ROWS = 1_000_000


# ---------------------------------------------------------------- medians
def _usable(df: DataFrame, col: str) -> DataFrame:
    return df.select(nan_to_null(col).alias("v")).where(F.col("v").isNotNull())


def exact_median(df: DataFrame, col: str, accuracy: int = 10_000, max_collect: int = 100_000) -> float | None:
    """The exact median of ``col`` (NULL and NaN skipped; mean of the two middle values).

    Spark's ``median`` keeps every value of the column in one aggregation buffer.  This
    instead brackets the middle ranks with ``percentile_approx`` (one pass), counts the
    values below and inside the bracket (one pass), and reads the bracket's distinct
    values with their counts only once there are at most ``max_collect`` of them,
    narrowing again otherwise.  Returns None when no value is usable.
    """
    vals = _usable(df, col)
    n = vals.count()
    if n == 0:
        return None
    k1, k2 = (n - 1) // 2, n // 2
    lo, hi = None, None  # inclusive bracket; None means unbounded
    below, inside = 0, n
    delta = 4.0 / accuracy
    for _ in range(64):
        sub = vals
        if lo is not None:
            sub = sub.where(F.col("v") >= F.lit(lo))
        if hi is not None:
            sub = sub.where(F.col("v") <= F.lit(hi))
        distinct = sub.agg(F.approx_count_distinct("v", 0.05)).first()[0]
        if distinct <= max_collect // 2:
            counts = sub.groupBy("v").count().orderBy("v").collect()
            return _pick_ranks(counts, k1 - below, k2 - below)
        t = (k1 - below + 0.5) / inside
        qs = [min(max(t - delta, 0.0), 1.0), min(max(t + delta, 0.0), 1.0)]
        q_lo, q_hi = sub.agg(F.percentile_approx("v", F.array(*map(F.lit, qs)), accuracy)).first()[0]
        c = sub.agg(
            F.count_if(F.col("v") < F.lit(q_lo)).alias("b"),
            F.count_if((F.col("v") >= F.lit(q_lo)) & (F.col("v") <= F.lit(q_hi))).alias("i"),
        ).first()
        if below + c["b"] <= k1 and below + c["b"] + c["i"] > k2 and c["i"] < inside:
            lo, hi, below, inside = q_lo, q_hi, below + c["b"], c["i"]
        else:
            delta *= 4  # the approximation missed; widen and try again
    raise RuntimeError(f"median of {col} did not converge")


def exact_medians(df: DataFrame, cols: Sequence[str], max_collect: int = 100_000) -> dict[str, float | None]:
    """Exact medians of several columns with shared passes over ``df``.

    One aggregation counts each column's usable values and estimates its distinct
    values; one more counts each (column, value) pair for every column with at most
    ``max_collect // 2`` distinct values, and reads those counts.  A column with more
    distinct values falls back to :func:`exact_median`'s bracketing.
    """
    cols = list(cols)
    if not cols:
        return {}
    usable = [nan_to_null(c) for c in cols]
    stats = df.agg(
        *[F.count(u).alias(f"n{i}") for i, u in enumerate(usable)],
        *[F.approx_count_distinct(u, 0.05).alias(f"d{i}") for i, u in enumerate(usable)],
    ).first()
    out: dict[str, float | None] = {}
    small = []
    for i, c in enumerate(cols):
        if stats[f"n{i}"] == 0:
            out[c] = None
        elif stats[f"d{i}"] <= max_collect // 2:
            small.append(i)
        else:
            out[c] = exact_median(df, c, max_collect=max_collect)
    if small:
        pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), usable[i].cast("double").alias("v")) for i in small]))
        counts = (
            df.select(pairs.alias("p")).select("p.*").where(F.col("v").isNotNull())
            .groupBy("i", "v").count().collect()
        )
        for i in small:
            n = stats[f"n{i}"]
            mine = sorted((r for r in counts if r["i"] == i), key=lambda r: r["v"])
            out[cols[i]] = _pick_ranks(mine, (n - 1) // 2, n // 2)
    return out


def _pick_ranks(value_counts, r1: int, r2: int) -> float:
    seen, v1, v2 = 0, None, None
    for row in value_counts:
        nxt = seen + row["count"]
        if v1 is None and r1 < nxt:
            v1 = row["v"]
        if r2 < nxt:
            v2 = row["v"]
            break
        seen = nxt
    return (v1 + v2) / 2.0


def approx_medians(df: DataFrame, cols: Sequence[str], rank_error: float = 0.001) -> dict[str, float | None]:
    """Each column's median from one shared pass of ``percentile_approx``, for very large tables.

    A result is one of the column's values that are neither NULL nor NaN, and its rank is
    within ``rank_error``·N of the middle; accuracy is set to twice the needed resolution.
    """
    accuracy = int(2.0 / rank_error)
    row = df.agg(*[F.percentile_approx(nan_to_null(c), 0.5, accuracy) for c in cols]).first()
    return dict(zip(cols, row))


def impute_median(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None, exact: bool = True) -> DataFrame:
    """Replace NULL and NaN in ``cols`` with each column's median over ``fit_on``.

    ``fit_on`` defaults to ``df`` itself; pass the training rows to avoid learning the
    fill value from test rows.  A column with no usable value keeps its gaps.
    """
    src = fit_on if fit_on is not None else df
    fills = exact_medians(src, cols) if exact else approx_medians(src, cols)
    return apply_fills(df, fills)


def apply_fills(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Fill NULL (and NaN, for floating columns) with a fixed value per column."""
    out = []
    for name in df.columns:
        if name in fills and fills[name] is not None:
            c = nan_to_null(name) if _is_floating(df, name) else F.col(name)
            out.append(F.coalesce(c, F.lit(fills[name])).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def _is_floating(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


# ---------------------------------------------------------------- modes
def mode_value(df: DataFrame, col: str):
    """The commonest non-NULL value; a tie goes to the smallest value.  None if all NULL."""
    top = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(col).asc())
        .limit(1)
        .collect()
    )
    return top[0][col] if top else None


def impute_mode(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace NULL in ``cols`` with each column's mode over ``fit_on`` (default ``df``)."""
    src = fit_on if fit_on is not None else df
    return apply_fills(df, {c: mode_value(src, c) for c in cols})


# ---------------------------------------------------------------- dictionaries
@dataclass
class CodeDictionary:
    """Sorted distinct values of one or more columns, coded 0..k-1 per column.

    ``table`` has columns ``column_name, value, code, n_values``; ``size`` is its row
    count, used to decide whether applying it may broadcast it.
    """

    table: DataFrame
    size: int

    def codes_for(self, column_name: str) -> DataFrame:
        return self.table.where(F.col("column_name") == column_name).select("value", "code")


def build_dictionary(df: DataFrame, cols: Sequence[str], value_type: str = "string") -> CodeDictionary:
    """Code the sorted distinct non-NULL values of each column as 0..k-1.

    Values are compared exactly as stored and sorted in code-point order (the natural
    order of the value type).  The distinct values are ranked with a range-partitioned
    sort, never in one task.
    """
    parts = [
        df.select(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
        for c in cols
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    ranked = rank_within(values, ["column_name"], ["value"], rank_name="code", size_name="n_values")
    table = ranked.select(
        "column_name", "value", F.col("code").cast("int"), F.col("n_values").cast("int")
    ).checkpoint(eager=True)
    return CodeDictionary(table, table.count())


def apply_codes(df: DataFrame, dictionary: CodeDictionary, mapping: dict[str, str]) -> DataFrame:
    """Append code columns: ``mapping`` maps a source column to its new code column.

    Values absent from the dictionary, and NULL, get a NULL code.  The dictionary is
    broadcast when it has at most ``BROADCAST_DICTIONARY_ROWS`` rows, else joined by
    shuffle.
    """
    out = df
    for src, dst in mapping.items():
        codes = dictionary.codes_for(src).withColumnRenamed("value", "_v").withColumnRenamed("code", dst)
        if dictionary.size <= BROADCAST_DICTIONARY_ROWS:
            codes = F.broadcast(codes)
        out = out.join(codes, out[src].cast("string") == codes["_v"], "left").drop("_v")
    return out


# ---------------------------------------------------------------- rows and columns
def select_features(df: DataFrame, features: Sequence[str], label: str, key: str | Sequence[str] | None = None) -> DataFrame:
    """Project key, ordered features and label, failing first if any is absent."""
    keys = [] if key is None else ([key] if isinstance(key, str) else list(key))
    require_columns(df, [*keys, *features, label])
    return df.select(*keys, *features, label)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value``; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows with no NULL in ``subset`` (empty text is a value, not a gap)."""
    return df.dropna(how="any", subset=list(subset))


def feature_table(df: DataFrame, array_col: str, names: Sequence[str], keep: Sequence[str] = (), target: str | None = None) -> DataFrame:
    """Spread a numeric array column into named columns, in element order.

    Elements past the end of the array give NULL.
    """
    cols: list[Column] = [F.col(k) for k in keep]
    cols += [F.try_element_at(F.col(array_col), F.lit(i + 1)).alias(n) for i, n in enumerate(names)]
    if target:
        cols.append(F.col(target))
    return df.select(*cols)


def latest_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    ``max(struct(order, ...))`` reduces duplicates inside each map task before the shuffle.
    Spark sorts the rows for it, which can spill to disk, so no key needs to fit in memory.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = df.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])
