"""How far the values of each group of rows differ from those of a base table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.operators.ranking import total_below


def _long(df: DataFrame, key: Sequence[str], columns: Sequence[str], kind: str) -> DataFrame:
    """One row per group, feature and value with its count n; NaN counts as missing."""

    def value(name: str) -> Column:
        typed = F.col(name).cast(kind)
        return F.nanvl(typed, F.lit(None).cast(kind)) if kind == "double" else typed

    features = F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in columns])
    return df.select(*key, F.inline(features)).groupBy(*key, "feature", "value").agg(F.count("*").alias("n"))


def _sizes(counts: DataFrame, key: Sequence[str], prefix: str = "") -> DataFrame:
    """Rows and rows with a value, for each group and feature."""
    known = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    return counts.groupBy(*key, "feature").agg(F.sum("n").alias(prefix + "rows"), known.alias(prefix + "known"))


def _text_distance(own: DataFrame, base: DataFrame, key: str) -> DataFrame:
    """Half the summed difference of shares.  Base values that a group lacks count as a whole."""
    both = own.join(base.select("feature", "value", F.col("n").alias("base_n")), ["feature", "value"], "left").fillna(0, ["base_n"])
    gap = F.abs(F.col("n") / F.col("known") - F.col("base_n") / F.col("base_known"))
    lacking = (F.first("base_known") - F.sum("base_n")) / F.first("base_known")
    return both.groupBy(key, "feature").agg(F.least(F.lit(1.0), (F.sum(gap) + lacking) / 2).alias("distance"))


def _number_distance(own: DataFrame, base: DataFrame, key: str) -> DataFrame:
    """The largest difference of the cumulative shares.

    Between two neighbouring values of a group only the base's share moves, and only
    upwards, so the largest difference lies at or just below one of the group's values.
    """
    values = base.select("feature", "value", "n").unionByName(own.select("feature", "value", F.lit(0).cast("bigint").alias("n")))
    values = values.groupBy("feature", "value").agg(F.sum("n").alias("base_n"))
    values = total_below(values, "feature", "value", "base_n", "base_below")
    earlier = Window.partitionBy(key, "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    both = own.withColumn("below", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(values, ["feature", "value"])
    just_below = F.abs(F.col("below") / F.col("known") - F.col("base_below") / F.col("base_known"))
    at = F.abs((F.col("below") + F.col("n")) / F.col("known") - (F.col("base_below") + F.col("base_n")) / F.col("base_known"))
    return both.groupBy(key, "feature").agg(F.max(F.greatest(just_below, at)).alias("distance"))


def feature_drift(df: DataFrame, base: DataFrame, key: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """One row per group of ``key`` and feature: n_rows, null_share, base_null_share, distance.

    ``distance`` is 0 for equal distributions and 1 for ones without overlap: the total
    variation distance for texts, the Kolmogorov-Smirnov distance for numbers.  It covers
    present values only and is null if either side has none.  NaN is missing.  Rows are
    counted by value before anything is compared, so work grows with distinct values.
    Rows without a key are left out.
    """
    tables = []
    for columns, kind, distance in ((numbers, "double", _number_distance), (texts, "string", _text_distance)):
        own, whole = _long(df.where(F.col(key).isNotNull()), [key], columns, kind), _long(base, [], columns, kind)
        # one row for each feature, so the base's sizes can go to all tasks
        sizes = _sizes(own, [key]).join(F.broadcast(_sizes(whole, [], "base_")), "feature", "left")
        present = own.where(F.col("value").isNotNull()).join(sizes.where("base_known > 0"), [key, "feature"])
        tables.append(sizes.join(distance(present, whole.where(F.col("value").isNotNull()), key), [key, "feature"], "left"))
    return tables[0].unionByName(tables[1]).select(
        key, "feature", F.col("rows").alias("n_rows"), (1 - F.col("known") / F.col("rows")).alias("null_share"),
        (1 - F.col("base_known") / F.col("base_rows")).alias("base_null_share"), "distance",
    )
