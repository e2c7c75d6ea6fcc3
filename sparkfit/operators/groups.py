"""Grouped counts and rates.

All of these are one hash aggregation: Spark combines rows inside each map task before
the shuffle, so a group that holds a large share of the rows costs one partial row per
task on the wire, not one row per input row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.functions import recode, require_columns


def event_rate_by_group(
    df: DataFrame,
    group: str,
    outcome: str,
    event: Column,
    mapping: Mapping[str, str] | None = None,
    group_alias: str | None = None,
    total_name: str = "n_total",
    events_name: str = "n_events",
    rate_name: str = "rate_pct",
) -> DataFrame:
    """Rows, events and event percentage per group value.

    ``event`` is a boolean expression over the row (for example ``survived = 1``).  The
    group column is optionally recoded through ``mapping`` first (unmapped values become
    NULL).  Rows whose group or outcome is NULL are dropped.  The rate is
    ``100 * events / rows`` and 0 when a group has no events.
    """
    require_columns(df, [group, outcome])
    out_group = group_alias or group
    g = recode(group, mapping) if mapping is not None else F.col(group)
    rows = df.select(g.alias(out_group), F.col(outcome), event.alias("_event"))
    rows = rows.where(F.col(out_group).isNotNull() & F.col(outcome).isNotNull())
    agg = rows.groupBy(out_group).agg(
        F.count(F.lit(1)).alias(total_name),
        F.count_if(F.col("_event")).cast("bigint").alias(events_name),
    )
    return agg.withColumn(
        rate_name, (F.lit(100.0) * F.col(events_name) / F.col(total_name)).cast("double")
    )


def value_counts(df: DataFrame, col: str, value_name: str = "value", count_name: str = "n") -> DataFrame:
    """Count each non-NULL value, largest count first, then by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(value_name))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(value_name).asc())
    )


def aligned_ratio(
    num: DataFrame, den: DataFrame, key: Sequence[str] | str, num_col: str, den_col: str,
    ratio_name: str = "ratio", scale: float = 100.0,
) -> DataFrame:
    """Divide two keyed series, aligned on ``key`` by a full outer join.

    A key missing from either side, or a zero denominator, gives a NULL ratio.  Both
    inputs are aggregates (one row per key), so the join is between small tables.
    """
    keys = [key] if isinstance(key, str) else list(key)
    joined = num.join(den, on=keys, how="full_outer")
    return joined.withColumn(
        ratio_name,
        F.try_divide(F.lit(scale) * F.col(num_col), F.col(den_col)).cast("double"),
    )


def missing_groups(required: DataFrame, present: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``required`` whose key has no match in ``present`` (a left anti join)."""
    keys = list(on)
    return required.join(present.select(*keys).distinct(), on=keys, how="left_anti")


def missing_values_per_group(
    df: DataFrame, group: str, col: str, required: Sequence[str], value_name: str = "value",
) -> DataFrame:
    """For each group, the required values of ``col`` that no row of the group holds.

    One aggregation collects, per group, the set of required values present (at most
    ``len(required)`` elements), so nothing grows with the group's size.
    """
    req = F.array(*[F.lit(v) for v in required])
    present = df.groupBy(group).agg(
        F.collect_set(F.when(F.col(col).isin(list(required)), F.col(col))).alias("_present")
    )
    return present.select(
        group, F.explode(F.array_except(req, F.col("_present"))).alias(value_name)
    )
