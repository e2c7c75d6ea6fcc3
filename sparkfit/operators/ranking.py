"""Exact ranks without funnelling a group through one task.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task, and an
unpartitioned window sends the whole table there.  Here rows are range-partitioned on
(group, order) instead, so a large group spreads over many partitions; each partition
numbers its rows locally, and a small table of per-partition counts turns the local
numbers into exact ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.session import ensure_checkpoint_dir

# Largest offset table (rows of partition × group) that is broadcast to every task.
BROADCAST_OFFSET_ROWS = 1_000_000


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_name: str = "rank",
    size_name: str | None = None,
) -> DataFrame:
    """Append the 0-based rank of each row inside its group, in ``order_cols`` order.

    Ties in ``order_cols`` are broken by the row's position after the sort, so callers
    that need a stable answer pass a unique ordering.  ``size_name``, if given, adds the
    group's row count.  The sorted rows are checkpointed to the shared folder so that the
    count pass and the numbering pass see the same partitions, and a lost executor does
    not change them.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    groups = list(group_cols)
    keys = groups + list(order_cols)
    ranked = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per (partition, group): at most partitions + groups rows.
    counts = ranked.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    counts = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n"))
    if size_name:
        wg = Window.partitionBy(*groups) if groups else Window.partitionBy()
        counts = counts.withColumn(size_name, F.sum("_n").over(wg))
    keep = [F.col("_pid").alias("_c_pid")] + [F.col(g).alias(f"_c_g{i}") for i, g in enumerate(groups)]
    keep += [F.col("_offset"), F.col("_first")] + ([F.col(size_name)] if size_name else [])
    counts = counts.select(*keep).checkpoint(eager=True)
    # one row per (partition, group): broadcast it only when that count is small
    if counts.count() <= BROADCAST_OFFSET_ROWS:
        counts = F.broadcast(counts)
    cond = [F.col("_pid") == F.col("_c_pid")] + [F.col(g).eqNullSafe(F.col(f"_c_g{i}")) for i, g in enumerate(groups)]
    joined = ranked.join(counts, on=cond, how="inner")
    out = joined.select(
        *[F.col(c) for c in ranked.columns],
        (F.col("_offset") + F.col("_mid") - F.col("_first")).alias(rank_name),
        *([F.col(size_name)] if size_name else []),
    )
    return out.drop("_pid", "_mid")


def total_below(df: DataFrame, group: str, order: str, amount: str, name: str) -> DataFrame:
    """Append the sum of ``amount`` over the rows of the same group with a smaller ``order``.

    ``order`` must be unique within a group.  Rows are dealt by ranges, summed inside each
    range and raised by the totals of the ranges before, so a large group uses many tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).checkpoint()

    def sum_before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = placed.groupBy(group, "_range").agg(F.sum(amount).alias("_total"))
    totals = totals.select(group, "_range", sum_before("_total", Window.partitionBy(group).orderBy("_range")).alias("_before"))
    inside = sum_before(amount, Window.partitionBy(group, "_range").orderBy(order))
    return placed.withColumn(name, inside).join(totals, [group, "_range"]).withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")
