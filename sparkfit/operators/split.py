"""Reproducible splits and batching.

Randomness is a hash of (seed, key), never ``rand()``, so a row's side does not depend
on partitioning, row order or retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.functions import hash_unit_hex8
from sparkfit.operators.ranking import rank_within


@dataclass(frozen=True)
class HoldoutCut:
    """A key is a test key when (h, key) <= (h_cut, key_cut) in lexicographic order."""

    key: str
    seed: int
    h_cut: int | None
    key_cut: object
    n_keys: int
    n_test: int

    def hash_col(self, key_col: Column | None = None) -> Column:
        return hash_unit_hex8(f"{self.seed}:", key_col if key_col is not None else F.col(self.key))

    def is_test(self, key_col: Column | None = None) -> Column:
        """Boolean expression marking test rows; evaluated per row, no join needed."""
        k = key_col if key_col is not None else F.col(self.key)
        if self.h_cut is None:
            return F.lit(False)
        h = self.hash_col(k)
        return (h < F.lit(self.h_cut)) | ((h == F.lit(self.h_cut)) & (k <= F.lit(self.key_cut)))


def holdout_cut(df: DataFrame, key: str, test_fraction_den: int, seed: int = 42) -> HoldoutCut:
    """Find the exact cut that makes the first ceil(n / den) keys, by (h, key), test keys.

    h is the first 8 hex digits of md5('<seed>:<key>').  Instead of one global sort,
    the distinct keys are counted per 16-bit hash prefix (at most 65,536 counts reach the
    driver), then per full hash inside the boundary prefix, then only the keys sharing
    the boundary hash are ordered.  ``test_fraction_den`` is 5 for a 20% holdout, 4 for
    25%.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    keys = keys.withColumn("_h", hash_unit_hex8(f"{seed}:", F.col(key))).persist()
    try:
        prefix_counts = sorted(
            (r[0], r[1]) for r in keys.groupBy(F.shiftright("_h", 16)).count().collect()
        )
        n = sum(c for _, c in prefix_counts)
        n_test = -(-n // test_fraction_den)
        if n_test == 0:
            return HoldoutCut(key, seed, None, None, n, 0)
        need, prefix = n_test, None
        for p, c in prefix_counts:
            if need <= c:
                prefix = p
                break
            need -= c
        hash_counts = sorted(
            (r[0], r[1])
            for r in keys.where(F.shiftright("_h", 16) == prefix).groupBy("_h").count().collect()
        )
        h_cut = None
        for h, c in hash_counts:
            if need <= c:
                h_cut = h
                break
            need -= c
        key_cut = (
            keys.where(F.col("_h") == h_cut).orderBy(key).limit(need)
            .agg(F.max(key)).first()[0]
        )
        return HoldoutCut(key, seed, h_cut, key_cut, n, n_test)
    finally:
        keys.unpersist()


def holdout_split(df: DataFrame, key: str, test_fraction_den: int, seed: int = 42) -> DataFrame:
    """One row per distinct key with ``is_test``, as defined by :func:`holdout_cut`."""
    cut = holdout_cut(df, key, test_fraction_den, seed)
    return df.select(key).where(F.col(key).isNotNull()).distinct().select(
        key, cut.is_test().alias("is_test")
    )


def class_holdout_split(
    df: DataFrame, label: str, order_col: str, fraction_den: int = 5,
    subset_name: str = "subset",
) -> DataFrame:
    """Within each class, the first floor(n / den) rows by ``order_col`` are 'validation'.

    Ranks come from a range-partitioned sort, so a large class is spread over several
    tasks rather than one window partition.
    """
    ranked = rank_within(df, [label], [order_col], rank_name="_rank", size_name="_size")
    return ranked.withColumn(
        subset_name,
        F.when(F.col("_rank") < F.floor(F.col("_size") / fraction_den), F.lit("validation"))
        .otherwise(F.lit("training")),
    ).drop("_rank", "_size")


# Passes of the shuffle below; each may swap every row with another one.
SHUFFLE_PASSES = 40


def shuffled_place(place: Column, size: Column, seed: int, epoch: Column) -> Column:
    """Where a permutation drawn for (seed, epoch) puts row number ``place`` of ``size`` rows.

    Each pass pairs the places that add up to a drawn number and swaps a pair if a hash of
    it says so.  Both rows of a pair decide alike, so every place is taken exactly once,
    without sorting or looking at other rows.
    """

    def swap(at: Column, number: Column) -> Column:
        partner = F.pmod(F.xxhash64(F.lit(seed), epoch, number), size) - at
        partner = F.when(partner < 0, partner + size).otherwise(partner)
        pair = F.xxhash64(F.lit(seed), epoch, number, F.greatest(at, partner), F.lit("swap"))
        return F.when(pair % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_PASSES)), place.cast("bigint"), swap)


def epoch_batches(
    df: DataFrame, key: str, epochs: int, batch_size: int = 32, seed: int = 42,
) -> DataFrame:
    """Per epoch, a permutation of the rows cut into batches; the last may be short.

    Rows are numbered once, in the order of ``key``; each epoch's order is computed from
    that number, so it depends on nothing but the keys, the seed and the epoch.  Returns
    ``key, epoch, position, batch``.
    """
    ranked = rank_within(df.select(key), [], [key], rank_name="_place", size_name="_size")
    per_epoch = ranked.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    place = shuffled_place(F.col("_place"), F.col("_size"), seed, F.col("epoch"))
    return per_epoch.select(key, "epoch", place.alias("position")).withColumn(
        "batch", F.floor(F.col("position") / batch_size).cast("bigint")
    )
