"""Distances between groups of rows and a base table, against direct computations."""

import math
import random

from pyspark.sql import functions as F

from sparkfit.operators.drift import feature_drift
from sparkfit.operators.ranking import total_below

SCHEMA = "g long, x double, t string"


def _present(values):
    return [v for v in values if v is not None and v == v]


def _largest_gap(own, base):
    return max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in base) / len(base)) for x in own + base)


def _half_difference(own, base):
    return sum(abs(own.count(v) / len(own) - base.count(v) / len(base)) for v in set(own + base)) / 2


def test_distances_equal_direct_computation(spark):
    rng = random.Random(5)

    def rows(n, groups):
        return [
            (rng.randrange(groups), rng.choice([None, math.nan, *[rng.randrange(12) / 2] * 6]), rng.choice([None, "a", "b", "B ", "c"]))
            for _ in range(n)
        ]

    own, base = rows(60, 5), rows(200, 1)
    own += [(7, None, None), (8, 99.0, "z"), (None, 1.0, "a")] + [(9, x, t) for _, x, t in base]
    got = feature_drift(spark.createDataFrame(own, SCHEMA), spark.createDataFrame(base, SCHEMA), "g", ["x"], ["t"]).collect()
    groups = {g for g, _, _ in own if g is not None}
    assert sorted((r.g, r.feature) for r in got) == sorted((g, f) for g in groups for f in "xt")
    for r in got:
        place, distance = (1, _largest_gap) if r.feature == "x" else (2, _half_difference)
        mine, whole = [o[place] for o in own if o[0] == r.g], [b[place] for b in base]
        assert r.n_rows == len(mine)
        assert math.isclose(r.null_share, 1 - len(_present(mine)) / len(mine), abs_tol=1e-12)
        assert math.isclose(r.base_null_share, 1 - len(_present(whole)) / len(whole), abs_tol=1e-12)
        if r.g == 7:
            assert r.distance is None
        else:
            assert math.isclose(r.distance, distance(_present(mine), _present(whole)), abs_tol=1e-12)
        if r.g == 9:
            assert r.distance == 0
        if r.g == 8:
            assert r.distance == 1


def test_an_empty_base_gives_no_distance(spark):
    own = spark.createDataFrame([(1, 2.0, "a")], SCHEMA)
    rows = feature_drift(own, own.limit(0), "g", ["x"], ["t"]).collect()
    assert [(r.n_rows, r.null_share, r.base_null_share, r.distance) for r in rows] == [(1, 0.0, None, None)] * 2


def test_sums_of_smaller_rows_cross_ranges(spark):
    df = spark.range(500).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7) % 500).alias("v"), (F.col("id") % 4).alias("n"))
    rows = total_below(df, "g", "v", "n", "below").collect()
    assert len(rows) == 500
    for r in rows[::23]:
        assert r.below == sum(o.n for o in rows if o.g == r.g and o.v < r.v)
