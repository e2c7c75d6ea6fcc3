"""Cleaning, grouping, splitting and ranking operators on small inputs built here,
checked against plain-Python computations of the same thing."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.functions import MissingColumnsError, format_percent, log1p_or_null, one_hot, percent_label, recode
from sparkfit.operators.groups import aligned_ratio, event_rate_by_group, missing_values_per_group, value_counts
from sparkfit.operators.prepare import (
    apply_codes,
    approx_medians,
    build_dictionary,
    drop_missing,
    exact_median,
    exact_medians,
    filter_equals,
    latest_by_key,
    mode_value,
    select_features,
)
from sparkfit.operators.ranking import rank_within
from sparkfit.plans.passengers import passenger_group_features
from sparkfit.operators.split import class_holdout_split, epoch_batches, holdout_cut, shuffled_place


def test_event_rate_by_group_drops_nulls_and_reports_zero(spark):
    rows = [("a", 1), ("a", 0), ("a", None), ("b", 0), ("b", 0), (None, 1), ("c", 1)]
    df = spark.createDataFrame(rows, "g string, y int")
    out = {r["g"]: r for r in event_rate_by_group(df, "g", "y", F.col("y") == 1).collect()}
    assert set(out) == {"a", "b", "c"}
    assert (out["a"]["n_total"], out["a"]["n_events"], out["a"]["rate_pct"]) == (2, 1, 50.0)
    assert out["b"]["rate_pct"] == 0.0
    assert out["c"]["rate_pct"] == 100.0


def test_event_rate_requires_columns(spark):
    df = spark.createDataFrame([(1,)], "g int")
    with pytest.raises(MissingColumnsError) as err:
        event_rate_by_group(df, "g", "y", F.lit(True))
    assert err.value.missing == ["y"]


def test_recoding_leaves_unmapped_values_missing(spark):
    df = spark.createDataFrame([("male",), ("Male",), (" female",), ("female",), (None,)], "s string")
    got = [r[0] for r in df.select(recode("s", {"male": "M", "female": "F"})).collect()]
    assert got == ["M", None, None, "F", None]


def test_value_counts_order(spark):
    df = spark.createDataFrame([(v,) for v in ["S", "C", "S", "Q", "C", "s", None, None, None]], "e string")
    got = [tuple(r) for r in value_counts(df, "e").collect()]
    assert got == [("C", 2), ("S", 2), ("Q", 1), ("s", 1)]


def test_aligned_ratio_gives_null_for_one_sided_keys(spark):
    num = spark.createDataFrame([("a", 1), ("b", 2)], "k string, d bigint")
    den = spark.createDataFrame([("a", 4), ("c", 5), ("d", 0)], "k string, n bigint")
    got = {r["k"]: r["ratio"] for r in aligned_ratio(num, den, "k", "d", "n").collect()}
    assert got == {"a": 25.0, "b": None, "c": None, "d": None}


def test_missing_values_per_group(spark):
    df = spark.createDataFrame([(1, "C"), (1, "s"), (2, "Q"), (2, "S"), (2, "C"), (3, None)], "v int, e string")
    got = sorted(tuple(r) for r in missing_values_per_group(df, "v", "e", ["C", "Q", "S"], "port").collect())
    assert got == [(1, "Q"), (1, "S"), (3, "C"), (3, "Q"), (3, "S")]


def test_percent_label_rounds_half_up_on_exact_ratio(spark):
    df = spark.createDataFrame([(1, 800), (1, 3), (2, 2), (0, 5), (1, 400000)], "e bigint, n bigint")
    got = [r[0] for r in df.select(percent_label("e", "n")).collect()]
    assert got == ["0.13%", "33.33%", "100.00%", "0.00%", "0.00%"]
    one = spark.createDataFrame([(38.4,), (0.125,)], "v double").select(format_percent("v")).collect()
    assert [r[0] for r in one] == ["38.40%", "0.13%"]


def test_log1p_domain(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (-2.0,), (None,), (float("nan"),), (math.e - 1,)], "x double")
    got = [r[0] for r in df.select(log1p_or_null("x")).collect()]
    assert got[0] == 0.0 and got[1] is None and got[2] is None and got[3] is None
    assert got[4] is None and abs(got[5] - 1.0) < 1e-12


def test_one_hot_keeps_every_slot(spark):
    df = spark.createDataFrame([(0,), (2,)], "c int")
    assert [r[0] for r in df.select(one_hot("c", 3)).collect()] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0]]


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_exact_median_matches_numpy(spark, n):
    rng = random.Random(n)
    vals = [round(rng.uniform(0, 80), 1) for _ in range(n)]
    rows = [(v,) for v in vals] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    assert exact_median(df, "x") == pytest.approx(float(np.median(vals)), abs=1e-12)
    assert exact_median(df, "x", max_collect=20) == pytest.approx(float(np.median(vals)), abs=1e-12)


def test_median_of_example_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_median(df, "x") == 2.5
    assert exact_median(spark.createDataFrame([(None,)], "x double"), "x") is None


def test_approx_median_rank_bound(spark):
    vals = [float(v) for v in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    m = approx_medians(df, ["x"])["x"]
    below = sum(v < m for v in vals)
    above = sum(v > m for v in vals)
    assert m in vals and below <= 2500 + 5 and above <= 2500 + 5


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("S",), ("C",), ("C",), ("S",), (None,), (None,), (None,)], "e string")
    assert mode_value(df, "e") == "C"


def test_dictionary_codes_in_code_point_order(spark):
    df = spark.createDataFrame([("male", "S"), ("female", "C"), (" male", None), ("Male", "S")], "sex string, emb string")
    d = build_dictionary(df, ["sex", "emb"])
    got = sorted(tuple(r) for r in d.table.collect())
    assert got == [
        ("emb", "C", 0, 2), ("emb", "S", 1, 2),
        ("sex", " male", 0, 4), ("sex", "Male", 1, 4), ("sex", "female", 2, 4), ("sex", "male", 3, 4),
    ]
    coded = apply_codes(df, d, {"sex": "sex_code"}).select("sex", "sex_code").collect()
    assert {r["sex"]: r["sex_code"] for r in coded} == {"male": 3, "female": 2, " male": 0, "Male": 1}


def test_row_selection(spark):
    df = spark.createDataFrame([(1, 0, "a"), (2, None, "b"), (3, 1, ""), (4, 0, None)], "k int, y int, s string")
    assert sorted(r["k"] for r in filter_equals(df, "y", 0).collect()) == [1, 4]
    assert sorted(r["k"] for r in drop_missing(df, ["y", "s"]).collect()) == [1, 3]
    assert select_features(df, ["s"], "y", key="k").columns == ["k", "s", "y"]
    with pytest.raises(MissingColumnsError):
        select_features(df, ["s", "z"], "y")


def test_latest_by_key_keeps_greatest_order(spark):
    rows = [(1, 10, "old"), (1, 30, "new"), (1, 20, "mid"), (2, 5, "only"), (1, 30, "new")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = sorted(tuple(r) for r in latest_by_key(df, "k", "t").collect())
    assert got == [(1, 30, "new"), (2, 5, "only")]


def _brute_holdout(keys, den, seed=42):
    order = sorted(keys, key=lambda k: (int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16), k))
    n_test = -(-len(order) // den)
    return set(order[:n_test])


@pytest.mark.parametrize("den", [4, 5])
def test_holdout_matches_brute_force_and_ignores_partitioning(spark, den):
    keys = list(range(1, 3001)) + [7, 7, 11]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    expect = _brute_holdout(set(keys), den)
    for frame in (df, df.repartition(13), df.coalesce(1)):
        cut = holdout_cut(frame, "k", den)
        got = {r["k"] for r in frame.distinct().where(cut.is_test()).collect()}
        assert got == expect


def test_rank_within_matches_sorted(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.random()) for _ in range(500)] + [("big", float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o double").repartition(7)
    got = {(r["g"], r["o"]): (r["rank"], r["n"]) for r in rank_within(df, ["g"], ["o"], size_name="n").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(o for gg, o in rows if gg == g)
        for i, o in enumerate(vals):
            assert got[(g, o)] == (i, len(vals))


def test_class_holdout_takes_first_fifth_by_name(spark):
    rows = [("x", f"p{i:02d}") for i in range(11)] + [("y", f"q{i}") for i in range(4)]
    df = spark.createDataFrame(rows, "label string, path string")
    got = {r["path"]: r["subset"] for r in class_holdout_split(df, "label", "path").collect()}
    assert [p for p, s in sorted(got.items()) if s == "validation"] == ["p00", "p01"]
    assert all(got[f"q{i}"] == "training" for i in range(4))


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_shuffle_takes_every_place_once(spark, n):
    rows = spark.range(n).select("id", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("epoch"))
    got = rows.select("id", "epoch", shuffled_place(F.col("id"), F.lit(n), 5, F.col("epoch")).alias("to")).collect()
    orders = [[r.to for r in sorted(got) if r.epoch == e] for e in (1, 2, 3)]
    assert all(sorted(order) == list(range(n)) for order in orders)
    if n == 1000:  # neighbours are torn apart, and few rows stay where they were
        assert all(sum(abs(a - b) for a, b in zip(o, o[1:])) / n > 250 for o in orders)
        assert all(sum(a == b for a, b in zip(o, p)) < 15 for o, p in [orders[:2], orders[1:], (orders[0], range(n))])


def test_epoch_batches_laws(spark):
    n = 70
    df = spark.createDataFrame([(f"f{i}",) for i in range(n)], "path string")
    rows = epoch_batches(df, "path", epochs=3, batch_size=32).collect()
    orders = {}
    for e in (1, 2, 3):
        mine = sorted((r["position"], r["path"], r["batch"]) for r in rows if r["epoch"] == e)
        assert [p for p, _, _ in mine] == list(range(n))
        assert sorted(x for _, x, _ in mine) == sorted(f"f{i}" for i in range(n))
        assert [b for _, _, b in mine] == [p // 32 for p, _, _ in mine]
        orders[e] = tuple(x for _, x, _ in mine)
    assert len(set(orders.values())) == 3
    again = epoch_batches(df.repartition(5), "path", epochs=3, batch_size=32).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_exact_medians_share_passes_and_agree(spark):
    rng = random.Random(11)
    rows = [(rng.choice([None, float("nan"), round(rng.uniform(0, 9), 1)]), float(rng.randint(0, 10**6)), None)
            for _ in range(999)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = exact_medians(df, ["a", "b", "c"], max_collect=200)
    a = [r[0] for r in rows if r[0] is not None and not math.isnan(r[0])]
    assert got["a"] == pytest.approx(float(np.median(a)))
    assert got["b"] == pytest.approx(float(np.median([r[1] for r in rows])))
    assert got["c"] is None


def test_missing_groups_and_imputers_and_feature_table(spark):
    from sparkfit.operators.groups import missing_groups
    from sparkfit.operators.prepare import feature_table, impute_median, impute_mode

    required = spark.createDataFrame([("male",), ("female",)], "sex string")
    present = spark.createDataFrame([("male", 1), ("male", 0), ("m", 1)], "sex string, y int")
    assert [r["sex"] for r in missing_groups(required, present, ["sex"]).collect()] == ["female"]

    rows = [(1, 1.0, "S"), (2, None, None), (3, 3.0, "C"), (4, float("nan"), "C"), (5, 10.0, "S")]
    df = spark.createDataFrame(rows, "k int, age double, emb string")
    train = df.where("k <= 3")
    filled = {r["k"]: r["age"] for r in impute_median(df, ["age"]).collect()}
    assert filled[2] == 3.0 and filled[4] == 3.0 and filled[5] == 10.0
    from_train = {r["k"]: r["age"] for r in impute_median(df, ["age"], fit_on=train).collect()}
    assert from_train[2] == 2.0
    moded = {r["k"]: r["emb"] for r in impute_mode(df, ["emb"]).collect()}
    assert moded[2] == "C"

    arr = spark.createDataFrame([(1, [1.5, None, 3.0], 0), (2, [4.0], 1)], "id int, m array<double>, t int")
    out = feature_table(arr, "m", ["a", "b", "c"], keep=["id"], target="t").orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, 1.5, None, 3.0, 0), (2, 4.0, None, None, 1)]


def test_passengers_without_a_ticket_keep_their_row(spark, scratch):
    columns = "passenger_id bigint, recorded_at bigint, ticket string, name string, cabin string, sib_sp int, parch int, fare double"
    rows = [(i, 1, None if i < 2 else "T", "A, B. C", None, 0, 0, 6.0) for i in range(5)]
    spark.createDataFrame(rows, columns).write.parquet(str(scratch / "passengers.parquet"))
    got = {r.passenger_id: (r.group_size, r.fare_per_person) for r in passenger_group_features(spark, str(scratch)).collect()}
    assert got == {0: (2, 3.0), 1: (2, 3.0), 2: (3, 2.0), 3: (3, 2.0), 4: (3, 2.0)}
