"""Models and metrics against NumPy and brute-force computations on inputs built here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.functions.columns import percent_label
from sparkfit.operators.models import (
    kmeans_fit,
    linear_regression_fit,
    logistic_regression_fit,
    logistic_scores,
    nearest_centre,
)
from sparkfit.operators import tree as tree_module
from sparkfit.operators.tree import decision_tree_fit, entropy, node_rules
from sparkfit.plans.survival import nodes_table


def _frame(spark, x, y):
    rows = [(list(map(float, a)), float(b)) for a, b in zip(x, y)]
    return spark.createDataFrame(rows, "x array<double>, y double")


def test_linear_regression_matches_lstsq(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3)) * [1.0, 100.0, 0.01]
    y = 2.0 + x @ [0.5, -0.03, 40.0] + rng.normal(scale=0.1, size=400)
    model = linear_regression_fit(_frame(spark, x, y), F.col("x"), "y", ["a", "b", "c"])
    beta = np.linalg.lstsq(np.c_[np.ones(400), x], y, rcond=None)[0]
    got = np.array([model.intercept, *model.coefficients])
    assert np.allclose(got, beta, rtol=1e-8, atol=1e-8)


def test_logistic_regression_reaches_the_penalised_optimum(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4)) * [1.0, 50.0, 0.1, 5.0]
    margin = 0.3 + x @ [1.0, 0.02, -3.0, 0.2]
    y = (rng.random(300) < 1 / (1 + np.exp(-margin))).astype(float)
    model = logistic_regression_fit(_frame(spark, x, y), F.col("x"), "y", list("abcd"), c=1.0)
    w, b = np.array(model.coefficients), model.intercept
    p = 1 / (1 + np.exp(-(b + x @ w)))
    grad_w = w + x.T @ (p - y)
    grad_b = (p - y).sum()
    assert abs(grad_b) < 1e-6 and np.max(np.abs(grad_w)) < 1e-5
    prob, pred = logistic_scores(model, F.col("x"))
    scored = _frame(spark, x, y).select(prob.alias("p"), pred.alias("c")).collect()
    assert all(abs(r["p"] - q) < 1e-9 and r["c"] == int(q > 0.5) for r, q in zip(scored, p))


def test_kmeans_reaches_a_fixed_point_independent_of_partitioning(spark):
    rng = np.random.default_rng(2)
    pts = np.vstack([rng.normal(c, 0.5, size=(60, 2)) for c in ((0, 0), (5, 5), (0, 6))])
    rows = [(i, [float(a), float(b)]) for i, (a, b) in enumerate(pts)] + [(0, [float(pts[0][0]), float(pts[0][1])])]
    df = spark.createDataFrame(rows, "id int, x array<double>")
    a = kmeans_fit(df, F.col("x"), 3, row_id=[F.col("id")])
    b = kmeans_fit(df.repartition(5), F.col("x"), 3, row_id=[F.col("id")])
    assert sorted(map(tuple, np.round(a.centres, 9))) == sorted(map(tuple, np.round(b.centres, 9)))
    allpts = np.array([r[1] for r in rows])
    d = ((allpts[:, None, :] - np.array(a.centres)[None]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    for k in range(3):
        members = allpts[assign == k]
        assert len(members) == a.sizes[k] > 0
        assert np.allclose(members.mean(axis=0), a.centres[k], atol=1e-9)
    cluster, dist = nearest_centre(F.col("x"), a.centres)
    got = df.select(cluster.alias("c"), dist.alias("d")).collect()
    assert [r["c"] for r in got] == list(assign)


def _best_gain(x, y):
    n, k = len(y), int(y.sum())
    best = -1.0
    for f in range(x.shape[1]):
        vals = np.unique(x[:, f])
        for a, b in zip(vals[:-1], vals[1:]):
            m = x[:, f] <= (a + b) / 2
            nl, kl = int(m.sum()), int(y[m].sum())
            best = max(best, entropy(n, k) - nl / n * entropy(nl, kl) - (n - nl) / n * entropy(n - nl, k - kl))
    return best


def test_tree_splits_are_exact_and_stop_by_the_rules(spark):
    rng = np.random.default_rng(4)
    x = np.c_[rng.integers(0, 3, 300), rng.integers(0, 8, 300), np.round(rng.random(300) * 20, 1)]
    y = ((x[:, 0] == 1) ^ (x[:, 2] > 12) | (rng.random(300) < 0.1)).astype(int)
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)] + [(None, 1.0, 1.0, 1)]
    df = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, y int")
    tree = decision_tree_fit(df, ["f0", "f1", "f2"], "y", max_depth=4, min_samples_split=5)
    for node in tree.nodes.values():
        m = np.ones(len(y), bool)
        cur = node
        while cur.parent_id is not None:
            par = tree.nodes[cur.parent_id]
            side = x[:, par.feature] <= par.threshold
            m &= side if cur.is_left else ~side
            cur = par
        assert (m.sum(), y[m].sum()) == (node.n_rows, node.n_pos)
        can = node.n_rows >= 5 and node.depth < 4 and 0 < node.n_pos < node.n_rows and any(
            len(np.unique(x[m][:, f])) > 1 for f in range(3)
        )
        assert can == (node.feature is not None)
        if node.feature is not None:
            left, right = tree.nodes[node.left], tree.nodes[node.right]
            gain = node.entropy - left.n_rows / node.n_rows * left.entropy - right.n_rows / node.n_rows * right.entropy
            assert gain == pytest.approx(_best_gain(x[m], y[m]), abs=1e-9)
    shares = dict(tree.importances())
    assert sum(shares.values()) == pytest.approx(1.0)
    values = F.array(F.col("f0"), F.col("f1"), F.col("f2"))
    preds = df.where(F.col("f0").isNotNull()).select(tree.predict(values).alias("p"), tree.leaf_id(values).alias("l")).collect()
    for r in preds:
        leaf = tree.nodes[r["l"]]
        assert leaf.feature is None and r["p"] == leaf.prediction


def test_tree_sums_in_bins_equal_sums_at_once(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=(500, 2)).round(2), rng.integers(0, 2, 500)
    frame = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)], "a double, b double, y int")
    in_bins = decision_tree_fit(frame, ["a", "b"], "y", max_depth=5)
    monkeypatch.setattr(tree_module, "VALUE_BINS", 2)
    assert in_bins.nodes == decision_tree_fit(frame, ["a", "b"], "y", max_depth=5).nodes


def test_node_report_follows_the_tree(spark):
    # Made-up rows: class 1 exactly when a > 1 and b <= 5.
    rows = [(float(a), float(b), int(a > 1 and b <= 5)) for a in range(4) for b in range(0, 12, 2) for _ in range(2)]
    tree = decision_tree_fit(spark.createDataFrame(rows, "a double, b double, y int"), ["a", "b"], "y")
    report = {r["node_id"]: r for r in nodes_table(spark, tree, 1).collect()}
    assert set(report) == {0, 1, 2}
    rules = node_rules(tree)
    leaves = {rules[i]: n.prediction for i, n in tree.nodes.items() if n.feature is None}
    first, second = tree.features[tree.nodes[0].feature], {"a": "b", "b": "a"}[tree.features[tree.nodes[0].feature]]
    cuts = {"a": "1.5000", "b": "5.0000"}
    assert sum(leaves.values()) == 1 and len(leaves) == 3
    winner = next(rule for rule, prediction in leaves.items() if prediction)
    sides = {"a": ">", "b": "<="}
    assert winner == f"{first} {sides[first]} {cuts[first]} AND {second} {sides[second]} {cuts[second]}"


def test_linear_fit_with_dependent_columns_has_least_norm(spark):
    rows = [(float(a), 2.0 * a, 3.0 * a + 1) for a in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    model = linear_regression_fit(df, F.array("a", "b"), "y", ["a", "b"])
    assert np.allclose([model.intercept, *model.coefficients], [1, 0.6, 1.2])


def test_percent_label_rounds_large_counts_once(spark):
    row = spark.range(1).select(percent_label(F.lit(857_150_006), F.lit(1_000_000_007)).alias("p")).first()
    assert row.p == "85.71%"
