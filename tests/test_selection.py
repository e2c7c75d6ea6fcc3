"""Model selection, merged records and jobs checked against direct computations."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from sparkfit.operators.cross_validation import cross_validate_penalties
from sparkfit.operators.models import logistic_regression_fit
from sparkfit.plans import flowers, housing, images, tumor


def test_penalties_are_scored_like_separate_fits(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 2)) * [1.0, 40.0]
    y = (x[:, 0] + 0.02 * x[:, 1] + rng.normal(size=120) > 0).astype(int)
    rows = [([float(v) for v in a], int(b), i % 3) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x array<double>, y int, fold int")
    got = cross_validate_penalties(df, F.col("x"), "y", "fold", [0.1, 10.0])
    for c, n, loss, accuracy in got:
        losses, hits = [], []
        for fold in range(3):
            model = logistic_regression_fit(df.where(F.col("fold") != fold), F.col("x"), "y", ["a", "b"], c=c)
            mine = np.arange(120) % 3 == fold
            margin = model.intercept + x[mine] @ np.array(model.coefficients)
            losses += list(np.log1p(np.exp(-(2 * y[mine] - 1) * margin)))
            hits += list((margin > 0) == (y[mine] == 1))
        assert n == 120
        assert np.isclose(loss, np.mean(losses), rtol=1e-8)
        assert np.isclose(accuracy, np.mean(hits))


def test_penalties_without_both_classes_have_no_score(spark):
    df = spark.createDataFrame([([1.0], 1, 0), ([2.0], 1, 1)], "x array<double>, y int, fold int")
    assert cross_validate_penalties(df, F.col("x"), "y", "fold", [1.0]) == [(1.0, 0, None, None)]


def _silhouette(x, own):
    out = []
    for i in range(len(x)):
        d = ((x - x[i]) ** 2).sum(axis=1)
        same = own == own[i]
        if same.sum() == 1:
            out.append(0.0)
            continue
        a = d[same].sum() / (same.sum() - 1)
        b = min(d[own == c].mean() for c in set(own) if c != own[i])
        out.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return float(np.mean(out))


def test_cluster_counts_are_fixed_points(spark, smallest):
    x = np.array([r["x"] for r in flowers.complete(flowers.flowers(spark, smallest)).select("x").collect()])
    rows = flowers.flower_cluster_count_selection(spark, smallest).collect()
    assert [r["k"] for r in rows] == list(range(2, min(8, len(np.unique(x, axis=0))) + 1))
    for r in rows:
        centres = np.array(r["centres"])
        d = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
        own = d.argmin(axis=1)
        for c in range(r["k"]):
            assert np.allclose(x[own == c].mean(axis=0), centres[c])
        assert np.isclose(r["inertia"], d.min(axis=1).sum())
        assert np.isclose(r["silhouette"], _silhouette(x, own))


def test_threshold_curve_matches_confusion_matrix(spark, smallest):
    curve = {r["threshold_pct"]: r for r in tumor.tumor_threshold_curve(spark, smallest).collect()}
    assert sorted(curve) == list(range(1, 100))
    scored = tumor.tumor_logistic_predictions(spark, smallest).collect()
    for t, r in curve.items():
        flagged = [s for s in scored if 1 - s["probability"] >= t / 100]
        assert r["n_flagged"] == len(flagged)
        assert r["n_found"] == sum(s["diagnosis"] == 0 for s in flagged)


def test_tumor_assignment_gives_nearest_centre(spark, smallest):
    x = {r["sample_id"]: np.array(r["measurements"]) for r in
         tumor.complete(tumor.samples(spark, smallest)).collect()}
    rows = [r for r in tumor.tumor_cluster_assign(spark, smallest).dropDuplicates(["sample_id"]).collect()]
    centres = np.array([r["centre"] for r in sorted(tumor.tumor_kmeans_k2(spark, smallest).collect())])
    for r in rows:
        d = np.sqrt(((centres - x[r["sample_id"]]) ** 2).sum(axis=1))
        assert r["cluster"] == d.argmin() or np.isclose(*d)


def test_class_balance_shares_sum_to_one(spark, smallest):
    rows = images.image_class_balance(spark, smallest).collect()
    assert {r["label"] for r in rows} == {r["label"] for r in images.image_class_codes(spark, smallest).collect()}
    assert np.isclose(sum(r["share"] for r in rows), 1.0)
    assert sum(r["n_images"] for r in rows) == images.training_images(images.image_files(spark, smallest)).count()


def test_neighbourhoods_equal_all_distances(spark, smallest):
    rows = housing.blocks(spark, smallest).collect()
    test = {r.block_id for r in housing.housing_holdout_split(spark, smallest).where("is_test").collect()}
    place = np.radians([(r.latitude, r.longitude) for r in rows])
    unit = np.c_[np.cos(place[:, 0]) * np.cos(place[:, 1]), np.cos(place[:, 0]) * np.sin(place[:, 1]), np.sin(place[:, 0])]
    far = 2 * 6371 * np.arcsin(np.linalg.norm(unit[:, None] - unit, axis=2) / 2)
    expected = []
    for i, row in enumerate(rows):
        near = [r for j, r in enumerate(rows) if far[i, j] <= 10 and r.block_id != row.block_id]
        people, values = [r.population for r in near if r.population is not None], [r.med_house_value for r in near if r.block_id not in test]
        expected.append((row.block_id, len(near), sum(people) if people else -1, np.mean(values) if values else -1))
    got = [(r.block_id, r.n_near, -1 if r.near_population is None else r.near_population, -1 if r.near_value is None else r.near_value)
           for r in housing.housing_neighbourhood_features(spark, smallest).collect()]
    assert any(e[1] for e in expected) and np.allclose(sorted(got), sorted(expected))


def test_principal_components_equal_singular_vectors(spark, smallest):
    rows = tumor.complete(tumor.samples(spark, smallest)).collect()
    x = np.array([r.measurements for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    axes = np.linalg.svd(z, full_matrices=False)[2][:2]
    axes = axes * np.sign(axes[[0, 1], np.abs(axes).argmax(axis=1)])[:, None]
    got = [(r.sample_id, r.pc1, r.pc2) for r in tumor.tumor_principal_components(spark, smallest).collect()]
    assert np.allclose(sorted(got), sorted((r.sample_id, *p) for r, p in zip(rows, (z @ axes.T).tolist())))
