"""Diagnosis models over tumour cell measurements.

Each sample carries its 30 measurements as one array.  Samples are split 75/25 by a
seeded hash of sample_id; an L2 logistic model is fitted on the training share and
scored on the rest; two-cluster k-means runs over every complete sample.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators.cross_validation import cross_validate_penalties
from sparkfit.operators.metrics import classification_report, confusion_counts, scatter_summary
from sparkfit.operators.models import LinearModel, dot, kmeans_fit, logistic_regression_fit, logistic_scores
from sparkfit.operators.prepare import feature_table
from sparkfit.operators.split import holdout_cut
from sparkfit.plans.common import holdout_sql
from sparkfit.session import read_table, stored

KEY = "sample_id"
LABEL = "diagnosis"
N_MEASUREMENTS = 30
TERMS = [f"m{i:02d}" for i in range(N_MEASUREMENTS)]
# Test share: the first ceil(n / 4) keys by seeded hash.
HOLDOUT_DEN = 4
SEED = 42
C = 1.0
# Penalty strengths compared by cross-validation, and the number of folds.
PENALTIES = [0.01, 0.1, 1.0, 10.0, 100.0]
FOLDS = 5
MALIGNANT = 0
CLUSTERS = 2
SCATTER_BINS = 50


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tumor_samples")


def complete(df: DataFrame) -> DataFrame:
    """Samples whose measurements hold no NULL element."""
    return df.where(F.forall("measurements", lambda x: x.isNotNull()))


def tumor_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """sample_id, m00..m29 spread from the array, and diagnosis."""
    return feature_table(samples(spark, root), "measurements", TERMS, keep=[KEY], target=LABEL)


TUMOR_FEATURE_COLUMNS_SQL = (
    "SELECT sample_id, "
    + ", ".join(f"measurements[{i + 1}] AS m{i:02d}" for i in range(N_MEASUREMENTS))
    + ", diagnosis FROM tumor_samples"
)


def tumor_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct sample_id with is_test (the seeded 25% share)."""
    df = samples(spark, root)
    cut = holdout_cut(df, KEY, HOLDOUT_DEN, SEED)
    return df.select(KEY).distinct().select(KEY, cut.is_test().alias("is_test"))


TUMOR_HOLDOUT_SPLIT_SQL = holdout_sql("tumor_samples", KEY, HOLDOUT_DEN)


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    df = samples(spark, root)
    cut = holdout_cut(df, KEY, HOLDOUT_DEN, SEED)
    return stored(complete(df).withColumn("is_test", cut.is_test()), "tumor_samples")


def _fit(flagged: DataFrame) -> LinearModel:
    train = flagged.where(~F.col("is_test"))
    return logistic_regression_fit(train, F.col("measurements"), LABEL, TERMS, c=C)


def tumor_logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and the 30 coefficients of the L2 (C = 1) logistic model."""
    return _fit(_flagged(spark, root)).table(spark)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    flagged = _flagged(spark, root)
    model = _fit(flagged)
    prob, pred = logistic_scores(model, F.col("measurements"))
    return flagged.where(F.col("is_test")).select(
        KEY, LABEL, prob.alias("probability"), pred.alias("prediction")
    )


def tumor_logistic_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Probability of class 1 and predicted class for each complete test sample."""
    return _scored(spark, root)


def tumor_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The 2×2 confusion counts of the logistic model on the test samples."""
    return confusion_counts(_scored(spark, root), LABEL, "prediction", classes=[0, 1])


def tumor_logistic_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return classification_report(_scored(spark, root), LABEL, "prediction", classes=[0, 1])


def tumor_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """Malignant test samples found, and false alarms raised, at each alarm threshold in percent.

    A sample's risk is its probability of being malignant.  Samples are counted per whole
    percent of risk (at most 101 rows), and the curve adds those counts up from the top.
    """
    percent = F.floor((1 - F.col("probability")) * 100).cast("int")
    counts = _scored(spark, root).groupBy(percent.alias("percent")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == MALIGNANT).alias("found")
    ).collect()
    malignant = sum(r["found"] for r in counts)
    rows = []
    for threshold in range(1, 100):
        flagged = sum(r["n"] for r in counts if r["percent"] >= threshold)
        found = sum(r["found"] for r in counts if r["percent"] >= threshold)
        rows.append((
            threshold, flagged, found,
            found / malignant if malignant else None, found / flagged if flagged else None,
        ))
    return spark.createDataFrame(
        rows, "threshold_pct int, n_flagged bigint, n_found bigint, recall double, precision double"
    )


def tumor_penalty_selection(spark: SparkSession, root: str) -> DataFrame:
    """Held-out loss and accuracy of each penalty strength over five folds of the training samples."""
    df = samples(spark, root)
    cut = holdout_cut(df, KEY, HOLDOUT_DEN, SEED)
    train = complete(df).where(~cut.is_test()).withColumn("fold", (cut.hash_col() % FOLDS).cast("int"))
    scores = cross_validate_penalties(train, F.col("measurements"), LABEL, "fold", PENALTIES)
    best = min((s for s in scores if s[1]), key=lambda s: (s[2], s[0]), default=None)
    return spark.createDataFrame(
        [(*s, s is best) for s in scores],
        "c double, n bigint, log_loss double, accuracy double, is_best boolean",
    )


def tumor_kmeans(spark: SparkSession, root: str):
    df = complete(samples(spark, root))
    return df, kmeans_fit(df, F.col("measurements"), CLUSTERS, seed=SEED, row_id=[F.col(KEY)])


def tumor_kmeans_k2(spark: SparkSession, root: str) -> DataFrame:
    """Centres and member counts of two-cluster k-means on the raw measurements."""
    return tumor_kmeans(spark, root)[1].table(spark)


def tumor_cluster_assign(spark: SparkSession, root: str) -> DataFrame:
    """sample_id, its cluster and its distance to that cluster's centre."""
    df, model = tumor_kmeans(spark, root)
    cluster, dist = model.assign(F.col("measurements"))
    return df.select(KEY, cluster.alias("cluster"), dist.alias("distance"))


def tumor_feature_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Counts per 50×50 cell of measurements 0 (x) and 1 (y), by diagnosis."""
    df = samples(spark, root).select(
        LABEL,
        F.element_at("measurements", 1).alias("x"),
        F.element_at("measurements", 2).alias("y"),
    )
    return scatter_summary(df, "x", "y", by=LABEL, bins=SCATTER_BINS)


TUMOR_FEATURE_SCATTER_SQL = f"""
WITH r AS (SELECT diagnosis, measurements[1] AS x, measurements[2] AS y FROM tumor_samples
           WHERE measurements[1] IS NOT NULL AND measurements[2] IS NOT NULL),
e AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM r)
SELECT diagnosis,
       CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor({SCATTER_BINS} * (x - x0) / (x1 - x0)), {SCATTER_BINS - 1}) END AS INTEGER) AS bx,
       CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor({SCATTER_BINS} * (y - y0) / (y1 - y0)), {SCATTER_BINS - 1}) END AS INTEGER) AS by,
       count(*) AS n
FROM r, e GROUP BY ALL
"""


def tumor_cluster_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Counts per 50×50 cell of measurements 0 and 1, by two-cluster assignment."""
    df, model = tumor_kmeans(spark, root)
    cluster, _ = model.assign(F.col("measurements"))
    pts = df.select(
        cluster.alias("cluster"),
        F.element_at("measurements", 1).alias("x"),
        F.element_at("measurements", 2).alias("y"),
    )
    return scatter_summary(pts, "x", "y", by="cluster", bins=SCATTER_BINS)


def tumor_principal_components(spark: SparkSession, root: str) -> DataFrame:
    """Every complete sample on the two directions that show most of the measurements' variation.

    Measurements are standardised first, so their units don't matter.  Spark sums the
    centred products; only the 30 by 30 table of correlations reaches the driver.
    """
    rows = complete(samples(spark, root))
    values = [F.col("measurements")[i] for i in range(N_MEASUREMENTS)]
    sums = rows.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    means, spreads = sums[:N_MEASUREMENTS], sums[N_MEASUREMENTS:]
    scaled = [(v - m) / s if s else F.lit(0.0) for v, m, s in zip(values, means, spreads)] if means[0] is not None else values
    standard = rows.select(KEY, LABEL, F.array(*scaled).alias("z"))
    places = [(i, j) for i in range(N_MEASUREMENTS) for j in range(i, N_MEASUREMENTS)]
    products = standard.agg(*[F.avg(F.col("z")[i] * F.col("z")[j]) for i, j in places]).first()
    table = np.zeros((N_MEASUREMENTS, N_MEASUREMENTS))
    for (i, j), product in zip(places, products):
        table[i, j] = table[j, i] = product or 0.0
    axes = np.linalg.eigh(table)[1][:, :-3:-1].T
    axes = [axis * np.sign(axis[np.argmax(np.abs(axis))]) for axis in axes]
    return standard.select(KEY, LABEL, dot(F.col("z"), axes[0]).alias("pc1"), dot(F.col("z"), axes[1]).alias("pc2"))
