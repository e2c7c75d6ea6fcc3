"""Flower measurements: three-cluster k-means, and probability-vector checks.

The probability jobs build stand-in class probabilities from the measurements so that
the top-class and cross-entropy operators run over a real, growing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions import argmax_first
from sparkfit.operators.metrics import cluster_separation, cross_entropy_eval, scatter_summary
from sparkfit.operators.models import kmeans_fit
from sparkfit.session import read_table

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
KEY = "sample_id"
SEED = 42
CLUSTERS = 3
CLUSTER_COUNTS = range(2, 9)
SCATTER_BINS = 50
# Species in class order for the cross-entropy stand-in.
SPECIES = ["aster", "briar", "campion"]


def flowers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flower_samples")


def complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).withColumn("x", F.array(*[F.col(c) for c in FEATURES]))


def flower_kmeans(spark: SparkSession, root: str):
    df = complete(flowers(spark, root))
    return df, kmeans_fit(df, F.col("x"), CLUSTERS, seed=SEED, row_id=[F.col(KEY)])


def flower_kmeans_k3(spark: SparkSession, root: str) -> DataFrame:
    """Centres and member counts of three-cluster k-means."""
    return flower_kmeans(spark, root)[1].table(spark)


def flower_cluster_assign(spark: SparkSession, root: str) -> DataFrame:
    """sample_id, its cluster and its distance to that cluster's centre."""
    df, model = flower_kmeans(spark, root)
    cluster, dist = model.assign(F.col("x"))
    return df.select(KEY, cluster.alias("cluster"), dist.alias("distance"))


def flower_cluster_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Counts per 50×50 cell of sepal length (x) and width (y), by cluster."""
    df, model = flower_kmeans(spark, root)
    cluster, _ = model.assign(F.col("x"))
    pts = df.select(cluster.alias("cluster"), "sepal_length", "sepal_width")
    return scatter_summary(pts, "sepal_length", "sepal_width", by="cluster", bins=SCATTER_BINS)


def flower_cluster_count_selection(spark: SparkSession, root: str) -> DataFrame:
    """Centres, inertia and silhouette of k-means with two to eight clusters."""
    df = complete(flowers(spark, root)).select(KEY, "x").persist()
    try:
        distinct = df.select("x").distinct().limit(max(CLUSTER_COUNTS)).count()
        rows = []
        for k in CLUSTER_COUNTS:
            if k > distinct:
                break
            model = kmeans_fit(df, F.col("x"), k, seed=SEED, row_id=[F.col(KEY)])
            rows.append((k, model.centres, *cluster_separation(df, F.col("x"), model)))
    finally:
        df.unpersist()
    return spark.createDataFrame(rows, "k int, centres array<array<double>>, inertia double, silhouette double")


def top_class_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Likeliest class and confidence in percent of measurement-share probabilities."""
    df = complete(flowers(spark, root))
    total = F.aggregate("x", F.lit(0.0), lambda a, v: a + v)
    probs = F.transform("x", lambda v: v / total)
    names = F.array(*[F.lit(n) for n in FEATURES])
    scored = df.select(KEY, probs.alias("p"))
    return scored.select(
        KEY,
        F.element_at(names, argmax_first("p") + 1).alias("predicted"),
        (F.lit(100.0) * F.array_max("p")).alias("confidence_pct"),
    )


TOP_CLASS_CONFIDENCE_SQL = """
WITH f AS (SELECT sample_id, sepal_length AS a, sepal_width AS b, petal_length AS c, petal_width AS d,
                  sepal_length + sepal_width + petal_length + petal_width AS s
           FROM flower_samples
           WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
             AND petal_length IS NOT NULL AND petal_width IS NOT NULL),
p AS (SELECT sample_id, a / s AS pa, b / s AS pb, c / s AS pc, d / s AS pd FROM f)
SELECT sample_id,
       CASE WHEN pa >= greatest(pb, pc, pd) THEN 'sepal_length'
            WHEN pb >= greatest(pc, pd) THEN 'sepal_width'
            WHEN pc >= pd THEN 'petal_length' ELSE 'petal_width' END AS predicted,
       100 * greatest(pa, pb, pc, pd) AS confidence_pct
FROM p
"""


def softmax_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy and accuracy of softmax(sepal/petal lengths) against species."""
    cols = ["sepal_length", "sepal_width", "petal_length"]
    df = flowers(spark, root).where(
        F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull() & F.col(cols[2]).isNotNull()
    )
    v = F.array(*[F.col(c) for c in cols])
    # softmax shifted by the maximum, so large values do not overflow
    shifted = F.transform(v, lambda z: F.exp(z - F.array_max(v)))
    total = F.aggregate(shifted, F.lit(0.0), lambda a, z: a + z)
    probs = F.transform(shifted, lambda z: z / total)
    true_index = F.array_position(F.array(*[F.lit(s) for s in SPECIES]), F.col("species")) - 1
    scored = df.select(probs.alias("p"), true_index.cast("int").alias("t"))
    return cross_entropy_eval(scored, F.col("t"), F.col("p"))


SOFTMAX_CROSS_ENTROPY_SQL = """
WITH f AS (SELECT species, sepal_length AS a, sepal_width AS b, petal_length AS c,
                  greatest(sepal_length, sepal_width, petal_length) AS m
           FROM flower_samples
           WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL),
e AS (SELECT species, exp(a - m) AS ea, exp(b - m) AS eb, exp(c - m) AS ec FROM f),
p AS (SELECT species, ea / (ea + eb + ec) AS pa, eb / (ea + eb + ec) AS pb, ec / (ea + eb + ec) AS pc FROM e)
SELECT count(*) AS n,
       avg(-ln(greatest(CASE species WHEN 'aster' THEN pa WHEN 'briar' THEN pb ELSE pc END, 1e-7))) AS loss,
       avg(CASE WHEN (CASE WHEN pa >= greatest(pb, pc) THEN 'aster' WHEN pb >= pc THEN 'briar'
                      ELSE 'campion' END) = species THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p
"""
