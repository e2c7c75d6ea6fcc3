"""The survival decision tree: clean features, seeded holdout, exact entropy tree,
and its reports (predictions, accuracy, feature importance and readable node rules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators.metrics import classification_report
from sparkfit.operators.tree import DecisionTree, decision_tree_fit, node_rules
from sparkfit.plans.manifests import manifest_csv_scan
from sparkfit.plans.passengers import CODED_FEATURES, LABEL, clean_features, passenger_holdout, passengers
from sparkfit.session import stored

MAX_DEPTH = 8
MIN_SAMPLES_SPLIT = 5
REPORT_DEPTH = 4
# Printed names of the classes 0 and 1.
CLASS_NAMES = ["Not Survived", "Survived"]


def _complete(df: DataFrame) -> DataFrame:
    cond = F.col(LABEL).isNotNull()
    for f in CODED_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Clean features (statistics over all rows) with the holdout flag, saved."""
    raw = passengers(spark, root)
    cut = passenger_holdout(raw)
    feats = clean_features(raw)
    return stored(feats.withColumn("is_test", cut.is_test()), "survival_features")


def fit(flagged: DataFrame) -> DecisionTree:
    train = _complete(flagged.where(~F.col("is_test")))
    return decision_tree_fit(train, CODED_FEATURES, LABEL, MAX_DEPTH, MIN_SAMPLES_SPLIT)


def _scored(flagged: DataFrame, tree: DecisionTree) -> DataFrame:
    test = _complete(flagged.where(F.col("is_test")))
    values = F.array(*[F.col(f).cast("double") for f in CODED_FEATURES])
    return test.select("passenger_id", "recorded_at", LABEL, tree.predict(values).alias("prediction"))


def survival_tree_fit(spark: SparkSession, root: str) -> DataFrame:
    """One row per node of the tree grown on the training passengers."""
    return fit(prepared(spark, root)).table(spark)


def survival_tree_predictions(spark: SparkSession, root: str) -> DataFrame:
    """passenger_id, recorded_at, survived and the tree's prediction per test row."""
    flagged = prepared(spark, root)
    return _scored(flagged, fit(flagged))


def manifest_survival_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The tree's prediction for every line of the received manifest files.

    Gaps are filled and texts coded with the passengers' medians, mode and dictionaries, the
    ones the tree was trained with.  A row with a missing feature gets no prediction.
    """
    tree = fit(prepared(spark, root))
    keys = ["file_id", "line_no", "passenger_id"]
    rows = clean_features(manifest_csv_scan(spark, root), fit_on=passengers(spark, root), keys=keys)
    values = F.array(*[F.col(f).cast("double") for f in CODED_FEATURES])
    known = ~F.exists(values, lambda v: v.isNull())
    return rows.select(*keys, LABEL, *CODED_FEATURES, F.when(known, tree.predict(values)).alias("prediction"))


def importance_table(spark: SparkSession, tree: DecisionTree) -> DataFrame:
    rows = [(i + 1, f, float(v)) for i, (f, v) in enumerate(tree.importances())]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def survival_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's share of the tree's total entropy decrease, largest first."""
    return importance_table(spark, fit(prepared(spark, root)))


def nodes_table(spark: SparkSession, tree: DecisionTree, max_depth: int = REPORT_DEPTH) -> DataFrame:
    rules = node_rules(tree)
    rows = []
    for node_id in sorted(tree.nodes):
        n = tree.nodes[node_id]
        if n.depth > max_depth:
            continue
        split = None if n.feature is None else f"{tree.features[n.feature]} <= {n.threshold:.4f}"
        rows.append((
            node_id, n.depth, rules[node_id], split, float(n.entropy), n.n_rows,
            n.n_rows - n.n_pos, n.n_pos, CLASS_NAMES[n.prediction],
        ))
    schema = (
        "node_id int, depth int, rule string, split string, entropy double, n_rows bigint, "
        "n_not_survived bigint, n_survived bigint, class_name string"
    )
    return spark.createDataFrame(rows, schema)


def survival_tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Nodes down to depth 4: path rule, split, entropy, class counts and class name."""
    return nodes_table(spark, fit(prepared(spark, root)))


def survival_tree_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of the tree on the test passengers (accuracy row included)."""
    flagged = prepared(spark, root)
    return classification_report(_scored(flagged, fit(flagged)), LABEL, "prediction", classes=[0, 1])


def survival_tree_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole job in one table of (section, item, value, detail) rows.

    Sections: 'accuracy' (test accuracy), 'importance' (one row per feature) and
    'node' (the rules down to depth 4, value = entropy, detail = class counts and class).
    """
    flagged = prepared(spark, root)
    tree = fit(flagged)
    report = classification_report(_scored(flagged, tree), LABEL, "prediction", classes=[0, 1])
    acc = report.where(F.col("label") == "accuracy").select(
        F.lit("accuracy").alias("section"), F.lit("accuracy").alias("item"), F.col("f1").alias("value"),
        F.concat(F.lit("test rows: "), F.col("support").cast("string")).alias("detail"),
    )
    imp = importance_table(spark, tree).select(
        F.lit("importance").alias("section"), F.col("feature").alias("item"), F.col("importance").alias("value"),
        F.concat(F.lit("rank "), F.col("rank").cast("string")).alias("detail"),
    )
    nodes = nodes_table(spark, tree).select(
        F.lit("node").alias("section"), F.col("rule").alias("item"), F.col("entropy").alias("value"),
        F.format_string("rows %d, [%d, %d], %s", "n_rows", "n_not_survived", "n_survived", "class_name").alias("detail"),
    )
    return acc.unionByName(imp).unionByName(nodes)
