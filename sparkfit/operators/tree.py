"""Exact entropy decision tree for a binary label, grown level by level on Spark.

Each level is one job over the rows that may still be split, which carry their node along.
Their features are exploded, and a grouped count per (node, feature, value) gives the class
counts of each distinct value; Spark combines these inside every map task, so the shuffle
carries distinct values rather than rows.

Every feature's range is cut into bins once, at approximate quantiles.  Counts are summed
in value order inside each bin and raised by the totals of the bins below, so no task holds
all values of a feature, and still every threshold midway between two adjacent distinct
values gets the exact class counts on both sides.  The split with the largest entropy
decrease wins.  Only the chosen splits, at most 2^depth per level, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class TreeNode:
    node_id: int
    parent_id: int | None
    is_left: bool | None
    depth: int
    n_rows: int
    n_pos: int
    feature: int | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None

    @property
    def prediction(self) -> int:
        return 1 if self.n_pos * 2 > self.n_rows else 0

    @property
    def entropy(self) -> float:
        return entropy(self.n_rows, self.n_pos)


def entropy(n: int, n_pos: int) -> float:
    import math

    if n == 0:
        return 0.0
    out = 0.0
    for k in (n_pos, n - n_pos):
        if k:
            p = k / n
            out -= p * math.log2(p)
    return out


def _entropy_sql(n: str, k: str) -> str:
    """SQL for the base-2 entropy of n rows, at least one, of which k are positive (0·log 0 = 0)."""
    p, q = f"({k} / {n})", f"(1 - {k} / {n})"
    return f"(if({p} > 0, -{p} * log2({p}), 0D) + if({q} > 0, -{q} * log2({q}), 0D))"


@dataclass
class DecisionTree:
    features: list[str]
    nodes: dict[int, TreeNode] = field(default_factory=dict)

    def _arrays(self):
        size = max(self.nodes) + 1
        feat, thr, left, right, pred = [-1] * size, [0.0] * size, [0] * size, [0] * size, [0] * size
        for n in self.nodes.values():
            pred[n.node_id] = n.prediction
            if n.feature is not None:
                feat[n.node_id], thr[n.node_id] = n.feature, float(n.threshold)
                left[n.node_id], right[n.node_id] = n.left, n.right
        return [F.array(*[F.lit(v) for v in a]) for a in (feat, thr, left, right, pred)]

    def leaf_id(self, values: Column) -> Column:
        """The id of the leaf a row (as an array of feature values) falls in.

        The tree enters as array literals indexed by node id and the row walks down one
        level per step of an ``aggregate``, so trees of any shape share one expression.
        """
        feat, thr, left, right, _ = self._arrays()
        depth = max(n.depth for n in self.nodes.values())

        def step(node: Column, _level: Column) -> Column:
            f = F.element_at(feat, node + 1)
            goes_left = F.element_at(values, f + 1) <= F.element_at(thr, node + 1)
            child = F.when(goes_left, F.element_at(left, node + 1)).otherwise(F.element_at(right, node + 1))
            return F.when(f < 0, node).otherwise(child)

        return F.aggregate(F.sequence(F.lit(1), F.lit(max(depth, 1))), F.lit(0), step).cast("int")

    def predict(self, values: Column) -> Column:
        """The majority class of the row's leaf."""
        pred = self._arrays()[4]
        return F.element_at(pred, self.leaf_id(values) + 1).cast("int")

    def table(self, spark) -> DataFrame:
        rows = [
            (
                n.node_id, n.parent_id, n.is_left, n.depth,
                None if n.feature is None else self.features[n.feature],
                n.threshold, n.n_rows, n.n_pos, float(n.entropy), n.prediction,
            )
            for n in sorted(self.nodes.values(), key=lambda n: n.node_id)
        ]
        schema = (
            "node_id int, parent_id int, is_left boolean, depth int, feature string, "
            "threshold double, n_rows bigint, n_survived bigint, entropy double, prediction int"
        )
        return spark.createDataFrame(rows, schema)

    def importances(self) -> list[tuple[str, float]]:
        """Each feature's share of the total weighted entropy decrease, largest first."""
        gain = [0.0] * len(self.features)
        for n in self.nodes.values():
            if n.feature is None:
                continue
            lft, rgt = self.nodes[n.left], self.nodes[n.right]
            gain[n.feature] += (
                n.n_rows * n.entropy - lft.n_rows * lft.entropy - rgt.n_rows * rgt.entropy
            )
        total = sum(gain)
        shares = [(f, (g / total) if total > 0 else 0.0) for f, g in zip(self.features, gain)]
        return sorted(shares, key=lambda t: (-t[1], self.features.index(t[0])))


def decision_tree_fit(
    df: DataFrame, features: Sequence[str], label: str, max_depth: int = 8,
    min_samples_split: int = 5,
) -> DecisionTree:
    """Grow the tree on rows with no NULL feature or label (label values 0 and 1).

    A node is split when it has at least ``min_samples_split`` rows, depth below
    ``max_depth``, both classes, and a feature with two distinct values; the split
    maximises the entropy decrease, ties going to the lower feature index and then the
    lower threshold.
    """
    feats = list(features)
    cond = F.col(label).isNotNull()
    for f in feats:
        cond = cond & F.col(f).isNotNull()
    rows = df.where(cond).select(
        F.lit(0).alias("node"),
        F.array(*[F.col(f).cast("double") for f in feats]).alias("x"),
        F.col(label).cast("int").alias("y"),
    ).persist()
    held = [rows]
    try:
        tree = DecisionTree(feats)
        root = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("k")).first()
        if not root["n"]:
            raise ValueError("no training rows")
        tree.nodes[0] = TreeNode(0, None, None, 0, int(root["n"]), int(root["k"]))
        bins, frontier = _value_bins(rows, len(feats)), [0]
        for depth in range(max_depth):
            active = [
                i for i in frontier
                if tree.nodes[i].n_rows >= min_samples_split and 0 < tree.nodes[i].n_pos < tree.nodes[i].n_rows
            ]
            if not active:
                break
            tasks = sum(tree.nodes[i].n_rows for i in active) // TASK_ROWS + 1
            splits = _best_splits(rows.where(F.col("node").isin(active)).coalesce(tasks), bins)
            while len(held) > 1:  # this level's rows are in memory now
                held.pop(0).unpersist()
            frontier = []
            for s in splits:
                node = tree.nodes[s["node"]]
                left_id, right_id = 2 * node.node_id + 1, 2 * node.node_id + 2
                node.feature, node.threshold = int(s["f"]), float(s["thr"])
                node.left, node.right = left_id, right_id
                tree.nodes[left_id] = TreeNode(left_id, node.node_id, True, depth + 1, int(s["nl"]), int(s["kl"]))
                tree.nodes[right_id] = TreeNode(
                    right_id, node.node_id, False, depth + 1,
                    node.n_rows - int(s["nl"]), node.n_pos - int(s["kl"]),
                )
                frontier += [left_id, right_id]
            rows = _moved_down(rows, tree, depth).persist()
            held.append(rows)
        return tree
    finally:
        for frame in held:
            frame.unpersist()


# Rows that one task counts.  What fits in a single task needs no shuffle at all.
TASK_ROWS = 50_000
# Pieces into which a feature's values are cut for summing.
VALUE_BINS = 64


def _sql_array(values: Sequence[float | None], kind: str) -> str:
    return "array(" + ", ".join("NULL" if v is None else repr(v) + "D" * (kind == "double") for v in values) + f")::array<{kind}>"


def _value_bins(rows: DataFrame, n_features: int) -> str:
    """SQL for the bin borders of every feature, an array of arrays; equal borders are merged."""
    shares = _sql_array([i / VALUE_BINS for i in range(1, VALUE_BINS)], "double")
    borders = rows.selectExpr(*[f"percentile_approx(x[{i}], {shares}) AS b{i}" for i in range(n_features)]).first()
    return "array(" + ", ".join(_sql_array([float(v) for v in sorted(set(b))], "double") for b in borders) + ")"


def _bin_sql(value: str, borders: str) -> str:
    """SQL for how many of the sorted borders lie below the value, found by halving steps."""
    steps = ", ".join(str(1 << i) for i in reversed(range(VALUE_BINS.bit_length())))
    return (
        f"aggregate(array({steps}), 0, (place, step) -> "
        f"if(get({borders}, place + step - 1) < {value}, place + step, place))"
    )


def _moved_down(rows: DataFrame, tree: DecisionTree, depth: int) -> DataFrame:
    """Rows of the nodes split at this depth, each now in its child node."""
    first = (1 << depth) - 1  # the lowest node id of this depth
    features, thresholds = [None] * (first + 1), [None] * (first + 1)
    for node in tree.nodes.values():
        if node.depth == depth and node.feature is not None:
            features[node.node_id - first], thresholds[node.node_id - first] = node.feature, node.threshold
    feature = f"get({_sql_array(features, 'int')}, node - {first})"
    threshold = f"get({_sql_array(thresholds, 'double')}, node - {first})"
    moved = rows.selectExpr("node", "x", "y", f"{feature} AS f", f"{threshold} AS t").where("f IS NOT NULL")
    return moved.selectExpr("node * 2 + if(x[f] <= t, 1, 2) AS node", "x", "y")


def _best_splits(rows: DataFrame, bins: str) -> list:
    """The best threshold of every node that has one: node, f, thr, nl, kl."""
    counts = rows.selectExpr("node", "y", "posexplode(x) AS (f, v)").groupBy("node", "f", "v").agg(F.expr("count(1) AS n"), F.expr("sum(y) AS k"))
    counts = counts.selectExpr("*", f"{_bin_sql('v', f'get({bins}, f)')} AS bin")
    # Totals of the bins below, of the whole node, and the next bin's first value: at most
    # VALUE_BINS rows for each node and feature, so they can be sent to all tasks.
    totals = counts.groupBy("node", "f", "bin").agg(F.expr("sum(n) AS n"), F.expr("sum(k) AS k"), F.expr("min(v) AS v"))
    whole = "PARTITION BY node, f"
    below = f"{whole} ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    totals = totals.selectExpr(
        "node", "f", "bin",
        f"coalesce(sum(n) OVER ({below}), 0) AS n_below", f"coalesce(sum(k) OVER ({below}), 0) AS k_below",
        f"sum(n) OVER ({whole}) AS all_n", f"sum(k) OVER ({whole}) AS all_k",
        f"lead(v) OVER ({whole} ORDER BY bin) AS next_bin_v",
    )
    inside = "PARTITION BY node, f, bin ORDER BY v"
    splits = counts.join(F.broadcast(totals), ["node", "f", "bin"]).selectExpr(
        "node", "f", "v", "all_n", "all_k",
        f"n_below + sum(n) OVER ({inside}) AS nl", f"k_below + sum(k) OVER ({inside}) AS kl",
        f"coalesce(lead(v) OVER ({inside}), next_bin_v) AS next_v",
    ).where("next_v IS NOT NULL")
    splits = splits.selectExpr("*", "all_n - nl AS nr", "all_k - kl AS kr")
    gain = (
        f"{_entropy_sql('all_n', 'all_k')} - nl / all_n * {_entropy_sql('nl', 'kl')}"
        f" - nr / all_n * {_entropy_sql('nr', 'kr')}"
    )
    splits = splits.selectExpr("node", "f", "(v + next_v) / 2 AS thr", "nl", "kl", f"{gain} AS gain")
    # Largest gain; on a tie the lower feature index, then the lower threshold.
    best = splits.groupBy("node").agg(F.expr("max_by(struct(f, thr, nl, kl), struct(gain, -f, -thr)) AS b"))
    return best.select("node", "b.*").collect()


def node_rules(tree: DecisionTree) -> dict[int, str]:
    """The path condition of every node, e.g. 'sex_code <= 0.5 AND age > 6.5'."""
    rules: dict[int, str] = {0: "(root)"}
    for node_id in sorted(tree.nodes):
        n = tree.nodes[node_id]
        if n.feature is None:
            continue
        name = tree.features[n.feature]
        base = "" if node_id == 0 else rules[node_id] + " AND "
        rules[n.left] = f"{base}{name} <= {n.threshold:.4f}"
        rules[n.right] = f"{base}{name} > {n.threshold:.4f}"
    return rules
