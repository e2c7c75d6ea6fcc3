"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.text import number_id


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    usable=None,
) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents: columns id, text, label.

    The choice depends on a hash of the id alone, so it is the same for every partitioning.
    ``usable`` may restrict the rows by a condition on the column ``id``.  Of repeated
    labels for one id the largest counts; null ids and labels are left out.
    """
    known = labels.select(number_id(labels, id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    if usable is not None:
        known = known.where(usable)
    chosen = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(number_id(docs, id_col).alias("id"), F.col(text_col).alias("text"))
    # At most max_rows pairs of numbers, so the broadcast is bounded.
    return texts.join(F.broadcast(chosen), "id")
