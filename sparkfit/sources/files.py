"""Readers for data kept as files on shared storage rather than as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkfit.sources.csv_records import csv_records
from sparkfit.sources.manifests import NUMBER, to_integer

# Field texts read as missing in CSV files.
CSV_MISSING = ["", "NA"]


def csv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header line, double-quoted fields and ``""`` as a quote.

    A line break inside quotes belongs to its field.  Empty fields and ``NA`` are missing.
    All files have the first one's header.  Without ``schema`` each column is given the
    narrowest of integer, double or text that all its values fit, decided by one
    aggregation over the data (not by the first rows).
    """
    names = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns
    fields = csv_records(spark, path)
    if schema is not None:
        types = StructType.fromDDL(schema)
        value = [F.get("fields", F.lit(i)) for i in range(len(types))]
        return fields.select(*[F.when(~v.isin(CSV_MISSING), v).cast(t.dataType).alias(t.name) for v, t in zip(value, types)])
    value = [F.get("fields", F.lit(i)) for i in range(len(names))]
    cleaned = fields.select(*[F.when(~v.isin(CSV_MISSING), v).alias(name) for v, name in zip(value, names)])
    checks = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        checks.append(F.bool_and(col.isNull() | col.rlike(NUMBER)).alias(f"d_{c}"))
        checks.append(F.bool_and(col.isNull() | to_integer(col, "bigint").isNotNull()).alias(f"i_{c}"))
    fits = cleaned.agg(*checks).first()
    out = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        if fits[f"i_{c}"]:
            out.append(to_integer(col, "bigint").alias(c))
        elif fits[f"d_{c}"]:
            out.append(col.try_cast("double").alias(c))
        else:
            out.append(col.alias(c))
    return cleaned.select(*out)


def image_folder_scan(spark: SparkSession, root: str) -> DataFrame:
    """List an image collection stored as ``<root>/<split>/<class>/<file>``.

    Returns the collection table: ``path`` relative to ``root`` (split/class/file, folder
    names kept as written), ``length``, ``modification_time`` and ``content``.  Spark's
    binary-file source lists the folders on the executors; note that it skips empty
    files and names starting with '_' or '.'.
    """
    base = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    rel = F.regexp_extract(F.col("path"), r"([^/]+/[^/]+/[^/]+)$", 1)
    return files.select(
        rel.alias("path"), F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modification_time"), "content",
    )
