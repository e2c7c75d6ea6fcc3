"""Session helpers: where shared work files go and how tables are read."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep progress write there, because every executor and
    the driver can reach it.  On a cluster the setting must be present.  Only a
    single-machine session (master ``local``) without it gets a fresh folder of its
    own, chosen once per application, since there every task shares one file system.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="run-")
    return _LOCAL_DIRS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder name under the shared folder for one run of a job."""
    return "/".join([shared_dir(spark), "sparkfit", *parts, uuid.uuid4().hex])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows saved as a table in the shared folder and read from there.

    For results that a job reads several times: they are computed once, hold no executor
    memory and outlive a lost executor.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python code on executors (Arrow batch functions) call this first.
    The package is zipped once per application in a temporary folder of the driver and added
    with ``addPyFile``, by which Spark sends it to the executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="run-"), "sparkfit.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("sparkfit", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


# Images that a Python worker decodes or resizes before it hands on the result.
IMAGE_BATCH_ROWS = 512


def image_batches(batches: Iterable, rows: int = IMAGE_BATCH_ROWS) -> Iterator:
    """Arrow batches cut to at most ``rows`` images.

    Spark bounds the bytes of the batches it sends; this bounds what decoding or resizing
    makes of them, without touching the session's settings.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
