"""JPEG photos held as table cells, decoded by Spark's image source.

The image source reads files, so the photos are first written once to a staging folder on
shared storage, each under a digest of its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.session import ship_package
from sparkfit.sources.staging import put_all, staged_name

JPEG_START, JPEG_END = b"\xff\xd8\xff", b"\xff\xd9"


def decode_photos(files: DataFrame, folder: str) -> DataFrame:
    """Every photo of (path, content) with ``readable``, height, width, channels and ``data``.

    Pixels are rows of blue, green and red bytes, or one grey byte.  A photo cut short is
    not readable: its bytes must end with the end mark of a JPEG file, which the image
    source alone doesn't ask for.  Copies of the photos stay in ``folder``, which the
    caller removes.
    """
    spark = files.sparkSession
    ship_package(spark)
    named = files.select("path", staged_name(F.col("path")).alias("name"), "content")
    whole = (F.substring("content", 1, 3) == F.lit(JPEG_START)) & (F.substring("content", -2, 2) == F.lit(JPEG_END))
    landed = named.where(whole).select("name", "content").mapInArrow(put_all(folder), "name string").count()
    paths = named.select("path", "name")
    if landed:
        images = spark.read.format("image").option("recursiveFileLookup", "true").load(folder).select("image.*")
        decoded = images.where("height > 0").select(
            F.regexp_extract("origin", "[0-9a-f]{2}/[0-9a-f]{64}$", 0).alias("name"), "height", "width", F.col("nChannels").alias("channels"), "data"
        )
    else:
        decoded = spark.createDataFrame([], "name string, height int, width int, channels int, data binary")
    return paths.join(decoded, "name", "left").select("path", F.col("height").isNotNull().alias("readable"), "height", "width", "channels", "data")
