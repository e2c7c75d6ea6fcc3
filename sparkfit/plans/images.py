"""Jobs over the labelled image collection: listing, decoding, quarantine, PNG
conversion, class dictionaries, splits, batches and model inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.functions import one_hot
from sparkfit.operators.images import augment_images, convert_photos_to_png, convert_to_png, model_inputs, stem_collisions
from sparkfit.operators.prepare import BROADCAST_DICTIONARY_ROWS
from sparkfit.operators.ranking import rank_within
from sparkfit.operators.split import class_holdout_split, epoch_batches
from sparkfit.session import read_table, stored, work_path
from sparkfit.sources.photos import decode_photos
from sparkfit.sources.staging import remove_staging, staging_folder
from sparkfit.sources.images import decode_all, decoded_images, folder_index, path_parts, unreadable_files

TRAIN, TEST = "Train", "Test"
# Extensions the training folder reader accepts, compared in lower case.
IMAGE_EXTENSIONS = ["jpg", "jpeg", "png"]
VALIDATION_DEN = 5
EPOCHS = 20
BATCH_SIZE = 32
SEED = 42
INPUT_SIZE = (100, 100)


def image_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def image_folder_index(spark: SparkSession, root: str) -> DataFrame:
    """path, split, label, file_name, stem, extension and length of every file."""
    return folder_index(image_files(spark, root))


IMAGE_FOLDER_INDEX_SQL = """
SELECT path, split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS label,
       regexp_extract(path, '[^/]*$') AS file_name,
       CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0
            THEN regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\\.[^.]*$', 1)
            ELSE regexp_extract(path, '[^/]*$') END AS stem,
       CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0
            THEN lower(regexp_extract(path, '[^.]*$')) ELSE '' END AS extension,
       length
FROM image_files
"""


def image_decode(spark: SparkSession, root: str) -> DataFrame:
    """Readable files as 3-channel 8-bit BGR pixels with their size."""
    return decoded_images(image_files(spark, root))


def image_corrupt_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that cannot be decoded, with reason 'empty' or 'undecodable'."""
    return unreadable_files(image_files(spark, root))


def image_stem_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Readable files whose PNG copies would share a name, with the one that is kept."""
    return stem_collisions(image_files(spark, root))


def image_png_conversion(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the PNG copy of the collection under ``out``/png and return its manifest."""
    out = out or work_path(spark, "image_png_conversion")
    return convert_to_png(image_files(spark, root), out + "/png", out + "/log")


def photo_png_conversion(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the PNG copy of the JPEG photos under ``out``/png and return its manifest."""
    out = out or work_path(spark, "photo_png_conversion")
    return convert_photos_to_png(read_table(spark, root, "photo_files"), out + "/png", out + "/log")


def photo_dataset_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label and split the JPEG photos, leaving out unreadable files, copies and contradictions.

    Files with equal bytes are one photo, kept under its smallest path unless its labels
    differ.  Per label the first fifth of the kept training files is for validation.  The
    kept photos are written to ``out``/photos with label and subset; the result lists
    every file with its status.
    """
    out = out or work_path(spark, "photo_dataset_build")
    files, landing = read_table(spark, root, "photo_files"), staging_folder(out + "/photos")
    parts = path_parts()
    decoded = decode_photos(files, landing).where("readable").select("path")
    named = files.select("path", parts["split"].alias("split"), parts["label"].alias("label"), F.sha2("content", 256).alias("photo"))
    named.join(decoded.withColumn("readable", F.lit(True)), "path", "left").write.parquet(out + "/log")
    remove_staging(landing)
    log = spark.read.parquet(out + "/log")

    readable = log.where("readable")
    photos = readable.groupBy("photo").agg(F.min("path").alias("first"), (F.min("label") != F.max("label")).alias("differs"))
    kept = readable.join(photos.where(~F.col("differs")).select(F.col("first").alias("path")), "path", "left_semi")
    train = class_holdout_split(kept.where(F.col("split") != TEST).select("path", "label"), "label", "path", VALIDATION_DEN)
    subsets = train.select("path", "subset").unionByName(kept.where(F.col("split") == TEST).select("path", F.lit("test").alias("subset")))
    subsets.write.parquet(out + "/subsets")
    subsets = spark.read.parquet(out + "/subsets")
    chosen = files.join(subsets, "path").select("path", parts["label"].alias("label"), "subset", "content")
    chosen.write.partitionBy("subset").parquet(out + "/photos")

    # Photos with contradictory labels are listed by photo; the rest needs no group at all.
    conflicts = photos.where("differs").select("photo", "differs")
    status = (
        F.when(F.col("readable").isNull(), "unreadable").when(F.col("differs"), "conflict")
        .when(F.col("subset").isNotNull(), "kept").otherwise("copy")
    )
    return log.join(subsets, "path", "left").join(conflicts, "photo", "left").select("path", "label", status.alias("status"), "subset")


PHOTO_DATASET_SQL = """
WITH readable AS (
    SELECT path, split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS label, content FROM photo_files
    WHERE octet_length(content) > 3 AND starts_with(hex(content), 'FFD8FF') AND ends_with(hex(content), 'FFD9')),
photos AS (SELECT *, min(path) OVER p AS first, min(label) OVER p <> max(label) OVER p AS differs FROM readable
           WINDOW p AS (PARTITION BY content)),
kept AS (SELECT path, split, row_number() OVER l AS place, count(*) OVER (PARTITION BY label, split = 'Test') AS n
         FROM photos WHERE path = first AND NOT differs WINDOW l AS (PARTITION BY label, split = 'Test' ORDER BY path))
SELECT f.path, split_part(f.path, '/', 2) AS label,
       CASE WHEN p.path IS NULL THEN 'unreadable' WHEN differs THEN 'conflict' WHEN k.path IS NULL THEN 'copy' ELSE 'kept' END AS status,
       CASE WHEN k.split = 'Test' THEN 'test' WHEN place <= n // 5 THEN 'validation' WHEN k.path IS NOT NULL THEN 'training' END AS subset
FROM photo_files f LEFT JOIN photos p ON p.path = f.path LEFT JOIN kept k ON k.path = f.path
"""


def image_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files and readable files per split and class folder."""
    dec = decode_all(image_files(spark, root)).select("path", "readable")
    parts = path_parts()
    return dec.groupBy(parts["split"].alias("split"), parts["label"].alias("label")).agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("readable").cast("bigint").alias("n_readable")
    )


def missing_image_classes(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary classes with no file in the Train or the Test folder."""
    classes = read_table(spark, root, "image_classes")
    required = classes.select(
        F.explode(F.array(F.lit(TRAIN), F.lit(TEST))).alias("split"), "class_id", "class_name"
    )
    parts = path_parts()
    present = image_files(spark, root).select(
        parts["split"].alias("split"), parts["label"].alias("class_name")
    ).distinct()
    return required.join(present, ["split", "class_name"], "left_anti").select("split", "class_id", "class_name")


MISSING_IMAGE_CLASSES_SQL = """
WITH r AS (SELECT s.split, c.class_id, c.class_name FROM image_classes c,
           (SELECT unnest(['Train', 'Test']) AS split) s)
SELECT split, class_id, class_name FROM r
WHERE NOT EXISTS (SELECT 1 FROM image_files f
                  WHERE split_part(f.path, '/', 1) = r.split AND split_part(f.path, '/', 2) = r.class_name)
"""


def class_codes(files: DataFrame) -> DataFrame:
    """label, label_id and num_classes for the sorted distinct class folders under Train."""
    parts = path_parts()
    labels = files.where(parts["split"] == TRAIN).select(parts["label"].alias("label")).distinct()
    ranked = rank_within(labels, [], ["label"], rank_name="label_id", size_name="num_classes")
    return ranked.select("label", F.col("label_id").cast("int"), F.col("num_classes").cast("int"))


def image_class_codes(spark: SparkSession, root: str) -> DataFrame:
    """Training class folders coded 0..k-1 in code-point order, with k."""
    return class_codes(image_files(spark, root))


IMAGE_CLASS_CODES_SQL = """
WITH l AS (SELECT DISTINCT split_part(path, '/', 2) AS label FROM image_files WHERE split_part(path, '/', 1) = 'Train')
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id,
       CAST(count(*) OVER () AS INTEGER) AS num_classes FROM l
"""


def with_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Join class codes on ``label``, broadcasting the dictionary when it is small."""
    n = codes.count()
    small = F.broadcast(codes) if n <= BROADCAST_DICTIONARY_ROWS else codes
    return df.join(small, "label", "left")


def image_class_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Every training file with its class code and a k-slot one-hot target."""
    files = image_files(spark, root)
    codes = stored(class_codes(files), "image_class_codes")
    k = codes.select(F.max("num_classes")).first()[0] or 0
    parts = path_parts()
    train = files.where(parts["split"] == TRAIN).select("path", parts["label"].alias("label"))
    coded = with_codes(train, codes)
    return coded.select("path", "label_id", one_hot("label_id", k).alias("target"))


def validation_split(files: DataFrame) -> DataFrame:
    """Train files with an image extension: per class, the first fifth by path is validation."""
    parts = path_parts()
    cand = files.where((parts["split"] == TRAIN) & parts["extension"].isin(IMAGE_EXTENSIONS)).select(
        "path", parts["label"].alias("label")
    )
    return class_holdout_split(cand, "label", "path", VALIDATION_DEN)


def image_validation_split(spark: SparkSession, root: str) -> DataFrame:
    """path, label and subset ('validation' or 'training') for training candidates."""
    return validation_split(image_files(spark, root)).select("path", "label", "subset")


IMAGE_VALIDATION_SPLIT_SQL = """
WITH c AS (SELECT path, split_part(path, '/', 2) AS label FROM image_files
           WHERE split_part(path, '/', 1) = 'Train'
             AND lower(regexp_extract(path, '[^.]*$')) IN ('jpg', 'jpeg', 'png')
             AND strpos(regexp_extract(path, '[^/]*$'), '.') > 0),
r AS (SELECT path, label, row_number() OVER (PARTITION BY label ORDER BY path) - 1 AS rk,
             count(*) OVER (PARTITION BY label) AS n FROM c)
SELECT path, label, CASE WHEN rk < n // 5 THEN 'validation' ELSE 'training' END AS subset FROM r
"""


def training_images(files: DataFrame) -> DataFrame:
    """Readable files of the 'training' subset: path, label, height, width, data."""
    subset = validation_split(files).where(F.col("subset") == "training").select("path")
    dec = decoded_images(files.join(subset, "path", "left_semi"))
    return dec


def image_epoch_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per epoch 1..20, a seeded permutation of the training images cut into batches of 32."""
    files = image_files(spark, root)
    readable = decode_all(files).where(F.col("readable")).select("path")
    subset = validation_split(files).where(F.col("subset") == "training").select("path")
    rows = subset.join(readable, "path", "left_semi")
    out = epoch_batches(rows, "path", EPOCHS, BATCH_SIZE, SEED)
    return out.select("path", F.col("epoch").cast("int"), "position", "batch")


def image_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Readable Train images as 100×100 RGB inputs in [0, 1] (nearest resize), with codes."""
    files = image_files(spark, root)
    parts = path_parts()
    dec = decoded_images(files.where(parts["split"] == TRAIN))
    coded = with_codes(dec, class_codes(files).select("label", "label_id"))
    inputs = model_inputs(coded, INPUT_SIZE, "nearest", keep=("label_id",))
    return inputs.select(
        "path", "label_id", F.lit(INPUT_SIZE[0]).alias("height"), F.lit(INPUT_SIZE[1]).alias("width"),
        F.lit(3).alias("channels"), "pixels",
    )


def image_scoring_input(spark: SparkSession, root: str) -> DataFrame:
    """Readable Test images as 100×100 RGB inputs in [0, 1] (bilinear resize)."""
    files = image_files(spark, root)
    parts = path_parts()
    dec = decoded_images(files.where(parts["split"] == TEST))
    return model_inputs(dec, INPUT_SIZE, "bilinear", keep=("label",)).select("path", "label", "pixels")


def image_augment(spark: SparkSession, root: str, epochs: int = EPOCHS) -> DataFrame:
    """Training images drawn anew per epoch: random rotation, shifts, shear, zoom and flip.

    Returns one row per (image, epoch) with the drawn parameters and the 100×100 RGB
    pixels in [0, 1].
    """
    files = image_files(spark, root)
    dec = training_images(files)
    return augment_images(dec, F.sequence(F.lit(1), F.lit(epochs)), SEED, INPUT_SIZE, keep=("label",))


def image_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Readable training images per class and the class's share of the training set."""
    files = image_files(spark, root)
    counts = training_images(files).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    joined = class_codes(files).select("label").join(counts, "label", "left")
    per_class = joined.select("label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_images"))
    # one row per class folder, so one task can hold them all
    total = F.sum("n_images").over(Window.partitionBy())
    return per_class.withColumn("share", F.try_divide("n_images", total))


def photo_split_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Photos filed under both splits, or under several classes, with all their paths.

    Files with equal bytes are one photo; empty files are left out.  Only a digest of the
    bytes is shuffled.  Photos that leak are found by counts first, so that paths are
    gathered for those alone.
    """
    parts = path_parts()
    files = read_table(spark, root, "photo_files").where(F.length("content") > 0).select(
        F.sha2("content", 256).alias("photo"), "path", parts["split"].alias("split"), parts["label"].alias("label")
    )
    leaks = files.groupBy("photo").agg(
        F.min("path").alias("first_path"),
        F.count_if(F.col("split") == TRAIN).cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == TEST).cast("bigint").alias("n_test"),
        F.min("label").alias("low"), F.max("label").alias("high"),
    ).where(((F.col("n_train") > 0) & (F.col("n_test") > 0)) | (F.col("low") != F.col("high")))
    listed = files.join(leaks.select("photo"), "photo", "left_semi").groupBy("photo").agg(
        F.array_sort(F.collect_set("label")).alias("labels"), F.array_sort(F.collect_list("path")).alias("paths")
    )
    return leaks.join(listed, "photo").select("first_path", "n_train", "n_test", "labels", "paths")


PHOTO_SPLIT_LEAKS_SQL = """
SELECT min(path) AS first_path,
       CAST(count_if(split_part(path, '/', 1) = 'Train') AS BIGINT) AS n_train,
       CAST(count_if(split_part(path, '/', 1) = 'Test') AS BIGINT) AS n_test,
       list_sort(list(DISTINCT split_part(path, '/', 2))) AS labels, list_sort(list(path)) AS paths
FROM photo_files WHERE octet_length(content) > 0 GROUP BY content
HAVING (n_train > 0 AND n_test > 0) OR len(labels) > 1
"""
