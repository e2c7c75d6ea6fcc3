"""House-value regression over census blocks.

Blocks are split 80/20 by a seeded hash of block_id, least squares is fitted on the
training rows, and test rows are scored and summarised.  The fit is one pass of
feature cross-products; scoring and metrics are narrow projections and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions import nan_to_null
from sparkfit.operators.metrics import regression_metrics, scatter_summary
from sparkfit.operators.models import LinearModel, feature_array, linear_regression_fit
from sparkfit.operators.split import holdout_cut
from sparkfit.plans.common import holdout_sql
from sparkfit.session import read_table, stored

# The eight block features, in model order, and the target.
FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup", "latitude", "longitude"]
LABEL = "med_house_value"
KEY = "block_id"
# Test share: the first ceil(n / 5) keys by seeded hash.
HOLDOUT_DEN = 5
SEED = 42
SCATTER_BINS = 50


def blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "housing_blocks")


def split_blocks(df: DataFrame) -> DataFrame:
    """Rows with complete features and label, flagged ``is_test`` by their key."""
    cut = holdout_cut(df, KEY, HOLDOUT_DEN, SEED)
    return df.withColumn("is_test", cut.is_test())


def _complete(df: DataFrame, with_label: bool = True) -> DataFrame:
    cond = F.lit(True)
    for c in FEATURES + ([LABEL] if with_label else []):
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_on_training(flagged: DataFrame) -> LinearModel:
    train = _complete(flagged.where(~F.col("is_test")))
    return linear_regression_fit(train, feature_array(train, FEATURES), LABEL, FEATURES)


def housing_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct block_id with is_test (the seeded 20% share)."""
    df = blocks(spark, root)
    cut = holdout_cut(df, KEY, HOLDOUT_DEN, SEED)
    return df.select(KEY).distinct().select(KEY, cut.is_test().alias("is_test"))


HOUSING_HOLDOUT_SPLIT_SQL = holdout_sql("housing_blocks", KEY, HOLDOUT_DEN)


def housing_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and one coefficient per feature, fitted on the training blocks."""
    return fit_on_training(split_blocks(blocks(spark, root))).table(spark)


def _predictions(flagged: DataFrame, model: LinearModel) -> DataFrame:
    test = _complete(flagged.where(F.col("is_test")), with_label=False)
    return test.select(
        KEY, LABEL, model.margin(feature_array(test, FEATURES)).alias("prediction")
    )


def housing_value_predictions(spark: SparkSession, root: str) -> DataFrame:
    """block_id, actual and predicted value for every complete test row."""
    flagged = stored(split_blocks(blocks(spark, root)), "housing_blocks")
    return _predictions(flagged, fit_on_training(flagged))


def housing_regression_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """n_train, n_test, mean squared error and R² on the test rows."""
    flagged = stored(_complete(split_blocks(blocks(spark, root))), "housing_blocks")
    model = fit_on_training(flagged)
    n_train = flagged.where(~F.col("is_test")).count()
    scored = _predictions(flagged, model)
    return regression_metrics(scored, LABEL, "prediction").select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "mse", "r2"
    )


def housing_prediction_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Counts per cell of a 50×50 grid of actual (x) against predicted (y) value."""
    preds = housing_value_predictions(spark, root)
    return scatter_summary(preds, LABEL, "prediction", bins=SCATTER_BINS)


def housing_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing values, minimum, maximum and mean of each block feature, in one pass."""
    df = blocks(spark, root)
    profiles = []
    for name in FEATURES:
        value = nan_to_null(name)
        profiles.append(F.struct(
            F.lit(name).alias("feature"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(value.isNull()).cast("bigint").alias("n_null"),
            F.min(value).alias("min_value"), F.max(value).alias("max_value"), F.avg(value).alias("mean_value"),
        ))
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


HOUSING_FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS n_rows,
       CAST(count_if({name} IS NULL OR isnan({name})) AS BIGINT) AS n_null,
       min({name}) FILTER (NOT isnan({name})) AS min_value, max({name}) FILTER (NOT isnan({name})) AS max_value,
       avg({name}) FILTER (NOT isnan({name})) AS mean_value FROM housing_blocks"""
    for name in FEATURES
)


EARTH_KM = 6371.0
NEAR_KM = 10.0


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the points (lat, lon) of two aliases."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half = F.sin((lat_a - lat_b) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((F.radians(f"{a}.lon") - F.radians(f"{b}.lon")) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def housing_neighbourhood_features(spark: SparkSession, root: str) -> DataFrame:
    """Rows, population, income and house value within 10 km of each block, itself left out.

    Coordinates have two decimals, so blocks share points about a kilometre apart.  Rows are
    summed by point first, and points are paired through cubes of 10 km in space: the pairs
    depend on the area covered, not on how many blocks a city has.  Test blocks' values and
    the block's own rows are never used.
    """
    rows = split_blocks(blocks(spark, root)).select(
        KEY, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), nan_to_null("population").alias("people"),
        nan_to_null("med_inc").alias("income"), F.when(~F.col("is_test"), nan_to_null(LABEL)).alias("value"),
    )
    measures = ["people", "income", "value"]
    sums = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        sums += [F.coalesce(F.sum(m), F.lit(0.0)).alias(m), F.count(m).alias(f"n_{m}")]
    names = ["n", *measures, *[f"n_{m}" for m in measures]]

    def near(left: DataFrame, right: DataFrame, on: list[str], keys: list[str], prefix: str) -> DataFrame:
        pairs = left.alias("a").join(right.alias("b"), on).where(_distance_km("a", "b") <= NEAR_KM)
        return pairs.groupBy(*[F.col(k if k in on else f"a.{k}").alias(f"_{k}") for k in keys]).agg(
            *[F.sum(f"b.{name}").alias(prefix + name) for name in names]
        )

    cube = [
        F.floor(EARTH_KM / NEAR_KM * side).alias(axis)
        for axis, side in (
            ("x", F.cos(F.radians("lat")) * F.cos(F.radians("lon"))),
            ("y", F.cos(F.radians("lat")) * F.sin(F.radians("lon"))),
            ("z", F.sin(F.radians("lat"))),
        )
    ]
    points = rows.groupBy("lat", "lon").agg(*sums).select("*", *cube)
    around = points.select("lat", "lon", "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    everyone = near(around, points, ["x", "y", "z"], ["lat", "lon"], "all_")
    own_points = rows.groupBy(KEY, "lat", "lon").agg(*sums)
    own = near(own_points, own_points, [KEY], [KEY, "lat", "lon"], "own_")

    places = [F.col("lat") == F.col("_lat"), F.col("lon") == F.col("_lon")]
    found = rows.select(KEY, "lat", "lon").join(everyone, places, "left").drop("_lat", "_lon")
    found = found.join(own, [F.col(KEY) == F.col(f"_{KEY}"), *places], "left")

    def others(name: str) -> Column:
        return F.coalesce(F.col(f"all_{name}") - F.col(f"own_{name}"), F.lit(0))

    def mean(name: str) -> Column:
        return F.try_divide(others(name), others(f"n_{name}"))

    return found.select(
        KEY, others("n").cast("bigint").alias("n_near"), F.when(others("n_people") > 0, others("people")).alias("near_population"),
        mean("income").alias("near_income"), mean("value").alias("near_value"),
    )


HOUSING_NEIGHBOURHOOD_SQL = f"""
WITH split AS ({HOUSING_HOLDOUT_SPLIT_SQL}),
r AS (SELECT row_number() OVER () AS row_id, block_id, radians(latitude) AS lat, radians(longitude) AS lon, is_test,
             CASE WHEN NOT isnan(population) THEN population END AS people, med_inc, med_house_value
      FROM housing_blocks JOIN split USING (block_id))
SELECT a.block_id, count(b.block_id) AS n_near, sum(b.people) AS near_population, avg(b.med_inc) AS near_income,
       avg(b.med_house_value) FILTER (NOT b.is_test) AS near_value
FROM r a LEFT JOIN r b ON a.block_id <> b.block_id AND 2 * {EARTH_KM} * asin(least(1, sqrt(
    sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= {NEAR_KM}
GROUP BY a.row_id, a.block_id
"""
