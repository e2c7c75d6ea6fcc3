"""Each job that has a SQL statement of its result, run on the small and the odd tables
and compared row for row with DuckDB running that statement over the same files."""

import datetime as dt
import math
import os

import duckdb
import pytest

from sparkfit.plans import flowers, housing, images, passengers, tumor

CASES = [
    (passengers.survival_rate_by_class, passengers.SURVIVAL_RATE_BY_CLASS_SQL),
    (passengers.survival_rate_by_voyage, passengers.SURVIVAL_RATE_BY_VOYAGE_SQL),
    (passengers.survival_rate_by_port, passengers.SURVIVAL_RATE_BY_PORT_SQL),
    (passengers.embarked_value_counts, passengers.EMBARKED_VALUE_COUNTS_SQL),
    (passengers.death_ratio_aligned, passengers.DEATH_RATIO_ALIGNED_SQL),
    (passengers.missing_embarkation_ports, passengers.MISSING_EMBARKATION_PORTS_SQL),
    (passengers.survival_rate_labels, passengers.SURVIVAL_RATE_LABELS_SQL),
    (passengers.mortality_by_sex, passengers.MORTALITY_BY_SEX_SQL),
    (passengers.survival_rule_accuracy, passengers.SURVIVAL_RULE_ACCURACY_SQL),
    (passengers.passenger_feature_select, passengers.PASSENGER_FEATURE_SELECT_SQL),
    (passengers.passengers_not_survived, passengers.PASSENGERS_NOT_SURVIVED_SQL),
    (passengers.passengers_drop_missing, passengers.PASSENGERS_DROP_MISSING_SQL),
    (passengers.latest_passenger_records, passengers.LATEST_PASSENGER_RECORDS_SQL),
    (passengers.impute_median_age_fare, passengers.IMPUTE_MEDIAN_AGE_FARE_SQL),
    (passengers.impute_mode_embarked, passengers.IMPUTE_MODE_EMBARKED_SQL),
    (passengers.fare_log1p, passengers.FARE_LOG1P_SQL),
    (passengers.sex_embarked_codes, passengers.SEX_EMBARKED_CODES_SQL),
    (passengers.sex_display_labels, passengers.SEX_DISPLAY_LABELS_SQL),
    (passengers.passenger_clean_features, passengers.PASSENGER_CLEAN_FEATURES_SQL),
    (passengers.passenger_holdout_split, passengers.PASSENGER_HOLDOUT_SPLIT_SQL),
    (passengers.leakfree_passenger_features, passengers.LEAKFREE_PASSENGER_FEATURES_SQL),
    (passengers.passenger_group_features, passengers.PASSENGER_GROUP_FEATURES_SQL),
    (passengers.passenger_arrival_delay, passengers.PASSENGER_ARRIVAL_DELAY_SQL),
    (passengers.passenger_record_history, passengers.PASSENGER_RECORD_HISTORY_SQL),
    (passengers.passenger_companion_outcomes, passengers.PASSENGER_COMPANION_OUTCOMES_SQL),
    (images.photo_dataset_build, images.PHOTO_DATASET_SQL),
    (housing.housing_feature_profile, housing.HOUSING_FEATURE_PROFILE_SQL),
    (images.photo_split_leaks, images.PHOTO_SPLIT_LEAKS_SQL),
    (housing.housing_holdout_split, housing.HOUSING_HOLDOUT_SPLIT_SQL),
    (tumor.tumor_feature_columns, tumor.TUMOR_FEATURE_COLUMNS_SQL),
    (tumor.tumor_holdout_split, tumor.TUMOR_HOLDOUT_SPLIT_SQL),
    (tumor.tumor_feature_scatter, tumor.TUMOR_FEATURE_SCATTER_SQL),
    (flowers.top_class_confidence, flowers.TOP_CLASS_CONFIDENCE_SQL),
    (flowers.softmax_cross_entropy, flowers.SOFTMAX_CROSS_ENTROPY_SQL),
    (images.image_folder_index, images.IMAGE_FOLDER_INDEX_SQL),
    (images.missing_image_classes, images.MISSING_IMAGE_CLASSES_SQL),
    (images.image_class_codes, images.IMAGE_CLASS_CODES_SQL),
    (images.image_validation_split, images.IMAGE_VALIDATION_SPLIT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(_norm(x) for x in r) for r in cur.fetchall()]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, data_root, which, job, sql):
    folder = os.path.join(data_root, which)
    df = job(spark, folder)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    cols, want = _duck(sql, folder)
    assert df.columns == cols
    assert _sorted(got) == _sorted(want)
