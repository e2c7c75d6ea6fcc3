"""Jobs over the passenger manifest: rates by group, cleaning, encoding and splits.

Every job reads ``<root>/passengers.parquet``.  Counting jobs are a single hash
aggregation with map-side combining, so the voyage that holds a tenth of all rows is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.functions import log1p_or_null, nan_to_null, percent_label, recode, require_columns
from sparkfit.operators.groups import event_rate_by_group, missing_values_per_group, value_counts
from sparkfit.operators.prepare import (
    apply_codes,
    apply_fills,
    approx_medians,
    build_dictionary,
    drop_missing,
    exact_medians,
    filter_equals,
    latest_by_key,
    mode_value,
    select_features,
)
from sparkfit.operators.ranking import rank_within
from sparkfit.operators.split import holdout_cut
from sparkfit.plans.common import holdout_sql
from sparkfit.session import read_table, work_path

log = logging.getLogger(__name__)

# Display labels for the stored sex values, matched exactly.
SEX_LABELS = {"male": "Nam", "female": "Nữ"}
# The seven model features in the order the decision tree uses them, then the label.
MODEL_FEATURES = ["pclass", "sex", "age", "sib_sp", "parch", "fare", "embarked"]
CODED_FEATURES = ["pclass", "sex_code", "age", "sib_sp", "parch", "fare", "embarked_code"]
LABEL = "survived"
# Ports every voyage is expected to call at.
REQUIRED_PORTS = ["C", "Q", "S"]
# Test share of the passenger holdout: the first ceil(n / 5) keys.
HOLDOUT_DEN = 5
SEED = 42


def passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers")


# ---------------------------------------------------------------- rates by group
def _survival_rate(df: DataFrame, group: str) -> DataFrame:
    require_columns(df, [group, LABEL])
    return event_rate_by_group(df, group, LABEL, F.col(LABEL) == 1)


def survival_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Passengers, survivors and survival percentage per ticket class."""
    return _survival_rate(passengers(spark, root), "pclass")


SURVIVAL_RATE_BY_CLASS_SQL = """
SELECT pclass, count(*) AS n_total,
       CAST(count_if(survived = 1) AS BIGINT) AS n_events,
       100.0::DOUBLE * count_if(survived = 1) / count(*) AS rate_pct
FROM passengers
WHERE pclass IS NOT NULL AND survived IS NOT NULL
GROUP BY pclass
"""


def survival_rate_by_voyage(spark: SparkSession, root: str) -> DataFrame:
    """The same rate per voyage; one voyage may hold a large share of the rows."""
    return _survival_rate(passengers(spark, root), "voyage_id")


SURVIVAL_RATE_BY_VOYAGE_SQL = SURVIVAL_RATE_BY_CLASS_SQL.replace("pclass", "voyage_id")


def survival_rate_by_port(spark: SparkSession, root: str) -> DataFrame:
    """The same rate per embarkation value exactly as stored."""
    return _survival_rate(passengers(spark, root), "embarked")


SURVIVAL_RATE_BY_PORT_SQL = SURVIVAL_RATE_BY_CLASS_SQL.replace("pclass", "embarked")


def survival_rate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Survival percentage per class written as a two-decimal label such as '38.40%'."""
    rates = survival_rate_by_class(spark, root)
    return rates.select("pclass", percent_label("n_events", "n_total").alias("rate_label"))


SURVIVAL_RATE_LABELS_SQL = """
WITH a AS (
  SELECT pclass, count(*) AS n, count_if(survived = 1) AS e
  FROM passengers WHERE pclass IS NOT NULL AND survived IS NOT NULL GROUP BY pclass),
u AS (SELECT pclass, (20000 * e + n) // (2 * n) AS units FROM a)
SELECT pclass, printf('%d.%02d%%', units // 100, units % 100) AS rate_label FROM u
"""


def embarked_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per stored embarkation value, largest first."""
    return value_counts(passengers(spark, root), "embarked")


EMBARKED_VALUE_COUNTS_SQL = """
SELECT embarked AS value, count(*) AS n FROM passengers
WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY n DESC, value
"""


def death_ratio_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Deaths over passengers per sex value; no deaths gives a NULL count and ratio.

    Numerator and denominator come from one aggregation, which is the aligned (full
    outer) division of the two keyed counts without a second scan or a join.
    """
    df = passengers(spark, root).where(F.col("sex").isNotNull() & F.col(LABEL).isNotNull())
    agg = df.groupBy("sex").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col(LABEL) == 0).cast("bigint").alias("_d"),
    )
    n_deaths = F.when(F.col("_d") > 0, F.col("_d"))
    return agg.select(
        "sex",
        n_deaths.alias("n_deaths"),
        "n_total",
        F.try_divide(F.lit(100.0) * n_deaths, F.col("n_total")).cast("double").alias("death_pct"),
    )


DEATH_RATIO_ALIGNED_SQL = """
WITH p AS (SELECT sex, survived FROM passengers WHERE sex IS NOT NULL AND survived IS NOT NULL),
den AS (SELECT sex, count(*) AS n_total FROM p GROUP BY sex),
num AS (SELECT sex, count(*) AS n_deaths FROM p WHERE survived = 0 GROUP BY sex)
SELECT coalesce(num.sex, den.sex) AS sex, CAST(num.n_deaths AS BIGINT) AS n_deaths,
       CAST(den.n_total AS BIGINT) AS n_total,
       CASE WHEN num.n_deaths IS NULL OR den.n_total IS NULL OR den.n_total = 0 THEN NULL
            ELSE 100.0::DOUBLE * num.n_deaths / den.n_total END AS death_pct
FROM num FULL OUTER JOIN den ON num.sex = den.sex
"""


def mortality_by_sex_from(df: DataFrame) -> DataFrame:
    """Deaths per display label ('Nam', 'Nữ'); empty unless both labels have rows.

    The check needs the two-row aggregate, which is collected (its size is bounded by
    the dictionary) and logged when a label is absent.
    """
    require_columns(df, [LABEL, "sex"])
    agg = event_rate_by_group(
        df, "sex", LABEL, F.col(LABEL) == 0, mapping=SEX_LABELS, group_alias="sex_label",
        events_name="n_deaths", rate_name="death_pct",
    )
    out = agg.select(
        "sex_label", "n_total", "n_deaths", "death_pct",
        percent_label("n_deaths", "n_total").alias("death_pct_label"),
    )
    rows = out.collect()
    spark = df.sparkSession
    if {r["sex_label"] for r in rows} != set(SEX_LABELS.values()):
        log.warning("mortality_by_sex: insufficient data, labels present: %s",
                    sorted(r["sex_label"] for r in rows))
        rows = []
    return spark.createDataFrame(rows, out.schema)


def mortality_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and death percentage per sex display label, requiring both labels."""
    return mortality_by_sex_from(passengers(spark, root))


MORTALITY_BY_SEX_SQL = """
WITH r AS (
  SELECT CASE sex WHEN 'male' THEN 'Nam' WHEN 'female' THEN 'Nữ' END AS sex_label, survived
  FROM passengers),
a AS (
  SELECT sex_label, count(*) AS n_total, CAST(count_if(survived = 0) AS BIGINT) AS n_deaths
  FROM r WHERE sex_label IS NOT NULL AND survived IS NOT NULL GROUP BY sex_label),
u AS (SELECT *, (20000 * n_deaths + n_total) // (2 * n_total) AS units FROM a)
SELECT sex_label, n_total, n_deaths, 100.0::DOUBLE * n_deaths / n_total AS death_pct,
       printf('%d.%02d%%', units // 100, units % 100) AS death_pct_label
FROM u WHERE (SELECT count(*) FROM a) = 2
"""


def missing_embarkation_ports(spark: SparkSession, root: str) -> DataFrame:
    """Per voyage, the expected ports (C, Q, S) where nobody embarked."""
    return missing_values_per_group(
        passengers(spark, root), "voyage_id", "embarked", REQUIRED_PORTS, value_name="port"
    )


MISSING_EMBARKATION_PORTS_SQL = """
WITH v AS (SELECT DISTINCT voyage_id FROM passengers),
p AS (SELECT unnest(['C', 'Q', 'S']) AS port)
SELECT v.voyage_id, p.port FROM v, p
WHERE NOT EXISTS (SELECT 1 FROM passengers x WHERE x.voyage_id = v.voyage_id AND x.embarked = p.port)
"""


def survival_rule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the baseline rule 'survived exactly when sex is female'."""
    df = passengers(spark, root).where(F.col(LABEL).isNotNull())
    pred = F.when(F.coalesce(F.col("sex") == "female", F.lit(False)), 1).otherwise(0)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred == F.col(LABEL)).cast("bigint").alias("n_correct"),
    )
    return agg.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n")))


SURVIVAL_RULE_ACCURACY_SQL = """
SELECT count(*) AS n,
       CAST(count_if((CASE WHEN sex = 'female' THEN 1 ELSE 0 END) = survived) AS BIGINT) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count_if((CASE WHEN sex = 'female' THEN 1 ELSE 0 END) = survived)::DOUBLE / count(*) END AS accuracy
FROM passengers WHERE survived IS NOT NULL
"""


# ---------------------------------------------------------------- row selection
def passenger_feature_select(spark: SparkSession, root: str) -> DataFrame:
    """Key, the seven model features in order and the label, after a presence check."""
    return select_features(passengers(spark, root), MODEL_FEATURES, LABEL, key="passenger_id")


PASSENGER_FEATURE_SELECT_SQL = """
SELECT passenger_id, pclass, sex, age, sib_sp, parch, fare, embarked, survived FROM passengers
"""


def passengers_not_survived(spark: SparkSession, root: str) -> DataFrame:
    """Passenger rows whose outcome is 0."""
    return filter_equals(passengers(spark, root), LABEL, 0)


PASSENGERS_NOT_SURVIVED_SQL = "SELECT * FROM passengers WHERE survived = 0"


def passengers_drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Passenger rows that have both sex and outcome."""
    return drop_missing(passengers(spark, root), ["sex", LABEL])


PASSENGERS_DROP_MISSING_SQL = "SELECT * FROM passengers WHERE sex IS NOT NULL AND survived IS NOT NULL"


def latest_records(df: DataFrame) -> DataFrame:
    """One current row per passenger: the version with the greatest recorded_at."""
    return latest_by_key(df, "passenger_id", "recorded_at")


def latest_passenger_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Collapse re-deliveries and corrections to one row per passenger and save it."""
    out = out or work_path(spark, "latest_passenger_records")
    latest_records(passengers(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LATEST_PASSENGER_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) AS rn
  FROM passengers) WHERE rn = 1
"""


def passenger_group_features(spark: SparkSession, root: str) -> DataFrame:
    """Title, deck, family size, travel group size and fare per person of each current passenger.

    A travel group is the current passengers with one ticket.  Groups are counted first and
    joined back, so a ticket shared by very many passengers is never gathered in one task.
    Passengers without a ticket form one group.
    """
    current = latest_passenger_records(spark, root)
    sizes = current.groupBy(F.col("ticket").alias("shared")).agg(F.count(F.lit(1)).alias("group_size"))
    # the text between the first comma and the first full stop after it
    title = F.regexp_replace(F.regexp_extract("name", r"^[^,]*,([^.]*)\.", 1), r"(?U)^\s+|\s+$", "")
    deck = F.regexp_extract("cabin", r"(?U)\S", 0)
    return current.join(sizes, current.ticket.eqNullSafe(F.col("shared"))).select(
        "passenger_id",
        F.nullif(title, F.lit("")).alias("title"),
        F.nullif(deck, F.lit("")).alias("deck"),
        (F.col("sib_sp") + F.col("parch") + 1).cast("int").alias("family_size"),
        "group_size",
        (nan_to_null("fare") / F.col("group_size")).alias("fare_per_person"),
    )


PASSENGER_GROUP_FEATURES_SQL = """
WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) AS rn
  FROM passengers) WHERE rn = 1)
SELECT passenger_id,
       nullif(trim(regexp_extract(name, '^[^,]*,([^.]*)\\.', 1)), '') AS title,
       nullif(left(ltrim(cabin), 1), '') AS deck,
       CAST(sib_sp + parch + 1 AS INTEGER) AS family_size,
       count(*) OVER (PARTITION BY ticket) AS group_size,
       CASE WHEN NOT isnan(fare) THEN fare / count(*) OVER (PARTITION BY ticket) END AS fare_per_person
FROM c
"""


def passenger_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per voyage, how many seconds after recording its rows were loaded.

    Percentiles are delays that occur: the one at rank ceil(p * n / 100).  Ranks come from a
    range-partitioned sort, so the voyage with the most rows spreads over many tasks.
    """
    delay = F.unix_micros("loaded_at") - F.unix_micros("recorded_at")
    rows = passengers(spark, root).select("voyage_id", delay.alias("delay"))
    ranked = rank_within(rows, ["voyage_id"], ["delay"], size_name="size")

    def seconds(micros) -> Column:
        return micros / F.lit(1e6)

    def percentile(p: int) -> Column:
        last = F.expr(f"(size * {p} + 99) div 100") - 1
        return seconds(F.max(F.when(F.col("rank") == last, F.col("delay")))).alias(f"p{p}_s")

    return ranked.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        seconds(F.min("delay")).alias("min_s"),
        seconds(F.sum("delay") / F.count("delay")).alias("mean_s"),
        percentile(50), percentile(95), percentile(99),
        seconds(F.max("delay")).alias("max_s"),
    )


PASSENGER_ARRIVAL_DELAY_SQL = """
WITH d AS (SELECT voyage_id, epoch_us(loaded_at) - epoch_us(recorded_at) AS us FROM passengers),
r AS (SELECT *, row_number() OVER (PARTITION BY voyage_id ORDER BY us) AS rk,
             count(*) OVER (PARTITION BY voyage_id) AS n FROM d)
SELECT voyage_id, count(*) AS n_rows, min(us) / 1e6 AS min_s, avg(us) / 1e6 AS mean_s,
       max(CASE WHEN rk = (50 * n + 99) // 100 THEN us END) / 1e6 AS p50_s,
       max(CASE WHEN rk = (95 * n + 99) // 100 THEN us END) / 1e6 AS p95_s,
       max(CASE WHEN rk = (99 * n + 99) // 100 THEN us END) / 1e6 AS p99_s,
       max(us) / 1e6 AS max_s
FROM r GROUP BY voyage_id
"""


# ---------------------------------------------------------------- cleaning
def impute_median_age_fare(spark: SparkSession, root: str) -> DataFrame:
    """Age and fare with NULL and NaN replaced by each column's exact median."""
    df = passengers(spark, root)
    fills = exact_medians(df, ["age", "fare"])
    return apply_fills(df.select("passenger_id", "recorded_at", "age", "fare"), fills)


IMPUTE_MEDIAN_AGE_FARE_SQL = """
WITH m AS (
  SELECT (SELECT median(age) FROM passengers WHERE age IS NOT NULL AND NOT isnan(age)) AS ma,
         (SELECT median(fare) FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare)) AS mf)
SELECT passenger_id, recorded_at,
       CASE WHEN age IS NULL OR isnan(age) THEN ma ELSE age END AS age,
       CASE WHEN fare IS NULL OR isnan(fare) THEN mf ELSE fare END AS fare
FROM passengers, m
"""


def approx_median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Like impute_median_age_fare with one-pass approximate medians (rank error 0.1%)."""
    df = passengers(spark, root)
    fills = approx_medians(df, ["age", "fare"])
    return apply_fills(df.select("passenger_id", "recorded_at", "age", "fare"), fills)


def impute_mode_embarked(spark: SparkSession, root: str) -> DataFrame:
    """Embarked with NULL replaced by the commonest stored value."""
    df = passengers(spark, root)
    return apply_fills(
        df.select("passenger_id", "recorded_at", "embarked"), {"embarked": mode_value(df, "embarked")}
    )


IMPUTE_MODE_EMBARKED_SQL = """
WITH m AS (SELECT embarked AS mode FROM passengers WHERE embarked IS NOT NULL
           GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)
SELECT passenger_id, recorded_at, coalesce(embarked, (SELECT mode FROM m)) AS embarked FROM passengers
"""


def fare_log1p(spark: SparkSession, root: str) -> DataFrame:
    """Fare and ln(1 + fare), NULL outside the domain."""
    return passengers(spark, root).select(
        "passenger_id", "recorded_at", "fare", log1p_or_null(nan_to_null("fare")).alias("log_fare")
    )


FARE_LOG1P_SQL = """
SELECT passenger_id, recorded_at, fare,
       CASE WHEN fare IS NULL OR isnan(fare) OR fare <= -1 THEN NULL ELSE ln(1 + fare) END AS log_fare
FROM passengers
"""


def sex_embarked_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code dictionaries for sex and embarked: sorted distinct values as 0..k-1."""
    return build_dictionary(passengers(spark, root), ["sex", "embarked"]).table


SEX_EMBARKED_CODES_SQL = """
WITH v AS (
  SELECT DISTINCT 'sex' AS column_name, sex AS value FROM passengers WHERE sex IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'embarked' AS column_name, embarked AS value FROM passengers WHERE embarked IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code,
       CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS n_values
FROM v
"""


def sex_display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sex as stored and its display label; unmapped values give NULL."""
    return passengers(spark, root).select(
        "passenger_id", "recorded_at", "sex", recode("sex", SEX_LABELS).alias("sex_label")
    )


SEX_DISPLAY_LABELS_SQL = """
SELECT passenger_id, recorded_at, sex,
       CASE sex WHEN 'male' THEN 'Nam' WHEN 'female' THEN 'Nữ' END AS sex_label
FROM passengers
"""


# ---------------------------------------------------------------- model features
def clean_features(
    df: DataFrame, fit_on: DataFrame | None = None, keys: Sequence[str] = ("passenger_id", "recorded_at")
) -> DataFrame:
    """``keys``, the seven numeric features and the label, with statistics learned on ``fit_on``.

    Age and fare gaps take the exact median, fare is then log-compressed, embarked gaps
    take the mode, and sex and embarked are replaced by dictionary codes (embarked codes
    built from the filled values).  Values absent from the dictionary get NULL.
    """
    src = fit_on if fit_on is not None else df
    fills = {**exact_medians(src, ["age", "fare"]), "embarked": mode_value(src, "embarked")}
    filled = apply_fills(df, fills)
    src_filled = apply_fills(src, {"embarked": fills["embarked"]})
    dictionary = build_dictionary(src_filled, ["sex", "embarked"])
    coded = apply_codes(filled, dictionary, {"sex": "sex_code", "embarked": "embarked_code"})
    return coded.select(
        *keys, "pclass", "sex_code",
        "age", "sib_sp", "parch",
        log1p_or_null("fare").alias("fare"),
        "embarked_code", LABEL,
    )


def passenger_clean_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean and encode all passengers (statistics over all rows) and save the table."""
    out = out or work_path(spark, "passenger_clean_features")
    clean_features(passengers(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_CLEAN_SQL_TEMPLATE = """
WITH src AS ({src}),
m AS (
  SELECT (SELECT median(age) FROM src WHERE age IS NOT NULL AND NOT isnan(age)) AS ma,
         (SELECT median(fare) FROM src WHERE fare IS NOT NULL AND NOT isnan(fare)) AS mf,
         (SELECT embarked FROM src WHERE embarked IS NOT NULL
          GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS me),
sd AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT sex AS value FROM src WHERE sex IS NOT NULL)),
ed AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT coalesce(embarked, (SELECT me FROM m)) AS value FROM src
             WHERE coalesce(embarked, (SELECT me FROM m)) IS NOT NULL)),
f AS (
  SELECT p.*, coalesce(p.embarked, m.me) AS emb_f,
         CASE WHEN p.age IS NULL OR isnan(p.age) THEN m.ma ELSE p.age END AS age_f,
         CASE WHEN p.fare IS NULL OR isnan(p.fare) THEN m.mf ELSE p.fare END AS fare_f
  FROM {rows} p, m)
SELECT f.passenger_id, f.recorded_at, f.pclass, sd.code AS sex_code, f.age_f AS age, f.sib_sp, f.parch,
       CASE WHEN f.fare_f IS NULL OR f.fare_f <= -1 THEN NULL ELSE ln(1 + f.fare_f) END AS fare,
       ed.code AS embarked_code, f.survived{extra}
FROM f LEFT JOIN sd ON f.sex = sd.value LEFT JOIN ed ON f.emb_f = ed.value
"""

PASSENGER_CLEAN_FEATURES_SQL = _CLEAN_SQL_TEMPLATE.format(
    src="SELECT * FROM passengers", rows="passengers", extra=""
)


def passenger_holdout(df: DataFrame):
    """The seeded 80/20 cut of passenger keys."""
    return holdout_cut(df, "passenger_id", HOLDOUT_DEN, SEED)


def passenger_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct passenger key with is_test (about 20% true)."""
    df = passengers(spark, root)
    cut = passenger_holdout(df)
    return df.select("passenger_id").distinct().select("passenger_id", cut.is_test().alias("is_test"))


PASSENGER_HOLDOUT_SPLIT_SQL = holdout_sql("passengers", "passenger_id", HOLDOUT_DEN)


def leakfree_features(df: DataFrame) -> DataFrame:
    """Features with fill values and dictionaries learned from training keys only."""
    cut = passenger_holdout(df)
    flagged = df.withColumn("is_test", cut.is_test())
    train = flagged.where(~F.col("is_test")).drop("is_test")
    return clean_features(flagged, fit_on=train).withColumn("is_test", cut.is_test())


def leakfree_passenger_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training-only statistics applied to every row, with the split flag; saved."""
    out = out or work_path(spark, "leakfree_passenger_features")
    leakfree_features(passengers(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LEAKFREE_PASSENGER_FEATURES_SQL = (
    "WITH split AS (" + PASSENGER_HOLDOUT_SPLIT_SQL + "), base AS ("
    + _CLEAN_SQL_TEMPLATE.format(
        src="SELECT p.* FROM passengers p JOIN split s USING (passenger_id) WHERE NOT s.is_test",
        rows="passengers",
        extra="",
    )
    + ") SELECT base.*, split.is_test FROM base JOIN split USING (passenger_id)"
)


# Columns whose corrections the record history lists.
HISTORY_COLUMNS = [
    "voyage_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch", "ticket", "fare", "cabin", "embarked",
]


def passenger_record_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of each passenger's record with its period and what it changed; saved.

    Rows with one passenger and recording time are copies.  A window holds the versions of
    one passenger, never more.
    """
    out = out or work_path(spark, "passenger_record_history")
    versions = passengers(spark, root).dropDuplicates(["passenger_id", "recorded_at"])
    order = Window.partitionBy("passenger_id").orderBy("recorded_at")
    before = F.lag(F.struct(*HISTORY_COLUMNS)).over(order)
    changed = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in HISTORY_COLUMNS]
    history = versions.select(
        "*",
        before.alias("before"),
        F.row_number().over(order).alias("version_no"),
        F.lead("recorded_at").over(order).alias("valid_to"),
    ).select(
        "passenger_id", "version_no", F.col("recorded_at").alias("valid_from"), "valid_to", "survived", "age", "fare",
        F.when(F.col("version_no") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed))).alias("changed"),
    )
    history.write.parquet(out)
    return spark.read.parquet(out)


PASSENGER_RECORD_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (passenger_id, recorded_at) * FROM passengers),
o AS (SELECT *, row_number() OVER w AS version_no, lead(recorded_at) OVER w AS valid_to,
             {", ".join(f"lag({c}) OVER w AS old_{c}" for c in HISTORY_COLUMNS)}
      FROM v WINDOW w AS (PARTITION BY passenger_id ORDER BY recorded_at))
SELECT passenger_id, CAST(version_no AS INTEGER) AS version_no, recorded_at AS valid_from, valid_to, survived, age, fare,
       CASE WHEN version_no = 1 THEN [] ELSE list_filter(
           [{", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in HISTORY_COLUMNS)}],
           lambda x: x IS NOT NULL) END AS changed
FROM o
"""


def passenger_companion_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How the others on each current passenger's ticket fared, as far as training may know.

    Tickets are counted first and joined back, so a ticket shared by very many passengers is
    never gathered in one task.  The passenger's own part is taken off afterwards.
    """
    cut = passenger_holdout(passengers(spark, root))
    current = latest_passenger_records(spark, root).select("passenger_id", "ticket", "survived", cut.is_test().alias("is_test"))
    known = (F.col("survived").isNotNull() & ~F.col("is_test")).cast("bigint")
    lived = F.when(known == 1, (F.col("survived") == 1).cast("bigint")).otherwise(0)
    rows = current.select("passenger_id", "ticket", "is_test", known.alias("known"), lived.alias("lived"))
    totals = rows.groupBy(F.col("ticket").alias("shared")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("known").alias("all_known"), F.sum("lived").alias("all_lived")
    )
    joined = rows.join(totals, rows.ticket.eqNullSafe(F.col("shared")))
    counts = joined.select(
        "passenger_id", "is_test", (F.col("n") - 1).alias("n_companions"),
        (F.col("all_known") - F.col("known")).alias("n_known"), (F.col("all_lived") - F.col("lived")).alias("n_survived"),
    )
    return counts.withColumn("survived_share", F.try_divide("n_survived", "n_known"))


PASSENGER_COMPANION_OUTCOMES_SQL = f"""
WITH split AS ({PASSENGER_HOLDOUT_SPLIT_SQL}),
c AS (SELECT passenger_id, ticket, survived, is_test FROM ({LATEST_PASSENGER_RECORDS_SQL}) JOIN split USING (passenger_id))
SELECT a.passenger_id, a.is_test, count(b.passenger_id) AS n_companions,
       count(b.survived) FILTER (NOT b.is_test) AS n_known,
       count(*) FILTER (b.survived = 1 AND NOT b.is_test) AS n_survived,
       n_survived / nullif(n_known, 0) AS survived_share
FROM c a LEFT JOIN c b ON a.ticket = b.ticket AND a.passenger_id <> b.passenger_id
GROUP BY ALL
"""
