"""Statistical analysis jobs over the cleaned readings of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.calendar import filter_year
from velocast.functions.categories import KNOWN_LABELS, known_label
from velocast.operators import features as Fe
from velocast.operators import significance as S
from velocast.operators.cleaning import clean_complete_rows, complete_records, drop_missing
from velocast.operators.least_squares import linear_effects
from velocast.operators.sampling import train_test_split
from velocast.operators.versions import current_readings
from velocast.plans.sql_parts import YEAR_2017, with_current
from velocast.plans.tables import _COMPLETE
from velocast.session import stored
from velocast.sources.tables import RECORD_COLUMNS, demand_hours


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_complete_rows(current_readings(demand_hours(spark, tables_dir)))


def cleaned_with_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_readings(demand_hours(spark, tables_dir))
    return complete_records(cur).select(*RECORD_COLUMNS, "zone_id")


def demand_slopes(spark, tables_dir):
    """Slope, intercept and two-sided t test of demand on temp, humidity and windspeed."""
    return S.simple_regression(cleaned(spark, tables_dir))


def feature_f_scores(spark, tables_dir):
    """Univariate F statistic and p-value of demand on each feature."""
    return S.feature_f_scores(cleaned(spark, tables_dir))


def workingday_variance_test(spark, tables_dir):
    """One-sided F test: does demand vary more on non-working days?"""
    return S.variance_f_test(cleaned(spark, tables_dir))


def workingday_t_test(spark, tables_dir):
    """Pooled two-sample t test of mean demand, non-working minus working days."""
    return S.pooled_t_test(cleaned(spark, tables_dir))


def zone_demand_slopes(spark, tables_dir):
    """Per zone: slope, intercept and p-value of demand on each feature; null where either is constant."""
    out = S.simple_regression(cleaned_with_zone(spark, tables_dir), by=["zone_id"])
    tested = F.col("p_value").isNotNull()
    return out.withColumns({c: F.when(tested, F.col(c)) for c in ("slope", "intercept")}).drop("t_statistic")


def zone_workingday_tests(spark, tables_dir):
    """Per zone: variance F test and pooled t test of demand by workingday."""
    return S.two_group_tests(cleaned_with_zone(spark, tables_dir), by=["zone_id"])


def category_label_codes(spark, tables_dir):
    """Integer codes of season, holiday, workingday and weather by sorted stored label."""
    return Fe.label_codes(cleaned(spark, tables_dir))


CATEGORY_LABEL_CODES_SQL = with_current() + f""",
cl AS (SELECT * FROM cur WHERE {_COMPLETE}),
v AS (SELECT DISTINCT 'season' AS column_name, season AS value FROM cl
      UNION SELECT DISTINCT 'holiday', holiday FROM cl
      UNION SELECT DISTINCT 'workingday', workingday FROM cl
      UNION SELECT DISTINCT 'weather', weather FROM cl)
SELECT column_name, value,
       CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v
"""


def year_clean(spark: SparkSession, tables_dir: str, year: int = 2017) -> DataFrame:
    return filter_year(cleaned(spark, tables_dir), year)


def model_train_test_split(spark, tables_dir, year=2017, seed=42):
    """Seeded 70/30 split of one year's cleaned readings: id and 'train' or 'test'."""
    return train_test_split(stored(year_clean(spark, tables_dir, year).select("id"), "clean_ids"), "id", 0.3, seed)


def scaled_features(clean_all: DataFrame, year: int = 2017, seed: int = 42) -> DataFrame:
    """Split rows of the year with standardised measures and label codes, plus raw demand.

    The columns needed are stored once, as the split, the scaling and the codes all read them.
    """
    clean_all = stored(clean_all.select("id", "ts", "season", "weather", *Fe.FEATURE_MEASURES, "demand"), "clean_features")
    rows = filter_year(clean_all, year)
    split = train_test_split(rows, "id", 0.3, seed)
    scaled = Fe.standard_scale(split, Fe.FEATURE_MEASURES, F.col("split") == "train")
    codes = Fe.label_codes(clean_all, ["season", "weather"])
    coded = Fe.encode_labels(scaled, codes, ["season", "weather"])
    return coded.select(
        "id", "split", "temp_z", "humidity_z", "windspeed_z", "season_code", "weather_code", "demand",
    )


def train_scaled_features(spark, tables_dir, year=2017, seed=42):
    """Model features of one year: z-scored measures from train statistics, integer codes."""
    return scaled_features(cleaned(spark, tables_dir), year, seed).drop("demand")


def season_one_hot(spark, tables_dir, year=2017):
    """One-hot integer vector of the season label of each cleaned reading of the year."""
    rows = stored(year_clean(spark, tables_dir, year).select("id", "season"), "clean_seasons")
    return Fe.one_hot(rows, "season", "season_vector").select("id", "season", "season_vector")


SEASON_ONE_HOT_SQL = with_current(YEAR_2017) + f""",
cl AS (SELECT id, season FROM yr WHERE {_COMPLETE}),
codes AS (SELECT season, CAST(dense_rank() OVER (ORDER BY season) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT season FROM cl)),
k AS (SELECT count(*) AS k FROM codes)
SELECT id, cl.season,
       list_transform(range((SELECT k FROM k)), lambda i: CAST(CASE WHEN i = code THEN 1 ELSE 0 END AS INTEGER))
         AS season_vector
FROM cl JOIN codes USING (season)
"""


def demand_drivers(spark, tables_dir):
    """How much each weather and calendar column changes demand while the others are held fixed, over all years.

    Labels that differ from a known one only in case or outer white space count as that label; readings with
    other labels are left out.
    """
    mended = cleaned(spark, tables_dir).withColumns({c: known_label(c, labels) for c, labels in KNOWN_LABELS.items()})
    return linear_effects(drop_missing(mended, list(KNOWN_LABELS)), "demand", ["temp", "humidity", "windspeed"], list(KNOWN_LABELS))
