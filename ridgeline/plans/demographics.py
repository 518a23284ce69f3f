"""Baby-name and mortality jobs over ``name_records`` and ``death_records``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import demographics as ops
from ridgeline.session import materialize, read_table
from ridgeline.sources.records import deaths_scan, names_scan


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names_scan(read_table(spark, tables_dir, "name_records"))


def _deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_scan(read_table(spark, tables_dir, "death_records"))


def names_scan_job(spark, tables_dir):
    return _names(spark, tables_dir)


def births_by_year_job(spark, tables_dir):
    return ops.births_by_year(_names(spark, tables_dir))


def births_total_job(spark, tables_dir):
    return ops.births_total(_names(spark, tables_dir))


def distinct_names_job(spark, tables_dir):
    return ops.distinct_names(_names(spark, tables_dir))


def approx_distinct_names_job(spark, tables_dir):
    return ops.approx_distinct_names(_names(spark, tables_dir))


def rarest_female_name_job(spark, tables_dir):
    return ops.rarest_female_name(_names(spark, tables_dir), k=1)


def top_male_names_job(spark, tables_dir):
    return ops.top_male_names(_names(spark, tables_dir), k=10)


def top_state_job(spark, tables_dir):
    return ops.top_state(_names(spark, tables_dir), year=1946)


def name_share_by_year_job(spark, tables_dir):
    return ops.name_share_by_year(_names(spark, tables_dir), name="Mary")


def deaths_scan_job(spark, tables_dir):
    return _deaths(spark, tables_dir)


def deaths_in_month_job(spark, tables_dir):
    return ops.deaths_in_month(_deaths(spark, tables_dir), month=6, female=True)


def autopsy_count_job(spark, tables_dir):
    return ops.autopsy_count(_deaths(spark, tables_dir))


def accident_count_job(spark, tables_dir):
    return ops.accident_count(_deaths(spark, tables_dir))


def cohort_deaths_by_month_job(spark, tables_dir):
    return ops.cohort_deaths_by_month(_deaths(spark, tables_dir))


def distinct_ages_job(spark, tables_dir):
    return ops.distinct_ages(_deaths(spark, tables_dir))


def distinct_weekdays_job(spark, tables_dir):
    return ops.distinct_weekdays(_deaths(spark, tables_dir))


def peak_death_weekday_job(spark, tables_dir):
    return ops.peak_death_weekday(_deaths(spark, tables_dir), older_than=50)


def married_share_by_month_job(spark, tables_dir):
    return ops.married_share_by_month(_deaths(spark, tables_dir))


def leading_death_causes_job(spark, tables_dir):
    """Per age group and sex the ten most frequent causes of death, over all records that name one."""
    return ops.leading_death_causes(read_table(spark, tables_dir, "death_records"))


def cohort_monthly_profile_job(spark, tables_dir):
    return ops.cohort_monthly_profile(_deaths(spark, tables_dir))


def unisex_names_job(spark, tables_dir):
    return ops.unisex_names(_names(spark, tables_dir))


# Whole-job reports -------------------------------------------------------------------------

def _answers(question: str, df: DataFrame, key: str | None, value: str) -> DataFrame:
    """One question's answer rows as (question, key, value) text."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(
        F.lit(question).alias("question"),
        key_col.alias("key"),
        F.col(value).cast("string").alias("value"),
    )


def _report(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def names_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baby-name job as a whole: validate once, then answer seven questions.

    The validated records are written once to the shared folder, so every question reads
    them instead of re-parsing the input. Answers come back as (question, key, value) rows.
    """
    names = materialize(_names(spark, tables_dir))
    return _report([
        _answers("births_by_year", ops.births_by_year(names), "year", "births"),
        _answers("births_total", ops.births_total(names), None, "births"),
        _answers("distinct_names", ops.distinct_names(names), None, "n"),
        _answers("rarest_female_name", ops.rarest_female_name(names), "name", "births"),
        _answers("top_male_names", ops.top_male_names(names), "name", "births"),
        _answers("top_state", ops.top_state(names), "state", "births"),
        _answers("name_share_by_year", ops.name_share_by_year(names), "year", "share"),
    ])


def deaths_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mortality job as a whole: validate once, then answer eight questions."""
    deaths = materialize(_deaths(spark, tables_dir))
    return _report([
        _answers("female_deaths_in_june", ops.deaths_in_month(deaths), None, "n"),
        _answers("autopsies", ops.autopsy_count(deaths), None, "n"),
        _answers("accidents", ops.accident_count(deaths), None, "n"),
        _answers("cohort_deaths_by_month", ops.cohort_deaths_by_month(deaths), "month_of_death", "n"),
        _answers("distinct_ages", ops.distinct_ages(deaths), None, "n"),
        _answers("weekdays", ops.distinct_weekdays(deaths), "day_of_week_of_death", "day_of_week_of_death"),
        _answers("peak_weekday_of_older_men", ops.peak_death_weekday(deaths), "day_of_week_of_death", "n"),
        _answers("married_share_by_month", ops.married_share_by_month(deaths), "month_of_death", "share"),
    ])


# Reference SQL (DuckDB) over the input tables, used by the tests -------------------------

_VALID_NAMES = "(SELECT * FROM name_records WHERE id IS NOT NULL AND year IS NOT NULL AND births IS NOT NULL)"
_VALID_DEATHS = """(SELECT * FROM death_records WHERE month_of_death IS NOT NULL AND detail_age IS NOT NULL
                    AND day_of_week_of_death IS NOT NULL AND manner_of_death IS NOT NULL)"""

NAMES_SCAN_SQL = f"SELECT id, name, year, gender, state, births FROM {_VALID_NAMES}"
BIRTHS_BY_YEAR_SQL = f"SELECT year, CAST(SUM(births) AS BIGINT) AS births FROM {_VALID_NAMES} GROUP BY year"
BIRTHS_TOTAL_SQL = f"SELECT CAST(COALESCE(SUM(births), 0) AS BIGINT) AS births FROM {_VALID_NAMES}"
DISTINCT_NAMES_SQL = f"SELECT COUNT(DISTINCT name) AS n FROM {_VALID_NAMES}"
RAREST_FEMALE_NAME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY births, name) AS INTEGER) AS rank, name, births FROM (
  SELECT name, CAST(SUM(births) AS BIGINT) AS births FROM {_VALID_NAMES}
  WHERE gender IS NOT DISTINCT FROM 'F' GROUP BY name) QUALIFY rank <= 1
"""
TOP_MALE_NAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY births DESC, name) AS INTEGER) AS rank, name, births FROM (
  SELECT name, CAST(SUM(births) AS BIGINT) AS births FROM {_VALID_NAMES}
  WHERE gender IS DISTINCT FROM 'F' GROUP BY name) QUALIFY rank <= 10
"""
TOP_STATE_SQL = f"""
SELECT state, CAST(SUM(births) AS BIGINT) AS births FROM {_VALID_NAMES}
WHERE year = 1946 AND state IS NOT NULL GROUP BY state ORDER BY births DESC, state LIMIT 1
"""
NAME_SHARE_BY_YEAR_SQL = f"""
SELECT year, CAST(SUM(CASE WHEN name = 'Mary' THEN births END) AS DOUBLE) / CAST(SUM(births) AS DOUBLE) AS share
FROM {_VALID_NAMES} GROUP BY year HAVING SUM(CASE WHEN name = 'Mary' THEN births END) IS NOT NULL
"""

DEATHS_SCAN_SQL = f"""
SELECT record_id, month_of_death, sex, detail_age, marital_status, day_of_week_of_death,
       manner_of_death, autopsy FROM {_VALID_DEATHS}
"""
DEATHS_IN_MONTH_SQL = f"SELECT COUNT(*) AS n FROM {_VALID_DEATHS} WHERE month_of_death = 6 AND sex IS NOT DISTINCT FROM 'F'"
AUTOPSY_COUNT_SQL = f"SELECT COUNT(*) AS n FROM {_VALID_DEATHS} WHERE autopsy IS NOT DISTINCT FROM 'Y'"
ACCIDENT_COUNT_SQL = f"SELECT COUNT(*) AS n FROM {_VALID_DEATHS} WHERE manner_of_death = 1"
COHORT_DEATHS_BY_MONTH_SQL = f"""
SELECT month_of_death, COUNT(*) AS n FROM {_VALID_DEATHS}
WHERE detail_age BETWEEN 45 AND 65 AND sex IS DISTINCT FROM 'F' GROUP BY month_of_death
"""
DISTINCT_AGES_SQL = f"SELECT COUNT(DISTINCT detail_age) AS n FROM {_VALID_DEATHS}"
DISTINCT_WEEKDAYS_SQL = f"SELECT DISTINCT day_of_week_of_death FROM {_VALID_DEATHS}"
PEAK_DEATH_WEEKDAY_SQL = f"""
SELECT day_of_week_of_death, COUNT(*) AS n FROM {_VALID_DEATHS}
WHERE sex IS NOT DISTINCT FROM 'M' AND detail_age > 50
GROUP BY day_of_week_of_death ORDER BY n DESC, day_of_week_of_death LIMIT 1
"""
MARRIED_SHARE_BY_MONTH_SQL = f"""
SELECT month_of_death,
       CAST(COUNT(*) FILTER (WHERE marital_status IS NOT DISTINCT FROM 'M') AS DOUBLE) / COUNT(*) AS share
FROM {_VALID_DEATHS} WHERE sex IS NOT DISTINCT FROM 'M' AND detail_age BETWEEN 45 AND 65
GROUP BY month_of_death HAVING COUNT(*) FILTER (WHERE marital_status IS NOT DISTINCT FROM 'M') > 0
"""
COHORT_MONTHLY_PROFILE_SQL = f"""
SELECT month_of_death,
       COUNT(*) FILTER (WHERE sex IS DISTINCT FROM 'F') AS n_deaths,
       CASE WHEN COUNT(*) FILTER (WHERE sex IS NOT DISTINCT FROM 'M') > 0 THEN
         CAST(COUNT(*) FILTER (WHERE sex IS NOT DISTINCT FROM 'M' AND marital_status IS NOT DISTINCT FROM 'M') AS DOUBLE)
         / COUNT(*) FILTER (WHERE sex IS NOT DISTINCT FROM 'M') END AS married_share
FROM {_VALID_DEATHS} WHERE detail_age BETWEEN 45 AND 65 GROUP BY month_of_death
"""
UNISEX_NAMES_SQL = f"""
SELECT name, female_births, male_births, CAST(female_births AS DOUBLE) / (female_births + male_births) AS female_share
FROM (SELECT name, CAST(SUM(births) FILTER (WHERE gender = 'F') AS BIGINT) AS female_births,
             CAST(SUM(births) FILTER (WHERE gender = 'M') AS BIGINT) AS male_births
      FROM {_VALID_NAMES} GROUP BY name)
WHERE female_births IS NOT NULL AND male_births IS NOT NULL
"""

LEADING_DEATH_CAUSES_SQL = """
WITH c AS (SELECT age_recode_12, sex, substring(icd10_code, 1, 3) AS cause, COUNT(*) AS n_deaths FROM death_records
           WHERE age_recode_12 IS NOT NULL AND sex IS NOT NULL AND icd10_code <> '' GROUP BY ALL)
SELECT age_recode_12, sex, CAST(row_number() OVER (PARTITION BY age_recode_12, sex ORDER BY n_deaths DESC, cause) AS INTEGER) AS rank,
       cause, n_deaths, n_deaths / SUM(n_deaths) OVER (PARTITION BY age_recode_12, sex) AS share
FROM c QUALIFY rank <= 10
"""
