"""Baby-name and mortality questions over validated records.

Sex predicates differ by question, and each question keeps its own: "male" means "not exactly
'F'" for the top male names and the cohort counts (so NULL and other codes count), but "exactly
'M'" for the weekday peak and the married share.

Lookups of one table against another (a name's births against all births of the year, married
against all deaths of the month) are folded into a single conditional aggregation, so there is
no join and one shuffle per question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _is_female() -> Column:
    return F.col("gender").eqNullSafe("F")


# Baby names --------------------------------------------------------------------------------


def births_by_year(names: DataFrame) -> DataFrame:
    return (
        names.groupBy("year")
        .agg(F.sum(F.col("births").cast("bigint")).alias("births"))
        .orderBy(F.desc("births"), "year")
    )


def births_total(names: DataFrame) -> DataFrame:
    return names.agg(F.coalesce(F.sum(F.col("births").cast("bigint")), F.lit(0).cast("bigint")).alias("births"))


def distinct_names(names: DataFrame) -> DataFrame:
    return names.agg(F.countDistinct("name").alias("n"))


def approx_distinct_names(names: DataFrame, rsd: float = 0.01) -> DataFrame:
    return names.agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("n_estimate"))


def _ranked_name_sums(rows: DataFrame, k: int, ascending: bool) -> DataFrame:
    sums = rows.groupBy("name").agg(F.sum(F.col("births").cast("bigint")).alias("births"))
    order = [F.asc("births") if ascending else F.desc("births"), F.asc("name")]
    top = sums.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "name", "births"
    )


def rarest_female_name(names: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` female names with the fewest births over all years and states."""
    return _ranked_name_sums(names.filter(_is_female()), k, ascending=True)


def top_male_names(names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with the most births among rows not marked exactly 'F'."""
    return _ranked_name_sums(names.filter(~_is_female()), k, ascending=False)


def top_state(names: DataFrame, year: int = 1946) -> DataFrame:
    """The state with the most births in ``year`` (ties to the smaller state text)."""
    sums = (
        names.filter((F.col("year") == year) & F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.sum(F.col("births").cast("bigint")).alias("births"))
    )
    return sums.orderBy(F.desc("births"), F.asc("state")).limit(1)


def name_share_by_year(names: DataFrame, name: str = "Mary") -> DataFrame:
    """Per year, births carrying ``name`` (exact text) over all births that year."""
    births = F.col("births").cast("bigint")
    per_year = names.groupBy("year").agg(
        F.sum(F.when(F.col("name") == name, births)).alias("_named"),
        F.sum(births).alias("_all"),
    )
    return per_year.filter(F.col("_named").isNotNull()).select(
        "year", (F.col("_named").cast("double") / F.col("_all").cast("double")).alias("share")
    )


# Deaths ------------------------------------------------------------------------------------


def _sex_is(code: str) -> Column:
    return F.col("sex").eqNullSafe(code)


def deaths_in_month(deaths: DataFrame, month: int = 6, female: bool = True) -> DataFrame:
    """Deaths in ``month`` of rows with sex exactly 'F' (or, with ``female=False``, not 'F')."""
    sex = _sex_is("F") if female else ~_sex_is("F")
    return deaths.agg(F.count_if((F.col("month_of_death") == month) & sex).alias("n"))


def autopsy_count(deaths: DataFrame) -> DataFrame:
    return deaths.agg(F.count_if(F.col("autopsy").eqNullSafe("Y")).alias("n"))


def accident_count(deaths: DataFrame) -> DataFrame:
    return deaths.agg(F.count_if(F.col("manner_of_death") == 1).alias("n"))


def cohort_deaths_by_month(
    deaths: DataFrame, ages: tuple[int, int] = (45, 65), female: bool = False
) -> DataFrame:
    """Monthly deaths with raw age in ``ages`` (inclusive) and sex exactly / not exactly 'F'."""
    sex = _sex_is("F") if female else ~_sex_is("F")
    return (
        deaths.filter(F.col("detail_age").between(*ages) & sex)
        .groupBy("month_of_death")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("month_of_death")
    )


def distinct_ages(deaths: DataFrame) -> DataFrame:
    return deaths.agg(F.countDistinct("detail_age").alias("n"))


def distinct_weekdays(deaths: DataFrame) -> DataFrame:
    return deaths.select("day_of_week_of_death").distinct().orderBy("day_of_week_of_death")


def peak_death_weekday(deaths: DataFrame, older_than: int = 50) -> DataFrame:
    """The weekday code with the most deaths of men (sex exactly 'M') older than ``older_than``."""
    counts = (
        deaths.filter(_sex_is("M") & (F.col("detail_age") > older_than))
        .groupBy("day_of_week_of_death")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.orderBy(F.desc("n"), F.asc("day_of_week_of_death")).limit(1)


def married_share_by_month(deaths: DataFrame, ages: tuple[int, int] = (45, 65)) -> DataFrame:
    """Per month, the married fraction of male deaths with raw age in ``ages``."""
    per_month = (
        deaths.filter(_sex_is("M") & F.col("detail_age").between(*ages))
        .groupBy("month_of_death")
        .agg(
            F.count_if(F.col("marital_status").eqNullSafe("M")).alias("_married"),
            F.count(F.lit(1)).alias("_all"),
        )
    )
    return per_month.filter(F.col("_married") > 0).select(
        "month_of_death", (F.col("_married") / F.col("_all")).cast("double").alias("share")
    ).orderBy("month_of_death")


def cohort_monthly_profile(deaths: DataFrame, ages: tuple[int, int] = (45, 65)) -> DataFrame:
    """Per month of the age cohort: non-female deaths beside the married share of male deaths."""
    male = _sex_is("M")
    per_month = (
        deaths.filter(F.col("detail_age").between(*ages))
        .groupBy("month_of_death")
        .agg(
            F.count_if(~_sex_is("F")).alias("n_deaths"),
            F.count_if(male).alias("_men"),
            F.count_if(male & F.col("marital_status").eqNullSafe("M")).alias("_married"),
        )
    )
    return per_month.select(
        "month_of_death",
        "n_deaths",
        F.when(F.col("_men") > 0, F.col("_married") / F.col("_men")).cast("double").alias("married_share"),
    ).orderBy("month_of_death")


def unisex_names(names: DataFrame) -> DataFrame:
    """Names (exact text) recorded with both gender 'F' and 'M', with their births per gender
    and the female share of the two."""
    births = F.col("births").cast("bigint")
    per_name = names.groupBy("name").agg(
        F.sum(F.when(F.col("gender") == "F", births)).alias("female_births"),
        F.sum(F.when(F.col("gender") == "M", births)).alias("male_births"),
    )
    return per_name.filter(F.col("female_births").isNotNull() & F.col("male_births").isNotNull()).select(
        "name", "female_births", "male_births",
        (F.col("female_births") / (F.col("female_births") + F.col("male_births"))).alias("female_share"),
    )


def leading_death_causes(death_records: DataFrame, n: int = 10) -> DataFrame:
    """Per age group and sex the ``n`` most frequent causes (categories of ICD-10 codes) and their share of its deaths."""
    known = death_records.where("age_recode_12 IS NOT NULL AND sex IS NOT NULL AND icd10_code != ''")
    causes = known.groupBy("age_recode_12", "sex", F.substring("icd10_code", 1, 3).alias("cause")).agg(F.count(F.lit(1)).alias("n_deaths"))
    group = Window.partitionBy("age_recode_12", "sex")
    ranked = causes.select(
        "age_recode_12", "sex", F.row_number().over(group.orderBy(F.desc("n_deaths"), "cause")).alias("rank"),
        "cause", "n_deaths", (F.col("n_deaths") / F.sum("n_deaths").over(group)).alias("share"),
    )
    return ranked.where(F.col("rank") <= n)
