"""Readers for the census-style record tables: baby names, deaths, items and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEATH_COLUMNS = [
    "record_id", "month_of_death", "sex", "detail_age", "marital_status",
    "day_of_week_of_death", "manner_of_death", "autopsy",
]


def names_scan(name_records: DataFrame) -> DataFrame:
    """Baby-name rows whose id, year and births parsed as integers, unchanged."""
    return name_records.filter(
        F.col("id").isNotNull() & F.col("year").isNotNull() & F.col("births").isNotNull()
    ).select("id", "name", "year", "gender", "state", "births")


def deaths_scan(death_records: DataFrame) -> DataFrame:
    """Death rows whose month, age, weekday and manner parsed, projected to the queried fields.

    Repeated records stay repeated: every job counts rows as they occur.
    """
    return death_records.filter(
        F.col("month_of_death").isNotNull()
        & F.col("detail_age").isNotNull()
        & F.col("day_of_week_of_death").isNotNull()
        & F.col("manner_of_death").isNotNull()
    ).select(*DEATH_COLUMNS)


def items_scan(item_texts: DataFrame) -> DataFrame:
    """One text per item: the body of the item's last record with its line breaks removed.

    ``max_by`` over the record number is a partial aggregate, so repeated ids cost one row per
    task before the shuffle.
    """
    last = item_texts.groupBy("item_id").agg(F.max_by("body", "record_no").alias("body"))
    return last.select("item_id", F.regexp_replace("body", r"\r\n|\r|\n", "").alias("text"))


def ratings_scan(user_ratings: DataFrame) -> DataFrame:
    """Effective ratings: per user and item the non-null rating with the latest ``rated_at``,
    the larger rating on a tie. Exact repeats change nothing; a re-rating replaces the old one."""
    latest = F.max(F.struct(F.col("rated_at"), F.col("rating")))
    return (
        user_ratings.filter(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(latest.alias("_latest"))
        .select("user_id", "item_id", F.col("_latest.rating").alias("rating"))
    )


def rating_triples(lines: DataFrame, sep: str = r"[\s,]+") -> DataFrame:
    """Parse text lines 'user item rating' (white space or commas between fields).

    Blank lines are skipped; a line whose three fields do not parse gives no row.
    """
    fields = F.split(F.trim(F.col("value")), sep)
    parsed = lines.filter(F.trim(F.col("value")) != "").select(
        F.get(fields, 0).try_cast("bigint").alias("user_id"),
        F.get(fields, 1).try_cast("bigint").alias("item_id"),
        F.get(fields, 2).try_cast("double").alias("rating"),
    )
    return parsed.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull())
