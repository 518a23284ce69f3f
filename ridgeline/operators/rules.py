"""Association rules over the items that users like."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def liked_item_rules(ratings: DataFrame, support: float = 0.01, least_users: int = 5, confidence: float = 0.3) -> DataFrame:
    """(liked_items, also_liked, n_users, confidence, lift): who likes these items also likes that one.

    ``ratings`` has one row per user and item; a user likes what they rate above 0. A rule needs
    ``least_users`` users who like all its items, a share ``support`` of all users who like anything,
    and ``confidence`` that who likes the left side likes the right one. Frequent sets are found by
    parallel FP-growth, each group of items in its own task.
    """
    liked = ratings.where("rating > 0").groupBy("user_id").agg(F.collect_set("item_id").alias("items"))
    n_users = liked.count()
    if not n_users:
        return ratings.sparkSession.createDataFrame([], "liked_items array<bigint>, also_liked bigint, n_users bigint, confidence double, lift double")
    # half a user below the limit, so that rounding the share back to users can't miss it
    least = max(least_users, ceil(round(support * n_users, 9))) - 0.5
    rules = FPGrowth(itemsCol="items", minSupport=min(1.0, least / n_users), minConfidence=confidence).fit(liked).associationRules
    users = F.round(F.col("support") * n_users).cast("bigint")
    return rules.where(users > least).select(F.array_sort("antecedent").alias("liked_items"), F.get("consequent", F.lit(0)).alias("also_liked"), users.alias("n_users"), "confidence", "lift")
