"""Association rules against all item sets of a small made-up table, and on the given tables."""

import random
from itertools import combinations

from ridgeline.operators.rules import liked_item_rules
from ridgeline.plans import ratings

RATINGS = "user_id bigint, item_id bigint, rating double"


def test_rules_of_all_item_sets(spark):
    rng = random.Random(3)
    rows = [(user, item, rng.choice([-1.0, 0.0, 2.0, 3.0])) for user in range(30) for item in range(7)]
    likes = {u: {i for v, i, rating in rows if v == u and rating > 0} for u in range(30)}
    likes = [items for items in likes.values() if items]

    def users(items):
        return sum(items <= own for own in likes)

    expected = []
    for size in range(2, 8):
        for items in combinations(range(7), size):
            for one in items if users(set(items)) >= 5 else ():
                left = set(items) - {one}
                confidence = users(set(items)) / users(left)
                if confidence >= 0.3:
                    expected.append((sorted(left), one, users(set(items)), round(confidence, 9), round(confidence / (users({one}) / len(likes)), 9)))
    found = liked_item_rules(spark.createDataFrame(rows, RATINGS)).collect()
    assert sorted((r[0], r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in found) == sorted(expected)


def test_nobody_likes_anything(spark):
    assert liked_item_rules(spark.createDataFrame([(1, 1, -1.0), (2, 1, None)], RATINGS)).count() == 0


def test_rules_of_the_tables(spark, tables_dir):
    assert all(r["n_users"] >= 5 and r["confidence"] >= 0.3 for r in ratings.liked_item_rules_job(spark, tables_dir).collect())
