"""Toxicity grades and domain mixtures: accuracy on texts that weren't fitted, and odd rows."""

import random

import pytest

from ridgeline.llm import mixing, toxicity

# words made up for the test; each grade has some of its own
WORDS = {0: "meadow river lantern window", 1: "grumble snarl", 2: "gnash wrath"}
COMMON = "the of and to in that it was for on with as by at from".split()


def texts(grades, seed: int) -> list[tuple[str, int]]:
    """For each grade a text of common words with some that belong to the grade."""
    choose = random.Random(seed)
    return [(" ".join(choose.choices(COMMON, k=30) + choose.choices(WORDS[g].split(), k=6)), g) for g in grades]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(texts([0, 0, 0, 0, 1, 2] * 60, 1) + [(None, 0), ("no label", None)], "text string, label int")


def test_severity_of_unseen_texts(spark, labelled):
    held_out = spark.createDataFrame(texts([0, 0, 1, 2] * 25, 2), "text string, grade int")
    rows = toxicity.with_severity(held_out, labelled, "above").collect()
    assert all(r["above"][0] >= r["above"][1] for r in rows)
    assert sum((r["above"][0] >= 0.5) == (r["grade"] > 0) for r in rows) >= 0.95 * len(rows)
    severity = {g: [sum(r["above"]) for r in rows if r["grade"] == g] for g in range(3)}
    means = [sum(s) / len(s) for s in severity.values()]
    assert means == sorted(means)


def test_toxic_documents_go(spark, labelled):
    docs = [(i, text, "x") for i, (text, _) in enumerate(texts([0, 1, 2, 0], 3))] + [(None, None, "x"), (7, "", "x"), (7, "", "x")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, label string")
    kept = toxicity.without_toxic(docs, labelled)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [0, 3, 7, 7, None]
    assert toxicity.without_toxic(docs.limit(0), labelled).count() == 0
    assert toxicity.without_toxic(docs, labelled.limit(0)).count() == docs.count()


def test_mixture_reaches_its_targets(spark, labelled):
    domain = labelled.selectExpr("text", "case when label = 0 then 'calm' when label > 0 then 'angry' end as domain")
    docs = spark.createDataFrame(texts([0] * 300 + [1] * 100, 4), "text string, grade int")
    rows = mixing.mixed_to_targets(docs, domain, {"calm": 0.5, "angry": 0.5}).collect()
    assert all(r["rate"] >= 0 and abs(r["copies"] - r["rate"]) < 1 for r in rows)
    tokens = [sum(r["rate"] * len(r["text"].split()) * r["domains"][k] for r in rows) for k in range(2)]
    assert tokens[0] / sum(tokens) == pytest.approx(0.5, abs=0.01)
    angry = sum(r["copies"] for r in rows if r["grade"] == 1)
    assert angry / sum(r["copies"] for r in rows) == pytest.approx(0.5, abs=0.08)


@pytest.mark.parametrize("row_id", ["doc_id", None])
def test_copies_of_one_text_average_to_its_rate(spark, labelled, row_id):
    domain = labelled.selectExpr("text", "case when label = 0 then 'calm' when label > 0 then 'angry' end as domain")
    (hot, _), *others = texts([1] + [0] * 200, 6)
    docs = spark.createDataFrame(list(enumerate([hot] * 400 + [text for text, _ in others])), "doc_id bigint, text string")
    rows = [r for r in mixing.mixed_to_targets(docs, domain, {"calm": 0.6, "angry": 0.4}, row_id=row_id).collect() if r["text"] == hot]
    assert 0.2 < rows[0]["rate"] < 0.8
    assert sum(r["copies"] for r in rows) / len(rows) == pytest.approx(rows[0]["rate"], abs=0.1)


def test_mixture_of_odd_rows(spark, labelled):
    domain = labelled.selectExpr("text", "case when label = 0 then 'calm' when label = 1 then 'angry' else 'other' end as domain")
    docs = spark.createDataFrame([(None, None, 1.0), (1, "", 2.0), (1, "", 2.0), (2, "meadow " * 50_000, None)], "doc_id bigint, text string, rate double")
    found = mixing.mixed_to_targets(docs, domain, {"calm": 0.5, "angry": 0.5})
    assert found.columns == ["doc_id", "text", "domains", "rate", "copies"]
    assert found.where("rate >= 0 and copies >= 0").count() == 4
    assert mixing.mixed_to_targets(docs.limit(0), domain, {"calm": 1.0}).count() == 0
    assert mixing.mixed_to_targets(docs, domain.limit(0), {"calm": 0.5, "angry": 0.5}).count() == 4
