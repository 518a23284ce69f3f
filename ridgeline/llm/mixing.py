"""Mix documents to target shares of domains that a classifier only knows with some probability.

A classifier fitted on labelled texts gives each document a probability for every domain. Each
document then gets a rate, the number of times it is to be used, such that the expected tokens of
the domains come as close to their targets as rates from 0 up allow. This is a least-squares
problem in as many unknowns as documents, solved by projected gradient steps from rate 1. In the
metric in which tokens count alike, a step changes a document's rate by its probabilities only, so
documents with equal (rounded) probabilities share their rate and are summed up before the rounds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.features import Sample, Steps, labelled_texts, scored
from ridgeline.session import materialize, read_table

SAMPLE = 12_000
FIT_ROUNDS, PENALTY = 300, 0.01
#: Domains of the labelled documents, with their shares of the tokens to aim at.
TARGETS = {"good": 0.9, "low_quality": 0.08, "toxic": 0.02}
ROUNDS = 60
#: Rounds end when every domain is this close to its target, or moves by less, as a share of all tokens.
CLOSE = 1e-4
#: Probabilities are rounded to so many places.
PLACES = 3


def fit_domains(sample: Sample, domains: int) -> np.ndarray:
    """Weights of a multinomial logistic regression, with a row per feature number and one for the bias."""
    weights, bias = np.zeros((len(sample.names), domains)), np.zeros(domains)
    truth = sample.labels[:, None] == np.arange(domains)
    step, step_bias = Steps(0.3), Steps(0.2)
    for _ in range(FIT_ROUNDS if len(truth) else 0):
        off = shares(np.column_stack([sample.sums(w) for w in weights.T]) + bias) - truth
        weights = step(weights, np.column_stack([sample.gradient(o) for o in off.T]) + PENALTY * weights)
        bias = step_bias(bias, off.sum(axis=0))
    return sample.spread(weights, bias)


def shares(scores: np.ndarray) -> np.ndarray:
    """Probabilities from scores, row by row."""
    exp = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


def rate_of(probabilities: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given steps: never below 0 at any of them."""
    if not steps:
        return F.lit(1.0)

    def down(step: Column) -> Column:
        return F.aggregate(F.zip_with(probabilities, step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x)

    return F.aggregate(F.array(*(F.array(*map(F.lit, step)) for step in steps)), F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - down(step)))


def fit_rates(docs: DataFrame, targets: list[float]) -> list[list[float]]:
    """Gradient steps that bring the domains to their shares of all tokens, from ``probabilities`` and ``tokens``.

    What the domains are off is weighed by the inverse of the tokens that they have together. So a
    step never overshoots, and is exact where no rate would fall below 0.
    """
    alike = materialize(docs.groupBy("probabilities").agg(F.sum("tokens").cast("double").alias("tokens")), "mixture")
    domains = range(len(targets))

    def totals(rate: Column) -> np.ndarray:
        return np.array([x or 0.0 for x in alike.agg(*(F.sum(rate * F.col("tokens") * F.col("probabilities")[k]) for k in domains)).first()])

    together = np.array([totals(F.col("probabilities")[k]) for k in domains])
    every = together.sum()
    steps: list[list[float]] = []
    before = np.full(len(targets), np.inf)
    while every and len(steps) < ROUNDS:
        now = totals(rate_of(F.col("probabilities"), steps))
        off = now - np.array(targets) * every
        if min(np.abs(off).max(), np.abs(now - before).max()) < CLOSE * every:
            break
        before = now
        steps.append([float(x) for x in np.linalg.solve(together + 1e-6 * every * np.eye(len(targets)), off)])
    return steps


def mixed_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, text: str = "text", sample: int = SAMPLE, names: tuple[str, str, str] = ("domains", "rate", "copies"), row_id: str | None = None) -> DataFrame:
    """``docs`` with the columns ``names``: domain probabilities, rate, and whole number of copies to use.

    These replace columns of ``docs`` with the same names. ``labelled`` has the columns text and
    domain; rows with another domain than those in ``targets`` are left out, and at most ``sample`` are
    used. The tokens of a text are its words. The copies are the rate rounded up or down at random, for
    each row by itself, so that they average to it also where many rows have the same text. The choice
    follows from the text and the column ``row_id``, which tells rows apart; without one, from the text
    and the row's place, which can differ from run to run. Null and empty texts have no tokens and get
    the rate of their probabilities. A domain of which there is too little can't reach its target; the
    others still come as close as they can.
    """
    domains, shares_ = list(targets), np.array(list(targets.values())) / sum(targets.values())
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    examples = Sample(labelled.select("text", F.when(label >= 0, label).alias("label")), sample)
    judged, rate, copies = names
    found = scored(docs.drop(*names), judged, fit_domains(examples, len(domains)), shares, text)
    place = "_".join(["place", *found.columns])
    found = found.withColumn(judged, F.transform(judged, lambda p: F.round(p, PLACES)))
    found = materialize(found.withColumn(place, F.col(row_id) if row_id else F.monotonically_increasing_id()), "judged")
    tokens = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))
    steps = fit_rates(found.select(F.col(judged).alias("probabilities"), tokens.alias("tokens")), [float(x) for x in shares_])
    chance = F.pmod(F.xxhash64(text, place, F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return found.withColumn(rate, rate_of(F.col(judged), steps)).withColumn(copies, F.floor(F.col(rate) + chance).cast("int")).drop(place)


def domain_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the labelled documents with their domain."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "good")
    found = labelled_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), domain, SAMPLE)
    return found.withColumnRenamed("label", "domain")


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability of each domain, its rate and the copies to use."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = mixed_to_targets(docs, domain_examples(spark, tables_dir), row_id="doc_id")
    return found.select("doc_id", *(F.get("domains", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(TARGETS)), "rate", "copies")
