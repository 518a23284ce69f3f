"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

One weight per feature gives a text's score; ordered thresholds cut the scores into grades, so
P(grade > k) = 1 / (1 + exp(threshold_k - score)). The expected severity is the sum of these.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.features import Sample, Steps, labelled_texts, scored
from ridgeline.session import read_table

#: Labelled texts to fit on, at most.
SAMPLE = 12_000
#: 0 clean, 1 toxic, 2 toxic and of low quality.
GRADES = 3
ROUNDS = 400
PENALTY = 0.01


def fit_grades(sample: Sample, grades: int = GRADES) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and thresholds of the most likely model. Grades without a text get a threshold out of reach."""
    weights, cuts = np.zeros(len(sample.names)), np.arange(1.0, grades)
    cuts[sample.labels.max(initial=0) :] = 30
    if not len(sample.labels):
        return weights, cuts
    y, n = sample.labels, len(sample.labels)
    step, step_cuts = Steps(0.3), Steps(0.2)
    row = np.arange(n)
    for _ in range(ROUNDS):
        above = 1 / (1 + np.exp(np.clip(cuts - sample.sums(weights)[:, None], -30, 30)))
        above = np.column_stack([np.ones(n), above, np.zeros(n)])
        upper, lower = above[row, y], above[row, y + 1]
        likely = np.maximum(upper - lower, 1e-9)
        slope = np.column_stack([np.bincount(y, upper * (1 - upper) / likely, grades), np.bincount(y, lower * (1 - lower) / likely, grades)])
        weights = step(weights, sample.gradient(upper + lower - 1) + PENALTY * weights)
        cuts = step_cuts(cuts, slope[1:, 0] - slope[:-1, 1])
        cuts = np.maximum.accumulate(cuts + np.arange(len(cuts)) * 1e-3)
    return weights, cuts


def with_severity(docs: DataFrame, labelled: DataFrame, output: str, text: str = "text", sample: int = SAMPLE, grades: int = GRADES) -> DataFrame:
    """``docs`` with the array ``output``: for each grade above 0 the probability of at least it.

    ``labelled`` has the columns text and label (the grade); rows without a label are left out, and
    at most ``sample`` are used. Null, empty and blank texts are clean, with 0 for every grade.
    Without any labelled row every text is taken for clean.
    """
    examples = Sample(labelled, sample)
    weights, cuts = fit_grades(examples, grades)
    spread = examples.spread(np.repeat(weights[:, None], len(cuts), axis=1), -cuts)
    found = scored(docs, output, spread, lambda sums: 1 / (1 + np.exp(-np.clip(sums, -30, 30))), text)
    blank = F.array(*(F.lit(0.0) for _ in cuts))
    return found.withColumn(output, F.when(F.col(text).rlike(r"\S"), F.col(f"`{output}`")).otherwise(blank))


def graded_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the labelled documents with their toxicity grade."""
    grade = F.when(F.col("toxic") == 0, 0).when((F.col("toxic") == 1) & (F.col("quality") == 0), 2).when(F.col("toxic") == 1, 1)
    return labelled_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), grade, SAMPLE)


def without_toxic(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are more likely clean than not."""
    output = "_".join(["severity", *docs.columns])
    return with_severity(docs, labelled, output, text).where(F.get(f"`{output}`", F.lit(0)) < 0.5).drop(output)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the expected severity from 0 to 2, and whether it is more likely toxic than not."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_severity(docs, graded_examples(spark, tables_dir), "above")
    severity = F.aggregate("above", F.lit(0.0), lambda total, p: total + p)
    return found.select("doc_id", severity.alias("severity"), (F.get("above", F.lit(0)) >= 0.5).alias("toxic"))
