"""Prepare a training corpus: each stage works on what the one before it kept.

Toxic documents go, repeated runs of lines are deleted, one document of each group of
near-duplicates stays, documents with benchmark passages go, and what is left gets rates that bring
its domains to their target shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import decontamination, lines, mixing, simhash, toxicity
from ridgeline.session import materialize, read_table

#: Shares of the tokens that the mixture aims at.
MIXTURE = {"good": 0.92, "low_quality": 0.08}


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are more likely clean than toxic."""
    return toxicity.without_toxic(docs, toxicity.graded_examples(spark, tables_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the runs of lines that occur earlier in the corpus."""
    removed = "_".join(["removed", *docs.columns])
    kept = lines.without_repeated_lines(docs, removed)
    n_chars = F.when(F.size(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents to use, with their domain probabilities, rate and number of copies.

    Toxic documents are gone by now, so there is no share of them to aim at.
    """
    return mixing.mixed_to_targets(docs, mixing.domain_examples(spark, tables_dir), MIXTURE, row_id="doc_id").where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("domain mixture", mix_domains),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored and read again by the next one."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "corpus")
    return docs
