"""Words of a text corpus: how often they occur, and which ones belong together.

Words are runs of letters and digits in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.text import kept_tokens
from ridgeline.session import materialize


def words_of(line: str) -> Column:
    return kept_tokens(F.col(line), stop_words=[])


def word_counts(lines: DataFrame) -> DataFrame:
    """word, n_occurrences and n_files, the paths whose lines hold it. ``lines`` has the columns path and line."""
    per_file = lines.select("path", F.explode(words_of("line")).alias("word")).groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.sum("n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_files"))


def collocations(lines: DataFrame, n: int = 100) -> DataFrame:
    """rank, first_word, second_word, n, score: the ``n`` pairs of neighboring words that are most beyond chance.

    The score is the log-likelihood ratio of the pair's 2x2 table, to three decimals; only pairs that are
    more frequent than their words suggest take part. Pairs don't cross lines.
    """
    words = lines.select(words_of("line").alias("words")).where("size(words) > 1")
    pairs = words.select(F.explode(F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("first_word"), F.expr("slice(words, 2, size(words) - 1)").alias("second_word"))).alias("pair"))
    counts = materialize(pairs.groupBy("pair.first_word", "pair.second_word").agg(F.count(F.lit(1)).alias("n")), "pairs")
    total = F.lit(float(counts.agg(F.sum("n")).first()[0] or 0))
    firsts = counts.groupBy("first_word").agg(F.sum("n").cast("double").alias("a"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").cast("double").alias("b"))
    both, a, b = F.col("n").cast("double"), F.col("a"), F.col("b")

    def cell(k: Column, row: Column, column: Column) -> Column:
        return F.when(k > 0, k * F.log(k * total / (row * column))).otherwise(0.0)

    ratio = cell(both, a, b) + cell(a - both, a, total - b) + cell(b - both, total - a, b) + cell(total - a - b + both, total - a, total - b)
    scored = counts.join(firsts, "first_word").join(seconds, "second_word").where(both * total > a * b)
    best = scored.select("first_word", "second_word", "n", F.round(2 * ratio, 3).alias("score"))
    order = [F.desc("score"), F.asc("first_word"), F.asc("second_word")]
    best = best.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first_word", "second_word", "n", "score")
