"""The text corpus: a tree of files stored as (path, content bytes).

Only paths ending exactly in ``.txt`` take part (``.TXT`` and ``.txt.bak`` do not; hidden and
underscore names do). Bytes are decoded as Latin-1, one byte to one character. Lines end at
``\\r\\n``, ``\\n`` or ``\\r``; a terminator at the very end does not start another line and an
empty file has none. Each file is one row, so files are split in parallel and a very long
line stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\n|\r"


def _text_files(corpus_files: DataFrame, suffix: str) -> DataFrame:
    return corpus_files.filter(F.col("path").endswith(suffix)).select(
        "path", F.decode(F.col("content"), "ISO-8859-1").alias("text")
    )


def _lines(text: Column) -> Column:
    """The file's lines as an array (empty for an empty file)."""
    body = F.regexp_replace(text, r"(\r\n|\n|\r)\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))


def corpus_scan(corpus_files: DataFrame, suffix: str = ".txt") -> DataFrame:
    """One row per line: path, 1-based line_no, line (blank lines kept)."""
    files = _text_files(corpus_files, suffix)
    return files.select("path", F.posexplode(_lines(F.col("text"))).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def corpus_counts(corpus_files: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Number of matching files (empty ones included) and of their lines."""
    files = _text_files(corpus_files, suffix)
    return files.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum(F.size(_lines(F.col("text")))), F.lit(0)).cast("bigint").alias("n_lines"),
    )
