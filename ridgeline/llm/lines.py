"""Line deduplication by winnowing: delete runs of lines that occur earlier in the corpus.

A window is the shortest run of lines from some line on, or up to some line, that has ``min_words``
words. The smallest line hash of each window is its fingerprint, so two copies of a run with that
many words always share fingerprints. Positions with the same fingerprint are joined to the first of
them; the windows around a fingerprint reach to both sides of it, and those that equal the earlier
ones extend the match to its first and last line. What they cover is deleted. Lines become hashes at
once, so only these move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ridgeline.session import read_table

#: So few words that a single repeated line is found; shorter lines go as part of a longer run.
MIN_WORDS = 5


def _version(text: str):
    """Tells apart documents that share an id, or have none."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, version, removed): per document with repeated lines, their ranges (first, last), in order.

    A line is repeated if it lies in a run of lines of at least ``min_words`` words that also starts
    earlier: in a document with a smaller id (null first; equal ids by the text's hash) or above in
    the same one. Outer spaces of a line don't count, and blank lines neither break a run nor belong
    to one. Rows with the same id and text count as one document.
    """
    document = Window.partitionBy("doc_id", "version").orderBy("at")
    each = F.transform(F.split(F.col(text), "\n"), lambda line: F.struct(F.xxhash64(F.trim(line)).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words")))
    lines = docs.select(F.col(doc_id).alias("doc_id"), _version(text).alias("version"), F.posexplode(each).alias("at", "line"))
    lines = lines.select("doc_id", "version", "at", "line.*").where("words > 0")
    lines = lines.withColumn("above", F.lag("at").over(document)).where("above is null or above < at")
    lines = lines.withColumn("end", F.sum("words").over(document)).withColumn("start", F.col("end") - F.col("words"))

    onward = Window.partitionBy("doc_id", "version").orderBy("start").rangeBetween(0, min_words - 1)
    upward = Window.partitionBy("doc_id", "version").orderBy("end").rangeBetween(1 - min_words, 0)

    def run(window: WindowSpec, first: Column, last: Column, n: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), n.alias("n"), F.min("hash").over(window).alias("fingerprint"), F.xxhash64(F.collect_list("hash").over(window)).alias("run"))

    from_here = run(onward, F.col("at"), F.max("at").over(onward), F.max("end").over(onward) - F.col("start"))
    to_here = run(upward, F.min("at").over(upward), F.col("at"), F.col("end") - F.min("start").over(upward))
    windows = lines.select("doc_id", "version", "words", from_here.alias("from_here"), to_here.alias("to_here"))
    # without its last line, a window up to some line is too short if it is also one from its first line on
    other = F.when(F.col("to_here.n") - F.col("words") >= min_words, F.array("from_here", "to_here")).otherwise(F.array("from_here"))
    windows = windows.select("doc_id", "version", F.inline(other)).where(F.col("n") >= min_words)
    position = F.struct("doc_id", "version", "first")
    # joined by another key than grouped by, so that both sides are dealt out anew and a very common line can be split
    same = F.struct("fingerprint", "run")
    earliest = windows.groupBy("fingerprint", "run").agg(F.min(position).alias("earliest"), F.count("*").alias("times")).where("times > 1")
    earliest = earliest.select(same.alias("same"), "earliest")
    repeated = windows.withColumn("same", same).join(earliest, "same").where(position > F.col("earliest"))

    # overlapping and touching windows become one range
    before = Window.partitionBy("doc_id", "version").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id", "version").orderBy("first")
    apart = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    ranges = repeated.select("doc_id", "version", "first", "last", apart.cast("int").alias("apart")).withColumn("range", F.sum("apart").over(upto))
    ranges = ranges.groupBy("doc_id", "version", "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("removed"))


def without_repeated_lines(docs: DataFrame, removed: str, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that ``repeated_runs`` finds, and their ranges in the new column ``removed``.

    Null and empty texts stay as they are, and so do texts without repeated lines. A document of
    which nothing is left keeps its row, with an empty text.
    """
    runs = repeated_runs(docs, doc_id, text, min_words).select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.col("removed").alias("_removed"))
    joined = docs.join(runs, docs[doc_id].eqNullSafe(runs["_doc_id"]) & (_version(text) == runs["_version"]), "left")
    lines, ranges = F.split(docs[text], "\n"), runs["_removed"]

    def between(k):
        """The lines between one range and the next."""
        start = F.coalesce(F.get(ranges, k - 1)["last"] + 1, F.lit(0))
        return F.slice(lines, start + 1, F.coalesce(F.get(ranges, k)["first"], F.size(lines)) - start)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(ranges)), between)), "\n")
    columns = [F.when(ranges.isNull(), docs[text]).otherwise(kept).alias(c) if c == text else docs[c] for c in docs.columns]
    return joined.select(*columns, F.coalesce(ranges, F.array().cast("array<struct<first:int,last:int>>")).alias(removed))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them repeat earlier runs, and the text without these."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("bigint").alias("n_lines"))
    found = without_repeated_lines(docs, "removed")
    count = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select("doc_id", "n_lines", count.alias("n_removed"), "removed", "text")
