"""Group spelling variants: words one edit apart, found with a bit-sliced index of letter positions.

For every position and letter a bitset holds the vocabulary words with that letter there. A word is
compared with all others at once by going through its letters: one bitset follows the words without
an error so far, three more those with one letter replaced, added or left out, the latter two with
positions shifted by one.

Words one edit apart agree in their first or in their last half, so the vocabulary is dealt out by
halves, and each index only covers words that may be close.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import materialize, read_table

RUN = "[A-Za-zÀ-ÿ]+"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MIN_LENGTH = 6
MIN_COUNT = 5
#: One in so many words of a document loses a letter.
SLIP_EVERY = 199
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 18
#: Words that share an index, on average, and at most with one half in common.
INDEX_WORDS = 1 << 13
#: Words compared with an index at once.
BATCH = 512


def letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def word_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, slip_every: int | None = None) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` letters occurs, if ``min_count`` times or more.

    Words are runs of Latin letters, with A-Z in lower case. With ``slip_every``, about one in so many
    words of a document, chosen by the hash of its id and the word, has a letter left out: spelling
    errors to find in clean texts. A null id counts as an empty one, a null text has no words.
    """

    def count(batches):
        find, total = re.compile(RUN).findall, Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, n in Counter(find((value or "").translate(UPPER))).items():
                    if len(word) < min_length:
                        continue
                    if slip_every and (h := crc32(f"{'' if doc is None else doc}:{word}".encode())) % slip_every == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < min_length:
                            continue
                    total[word] += n
                if len(total) >= COUNTED_WORDS:
                    yield rows()
                    total.clear()
        yield rows()

    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def close_words(words: list[str], indexed: np.ndarray, length: int, first_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of indexed words one edit away, and the place of the first of them, or -1.

    All words have ``length`` letters or one more. Only words with the same first half are compared
    or, without ``first_half``, only others. Pairs of the longer words are left out.
    """
    width = length + 1
    sizes = np.array([len(w) for w in words])
    codes = np.zeros((len(words), width), np.uint32)
    for size in (length, width):
        rows = np.flatnonzero(sizes == size)
        if len(rows):
            codes[rows, :size] = letters("".join(words[i] for i in rows)).reshape(-1, size)
    alphabet, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(-1, width)

    def bitset(members: np.ndarray) -> np.ndarray:
        """Members along the last axis as bits, 64 to a number."""
        packed = np.packbits(members, axis=-1, bitorder="little")
        packed = np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)])
        return packed.view(np.uint64)

    # index[position][letter]: the indexed words with this letter at this position
    index = [bitset((codes[:, i] == np.arange(len(alphabet))[:, None]) & indexed) for i in range(width)]
    of_length = {size: bitset((sizes == size) & indexed) for size in (length, width)}
    half = length // 2

    counts, firsts = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for size in (length, width):
        for rows in np.array_split(asked := np.flatnonzero(sizes == size), len(asked) // BATCH + 1):
            if not len(rows):
                continue
            same = np.repeat(bitset(indexed)[None, :], len(rows), axis=0)
            replaced = left_out = np.zeros_like(same)
            added, same_half = same, same
            for i in range(size):
                here = index[i][codes[rows, i]]
                if size == length:
                    replaced = replaced & here | same & ~here
                    added = added & index[i + 1][codes[rows, i]] | same & here
                else:
                    left_out = (left_out & index[i - 1][codes[rows, i]] if i else left_out) | same
                same = same & here
                if i + 1 == half:
                    same_half = same
            near = replaced & of_length[length] | added & of_length[width] if size == length else left_out & of_length[length]
            near &= same_half if first_half else ~same_half
            counts[rows] = np.bitwise_count(near).sum(axis=1)
            word = (near != 0).argmax(axis=1)
            lowest = near[np.arange(len(rows)), word]
            place = word * 64 + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))
            firsts[rows] = np.where(lowest != 0, place, -1)
    return counts, firsts


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words one edit away each word has, and the most frequent of them.

    ``words`` holds different words of at least two letters and their frequency n. Words without a
    close one are left out; of equally frequent ones the smallest counts.
    """
    # pairs of lengths l, l or l, l + 1 meet under l, so a word of length l is listed under l and l - 1
    length = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("length")
    listed = words.select("word", "n", length).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first_half"))
    half = F.floor(F.col("length") / 2).cast("int")
    shared = F.when(F.col("first_half"), F.substring("word", F.lit(1), half)).otherwise(F.substring("word", F.char_length("word") - half + 1, half))
    listed = listed.withColumn("half", shared)
    # at most one in INDEX_WORDS of the listed words names a crowded half
    crowded = listed.groupBy("length", "first_half", "half").count().where(F.col("count") > INDEX_WORDS)
    crowded = crowded.select("length", "first_half", "half", F.ceil(F.col("count") / INDEX_WORDS).alias("parts"))
    listed = listed.join(crowded, ["length", "first_half", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    listed = listed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    listed = listed.withColumn("indexed", F.pmod(F.xxhash64("word"), "parts") == F.col("part"))
    indexes = 4 * words.count() // INDEX_WORDS + 1
    listed = listed.withColumn("index", F.pmod(F.xxhash64("length", "first_half", "half", "part"), F.lit(indexes)))

    def compare(table: pa.Table) -> pa.Table:
        frame = table.to_pandas().sort_values(["n", "word"], ascending=[False, True])
        found = []
        for (length, first_half, _), group in frame.groupby(["length", "first_half", "part"]):
            group = group.reset_index(drop=True)
            group["n_near"], best = close_words(group["word"].tolist(), group["indexed"].to_numpy(), length, first_half)
            group["near"], group["near_n"] = group["word"].to_numpy()[best], group["n"].to_numpy()[best]
            found.append(pa.Table.from_pandas(group.loc[group["n_near"] > 0, ["word", "n_near", "near", "near_n"]], schema, preserve_index=False))
        return pa.concat_tables(found)

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])
    listed = listed.select("index", "word", "n", "length", "first_half", "part", "indexed").repartition(indexes, "index")
    found = listed.groupBy("index").applyInArrow(compare, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", "best.near_n")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word: what it is probably a variant of.

    The form is the most frequent word one edit away, if at least ``ratio`` times as frequent; the root
    is the last word when forms are followed. ``words`` is as for ``near_words``.
    """
    words = materialize(words, "words")
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"))
    found = materialize(found, "words")
    # frequencies multiply along the way, so few rounds of doubling reach every root
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frequent word of the documents: its form and root, and the number of close words."""
    words = word_counts(read_table(spark, tables_dir, "documents"), slip_every=SLIP_EVERY)
    return spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
