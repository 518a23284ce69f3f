"""Benchmark decontamination: find benchmark passages in a corpus with suffix arrays.

Documents are read in pieces of a few megabytes. For each piece the suffixes that could hold a
match are sorted into a suffix array, and the benchmark suffixes are looked up in it by binary
search, word by word: after ``window`` words the remaining range of the array lists all places of
that window. Suffixes that begin alike are looked up once, so a place in a text is found at most once
per window length, however many items share the passage. Places that follow each other are then
joined to the longest matches. The benchmark is the stated query set; it is sent to the tasks in
blocks of bounded size, one pass over the documents for each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.byte_text import LOWER, Texts, distinct, pieces, prefix_hashes, ragged, range_hashes, texts_of, words_of
from ridgeline.session import read_table

WINDOW = 10
BLOCK_BYTES = 8 << 20
#: a-z, 0-9 and every byte of a character beyond ASCII; texts are lower-cased before.
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Per document: its words, the longest matches as word ranges (``last`` excluded), and the items that they come from.
MATCH = T.StructType().add("first", T.IntegerType()).add("last", T.IntegerType())
FOUND = T.StructType().add("n_words", T.LongType()).add("matches", T.ArrayType(MATCH)).add("items", T.ArrayType(T.StringType()))


class Benchmark(NamedTuple):
    """Items as one sequence of word numbers (0 ends an item), and one suffix for each different window.

    ``follows`` holds the pairs of windows that follow each other in some item, and ``owners`` the
    number of the set of items that have a window: set i is members[set_offsets[i]:set_offsets[i + 1]].
    """

    hashes: np.ndarray
    word_bytes: np.ndarray
    word_offsets: np.ndarray
    sequence: np.ndarray
    suffixes: np.ndarray
    windows: np.ndarray
    follows: np.ndarray
    owners: np.ndarray
    members: np.ndarray
    set_offsets: np.ndarray
    names: list


def lowered(texts: Texts) -> Texts:
    return Texts(LOWER[texts.data], texts.offsets)


def window_numbers(sequence: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each window, the same for those with the same words."""
    number = np.zeros(len(places), np.int64)
    for depth in range(int(lengths.max(initial=0))):
        word = np.where(depth < lengths, sequence[np.minimum(places + depth, len(sequence) - 1)], 0)
        number = np.unique(number * (int(sequence.max()) + 1) + word, return_inverse=True)[1]
    return number


def index_benchmark(names: list, column: pa.Array, window: int) -> Benchmark:
    texts = lowered(texts_of(column))
    starts, ends, before = words_of(texts, IN_WORD)
    hashes, first, number = np.unique(range_hashes(prefix_hashes(texts.data), starts, ends), return_index=True, return_inverse=True)
    counts = np.diff(before)
    sequence = np.zeros(len(starts) + len(counts), np.int32)
    item_of = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(starts)) + item_of
    sequence[place] = number + 1
    left = np.repeat(before[1:], counts) - np.arange(len(starts))
    length = np.minimum(window, counts)[item_of]
    begins = left >= length
    lengths = ends[first] - starts[first]
    word_bytes = texts.data[ragged(starts[first], lengths)]
    places, windows, items = place[begins], length[begins], item_of[begins]
    window_of = window_numbers(sequence, places, windows)
    n_windows = int(window_of.max(initial=-1)) + 1
    next_ = np.flatnonzero(np.diff(places) == 1)
    follows = distinct(window_of[next_] * n_windows + window_of[next_ + 1])
    having = distinct(window_of * len(counts) + items)
    limits = np.searchsorted(having, np.arange(1, n_windows) * len(counts))
    sets: dict[bytes, int] = {}
    owners = np.array([sets.setdefault(x.tobytes(), len(sets)) for x in np.split(having % max(1, len(counts)), limits)][:n_windows], np.int64)
    members = [np.frombuffer(x, np.int64) for x in sets]
    representative = np.unique(window_of, return_index=True)[1]
    return Benchmark(
        hashes, word_bytes, np.append(0, np.cumsum(lengths)), sequence, places[representative], windows[representative],
        follows, owners, np.concatenate(members), np.append(0, np.cumsum([len(x) for x in members])), names,
    )


def word_numbers(texts: Texts, starts: np.ndarray, ends: np.ndarray, benchmark: Benchmark) -> np.ndarray:
    """The benchmark's number of each word, compared byte by byte, or 0."""
    if not len(benchmark.hashes):
        return np.zeros(len(starts), np.int32)
    hashes = range_hashes(prefix_hashes(texts.data), starts, ends)
    at = np.minimum(np.searchsorted(benchmark.hashes, hashes), len(benchmark.hashes) - 1)
    offsets = benchmark.word_offsets
    known = np.flatnonzero((benchmark.hashes[at] == hashes) & (offsets[at + 1] - offsets[at] == ends - starts))
    lengths = (ends - starts)[known]
    other = texts.data[ragged(starts[known], lengths)] != benchmark.word_bytes[ragged(offsets[at[known]], lengths)]
    numbers = np.zeros(len(starts), np.int32)
    if len(known):
        begins = np.cumsum(lengths) - lengths
        same = ~np.logical_or.reduceat(other, begins)
        numbers[known[same]] = at[known[same]] + 1
    return numbers


def suffix_array(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Places of non-zero entries, sorted by the words from there to the next 0 (prefix doubling)."""
    rank, step = sequence.astype(np.int64), 1
    while step < depth:
        later = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
        later[rank == 0] = 0
        rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + later, return_inverse=True)[1]
        rank[sequence == 0] = 0
        step *= 2
    order = np.argsort(rank, kind="stable")
    return order[sequence[order] > 0]


def narrow(array: np.ndarray, sequence: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray, after: bool) -> np.ndarray:
    """By binary search in array[low:high], the first suffix whose word at ``depth`` isn't below (or is after) ``word``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        value = sequence[np.minimum(array[np.minimum(middle, len(array) - 1)] + depth, len(sequence) - 1)]
        right = open_ & ((value <= word) if after else (value < word))
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def search(texts: Texts, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per row; (row, first word, word after the last) of every match; (row, item set) of the windows found."""
    texts = lowered(texts)
    starts, ends, before = words_of(texts, IN_WORD)
    counts = np.diff(before)
    row_ends = before[1:] + np.arange(1, len(counts) + 1)
    numbers = np.zeros(len(starts) + len(counts), np.int32)
    numbers[np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts)] = word_numbers(texts, starts, ends, benchmark)
    # runs of benchmark words shorter than every window can't match: leave them out, with a 0 after each other run
    breaks = np.flatnonzero(numbers == 0)
    lengths = np.diff(np.append(-1, breaks))
    long_enough = lengths > benchmark.windows.min(initial=1 << 30)
    places = ragged((breaks - lengths + 1)[long_enough], lengths[long_enough])
    sequence = numbers[places]
    array = suffix_array(sequence, int(benchmark.windows.max(initial=0)))
    suffix = np.arange(len(benchmark.suffixes)) if len(array) else np.zeros(0, np.int64)
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(array))
    found = [np.zeros((2, 0), np.int64)]
    depth = 0
    while len(suffix):
        word = benchmark.sequence[benchmark.suffixes[suffix] + depth]
        low = narrow(array, sequence, low, high, depth, word, False)
        high = narrow(array, sequence, low, high, depth, word, True)
        depth += 1
        whole = (low < high) & (benchmark.windows[suffix] == depth)
        n = (high - low)[whole]
        at = places[array[ragged(low[whole], n)]]
        found.append(np.stack([at, np.repeat(suffix[whole], n)]))
        going = (low < high) & ~whole
        suffix, low, high = suffix[going], low[going], high[going]
    at, window = np.concatenate(found, axis=1)
    length = benchmark.windows[window]
    row = np.searchsorted(row_ends, at, "right")
    n_sets = len(benchmark.set_offsets)
    owners = distinct(row * n_sets + benchmark.owners[window])
    # windows that follow each other in the text and in an item make up one match
    order = np.lexsort((at, length))
    at, window, length, row = at[order], window[order], length[order], row[order]
    joined = (np.diff(at) == 1) & np.isin(window[:-1] * len(benchmark.windows) + window[1:], benchmark.follows)
    first, last = np.flatnonzero(np.append(True, ~joined)[: len(at)]), np.flatnonzero(np.append(~joined, True)[: len(at)])
    row = row[first]
    row_start = np.append(0, row_ends)[row]
    return counts, np.stack([row, at[first] - row_start, at[last] + length[last] - row_start]), np.stack(np.divmod(owners, n_sets))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, output: str, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the column ``output``: the words of each text and its verbatim benchmark matches.

    A match has at least ``window`` words, or all words of a shorter item. A word is a run of ASCII
    letters, digits and characters beyond ASCII; A-Z equal a-z. A match goes on as long as some item
    goes on like the text after each window. A null or empty text has no words and no matches, and an
    item without words matches nothing. ``items`` lists every item with a window in the text once, and
    null for those with a null id. Repeated documents each get their matches.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    columns, schema = docs.columns, T.StructType([*docs.schema, T.StructField(output, FOUND)])
    kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("items", pa.list_(pa.string()))])
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        names, texts = table.column(0).to_pylist(), table.column(1)
        index = docs.sparkSession.sparkContext.broadcast(tuple(index_benchmark(names, pa.chunked_array(texts.chunks, texts.type).combine_chunks(), window)))

        def look_up(batches, index=index):
            items = Benchmark(*index.value)
            for batch in batches:
                for part, found in pieces(batch, text):
                    counts, ranges, owners = search(found, items)
                    before = part.column(output).to_pylist() if output in part.schema.names else [{"matches": [], "items": []} for _ in counts]
                    for r, first, last in ranges.T.tolist():
                        before[r]["matches"].append({"first": first, "last": last})
                    at = np.searchsorted(owners[0], np.arange(len(counts) + 1))
                    for r in np.flatnonzero(np.diff(at)).tolist():
                        sets = owners[1, at[r] : at[r + 1]]
                        starts = items.set_offsets[sets]
                        own = distinct(items.members[ragged(starts, items.set_offsets[sets + 1] - starts)])
                        before[r]["items"] = list(dict.fromkeys(before[r]["items"] + [items.names[i] for i in own]))
                    column = pa.array([{**x, "n_words": n} for n, x in zip(counts.tolist(), before)], kind)
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), column], [*columns, output])

        docs = docs.mapInArrow(look_up, schema)
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of ``docs``."""
    output = "_".join(["matches", *docs.columns])
    return benchmark_matches(docs, benchmark, output, text, window=window).where(F.size(f"`{output}`.matches") == 0).drop(output)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"), "found").select("doc_id", "found.*")
    # matches sorted by their first word: each adds the words after the last one covered so far
    covered = F.aggregate(
        F.array_sort("matches"),
        F.struct(F.lit(0).alias("to"), F.lit(0).cast("bigint").alias("n")),
        lambda sofar, m: F.struct(F.greatest(sofar["to"], m["last"]).alias("to"), (sofar["n"] + F.greatest(F.lit(0), m["last"] - F.greatest(sofar["to"], m["first"]))).alias("n")),
        lambda sofar: sofar["n"],
    )
    items = F.array_sort(F.array_compact("items"))
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["last"] - m["first"])), F.lit(0)).alias("longest_match"),
    )
