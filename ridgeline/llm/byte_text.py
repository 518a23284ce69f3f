"""Vectorised work on whole texts as UTF-8 bytes, for use inside Arrow batches.

A batch's text column is one byte array with an offset per row, so words, hashes and matches of
many texts are found by a few array operations. Rows are handled in pieces of bounded size; only
a single text longer than that makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: An odd factor of polynomial hashes modulo 2^64, and its inverse.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: One random-looking 64-bit value per byte, so that close bytes give unrelated hashes.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64)


class Texts(NamedTuple):
    """Texts back to back: row i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The column's bytes; null is an empty text."""
    column = pc.fill_null(column.cast(pa.binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, (offsets - offsets[0]).astype(np.int64))


def pieces(batch: pa.RecordBatch, column: str | int, size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Consecutive rows of the batch whose texts make up about ``size`` bytes, with these texts."""
    offsets = texts_of(batch.column(column)).offsets
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        part = batch.slice(start, end - start)
        yield part, texts_of(part.column(column))
        start = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the ranges [start, start + length), range after range."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted. For many whole numbers several times faster than np.unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def words_of(texts: Texts, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes with ``in_word``, and the words before each row."""
    if not len(texts.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts.offsets), np.int64)
    inside = in_word[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    before, after = np.append(False, inside), np.append(inside, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, texts.offsets)


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    table = np.full(n, base, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash sums of data[:i] for every i, from which any range's hash follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(FACTOR, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range [start, end); equal bytes give equal hashes wherever they stand."""
    return (sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one scramble that spreads nearby values over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))
