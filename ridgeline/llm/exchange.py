"""Find out which hash keys occur in several places, moving a few bytes per key.

Owners (blocks of rows) state their keys; the keys are cut into buckets by their leading bits and
meet there in packed form, and each owner gets back those of its keys that others have too. A row
per key would take several times the space and time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgeline.llm.byte_text import distinct

#: Keys that meet in one bucket, on average.
BUCKET_KEYS = 1 << 21
PACKED = "bucket int, owner bigint, keys binary"


def bucket_bits(keys: int) -> int:
    """Leading bits that cut so many keys into buckets of about ``BUCKET_KEYS``."""
    return max(4, int(np.ceil(np.log2(max(1, keys / BUCKET_KEYS)))))


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their differences, highest bytes first: these are mostly 0 and compress away."""
    return np.diff(keys, prepend=keys.dtype.type(0)).view(np.uint8).reshape(len(keys), -1).T[::-1].tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(parts[::-1].T).view(kind).ravel(), dtype=kind)


def by_bucket(owner: int, keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, bytes]]:
    """The owner's keys as one packed row per bucket; ``keys`` are sorted 64-bit values."""
    limits = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    for bucket, part in enumerate(np.split(keys, limits)):
        if len(part):
            yield bucket, owner, pack(part)


def packed_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    buckets, owners, keys = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(owners, pa.int64()), pa.array(keys, pa.binary())], ["bucket", "owner", "keys"])


def found_again(packed: DataFrame, earlier: bool = False, kind: type = np.uint64) -> DataFrame:
    """(owner, keys): for each owner those of its keys that occur more than once.

    With ``earlier``, those that an owner with a smaller number also has. ``kind`` is the keys'
    type before ``pack``. An owner has a row for each bucket in which there is such a key.
    """

    def meet(table: pa.Table) -> pa.Table:
        owners = table.column("owner").to_numpy()
        parts = [unpack(x.as_py(), kind) for x in table.column("keys")]
        number = np.repeat(np.arange(len(parts), dtype=np.uint32), [len(x) for x in parts])
        keys = np.concatenate(parts)
        if keys.dtype.itemsize == 4:  # one sort of key and place together is faster than sorting places by key
            both = np.sort(keys.astype(np.uint64) << np.uint64(32) | number)
            keys, number = (both >> np.uint64(32)).astype(kind), both.astype(np.uint32)
        else:
            order = np.argsort(keys)
            keys, number = keys[order], number[order]
        same = keys[1:] == keys[:-1]
        again = np.append(False, same) | np.append(same, False)
        keys, number = keys[again], number[again]
        if earlier and len(keys):
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            least = np.repeat(np.minimum.reduceat(owners[number], first), np.diff(np.append(first, len(keys))))
            keys, number = keys[owners[number] > least], number[owners[number] > least]
        order = np.argsort(number, kind="stable")
        keys, number = keys[order], number[order]
        first = np.flatnonzero(np.append(True, number[1:] != number[:-1])[: len(number)])
        bucket = table.column("bucket")[0].as_py()
        rows = [(bucket, int(owners[number[i]]), pack(distinct(part))) for i, part in zip(first, np.split(keys, first[1:]))]
        return pa.Table.from_batches([packed_batch(rows)])

    return packed.groupBy("bucket").applyInArrow(meet, PACKED)
