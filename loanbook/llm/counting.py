"""Counting hashes over a whole corpus.

Tasks send sorted, pre-counted hashes as packed arrays, dealt by the leading
bits of the hash. Each part of the hash range is then merged on its own, and
its size is bounded by the number of parts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "part int, hashes binary, counts binary"
#: Hashes that a task gathers before it sends them.
GATHERED = 1_000_000


def counted(hashes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order and how often each occurs."""
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    if counts is None:
        hashes = np.sort(hashes)
    else:
        order = np.argsort(hashes, kind="stable")
        hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    if counts is None:
        return hashes[first], np.diff(first, append=len(hashes))
    return hashes[first], np.add.reduceat(counts, first)


def packed(arrays: Iterable[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED`` for arrays of 64-bit hashes. A part is named by the
    leading bits; of the rest, 32 bits are kept, which is enough to tell hashes
    of one part apart for filters and sketches."""
    bits, waiting, size = parts.bit_length() - 1, [], 0

    def rows() -> pa.RecordBatch:
        keys, counts = counted(np.concatenate(waiting) >> np.uint64(32 - bits))
        edges = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
        filled = np.flatnonzero(np.diff(edges))
        low = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        counts = counts.astype(np.uint32)
        cut = [(low[edges[p]:edges[p + 1]], counts[edges[p]:edges[p + 1]]) for p in filled]
        # Counts are left out where every hash occurs once.
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), pa.array([a.tobytes() for a, _ in cut], pa.binary()),
             pa.array([b.tobytes() if (b > 1).any() else b"" for _, b in cut], pa.binary())],
            names=["part", "hashes", "counts"])

    for array in arrays:
        waiting.append(array)
        size += len(array)
        if size >= GATHERED:
            yield rows()
            waiting, size = [], 0
    if size:
        yield rows()


def merge_parts(rows: DataFrame, merge: Callable[[int, np.ndarray, np.ndarray], bytes]) -> DataFrame:
    """``part`` and ``result`` of ``merge(part, hashes, counts)`` for every
    part, with the part's distinct 32-bit hashes and their total counts."""
    def merged(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        hashes, counts = [], []
        for h, c in zip(table["hashes"], table["counts"]):
            hashes.append(np.frombuffer(h.as_buffer(), np.uint32))
            own = np.frombuffer(c.as_buffer(), np.uint32)
            counts.append(own if len(own) else np.ones(len(hashes[-1]), np.uint32))
        keys, totals = counted(np.concatenate(hashes), np.concatenate(counts).astype(np.int64))
        return pa.table({"part": pa.array([part], pa.int32()), "result": pa.array([merge(part, keys, totals)], pa.binary())})

    return rows.groupBy("part").applyInArrow(merged, "part int, result binary")


def frequency_table(rows: DataFrame, parts: int, cells: int) -> np.ndarray:
    """One byte for each of ``cells`` equal ranges of the hash: 0 if every hash
    in it occurs once, else a level that grows with the logarithm of the largest
    count. Its size does not depend on the number of hashes."""
    own = max(1, cells // parts)
    shift = np.uint32(32 - (own.bit_length() - 1))

    def levels(_: int, hashes: np.ndarray, counts: np.ndarray) -> bytes:
        table = np.zeros(own, np.uint8)
        often = counts > 1
        at = (hashes[often].astype(np.uint64) >> np.uint64(shift)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        if len(first):
            level = np.minimum(255, 8 * np.log2(counts[often])).astype(np.uint8)
            table[at[first]] = np.maximum.reduceat(level, first)
        return table.tobytes()

    table = np.zeros(own * parts, np.uint8)
    for row in merge_parts(rows, levels).toLocalIterator():
        table[row["part"] * own:(row["part"] + 1) * own] = np.frombuffer(row["result"], np.uint8)
    return table


def look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Levels of 64-bit hashes in a table from :func:`frequency_table`."""
    return table[hashes >> np.uint64(64 - (len(table).bit_length() - 1))]
