"""Cut a corpus into shards of nearly equal size without separating copies.

Equal texts form one group that stays together. Groups are ordered by the hash
of their text, and the order is cut into contiguous shards so that the largest
shard is as small as it can be: a binary search finds the smallest capacity
for which greedy filling needs no more than the wanted number of shards.

The driver never sees the groups. It works on sizes of hash ranges, at most a
few thousand at a time, and has only those ranges split further in which a cut
could fall, until every cut lies between two known groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import materialize

#: Each refinement looks at this many more bits of the hash.
BITS = 12
#: Rows numbered together by one task.
ROWS_PER_RUN = 50_000


def _fill(sizes: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """First cell of each shard after greedy filling; the last entry is the
    number of cells placed."""
    ends, starts = np.concatenate([[0], np.cumsum(sizes)]), [0]
    for _ in range(shards):
        starts.append(int(np.searchsorted(ends, ends[starts[-1]] + capacity, side="right")) - 1)
    return np.array(starts)


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity for which ``shards`` contiguous runs hold all items."""
    if not len(sizes):
        return 0
    low, high = max(int(sizes.max()), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if _fill(sizes, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def _cells(groups: DataFrame, bits: int, within: list[int], parent_bits: int) -> list[tuple[int, int, int, int]]:
    """``(first hash, last hash, size, bits)`` of hash ranges, for the ranges
    of ``parent_bits`` bits listed in ``within``, or for all."""
    if parent_bits:
        groups = groups.where(F.shiftright("place", 64 - parent_bits).isin(within))
    key = F.shiftright("place", 64 - bits) if bits < 64 else F.col("place")
    rows = groups.groupBy(key.alias("cell")).agg(F.min("place"), F.max("place"), F.sum("size")).collect()
    return [(r[1], r[2], r[3], bits) for r in rows]


def cut_points(groups: DataFrame, shards: int) -> list[int]:
    """First ``place`` of the second and each later shard. ``groups`` has
    ``place`` (bigint; equal places stay together) and ``size``."""
    cells = sorted(_cells(groups, BITS, [], 0))
    while cells:
        sizes = np.array([c[2] for c in cells], np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        high = smallest_capacity(sizes, shards)  # whole ranges can be placed, so groups can
        whole = [c[0] == c[1] for c in cells]
        low = max([-(-int(ends[-1]) // shards), *(int(s) for s, w in zip(sizes, whole) if w)])
        # Over all capacities between the two, cut k falls between these places.
        earliest, unclear = 0, set()
        for k in range(1, shards):
            reach = int(np.searchsorted(ends, ends[earliest] + low, side="right")) - 1
            latest = int(np.searchsorted(ends, min(k * high, int(ends[-1])), side="left"))
            unclear.update(i for i in range(max(reach, 0), min(latest + 1, len(cells))) if not whole[i])
            earliest = reach
        if not unclear:
            starts = _fill(sizes, high, shards)
            return [cells[i][0] if i < len(cells) else None for i in starts[1:-1]]
        kept = [c for i, c in enumerate(cells) if i not in unclear]
        for bits in {cells[i][3] for i in unclear}:
            within = [cells[i][0] >> (64 - bits) for i in unclear if cells[i][3] == bits]
            kept += _cells(groups, min(64, bits + BITS), within, bits)
        cells = sorted(kept)
    return []


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``shard`` (from 0) and ``slot``, the gapless number
    of the document in its shard (from 0).

    Equal texts share a shard; a NULL text counts as an empty one. Repeated rows
    and NULL ids are placed like any others; other columns are ignored. With
    fewer groups than shards, some shards stay empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = materialize(docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("place")), "sized-documents")
    shard = F.lit(0)
    for cut in cut_points(sized.select("place", "size"), shards):
        if cut is not None:
            shard = shard + (F.col("place") >= F.lit(cut)).cast("int")
    runs = max(1, sized.count() // ROWS_PER_RUN)
    # Documents of a shard are numbered in runs by id, so a large group of copies is split too.
    placed = sized.withColumn("shard", shard).withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "run").count() \
        .select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "place")
    return placed.withColumn("number", F.row_number().over(within) - 1).join(offsets, ["shard", "run"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("number") + F.col("offset")).cast("bigint").alias("slot"))
