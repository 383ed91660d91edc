"""Near copies by SimHash fingerprints of 64 bits.

Fingerprints that differ in at most four bits differ in at most four of their
eight bytes, so at least four bytes are the same at the same position. An
inverted index by byte positions brings such fingerprints together: its lists
are named by the values at one or more positions, chosen so that every four of
the eight positions hold one of the choices. The more fingerprints there are,
the more positions name a list, so lists stay short at every size.

Within a list the shared positional bytes of each pair are tallied; pairs that
reach the guaranteed number are verified bit by bit. Equal fingerprints are one
entry, however many documents have them, and a list gives only links that join
fingerprints it has not joined before, at most one for each entry. Long lists
are dealt into blocks, and each pair of blocks is searched on its own."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components
from loanbook.llm.skew import join_by_key
from loanbook.llm.text import documents_only, map_documents, words_of
from loanbook.session import materialize

BYTES = 8
MOST_BITS = 4
#: Bytes that close fingerprints share at least.
LEAST_SHARED = BYTES - MOST_BITS
SEED = 42
#: Wanted entries of a list, on average.
LIST_ENTRIES = 64
#: Most entries of a list that are searched together; about twice as many where a list is dealt into blocks.
BLOCK = 8192
#: Entries that a task searches at once.
GATHERED = 1 << 18


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words joined by spaces, repeats included;
    a shorter text is one run."""
    n, joined = len(words), b" ".join(words)
    take = min(n, width)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1)
    runs = map(slice, [0, *ends[:n - take].tolist()], (ends[take - 1:] - 1).tolist())
    return np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, runs), repeat(SEED)), np.uint64, n - take + 1)


def fingerprint(text: bytes, width: int) -> int:
    """Each bit is one if more than half of the shingles have it; a text without words has none."""
    words = words_of(text)
    if not words:
        return 0
    hashes, ones = shingle_hashes(words, width), np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its bits as a bigint) of every whole text."""
    def describe(runs):
        for ids, texts in runs:
            found = np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found)], names=["doc_id", "fingerprint"])

    return map_documents(documents_only(docs, id_col, text_col), describe, "doc_id bigint, fingerprint bigint")


def position_sets(size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that any ``LEAST_SHARED`` positions
    contain one; each next set is one that serves most of those still without."""
    left = set(combinations(range(BYTES), LEAST_SHARED))
    chosen = []
    while left:
        best = max(combinations(range(BYTES), size), key=lambda s: sum(set(s) <= set(shared) for shared in left))
        chosen.append(best)
        left = {shared for shared in left if not set(best) <= set(shared)}
    return chosen


def listed(entries: DataFrame, sets: list[tuple[int, ...]]) -> DataFrame:
    """Every fingerprint once for each list that it is in. ``list`` holds the
    number of the position set and the bytes at its positions."""
    def byte(position: int):
        return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))

    names = []
    for number, positions in enumerate(sets):
        name = F.lit(number).cast("bigint")
        for position in positions:
            name = name * 256 + byte(position)
        names.append(name)
    return entries.select("fingerprint", F.explode(F.array(*names)).alias("list"))


def in_blocks(lists: DataFrame) -> DataFrame:
    """Deal the entries of long lists into blocks. An entry goes to every pair of
    blocks that its own block is in; other lists are one block."""
    long = lists.groupBy("list").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK) \
        .select("list", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    long = materialize(long, "long-lists")
    whole = lists.select("list", "fingerprint", F.lit(0).alias("low"), F.lit(0).alias("high"))
    if long.isEmpty():
        return whole
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = lists.join(long, "list").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("list", "fingerprint", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return whole.join(long, "list", "left_anti").unionByName(dealt)


def different_bytes(difference: np.ndarray) -> np.ndarray:
    """How many bytes of each 64-bit difference are not zero."""
    folded = difference | difference >> np.uint64(4)
    folded |= folded >> np.uint64(2)
    folded |= folded >> np.uint64(1)
    return np.bitwise_count(folded & np.uint64(0x0101010101010101))


def links_in(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of close fingerprints in the same list, where ``ends`` says for
    each place where its list ends. Each list gives the links of a spanning
    forest: pairs that earlier links have joined are left out."""
    parent, found = np.arange(len(values)), []
    left, step = np.arange(len(values)), 1
    while len(left := left[left + step < ends[left]]):
        difference = values[left] ^ values[left + step]
        tallied = BYTES - different_bytes(difference) >= LEAST_SHARED
        close = left[tallied][np.bitwise_count(difference[tallied]) <= MOST_BITS]
        close = close[parent[close] != parent[close + step]]
        for a in close.tolist():
            b = a + step
            root_a, root_b = a, b
            while parent[root_a] != root_a:
                root_a = parent[root_a]
            while parent[root_b] != root_b:
                root_b = parent[root_b]
            if root_a != root_b:
                parent[max(root_a, root_b)] = min(root_a, root_b)
                found.append((a, b))
        if len(close):
            while (parent[parent] != parent).any():
                parent = parent[parent]
        step += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints of several whole lists at a time, and where each one's list ends."""
    def cut(columns):
        keys, values = columns[:3], columns[3]
        change = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        return values.view(np.uint64), change

    waiting, size = [], 0
    for batch in batches:
        waiting.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns]))
        size += batch.num_rows
        if size >= GATHERED:
            rows = np.concatenate(waiting, axis=1)
            values, change = cut(rows)
            if len(change):
                last = change[-1]
                yield values[:last], np.repeat(change, np.diff(change, prepend=0))
                waiting, size = [rows[:, last:]], rows.shape[1] - last
            else:
                waiting = [rows]
    if size:
        values, change = cut(np.concatenate(waiting, axis=1))
        change = np.append(change, len(values))
        yield values, np.repeat(change, np.diff(change, prepend=0))


def close_links(entries: DataFrame, n: int) -> DataFrame:
    """Links ``a``, ``b`` that join all of ``n`` distinct fingerprints that close pairs connect."""
    size = 1
    while size < LEAST_SHARED and n > LIST_ENTRIES * 256 ** size:
        size += 1
    lists = in_blocks(materialize(listed(entries, position_sets(size)), "fingerprint-lists"))

    def search(batches):
        for values, ends in _whole_lists(batches):
            a, b = links_in(values, ends)
            yield pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))], names=["a", "b"])

    keys = ["list", "low", "high"]
    return lists.select(*keys, "fingerprint").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a bigint, b bigint")


def near_copies(docs: DataFrame, width: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose fingerprints differ in at most four bits.

    Returns for each row ``doc_id``, ``fingerprint`` (a bigint) and
    ``component_id``, the smallest id that links lead to, its own included. A
    fingerprint is taken over all runs of ``width`` words of the whole text, with
    A-Z in lower case. Texts without words, NULL ones included, have fingerprint
    zero and are linked like any other. Repeated rows are linked like copies; a
    NULL id takes part but names a component only if all its ids are NULL; other
    columns are ignored; an empty table gives an empty result."""
    marked = materialize(fingerprints(docs, width, id_col, text_col), "fingerprints")
    entries = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("times")), "entries")
    links = connected_components(close_links(entries.select("fingerprint"), entries.count()))
    placed = entries.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(placed.join(first, "component").select("fingerprint", "component_id", "times"), "named-fingerprints")
    return join_by_key(marked, named, "fingerprint", "times", marked.count()).select("doc_id", "fingerprint", "component_id")
