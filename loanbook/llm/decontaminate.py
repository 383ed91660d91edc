"""Benchmark items that occur, exactly or nearly, inside training documents.

For every item, windows of the item's own length slide over a document. A
shorter document that could still be similar enough is one window. A
window's SimHash over its word shingles is looked up among the items of that
length by a multi-index: the 64 bits are cut into blocks, and two fingerprints
within the radius must agree, up to one bit, in at least one block. Candidates
are then compared exactly: shingles count as often as they occur, and the sum
of the smaller counts over the sum of the larger ones is the similarity.

Only windows that share a shingle with some item are looked at; all others have
a similarity of zero. Documents are read where they lie. Items are sent to the
tasks in blocks of bounded size."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.text import WordHashes, documents_only, map_documents, shingles
from loanbook.session import materialize

#: Fingerprints of similar windows differ in this many of 64 bits at most. At a
#: similarity of 0.8 they differ in about 10 bits, four deviations below this.
RADIUS = 21
#: Radius // BLOCKS is 1: some block differs in one bit or none.
BLOCKS = 11
WIDTH = 5
#: Items that one pass over the documents looks for.
ITEMS_PER_PASS = 20_000

_EDGES = np.linspace(0, 64, BLOCKS + 1).astype(int)
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_BITS = np.arange(64, dtype=np.uint64)


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z) without ASCII punctuation."""
    return text.translate(_PLAIN).split()


def signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of each hash."""
    return ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """64-bit SimHash of summed signs, one row for each window."""
    return ((sums > 0).astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


def similarity(a: Counter, b: Counter) -> float:
    """Sum of smaller counts over sum of larger counts."""
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common) if common else 0.0


class Items:
    """Benchmark items by their number of words, with a multi-index for each.
    An item is named by its place in ``texts``."""

    def __init__(self, texts: list[bytes]):
        hashes = WordHashes()
        self.by_length: dict[int, dict] = {}
        every = [np.zeros(0, np.uint64)]
        for item, text in enumerate(texts):
            words = hashes.of(plain_words(text))
            if not len(words):
                continue
            own = shingles(words, WIDTH)
            every.append(own)
            group = self.by_length.setdefault(len(words), {"ids": [], "prints": [], "counts": []})
            group["ids"].append(item)
            group["prints"].append(fingerprints(signs(own).sum(axis=0)[None])[0])
            group["counts"].append(Counter(own.tolist()))
        self.shingles = np.unique(np.concatenate(every))
        self.filter = np.zeros(1 << 22, bool)
        self.filter[(self.shingles >> np.uint64(42)).astype(np.int64)] = True
        for group in self.by_length.values():
            group["prints"] = np.array(group["prints"], np.uint64)
            group["blocks"] = [self._block(group["prints"], k) for k in range(BLOCKS)]

    @staticmethod
    def _block(prints: np.ndarray, k: int) -> np.ndarray:
        """For each value of block ``k``, which items are within one bit of it."""
        size = int(_EDGES[k + 1] - _EDGES[k])
        own = (prints >> np.uint64(_EDGES[k])).astype(np.int64) & ((1 << size) - 1)
        return np.bitwise_count(own[None, :] ^ np.arange(1 << size)[:, None]) <= RADIUS // BLOCKS

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """Places of shingles that some item has."""
        maybe = np.flatnonzero(self.filter[(hashes >> np.uint64(42)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.shingles, hashes[maybe]), max(len(self.shingles) - 1, 0))
        return maybe[self.shingles[at] == hashes[maybe]] if len(self.shingles) else maybe

    def near(self, group: dict, prints: np.ndarray) -> list[tuple[int, int]]:
        """``(window, item)`` pairs within the radius."""
        some = np.zeros((len(prints), len(group["ids"])), bool)
        for k, block in enumerate(group["blocks"]):
            some |= block[(prints >> np.uint64(_EDGES[k])).astype(np.int64) & (len(block) - 1)]
        window, item = np.nonzero(some)
        close = np.bitwise_count(group["prints"][item] ^ prints[window]) <= RADIUS
        return list(zip(window[close].tolist(), item[close].tolist()))

    def matches(self, words: np.ndarray, least: float) -> dict[int, tuple[float, int, int]]:
        """The best window of each item found: similarity, first word, words."""
        best: dict[int, tuple[float, int, int]] = {}
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, group in self.by_length.items():
            width, size = min(length, WIDTH), min(length, len(words))
            # The similarity is at most the share of the item's shingles that fit into the window.
            if size < width or (size - width + 1) / (length - width + 1) < least:
                continue
            if width not in found:
                own = shingles(words, width)
                found[width] = own, self.shared(own)
            (own, hits), span = found[width], size - width + 1
            if not len(hits):
                continue
            # Windows that hold a shared shingle, as runs of starts.
            marks = np.zeros(len(words) - size + 2, np.int64)
            np.add.at(marks, np.clip(hits - span + 1, 0, len(marks) - 1), 1)
            np.add.at(marks, np.clip(hits + 1, 0, len(marks) - 1), -1)
            starts = np.flatnonzero(np.cumsum(marks)[:-1] > 0)
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                for begin in range(0, len(run), 4096):
                    part = run[begin:begin + 4096]
                    if not len(part):
                        continue
                    sums = np.cumsum(signs(own[part[0]:part[-1] + span]), axis=0)
                    sums = np.vstack([np.zeros((1, 64), sums.dtype), sums])
                    for window, item in self.near(group, fingerprints(sums[span:] - sums[:-span])):
                        start = int(part[window])
                        value = similarity(Counter(own[start:start + span].tolist()), group["counts"][item])
                        item_id = group["ids"][item]
                        if value >= least and value > best.get(item_id, (0.0,))[0]:
                            best[item_id] = (value, start, size)
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item inside it: ``doc_id``,
    ``item_id``, ``similarity`` (``least`` to 1), ``first_word`` and ``n_words``
    of the best window, counted in words without punctuation.

    Texts and items that are NULL or hold no word match nothing; items that
    share an id but not the text are reported each, and so are items with a NULL
    id; repeated documents are reported each; other columns are ignored. An item
    of fewer than five words is one shingle."""
    spark, texts = docs.sparkSession, documents_only(docs, id_col, text_col)
    items = materialize(documents_only(benchmark, item_id_col, item_text_col).distinct(), "benchmark-items")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    schema = "doc_id bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"
    arrow = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()),
                       ("first_word", pa.int64()), ("n_words", pa.int64())])
    found = None
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(passes)) == number).collect()
        shared = spark.sparkContext.broadcast(([r["doc_id"] for r in chosen], [bytes(r["text"]) for r in chosen]))

        def search(runs, shared=shared):
            item_ids, item_texts = shared.value
            wanted, hashes = Items(item_texts), WordHashes()
            for ids, batch in runs:
                rows = []
                for doc_id, text in zip(ids.to_pylist(), batch):
                    words = hashes.of(plain_words(text))
                    if len(wanted.shared(shingles(words, WIDTH))) or len(words) and min(wanted.by_length, default=WIDTH) < WIDTH:
                        rows += [(doc_id, item_ids[item], *match) for item, match in sorted(wanted.matches(words, least).items())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)] if rows
                                                 else [pa.array([], t) for t in arrow.types], names=arrow.names)

        part = map_documents(texts, search, schema)
        found = part if found is None else found.unionByName(part)
    return found
