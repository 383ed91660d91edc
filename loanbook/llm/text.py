"""Helpers shared by the text operators: reading documents in Arrow batches,
splitting words, and hashing words and shingles with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Texts of a batch are handed on in runs of about this many bytes.
RUN_BYTES = 1 << 20


def documents_only(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", more: list[str] | None = None) -> DataFrame:
    """The id (bigint) and the text as UTF-8 bytes; a NULL text is empty.
    Columns not named in ``more`` are left out, so their names cannot clash."""
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"), *(more or []))


_KEPT: dict = {}


def kept_by_worker(key: object, make: Callable):
    """``make()``, kept by a worker process for its next tasks. Only the last
    key's object stays."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def map_documents(docs: DataFrame, function: Callable, schema: str, keeps: bool = False) -> DataFrame:
    """Apply ``function(runs) -> batches`` to each partition, where ``runs``
    yields ``(ids as Arrow array, list of text bytes)`` of bounded size. What
    workers keep is given back unless the function ``keeps`` it too."""
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not keeps:
            _KEPT.clear()
        return function(text_runs(batches))
    return docs.mapInArrow(per_partition, schema)


def text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Cut Arrow batches of ``(doc_id, text)`` into runs of bounded size."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        start, size = 0, 0
        for i in range(len(ids)):
            size += len(texts[i].as_buffer())
            if size >= RUN_BYTES:
                yield ids.slice(start, i + 1 - start), texts.slice(start, i + 1 - start).to_pylist()
                start, size = i + 1, 0
        if start < len(ids):
            yield ids.slice(start), texts.slice(start).to_pylist()


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case. Working on
    bytes leaves every other letter as it is."""
    return text.lower().split()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    LIMIT = 150_000

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class Remembered:
    """Values of the keys used last, about ``limit`` at most. When half of them
    are new since the last time, those that were not used since are forgotten."""

    def __init__(self, limit: int):
        self.half, self.values, self.older = limit // 2, {}, {}

    def missing(self, keys: set) -> set:
        """Which of the keys have no value; the others are in ``values`` from now
        on, until the next call."""
        if len(self.values) > self.half:
            self.older, self.values = self.values, {}
        absent = keys.difference(self.values)
        again = [k for k in absent if k in self.older]
        self.values.update(zip(again, map(self.older.__getitem__, again)))
        return absent.difference(again)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words; a shorter text is one shingle,
    an empty text has none."""
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    take = min(n, width)
    total = word_hashes[:n - take + 1].copy()
    for k in range(1, take):
        total *= MULTIPLIER
        total += word_hashes[k:n - take + 1 + k]
    return mix(total + np.uint64(take))


def input_bytes(df: DataFrame) -> int:
    """Size of a table as its files state it, to choose a number of parts."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def parts_for(df: DataFrame, bytes_per_part: int, least: int = 16, most: int = 1 << 18) -> int:
    """A power of two that grows with the input, so that parts stay small."""
    wanted = max(least, min(most, input_bytes(df) // bytes_per_part))
    return 1 << (int(wanted) - 1).bit_length()
