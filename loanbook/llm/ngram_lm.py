"""Scoring texts with a word bigram model kept in a log-frequency Bloom filter.

Counts of all words and word pairs of the training texts are quantised by
powers of two. A pair of level ``q`` is put into the filter ``q`` times, as
``(pair, 1)`` to ``(pair, q)``. To read a count, the filter is probed level by
level until one is missing: the answer is never too low and seldom too high.
The filter is as large as the counted words and pairs need. It is sent to every
task in slices of bounded size by ranges of the hash; a task that needs several
slices holds one at a time and looks up many texts in it.

Beside the model score, each text gets an exact add-one unigram score. Words so
frequent that there can only be a bounded number of them are counted from a
table that every task has; the others are joined."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.counting import PACKED, counted, merge_parts, packed
from loanbook.llm.text import WordHashes, documents_only, map_documents, mix, parts_for, words_of
from loanbook.session import materialize

PROBES = 3
#: Bits of the filter for each bit that is set in it. At 4, a level that was
#: never put in is found in about 1 of 100 cases.
ROOM = 4
#: Least bits of the filter, and most bits of one slice.
LEAST_BITS, SLICE_BITS = 1 << 23, 1 << 31
#: Bytes of text that a task looks up together if there are several slices.
LOOKED_UP = 16 << 20
#: Weight of the unigram model against the counts of a pair's first word.
SMOOTHING = 30.0
#: Most words in the table of frequent words.
FREQUENT_WORDS = 1 << 20
#: The end of a text, which no word can equal; it also stands before the first word.
END = b"\n"


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before it; the end precedes the first."""
    before = np.concatenate([words[-1:], words[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _unkept(shared: Broadcast) -> np.ndarray:
    """The value of a broadcast, read anew. ``value`` would keep it in the
    worker, and so in the end all slices."""
    path = getattr(shared, "_path", None)
    return shared.load_from_path(path) if path else shared.value


class CountFilter:
    """The filter: equal parts by the leading bits of the hash, and slices of
    ``parts_per_slice`` parts each."""

    def __init__(self, slices: list[Broadcast], parts: int, own_bits: int, parts_per_slice: int):
        self.slices, self.parts, self.own_bits, self.parts_per_slice = slices, parts, own_bits, parts_per_slice

    @staticmethod
    def places(keys: np.ndarray, level: int, probe: int, own_bits: int) -> np.ndarray:
        """Bit places inside a part for 32-bit keys."""
        salt = np.uint64((2 * (level * PROBES + probe) + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        mixed = (keys.astype(np.uint64) + np.uint64(level * PROBES + probe + 1)) * salt
        return ((mixed >> np.uint64(32)) * np.uint64(own_bits)) >> np.uint64(32)

    @classmethod
    def part_of(cls, keys: np.ndarray, levels: np.ndarray, own_bits: int) -> bytes:
        """The bits of one part for its keys and their levels."""
        bits = np.zeros(own_bits, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            for probe in range(PROBES):
                bits[cls.places(keys, level, probe, own_bits)] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of 64-bit hashes, rounded down to a power of two; 0 for what
        was never counted. The count is less than twice as large."""
        if len(self.slices) == 1:
            levels = self._levels(self.slices[0].value, hashes, 0)
        else:
            levels = np.zeros(len(hashes), np.int64)
            own = (hashes >> np.uint64(64 - (self.parts.bit_length() - 1))) // np.uint64(self.parts_per_slice)
            for number, shared in enumerate(self.slices):
                here = np.flatnonzero(own == number)
                if len(here):
                    levels[here] = self._levels(_unkept(shared), hashes[here], number * self.parts_per_slice)
        return np.where(levels > 0, 2.0 ** (levels - 1), 0.0)

    def _levels(self, table: np.ndarray, hashes: np.ndarray, first_part: int) -> np.ndarray:
        part_bits = self.parts.bit_length() - 1
        base = ((hashes >> np.uint64(64 - part_bits)) - np.uint64(first_part)) * np.uint64(self.own_bits)
        keys = (hashes >> np.uint64(32 - part_bits)) & np.uint64(0xFFFFFFFF)
        levels, left, level = np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 0
        while len(left):
            level += 1
            for probe in range(PROBES):
                bit = base[left] + self.places(keys[left], level, probe, self.own_bits)
                left = left[(table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            levels[left] = level
            if level == 40:
                break
        return levels


def _count_filter(hashes: DataFrame, parts: int) -> CountFilter:
    """Merge the counts first, then make room for as many bits as they set."""
    spark = hashes.sparkSession

    def with_levels(_: int, keys: np.ndarray, counts: np.ndarray) -> bytes:
        return keys.tobytes() + (np.log2(counts).astype(np.uint8) + np.uint8(1)).tobytes()

    def opened(result: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(result.as_buffer(), np.uint8)
        return data[:len(data) // 5 * 4].view(np.uint32), data[len(data) // 5 * 4:]

    merged = materialize(merge_parts(hashes, with_levels), "ngram-levels")

    def bits_set(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [PROBES * int(opened(r)[1].sum(dtype=np.int64)) for r in batch.column(0)], pa.int64())], names=["n"])

    n_set = merged.select("result").mapInArrow(bits_set, "n bigint").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = -(-max(LEAST_BITS, ROOM * n_set) // parts // 8) * 8
    per_slice = min(parts, max(1, SLICE_BITS // own))

    def bits(batches):
        for batch in batches:
            for part, result in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int32()), pa.array(
                    [CountFilter.part_of(*opened(result), own)], pa.binary())], names=["part", "bits"])

    slices = []
    for first in range(0, parts, per_slice):
        table = np.zeros(min(per_slice, parts - first) * own // 8, np.uint8)
        here = merged.where(F.col("part").between(first, first + per_slice - 1)).select("part", "result")
        for row in here.mapInArrow(bits, "part int, bits binary").toLocalIterator():
            at = (row["part"] - first) * own // 8
            table[at:at + own // 8] = np.frombuffer(row["bits"], np.uint8)
        slices.append(spark.sparkContext.broadcast(table))
    return CountFilter(slices, parts, own, per_slice)


def _together(runs: Iterable[tuple[pa.Array, list[bytes]]], least: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Runs of texts joined until they have ``least`` bytes."""
    ids, texts, size = [], [], 0
    for own, found in runs:
        ids.append(own)
        texts += found
        size += sum(map(len, found))
        if size >= least:
            yield pa.concat_arrays(ids), texts
            ids, texts, size = [], [], 0
    if ids:
        yield pa.concat_arrays(ids), texts


def _tokens(text: bytes, hashes: WordHashes) -> np.ndarray:
    return hashes.of([*words_of(text), END])


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` for all tokens, pre-counted by each task."""
    def count(runs):
        hashes, waiting, size = WordHashes(), [], 0

        def batch():
            words, n = counted(np.concatenate(waiting))
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])

        for _, texts in runs:
            waiting += [_tokens(t, hashes) for t in texts]
            size += sum(map(len, waiting[-len(texts):]))
            if size > 4_000_000:
                yield batch()
                waiting, size = [], 0
        if waiting:
            yield batch()

    return map_documents(docs, count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The least count of which no more than ``FREQUENT_WORDS`` words exist,
    and those words with their counts."""
    levels = {r["level"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("level")).count().collect()}
    least, total = max(levels, default=0) + 1, 0
    while least > 0 and total + levels.get(least - 1, 0) <= FREQUENT_WORDS:
        least -= 1
        total += levels.get(least, 0)
    rows = counts.where(F.col("n") >= 2 ** least).toArrow()
    words = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return 2 ** least, words[order], rows["n"].to_numpy()[order]


def kept_counts(known: CountFilter, words: np.ndarray) -> np.ndarray:
    """The filter's counts of ``words``. It is probed once for each doubling of a
    count, so the most frequent words would cost most if each text asked again."""
    return np.concatenate([np.zeros(0), *(known.counts(mix(words[i:i + 65_536])) for i in range(0, len(words), 65_536))])


def chances(pair: np.ndarray, before: np.ndarray, single: np.ndarray, denominator: float) -> np.ndarray:
    """Probability of a word after another one, from counts rounded down: of the
    pair, of the word before and of the word itself. The word before is taken at
    its largest possible count, so the chances of all words that followed it in
    training, with the smoothing mass of every other word, sum to 1 at most."""
    most = np.maximum(2 * before - 1, 0)
    return (np.minimum(pair, most) + SMOOTHING * (single + 1) / denominator) / (most + SMOOTHING)


def score_texts(docs: DataFrame, training: Column | str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the rows that meet ``training``.

    Returns for each row ``doc_id``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (exact log10 probability under add-one unigrams) and
    ``score`` (log10 probability under the bigram model). Words stand between
    ASCII white space, A-Z in lower case. NULL and empty texts consist of the
    end alone; repeated rows count and are scored each; other columns are
    ignored. Without training texts every token counts as unseen."""
    spark = docs.sparkSession
    texts, learn = documents_only(docs, id_col, text_col), documents_only(docs.where(training), id_col, text_col)
    parts = parts_for(docs, 4 << 20)

    def words_and_pairs(runs):
        hashes = WordHashes()
        def of_texts():
            for _, found in runs:
                for text in found:
                    words = _tokens(text, hashes)
                    yield mix(words)
                    yield pair_hashes(words)
        return packed(of_texts(), parts)

    known = _count_filter(map_documents(learn, words_and_pairs, PACKED), parts)
    counts = materialize(_word_counts(learn), "word-counts")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    denominator = float(n_all + n_distinct + 1)
    _, words, word_counts = _frequent(counts)
    frequent = spark.sparkContext.broadcast((words, word_counts, kept_counts(known, words)))

    def score(runs):
        hashes = WordHashes()
        words, word_counts, word_kept = frequent.value
        for ids, found in _together(runs, LOOKED_UP if len(known.slices) > 1 else 0):
            rows = {name: [] for name in ("n_tokens", "n_known", "base_score", "score", "rare")}
            tokens = [_tokens(t, hashes) for t in found]
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            starts = np.cumsum(sizes) - sizes
            joined = np.concatenate(tokens)
            at = np.minimum(np.searchsorted(words, joined), max(len(words) - 1, 0))
            common = words[at] == joined if len(words) else np.zeros(len(joined), bool)
            exact = np.where(common, word_counts[at] if len(words) else 0, 0)
            seen = known.counts(np.concatenate([mix(joined[~common]), *(pair_hashes(t) for t in tokens)]))
            single, pair = np.where(common, word_kept[at] if len(words) else 0.0, 0.0), seen[-len(joined):]
            single[~common] = seen[:-len(joined)]
            before = np.empty_like(single)
            before[1:], before[starts] = single[:-1], single[starts + sizes - 1]
            chance = chances(pair, before, single, denominator)
            rows["n_tokens"] = sizes
            rows["n_known"] = np.add.reduceat(common.astype(np.int64), starts)
            rows["base_score"] = np.add.reduceat(np.where(common, np.log10((exact + 1) / denominator), 0.0), starts)
            rows["score"] = np.add.reduceat(np.log10(chance), starts)
            rare = np.add.reduceat((~common).astype(np.int64), starts)
            rows["rare"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)),
                                                    pa.array(joined[~common].view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(v) if isinstance(v, np.ndarray) else v for v in rows.values())],
                                             names=["doc_id", *rows])

    scored = materialize(map_documents(texts, score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, "
                                       "score double, rare array<bigint>").withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times")) \
        .join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0))) \
        .groupBy("row").agg(F.sum(F.col("times") * (F.col("n") > 0).cast("bigint")).alias("rare_known"),
                            F.sum(F.col("times") * F.log10((F.col("n") + 1) / F.lit(denominator))).alias("rare_score"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
