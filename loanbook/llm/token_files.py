"""Token ids of a corpus as compact binary blocks.

A token folder holds three Parquet tables:

``blocks``
    Coded ids in document order. A block holds whole documents, about 65,536
    ids: ``part``, ``position`` (ids before it in its part), ``doc_ids``,
    ``n_tokens`` (of each document), ``payload`` (canonical Huffman code bits)
    and ``checkpoints`` (bit offset of every 256th id as little-endian unsigned
    64-bit integers). A block needs only the code book to be read, so readers
    start anywhere and share nothing.
``parts``
    ``part`` and ``start``, the ids in all earlier parts.
``codebook``
    One row: the code length of every id, from which the codes follow.

Spark's own commit protocol makes a finished folder whole even when executors
are lost on the way."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.huffman import CodeBook, code_lengths
from loanbook.llm.text import Remembered, documents_only, kept_by_worker, map_documents
from loanbook.session import materialize

BLOCK_IDS = 1 << 16
BLOCK_SCHEMA = "part int, position bigint, doc_ids array<bigint>, n_tokens array<int>, payload binary, checkpoints binary"
BLOCK_ARROW = pa.schema([("part", pa.int32()), ("position", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                         ("n_tokens", pa.list_(pa.int32())), ("payload", pa.binary()), ("checkpoints", pa.binary())])


class ChunkTokenizer:
    """Ids of whole texts through the ``tokenizers`` library, for vocabularies
    that drop white space: each run between ASCII white space is encoded once
    and remembered, up to a bounded number. Where the vocabulary ignores case
    and cuts before punctuation, words share what is the same in them."""

    #: Most words that are remembered, about 200 bytes each, and the size from which one is not.
    LIMIT, LONG = 600_000, 64
    #: Words encoded in one call.
    TOGETHER = 200
    PUNCTUATION = string.punctuation.encode()

    def __init__(self, path_json: str):
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_str(path_json)
        self.model.no_truncation()
        self.model.no_padding()
        self.words = Remembered(self.LIMIT)
        vocabulary = self.model.get_vocab()
        suffix = getattr(self.model.model, "end_of_word_suffix", None)
        #: Whether an id ends a piece of text, in vocabularies that mark it.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        #: Tokens that are found in the text before it is cut into pieces, in lower case.
        self.added = [t.content.lower().encode() for t in self.model.get_added_tokens_decoder().values()]
        self.ignores_case = self._ids(string.ascii_uppercase) == self._ids(string.ascii_lowercase)
        self.cuts_punctuation = all(self._ids(c + mark) == self._ids(c) + self._ids(mark)
                                    for c in string.ascii_lowercase + string.digits for mark in string.punctuation)
        self.letters = self._letters()

    def _letters(self) -> dict[int, str]:
        """How the merges see each lower-case Latin letter. Empty unless a run
        of such letters stays one piece, whatever they are."""
        letters = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c == c.lower())
        normalize = self.model.normalizer.normalize_str if self.model.normalizer else str
        cut = self.model.pre_tokenizer.pre_tokenize_str if self.model.pre_tokenizer else lambda text: [(text, None)]
        seen = {ord(c): "".join(piece for piece, _ in cut(c)) for c in letters}
        whole = letters + letters[::-1]
        same = normalize(whole) == whole and [piece for piece, _ in cut(whole)] == [whole.translate(seen)]
        return seen if same else {}

    def _ids(self, text: str) -> list[int]:
        return self.model.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[bytes], dtype: str) -> list[bytes]:
        """Ids of each text as the bytes of an array of ``dtype``, which must
        be the same in all calls."""
        lowered = [t.lower() for t in texts]
        whole = {i for i, t in enumerate(lowered) if any(token in t for token in self.added)}
        split = pc.ascii_split_whitespace(pa.array(
            [b"" if i in whole else t for i, t in enumerate(lowered if self.ignores_case else texts)], pa.binary()).view(pa.string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        ids, edges = self._joined(self._ids_of(distinct, np.dtype(dtype)), words.indices.to_numpy(), np.dtype(dtype))
        ends = edges[split.offsets.to_numpy()].tolist()
        encoded = [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        for i in whole:
            encoded[i] = np.array(self._ids(texts[i].decode("utf-8", "replace")), dtype).tobytes()
        return encoded

    @staticmethod
    def _joined(values: list[bytes], order: np.ndarray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """The values one after another in the given order, and where each begins and ends."""
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // dtype.itemsize
        begins = np.cumsum(sizes) - sizes
        edges = np.concatenate([[0], np.cumsum(sizes[order])])
        places = np.repeat(begins[order] - edges[:-1], sizes[order])
        places += np.arange(len(places))
        return np.frombuffer(b"".join(values), dtype)[places], edges

    def _ids_of(self, distinct: list[bytes], dtype: np.dtype) -> list[bytes]:
        """Ids of each word, remembered or encoded now."""
        new = self.words.missing(set(distinct))
        known = self.words.values
        # Words without the punctuation after their last ASCII letter or digit.
        stems = {w: stem for w in new if len(stem := w.rstrip(self.PUNCTUATION)) < len(w)
                 and stem[-1:].isalnum()} if self.cuts_punctuation else {}
        pieces = (new - stems.keys()).union(stems.values(), {w[len(stem):] for w, stem in stems.items()}).difference(known)
        self._learn(pieces, dtype)
        for word, stem in stems.items():
            known[word] = known[stem] + known[word[len(stem):]]
        values = list(map(known.__getitem__, distinct))
        for word in new | pieces:
            if len(word) >= self.LONG:
                del known[word]
        return values

    def _learn(self, words: set[bytes], dtype: np.dtype) -> None:
        """Encode words: Latin ones by the merges alone, others many at a time,
        which is faster than one by one."""
        tokenize, latin = self.model.model.tokenize, set(map(chr, self.letters))
        simple, others, ids, places = [], [], [], [0]
        for word in words:
            text = word.decode("utf-8", "replace")
            if latin.issuperset(text):
                ids += [token.id for token in tokenize(text.translate(self.letters))]
                simple.append(word)
                places.append(len(ids) * dtype.itemsize)
            else:
                others.append((word, text))
        self._remember(simple, np.array(ids, dtype), places)
        for group in ([p for p in others if p[1].isalpha()], [p for p in others if not p[1].isalpha()]):
            for start in range(0, len(group), self.TOGETHER):
                self._learn_together(group[start:start + self.TOGETHER], dtype)

    def _remember(self, words: Iterable[bytes], ids: np.ndarray, places: list[int]) -> None:
        """Keep the bytes of the ids between two places for each word."""
        data, values = ids.tobytes(), self.words.values
        for word, a, b in zip(words, places, places[1:]):
            values[word] = data[a:b]

    def _learn_together(self, words: list[tuple[bytes, str]], dtype: np.dtype) -> None:
        """Encode words as one text and cut the ids between words."""
        coded = self.model.encode(" ".join(text for _, text in words), add_special_tokens=False)
        ids = np.array(coded.ids, dtype)
        edges = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
        # Letters are at least one piece a word, so with as many pieces as words each word is one.
        if len(edges) != len(words) + 1 or not all(text.isalpha() for _, text in words):
            begins = np.cumsum([0] + [len(text) + 1 for _, text in words])
            edges = np.searchsorted(np.array([start for start, _ in coded.offsets], np.int64), begins)
        self._remember((word for word, _ in words), ids, (edges * dtype.itemsize).tolist())


def _tokenizer(definition: str) -> ChunkTokenizer:
    """One tokenizer for each worker process; its memory of words serves all tasks that the worker runs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return kept_by_worker(("tokens", hash(definition)), lambda: ChunkTokenizer(definition))


def _id_counts(coded: DataFrame, dtype: str) -> np.ndarray:
    """How often each id occurs in the corpus. Every task sends one row for
    each id it has seen, so the result is bounded by the vocabulary."""
    def count(runs):
        total = np.zeros(0, np.int64)
        for _, values in runs:
            seen = np.bincount(np.frombuffer(b"".join(values), dtype), minlength=len(total))
            seen[:len(total)] += total
            total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
                                         names=["id", "n"])

    rows = map_documents(coded, count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = rows["id"].to_numpy()
    counts = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.int64)
    counts[ids] = rows["n"].to_numpy()
    return counts


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text with the tokenizer at the path
    ``tokenizer_json``, close each document with ``end_id`` and write a token
    folder in ascending id order.

    The tokenizer must treat white space as a boundary that leaves no token.
    NULL and empty texts consist of the end id alone. Documents with a NULL id
    come first, rows that share an id stay separate; other columns are ignored;
    an empty table gives an empty folder that can be read."""
    spark = docs.sparkSession
    with open(tokenizer_json, encoding="utf-8") as file:
        text = file.read()
    definition = spark.sparkContext.broadcast(text)
    largest = max(end_id, *_tokenizer(text).model.get_vocab().values())
    dtype = "<u2" if largest < 1 << 16 else "<u4"  # of ids on their way to the blocks
    end = np.array([end_id], dtype).tobytes()

    def tokens(runs):
        model = _tokenizer(definition.value)
        for ids, texts in runs:
            yield pa.RecordBatch.from_arrays([ids, pa.array([t + end for t in model.encode(texts, dtype)], pa.binary())],
                                             names=["doc_id", "ids"])

    # Texts are encoded once; counts and blocks both start from their ids.
    encoded = materialize(map_documents(documents_only(docs, id_col, text_col), tokens, "doc_id bigint, ids binary", keeps=True),
                          "token-ids")
    lengths = code_lengths(_id_counts(encoded, dtype))
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1) \
        .write.parquet(f"{folder}/codebook")
    shared = spark.sparkContext.broadcast(lengths)

    def blocks(runs):
        # Partitions are ranges of ids in ascending order, so their numbers order the parts.
        book, part, position = CodeBook(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, coded, size = [], [], 0

        def block():
            ids = np.frombuffer(b"".join(coded), dtype)
            payload, checkpoints = book.encode(ids)
            counts = [len(c) // np.dtype(dtype).itemsize for c in coded]
            return pa.RecordBatch.from_pydict(
                {"part": [part], "position": [position], "doc_ids": [doc_ids], "n_tokens": [counts],
                 "payload": [payload], "checkpoints": [checkpoints]}, schema=BLOCK_ARROW)

        for ids, values in runs:
            for doc_id, value in zip(ids.to_pylist(), values):
                doc_ids.append(doc_id)
                coded.append(value)
                size += len(value) // np.dtype(dtype).itemsize
                if size >= BLOCK_IDS:
                    yield block()
                    position, doc_ids, coded, size = position + size, [], [], 0
        if coded:
            yield block()

    spread = F.xxhash64("ids")  # rows that share an id may still go to several tasks
    ordered = encoded.repartitionByRange("doc_id", spread).sortWithinPartitions("doc_id", spread)
    map_documents(ordered, blocks, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    # One row for each write task.
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part") \
        .agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n")).orderBy("part").toArrow()
    ends = np.cumsum(sizes["n"].to_numpy(), dtype=np.int64) if len(sizes) else np.zeros(0, np.int64)
    parts = [(int(p), int(e - n)) for p, n, e in zip(sizes["part"].to_pylist(), sizes["n"].to_pylist(), ends)]
    spark.createDataFrame(parts, "part int, start bigint").coalesce(1).write.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids of all
    documents before it), ``ids`` (little-endian uint32 bytes)."""
    lengths = np.frombuffer(bytes(spark.read.parquet(f"{folder}/codebook").first()["lengths"]), np.uint8)
    shared = spark.sparkContext.broadcast(lengths)

    def decode(batches):
        book = CodeBook(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                ids = book.decode(row["payload"], row["checkpoints"], int(counts.sum())).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - counts + row["start"] + row["position"]),
                     pa.array([ids[4 * (e - n):4 * e] for n, e in zip(counts.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    parts = spark.read.parquet(f"{folder}/parts")  # one row for each write task
    return blocks.join(F.broadcast(parts), "part").mapInArrow(decode, "doc_id bigint, start bigint, ids binary")
