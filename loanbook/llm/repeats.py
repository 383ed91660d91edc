"""Passages that an earlier document already has, found exactly and cut out.

A window is any run of ``length`` bytes of a text. It is a repeat if a document
with a smaller id has the same window. Every window is named by an anchor, the
least hash among the shorter substrings inside it, so equal windows have equal
anchors wherever they stand.

0. Of documents with the same whole text only the first takes part; the others
   repeat it from end to end.
1. Anchors are counted over the corpus; windows whose anchor occurs in one
   document only cannot be repeats and are passed over.
2. The other windows are dealt by anchor, as the stretches of text that hold
   them. Stretches that a task has met before are settled on the spot, so a
   passage that many documents share is sent once for each task.
3. Each part sorts its windows as suffixes are sorted (see
   :mod:`loanbook.llm.windows`); equal windows stand together and the smallest
   id among them keeps its copy.
4. The repeats are joined with their documents and cut out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.counting import PACKED, merge_parts, packed
from loanbook.llm.text import documents_only, input_bytes, mix, parts_for, text_runs
from loanbook.llm.windows import Windows
from loanbook.session import materialize

#: Most bits of the table of shared anchors, which is sent to every task.
MOST_BITS = 1 << 30
#: Texts with copies are sent to every task up to this number; more are joined by a shuffle.
MOST_SENT_TEXTS = 200_000
#: Most windows in one stretch.
STRETCH = 64
NO_ID = np.iinfo(np.int64).max
_RNG = np.random.default_rng(20_011)
_BYTE_HASHES = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STRETCHES = ("part int, doc_ids binary, text_hashes binary, starts binary, windows binary, text binary")
_SPANS = "doc_id bigint, text_hash bigint, first int, last int"


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` bytes, put together from runs whose
    lengths are powers of two."""
    power, size, total, covered = _BYTE_HASHES[data], 1, None, 0
    while True:
        if width & size:
            if total is None:
                total = power
            else:
                n = len(total) - size
                total = total[size:][:n] * np.uint64(0x9E3779B97F4A7C15 | 1) ^ power[:n] if n > 0 else total[:0]
            covered += size
        if covered == width:
            return mix(total[:max(0, len(data) - width + 1)])
        step = len(power) - size
        power = (power[:step] * np.uint64(0xC2B2AE3D27D4EB4F + 2 * size) + (power[size:] ^ (power[size:] >> np.uint64(29)))) \
            if step > 0 else power[:0]
        size *= 2


def least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """The minimum of each value and the ``count - 1`` after it."""
    size, out = 1, values
    while size * 2 <= count:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = count - size
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def window_anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the joined texts: the anchor of every window, the place of the window
    and the number of its text. Windows never cross texts."""
    width = length // 2
    joined = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if len(joined) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchors = least_of_next(substring_hashes(joined, width), length - width + 1)
    counts = np.maximum(sizes - length + 1, 0)
    number = np.repeat(np.arange(len(texts)), counts)
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(counts.sum()) + np.repeat(firsts - (np.cumsum(counts) - counts), counts)
    return anchors[place], place, number


def _shared_anchor_bits(rows: DataFrame, parts: int, bits: int) -> np.ndarray:
    """A bit for each range of anchors that holds one with several documents."""
    own = max(8, bits // parts)
    shift = np.uint64(32 - (own.bit_length() - 1))

    def shared(_: int, hashes: np.ndarray, counts: np.ndarray) -> bytes:
        table = np.zeros(own, bool)
        table[(hashes[counts > 1].astype(np.uint64) >> shift).astype(np.int64)] = True
        return np.packbits(table, bitorder="little").tobytes()

    table = np.zeros(own * parts // 8, np.uint8)
    for row in merge_parts(rows, shared).toLocalIterator():
        table[row["part"] * own // 8:(row["part"] + 1) * own // 8] = np.frombuffer(row["result"], np.uint8)
    return table


def _stretches(texts: list[bytes], ids: np.ndarray, table: np.ndarray, length: int):
    """Runs of windows with one shared anchor: anchor, id, number of the text,
    start in the text, windows, text of the run."""
    anchors, place, number = window_anchors(texts, length)
    bit = anchors >> np.uint64(64 - ((len(table) * 8).bit_length() - 1))
    shared = np.flatnonzero((table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
    if not len(shared):
        return
    anchors, place, number = anchors[shared], place[shared], number[shared]
    new = np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(place) != 1) | (np.diff(number) != 0)])
    first = np.flatnonzero(new)
    since = np.arange(len(new)) - np.repeat(first, np.diff(first, append=len(new)))
    first = np.flatnonzero(since % STRETCH == 0)
    counts = np.diff(first, append=len(new))
    begins = np.cumsum([0] + [len(t) for t in texts])
    joined = b"".join(texts)
    for a, n, p, c in zip(anchors[first].tolist(), number[first].tolist(), place[first].tolist(), counts.tolist()):
        yield a, int(ids[n]), n, p - int(begins[n]), c, joined[p:p + c + length - 1]


def _deal(table, parts: int, length: int):
    """Map side of step 2. Rows without text are settled repeats."""
    bits = parts.bit_length() - 1

    def rows(known: dict, settled: list):
        by_part: dict[int, list] = {}
        for (text, _), (doc, hashed, start, count, anchor) in known.items():
            by_part.setdefault(anchor >> (64 - bits), []).append((doc, hashed, start, count, text))
        for i, (doc, hashed, start, count) in enumerate(settled):
            by_part.setdefault(-1 - i % max(1, parts // 8), []).append((doc, hashed, start, count, b""))
        columns = [[], [], [], [], [], []]
        for part, found in by_part.items():
            doc, hashed, start, count, text = zip(*found)
            for column, value in zip(columns, (part, np.array(doc, np.int64).tobytes(), np.array(hashed, np.int64).tobytes(),
                                               np.array(start, np.int32).tobytes(), np.array(count, np.int32).tobytes(), b"".join(text))):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                          names=["part", "doc_ids", "text_hashes", "starts", "windows", "text"])

    def deal(batches):
        known, settled = {}, []
        for batch in batches:
            hashes = batch.column(2).to_numpy()
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            done = 0
            for own_ids, texts in text_runs([batch.select([0, 1])]):
                for anchor, doc, n, start, count, text in _stretches(texts, ids[done:done + len(texts)], table.value, length):
                    new = (doc, int(hashes[done + n]), start, count, anchor)
                    old = known.setdefault((text, 0), new)
                    if old is new:
                        continue
                    if old[0] == doc:  # the same text twice under one id: both wait for an earlier document
                        known[text, len(known)] = new
                    elif old[0] < doc:
                        settled.append(new[:4])
                    else:
                        settled.append(old[:4])
                        known[text, 0] = new
                if len(known) + len(settled) // 4 > 200_000:
                    yield rows(known, settled)
                    known, settled = {}, []
                done += len(texts)
        if known or settled:
            yield rows(known, settled)
    return deal


def _repeats_of_part(length: int):
    """Steps 3: spans of bytes that repeats cover, in one part."""
    def find(table: pa.Table) -> pa.Table:
        docs, hashes, starts, counts = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind)
            for name, kind in (("doc_ids", np.int64), ("text_hashes", np.int64), ("starts", np.int32), ("windows", np.int32)))
        row = np.repeat(np.arange(len(docs)), counts)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        if table["part"][0].as_py() >= 0:
            text = b"".join(table["text"].to_pylist())
            sizes = counts.astype(np.int64) + length - 1
            order, groups = Windows(text, np.repeat(np.cumsum(sizes) - sizes, counts) + inside, length).sort()
            owner = docs[row[order]]
            earliest = np.repeat(np.minimum.reduceat(owner, groups), np.diff(groups, append=len(order)))
            repeat = np.sort(order[owner > earliest])
            row, inside = row[repeat], inside[repeat]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(inside) != 1)])) if len(row) else row
        last = np.concatenate([first[1:], [len(row)]]) - 1 if len(row) else first
        ids = pa.array(docs[row[first]], mask=docs[row[first]] == NO_ID)
        begin = starts[row[first]] + inside[first]
        return pa.table({"doc_id": ids, "text_hash": hashes[row[first]], "first": pa.array(begin, pa.int32()),
                         "last": pa.array(starts[row[last]] + inside[last] + length, pa.int32())})
    return find


def merged_spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order]) if len(last) else last
    new = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1]])) if len(first) else first
    return first[new], last[np.concatenate([new[1:], [len(first)]]) - 1] if len(first) else last


def inside_characters(text: bytes, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans so that they hold whole UTF-8 characters only."""
    starts = np.append((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, True)
    places = np.flatnonzero(starts)
    first = places[np.searchsorted(places, first)]
    last = places[np.searchsorted(places, last, side="right") - 1]
    return first[first < last], last[first < last]


def _mark_copies(texts: DataFrame):
    """A function that adds ``text_hash`` and ``copied``, whether a document
    with a smaller id has the same whole text."""
    def hashed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("text_hash", F.xxhash64("text")).withColumn("size", F.octet_length("text"))

    firsts = materialize(hashed(texts).groupBy("text_hash", "size").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
                         .where("n > 1 and first_id is not null").drop("n"), "copied-texts")
    if firsts.count() <= MOST_SENT_TEXTS:
        firsts = F.broadcast(firsts)
    return lambda rows: hashed(rows).join(firsts, ["text_hash", "size"], "left") \
        .withColumn("copied", F.col("first_id").isNotNull() & (F.coalesce("doc_id", F.lit(NO_ID)) > F.col("first_id"))) \
        .drop("size", "first_id")


def cut_repeats(docs: DataFrame, length: int = 50, whole_characters: bool = False, carry: list[str] | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` of the text, ``spans`` that repeat an earlier
    document (``first`` and ``last + 1`` byte, merged, ascending) and the
    ``kept`` bytes, for every row.

    Windows are judged on the input, not on what is left. NULL texts are empty;
    texts shorter than ``length`` stay whole. Rows with the same id never repeat
    each other; rows with a NULL id come after all others. With
    ``whole_characters`` no UTF-8 character is cut apart. Columns named in
    ``carry`` come back as the struct ``carried``; others are ignored."""
    texts = documents_only(docs, id_col, text_col)
    parts = parts_for(docs, 1 << 20)
    bits = min(MOST_BITS, max(1 << 23, 1 << (input_bytes(docs) // 2).bit_length()))

    def anchors(batches):
        def of_documents():
            for _, found in text_runs(batches):
                values, _, number = window_anchors(found, length)
                new = np.flatnonzero(np.concatenate([[True], (np.diff(values) != 0) | (np.diff(number) != 0)])) \
                    if len(values) else np.zeros(0, np.int64)
                values, number = values[new], number[new]
                for part in np.split(values, np.flatnonzero(np.diff(number)) + 1):
                    yield np.unique(part)
        return packed(of_documents(), parts)

    marked = _mark_copies(texts)
    first = marked(texts).where("not copied").select("doc_id", "text", "text_hash")
    table = docs.sparkSession.sparkContext.broadcast(_shared_anchor_bits(first.select("doc_id", "text").mapInArrow(anchors, PACKED), parts, bits))
    whole = marked(texts)
    if carry:
        whole = marked(documents_only(docs.withColumn("carried", F.struct(*(F.col(c) for c in carry))), id_col, text_col, ["carried"]))
    spans = first.mapInArrow(_deal(table, parts_for(docs, 128 << 10), length), _STRETCHES) \
        .groupBy("part").applyInArrow(_repeats_of_part(length), _SPANS) \
        .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    joined = whole.join(spans.withColumnRenamed("doc_id", "span_id").withColumnRenamed("text_hash", "span_hash"),
                        F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_hash") == F.col("span_hash")), "left")

    def cut(batches):
        for batch in batches:
            out = {"doc_id": batch.column(0), "n_bytes": [], "spans": [], "kept": []}
            out |= {batch.schema.names[k]: batch.column(k) for k in range(4, batch.num_columns)}
            for text, found, copied in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist()):
                first = last = np.zeros(0, np.int64)
                if copied and len(text) >= length:
                    first, last = np.array([0]), np.array([len(text)])
                elif found.is_valid:
                    first, last = merged_spans(*(found.values.field(k).to_numpy().astype(np.int64) for k in (0, 1)))
                    if whole_characters:
                        first, last = inside_characters(text, first, last)
                edges = [0, *np.column_stack([first, last]).ravel().tolist(), len(text)]
                out["n_bytes"].append(len(text))
                out["spans"].append([{"first": a, "last": b} for a, b in zip(first.tolist(), last.tolist())])
                out["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                 ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("kept", pa.binary())]
                + [batch.schema.field(k) for k in range(4, batch.num_columns)]))

    columns = joined.select("doc_id", "text", "spans", "copied", *(["carried"] if carry else []))
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<first:bigint,last:bigint>>, kept binary"
    if carry:
        schema += ", carried " + columns.schema["carried"].dataType.simpleString()
    return columns.mapInArrow(cut, schema)
