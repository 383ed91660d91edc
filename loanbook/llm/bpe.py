"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into pretokens by the public byte-level pattern. Within a
pretoken the pair to merge next is read from the root of a segment tree over
the ranks of all adjacent pairs: the root holds the lowest rank and, among
equal ranks, the leftmost place. A merge changes at most three leaves, each in
logarithmic time, so a pretoken of any length costs ``n log n``. Short
pretokens take their merges side by side: one NumPy step does the next merge of
every one of them.

Documents are encoded where they lie: there is no shuffle, and a lost executor
only repeats its own partitions."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from loanbook.llm.text import Remembered, documents_only, kept_by_worker, map_documents

#: Unicode white space, as a regular expression class.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(rf"[{SPACES}]+(?![^{SPACES}])| ?[^{SPACES}]+|[{SPACES}]+")
#: The public split pattern of byte-level vocabularies, inside one chunk.
PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+| ")
NO_PAIR = 1 << 62
SCHEMA = "doc_id bigint, ids array<int>, decoded string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merges and token bytes of a byte-level ``tokenizer.json``."""

    #: Most chunks whose ids are remembered, about 200 bytes each.
    LIMIT = 300_000
    #: Longest pretoken, in bytes, that is merged side by side with others.
    SHORT = 64

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.pairs[ids[left], ids[right]] = (rank, ids[left + right])
        #: Stands for "no symbol" in arrays; no pair holds it.
        self.nothing = max(ids.values()) + 1
        keys = np.array([a * (self.nothing + 1) + b for a, b in self.pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], NO_PAIR)
        self.pair_ranks = np.append(np.array([rank for rank, _ in self.pairs.values()], np.int64)[order], 0)
        self.merged = np.zeros(len(spec["model"]["merges"]), np.int64)
        for rank, token in self.pairs.values():
            self.merged[rank] = token
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") \
            if self.added else None
        self.chunks = Remembered(self.LIMIT)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pretoken."""
        symbols = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n, pairs = len(symbols), self.pairs
        if n < 2:
            return symbols
        leaves = 1 << (n - 1).bit_length()
        tree = [NO_PAIR] * (2 * leaves)
        for i in range(n - 1):
            if found := pairs.get((symbols[i], symbols[i + 1])):
                tree[leaves + i] = found[0] * leaves + i
        for k in range(leaves - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != NO_PAIR:
            i = tree[1] & (leaves - 1)
            gone = after[i]
            symbols[i] = pairs[symbols[i], symbols[gone]][1]
            symbols[gone] = -1
            after[i] = following = after[gone]
            changes = [(gone, NO_PAIR)] if tree[leaves + gone] != NO_PAIR else []
            if following < n:
                before[following] = i
                found = pairs.get((symbols[i], symbols[following]))
                changes.append((i, found[0] * leaves + i if found else NO_PAIR))
            else:
                changes.append((i, NO_PAIR))
            if (previous := before[i]) >= 0:
                found = pairs.get((symbols[previous], symbols[i]))
                changes.append((previous, found[0] * leaves + previous if found else NO_PAIR))
            for leaf, key in changes:
                k = leaves + leaf
                tree[k] = key
                while k > 1:
                    other = tree[k ^ 1]
                    key = key if key < other else other
                    k >>= 1
                    if tree[k] == key:
                        break
                    tree[k] = key
        return [s for s in symbols if s >= 0]

    def _keys(self, left: np.ndarray, right: np.ndarray, places: np.ndarray, leaves: int) -> np.ndarray:
        """Tree keys of pairs that begin at ``places``: rank first, then place."""
        wanted = left * (self.nothing + 1) + right
        at = np.searchsorted(self.pair_keys, wanted)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at] * leaves + places, NO_PAIR)

    def merge_together(self, pieces: list[bytes], leaves: int) -> list[bytes]:
        """Token ids, as int32 bytes, of pretokens of at most ``leaves`` bytes
        (a power of two). Each has a row in every array and its own tree."""
        n, width = len(pieces), leaves + 1
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        symbols = np.full((n, width), self.nothing, np.int64)  # the last column stays empty
        symbols[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((n, 2 * leaves), NO_PAIR, np.int64)
        tree[:, leaves:] = self._keys(symbols[:, :-1], symbols[:, 1:], np.arange(leaves), leaves)
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after = np.tile(np.minimum(np.arange(1, width + 1), leaves), (n, 1))
        before = np.tile(np.append(leaves, np.arange(leaves)), (n, 1))
        # Flat views: row r begins at r * width, its tree at r * 2 * leaves.
        flat, nodes, nexts, lasts = symbols.reshape(-1), tree.reshape(-1), after.reshape(-1), before.reshape(-1)
        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] != NO_PAIR]):
            root, row, top = tree[rows, 1], rows * width, rows * 2 * leaves
            place = root & (leaves - 1)
            token = self.merged[root // leaves]
            gone = nexts[row + place]
            following, previous = nexts[row + gone], lasts[row + place]
            flat[row + place], flat[row + gone] = token, self.nothing
            nexts[row + place], lasts[row + following] = following, place
            key = self._keys(token, flat[row + following], place, leaves)
            first = previous == leaves
            earlier = np.where(first, key, self._keys(flat[row + previous], token, previous, leaves))
            changed = np.stack([gone, place, np.where(first, place, previous)]) + leaves
            nodes[top + changed] = np.stack([np.full(len(rows), NO_PAIR), key, earlier])
            for _ in range(leaves.bit_length() - 1):
                changed >>= 1
                below = top + 2 * changed
                nodes[top + changed] = np.minimum(nodes[below], nodes[below + 1])
        kept = symbols != self.nothing
        ids, ends = symbols[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _pretokens(self, pieces: set[str]) -> dict[str, bytes]:
        """Token ids of distinct pretokens, as int32 bytes."""
        found, by_leaves = {}, {}
        for piece in pieces:
            coded = piece.encode()
            if len(coded) > self.SHORT:
                found[piece] = np.array(self.merge(coded), np.int32).tobytes()
            else:
                by_leaves.setdefault(max(2, 1 << (len(coded) - 1).bit_length()), []).append((piece, coded))
        for leaves, group in by_leaves.items():
            for start in range(0, len(group), 4096):
                part = group[start:start + 4096]
                found.update(zip([p for p, _ in part], self.merge_together([c for _, c in part], leaves)))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian int32 bytes."""
        parts = [self.added_pattern.split(t) if self.added_pattern else [t] for t in texts]
        cut = [[[p] if p in self.added else CHUNKS.findall(p) for p in split] for split in parts]
        new = self.chunks.missing(set().union(*(chunks for split in cut for chunks in split)))
        # Chunks never share a pretoken.
        pieces = {c: [c] if c.isspace() else PRETOKENS.findall(c) for c in new if c not in self.added}
        ids = self._pretokens(set().union(*pieces.values()))
        known = {c: b"".join(map(ids.__getitem__, p)) for c, p in pieces.items()}
        known |= {token: np.int32(i).tobytes() for token, i in self.added.items()}
        values = self.chunks.values
        values |= known
        encoded = [b"".join(b"".join(map(values.__getitem__, chunks)) for chunks in split) for split in cut]
        for chunk in known:
            if len(chunk) >= self.SHORT:
                del values[chunk]
        return encoded

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and the text decoded from those ids.

    ``tokenizer_json`` is the path of a byte-level BPE definition that the
    driver reads. Returns one row for each input row: ``doc_id``, ``ids``,
    ``decoded``. NULL and empty texts have no ids and decode to an empty text;
    repeated rows and NULL ids are kept; other columns are ignored; an empty
    table gives an empty result."""
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode_runs(runs):
        # Its memory of chunks serves all tasks that the worker runs.
        model = kept_by_worker(("bpe", hash(definition.value)), lambda: Vocabulary(definition.value))
        for ids, texts in runs:
            encoded = model.encode([t.decode("utf-8", "replace") for t in texts])
            ends = np.cumsum([0] + [len(e) // 4 for e in encoded], dtype=np.int64)
            values = np.frombuffer(b"".join(encoded), np.int32)
            decoded = [model.decode(np.frombuffer(e, np.int32).tolist()) for e in encoded]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values)),
                 pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return map_documents(documents_only(docs, id_col, text_col), encode_runs, SCHEMA, keeps=True)
