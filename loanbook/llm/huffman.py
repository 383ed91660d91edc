"""Canonical Huffman codes of limited length for token ids, with blocks that
decode on their own and in parallel."""

from __future__ import annotations

import numpy as np

#: Longest code. 16 bits can tell 65,536 symbols apart.
MAX_BITS = 16
#: One bit offset is kept for every so many ids of a block.
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code (0: the symbol does not occur), optimal among
    codes of at most ``max_bits`` bits, by the package-merge method."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit into codes of {max_bits} bits")
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    # merged[k] says of each item of level k whether it is a symbol (its rank) or a package (-1).
    levels, merged_weights = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        packages = merged_weights[:len(merged_weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        sort = np.argsort(both, kind="stable")
        merged_weights = both[sort]
        levels.append(sort < len(weights))
    take, bits = 2 * len(weights) - 2, np.zeros(len(weights), np.int64)
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        bits[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[order] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes counted up within and across lengths, so that the lengths alone
    define the code book."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        steps = np.uint64(1) << (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
        starts = np.concatenate([[np.uint64(0)], np.cumsum(steps)[:-1]])
        codes[order] = (starts >> (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))).astype(np.uint32)
    return codes


class CodeBook:
    """Encodes and decodes blocks of ids under one set of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.codes = lengths, canonical_codes(lengths)
        self.symbols = np.zeros(1 << MAX_BITS, np.uint32)
        self.steps = np.ones(1 << MAX_BITS, np.uint8)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        spans = 1 << (MAX_BITS - lengths[order].astype(np.int64))
        filled = int(spans.sum())
        self.symbols[:filled] = np.repeat(order, spans)
        self.steps[:filled] = np.repeat(lengths[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The code bits and the bit offset of every 256th id."""
        bits = self.lengths[ids].astype(np.int64)
        if len(bits) and not bits.all():
            raise ValueError("an id has no code")
        ends = np.cumsum(bits)
        starts = ends - bits
        total = int(ends[-1]) if len(ends) else 0
        words = np.zeros(total // 32 + 2, np.uint64)
        # Each code touches one or two 32-bit words; codes do not overlap, so sums are unions.
        place = starts >> 5
        shifted = self.codes[ids].astype(np.uint64) << (64 - bits - (starts & 31)).astype(np.uint64)
        for part, at in ((shifted >> np.uint64(32), place), (shifted & np.uint64(0xFFFFFFFF), place + 1)):
            first = np.flatnonzero(np.diff(at, prepend=-1))
            if len(first):
                words[at[first]] += np.add.reduceat(part, first)
        return words.astype(">u4").tobytes()[:(total + 7) // 8], starts[::CHECKPOINT].astype("<u8").tobytes()

    def decode(self, payload: bytes, checkpoints: bytes, n_ids: int) -> np.ndarray:
        """Ids of a block. All runs between checkpoints advance together, one
        table look-up per id."""
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        data = np.frombuffer(payload + b"\0\0\0\0", np.uint8)
        windows = (data[:-2].astype(np.uint32) << 16) | (data[1:-1].astype(np.uint32) << 8) | data[2:]
        out = np.zeros((CHECKPOINT, len(at)), np.uint32)
        last = n_ids - CHECKPOINT * (len(at) - 1) if len(at) else 0
        for k in range(min(CHECKPOINT, n_ids)):
            if k == last:
                at = at[:-1]
            peek = (windows[at >> 3] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
            out[k, :len(at)] = self.symbols[peek]
            at = at + self.steps[peek]
        return out.T.reshape(-1)[:n_ids]
