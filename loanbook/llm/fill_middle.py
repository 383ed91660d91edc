"""Fill-in-the-middle training texts: a document is cut into prefix, middle and
suffix, and the middle is moved to the end, behind marks that name the parts.

Cuts fall between units: runs of the letters A-Z, and single other characters.
They are found with a wavelet matrix over the classes of all bytes of a run of
texts. Its ranks say how many bytes of a class lie before a place; added up,
they count the units before it, and a bisection on that count gives the place
where a unit begins, for all documents of the run at once.

Documents are cut where they lie, without a shuffle."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.text import documents_only, map_documents

#: Classes of UTF-8 bytes.
INSIDE_CHARACTER, OTHER_CHARACTER, LETTER, FIRST_LETTER = range(4)
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary"


@dataclass(frozen=True)
class Marks:
    """Texts that stand before the prefix, the suffix and the middle. Each
    begins with a character that no mark holds elsewhere, so that they are found
    again in any text without them."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class BitRanks:
    """Bits packed into words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` bits are one."""
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Ranks in a sequence of small numbers: one row of bits for each binary
    digit, highest first; each row is ordered by the digit of the row above."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.rows = []
        for digit in reversed(range(digits)):
            ones = (symbols >> digit) & 1 == 1
            self.rows.append((digit, BitRanks(ones), len(symbols) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` symbols are ``symbol``."""
        ends = np.append(places, 0)  # the last one follows the beginning of the sequence
        for digit, bits, zeros in self.rows:
            ones = bits.ones(ends)
            ends = zeros + ones if symbol >> digit & 1 else ends - ones
        return ends[:-1] - ends[-1]


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that begin at ``starts``."""
    codes = np.arange(256)
    of_byte = np.where((codes & 0xC0) == 0x80, INSIDE_CHARACTER, OTHER_CHARACTER).astype(np.uint8)
    of_byte[[c for c in codes if chr(c).isascii() and chr(c).isalpha()]] = LETTER
    classes = of_byte[data]
    letter = classes == LETTER
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    first[starts] = letter[starts]
    classes[first] = FIRST_LETTER
    return classes


class UnitIndex:
    """Counts and finds units in the texts of a run."""

    def __init__(self, texts: list[bytes]):
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.begins = np.concatenate([[0], self.ends[:-1]])
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.matrix = WaveletMatrix(byte_classes(data, self.begins[self.begins < self.ends]), digits=2)
        self.first = self.units(self.begins)
        self.sizes = self.units(self.ends) - self.first

    def units(self, places: np.ndarray) -> np.ndarray:
        """How many units begin before each place."""
        return self.matrix.rank(OTHER_CHARACTER, places) + self.matrix.rank(FIRST_LETTER, places)

    def characters(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inside = self.matrix.rank(INSIDE_CHARACTER, np.concatenate([begins, ends]))
        return ends - begins - (inside[len(begins):] - inside[:len(begins)])

    def after(self, counts: np.ndarray) -> np.ndarray:
        """Where each text has ``counts`` units behind it: the last place with
        no more units before it."""
        low, high, wanted = self.begins.copy(), self.ends.copy(), self.first + counts
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.units(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def draws(doc_id: int | None, seed: int) -> np.ndarray:
    """Four repeatable 32-bit numbers for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, ">u4", 4)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   marks: Marks = Marks(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange every whole text for fill-in-the-middle training.

    Returns for each row ``doc_id``, ``n`` (its units), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``, the new text as UTF-8
    bytes. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain`` (unchanged, without part sizes). Cuts and forms depend on the
    id and the seed alone. Empty and NULL texts and texts that hold a mark are
    always plain. Rows that share an id are cut by the same draws, a NULL id has
    draws of its own, texts of any length are cut as a whole, other columns are
    ignored, and an empty table gives an empty result."""
    marks_bytes = [m.encode() for m in (marks.prefix, marks.suffix, marks.middle)]

    def rearrange(runs):
        before_prefix, before_suffix, before_middle = marks_bytes
        for ids, texts in runs:
            index = UnitIndex(texts)
            drawn = np.array([draws(i, seed) for i in ids.to_pylist()], np.int64)
            cuts = np.sort(drawn[:, :2] % (index.sizes + 1)[:, None], axis=1)
            first, second = index.after(cuts[:, 0]), index.after(cuts[:, 1])
            prefix_chars, middle_chars = index.characters(index.begins, first), index.characters(first, second)
            plain = drawn[:, 2] % 100 >= 100 - plain_percent
            suffix_first = drawn[:, 3] % 100 < suffix_first_percent
            forms, outputs = [], []
            for k, text in enumerate(texts):
                if plain[k] or not text or any(m in text for m in marks_bytes):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                a, b = first[k] - index.begins[k], second[k] - index.begins[k]
                head, tail = before_prefix + text[:a], before_suffix + text[b:]
                forms.append("spm" if suffix_first[k] else "psm")
                outputs.append((tail + head if suffix_first[k] else head + tail) + before_middle + text[a:b])
            unchanged = np.array([f == "plain" for f in forms])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(index.sizes), pa.array(forms), pa.array(prefix_chars, mask=unchanged),
                 pa.array(middle_chars, mask=unchanged), pa.array(outputs, pa.binary())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return map_documents(documents_only(docs, id_col, text_col), rearrange, SCHEMA)


def restore_texts(rearranged: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """The rows of :func:`fill_in_middle` with ``restored``, the text that
    ``output`` and ``form`` stand for."""
    output = F.col("output").cast("string")
    head, middle = F.substring_index(output, marks.middle, 1), F.substring_index(output, marks.middle, -1)

    def parts(first: str, second: str):
        """What follows each of two marks in the text before the middle."""
        return F.substr(F.substring_index(head, second, 1), F.lit(len(first) + 1)), F.substring_index(head, second, -1)

    prefix, suffix = parts(marks.prefix, marks.suffix)
    late_suffix, late_prefix = parts(marks.suffix, marks.prefix)
    return rearranged.withColumn(
        "restored", F.when(F.col("form") == "psm", F.concat(prefix, middle, suffix))
        .when(F.col("form") == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output))
