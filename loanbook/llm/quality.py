"""Text quality from document statistics by gradient-boosted trees.

Statistics are computed once for every whole text. Trees are grown on
histograms of binned statistics from a bounded sample of labelled documents,
then flattened into arrays, so that a batch of documents walks down all trees
at once in NumPy."""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.text import documents_only, map_documents
from loanbook.session import materialize

#: Most labelled documents used to fit the trees.
FIT_DOCUMENTS = 20_000

STATISTICS = [
    "log_bytes", "log_words", "mean_word_length", "longest_word_log", "upper_share", "digit_share", "symbol_share",
    "punctuation_share", "exclamation_share", "bar_share", "space_share", "non_ascii_share", "control_share",
    "distinct_word_share", "top_word_share", "repeated_next_share", "short_word_share", "log_lines",
    "repeated_line_share", "words_per_line_log", "symbol_end_share", "upper_word_share", "byte_entropy", "distinct_bytes"]

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
            "symbol": b"#$%&*+<=>@\\^_`{}~/[]", "punctuation": b".,;:?'\"()-", "exclamation": b"!", "bar": b"|",
            "space": b" \t\r\n\x0b\x0c", "non_ascii": bytes(range(128, 256)),
            "control": bytes([*range(9), *range(14, 32), 127])}
_MASKS = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}


def statistics_of(text: bytes) -> list[float]:
    """The statistics of one whole text, in the order of ``STATISTICS``."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, words, lines = max(len(text), 1), text.split(), text.split(b"\n")
    share = {name: float(counts[mask].sum()) / n for name, mask in _MASKS.items()}
    n_words = max(len(words), 1)
    seen = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    p = counts[counts > 0] / n
    filled = [line for line in lines if line.strip()]
    sample_ends = Counter(w[-1] for w in words)
    letters = max(share["upper"] + share["lower"], 1e-9)
    return [
        np.log1p(len(text)), np.log1p(len(words)), float(lengths.mean()) if len(words) else 0.0,
        np.log1p(lengths.max()) if len(words) else 0.0, share["upper"] / letters, share["digit"], share["symbol"],
        share["punctuation"], share["exclamation"], share["bar"], share["space"], share["non_ascii"], share["control"],
        len(seen) / n_words, max(seen.values(), default=0) / n_words, sum(map(eq, words, words[1:])) / n_words,
        float((lengths <= 3).sum()) / n_words, np.log1p(len(lines)), 1 - len(set(filled)) / max(len(filled), 1),
        np.log1p(len(words) / max(len(filled), 1)),
        sum(c for end, c in sample_ends.items() if _MASKS["symbol"][end] or _MASKS["exclamation"][end]) / n_words,
        sum(c for w, c in seen.items() if len(w) > 1 and w.isupper()) / n_words,
        float(-(p * np.log2(p)).sum()) if len(text) else 0.0, float((counts > 0).sum())]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``statistics`` (doubles, see ``STATISTICS``) of each row."""
    def compute(runs):
        for ids, texts in runs:
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([statistics_of(t) for t in texts], pa.list_(pa.float64()))], names=["doc_id", "statistics"])
    return map_documents(documents_only(docs, id_col, text_col), compute, "doc_id bigint, statistics array<double>")


class BoostedTrees:
    """Binary gradient boosting on binned features. All trees lie in shared
    arrays: feature, threshold, first child (the second follows it), value."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
                 bins: int = 64, ridge: float = 2.0, least_rows: int = 12):
        self.feature, self.threshold, self.child, self.value, self.roots = [], [], [], [], []
        self.depth = depth
        mean = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(mean / (1 - mean)))
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
        binned = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)]) \
            if len(x) else np.zeros((0, x.shape[1]), np.int64)
        raw = np.full(len(y), self.base)
        for _ in range(trees if 0 < y.sum() < len(y) else 0):
            p = 1 / (1 + np.exp(-raw))
            gradient, weight = y - p, p * (1 - p)
            self.roots.append(len(self.feature))
            self._grow(binned, edges, gradient, weight, np.arange(len(y)), depth, rate, bins, ridge, least_rows, raw)
        self.feature, self.child = np.array(self.feature, np.int32), np.array(self.child, np.int32)
        self.threshold, self.value = np.array(self.threshold), np.array(self.value)
        self.roots = np.array(self.roots, np.int32)

    def _grow(self, binned, edges, gradient, weight, rows, depth, rate, bins, ridge, least_rows, raw) -> None:
        """Breadth first, so that the two children of a node lie together."""
        waiting = [(self._node(), rows, depth)]
        while waiting:
            node, rows, left_depth = waiting.pop(0)
            g, w = gradient[rows], weight[rows]
            split = self._best_split(binned[rows], g, w, bins, ridge, least_rows) if left_depth else None
            if split is None:
                self.value[node] = rate * g.sum() / (w.sum() + ridge)
                raw[rows] += self.value[node]
                continue
            feature, cut = split
            below = binned[rows, feature] <= cut
            self.feature[node], self.threshold[node], self.child[node] = feature, edges[feature][cut], len(self.feature)
            low, high = self._node(), self._node()
            waiting += [(low, rows[below], left_depth - 1), (high, rows[~below], left_depth - 1)]

    def _node(self) -> int:
        for array, empty in ((self.feature, 0), (self.threshold, np.inf), (self.child, -1), (self.value, 0.0)):
            array.append(empty)
        return len(self.feature) - 1

    @staticmethod
    def _best_split(binned, g, w, bins, ridge, least_rows) -> tuple[int, int] | None:
        n_features = binned.shape[1]
        place = (binned + np.arange(n_features) * bins).ravel()
        def histogram(v):
            return np.bincount(place, None if v is None else np.repeat(v, n_features), n_features * bins) \
                .reshape(n_features, bins).cumsum(axis=1)
        gl, wl, nl = histogram(g), histogram(w), histogram(None)
        gr, wr, nr = g.sum() - gl, w.sum() - wl, len(g) - nl
        gain = gl ** 2 / (wl + ridge) + gr ** 2 / (wr + ridge) - g.sum() ** 2 / (w.sum() + ridge)
        gain[(nl < least_rows) | (nr < least_rows)] = 0
        best = int(gain.argmax())
        return divmod(best, bins) if gain.flat[best] > 1e-6 else None

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        raw = np.full(len(x), self.base)
        if len(self.roots) and len(x):
            at = np.tile(self.roots, (len(x), 1))
            rows = np.arange(len(x))[:, None]
            for _ in range(self.depth):
                below = x[rows, self.feature[at]] <= self.threshold[at]
                inner = self.child[at] >= 0
                at = np.where(inner, self.child[at] + ~below, at)
            raw += self.value[at].sum(axis=1)
        return 1 / (1 + np.exp(-raw))


def as_rows(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(-1, len(STATISTICS))


def score_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``statistics``
    for every row of ``docs``.

    ``labelled`` holds ``doc_id`` and ``label`` of at most about 20,000
    documents (see :func:`loanbook.llm.labels.labelled_sample`). NULL and empty
    texts are scored by their statistics like others; repeated rows and NULL
    ids are kept; other columns are ignored. Without labels, or with labels of
    one kind only, all scores equal the share of label 1, drawn towards 0.5."""
    statistics = materialize(document_statistics(docs, id_col, text_col), "document-statistics")
    fitted = statistics.join(F.broadcast(labelled), "doc_id").select("doc_id", "label", "statistics").toArrow() \
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    model = docs.sparkSession.sparkContext.broadcast(
        BoostedTrees(as_rows(fitted["statistics"]), fitted["label"].to_numpy().astype(np.float64)))

    def predict(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.value.predict(as_rows(batch.column(1)))), batch.column(1)],
                names=["doc_id", "score", "statistics"])

    return statistics.mapInArrow(predict, "doc_id bigint, score double, statistics array<double>")
