"""Toxicity of texts, with disguised words restored first.

Writers hide insults by look-alike characters (``1d10t``), separators
(``i.d.i.o.t``, ``i d i o t``) and stretched letters (``idiooot``). Such a token
is read as a noisy channel: a lattice holds every reading of every character,
and Viterbi search picks the likeliest one under a character trigram model of
the corpus and of the learned toxic words. Between letters written apart, each
space is read as silent or as the end of a word. A token without any such sign
has a single reading and is left alone.

The restored words are looked up in a lexicon of toxicity evidence learned from
labelled documents, and a small logistic model turns the evidence into a score."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.text import documents_only, map_documents
from loanbook.session import materialize

#: Labels are sent to every task up to this number; more are joined by a shuffle.
MOST_SENT_LABELS = 1_000_000
#: A task hands on its counts when it has so many, so that its memory is bounded.
MOST_COUNTS = 200_000
#: Most entries of the lexicon, and most trigrams of the character model.
MOST_ENTRIES, MOST_TRIGRAMS = 20_000, 200_000
#: A lexicon entry must occur in more labelled toxic documents than this.
LEAST_TOXIC = 4

#: Letters that a character can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou"}
SEPARATORS = set(".-_*~'’·,/\\")
EDGES = ".,;:!?\"'()[]{}<>#%&*|~-_=/\\`…«»„“”’"
#: A letter three times in a row.
STRETCHED = re.compile(r"(\w)\1\1")
#: A character more than three times in a row; three say as much.
REPEATED = re.compile(r"(.)\1{3,}")
#: Letters written apart by single spaces.
SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
BOUNDARY = "\n"
#: Letters written apart are read twice, the second time with so much in favour
#: of a word's end at a space: ``a n i t w i t`` may be one word or two.
END_WEIGHTS = (0.0, 3.0)


class Restorer:
    """Viterbi reading of disguised tokens."""

    def __init__(self, trigrams: dict[str, float]):
        """``trigrams`` maps three characters, word boundaries included, to
        weights; the model is their conditional probability, smoothed."""
        contexts, letters = Counter(), Counter()
        for t, n in trigrams.items():
            contexts[t[:2]] += n
            letters[t[2]] += n
        total = sum(letters.values()) or 1.0
        self.rare = float(np.log(0.02 / (len(letters) + 1)))
        self.single = {c: float(np.log(0.1 * n / total + 1e-7)) for c, n in letters.items()}
        self.triple = {t: float(np.log(0.9 * n / (contexts[t[:2]] + 2) + 0.1 * letters[t[2]] / total)) for t, n in trigrams.items()}

    def _cost(self, context: str, letter: str) -> float:
        found = self.triple.get(context + letter)
        return found if found is not None else self.single.get(letter, self.rare)

    def restore(self, token: str) -> str:
        """The likeliest plain word behind a lower-case token."""
        return "".join(self.words(token))

    def words(self, run: str, end_weight: float = 0.0) -> list[str]:
        """The likeliest plain words behind lower-case characters, between which
        a space may be silent or end a word."""
        # The letters read so far are a chain of pairs: (earlier ones, last one).
        best: dict[str, tuple[float, tuple]] = {BOUNDARY * 2: (0.0, ())}
        before = ""
        for seen in run:
            following: dict[str, tuple[float, tuple]] = {}
            if seen == " ":
                for context, (score, read) in best.items():
                    ended = score + (self._cost(context, BOUNDARY) + end_weight if context[1] != BOUNDARY else 0.0)
                    for state, value, chain in ((context, score - 0.3, read), (BOUNDARY * 2, ended, (read, BOUNDARY))):
                        if following.get(state, (-np.inf,))[0] < value:
                            following[state] = (value, chain)
                best = following
                continue
            repeated, before = before == seen, seen
            readings = [(c, -0.7) for c in LOOKALIKES.get(seen, "")]
            if seen.isalpha():
                readings.append((seen, 0.0))
            elif not readings:
                readings.append((seen, -6.0))
            for context, (score, read) in best.items():
                silent = -0.3 if seen in SEPARATORS else -0.5 if repeated and context[1] != BOUNDARY else None
                if silent is not None and following.get(context, (-np.inf,))[0] < score + silent:
                    following[context] = (score + silent, read)
                for letter, channel in readings:
                    value, state = score + channel + self._cost(context, letter), context[1] + letter
                    if following.get(state, (-np.inf,))[0] < value:
                        following[state] = (value, (read, letter))
            best = following
        chain = max(best.items(), key=lambda item: item[1][0] + self._cost(item[0], BOUNDARY))[1][1]
        letters = []
        while chain:
            chain, letter = chain
            letters.append(letter)
        return "".join(reversed(letters)).split(BOUNDARY)


def with_edge_letters(token: str, word: str) -> str:
    """The word with an ``@`` or ``$`` before it, or one or two ``$`` after it,
    which may stand for letters; longer runs are decoration."""
    start = token.find(word)
    before, after = token[:start], token[start + len(word):]
    dollars = len(after) - len(after.lstrip("$"))
    return (before[-1:] if before[-1:] in ("@", "$") and before[-2:-1] != before[-1:] else "") + word + \
        ("$" * dollars if dollars < 3 else "")


def plain_word(token: str, restorer: Restorer | None) -> str:
    """A lower-case token without punctuation at its edges, restored if it has
    look-alikes, separators or stretched letters among its letters."""
    word = token.strip(EDGES)
    if restorer and len(word) > 2:
        form = with_edge_letters(token, word)
        if form != word or (STRETCHED.search(word) if word.isalpha() else any(map(str.isalpha, word))):
            restored = restorer.restore(REPEATED.sub(r"\1\1\1", form))
            return restored if form == word or restored.isalpha() else word
    return word


def joined_letters(text: str, restorer: Restorer) -> list[str]:
    """Restored words of letters that stand apart in a lower-case text."""
    found = (word for run in SPACED.findall(text) if sum(map(str.isalnum, run[::2])) >= 3
             for weight in END_WEIGHTS for word in restorer.words(run, weight) if word)
    return list(dict.fromkeys(found))


def entries(word: str) -> list[str]:
    """Lexicon entries that speak for a word: itself and its first letters,
    which cover inflected and compound forms."""
    return [word, *(word[:k] + "-" for k in (4, 5) if len(word) > k)]


def _fit_texts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Texts of the labelled documents, with ``label``."""
    return materialize(docs.join(labelled, "doc_id")
                       .withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2))), "labelled-texts")


def _document_counts(texts: DataFrame, only: set[str] | None) -> DataFrame:
    """``entry``, ``n0``, ``n1``: in how many texts of each half each entry occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(only)
    schema = pa.schema([("entry", pa.string()), ("n", pa.int64())])

    def count(runs):
        total, wanted = Counter(), shared.value
        for _, batch in runs:
            for text in batch:
                words = {plain_word(t, None) for t in set(text.decode("utf-8", "replace").lower().split())}
                found = {e for w in words for e in entries(w)}
                total.update(found if wanted is None else found & wanted)
            if len(total) > MOST_COUNTS:
                yield pa.RecordBatch.from_pydict({"entry": list(total), "n": list(total.values())}, schema=schema)
                total.clear()
        yield pa.RecordBatch.from_pydict({"entry": list(total), "n": list(total.values())}, schema=schema)

    first, second = (map_documents(texts.where(F.col("half") == half).select("doc_id", "text"), count, "entry string, n bigint")
                     .withColumn("half", F.lit(half)) for half in (0, 1))
    return first.unionByName(second).groupBy("entry").agg(
        *(F.sum(F.when(F.col("half") == half, F.col("n")).otherwise(0)).alias(f"n{half}") for half in (0, 1)))


def _trigram_counts(texts: DataFrame) -> dict[str, float]:
    """Letter trigrams of the texts' words, the most frequent ones."""
    def count(runs):
        total = Counter()
        for _, batch in runs:
            words = Counter(w for t in batch for w in t.decode("utf-8", "replace").lower().split())
            for token, n in words.items():
                word = token.strip(EDGES)
                if word.isalpha() and len(word) < 30:
                    padded = BOUNDARY * 2 + word + BOUNDARY
                    for i in range(len(padded) - 2):
                        total[padded[i:i + 3]] += n
        yield pa.RecordBatch.from_pydict({"trigram": list(total), "n": list(total.values())},
                                         schema=pa.schema([("trigram", pa.string()), ("n", pa.int64())]))

    rows = map_documents(texts.select("doc_id", "text"), count, "trigram string, n bigint").groupBy("trigram") \
        .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "trigram").limit(MOST_TRIGRAMS).collect()
    return {r["trigram"]: float(r["n"]) for r in rows}


def with_words(trigrams: dict[str, float], words: dict[str, float]) -> dict[str, float]:
    """Give the trigrams of the listed words as much weight as all others."""
    own = Counter()
    for word, weight in words.items():
        padded = BOUNDARY * 2 + word + BOUNDARY
        for i in range(len(padded) - 2):
            own[padded[i:i + 3]] += weight
    scale = (sum(trigrams.values()) or 1.0) / (sum(own.values()) or 1.0)
    return dict(Counter(trigrams) + Counter({t: n * scale for t, n in own.items()}))


def evidence_features(values: list[float], n_words: int) -> list[float]:
    """What the score sees of a text: its strongest entries, their sum and how
    dense they are."""
    top = sorted(values, reverse=True)[:3] + [0.0] * 3
    return [1.0, top[0], top[1], top[2], min(sum(values), 60.0) / 10, 100 * min(len(values) / max(n_words, 1), 0.05)]


def _newton_sums(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Over all ``features`` and ``label``: the curvature of the logistic loss at
    ``weights``, with its downward slope as last column."""
    size = len(weights)

    def add_up(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, size)
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            total += x.T @ np.column_stack([x * (p * (1 - p))[:, None], batch.column(1).to_numpy() - p])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

    found = rows.select("features", "label").mapInArrow(add_up, "sums array<double>").collect()
    return np.sum([r["sums"] for r in found] + [np.zeros(size * (size + 1))], axis=0).reshape(size, size + 1)


def fit_logistic(rows: DataFrame, size: int, ridge: float = 0.05) -> np.ndarray:
    """Logistic weights by Newton steps; the first feature is the constant."""
    weights = np.zeros(size)
    penalty = ridge * np.eye(size)
    penalty[0, 0] = 1e-3
    for _ in range(30):
        sums = _newton_sums(rows, weights)
        step = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1] - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


class ToxicityModel:
    """Lexicon, restorer and score weights; small enough to send to every task."""

    LIMIT = 500_000

    def __init__(self, lexicon: dict[str, float], restorer: Restorer, weights: np.ndarray):
        self.lexicon, self.restorer, self.weights = lexicon, restorer, weights
        self.harmless: set[str] = set()

    def read(self, text: str) -> tuple[dict[str, float], int]:
        """Restored words with evidence of toxicity, and the number of words.
        Tokens known to have no evidence are remembered and skipped."""
        if len(self.harmless) > self.LIMIT:
            self.harmless.clear()
        text = text.lower()
        tokens = text.split()
        words = {t: plain_word(t, self.restorer) for t in set(tokens) - self.harmless}
        found = {w: self._evidence(w) for w in [*words.values(), *joined_letters(text, self.restorer)]}
        self.harmless.update(t for t, w in words.items() if not found[w])
        return {w: v for w, v in found.items() if v}, len(tokens)

    def _evidence(self, word: str) -> float:
        return max(self.lexicon.get(e, 0.0) for e in entries(word))

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _log_odds(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Log odds of entries that speak for toxicity, from the toxic and the clean
    documents that have them."""
    odds = {e: float(np.log((n / (n_toxic + 1)) / ((clean.get(e, 0) + 0.5) / (n_clean + 1))))
            for e, n in toxic.items() if e and n > LEAST_TOXIC}
    # An entry counts for as much as the fewer its toxic documents could show by chance.
    odds = {e: v * (1 - 2 / toxic[e] ** 0.5) for e, v in odds.items() if v > 1.5}
    return dict(sorted(odds.items(), key=lambda item: (-item[1], item[0]))[:MOST_ENTRIES])


def _lexicons(texts: DataFrame) -> list[dict[str, float]]:
    """Three lexicons: of the first half of the texts, of the second, and of all."""
    both = F.col("n0") + F.col("n1")
    found = _document_counts(texts.where("label = 1"), None).where(both > LEAST_TOXIC) \
        .orderBy(both.desc(), "entry").limit(10 * MOST_ENTRIES).collect()
    toxic = {r["entry"]: (r["n0"], r["n1"]) for r in found}
    clean = {r["entry"]: (r["n0"], r["n1"]) for r in _document_counts(texts.where("label = 0"), set(toxic)).toLocalIterator()}
    sizes = Counter({(r["half"], r["label"]): r["count"] for r in texts.groupBy("half", "label").count().collect()})
    return [_log_odds(*({e: sum(n[h] for h in halves) for e, n in counts.items()} for counts in (toxic, clean)),
                      *(sum(sizes[h, label] for h in halves) for label in (1, 0)))
            for halves in ((0,), (1,), (0, 1))]


def fit_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on every labelled document: ``labelled`` has ``doc_id`` and ``label``,
    each id once. All of them teach the lexicon, the character model and how far
    to trust the lexicon. For the last, each half is read with a lexicon of the
    other one, as a text says too much about words that it taught itself."""
    labelled = materialize(labelled, "labels")
    if labelled.count() <= MOST_SENT_LABELS:
        labelled = F.broadcast(labelled)
    texts = _fit_texts(documents_only(docs, id_col, text_col), labelled)
    trigrams = _trigram_counts(texts)
    first, second, whole = (
        ToxicityModel(lexicon, Restorer(with_words(trigrams, {e: v for e, v in lexicon.items() if e.isalpha()})), np.zeros(6))
        for lexicon in _lexicons(texts))
    read = [_features(texts.where(F.col("half") == half).select("doc_id", "text"), other) for half, other in ((0, second), (1, first))]
    rows = read[0].unionByName(read[1]).join(labelled, "doc_id")
    whole.weights = fit_logistic(materialize(rows.select("features", "label"), "toxicity-features"), 6)
    return whole


def _features(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(runs):
        model = shared.value
        for ids, texts in runs:
            found = [model.read(t.decode("utf-8", "replace")) for t in texts]
            features = [evidence_features(list(f.values()), n) for f, n in found]
            score = model.score(np.array(features))
            words = [sorted(f, key=lambda w: (-f[w], w))[:10] for f, _ in found]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(score), pa.array(words, pa.list_(pa.string())), pa.array(features, pa.list_(pa.float64()))],
                names=["doc_id", "score", "evidence", "features"])

    return map_documents(docs, read, "doc_id bigint, score double, evidence array<string>, features array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for toxic texts) and ``evidence``
    (up to ten restored words that speak for it) for every row.

    NULL and empty texts have no evidence and get the lowest score; repeated
    rows and NULL ids are kept; other columns are ignored."""
    return _features(documents_only(docs, id_col, text_col), model).select("doc_id", "score", "evidence")
