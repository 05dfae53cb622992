"""Toxic spans by a linear-chain conditional random field.

Labels exist for documents only, so tokens get theirs first: in a toxic document, a word is labelled
toxic when it, or its beginning, occurs in toxic documents far more often than chance allows. The field
learns from those tokens how toxic words look (whole words, beginnings and endings) and that they come
in runs. Its forward-backward marginals give every token's probability; their squares add up to the document's
score, and the tokens above one half are its offending spans.

Texts are laid out in rows of ``WINDOW`` words, so that many are tagged at once and a text of any length costs
the same per word. The chain runs on from row to row; only training looks at single rows.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
WINDOW = 64
PADDING = -1e4  # the score of places after a text's last word
HASHED = 1 << 18
#: Training uses at most so many labelled documents of each class, none longer than MAX_CHARS.
SAMPLE = {1: 1500, 0: 4500}
MAX_CHARS = 20_000
RESULT = "score double, toxic_words double, spans array<struct<start: int, end: int>>"


def word_features(word: str) -> list[int]:
    parts = ("w" + word, "3" + word[:3], "4" + word[:4], "5" + word[:5], "e" + word[-4:])
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % HASHED for p in parts]


def message(odds: np.ndarray, t: np.ndarray) -> np.ndarray:
    """What log-odds of a word being toxic say about its neighbour; ``t`` holds the factors [own label, neighbour's]."""
    r = np.exp(np.clip(odds, -30, 30))
    return np.log((t[0, 1] + t[1, 1] * r) / (t[0, 0] + t[1, 0] * r))


def passes(e: np.ndarray, step: np.ndarray, enter: np.ndarray | float = 0.0, leave: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of "toxic" from the words up to each place, and from those after it. e: windows x places;
    ``enter`` and ``leave``: what the words before and after each window say about its first and last one."""
    t = np.exp(step)
    before, after = np.empty_like(e), np.zeros_like(e)
    before[:, 0] = e[:, 0] + enter
    for k in range(1, e.shape[1]):
        before[:, k] = e[:, k] + message(before[:, k - 1], t)
    after[:, -1] = leave
    for k in range(e.shape[1] - 1, 0, -1):
        after[:, k - 1] = np.where(e[:, k] > PADDING, message(e[:, k] + after[:, k], t.T), 0)
    return before, after


def chained(e: np.ndarray, step: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``passes`` over texts of several windows; ``begins`` marks each text's first one.

    Windows are passed again with what their neighbours say, until that no longer changes anything: mostly
    once, as words rarely matter over so many places."""
    t = np.exp(step)
    enter, leave = np.zeros(len(e), e.dtype), np.zeros(len(e), e.dtype)
    before, after = passes(e, step)
    later = np.flatnonzero(~begins)
    while True:
        heard, told = enter.copy(), leave.copy()
        heard[later] = message(before[later - 1, -1], t)
        told[later - 1] = message(e[later, 0] + after[later, 0], t.T)
        again = np.flatnonzero((abs(heard - enter) > 1e-4) | (abs(told - leave) > 1e-4))
        if not len(again):
            return before, after
        enter[again], leave[again] = heard[again], told[again]
        before[again], after[again] = passes(e[again], step, enter[again], leave[again])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def windows(values: np.ndarray, lengths: np.ndarray, fill: float) -> tuple[np.ndarray, np.ndarray]:
    """Texts' values cut into rows of WINDOW, and the place of each value in the flattened rows."""
    rows = -(-lengths // WINDOW)
    first = (np.cumsum(rows) - rows) * WINDOW - (np.cumsum(lengths) - lengths)
    at = np.arange(len(values)) + np.repeat(first, lengths)
    out = np.full(int(rows.sum()) * WINDOW, fill, dtype=values.dtype)
    out[at] = values
    return out.reshape(-1, WINDOW), at


class Emissions(dict):
    """A word's score for being toxic, computed once for each distinct word."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = float(self.weights[word_features(word.lower())].sum())
        return value


class Model:
    def __init__(self, weights: np.ndarray, step: np.ndarray, document: np.ndarray):
        self.weights, self.step, self.document = weights, step, document

    def marginals(self, words: list[list[str]], known: Emissions) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the texts' lengths in words."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        e = np.fromiter((known[w] for text in words for w in text), np.float32, int(lengths.sum()))
        grid, at = windows(e, lengths, PADDING)
        begins = np.zeros(len(grid), dtype=bool)
        rows = -(-lengths // WINDOW)
        begins[(np.cumsum(rows) - rows)[rows > 0]] = True
        before, after = chained(grid, self.step.astype(np.float32), begins)
        return sigmoid((before + after).ravel()[at]), lengths

    def score(self, texts: pd.Series, known: Emissions) -> pd.DataFrame:
        words = [WORD.findall(t) for t in texts]
        p, lengths = self.marginals(words, known)
        ends = np.cumsum(lengths)
        total = evidence(p, ends)
        spans = [[] for _ in words]
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(p >= 0.5), side="right")):
            marked = p[ends[i] - lengths[i]:ends[i]] >= 0.5
            spans[i] = [{"start": m.start(), "end": m.end()} for m, toxic in zip(WORD.finditer(texts.iloc[i]), marked) if toxic]
        return pd.DataFrame({"score": sigmoid(document_features(total, lengths) @ self.document), "toxic_words": total, "spans": spans})


def evidence(p: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each text's sum of squared marginals: many words with a faint suspicion must not add up in a long text."""
    return np.diff(np.concatenate([[0.0], np.cumsum(np.square(p), dtype=np.float64)])[np.concatenate([[0], ends])])


def document_features(total: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log(total + 0.05), np.log((total + 0.05) / (lengths + 20))], axis=1)


def without_near_copies(words: list[list[str]]) -> list[int]:
    """Indexes of texts that share none of a few lowest five-word hashes with an earlier one: copies would
    otherwise make their chance words look typical of their label."""
    seen, kept = set(), []
    for i, text in enumerate(words):
        runs = sorted({zlib.crc32(" ".join(text[k:k + 5]).encode("utf-8", "surrogatepass")) for k in range(max(1, len(text) - 4))})[:4]
        if seen.isdisjoint(runs):
            kept.append(i)
        seen.update(runs)
    return kept


def toxic_parts(words: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Words and beginnings whose documents are toxic far beyond chance (a likelihood ratio of e^8)."""
    counts = {0: Counter(), 1: Counter()}
    for text, y in zip(words, toxic):
        counts[int(y)].update({part for w in text for part in (w, w[:4] + "*", w[:5] + "*")})
    share = toxic.mean()
    found = set()
    for part, a in counts[1].items():
        b = counts[0][part]
        rate = a / (a + b)
        gain = a * np.log(rate / share) + (b * np.log((1 - rate) / (1 - share)) if b else 0)
        if rate > 0.8 and gain > 8:
            found.add(part)
    return found


def fit(texts: list[str], toxic: list[int], rounds: int = 40) -> Model:
    """A model from texts and their labels. Without both labels, every text gets the share of toxic ones."""
    one: dict[str, str] = {}  # a single copy of each distinct word
    words = [[one.setdefault(w, w) for w in map(str.lower, WORD.findall(t or ""))] for t in texts]
    kept = without_near_copies(words)
    words, y = [words[i] for i in kept], np.array([toxic[i] for i in kept], dtype=np.int64)
    step = np.array([[0.0, 0.0], [0.0, 0.0]])
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return Model(np.zeros(HASHED, np.float32), step, np.array([np.log(share / (1 - share)), 0, 0]))
    parts = toxic_parts(words, y)
    ids: dict[str, int] = {}
    tokens = np.array([ids.setdefault(w, len(ids)) for text in words for w in text], dtype=np.int64)
    features = np.array([word_features(w) for w in ids], dtype=np.int64).reshape(-1, 5)
    marked = np.array([not parts.isdisjoint((w, w[:4] + "*", w[:5] + "*")) for w in ids], dtype=bool)
    lengths = np.array([len(text) for text in words], dtype=np.int64)
    grid, _ = windows(tokens, lengths, -1)
    of = np.repeat(y, -(-lengths // WINDOW))
    labels = np.where(grid >= 0, marked[grid], False) & (of[:, None] == 1)
    # All windows with a toxic word and as many others, at least a few thousand.
    rest = np.flatnonzero(~labels.any(axis=1))
    some = rest[np.linspace(0, len(rest) - 1, min(len(rest), max(4000, int(labels.any(axis=1).sum())))).astype(int)] if len(rest) else rest
    chosen = np.concatenate([np.flatnonzero(labels.any(axis=1)), some])
    grid, labels = grid[chosen], labels[chosen].astype(np.float64)
    real = grid >= 0
    weights, squares = np.zeros(HASHED), np.full(HASHED, 1e-2)
    weights[features.ravel()] = -0.5
    step_squares = np.full((2, 2), 1e-2)
    for _ in range(rounds):
        e = np.where(real, weights[features].sum(axis=1)[grid], PADDING)
        before, after = passes(e, step)
        p = sigmoid(before + after)
        by_word = np.bincount(grid[real], weights=(labels - p)[real], minlength=len(ids))
        gradient = np.bincount(features.ravel(), weights=np.repeat(by_word, 5), minlength=HASHED) - 0.05 * weights
        odds = [[i * before[:, :-1] + step[i, j] + j * (e + after)[:, 1:] for j in (0, 1)] for i in (0, 1)]
        pairs = np.exp(np.clip(np.array(odds) - np.logaddexp.reduce(np.array(odds).reshape(4, *before[:, 1:].shape), axis=0), -50, 0))
        true = np.array([[((labels[:, :-1] == i) & (labels[:, 1:] == j)) for j in (0, 1)] for i in (0, 1)])
        step_gradient = (true - pairs)[:, :, real[:, 1:]].sum(axis=2) - 0.05 * step
        squares += gradient ** 2
        step_squares += step_gradient ** 2
        weights += 0.4 * gradient / np.sqrt(squares)
        step = np.clip(step + 0.2 * step_gradient / np.sqrt(step_squares), -4, 4)
    model = Model(weights.astype(np.float32), step, np.zeros(3))
    p, lengths = model.marginals(words, Emissions(model.weights))
    total = evidence(p, np.cumsum(lengths))
    model.document = logistic(document_features(total, lengths), y)
    return model


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton steps with a small penalty."""
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [0.3] * (x.shape[1] - 1))
    for _ in range(25):
        p = sigmoid(x @ w)
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id: never used for training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: dict[int, int] = SAMPLE) -> Model:
    """Fits a model to a bounded, repeatable sample of the labelled documents that aren't held out.

    The fit is one task on an executor; only the model's weights come back."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == y).orderBy(order, "doc_id").limit(n) for y, n in sample.items()]
    # As many ids as the sample has rows.
    rows = (docs.where(F.length("text") <= MAX_CHARS).select("doc_id", "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "text", "toxic"))

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(batches).sort_values(["doc_id", "text"])
        yield pd.DataFrame({"model": [pickle.dumps(fit(list(sample.text), list(sample.toxic)))]})

    found = rows.repartition(1).mapInPandas(fitted, "model binary").first() if rows.take(1) else None
    return pickle.loads(bytes(found[0])) if found else fit([], [])


def toxicity(model: Model, text: Column) -> Column:
    """A struct of score (0 to 1), toxic_words (their number, counted by squared probability) and spans (code points, end exclusive)."""

    @F.pandas_udf(RESULT)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Emissions(model.weights)
        for texts in batches:
            texts, parts = texts.fillna(""), []
            upto = texts.str.len().cumsum() // 4_000_000  # characters at a time
            for _, part in texts.groupby(upto.to_numpy()):
                parts.append(model.score(part, known))
            yield pd.concat(parts) if parts else pd.DataFrame({"score": [], "toxic_words": [], "spans": []})

    return scored(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted, toxic_words, spans.

    Only the text is an input of a score; null text counts as empty and gets the score of a text without
    toxic words. Equal texts get equal scores. Other columns are ignored; an empty table gives no rows,
    and without usable labels all texts score alike.
    """
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(train(docs, labels), F.col("text")).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.toxic_words", "t.spans")


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, with their own columns."""
    model = train(docs, labels)
    return docs.withColumn("__toxicity", toxicity(model, F.col("text"))["score"]).where("__toxicity < 0.5").drop("__toxicity")
