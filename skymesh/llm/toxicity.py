"""Toxicity by a classifier chain over text categories.

The categories are predicted in a fixed order. Each has a linear model over the
words and word parts that stand out in its category; from the second on, the
model also sees the probabilities of the categories before it. For training,
those probabilities come from models that did not see the document (out-of-fold),
so the later model learns how far it can trust them.

Models are fitted on a bounded random sample of labelled documents and applied to
every whole text. A null, empty or wordless text has no evidence: it gets each
category's probability for texts without any known sign. Rows whose label is null
train nothing in that category. Without labelled rows of both kinds, a category's
probability is the share of positives seen (0 without any).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.llm.words import WordCache

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as signs, beside the word itself.
STEMS = (5, 6, 7)
FOLDS = 4


def signs_of_word(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    parts = {f"{word}$", *(word[:n] for n in STEMS if len(word) >= n)}
    return [xxhash.xxh3_64_intdigest(p) >> 1 for p in parts]


def signs_of_text(text: str | None, cache: WordCache) -> set[int]:
    found: set[int] = set()
    for word in set(LETTERS.findall((text or "").lower())):
        found.update(cache[word])
    return found


class Signs:
    """Which signs the training texts hold: pairs of a text's row and a sign's number."""

    def __init__(self, texts: list[str | None]):
        cache = WordCache(signs_of_word, 50_000)
        sets = [np.fromiter(signs_of_text(t, cache), np.int64) for t in texts]
        self.n_rows = len(sets)
        self.rows = np.repeat(np.arange(len(sets)), np.array([len(s) for s in sets], int))
        every = np.concatenate([np.empty(0, np.int64), *sets])
        self.names, self.columns = np.unique(every, return_inverse=True)


class LinearModel:
    """Logistic regression over the signs that are most unevenly spread between the two classes."""

    def __init__(self, signs: Signs, use: np.ndarray, before: np.ndarray, y: np.ndarray, size: int = 3000, least: float = 3.0):
        """Fit on the rows of the mask ``use``; ``before`` holds the earlier categories' probabilities."""
        n, n_pos = int(use.sum()), int(y[use].sum())
        self.chosen = np.empty(0, np.int64)
        self.weights = np.empty(0)
        self.chain = np.zeros(before.shape[1])
        self.bias = np.log((n_pos + 0.5) / (n - n_pos + 0.5)) if n_pos else -40.0
        if not 0 < n_pos < n:
            return
        held = use[signs.rows]
        rows, columns = signs.rows[held], signs.columns[held]
        seen = np.bincount(columns, minlength=len(signs.names))
        hits = np.bincount(columns, y[rows], len(signs.names))
        share = n_pos / n
        z = (hits - seen * share) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
        chosen = np.flatnonzero((seen >= 3) & (np.abs(z) >= least))
        self.chosen = chosen[np.argsort(-np.abs(z[chosen]), kind="stable")[:size]]
        place = np.full(len(signs.names), -1)
        place[self.chosen] = np.arange(len(self.chosen))
        held = place[columns] >= 0
        number = np.cumsum(use) - 1
        self._descend(number[rows[held]], place[columns[held]], before[use], y[use])

    def _descend(self, rows, columns, before, y, steps: int = 300, ridge: float = 0.5) -> None:
        """Gradient steps with a rate of its own for each weight, on the penalised log-likelihood."""
        size = len(self.chosen)
        theta = np.concatenate([np.zeros(size + before.shape[1]), [self.bias]])
        square, speed = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            w, c, b = theta[:size], theta[size:-1], theta[-1]
            miss = sigmoid(np.bincount(rows, w[columns], len(y)) + before @ c + b) - y
            grad = np.concatenate([np.bincount(columns, miss[rows], size) + ridge * w, before.T @ miss + ridge * c, [miss.sum()]])
            speed = 0.9 * speed + 0.1 * grad
            square = 0.99 * square + 0.01 * grad**2
            theta = theta - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.chain, self.bias = theta[:size], theta[size:-1], theta[-1]

    def training_probabilities(self, signs: Signs, before: np.ndarray) -> np.ndarray:
        weight = np.zeros(len(signs.names))
        weight[self.chosen] = self.weights
        return sigmoid(np.bincount(signs.rows, weight[signs.columns], signs.n_rows) + before @ self.chain + self.bias)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class ClassifierChain:
    """One linear model per category, each fed by the categories before it."""

    def __init__(self, texts: list[str | None], labels: np.ndarray):
        """``labels``: a row per text and a column per category, 1, 0 or NaN."""
        signs = Signs(texts)
        fold = np.arange(len(texts)) % FOLDS
        fed = np.zeros((len(texts), 0))
        self.models: list[tuple[dict[int, float], np.ndarray, float]] = []
        self.thresholds: list[float] = []
        for y in labels.T:
            known = ~np.isnan(y)
            model = LinearModel(signs, known, fed, y)
            self.models.append((dict(zip(signs.names[model.chosen].tolist(), model.weights.tolist())), model.chain, float(model.bias)))
            unseen = np.zeros(len(texts))
            for k in range(FOLDS):
                other = LinearModel(signs, known & (fold != k), fed, y)
                unseen[fold == k] = other.training_probabilities(signs, fed)[fold == k]
            self.thresholds.append(best_threshold(unseen[known], y[known]))
            fed = np.column_stack([fed, unseen])
        self.out_of_fold = fed

    def signs(self) -> set[int]:
        return set().union(*(weights for weights, _, _ in self.models))

    def predict(self, signs: set[int]) -> list[float]:
        found: list[float] = []
        for weights, chain, bias in self.models:
            evidence = sum(map(weights.__getitem__, sorted(weights.keys() & signs)))
            found.append(float(sigmoid(evidence + np.dot(found, chain) + bias)))
        return found


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on calling a text positive gives the best F-measure (0.5 without positives)."""
    if not y.sum():
        return 0.5
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    last_of_tie = np.append(np.diff(p[order]) != 0, True)
    at = int(np.argmax(np.where(last_of_tie, f, -1)))
    return float((p[order][at] + (p[order][at + 1] if at + 1 < len(y) else 0)) / 2)


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = 6000, max_chars: int = 100_000
) -> ClassifierChain:
    """Fit a chain on at most ``max_rows`` labelled documents of at most ``max_chars`` characters each.

    The sample is random but fixed: documents are taken by the hash of their id.
    ``labels`` has ``doc_id`` and a 0/1 column for each category.
    """
    known = labels.select("doc_id", *categories).dropna("all", subset=categories).dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.col("text").alias("_text")).where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "_text"])
    return ClassifierChain(rows["_text"].tolist(), rows[categories].to_numpy(float))


def with_verdicts(docs: DataFrame, chain: ClassifierChain, categories: list[str], text: str = "text") -> DataFrame:
    """Add ``p_<category>`` for each category, and ``kept``: false where the last one reaches its threshold.

    Existing columns of these names are replaced.
    """
    scored = with_probabilities(docs, chain, categories, text)
    return scored.withColumn("kept", F.col(f"p_{categories[-1]}") < chain.thresholds[-1])


def with_probabilities(docs: DataFrame, chain: ClassifierChain, categories: list[str], text: str = "text") -> DataFrame:
    """Add ``p_<category>`` for each category of the chain; existing columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in categories]

    @F.pandas_udf(", ".join(f"`{n}` double" for n in names))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known = model.signs()
        cache = WordCache(lambda word: tuple(s for s in signs_of_word(word) if s in known))
        for texts in batches:
            yield pd.DataFrame([model.predict(signs_of_text(t, cache)) for t in texts], columns=names)

    scored = docs.withColumn("_scores", score(F.col(text)))
    return scored.withColumns({n: F.col(f"_scores.`{n}`") for n in names}).drop("_scores")
