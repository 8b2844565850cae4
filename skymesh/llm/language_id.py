"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a space, and runs of one
to three characters are hashed into buckets. Spark counts the buckets of every
training text by language; the smoothed log-probabilities form one matrix, which
is broadcast (its size is the number of languages times ``BUCKETS``). A text's
score for a language is the sum of its n-grams' entries and the log prior.

A null text, or one without letters, is ``und`` with score 0; so is every text
when no row carries a language. Equal scores go to the language first in code
point order. The score is the posterior probability of the predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
#: More distinct values than this are no languages, and their matrix wouldn't fit a task.
MOST_LANGUAGES = 1000
#: Characters hashed at once.
BLOCK = 1 << 18
MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def letters_of(text: str | None) -> np.ndarray:
    """Lower-case code points, with a 32 for every character that is no letter and at both ends."""
    low = (text or "").lower()
    codes = np.frombuffer(f" {low} ".encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes < 97) | (codes > 122) & (codes < 128)] = 32
    high = np.unique(codes[codes > 122])
    return np.where(np.isin(codes, high[[not chr(c).isalpha() for c in high]]), 32, codes) if len(high) else codes


def buckets_of(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all runs of one, two and three characters, in blocks."""
    for at in range(0, len(codes), BLOCK):
        part = codes[at : at + BLOCK + 2]
        run = np.zeros(len(part), np.uint32)
        for n, multiplier in enumerate(MULTIPLIERS):
            run = (run[: len(part) - n] + part[n:] + np.uint32(n + 1)) * multiplier
            run ^= run >> np.uint32(15)
            yield run[:BLOCK] & np.uint32(BUCKETS - 1)


def bucket_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of each bucket by language: ``lang``, ``bucket``, ``n``, from rows of (lang, text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in buckets_of(letters_of(text)):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": found, "n": total[found]})

    counted = texts.mapInPandas(count, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-probability matrix and log priors of the learned languages."""

    def __init__(self, counts: pd.DataFrame, n_texts: dict[str, int], smoothing: float = 0.5):
        self.languages = sorted(n_texts)
        place = {lang: i for i, lang in enumerate(self.languages)}
        table = np.full((BUCKETS, len(place)), smoothing)
        table[counts["bucket"].to_numpy(int), counts["lang"].map(place).to_numpy(int)] += counts["n"].to_numpy(float)
        self.log_p = np.log(table / table.sum(0)).astype(np.float32)
        share = np.array([n_texts[lang] for lang in self.languages], float)
        self.prior = np.log(share / share.sum()) if len(share) else share

    def predict(self, text: str | None) -> tuple[str, float]:
        codes = letters_of(text)
        if not self.languages or codes.max() == 32:
            return "und", 0.0
        total = self.prior.copy()
        for buckets in buckets_of(codes):
            found, times = np.unique(buckets, return_counts=True) if len(buckets) > 4096 else (buckets, np.ones(len(buckets)))
            total += times.astype(np.float32) @ self.log_p[found]
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of (lang, text) that have both."""
    known = texts.select("lang", "text").dropna()
    n_texts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).limit(MOST_LANGUAGES + 1).collect()}
    if len(n_texts) > MOST_LANGUAGES:
        raise ValueError(f"the language column has more than {MOST_LANGUAGES} values")
    return LanguageModel(bucket_counts(known).toPandas(), n_texts)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``; existing columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_language", predict(F.col(text)))
    return found.withColumns({n: F.col(f"_language.{n}") for n in ("lang_pred", "score")}).drop("_language")
