"""Text-quality rules: fixed limits, then robust outliers among statistic vectors.

``with_statistics`` measures whole texts. ``with_outlier_verdict`` turns the
measures into a vector per document and estimates, for each language and source,
the centre and scatter of the usual vectors by minimum covariance determinant:
from medians and quartiles on, each step takes the ``SHARE`` of the group's
documents that lie nearest and computes their mean and covariance, until the
determinants stop falling. Documents whose Mahalanobis distance from their
group's centre is beyond the cut-off are rejected.

All documents count in the estimates. They are aggregates, so no group is
gathered in one task. A small group says little about its usual documents, so it
leans on its language, and the language on all documents: each estimate is averaged
with the wider one as if that had ``LEAN`` documents. The weight shifts smoothly as a
group grows. Null languages and sources are groups like others. A null text has no
words. Texts that fail the fixed limits take no part in the estimates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymesh.llm.words import covered, hash_words, window_hashes, word_hashes
from skymesh.session import Scratch

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
SYMBOLS = tuple(b"#*$%&|<>")
BLANKS = tuple(b" \t\n\x0b\x0c\r")
REPEAT_WINDOW = 5

SHARE = 0.75
LEAN = 200
#: Standard normal deviate of the cut-off: about one usual document in 30,000 lies beyond it.
CUT_DEVIATE = 4.0
#: Smallest spread that counts in each direction, so that a statistic that is nearly constant can't reject small changes.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.045, "repeated_lines": 0.15, "repeated_words": 0.12, "capitals": 0.06}


def text_statistics(text: str | None, hashes) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text.

    ``word_chars``: code points in words; ``n_dup_lines``: lines with a word that
    equal an earlier line; ``n_repeat_words``: words in windows of five words that
    occur twice or more in the text, the first occurrence included.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > REPEAT_WINDOW:
        _, which, times = np.unique(window_hashes(hash_words(hashes, words), REPEAT_WINDOW), return_inverse=True, return_counts=True)
        if len(times) < len(which):
            repeated = int(covered(np.flatnonzero(times[which] > 1), REPEAT_WINDOW, len(words)).sum())
    return (
        len(words),
        len(text or "") - int(codes[list(BLANKS)].sum()),
        int(codes[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        int(codes[65:91].sum()),
    )


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` of each whole text; existing columns of these names are replaced."""

    @F.pandas_udf(", ".join(f"{s} long" for s in STATISTICS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for texts in batches:
            yield pd.DataFrame([text_statistics(t, hashes) for t in texts], columns=STATISTICS)

    measured = docs.withColumn("_measured", measure(F.col(text)))
    return measured.withColumns({s: F.col(f"_measured.{s}") for s in STATISTICS}).drop("_measured")


def base_failed() -> Column:
    """The fixed limits: too few words, or over a fifth of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def vector() -> Column:
    """The transformed statistics: shares as square roots, steadied for short texts."""
    chars, words = F.col("word_chars") + 60, F.col("n_words") + 10
    return F.array(
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 3)),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_capitals") / chars),
    )


SIZE = len(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
FLOOR = np.diag(np.square(list(LEAST_SPREAD.values())))


def chi_square(deviate: float) -> float:
    """Quantile of the chi-square distribution at a standard normal deviate (Wilson and Hilferty)."""
    spread = 2 / (9 * SIZE)
    return SIZE * (1 - spread + deviate * math.sqrt(spread)) ** 3


def distance() -> Column:
    """Squared Mahalanobis distance of ``x`` under the columns ``centre`` and ``precision``."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum((1 if i == j else 2) * F.col("precision")[k] * gap[i] * gap[j] for k, (i, j) in enumerate(PAIRS))


def _estimates(moments: DataFrame) -> DataFrame:
    """Centre, inverse scatter and log determinant of each group, from sums over its nearest documents."""

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for cell, n, total, products in zip(rows["cell"], rows["n"], rows["total"], rows["products"]):
                centre = np.asarray(total) / n
                scatter = np.zeros((SIZE, SIZE))
                for (i, j), product in zip(PAIRS, products):
                    scatter[i, j] = scatter[j, i] = product / n - centre[i] * centre[j]
                scatter = scatter + FLOOR
                inverse = np.linalg.inv(scatter)
                out.append((cell, centre.tolist(), [scatter[p] for p in PAIRS], [inverse[p] for p in PAIRS], float(np.linalg.slogdet(scatter)[1])))
            yield pd.DataFrame(out, columns=["cell", "centre", "scatter", "precision", "log_det"])

    return moments.mapInPandas(solve, "cell string, centre array<double>, scatter array<double>, precision array<double>, log_det double")


def robust_estimates(vectors: DataFrame, scratch: Scratch) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``cell`` of (cell, x), with its ``rows`` and its median distance ``middle``.

    A cell takes steps for as long as its determinant falls.
    """
    x = [F.col("x")[i] for i in range(SIZE)]
    quartiles = vectors.groupBy("cell").agg(F.count("*").alias("rows"), *(F.percentile_approx(x[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(SIZE)))
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + float(FLOOR[i, i]) for i in range(SIZE)]
    first = quartiles.select(
        "cell",
        "rows",
        F.array(*(F.col(f"q{i}")[1] for i in range(SIZE))).alias("centre"),
        F.array(*(spread[i] if i == j else F.lit(0.0) for i, j in PAIRS)).alias("scatter"),
        F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i, j in PAIRS)).alias("precision"),
        F.lit(math.inf).alias("log_det"),
    )
    falling = settled = scratch.save(first, "start")
    while not falling.isEmpty():
        near = vectors.join(falling, "cell").select("cell", "x", distance().alias("d"))
        cut = near.groupBy("cell").agg(F.percentile_approx("d", SHARE).alias("cut"))
        moments = near.join(cut, "cell").where("d <= cut").groupBy("cell").agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(x[i]) for i in range(SIZE))).alias("total"),
            F.array(*(F.sum(x[i] * x[j]) for i, j in PAIRS)).alias("products"),
        )
        last = falling.select("cell", "rows", F.col("log_det").alias("_last"))
        falling = scratch.save(_estimates(moments).join(last, "cell").where("log_det < _last - 1e-3").select(*first.columns), "step")
        settled = scratch.save(settled.join(falling, "cell", "left_anti").unionByName(falling), "settled")
    middle = vectors.join(settled, "cell").groupBy("cell").agg(F.percentile_approx(distance(), 0.5).alias("middle"))
    return scratch.save(settled.join(middle, "cell"), "estimates")


def _leaning(groups: DataFrame) -> DataFrame:
    """``centre``, ``precision`` and ``middle`` of each group, from its own estimate, its language's and that of all documents."""

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            out = []
            for own, parent, whole in zip(groups["own"], groups["parent"], groups["whole"]):
                flat = lambda e: np.concatenate([e["centre"], e["scatter"], [e["middle"]]])
                found = flat(whole)
                for narrower in (parent, own):
                    found = (narrower["rows"] * flat(narrower) + LEAN * found) / (narrower["rows"] + LEAN)
                scatter = np.zeros((SIZE, SIZE))
                for (i, j), value in zip(PAIRS, found[SIZE:-1]):
                    scatter[i, j] = scatter[j, i] = value
                inverse = np.linalg.inv(scatter)
                out.append((own["cell"], found[:SIZE].tolist(), [inverse[p] for p in PAIRS], float(found[-1])))
            yield pd.DataFrame(out, columns=["cell", "centre", "precision", "middle"])

    return groups.mapInPandas(average, "cell string, centre array<double>, precision array<double>, middle double")


def with_outlier_verdict(measured: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to documents with ``lang``, ``source`` and the statistics.

    ``measured`` is read several times, so it should be a stored table. Distances
    of a group whose median is above that of a normal sample are scaled down to it;
    documents that fail the fixed limits have none.
    """
    named = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))
    whole, parent, own = F.lit("all"), F.concat(F.lit("lang"), named("lang")), F.concat_ws("\x00", F.lit("group"), named("lang"), named("source"))
    row = F.struct("*").alias("row")
    rows = measured.select(row, base_failed().alias("base_failed"), vector().alias("x"), parent.alias("_parent"), own.alias("cell"))
    usual = rows.where(~F.col("base_failed"))
    vectors = scratch.save(usual.select(F.explode(F.array(whole, "_parent", "cell")).alias("cell"), "x"), "vectors")
    estimates = robust_estimates(vectors, scratch).select("cell", F.struct("cell", "rows", "centre", "scatter", "middle").alias("estimate"))
    of = lambda key, name: estimates.select(F.col("cell").alias(key), F.col("estimate").alias(name))
    groups = usual.select("cell", "_parent").distinct().withColumn("_whole", whole)
    groups = groups.join(of("cell", "own"), "cell").join(of("_parent", "parent"), "_parent").join(of("_whole", "whole"), "_whole")
    leaning = scratch.save(_leaning(groups.select("own", "parent", "whole")), "leaning")
    judged = rows.join(leaning, "cell", "left")
    scaled = F.when(~F.col("base_failed"), distance() / F.greatest(F.col("middle") / chi_square(0), F.lit(1.0)))
    return judged.select(
        *(F.col(f"row.`{c}`") for c in measured.columns if c not in ("base_failed", "distance", "kept")),
        "base_failed",
        scaled.alias("distance"),
        (~F.col("base_failed") & F.coalesce(scaled <= chi_square(CUT_DEVIATE), F.lit(True))).alias("kept"),
    )
