"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its distinct word shingles. Its sketch has ``COORDINATES``
bins. In each round every shingle is hashed to a bin and a value; a bin keeps the
smallest value of the first round that reached it. Bins that ``COORDINATES`` rounds
leave empty get one further round each, in which all shingles go to that bin. So
every coordinate is filled, two sketches agree in a coordinate with the probability
of the sets' Jaccard similarity, and the share of equal coordinates is concentrated
around it.

Bands of ``ROWS`` coordinates bring together documents that may be similar. With 48
bands of 6, two sets of similarity 0.8 share none in one of two million cases. Sets
that are equal go through all this as one. Documents that bands connect form groups,
and each group's sets are compared in full, in blocks of bounded size. A block hands
back links that connect what is similar, at most one per document, so copies never
become pairs. Long chains of texts that are only somewhat alike can grow into groups
of many blocks; there only documents that share a band meet, so the work for each
document stays bounded by its bands.

A null or wordless text has an empty set and is linked with nothing. A text with
fewer words than a shingle is one shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.llm.words import hash_words, mix, window_hashes, word_hashes
from skymesh.operators.components import components
from skymesh.session import Scratch

BANDS, ROWS = 48, 6
COORDINATES = BANDS * ROWS
#: Shingles compared at once in one task.
BLOCK = 2_000_000

SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
EMPTY = np.uint64(2**64 - 1)


def shingle_set(text: str | None, hashes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, with A to Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.unique(window_hashes(hash_words(hashes, words), min(size, max(1, len(words)))))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty."""
    bins = np.full(COORDINATES, EMPTY)
    step = max(1, math.ceil(1.2 * COORDINATES * math.log(COORDINATES) / len(shingles)))
    for first in range(0, COORDINATES, step):
        rounds = np.arange(first, min(first + step, COORDINATES), dtype=np.uint64)
        mixed = mix(shingles[None, :] ^ SEEDS[rounds.astype(int), None])
        place = ((mixed >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)
        value = (rounds[:, None] << np.uint64(32)) | (mixed & np.uint64(0xFFFFFFFF))
        np.minimum.at(bins, place.ravel().astype(np.int64), value.ravel())
        if bins.max() != EMPTY:
            return bins
    for b in np.flatnonzero(bins == EMPTY):
        last = COORDINATES + int(b)
        bins[b] = (np.uint64(last) << np.uint64(32)) | (mix(shingles ^ SEEDS[last]) & np.uint64(0xFFFFFFFF)).min()
    return bins


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One hash per band; equal bands at different places differ."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def sketched(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's ``digest`` and its ``bands`` (both null for an empty set)."""

    @F.pandas_udf("n_shingles long, digest binary, bands array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for texts in batches:
            rows = []
            for text in texts:
                s = shingle_set(text, hashes, shingle_words)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), bands(sketch(s))) if len(s) else (0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"])

    return docs.select("doc_id", run("text").alias("s")).select("doc_id", "s.*")


def block_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets of a block: each document with the smallest id it is connected to.

    Counts each set's common shingles with all earlier sets at once, from the lists of sets that hold a shingle.
    """
    sizes = np.array([len(s) for s in sets])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(columns, kind="stable")
    holders, starts = rows[order], np.searchsorted(columns[order], np.arange(columns.max() + 2))
    root = np.arange(len(sets))
    at = np.append(0, np.cumsum(sizes))
    for i in range(1, len(sets)):
        own = columns[at[i] : at[i + 1]]
        own = own[holders[starts[own]] < i]
        lengths = starts[own + 1] - starts[own]
        if not len(own):
            continue
        places = np.repeat(starts[own] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[places], minlength=i)[:i]
        similar = np.flatnonzero(100 * common >= percent * (sizes[:i] + sizes[i] - common))
        if len(similar):
            joined = np.append(np.unique(root[similar]), i)
            root[np.isin(root, joined)] = joined.min()
    return [(int(ids[i]), int(ids[r])) for i, r in enumerate(root) if i != r]


def with_parts(groups: DataFrame) -> DataFrame:
    """Add the number of ``parts`` that a group's shingles fill."""
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("parts"), F.count("*").alias("n"))
    return groups.join(sizes.where("n > 1").drop("n"), "group")


def in_blocks(groups: DataFrame) -> DataFrame:
    """The blocks that each document is compared in: every two parts of its group meet in one."""
    parted = groups.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    blocks = F.when(F.col("parts") == 1, F.array(F.lit("0"))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part")),
            lambda other: F.concat_ws("-", F.least(other, "part"), F.greatest(other, "part")),
        )
    )
    return parted.select("doc_id", "group", F.explode(blocks).alias("block"))


def verified_links(
    docs: DataFrame, groups: DataFrame, bands: DataFrame, shingle_words: int, percent: int, scratch: Scratch
) -> DataFrame:
    """Links (a, b) between similar documents of the same group, from ``groups`` of (doc_id, n_shingles, group).

    A group larger than a block is split, and every two of its parts are compared together. Where that
    would send a document to more blocks than it has bands, those who share a band are compared
    instead, from ``bands`` of (doc_id, bands).
    """
    sized = scratch.save(with_parts(groups), "sized")
    placed = in_blocks(sized.where(F.col("parts") <= BANDS))
    large = sized.where(F.col("parts") > BANDS).select("doc_id", "n_shingles")
    if large.take(1):
        mates = large.join(bands, "doc_id").select("doc_id", "n_shingles", F.explode("bands").alias("group"))
        by_band = in_blocks(scratch.save(with_parts(mates), "band-mates"))
        placed = placed.unionByName(by_band.withColumn("block", F.concat(F.lit("band "), "block")))

    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = word_hashes()
        for texts in batches:
            yield pd.Series([shingle_set(t, hashes, shingle_words).view(np.int64) for t in texts])

    wanted = docs.select("doc_id", "text").join(groups.select("doc_id"), "doc_id", "left_semi")
    wanted = wanted.dropDuplicates(["doc_id", "text"])
    sets = scratch.save(wanted.select("doc_id", shingles("text").alias("shingles")), "sets")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        found = block_links(rows["doc_id"].to_numpy(), list(rows["shingles"]), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return placed.join(sets, "doc_id").groupBy("group", "block").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, scratch: Scratch, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document with an id.

    Documents are linked whose sets' intersection has at least ``percent`` in a hundred
    of their union; ``component_id`` is the smallest id that links lead to, and only that document is kept.
    Repeated rows are compared once and all returned. An id should stand for one text.
    """
    texts = docs.select("doc_id", "text").dropna(subset=["doc_id"])
    sketches = scratch.save(sketched(texts, shingle_words), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"))
    classes = scratch.save(classes, "classes")
    firsts = filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    keys = firsts.select("doc_id", F.explode("bands").alias("band"))
    leaders = keys.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    near = keys.join(leaders, "band").where("doc_id <> leader").select("doc_id", "leader")
    groups = components(near, scratch).withColumnRenamed("component", "group").withColumnRenamed("id", "doc_id")
    groups = scratch.save(groups.join(classes.select(F.col("first").alias("doc_id"), "n_shingles"), "doc_id"), "groups")
    links = verified_links(texts, groups, firsts.select("doc_id", "bands").distinct(), shingle_words, percent, scratch)
    similar = components(links, scratch)

    named = classes.drop("n_shingles").join(similar.withColumnRenamed("id", "first"), "first", "left")
    named = named.select("digest", F.coalesce("component", "first").alias("component_id"))
    labelled = sketches.join(named, "digest", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return labelled.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
