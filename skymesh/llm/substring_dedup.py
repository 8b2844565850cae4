"""Passages that repeat across documents, found by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words. Its minimiser is the smallest hash among
its runs of ``SEED`` words, so equal windows have equal minimisers. Consecutive
windows with the same minimiser overlap in all but a few words; they travel
together, as one packed string, to the bucket of their minimiser. There, sorting
brings equal windows side by side and tells the first document of each.

Only windows whose minimiser occurs in two documents or more are packed; no other
window can repeat elsewhere. Equal strings are merged before they travel, with
their smallest document id. A bucket that still holds over ``BUCKET_STRINGS``
strings is counted window by window, so that no task receives it whole.

A window repeats if it also starts in a document with a smaller id. Documents
without an id come after all others and never make each other's windows repeats. Each
repeated row comes back as often as it is given, and each text of an id that has several
is judged on its own. A null or wordless text has no windows, nor has a text shorter
than a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymesh.llm.words import covered, hash_words, small_batches, text_bytes, window_hashes, word_hashes
from skymesh.session import Scratch

WINDOW = 50
SEED = 10
BUCKET_STRINGS = 5_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_runs(words: list[bytes], hashes) -> tuple[np.ndarray, np.ndarray]:
    """Minimiser and first window of every run of windows that have it at the same place."""
    seeds = window_hashes(hash_words(hashes, words), SEED).view(np.int64)
    span = WINDOW - SEED + 1
    if len(seeds) < span:
        return seeds[:0], np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(seeds, span)
    places = np.concatenate([views[i : i + 4096].argmin(1) + np.arange(i, min(i + 4096, len(views))) for i in range(0, len(views), 4096)])
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return seeds[places[starts]], starts


def runs_of(docs: DataFrame) -> DataFrame:
    """``row``, ``n_windows`` and the runs of windows, in order, as ``minimisers`` and ``starts``."""

    @F.pandas_udf("n_windows long, minimisers array<long>, starts array<int>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                rows.append((max(0, len(words) - WINDOW + 1), *window_runs(words, hashes)))
            yield pd.DataFrame(rows, columns=["n_windows", "minimisers", "starts"])

    return docs.select("row", scan("text").alias("s")).select("row", "s.*").where("n_windows > 0")


def _packed(texts: DataFrame) -> DataFrame:
    """One row per run of (row, text, runs): its bucket and its words in one string."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at, buckets, starts, packed = [], [], [], []
            for n, (text, runs) in enumerate(zip(text_bytes(batch["text"]), batch["runs"])):
                words = text.split()
                for r in runs.as_py():
                    at.append(n)
                    buckets.append(r["minimiser"])
                    starts.append(r["start"])
                    packed.append(b" ".join(words[r["start"] : r["end"] + WINDOW - 1]))
            columns = [batch["row"].take(pa.array(at, pa.int64())), pa.array(buckets, pa.int64()), pa.array(starts, pa.int32()), pa.array(packed, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, ["row", "bucket", "start", "packed"])

    return texts.select("row", "text", "runs").mapInArrow(pack, "row struct<rank long, hash long>, bucket long, start int, packed string")


def _first_documents(strings: DataFrame) -> DataFrame:
    """For each string of (bucket, key, packed, first), the smallest document id that has each of its windows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("bucket", "key", "packed", "first")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, firsts = [], []
        for _, bucket in groupby(rows(batches), itemgetter(0)):
            windows, lists = [], []
            for n, (_, key, packed, first) in enumerate(bucket):
                words = packed.split(" ")
                size = len(words) - WINDOW + 1
                keys.append(key)
                lists.append([first] * size)
                windows += [(" ".join(words[i : i + WINDOW]), first, n, i) for i in range(size)]
            if len(lists) > 1:
                windows.sort()
                for _, same in groupby(windows, itemgetter(0)):
                    least = None
                    for _, first, n, i in same:
                        least = first if least is None else least
                        lists[n][i] = least
            firsts += lists
            if len(keys) >= 5_000:
                yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))], ["key", "firsts"])
                keys, firsts = [], []
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))], ["key", "firsts"])

    sorted_buckets = strings.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(count, "key binary, firsts array<long>")


def _first_documents_by_window(strings: DataFrame) -> DataFrame:
    """The same for strings of very full buckets: each window counts on its own, under its digest."""
    words = F.split("packed", " ")
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.md5(F.array_join(F.slice(words, i, WINDOW), " ")))
    single = strings.select("key", "first", F.posexplode(windows).alias("i", "window"))
    least = single.groupBy("window").agg(F.min("first").alias("least"))
    found = single.join(least, "window").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("i", "least"))).alias("found"))
    return found.select("key", F.col("found.least").alias("firsts"))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the key ``row`` (the document's rank, and a hash of its text), which copies share."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return docs.select("doc_id", "text", F.struct(rank.alias("rank"), F.xxhash64("text").alias("hash")).alias("row"))


def repeated_windows(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Documents that repeat windows of earlier documents: ``doc_id``, ``row``, ``text`` and the ``starts`` of those windows.

    What is found for a row holds for its copies, so their findings are merged as sets.
    """
    texts = with_row_keys(docs).dropna(subset=["text"])
    runs = scratch.save(runs_of(texts), "runs")
    ends = F.expr("transform(starts, (s, i) -> if(i + 1 < size(starts), starts[i + 1], int(n_windows)))")
    single = runs.select("row", F.explode(F.arrays_zip(F.col("minimisers").alias("minimiser"), F.col("starts").alias("start"), ends.alias("end"))).alias("r"))
    single = single.select("row", "r.*")
    shared = single.groupBy("minimiser").agg(F.min("row.rank").alias("a"), F.max("row.rank").alias("b")).where("a < b").select("minimiser")
    wanted = single.join(shared, "minimiser", "left_semi").groupBy("row").agg(F.collect_set(F.struct("minimiser", "start", "end")).alias("runs"))
    suspects = scratch.save(texts.join(wanted, "row"), "suspects")

    packed = scratch.save(_packed(suspects).withColumn("key", F.unhex(F.md5("packed"))), "packed")
    strings = packed.groupBy("bucket", "key", "packed").agg(F.min("row.rank").alias("first"))
    strings = scratch.save(strings, "strings")
    full = scratch.save(strings.groupBy("bucket").count().where(F.col("count") > BUCKET_STRINGS).select("bucket"), "full")
    firsts = _first_documents(strings.join(full, "bucket", "left_anti")).unionByName(
        _first_documents_by_window(strings.join(full, "bucket", "left_semi"))
    )
    repeats = F.expr("filter(transform(firsts, (f, i) -> if(f < row.rank, start + i, null)), s -> s is not null)")
    found = packed.select("row", "start", "key").join(firsts, "key").select("row", repeats.alias("starts")).where(F.size("starts") > 0)
    by_row = found.groupBy("row").agg(F.flatten(F.collect_set("starts")).alias("starts"))
    return suspects.select("doc_id", "row", "text").join(by_row, "row")


def kept_words(text: str | None, starts) -> tuple[int, list[bytes]]:
    """Number of words of a text, and those outside the windows that begin at ``starts``."""
    words = words_of(text)
    if starts is None or not len(starts):
        return len(words), words
    gone = covered(np.asarray(starts, np.int64), WINDOW, len(words))
    return len(words), [w for w, g in zip(words, gone.tolist()) if not g]


def without_repeats(text: Column, starts: Column) -> Column:
    """The text's words outside the repeated windows, joined by single spaces."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, windows: pd.Series) -> pd.Series:
        return pd.Series([b" ".join(kept_words(t, s)[1]).decode("utf-8", "surrogatepass") for t, s in zip(texts, windows)])

    return cut(text, starts)


def word_digest(text: Column, starts: Column) -> Column:
    """``n_words``, ``n_removed`` and ``kept_sha256`` of a text without its repeated windows."""

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def digest(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, windows):
            n, kept = kept_words(text, own)
            rows.append((n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    return digest(text, starts)


def deduplicated_digests(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``word_digest`` of every document, after removal of the repeated windows."""
    whole = with_row_keys(docs).select("doc_id", "row", word_digest(F.col("text"), F.lit(None).cast("array<int>")).alias("whole"))
    cut = repeated_windows(docs, scratch).select("row", word_digest(F.col("text"), F.col("starts")).alias("cut"))
    return whole.join(cut.dropDuplicates(["row"]), "row", "left").select("doc_id", F.coalesce("cut", "whole").alias("d")).select("doc_id", "d.*")
