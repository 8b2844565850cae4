"""How the sources of each language differ in their use of words.

Each language keeps the terms found in at least ``LEAST_DOCS`` of its documents. A
source's share of a term is ``p = 1 + floor(SCALE * (count + 1) / (N + V))``, with its
``count`` of the term, its count ``N`` of all ``V`` kept terms, and one count added to
each term. Two shares differ by ``f = floor((p - q)^2 / q)``. All arithmetic is exact.

The distance of two sources is the sum of ``f`` over the whole vocabulary. Most terms
are rare and have equal counts nearly everywhere, so terms with the same counts in
every source are merged first, and the rest is sorted by counts. Each source's column
then has long runs of equal counts. For two sources, ``f`` is taken once for each
stretch in which neither count changes and multiplied by the stretch's length. Such
sums add up over any parts of the vocabulary, so each task works on a part of it.

A null text, language or source counts as an empty one. Sources without any kept term
take part with counts of 0. Repeated rows count each time. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymesh.llm.words import text_bytes
from skymesh.session import Scratch

LEAST_DOCS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200

#: Bytes of a text that are split into terms at once.
PIECE_BYTES = 1 << 20
#: Different terms that a task counts before it passes the counts on.
HELD_TERMS = 300_000

#: Letters A to Z in lower case, bytes of other alphabets as they are, all else a space.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

#: The audit as plain SQL over ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT doc, lang, source, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM docs)
), kept AS (
  SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), vocabulary AS (
  SELECT lang, count(term) AS v FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept USING (lang) GROUP BY lang
), counted AS (
  SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), groups AS (
  SELECT g.lang, g.source, coalesce(sum(n), 0) AS total
  FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN counted c ON g.lang = c.lang AND g.source = c.source GROUP BY ALL
), shares AS (
  SELECT g.lang, g.source, k.term, coalesce(n, 0) AS n, 1 + 1000000000::HUGEINT * (coalesce(n, 0) + 1) // (total + v) AS p
  FROM groups g JOIN vocabulary USING (lang) JOIN kept k USING (lang)
  LEFT JOIN counted c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), whole AS (
  SELECT lang, term, 1 + 1000000000::HUGEINT * (sum(n) + 1)::HUGEINT // (any_value(total) + any_value(v))::HUGEINT AS q
  FROM counted JOIN (SELECT lang, sum(total) AS total FROM groups GROUP BY lang) USING (lang) JOIN vocabulary USING (lang) GROUP BY ALL
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), rows AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM rows
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded number of bytes at a time."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts ``n`` and documents ``docs`` of each term by language and source, in parts to be summed."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            names = pa.array(terms.keys(), pa.binary()).cast(pa.string())
            found = docs[lang, source]
            columns = {"lang": pa.repeat(lang, len(terms)), "source": pa.repeat(source, len(terms)), "term": names}
            columns |= {"n": pa.array(terms.values(), pa.int64()), "docs": pa.array(map(found.__getitem__, terms), pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), text_bytes(batch["text"])):
            seen = set()
            for terms in _pieces(text.translate(_LETTERS)):
                counts[lang, source].update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from held()
    yield from held()


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang``, ``term``, its count ``n`` and its counts by source, ``held``, for terms in enough documents."""
    parts = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    by_source = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    held = F.array_sort(F.collect_list(F.struct("source", "n"))).alias("held")
    return by_source.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), held).where(F.col("docs") >= least_docs).drop("docs")


def _share(count: Column, total: Column, terms: Column) -> Column:
    return F.lit(1) + F.call_function("div", (count + 1).cast("decimal(20,0)") * SCALE, total + terms)


def _runs(column: np.ndarray, total: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal counts start, and the share of each."""
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    return starts, np.array([1 + SCALE * (n + 1) // (total + terms) for n in column[starts].tolist()], np.int64)


def _compare_sources(groups: dict[str, dict[str, int]], terms: dict[str, int]):
    """For parts of the vocabulary, the summed difference of every two sources of a language."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Counter()
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            held, times = batch["held"], batch["times"].to_numpy()
            row = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
            names = held.flatten().field("source").dictionary_encode()
            name_at = {name: i for i, name in enumerate(names.dictionary.to_pylist())}
            source, count = names.indices.to_numpy(), held.flatten().field("n").to_numpy()
            for lang in dict.fromkeys(langs):
                here = np.flatnonzero(langs == lang)
                ends = np.concatenate([[0], np.cumsum(times[here])])
                columns = []
                for name, total in groups[lang].items():
                    column = np.zeros(len(langs), np.int64)
                    mine = source == name_at.get(name, -1)
                    column[row[mine]] = count[mine]
                    columns.append((name, *_runs(column[here], total, terms[lang])))
                for i, (a, a_starts, a_share) in enumerate(columns):
                    for b, b_starts, b_share in columns[:i]:
                        starts = np.union1d(a_starts, b_starts)
                        length = np.diff(ends[np.append(starts, len(here))])
                        p = a_share[np.searchsorted(a_starts, starts, "right") - 1]
                        q = b_share[np.searchsorted(b_starts, starts, "right") - 1]
                        square = (p - q) ** 2
                        sums[lang, a, b] += int((square // q * length).sum())
                        sums[lang, b, a] += int((square // p * length).sum())
        if sums:
            lang, source, item = zip(*sums)
            yield pa.RecordBatch.from_pydict({"lang": lang, "source": source, "item": item, "value": pa.array(sums.values(), pa.int64())})

    return compare


def source_divergence(docs: DataFrame, scratch: Scratch, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each source of each language.

    In part ``pair``, an item is another source of the language and the value their
    distance. In part ``term``, an item is a term that the source uses more than its
    language does, and the value how much more; the ``top`` terms are given.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(blank("lang"), blank("source"), blank("text"))
    terms = scratch.save(kept_terms(docs, least_docs), "terms")
    by_source = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("held"))

    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = scratch.save(groups.join(sizes, "lang", "left").fillna(0, ["terms", "lang_total"]), "groups")

    # A row for each source and language: the result holds every two of them, so they are few.
    source_totals, vocabulary = defaultdict(dict), {}
    for g in groups.collect():
        source_totals[g.lang][g.source], vocabulary[g.lang] = g.total, g.terms
    merged = terms.groupBy("lang", "held").agg(F.count("*").alias("times")).sortWithinPartitions("lang", "held")
    sums = merged.mapInArrow(_compare_sources(dict(source_totals), vocabulary), "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])

    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    shares = by_source.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    over = shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(over, "term").where(F.col("rank") <= top))
