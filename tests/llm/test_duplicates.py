"""Near duplicates and repeated passages against brute force on small tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from skymesh.llm import minhash, substring_dedup

WORDS = [f"w{i}" for i in range(400)]


def edited(words, n, rng):
    """A copy of a list of words with ``n`` of them replaced."""
    out = list(words)
    for i in rng.sample(range(len(out)), n):
        out[i] = rng.choice(WORDS)
    return out


def corpus(seed=3):
    """Made-up texts: chains of copies with more and more edits, exact copies, and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two\n", "é É"]
    for size in (8, 30, 120, 300):
        words = [rng.choice(WORDS) for _ in range(size)]
        for _ in range(12):
            texts.append(" ".join(words))
            words = edited(words, max(1, size // 60), rng)
        texts += [texts[-1].upper(), texts[-1]]
    rng.shuffle(texts)
    return texts


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("block", [minhash.BLOCK, 500, 20])
def test_near_duplicates_equal_all_pairs(documents, scratch, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = corpus()
    rows = sorted(minhash.near_duplicates(documents(texts), scratch, shingle_words=4).collect())
    sets = [shingles(t, 4) for t in texts]
    assert [r.component_id for r in rows] == smallest_reachable(sets, 80)
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_rows_are_compared_once(documents, scratch, monkeypatch):
    texts = corpus()
    docs = documents(texts)
    copies = docs.unionByName(docs.where("doc_id = 20").crossJoin(docs.sparkSession.range(59)).drop("id"))
    compared = []
    save = type(scratch).save

    def watched(self, df, label):
        table = save(self, df, label)
        if label == "sets":
            compared.append(table.groupBy("doc_id").count().where("count > 1").count())
        return table

    monkeypatch.setattr(type(scratch), "save", watched)
    rows = minhash.near_duplicates(copies, scratch, shingle_words=4).collect()
    assert len(rows) == len(texts) + 59 and compared == [0]
    expected = smallest_reachable([shingles(t, 4) for t in texts], 80)
    assert all(r.component_id == expected[r.doc_id] for r in rows)


def test_near_duplicate_stage_keeps_one_row_of_each_text(spark, documents):
    one, two, three, four = (" ".join(WORDS[i : i + 40]) for i in (0, 50, 100, 150))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three), (None, four), (5, None), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", "") for i, t in rows], documents([]).schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept if r.text) == sorted([one, two, three, four])
    assert sorted(r.doc_id for r in kept if r.text is None) == [5, 6]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(5)
    every = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for size in (1, 5, 100, 2000):
        a, b = every[:size], every[size // 10 : size + size // 10]
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        equal = (minhash.sketch(a) == minhash.sketch(b)).mean()
        assert abs(equal - true) < 0.12


def plain_removal(texts):
    """n_words, n_removed and digest by keeping every window seen so far."""
    seen, out = {}, []
    for number, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, w in enumerate(windows) if seen.get(w, number) < number for k in range(50)}
        for w in windows:
            seen.setdefault(w, number)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((number, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("bucket", [substring_dedup.BUCKET_STRINGS, 1])
def test_repeated_passages_equal_a_plain_search(documents, scratch, monkeypatch, bucket):
    monkeypatch.setattr(substring_dedup, "BUCKET_STRINGS", bucket)
    rng = random.Random(2)
    draw = lambda n: [rng.choice(WORDS) for _ in range(n)]
    passage, short, loop = draw(70), draw(49), draw(1) * 120
    texts = [None, "", "a b", " ".join(passage), " ".join(passage[:50])]
    texts += [" \t".join(draw(rng.randint(0, 40)) + passage + draw(rng.randint(0, 40))) for _ in range(8)]
    texts += [" ".join(draw(9) + short + draw(9)) for _ in range(3)] + [" ".join(loop), " ".join(loop), " ".join(passage + passage)]
    rows = substring_dedup.deduplicated_digests(documents(texts), scratch).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert [tuple(r) for r in sorted(rows.collect())] == plain_removal(texts)


def test_repeated_rows_and_missing_ids_keep_their_own_passages(spark, documents, scratch):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(5, f"a {passage}")] * 20 + [(5, f"b {passage} c")] + [(None, f"d {passage}"), (None, passage), (3, f"{passage} e"), (None, "own " * 60), (None, "own " * 60), (9, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", "") for i, t in rows], documents([]).schema)
    found = substring_dedup.deduplicated_digests(docs, scratch).select("doc_id", "n_words", "n_removed").collect()
    want = [(5, 61, 60)] * 20 + [(5, 62, 60), (None, 61, 60), (None, 60, 60), (3, 61, 0), (None, 60, 0), (None, 60, 0), (9, 0, 0)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_stages_leave_columns_of_their_own_names_alone(spark, out_dir):
    row = (1, "The miller counted seven sacks before dawn.", "en", "a", "mine", "x7", 0.5)
    docs = spark.createDataFrame([row], "doc_id long, text string, lang string, source string, kept string, item_id string, p_toxic double")
    spark.createDataFrame([(2, "another text altogether, of some length")], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_benchmark_copies):
        kept = stage(spark, docs, out_dir)
        assert kept.schema == docs.schema and [tuple(r) for r in kept.collect()] == [row]


def test_empty_tables(documents, scratch):
    none = documents(["x"]).limit(0)
    assert minhash.near_duplicates(none, scratch).count() == 0
    assert substring_dedup.deduplicated_digests(none, scratch).count() == 0
