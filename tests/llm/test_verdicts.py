"""Language, toxicity, quality and benchmark verdicts on small made-up texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from skymesh.llm import decontamination, jobs, language_id, quality_outliers, toxicity

ODD_TEXTS = [None, "", " \n ", "123 !?", "日本", "a", "word " * 30_000]


def test_languages_of_held_out_documents(spark, small_dir):
    rows = jobs.document_languages(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id")
    unseen = rows.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert unseen > 0.95


def test_languages_of_odd_texts(spark, documents):
    texts = spark.createDataFrame([("en", "the thing with the hat"), ("fr", "le chapeau de la reine"), (None, "x"), ("de", None)], "lang string, text string")
    model = language_id.fit_languages(texts)
    assert model.languages == ["en", "fr"]
    found = [(r.lang_pred, r.score) for r in sorted(language_id.with_language(documents(ODD_TEXTS), model).select("doc_id", "lang_pred", "score").collect()) for r in [r]]
    assert found[:4] == [("und", 0.0)] * 4
    assert all(lang in ("en", "fr") and 0 <= score <= 1 for lang, score in found[4:])
    untaught = language_id.with_language(documents(["the"]), language_id.fit_languages(texts.limit(0)))
    assert untaught.first().lang_pred == "und"


def test_signs_above_ascii_are_no_letters(spark, documents):
    model = language_id.fit_languages(spark.createDataFrame([("en", "the hat"), ("fr", "le chapeau")], "lang string, text string"))
    found = language_id.with_language(documents(["21 °", "« »", "3 × 4 ÷ 2", "¿ ½ ?", "é", "ß"]), model).select("doc_id", "lang_pred")
    assert [r.lang_pred == "und" for r in sorted(found.collect())] == [True] * 4 + [False] * 2


def test_chain_finds_toxic_texts_it_has_not_seen(spark, documents):
    """The insult is an invented word."""
    rng = random.Random(1)
    plain = [" ".join(rng.choice("red green blue round flat warm cold".split()) for _ in range(30)) for _ in range(200)]
    texts = [f"{t} zorgly" if i % 5 == 0 else t for i, t in enumerate(plain)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 10 == 0), int(i % 5 == 0)) for i in range(150)] + [(150, None, None)], "doc_id long, rude int, toxic int")
    chain = toxicity.fit_chain(docs, labels, ["rude", "toxic"])
    judged = toxicity.with_verdicts(docs, chain, ["rude", "toxic"]).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 200, 5))
    assert all(0 <= r.p_rude <= 1 for r in judged)


def test_chain_on_odd_texts_and_without_labels(spark, documents):
    labels = spark.createDataFrame([(5, 0, 0), (99, 1, 1)], "doc_id long, rude int, toxic int")
    for known in (labels, labels.limit(0)):
        chain = toxicity.fit_chain(documents(ODD_TEXTS), known, ["rude", "toxic"])
        assert toxicity.with_verdicts(documents(ODD_TEXTS), chain, ["rude", "toxic"]).where("kept").count() == len(ODD_TEXTS)


def test_statistics_by_hand(documents):
    texts = [None, "Ab #c\n\nx\nx\n x\r\n", "a b c d e f a b c d e g", "é" * 3]
    rows = sorted(quality_outliers.with_statistics(documents(texts)).select("doc_id", *quality_outliers.STATISTICS).collect())
    assert [tuple(r)[1:] for r in rows] == [
        (0, 0, 0, 0, 0, 0, 0),
        (5, 7, 1, 1, 0, 4, 1),
        (12, 12, 0, 0, 10, 1, 0),
        (1, 3, 0, 0, 0, 1, 0),
    ]


def test_outliers_of_a_group_are_rejected(spark, documents, scratch):
    rng = random.Random(4)
    usual = [" ".join("x" * rng.randint(2, 9) + str(rng.random())[2:5] for _ in range(rng.randint(40, 200))) for _ in range(400)]
    strange = [t.replace(" ", "#### ") for t in usual[:20]] + [t.upper() for t in usual[20:30]]
    few = spark.createDataFrame([(1000, usual[0], None, None, "")], documents([]).schema)
    docs = documents(usual + strange + ["too short"]).unionByName(few)
    measured = scratch.save(quality_outliers.with_statistics(docs).drop("text"), "measured")
    rows = {r.doc_id: r for r in quality_outliers.with_outlier_verdict(measured, scratch).collect()}
    assert sum(rows[i].kept for i in range(400)) >= 398
    assert not any(rows[i].kept for i in range(400, 431))
    assert rows[430].base_failed and rows[1000].kept
    assert quality_outliers.with_outlier_verdict(measured.limit(0), scratch).count() == 0


def test_a_growing_group_changes_no_other_verdict(documents, scratch):
    rng = random.Random(8)
    texts = [" ".join("x" * rng.randint(2, 9) + str(rng.random())[2:5] for _ in range(rng.randint(40, 120))) for _ in range(600)]
    texts[::50] = [t.upper() for t in texts[::50]]
    verdicts = []
    for small in (199, 201):
        docs = documents(texts).withColumn("source", F.when(F.col("doc_id") < small, "small").otherwise("large"))
        measured = scratch.save(quality_outliers.with_statistics(docs).drop("text"), "measured")
        verdicts.append({r.doc_id: r.kept for r in quality_outliers.with_outlier_verdict(measured, scratch).collect()})
    assert verdicts[0] == verdicts[1] and [i for i, kept in verdicts[0].items() if not kept and i % 50 == 0]


ITEM = "When the old miller counted his sacks, seven were missing; nobody at the market had seen a cart leave before dawn."


def test_benchmark_passages_are_found_whole_reordered_and_respelled(spark, documents):
    words = ITEM.split()
    reordered = " ".join(words[11:]) + " and then some " + " ".join(words[:11])
    texts = [None, "", ITEM, f"Before. {ITEM.upper()} After.", reordered, " ".join(words[:6]), " ".join(reversed(words)), "x " * 9000 + ITEM.replace(" ", " \n")]
    benchmark = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (1, ITEM)], "item_id long, text string")
    rows = sorted(decontamination.with_contamination(documents(texts), benchmark).select("doc_id", "coverage", "item_id", "kept").collect())
    assert [r.doc_id for r in rows if not r.kept] == [2, 3, 4, 7]
    assert rows[4].coverage == 1.0 and rows[2].item_id == 1 and 0 < rows[5].coverage < 0.5 and rows[6].item_id is None
    assert decontamination.with_contamination(documents(texts), benchmark.limit(0)).where("kept").count() == len(texts)


def test_all_items_of_a_document_are_listed(spark, documents):
    items = [(i, " ".join(f"{w}{i}" for w in "alpha beta gamma delta epsilon zeta".split())) for i in range(9)]
    text = f"{items[7][1]} {items[2][1]}"
    docs = documents([text, "nothing", text, text]).withColumn("coverage", F.lit("mine"))
    rows = sorted(decontamination.with_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect())
    assert [(r.item_ids, r.item_id) for r in rows] == [([2, 7], 2), ([], None), ([2, 7], 2), ([2, 7], 2)]


def test_tiling_marks_no_word_twice():
    item = np.array([1, 2, 3, 4, 5, 1, 2, 3, 4, 5], np.uint64)
    assert decontamination.tiled_words(item, np.arange(1, 6, dtype=np.uint64)) == 5


def plainly_tiled(item: list[int], doc: list[int], least: int) -> int:
    """Greedy tiling by comparing every two places."""
    free_item, free_doc = [True] * len(item), [True] * len(doc)
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and free_item[i + n] and free_doc[j + n] and item[i + n] == doc[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return free_item.count(False)
        free_item[i : i + n] = free_doc[j : j + n] = [False] * n


def test_tiling_equals_plain_comparison():
    rng = random.Random(5)
    for letters in (1, 2, 3, 6) * 25:
        item, doc = ([rng.randint(1, letters) for _ in range(rng.randint(1, 40))] for _ in range(2))
        assert decontamination.tiled_words(np.array(item, np.uint64), np.array(doc, np.uint64), 3) == plainly_tiled(item, doc, 3)


def test_documents_equal_plain_tiling(spark, documents):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(60)]
    items = [" ".join(rng.choices("abc", k=rng.randint(5, 40))) for _ in range(8)]
    rows = sorted(decontamination.with_contamination(documents(texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect())
    for row, text in zip(rows, texts):
        best = max((plainly_tiled(item.split(), text.split(), decontamination.SEED) / len(item.split()), -i) for i, item in enumerate(items))
        assert (row.coverage, row.item_id) == (best[0], -best[1] if best[0] else None)


def test_repeated_words_take_little_memory():
    tracemalloc.start()
    assert decontamination.tiled_words(np.ones(800, np.uint64), np.ones(40_000, np.uint64)) == 800
    assert tracemalloc.get_traced_memory()[1] < 50_000_000
    tracemalloc.stop()
