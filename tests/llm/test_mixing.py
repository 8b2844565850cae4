"""Apportionment, the mix and the rebuilt conversations."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skymesh.llm import mixing
from skymesh.llm.quotations import linked_conversations
from skymesh.llm.words import WORD_PATTERN

MESSAGE = "conv_id long, turn long, role string, text string"


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=8), st.integers(0, 80))
def test_seats_go_to_the_highest_quotients(weights, seats):
    held = np.zeros(len(weights), int)
    for _ in range(seats if sum(weights) else 0):
        held[np.argmax(np.array(weights) / (2 * held + 1))] += 1
    assert mixing.sainte_lague(weights, seats).tolist() == held.tolist()


def test_targets_stop_at_three_times_a_source():
    sizes = np.array([10.0, 100.0, 1000.0, 0.0])
    found = mixing.targets(sizes, np.array([5.0, 2.0, 1.0, 5.0]))
    assert found.tolist() == [30.0, 300.0, 780.0, 0.0]


def test_mix_comes_near_its_targets(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = [(-1, None, None, None, 0), (-2, "", None, "src0", 0), (-3, "some words without a source " * 40, None, None, 0)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    sizes = mixing.mixed_sizes(docs, scratch)
    rows = sizes.join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(rows) == docs.count() and (rows["taken"] <= 3 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 2 * mixing.BLOCK_WORDS).all()
    assert sorted(mixing.mixed_sizes(docs.repartition(5), scratch).collect()) == sorted(sizes.collect())
    mixed = mixing.mixed_documents(docs, scratch)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(WORD_PATTERN)))).first()[0] == rows["taken"].sum()


def test_mix_takes_rows_without_an_id_and_repeated_rows_as_often_as_planned(spark, documents, scratch):
    rows = [(None, f"n{i} " * 90, "en", "a", "") for i in range(20)] + [(1, "again " * 90, "en", "b", "")] * 4 + [(1, "other " * 50, "en", "b", "")]
    docs = spark.createDataFrame(rows, documents([]).schema)
    sizes = mixing.mixed_sizes(docs, scratch)
    planned = sizes.groupBy("doc_id").agg(F.sum("taken")).collect()
    mixed = mixing.mixed_documents(docs, scratch).withColumn("n", F.regexp_count("text", F.lit(WORD_PATTERN)))
    assert sorted(mixed.groupBy("doc_id").agg(F.sum("n")).collect(), key=str) == sorted(planned, key=str)
    found = mixed.where("doc_id is null").select(F.regexp_extract("text", r"\w+", 0)).distinct().count()
    assert found == sizes.where("doc_id is null and taken > 0").count() > 10


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_mix_of_nothing(documents, scratch, texts):
    assert [r.taken for r in mixing.mixed_sizes(documents(texts), scratch).collect()] == [0] * len(texts)


def test_conversations_are_ordered_by_replies(spark, scratch):
    """The messages are made up for this test."""
    rows = [
        (1, 0, "a", "Shall we meet?\nOn Monday?"),
        (1, 1, "b", "Or write a letter instead."),
        (1, 2, "c", "> shall we MEET\nYes."),
        (1, 3, "d", "> > Shall we meet?\n> Yes.\nGood!\n>> unknown line"),
        (1, 4, "e", ">Or write a letter instead.\n\nNo."),
        (1, 5, "f", "> Or write a letter instead.\n>> Shall we meet?\n"),
        (1, 5, "f", "> Or write a letter instead.\n>> Shall we meet?\n"),
        (2, 0, "a", None),
        (2, 1, "b", "> Yes.\nFrom another conversation."),
        (None, 1, "b", "no conversation"),
        (3, None, "b", "no turn"),
    ]
    found = linked_conversations(spark.createDataFrame(rows, MESSAGE), scratch).orderBy("conv_id", "thread", "depth", "turn").collect()
    assert [(r.conv_id, r.thread, r.depth, r.turn, r.parent, r.text) for r in found] == [
        (None, 1, 0, 1, None, "no conversation"),
        (1, 0, 0, 0, None, "Shall we meet?\nOn Monday?"),
        (1, 0, 1, 2, 0, "Yes."),
        (1, 0, 2, 3, 2, "Good!"),
        (1, 1, 0, 1, None, "Or write a letter instead."),
        (1, 1, 1, 4, 1, "No."),
        (1, 1, 1, 5, 1, ""),
        (2, 0, 0, 0, None, None),
        (2, 1, 0, 1, None, "From another conversation."),
        (3, None, 0, None, None, "no turn"),
    ]


def test_different_messages_of_a_turn_all_stay(spark, scratch):
    """The messages are made up for this test."""
    rows = [
        (1, 0, "a", None),
        (1, 0, "a", "Tea or coffee?"),
        (1, 0, "a", "Stay or leave?"),
        (1, 0, "a", "Stay or leave?"),
        (1, 1, "b", "> Tea or coffee?\nTea."),
        (1, 1, "b", "> Stay or leave?\nLeave."),
        (1, 2, "a", "> Leave.\nWhy?"),
        (None, None, "a", "Tea or coffee?"),
        (None, None, "a", None),
        (1, None, "a", "Tea or coffee?"),
    ]
    found = linked_conversations(spark.createDataFrame(rows, MESSAGE), scratch).collect()
    texts = {(r.conv_id, r.turn, r.message): r.text for r in found}
    assert len(texts) == len(found) == 9
    links = {(r.text, texts[r.conv_id, r.parent, r.parent_message], texts[r.conv_id, r.thread, r.thread_message], r.depth) for r in found if r.parent is not None}
    assert links == {("Tea.", "Tea or coffee?", "Tea or coffee?", 1), ("Leave.", "Stay or leave?", "Stay or leave?", 1), ("Why?", "Leave.", "Stay or leave?", 2)}
    assert all((r.thread, r.thread_message, r.depth) == (r.turn, r.message, 0) for r in found if r.parent is None)


def test_long_reply_chain(spark, scratch):
    rows = [(1, i, "a", f"> line {i - 1}\nline {i}") for i in range(200)]
    found = linked_conversations(spark.createDataFrame(rows, MESSAGE), scratch)
    assert sorted((r.turn, r.depth, r.thread) for r in found.collect()) == [(i, i, 0) for i in range(200)]
