"""The divergence audit against plain SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_frame

from skymesh.llm import divergence, jobs


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_audit_equals_plain_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.source_divergence(spark, data_dir), duckdb_frame(data_dir, divergence.SOURCE_DIVERGENCE_SQL))


def test_odd_rows_and_texts_longer_than_a_piece(spark, out_dir, monkeypatch, documents):
    monkeypatch.setattr(divergence, "PIECE_BYTES", 40)
    rows = [(i, t, lang, source, "") for i, (t, lang, source) in enumerate([
        ("Éa b-c B_c a1b " * 30, "en", "x"), ("éa b Éa", "en", "x"), ("b c éa", "en", None), (None, "en", "y"), ("", None, "y"),
        ("a b", None, "x"), ("only here", "fr", "x"), ("b", "en", "z"), ("b c", "en", "x"), ("b c", "en", "x")])]
    docs = spark.createDataFrame(rows + rows[:2], documents([]).schema)
    docs.write.parquet(f"{out_dir}/documents.parquet")
    assert_same_rows(jobs.source_divergence(spark, out_dir), duckdb_frame(out_dir, divergence.SOURCE_DIVERGENCE_SQL.replace("FROM documents", f"FROM '{out_dir}/documents.parquet/*.parquet'")))


def test_no_documents(documents, scratch):
    assert divergence.source_divergence(documents([]), scratch).collect() == []
