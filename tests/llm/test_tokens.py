"""Token counts and token files against the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skymesh.llm.token_counts import counter_of, prefix_within, tokens_of_prefix, with_token_counts
from skymesh.llm.token_files import WaveletMatrix, read_token_files, write_token_files
from skymesh.session import work_dir

PIECES = ["a", "th", "e", "ing", " ", "  ", "\n", "\r\n", "\t", "'ll", "'", "'s", "l", "1", "23", "é", "日本", "\x1c", "\x85", "\xa0", "!!", "-----", "\U0001f600", "​", "<|endoftext|>", "<|endo"]
ODD_TEXTS = [None, "", " ", "The cat's toy, they'll say.", "x" * 5000, "a <|endoftext|> b", "\x1c!\x1c a\x1fb", "é É ΑΣ", "The cat's toy, they'll say."]


@pytest.fixture(scope="session")
def counting(tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    return counter_of(path), lambda text: len(library.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12))
def test_every_prefix_has_the_library_count(counting, pieces):
    counter, count = counting
    text = "".join(pieces)
    assert np.cumsum(counter.steps(text)).tolist() == [count(text[: i + 1]) for i in range(len(text))]


def test_counts_and_budget_questions(documents, counting, tokenizers_dir):
    _, count = counting
    docs = documents(ODD_TEXTS)
    counted = with_token_counts(docs, f"{tokenizers_dir}/byte_bpe_50k.json", budget=4, profile=True)
    counted = counted.withColumn("of_ten", tokens_of_prefix(F.col("token_steps"), F.lit(10)))
    counted = counted.withColumn("within", prefix_within(F.col("token_steps"), F.lit(4)))
    for row in counted.collect():
        text = row.text or ""
        fits = [i for i in range(len(text) + 1) if len(text) < 100 and count(text[:i]) <= 4]
        assert row.n_tokens == count(text)
        assert row.of_ten == count(text[:10])
        assert len(text) >= 100 or row.n_chars_within == row.within == fits[-1]
        assert row.kept == "user's"


@pytest.mark.parametrize("n_bits,size", [(1, 0), (1, 700), (6, 3000), (16, 1537)])
def test_wavelet_matrix_answers_like_the_plain_sequence(n_bits, size):
    ids = np.random.default_rng(n_bits).integers(0, 2**n_bits, size).astype("<u4") // 3
    matrix = WaveletMatrix.build(ids, n_bits)
    assert (matrix.ids() == ids).all()
    for place in range(0, size, 97):
        token = int(ids[place])
        assert matrix.access(place) == token
        assert matrix.rank(token, place) == (ids[:place] == token).sum()
        assert matrix.select(token, matrix.rank(token, place)) == place
    with pytest.raises(IndexError):
        matrix.select(0, size + 1)


def test_token_files_round_trip(spark, documents, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    out = work_dir(spark, "token-test")
    write_token_files(documents(ODD_TEXTS).repartition(3), out, path, end_id=2)
    start = 0
    for row, text in zip(sorted(read_token_files(spark, out).collect()), ODD_TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(spark, documents, tokenizers_dir):
    out = work_dir(spark, "token-test")
    write_token_files(documents(["x"]).limit(0), out, f"{tokenizers_dir}/word_bpe_49k.json", end_id=2)
    assert read_token_files(spark, out).count() == 0
