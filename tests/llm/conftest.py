"""Helpers for the tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

from skymesh.session import Scratch

DOCUMENT = "doc_id long, text string, lang string, source string, kept string"


@pytest.fixture()
def scratch(spark):
    return Scratch(spark, "test")


@pytest.fixture()
def documents(spark):
    """Builds a table of documents from texts; ``kept`` is a column of the user's whose name operators use too."""

    def build(texts, lang="en", source="a"):
        return spark.createDataFrame([(i, t, lang, source, "user's") for i, t in enumerate(texts)], DOCUMENT)

    return build


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
