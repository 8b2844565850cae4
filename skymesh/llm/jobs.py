"""The corpus operators on the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document of the table
``documents`` (``doc_id``, ``text``, ``lang``, ``source``). Vocabulary files come from
the folder that the environment variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.llm import decontamination, divergence, language_id, minhash, mixing, quality_outliers, sharding, substring_dedup, token_counts, token_files, toxicity
from skymesh.session import Scratch, work_dir

TOKEN_LIMIT = 1024
TOXICITY_CATEGORIES = ["low_quality", "toxic"]
END_ID = 2
SHARDS = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_totals(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of each document, and whether and where it passes the token limit."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_path or tokenizer("byte_bpe_50k.json"), TOKEN_LIMIT)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "n_chars_within")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, from a model that has seen two thirds of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = language_id.fit_languages(docs.where("not held_out"))
    return language_id.with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each category for each document; ``kept`` is false for toxic ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, toxicity_labels(table(spark, data_dir, "labels")), TOXICITY_CATEGORIES)
    return toxicity.with_verdicts(docs, chain, TOXICITY_CATEGORIES).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and the verdict of the quality rules."""
    scratch = Scratch(spark, "quality")
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = scratch.save(quality_outliers.with_statistics(docs).drop("text"), "measured")
    judged = quality_outliers.with_outlier_verdict(measured, scratch)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files hold for each of them."""
    path = out_dir or work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_path or tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path)


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many repeat earlier documents' passages, and a digest of the rest."""
    return substring_dedup.deduplicated_digests(table(spark, data_dir, "documents"), Scratch(spark, "passages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    return mixing.mixed_sizes(table(spark, data_dir, "documents"), Scratch(spark, "mix"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a benchmark item each document holds; ``kept`` is false where it is half or more."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_contamination(docs, table(spark, data_dir, "benchmark")).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents alike in at least 80 % of their four-word shingles; the first of each group is kept."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), Scratch(spark, "near-duplicates"), shingle_words=4)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their use of words, and each source's own words."""
    return divergence.source_divergence(table(spark, data_dir, "documents"), Scratch(spark, "divergence"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal documents to shards of nearly equal bytes, equal texts side by side."""
    docs = table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("key"))
    sharded = sharding.with_shards(rows, SHARDS, Scratch(spark, "shards"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
