"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``,
with the same columns; the last one writes token files and returns what they hold.
``run`` stores each stage's result as Parquet, so a later stage never repeats an
earlier one. ``data_dir`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.llm import decontamination, minhash, mixing, token_files, toxicity
from skymesh.llm.jobs import END_ID, TOXICITY_CATEGORIES, table, tokenizer, toxicity_labels
from skymesh.session import Scratch, work_dir


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column ``row``, so that no verdict takes the place of a column of its own."""
    return docs.select(F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic."""
    chain = toxicity.fit_chain(docs, toxicity_labels(table(spark, data_dir, "labels")), TOXICITY_CATEGORIES)
    return toxicity.with_verdicts(whole_rows(docs), chain, TOXICITY_CATEGORIES, "row.text").where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group alike in at least 80 % of their five-word shingles.

    Repeated rows of a ``doc_id`` and text are one document. Documents without an id, and
    further texts under the same id, are compared under a hash instead.
    """
    scratch = Scratch(spark, "near-duplicates")
    digest = F.xxhash64("text")
    texts = docs.dropna(subset=["doc_id"]).groupBy("doc_id").agg(F.min(digest).alias("_first"), F.max(digest).alias("_last"))
    shared = scratch.save(texts.where("_first <> _last").drop("_last"), "shared-ids")
    hashed = F.col("doc_id").isNull() | F.coalesce(digest != F.col("_first"), F.lit(False))
    key = F.when(hashed, F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")).otherwise(F.col("doc_id"))
    keyed = docs.join(shared, "doc_id", "left").withColumn("_key", key)
    found = minhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), scratch)
    kept = keyed.join(found.where("not kept").select(F.col("doc_id").alias("_key")), "_key", "left_anti")
    return kept.dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold less than half of every benchmark item."""
    judged = decontamination.with_contamination(whole_rows(docs), table(spark, data_dir, "benchmark"), text="row.text")
    return judged.where("kept").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs, Scratch(spark, "mix"))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents, and each document's place in them."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
    return docs
