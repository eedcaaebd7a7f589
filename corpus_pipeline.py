"""Clean a document table for language-model training, stage by stage.

Every stage takes the documents that the one before kept and decides on all of
them.  Its result is written as Parquet and read again for the next stage.
Rows that share a doc_id are judged together, except as near duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import benchmark_matches
from tidemark.llm.jaccard import similar_components
from tidemark.llm.language import fit, labelled_sample, predict_languages
from tidemark.llm.pieces import encode_pieces
from tidemark.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages learned from the labelled ones."""
    model = fit(*labelled_sample(docs, "doc_id", "text", "lang", F.lit(True)))
    return predict_languages(docs, "text", model, "_language").filter("_language.accepted").drop("_language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows with nearly the same text keep one, with the smallest doc_id.

    A row is known by its place in the files, as several may share a doc_id.
    """
    rows = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))
    found = similar_components(rows.select("_row", "text"), "_row", "text")
    kept = (rows.select("_row", "doc_id").join(found, "_row").groupBy("component_id")
                .agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with a few characters changed."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = benchmark_matches(docs.select("doc_id", "text"), "doc_id", "text", items, "item_id", "text")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document that is left."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = {"ids": ("array<int>", lambda encoder, text, ids, starts, ends: ids)}
    return encode_pieces(docs, "doc_id", "text", model_file, ids)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_documents),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
