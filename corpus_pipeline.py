"""Cleans a document corpus for language-model training, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame. All but the last return the
columns of the documents; the last returns their tokens.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm import decontaminate, pieces, quality, simhash, substrings
from roadlog.session import new_work_dir

#: Documents whose quality scores below this are rejected.
MIN_QUALITY = 0.3
#: Texts that a Python task receives together; bounds its memory.
BATCH_ROWS = 1_000


def in_small_batches(stage):
    """Let the Python tasks of a stage hold few texts at a time."""

    @wraps(stage)
    def of(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return of


@in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score, learned from all labels, is high enough. Rows
    without a doc_id cannot be told apart by their score and stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.score_documents(docs, labels, F.lit(True))
    rejected = scored.where(F.col("score") < MIN_QUALITY).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    return simhash.keep_first(docs, shingle_words=3, max_bits=3).select(*docs.columns)


@in_small_batches
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere;
    n_chars follows the text."""
    cut = substrings.remove_repeats(docs, window=35)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@in_small_batches
def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@in_small_batches
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the model in the TOKENIZER_DIR folder."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs, model).select(F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens", "restored")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet
    under the shared checkpoint folder and read again by the next stage."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
