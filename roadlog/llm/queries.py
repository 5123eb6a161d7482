"""Named queries over a folder of Parquet tables; each takes the session and
the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.llm import archives, decontaminate, language, licenses, pages, pieces, quality, rules, simhash, substrings
from roadlog.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, possibly edited."""
    return decontaminate.overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Notices whose exact places are counted apart from the edited ones.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, with the exact places of the base
    phrases and the likeness of the best match."""
    exact = F.filter("matches", lambda m: m["phrase"].isin(*BASE_PHRASES) & (m["edits"] == 0))
    likeness = F.transform("matches", lambda m: 1 - m["edits"] / F.length(m["phrase"]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    found = licenses.scan(_table(spark, folder, "documents")).withColumn("exact", exact)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("exact").cast("bigint").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"), F.array_max("exact.first_word").alias("last_word"),
        joined(F.col("exact.label")).alias("base_labels"), joined(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )


def _held_out(id_col: str):
    """Rows set aside for measuring accuracy: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~_held_out("doc_id")))
    return language.identify(docs, model).select(
        F.col("id").alias("doc_id"), _held_out("id").alias("held_out"), "lang_pred", "score"
    )


#: Documents that score below this are taken to be of low quality.
MIN_QUALITY = 0.3


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not
    held out."""
    scored = quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~_held_out("id"))
    return scored.select(
        F.col("id").alias("doc_id"), _held_out("id").alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    )


def rules_on_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe every document, and whether fixed and learned rules
    keep it; the rules are learned from the labels of those not held out."""
    found = rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~_held_out("id"))
    return found.withColumnRenamed("id", "doc_id")


def piece_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document and whether they decode to its text. The
    model is by default the one in the folder that TOKENIZER_DIR names."""
    model = pieces.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(_table(spark, folder, "documents"), model).select(
        F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens", "restored"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    table = _table(spark, folder, "pages")
    found = pages.extract(table.select("page_id", "url", "html"), pages.learn_costs(table))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages as read back from the archive packages they are written to."""
    work = f"{new_work_dir(spark, 'archives')}/packages"
    archives.write_packages(_table(spark, folder, "pages"), work)
    return archives.read_packages(spark, work).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeated passages of 35 words or more take
    away, and a checksum of those that stay."""
    found = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=35)
    words = F.regexp_replace(F.regexp_replace("text", r"[ \t-\r]+", " "), "^ | $", "")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
