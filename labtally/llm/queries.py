"""One function per corpus query: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the corpus tables as Parquet (``documents``, ``labels``,
``benchmark``, ``pages``).  Each function applies its operator to the whole
table and derives digests from the operator's output, so that results of any
size can be compared by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm import benchmark_leaks, bpe, collocations, language_id, line_dedup, line_quality, near_duplicates, passage_dedup, quality_rules, substring_dedup
from labtally.llm.hashing import limit_rows_at_once


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_rows_at_once(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text, decode it again, and digest ids and text."""
    encoded = bpe.encode(documents(spark, data_dir).select("doc_id", "text"), vocabulary_path())
    return bpe.decode(encoded, vocabulary_path()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is held out to measure accuracy."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = line_quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= line_quality.KEEP_FROM).cast("int"))


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that five or more documents share, except from the last document."""
    cleaned = line_dedup.dedup_lines(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the threshold table."""
    judged = quality_rules.score(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edit distance."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    searched = benchmark_leaks.with_leaks(documents(spark, data_dir).select("doc_id", "text"), items)
    return searched.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.distance")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 85 % or more; the smallest id of a group is kept."""
    return near_duplicates.near_duplicates(documents(spark, data_dir).select("doc_id", "text"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that a document with a smaller id already holds."""
    cleaned = passage_dedup.drop_repeated_passages(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte inside a string of 400 bytes that also starts elsewhere."""
    cleaned = substring_dedup.drop_repeated_strings(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def firm_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two to four words that hold together best, for every language."""
    return collocations.collocations(documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them is held out to measure accuracy."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
