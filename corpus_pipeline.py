"""Cleaning a text corpus for training, stage by stage.

``run`` takes ``documents`` through all stages.  Every stage reads what the one
before has written, so a lost executor costs no more than the stage it was in.

    spark-submit --py-files labtally.zip corpus_pipeline.py /data/corpus
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm import benchmark_leaks, bpe, line_dedup, line_quality, near_duplicates
from labtally.llm.hashing import limit_rows_at_once
from labtally.llm.queries import vocabulary_path
from labtally.session import checkpoint_dir

NEAR_COPY_PERCENT = 80  # documents this similar add little to a training corpus


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model scores under its threshold."""
    limit_rows_at_once(spark)  # holds for the session, so for the later stages too
    model = line_quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= line_quality.KEEP_FROM)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many documents share; ``n_chars`` follows the text."""
    cleaned = line_dedup.dedup_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs, percent=NEAR_COPY_PERCENT).where("not kept").select("doc_id").distinct()
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_leaks.with_leaks(docs, items).where(F.size("leaks") == 0).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode(docs, vocabulary_path()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus after all stages, each written to the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("lang").agg(F.count("*"), F.sum("n_tokens")).show()
