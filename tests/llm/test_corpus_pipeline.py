"""Every stage of the corpus pipeline on documents made up for the tests, and column names that clash."""

import os

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

from labtally.llm import bpe, line_dedup, quality_rules, token_counts

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = "The house stood near the river. People came there in summer and talked about the weather until it grew dark."
SHARED = "Subscribe to our letter to read more stories like this one every week"


@pytest.fixture(scope="module")
def stages():
    return dict(pipeline.STAGES)


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def texts_of(docs):
    assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r.doc_id: r.text for r in docs.collect()}


def test_junk_goes_and_good_texts_stay(spark, stages, tmp_path):
    docs = corpus(spark, [f"{GOOD}\n{GOOD[k:]}" if k % 2 else f"#$ {k} || $$ %%\n** {k} {{}} ||\n" * 3 for k in range(60)])
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 40").write.parquet(str(tmp_path / "labels.parquet"))
    assert set(texts_of(stages["quality classifier"](spark, docs, str(tmp_path)))) == set(range(1, 60, 2))


def test_shared_lines_go(spark, stages):
    left = texts_of(stages["line dedup"](spark, corpus(spark, [f"text {i}\n{SHARED}" for i in range(6)]), ""))
    assert left == {i: f"text {i}" for i in range(5)} | {5: f"text 5\n{SHARED}"}


def test_one_of_each_group_stays(spark, stages):
    docs = corpus(spark, [GOOD, f"{GOOD} Then", "Something else entirely was written here", GOOD, None, None])
    assert set(texts_of(stages["near duplicates"](spark, docs, ""))) == {0, 2, 4, 5}


def test_benchmark_items_go(spark, stages, tmp_path):
    item = "Which of these rivers flows through the most countries on its way to the sea?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus(spark, [GOOD, f"{GOOD} {item} {GOOD}", item.replace("rivers", "rivors"), None])
    assert set(texts_of(stages["benchmark decontamination"](spark, docs, str(tmp_path)))) == {0, 3}


def test_tokens_stand_for_the_text(spark, stages):
    encoded = stages["token encoding"](spark, corpus(spark, [GOOD, "", None]), "")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = bpe.decode(encoded, vocabulary).collect()
    assert [r.decoded for r in sorted(rows)] == [GOOD, "", ""] and all(r.n_tokens == len(r.token_ids) for r in rows)


def test_clashing_columns_stay(spark):
    names = ["gone", "line_doc", "Line_Row", "lines", "stats", "changed"]
    docs = corpus(spark, [GOOD, None]).withColumns({n: F.lit(n) for n in names})
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    edits = F.array(F.struct(F.lit(0).alias("start"), F.lit(3).alias("end"), F.lit("A").alias("text")))
    edited = token_counts.after_edits(token_counts.with_trees(docs, vocabulary).withColumn("edits", edits), vocabulary)
    for out in (line_dedup.dedup_lines(docs), quality_rules.score(docs), edited):
        assert all([r[n] for n in names] == names for r in out.collect())


def test_long_runs_take_time_in_proportion():
    """A long run of letters is neither copied nor split again for every slice."""
    handled = []
    split = bpe.split
    bpe.split = lambda text: handled.append(len(text)) or split(text)
    try:
        assert "".join(p for pieces in bpe.pre_tokens("x" * 100_000, 100) for p in pieces) == "x" * 100_000
    finally:
        bpe.split = split
    assert sum(handled) < 500_000
