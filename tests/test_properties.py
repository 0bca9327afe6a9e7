"""Properties of queries whose output is approximate, drawn, or stored."""

import bisect
import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labtally.operators import feeds
from labtally.plans import jobs
from labtally.sources.tables import Tables


def _rank_ok(values, value, position, slack):
    """True when ``value`` sits at some rank within ``slack`` of ``position``."""
    first = bisect.bisect_left(values, value)
    last = bisect.bisect_right(values, value) - 1
    return first <= last and first - slack <= position <= last + slack


def test_approx_deciles_stay_within_rank_error(spark, small_dir):
    rates = jobs.practice_test_rates(spark, small_dir).filter(F.col("rate_per_1000").isNotNull())
    groups = defaultdict(list)
    for r in rates.select("test_code", "month", "rate_per_1000").collect():
        groups[(r.test_code, r.month)].append(r.rate_per_1000)
    for v in groups.values():
        v.sort()
    approx = jobs.approx_practice_rate_deciles(spark, small_dir).collect()
    assert len(approx) == 9 * len(groups)
    for r in approx:
        values = groups[(r.test_code, r.month)]
        n = len(values)
        assert r.practices == n
        # 1% of the group in rank, or the nearest rank where no rank is that close
        assert _rank_ok(values, r.value, (n - 1) * r.decile / 100, max(0.01 * n, 0.5))


def test_approx_result_quantiles(spark, small_dir):
    kept = feeds.kept(feeds.all_feed_rows(Tables(spark, small_dir))).filter(F.col("value").isNotNull())
    groups = defaultdict(list)
    for r in kept.select("lab_id", "test_code", "value").collect():
        groups[(r.lab_id, r.test_code)].append(r.value)
    for v in groups.values():
        v.sort()
    out = jobs.approx_result_quantiles(spark, small_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r.lab_id, r.test_code)]
        n = len(values)
        assert r.n == n
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(values, got, q * (n - 1), max(0.01 * n, 0.5))


def test_approx_distinct_practices_within_five_percent(spark, small_dir):
    steps = jobs.release_with_steps(Tables(spark, small_dir))
    exact = {
        (r.test_code, r.month): r.n
        for r in steps["canonical"]
        .groupBy("test_code", "month")
        .agg(F.count_distinct("practice_id").alias("n"))
        .collect()
    }
    approx = {(r.test_code, r.month): r.practices for r in jobs.approx_distinct_practices_per_test(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sample_is_fifty_distinct_rows_stable_under_repartitioning(spark, tiny_dir):
    sample = jobs.sample_extract(spark, tiny_dir).collect()
    assert len(sample) == 50
    keys = {(r.source_file, r.line_no) for r in sample}
    assert len(keys) == 50
    feed = Tables(spark, tiny_dir).letter_feed
    from labtally.operators import privacy

    again = privacy.sample_rows(feed.repartition(3), 50).collect()
    assert {(r.source_file, r.line_no) for r in again} == keys
    assert feed.join(spark.createDataFrame(list(keys), "source_file string, line_no long"), ["source_file", "line_no"]).count() == 50


def test_deidentified_rows_keep_results_and_replace_identifiers(spark, tiny_dir):
    out = jobs.deidentify_extract(spark, tiny_dir)
    raw = Tables(spark, tiny_dir).letter_feed
    assert out.count() == raw.count()
    rows = out.collect()
    assert {r.lab_number for r in rows} == {"X000000"}
    assert {r.sex for r in rows} == {"U"}
    codes = {r.code for r in Tables(spark, tiny_dir).practices.filter("setting = 4").collect()}
    assert {r.requesting_organisation_code for r in rows} <= codes
    low = dt.date(2025, 12, 31) - dt.timedelta(days=600)
    for r in rows:
        day = dt.date.fromisoformat(r.date_request_made[:10])
        assert low < day <= dt.date(2025, 12, 31)
        assert r.date_request_made == r.date_specimen_collected == r.date_specimen_received
    assert not {"source_file", "line_no", "file_modified"} & set(out.columns)
    kept = ["requested_test_code", "test_performed", "test_result", "test_result_units", "test_result_range"]
    assert out.select(kept).exceptAll(raw.select(kept)).count() == 0
    # Another run draws anew, so holding the original rows does not help to repeat it.
    again = jobs.deidentify_extract(spark, tiny_dir)
    assert out.exceptAll(again).count() > 0


def test_release_cells_are_exact_or_suppressed(spark, small_dir):
    release = jobs.publish_release(spark, small_dir)
    bad = release.filter(~(((F.col("count") == 3) & (F.col("error") == 2)) | ((F.col("count") >= 6) & (F.col("error") == 0))))
    assert bad.count() == 0
    impact = jobs.suppression_impact(spark, small_dir).collect()
    assert all(abs(r.published_total - r.true_total) <= r.max_error for r in impact)


def test_kept_plus_dropped_plus_rejected_equals_read(spark, small_dir):
    audit = jobs.ingest_audit(spark, small_dir)
    assert audit.filter(F.col("rows_dropped") < 0).count() == 0
    read = audit.agg(F.sum("rows_read")).first()[0]
    t = Tables(spark, small_dir)
    expected = sum(t.get(n).count() for n in ("flag_feed", "inline_feed", "letter_feed", "local_feed"))
    expected += t.coded_feed.filter("member_index = 0").count()
    assert read == expected


def _facts(spark, rows):
    return spark.createDataFrame(rows, "lab_id string, month date, test_code string, practice_id string, result_category int").withColumn("source_file", F.lit("file-1"))
