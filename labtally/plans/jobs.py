"""One function per published query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of the delivered tables (one Parquet file per
table).  Each function reads what it needs, builds its plan with the
operators in :mod:`labtally.operators` and returns the DataFrame without
running it.  Parameters such as ``as_of`` keep the documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions import text
from labtally.operators import dims, disclosure, feeds, history, mapping, privacy, quality, ranges, release, reports, runs
from labtally.plans import publish
from labtally.session import checkpoint_dir
from labtally.settings import DEFAULT_AS_OF
from labtally.sources import deliveries
from labtally.sources.tables import FEED_OF_LAB, Tables, table_path

AsOf = dt.date | str


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _facts(t: Tables, as_of: AsOf) -> DataFrame:
    return feeds.all_lab_facts(t, as_of)


def _traced_facts(t: Tables, as_of: AsOf) -> DataFrame:
    return feeds.traced_facts(feeds.all_feed_rows(t, as_of))


def release_of(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return release.publish(
        _facts(t, as_of),
        dims.alias_dimension(t.test_codes),
        dims.build_practice_months(t.practices, t.list_sizes),
    )


# --- dimensions -----------------------------------------------------------


def alias_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lab's local test codes with the canonical code they stand for."""
    return dims.alias_dimension(tables(spark, data_dir).test_codes)


def build_practice_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard general practices by month, with commissioning group, name and list size."""
    t = tables(spark, data_dir)
    return dims.build_practice_months(t.practices, t.list_sizes)


# --- feeds and facts ------------------------------------------------------


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the labs' original CSV, ZIP and workbook deliveries; faulty files give none."""
    decoded = deliveries.decode_files(spark.read.parquet(table_path(data_dir, "raw_files")))
    return deliveries.delivered_rows(decoded)


def ingest_flag_feed(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """lab_a facts: worded flags, test names as codes, practice codes read from requester names."""
    return feeds.ingest_feed(tables(spark, data_dir), "lab_a", as_of)


def ingest_coded_feed(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """lab_b facts: first archive member, month-of-birth ages, classified against lab_b bands."""
    return feeds.ingest_feed(tables(spark, data_dir), "lab_b", as_of)


def ingest_inline_feed(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """lab_c facts: every archive member, classified against the range carried on each row."""
    return feeds.ingest_feed(tables(spark, data_dir), "lab_c", as_of)


def ingest_letter_feed(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """lab_d facts: letter flags, branch codes mapped to parent practices, first midnight date."""
    return feeds.ingest_feed(tables(spark, data_dir), "lab_d", as_of)


def ingest_local_feed(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """lab_e facts: local practice codes mapped, renamed tests recoded, classified against lab_e bands."""
    return feeds.ingest_feed(tables(spark, data_dir), "lab_e", as_of)


def all_lab_facts(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Facts of all five labs, one per kept result, the input of every release."""
    return _facts(tables(spark, data_dir), as_of)


def reject_log(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every feed row a job rejected, with the first reason it failed (no patient fields)."""
    return feeds.reject_log(tables(spark, data_dir), as_of)


# --- release --------------------------------------------------------------


def publish_release(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The published monthly counts with small counts suppressed and practice metadata."""
    return release_of(tables(spark, data_dir), as_of)


def release_with_steps(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The release and its intermediate tables, sharing one plan of the facts."""
    facts = _facts(t, as_of)
    aliases = dims.alias_dimension(t.test_codes)
    practice_months = dims.build_practice_months(t.practices, t.list_sizes)
    canonical = release.canonicalise_tests(facts, aliases)
    cells = release.suppress(release.count_cells(canonical))
    trimmed = release.trim_thin_months(cells)
    attached = release.attach_practice_metadata(trimmed, practice_months)
    return {
        "facts": facts,
        "aliases": aliases,
        "practice_months": practice_months,
        "canonical": canonical,
        "cells": cells,
        "trimmed": trimmed,
        "attached": attached,
        "release": attached.select(*release.RELEASE_COLUMNS),
    }


def _release(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_of(tables(spark, data_dir))


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.practice_test_rates(_release(spark, data_dir))


def _kept_rows(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return feeds.kept(feeds.all_feed_rows(tables(spark, data_dir), as_of))


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = tables(spark, data_dir)
    return {table: t.get(table) for table in FEED_OF_LAB.values()}


# --- reports over the release ---------------------------------------------


def practice_test_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results per 1,000 registered patients per practice, month and test."""
    return _rates(spark, data_dir)


def practice_rate_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deciles of practice rates per test and month, for benchmarking practices."""
    return reports.practice_rate_deciles(_rates(spark, data_dir))


def approx_practice_rate_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of practice rates from a bounded-memory quantile sketch."""
    return reports.approx_practice_rate_deciles(_rates(spark, data_dir))


def outlier_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practices whose rate is more than three standard deviations from the mean."""
    return reports.outlier_practices(_rates(spark, data_dir))


def rolling_12_month_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month rolling volume and rate per practice and test."""
    return reports.rolling_12_month_rates(_rates(spark, data_dir))


def practice_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each practice's rate of ordering a test shifted most, and between which levels."""
    return reports.practice_change_points(_rates(spark, data_dir))


def practice_rank_within_ccg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of practices by rate within their commissioning group each month."""
    return reports.practice_rank_within_ccg(_rates(spark, data_dir))


def ccg_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published cells rolled up to commissioning group, month, test and category."""
    return reports.ccg_monthly_counts(_release(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volume per commissioning group and test against the previous year."""
    return reports.year_over_year_change(_release(spark, data_dir))


def test_coverage_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which canonical tests each lab publishes and over which months."""
    return reports.test_coverage_by_lab(_release(spark, data_dir))


def top_tests_per_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most requested tests of each practice over the whole release."""
    return reports.top_tests_per_practice(_release(spark, data_dir))


def label_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release rows with a readable name for each result category."""
    return reports.label_categories(_release(spark, data_dir))


def error_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab and test pairs where error-category cells exceed a tenth of the cells."""
    return reports.error_share_report(_release(spark, data_dir))


def pseudonymise_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release rows with practice codes and names replaced by stable pseudonyms."""
    checkpoint_dir(spark)
    # Pseudonyms follow from the whole release; without the checkpoint its facts are read again for them.
    return reports.pseudonymise_practices(_release(spark, data_dir).checkpoint())


def first_order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last release month of each practice and test."""
    return reports.first_order_month(_release(spark, data_dir))


def seasonal_test_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average published volume of each test by calendar month."""
    return reports.seasonal_test_profile(_release(spark, data_dir))


def lab_practice_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practices sending tests to more than one lab in the same month."""
    return reports.lab_practice_overlap(_release(spark, data_dir))


# --- reports over release steps ---------------------------------------------


def thin_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lab's monthly totals against its busiest month, and which months are trimmed."""
    steps = release_with_steps(tables(spark, data_dir))
    return reports.thin_month_report(release.month_totals(steps["cells"]))


def unknown_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practice codes whose cells are dropped for want of a practice-month."""
    steps = release_with_steps(tables(spark, data_dir))
    return reports.unknown_practices(steps["trimmed"], steps["practice_months"])


def list_size_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard practices with results in a month that has no list size."""
    t = tables(spark, data_dir)
    steps = release_with_steps(t)
    return reports.list_size_gaps(steps["trimmed"], t.practices, t.list_sizes)


def suppression_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How suppression changes each lab's monthly totals, within the stated error."""
    steps = release_with_steps(tables(spark, data_dir))
    return reports.suppression_impact(steps["attached"])


def approx_distinct_practices_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct practices ordering each test each month."""
    steps = release_with_steps(tables(spark, data_dir))
    return reports.approx_distinct_practices_per_test(steps["canonical"])


def category_mix_by_lab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of results in each category per lab and canonical test."""
    steps = release_with_steps(tables(spark, data_dir))
    return reports.category_mix_by_lab_test(steps["canonical"])


def unmapped_test_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local test codes the release drops because no canonical code maps them."""
    t = tables(spark, data_dir)
    return reports.unmapped_test_codes(_facts(t, DEFAULT_AS_OF), dims.alias_dimension(t.test_codes))


def suggest_code_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest canonical codes of each lab's unmapped test codes, with typical result levels."""
    return mapping.suggest_code_mappings(_kept_rows(spark, data_dir), tables(spark, data_dir).test_codes)


def suggest_practice_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practices that lab_d's unknown requester codes may stand for, by the names sent with them."""
    t = tables(spark, data_dir)
    return mapping.suggest_practice_links(t.letter_feed, t.practice_links, t.practices)


# Arrival cut-offs used when a query is run without its own.
DEFAULT_CUTOFF = dt.datetime(2025, 7, 1)
DEFAULT_EARLIER_CUTOFF = dt.datetime(2024, 7, 1)
# Files that arrive after this moment are the batch to append.
DEFAULT_APPEND_CUTOFF = dt.datetime(2025, 12, 31)


def release_changes_between_cutoffs(
    spark: SparkSession,
    data_dir: str,
    cutoff_a=DEFAULT_EARLIER_CUTOFF,
    cutoff_b=DEFAULT_CUTOFF,
) -> DataFrame:
    """Cells whose published values change between two arrival cut-offs."""
    t = tables(spark, data_dir)
    checkpoint_dir(spark)
    early, late = (release.count_cells(_facts(part, DEFAULT_AS_OF)) for part in (history.feeds_arrived(t, until=cutoff_a), history.feeds_arrived(t, cutoff_a, cutoff_b)))
    early = early.checkpoint()  # both releases hold these counts
    lookups = dims.alias_dimension(t.test_codes), dims.build_practice_months(t.practices, t.list_sizes)
    return reports.release_changes(release.publish_counts(early, *lookups), release.publish_counts(early.unionByName(late), *lookups))


def audit_release_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small groups that anyone could count by subtracting one monthly release from the next."""
    t = tables(spark, data_dir)
    arrived = publish.run_arrivals(t)
    facts = feeds.traced_facts(publish.rows_by_run(t, arrived))
    run_of_file = arrived.select("lab_id", "source_file", F.col("as_of").alias("run_date"))
    by_run = facts.join(F.broadcast(run_of_file), ["lab_id", "source_file"])
    return disclosure.differences(
        by_run,
        [r.as_of for r in arrived.select("as_of").distinct().collect()],  # one a month
        dims.alias_dimension(t.test_codes),
        dims.build_practice_months(t.practices, t.list_sizes),
    )


# --- reports over feed rows ---------------------------------------------------


def parse_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw result text with its numeric value and censoring direction."""
    feeds_by_table = _feeds(spark, data_dir)
    texts = None
    for lab, table in FEED_OF_LAB.items():
        part = feeds_by_table[table].select(F.col(feeds.FEEDS[lab].result).alias("raw"))
        texts = part if texts is None else texts.unionByName(part)
    distinct = texts.filter(F.col("raw").isNotNull()).distinct()
    return text.with_parsed_result(distinct, "raw").select("raw", "numeric", "value", "direction")


def classify_by_range_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the distinct lab_b and lab_e results against their range tables."""
    t = tables(spark, data_dir)
    rows = feeds.kept(
        feeds.feed_rows(t, "lab_b").unionByName(feeds.feed_rows(t, "lab_e"))
    )
    return rows.select(
        "lab_id", "test_code", "age", "sex", "value", "direction", "result_category"
    ).distinct()


def censored_result_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of censored and non-numeric results per lab and local test code."""
    return reports.censored_result_share(_kept_rows(spark, data_dir))


def result_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of numeric results per lab and test, to spot unit changes."""
    return reports.result_value_summary(_kept_rows(spark, data_dir))


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of numeric results per lab and test."""
    return reports.approx_result_quantiles(_kept_rows(spark, data_dir))


def band_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many results each reference band classified, by category."""
    t = tables(spark, data_dir)
    rows = feeds.kept(feeds.feed_rows(t, "lab_b").unionByName(feeds.feed_rows(t, "lab_e")))
    return reports.band_usage(rows)


def dominant_month_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month most of each delivered file's facts belong to."""
    return reports.file_main_months(_kept_rows(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag in months between a result's month and its file's main month."""
    return reports.late_arrival_profile(_kept_rows(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows read, kept, rejected and dropped, and its main month."""
    return reports.ingest_audit(feeds.all_feed_rows(tables(spark, data_dir)))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per lab, file and reason, against the rows read."""
    return reports.rejection_summary(feeds.all_feed_rows(tables(spark, data_dir)))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of files delivered twice under different names with the same content."""
    return reports.duplicate_deliveries(_feeds(spark, data_dir))


def repeated_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating another line of the same file, which still count as results."""
    return reports.repeated_result_lines(_feeds(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Delivered files arriving after a cut-off, i.e. not yet merged into the history."""
    return reports.pending_files(_feeds(spark, data_dir), cutoff)


def unmapped_local_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """lab_e requester codes without a national practice code."""
    t = tables(spark, data_dir)
    return reports.unmapped_local_sources(t.local_feed, t.practice_links)


# --- checks -------------------------------------------------------------------


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns missing from any table, read from file footers only."""
    return quality.check_required_columns(spark, data_dir)


def check_unique_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated canonical codes or names, and aliases with two canonical codes."""
    return quality.check_unique_codes(tables(spark, data_dir).test_codes)


def check_range_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned range groups whose latest versions disagree on a bound."""
    latest = ranges.latest_range_versions(tables(spark, data_dir).range_versions)
    return ranges.range_version_conflicts(latest)


def check_month_domain(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Facts whose month is null or outside the retention window, before the window filter."""
    return quality.check_month_domain(tables(spark, data_dir), as_of)


def check_double_load(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, cutoff=DEFAULT_APPEND_CUTOFF
) -> DataFrame:
    """Per lab: would the batch after the cut-off load its latest stored month again."""
    t = tables(spark, data_dir)
    old = _traced_facts(history.feeds_arrived(t, until=cutoff), as_of)
    new = _traced_facts(history.feeds_arrived(t, after=cutoff), as_of)
    return quality.double_load_report(old, new)


# --- range tables ---------------------------------------------------------------


def build_ranges_from_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult bands from versioned ranges; fails on conflicting latest versions."""
    versions = tables(spark, data_dir).range_versions
    quality.require_empty(
        ranges.range_version_conflicts(ranges.latest_range_versions(versions)),
        "conflicting latest range versions",
    )
    return ranges.build_ranges_from_versions(versions)


def build_ranges_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult bands from the two labelled range sheets."""
    return ranges.build_ranges_from_sheets(tables(spark, data_dir).range_sheets)


def range_band_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of adult ages that no band of a ranged test covers."""
    return ranges.range_band_gaps(tables(spark, data_dir).range_bands)


def overlapping_range_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of bands of one test whose age spans overlap."""
    return ranges.overlapping_range_bands(tables(spark, data_dir).range_bands)


def range_change_impact(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """lab_b results by category under its present ranges and under those built from versioned ranges."""
    new_ranges = build_ranges_from_versions(spark, data_dir)
    return ranges.range_change_impact(feeds.kept(feeds.feed_rows(tables(spark, data_dir), "lab_b", as_of)), new_ranges, "lab_b")


def classify_by_range_at_date(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """lab_b facts classified against the ranges in force on the day each test was ordered."""
    t = tables(spark, data_dir)
    return ranges.classify_at_date(t.coded_feed, t.range_versions, as_of, t)


def refresh_test_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The displayed code sheet, after checking codes and names are unique."""
    codes = tables(spark, data_dir).test_codes
    quality.require_empty(quality.check_unique_codes(codes), "repeated test codes or names")
    return dims.displayed_codes(codes).select(
        "canonical_code",
        "testname",
        "code_lab_b",
        "code_lab_c",
        "other_code_lab_c",
        "code_lab_d",
        "code_lab_e",
    )


# --- extracts -------------------------------------------------------------------


def sample_extract(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Exactly 50 lab_d workbook rows drawn without replacement."""
    return privacy.sample_rows(tables(spark, data_dir).letter_feed, n)


def deidentify_extract(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """A shareable copy of lab_d workbook rows with identifiers, dates, ages and practices replaced."""
    t = tables(spark, data_dir)
    from labtally.functions.dates import as_date

    return privacy.deidentify_letter_rows(t.letter_feed, t.practices, as_date(as_of))


# --- stored history -------------------------------------------------------------


def _scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run under the session's shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def append_and_republish(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    cutoff=DEFAULT_APPEND_CUTOFF,
    history_dir: str | None = None,
) -> DataFrame:
    """Store files up to ``cutoff`` as history, append later files as one batch, republish.

    The batch is checked against the stored history (month domain and
    double load) before it is written; on failure nothing is written and
    :class:`labtally.operators.quality.CheckFailed` is raised.  The
    release adds up the counts of the whole stored history.
    """
    t = tables(spark, data_dir)
    history_dir = history_dir or _scratch_dir(spark, "history")
    stored = _traced_facts(history.feeds_arrived(t, until=cutoff), as_of)
    history.append_batch(history_dir, stored, "initial", as_of)
    batch = _traced_facts(history.feeds_arrived(t, after=cutoff), as_of)
    history.append_batch(
        history_dir, batch, f"after-{cutoff:%Y%m%d%H%M%S}", as_of,
        history=history.read_history(spark, history_dir),
    )
    return release.publish_counts(
        history.retained_counts(spark, history_dir, as_of),
        dims.alias_dimension(t.test_codes),
        dims.build_practice_months(t.practices, t.list_sizes),
    )


def run_monthly_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What every monthly run so far took, added and dropped for each lab.

    The runs are replayed into ``out_dir``, or a fresh folder: their history, rejects,
    record of files and last release are stored there.
    """
    out_dir = out_dir or _scratch_dir(spark, "runs")
    publish.replay(spark, data_dir, out_dir)
    return runs.run_report(runs.read_record(spark, f"{out_dir}/files"))


def process_original_files(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """From the labs' original files to the release: what became of every file."""
    originals = spark.read.parquet(table_path(data_dir, "raw_files"))
    return publish.publish_originals(spark, tables(spark, data_dir), originals, out_dir or _scratch_dir(spark, "originals"), as_of)


def reimport_lab(
    spark: SparkSession,
    data_dir: str,
    lab_id: str = "lab_d",
    as_of: AsOf = DEFAULT_AS_OF,
    history_dir: str | None = None,
) -> DataFrame:
    """Reload one lab's stored facts from all its files and rebuild the release.

    When no ``history_dir`` is given, a history of all labs is first
    stored in a fresh folder so the reload has something to replace.
    """
    t = tables(spark, data_dir)
    if history_dir is None:
        history_dir = f"{_scratch_dir(spark, 'reload')}/history"
        history.write_batch(_traced_facts(t, as_of), history_dir, "initial")
    runs.reload_lab(history_dir, t.get(FEED_OF_LAB[lab_id]), feeds.feed_rows(t, lab_id, as_of), lab_id, as_of)
    return release.publish_counts(
        history.retained_counts(spark, history_dir, as_of),
        dims.alias_dimension(t.test_codes),
        dims.build_practice_months(t.practices, t.list_sizes),
    )
