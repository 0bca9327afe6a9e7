"""The Spark plans return exactly what the DuckDB statements of the same rules return."""

import pytest
from compare import compare_with_sql

from labtally.plans import jobs
from labtally.plans import sql

PAIRS = {
    "band_usage": sql.BAND_USAGE,
    "check_double_load": sql.CHECK_DOUBLE_LOAD,
    "append_and_republish": sql.PUBLISH_RELEASE,
    "reimport_lab": sql.PUBLISH_RELEASE,
    "alias_dimension": sql.ALIAS_DIMENSION,
    "all_lab_facts": sql.ALL_LAB_FACTS,
    "build_practice_months": sql.BUILD_PRACTICE_MONTHS,
    "build_ranges_from_sheets": sql.BUILD_RANGES_FROM_SHEETS,
    "build_ranges_from_versions": sql.BUILD_RANGES_FROM_VERSIONS,
    "category_mix_by_lab_test": sql.CATEGORY_MIX_BY_LAB_TEST,
    "ccg_monthly_counts": sql.CCG_MONTHLY_COUNTS,
    "censored_result_share": sql.CENSORED_RESULT_SHARE,
    "check_month_domain": sql.CHECK_MONTH_DOMAIN,
    "check_range_conflicts": sql.CHECK_RANGE_CONFLICTS,
    "check_unique_codes": sql.CHECK_UNIQUE_CODES,
    "classify_by_range_table": sql.CLASSIFY_BY_RANGE_TABLE,
    "dominant_month_per_file": sql.DOMINANT_MONTH_PER_FILE,
    "duplicate_deliveries": sql.DUPLICATE_DELIVERIES,
    "error_share_report": sql.ERROR_SHARE_REPORT,
    "first_order_month": sql.FIRST_ORDER_MONTH,
    "ingest_audit": sql.INGEST_AUDIT,
    "ingest_coded_feed": sql.INGEST_CODED_FEED,
    "ingest_flag_feed": sql.INGEST_FLAG_FEED,
    "ingest_inline_feed": sql.INGEST_INLINE_FEED,
    "ingest_letter_feed": sql.INGEST_LETTER_FEED,
    "ingest_local_feed": sql.INGEST_LOCAL_FEED,
    "label_categories": sql.LABEL_CATEGORIES,
    "lab_practice_overlap": sql.LAB_PRACTICE_OVERLAP,
    "late_arrival_profile": sql.LATE_ARRIVAL_PROFILE,
    "list_size_gaps": sql.LIST_SIZE_GAPS,
    "outlier_practices": sql.OUTLIER_PRACTICES,
    "overlapping_range_bands": sql.OVERLAPPING_RANGE_BANDS,
    "parse_result_text": sql.PARSE_RESULT_TEXT,
    "pending_files": sql.PENDING_FILES,
    "practice_rank_within_ccg": sql.PRACTICE_RANK_WITHIN_CCG,
    "practice_rate_deciles": sql.PRACTICE_RATE_DECILES,
    "practice_test_rates": sql.PRACTICE_TEST_RATES,
    "pseudonymise_practices": sql.PSEUDONYMISE_PRACTICES,
    "publish_release": sql.PUBLISH_RELEASE,
    "range_band_gaps": sql.RANGE_BAND_GAPS,
    "refresh_test_codes": sql.REFRESH_TEST_CODES,
    "rejection_summary": sql.REJECTION_SUMMARY,
    "reject_log": sql.REJECT_LOG,
    "repeated_result_lines": sql.REPEATED_RESULT_LINES,
    "result_value_summary": sql.RESULT_VALUE_SUMMARY,
    "rolling_12_month_rates": sql.ROLLING_12_MONTH_RATES,
    "seasonal_test_profile": sql.SEASONAL_TEST_PROFILE,
    "suggest_code_mappings": sql.SUGGEST_CODE_MAPPINGS,
    "suggest_practice_links": sql.SUGGEST_PRACTICE_LINKS,
    "suppression_impact": sql.SUPPRESSION_IMPACT,
    "test_coverage_by_lab": sql.TEST_COVERAGE_BY_LAB,
    "thin_month_report": sql.THIN_MONTH_REPORT,
    "top_tests_per_practice": sql.TOP_TESTS_PER_PRACTICE,
    "unknown_practices": sql.UNKNOWN_PRACTICES,
    "unmapped_local_sources": sql.UNMAPPED_LOCAL_SOURCES,
    "unmapped_test_codes": sql.UNMAPPED_TEST_CODES,
    "year_over_year_change": sql.YEAR_OVER_YEAR_CHANGE,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_small(spark, small_dir, name):
    only_spark, only_sql = compare_with_sql(getattr(jobs, name)(spark, small_dir), small_dir, PAIRS[name])
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])


# On the irregular copy the code sheet repeats codes, so the refresh job
# refuses to run there by design.
IRREGULAR = sorted(set(PAIRS) - {"refresh_test_codes"})


@pytest.mark.parametrize("name", IRREGULAR)
def test_matches_sql_on_irregular_rows(spark, data_root, name):
    """Nulls, blank strings, repeated lines and repeated lookup keys."""
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no irregular copy of the tables")
    only_spark, only_sql = compare_with_sql(getattr(jobs, name)(spark, str(odd)), str(odd), PAIRS[name])
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
