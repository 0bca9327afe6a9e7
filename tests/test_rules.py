"""Hand-built cases for each classification, parsing and release rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labtally.functions import classify as C
from labtally.functions import dates as D
from labtally.functions import text as X
from labtally.operators import dims, ranges, release, reports

BAND_SCHEMA = (
    "lab_id string, test string, min_adult_age double, max_adult_age double, "
    "low_f double, low_m double, high_f double, high_m double, band_order int"
)
BANDS = [
    ("lab_b", "HB", 18.0, 49.0, 12.0, 14.0, 36.0, 40.0, 0),
    ("lab_b", "HB", 49.0, 120.0, 11.0, 13.0, 34.0, 38.0, 1),
    ("lab_b", "HB1", 18.0, 120.0, 0.0, 10.0, 30.0, 99999.0, 2),
    ("lab_b", "K", 18.0, 30.0, 10.0, None, 40.0, None, 3),
    ("lab_b", "K", 18.0, 80.0, 12.0, 15.0, 42.0, 45.0, 4),
]

# (test, age, sex, result text, expected category)
RANGE_CASES = [
    ("CRP", 40, "F", "see note", 2),
    ("K", 80, "U", "see note", 3),
    ("K", 80, "U", "20", 6),
    ("HB", 40, "U", "20", 4),
    ("K", 25, "M", "20", 7),
    ("K", 30, "M", "20", 0),
    ("HB", 40, "F", "12", 0),
    ("HB", 40, "F", "36", 0),
    ("HB", 49, "F", "36", 1),
    ("HB", 40, "F", "11", -1),
    ("HB", 40, "F", "<12", -1),
    ("HB", 40, "F", ">36", 1),
    ("HB", 40, "F", "<50", 5),
    ("HB", 40, "F", ">5", 5),
    ("HB", 40, "F", "<20", 5),
    ("HB1", 40, "F", "<20", 0),
    ("HB1", 40, "M", ">20", 0),
    ("HB", 40, "F", "<=5", 3),
    ("HB", 40, None, "20", 4),
]


def test_range_table_rules(spark):
    bands = dims.bands_by_test(spark.createDataFrame(BANDS, BAND_SCHEMA), "lab_b")
    rows = spark.createDataFrame(
        [(i, t, float(a), s, r, e) for i, (t, a, s, r, e) in enumerate(RANGE_CASES)],
        "id int, test_code string, age double, sex string, raw string, expected int",
    )
    rows = X.with_parsed_result(rows, "raw")
    joined = rows.join(bands, rows["test_code"] == bands["test"], "left")
    out = C.with_band_category(joined).select("id", "result_category", "expected").collect()
    assert {r.id: r.result_category for r in out} == {r.id: r.expected for r in out}


PARSE_CASES = [
    ("13.5", True, 13.5, None),
    (".5", True, 0.5, None),
    ("1.2e3", True, 1200.0, None),
    (" 12.5 ", True, 12.5, None),
    ("<4", True, 4 - 1e-7, "<"),
    (">90", True, 90 + 1e-7, ">"),
    ("0.03 0.5%", True, 0.03, None),
    ("7 1.5 %", True, 7.0, None),
    ("<=5", False, None, None),
    ("nan", False, None, None),
    ("inf", False, None, None),
    ("1_000", False, None, None),
    ("5d", False, None, None),
    ("see note", False, None, None),
    ("", False, None, None),
    ("<", False, None, None),
]


def test_result_text_parsing(spark):
    df = spark.createDataFrame([(t,) for t, *_ in PARSE_CASES], "raw string")
    staged = {r.raw: r for r in X.with_parsed_result(df, "raw").collect()}
    single = {r.raw: r.p for r in df.select("raw", X.parse_result("raw").alias("p")).collect()}
    for raw, numeric, value, direction in PARSE_CASES:
        for got in (staged[raw], single[raw]):
            assert got.numeric is numeric, raw
            assert got.direction == direction, raw
            if value is None:
                assert got.value is None, raw
            else:
                assert got.value == pytest.approx(value, abs=1e-12), raw


def test_inline_range_rules(spark):
    cases = [
        ("4", "", 2),
        ("4", None, 2),
        ("4", "0{0", 7),
        ("4", "{5", 7),
        ("4", "1{2{3", 7),
        ("4", "3.5-5.3", 7),
        ("see note", "3.5{5.3", 3),
        ("4", "3.5{5.3", 0),
        ("6", "3.5{5.3", 1),
        ("<3", "3.5{5.3", -1),
        ("<4", "3.5{5.3", 5),
        ("<4", "0{5.3", 0),
        (">100", "90{99999", 0),
        (">95", "90{100", 5),
    ]
    df = spark.createDataFrame([(i, r, g, e) for i, (r, g, e) in enumerate(cases)], "id int, raw string, rng string, expected int")
    df = X.with_parsed_result(df, "raw")
    out = df.select(
        "id", "expected", C.classify_by_inline_range(F.col("rng"), F.col("value"), F.col("direction")).alias("got")
    ).collect()
    assert [(r.id, r.got) for r in out] == [(r.id, r.expected) for r in out]


def test_word_and_letter_flags(spark):
    words = [("High", True, 1), ("High Critical", True, 1), ("Low", True, -1), ("Low Critical", True, -1),
             ("Normal", True, 0), ("", True, 2), (None, True, 2), ("Abnormal", True, None),
             ("normal", True, None), ("High", False, 3)]
    df = spark.createDataFrame(words, "flag string, numeric boolean, expected int")
    out = df.select("expected", C.classify_by_word_flag(F.col("flag"), F.col("numeric")).alias("got")).collect()
    assert all(r.got == r.expected for r in out)
    letters = [("H", 1), ("L", -1), ("N", 0), ("", 2), (None, 2), ("A", 2), ("h", 2)]
    df = spark.createDataFrame(letters, "flag string, expected int")
    out = df.select("expected", C.classify_by_letter_flag(F.col("flag")).alias("got")).collect()
    assert all(r.got == r.expected for r in out)


def test_ages_dates_and_codes(spark):
    df = spark.createDataFrame(
        [(" 45", "52y", "GP - Elm Surgery (A12345)", "01/02/55"),
         ("45.5", "11y 10m", "Elm (A12345001)", "05/08/21"),
         ("9", "7m", "No code here", "1 Feb 1955"),
         ("100", "unknown", "(A1234) then (B54321)", "xx/xx/xx")],
        "whole string, lead string, name string, day string",
    )
    out = df.select(
        X.whole_years("whole").alias("w"),
        X.leading_years("lead").alias("l"),
        X.practice_code_in_brackets("name").alias("p"),
        D.past_date("day", ("dd/MM/yy", "dd/MM/yyyy", "d MMM yyyy", "d MMM yy"), dt.date(2020, 1, 1)).alias("d"),
    ).collect()
    assert [r.w for r in out] == [45.0, None, 9.0, 100.0]
    assert [r.l for r in out] == [52.0, 11.0, None, None]
    assert [r.p for r in out] == ["A12345", "A12345", "", "B54321"]
    assert [r.d for r in out] == [dt.date(1955, 2, 1), dt.date(1921, 8, 5), dt.date(1955, 2, 1), None]


def test_window_months():
    assert D.window_months("2025-12-31") == (dt.date(2020, 12, 1), dt.date(2025, 12, 1))
    assert D.window_months(dt.date(2001, 11, 30)) == (dt.date(1996, 11, 1), dt.date(2001, 11, 1))


def _facts(spark, rows):
    return spark.createDataFrame(rows, "lab_id string, month date, test_code string, practice_id string, result_category int").withColumn("source_file", F.lit("file-1"))


def test_suppression_and_alias_merge(spark):
    m = dt.date(2024, 1, 1)
    facts = _facts(spark, [("lab_b", m, "HB", "P1", 0)] * 3 + [("lab_b", m, "HB1", "P1", 0)] * 3
                   + [("lab_b", m, "HB", "P2", 1)] + [("lab_b", m, "ZZZ", "P1", 0)] * 7)
    aliases = spark.createDataFrame([("lab_b", "HB", "HB"), ("lab_b", "HB1", "HB")], "lab_id string, alias string, test_code string")
    cells = release.published_cells(facts, aliases).collect()
    got = {(r.practice_id, r.test_code): (r.true_count, r["count"], r.error) for r in cells}
    assert got == {("P1", "HB"): (6, 6, 0), ("P2", "HB"): (1, 3, 2)}


def test_thin_months_are_trimmed_strictly(spark):
    cells = spark.createDataFrame(
        [("lab_a", dt.date(2024, 1, 1), 1000), ("lab_a", dt.date(2024, 2, 1), 51), ("lab_a", dt.date(2024, 3, 1), 50)],
        "lab_id string, month date, count long",
    )
    kept = {r.month: r.kept for r in release.month_totals(cells).collect()}
    assert kept == {dt.date(2024, 1, 1): True, dt.date(2024, 2, 1): True, dt.date(2024, 3, 1): False}


def test_error_share_is_strictly_above_a_tenth(spark):
    def rel(n_err):
        rows = [("lab_a", dt.date(2024, 1, 1), "K", f"P{i}", 2 if i < n_err else 0, 6, 0) for i in range(10)]
        return spark.createDataFrame(rows, "lab_id string, month date, test_code string, practice_id string, result_category int, count long, error int")
    assert reports.error_share_report(rel(1)).count() == 0
    out = reports.error_share_report(rel(2)).collect()
    assert [(r.result_category, r.share) for r in out] == [(2, 0.2)]


def test_bands_from_upper_ages(spark):
    rows = [("T", "B", True, None, None, a, 1.0, 2.0, None) for a in (18.0, 45.0, 120.0)]
    rows.append(("U", "F", True, "Y", None, 120.0, 3.0, 4.0, None))
    versions = spark.createDataFrame(
        rows,
        "test_format_code string, sex string, active_range boolean, age_units string, conditional_code string, "
        "age double, flag_range_low double, flag_range_high double, date_valid_from date",
    )
    out = {(r.test, r.min_adult_age, r.max_adult_age): (r.low_f, r.low_m) for r in ranges.build_ranges_from_versions(versions).collect()}
    assert out == {("T", 18.0, 45.0): (1.0, 1.0), ("T", 45.0, 120.0): (1.0, 1.0), ("U", 0.0, 120.0): (3.0, None)}


def test_gaps_and_overlaps(spark):
    bands = spark.createDataFrame(BANDS + [("lab_e", "G", 18.0, 30.0, 1.0, 1.0, 2.0, 2.0, 0), ("lab_e", "G", 40.0, 120.0, 1.0, 1.0, 2.0, 2.0, 1)], BAND_SCHEMA)
    gaps = {(r.lab_id, r.test, r.gap_from, r.gap_to) for r in ranges.range_band_gaps(bands).collect()}
    assert gaps == {("lab_b", "K", 80, 119), ("lab_e", "G", 30, 39)}
    overlaps = {(r.test, r.first_band, r.second_band, r.overlap_from, r.overlap_to) for r in ranges.overlapping_range_bands(bands).collect()}
    assert overlaps == {("K", 3, 4, 18, 29)}
