"""Declared feeds: a new laboratory, refused declarations, and the order of checks.  All rows are made up for the tests."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from labtally.functions import dates as D
from labtally.functions import text as X
from labtally.operators import declared, feeds
from labtally.operators.declared import Check, Feed, outside_window
from labtally.sources.tables import FEED_OF_LAB, SCHEMAS, Tables

DAY = dt.date(2025, 12, 31)


def fields(as_of):
    return {
        "month": D.month_of(F.try_to_date(F.col("taken"), "yyyyMMdd")), "practice_id": F.col("gp"), "test_code": F.col("test"),
        "age": X.whole_years("years"), "sex": F.col("sex"),
    }


def checks(as_of):
    return [Check("date", F.col("month").isNull(), reject=True), outside_window(as_of), Check("child", F.col("age") < 18)]


SIXTH = Feed("lab_x", ("taken", "gp", "test", "years", "sex"), "outcome", fields, checks, bands_of="lab_b")


@pytest.fixture(scope="module")
def tables(spark):
    bands = [("lab_b", "K", 18.0, 120.0, 3.0, 3.0, 5.0, 5.0, 1)]
    links = [("lab_d", "B1", "A11111"), ("lab_d", "B2", ""), ("lab_e", "GP1", "A22222"), ("lab_e", "GP2", "")]
    return Tables(spark).with_tables(
        range_bands=spark.createDataFrame(bands, SCHEMAS["range_bands"]), practice_links=spark.createDataFrame(links, SCHEMAS["practice_links"])
    )


def test_sixth_lab_needs_only_a_declaration(spark, tables, tmp_path):
    columns = "taken string, gp string, test string, years string, sex string, outcome string, source_file string, line_no long, file_modified timestamp, status string"
    given = [("20240229", "P", "K", "40", "F", "5.5"), ("20240230", "P", "K", "40", "F", "5.5"), ("20240229", "P", "K", "9", "F", "4"), ("20240229", "P", None, "40", "M", "<1")]
    raw = spark.createDataFrame([(*r, "f", i, None, "x") for i, r in enumerate(given)], columns)
    facts = declared.ingest_declared(SIXTH, raw, tables, DAY, str(tmp_path))
    month = dt.date(2024, 2, 1)
    assert Counter(map(tuple, facts.collect())) == Counter([("lab_x", month, "K", "P", 1), ("lab_x", month, None, "P", 2)])
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path)).collect()] == [("f", 1, "date", "lab_x")]

    for wrong in (
        replace(SIXTH, lab_id="lab_a"), replace(SIXTH, bands_of=None), replace(SIXTH, fields=lambda day: {}), replace(SIXTH, checks=lambda day: []),
        replace(SIXTH, required_columns=("elsewhere",)), replace(SIXTH, category=lambda: F.lit(1)),
    ):
        with pytest.raises(ValueError):
            declared.ingest_declared(wrong, raw, tables, DAY)


# A row that becomes a fact, and for each reason in order a change that fails this check and all later ones' input stays good.
GOOD = {
    "lab_a": {"collected_datetime": "1/2/2024", "patient_age": "40", "submitter_name": "Elm (A12345)", "test_result": "High", "test_result_value": "4"},
    "lab_b": {"test_order_date": "2024-02-01 10:00:00", "patient_dob": "02-1970", "specialty_code": "600", "practice_code": "P", "member_index": 0},
    "lab_c": {"specimen_taken_date": "2024-02-01", "patient_age": "40", "requestor_organisation_code": "P"},
    "lab_d": {"age_on_request": "40y", "date_specimen_collected": "2024-02-01 00:00:00", "requesting_organisation_code": "P", "test_performed": "K"},
    "lab_e": {"dob": "01/02/70", "date_collected": "01/02/24", "patient_category": "GP", "source": "GP1"},
}
FAULTS = {
    "lab_a": [("blank", {"patient_age": ""}), ("age", {"patient_age": "4x"}), ("under_age", {"patient_age": "17"}), ("date", {"collected_datetime": "31/2/2024"}),
              ("window", {"collected_datetime": "1/2/2019"}), ("practice", {"submitter_name": "Elm"}), ("flag", {"test_result": "Odd"})],
    "lab_b": [("blank", {"patient_dob": None}), ("specialty", {"specialty_code": None}), ("date", {"test_order_date": "soon"}), ("birth", {"patient_dob": "13-1970"}),
              ("under_age", {"patient_dob": "02-2010"}), ("window", {"test_order_date": "2019-02-01 10:00:00"}), ("practice", {"practice_code": ""})],
    "lab_c": [("blank", {"specimen_taken_date": ""}), ("age", {"patient_age": "40y"}), ("under_age", {"patient_age": "17"}), ("date", {"specimen_taken_date": "1/2/24"}),
              ("window", {"specimen_taken_date": "2026-01-01"}), ("practice", {"requestor_organisation_code": None})],
    "lab_d": [("hospital", {"requesting_organisation_desc": "A Hospital"}), ("age", {"age_on_request": "7m"}), ("under_age", {"age_on_request": "17y 11m"}),
              ("date", {"date_specimen_collected": "2024-02-01 09:00:00"}), ("window", {"date_specimen_collected": "2019-02-01 00:00:00"}),
              ("practice", {"requesting_organisation_code": "B2"}), ("no_test", {"test_performed": ""})],
    "lab_e": [("blank", {"dob": ""}), ("category", {"patient_category": "IP"}), ("unmapped_source", {"source": "GP2"}), ("birth", {"dob": "x"}),
              ("date", {"date_collected": "x"}), ("under_age", {"dob": "01/02/10"}), ("window", {"date_collected": "01/02/19"})],
}


@pytest.mark.parametrize("lab_id", sorted(GOOD))
def test_first_failing_check_decides(spark, tables, lab_id):
    """Each reason once by itself, and once together with the next reason's fault."""
    faults, rows, expected = FAULTS[lab_id], [GOOD[lab_id]], [("kept", None)]
    rejecting = {c.reason for c in feeds.FEEDS[lab_id].checks(DAY) if c.reject}
    assert [reason for reason, _ in faults] == [c.reason for c in feeds.FEEDS[lab_id].checks(DAY)]
    for (reason, change), (_, later) in zip(faults, [*faults[1:], ("", {})], strict=True):
        for both in ({}, {k: v for k, v in later.items() if k not in change}):
            rows.append(GOOD[lab_id] | both | change)
            expected.append(("rejected" if reason in rejecting else "dropped", reason))
    raw = spark.createDataFrame([r | {"source_file": "f", "line_no": i} for i, r in enumerate(rows)], SCHEMAS[FEED_OF_LAB[lab_id]])
    got = feeds.feed_rows(tables.with_tables(**{FEED_OF_LAB[lab_id]: raw}), lab_id, DAY).orderBy("line_no").select("outcome", "reason")
    assert [tuple(r) for r in got.collect()] == expected
