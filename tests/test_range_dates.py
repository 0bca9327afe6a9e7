"""Ranges in force on the day of a test.  All rows are made up for the tests."""

import datetime as dt
from collections import Counter

from labtally.operators import feeds, ranges
from labtally.plans import jobs
from labtally.sources.tables import SCHEMAS, Tables

D = dt.date


def version(test, start, low, high, age=120.0):
    return (test, "Y", None, "B", True, age, low, high, start)


def test_each_day_has_its_own_ranges(spark):
    versions = spark.createDataFrame(
        [
            version("K", None, 3.0, 5.0), version("K", D(2024, 3, 10), 4.0, 6.0), version("K", D(2024, 6, 1), None, None),
            version("NA", D(2024, 3, 10), 1.0, 2.0),
        ],
        SCHEMAS["range_versions"],
    )

    def row(day, code, value):
        return {
            "test_order_date": f"{day} 09:00:00", "patient_dob": "01-1970", "patient_gender": "F", "specialty_code": "600", "practice_code": "A12345",
            "test_result_code": code, "test_result": value, "member_index": 0, "source_file": "f", "line_no": 1,
        }

    given = [
        (row("2024-03-09", "K", "5.5"), 1), (row("2024-03-10", "K", "5.5"), 0), (row("2024-03-10", "K", "3.5"), -1), (row("2024-06-01", "K", "5.5"), 2),
        (row("2024-03-09", "NA", "1.5"), 2), (row("2024-03-11", "NA", "1.5"), 0), (row("2024-03-11", "FE", "1.5"), 2), (row("2024-03-11", None, "1.5"), 2),
    ]
    feed = spark.createDataFrame([r for r, _ in given], SCHEMAS["coded_feed"])
    facts = ranges.classify_at_date(feed, versions, D(2024, 12, 31), Tables(spark))
    assert Counter((r.test_code, r.result_category) for r in facts.collect()) == Counter((r["test_result_code"], c) for r, c in given)


def test_only_categories_differ_from_the_feed(spark, tiny_dir):
    key = ["month", "test_code", "practice_id"]
    dated = jobs.classify_by_range_at_date(spark, tiny_dir).select(*key)
    plain = feeds.ingest_feed(Tables(spark, tiny_dir), "lab_b").select(*key)
    assert dated.exceptAll(plain).count() == 0 and plain.exceptAll(dated).count() == 0
