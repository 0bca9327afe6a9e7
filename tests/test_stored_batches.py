"""Stored batches, null test codes and lookup files.  All rows here are made up for the tests."""

import datetime as dt

from labtally.operators import reports
from labtally.plans import jobs
from labtally.sources import files
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACTS = "lab_id string, month date, test_code string, practice_id string, result_category int"
MONTH = dt.date(2024, 5, 1)


def test_null_test_codes_match_themselves(spark):
    columns = "ccg_id string, test_code string, month date, count long"
    release = spark.createDataFrame([("C", None, dt.date(2023, 1, 1), 10), ("C", None, dt.date(2024, 1, 1), 15)], columns)
    changes = {r.year: (r.prev_results, r.change) for r in reports.year_over_year_change(release).collect()}
    assert changes == {2023: (None, None), 2024: (10, 0.5)}

    cell = {"lab_id": "lab_a", "month": MONTH, "test_code": None, "practice_id": "P1", "result_category": 0}
    frame = spark.createDataFrame([(*(cell.get(k) for k in reports.CELL_KEY), 7, 0)], T.StructType(
        [T.StructField(k, T.DateType() if k == "month" else T.IntegerType() if k == "result_category" else T.StringType()) for k in reports.CELL_KEY]
        + [T.StructField("count", T.LongType()), T.StructField("error", T.IntegerType())]
    ))
    assert reports.release_changes(frame, frame).count() == 0
    assert reports.release_changes(frame, frame.withColumn("count", F.lit(8))).count() == 1


def test_range_table_is_read_by_name(spark, tmp_path):
    path = tmp_path / "ranges.csv"
    path.write_text("name,test,max_adult_age,min_adult_age,low_f,low_m,high_f,high_m\nIron,FE,60,18,1.5,2,9,10\n")
    row = files.read_range_table_csv(spark, str(path), "lab_b").first()
    assert (row.test, row.min_adult_age, row.max_adult_age, row.low_f, row.high_m) == ("FE", 18, 60, 1.5, 10)


def test_change_points(spark):
    def series(practice, rates):
        return [(practice, "K", dt.date(2023 + i // 12, i % 12 + 1, 1), r) for i, r in enumerate(rates)]

    rows = series("step", [1.0] * 7 + [None] + [5.0] * 8) + series("flat", [0.1] * 14) + series("zero", [0.0] * 12) + series("short", [1.0] * 11)
    rates = spark.createDataFrame(rows, "practice_id string, test_code string, month date, rate_per_1000 double")
    got = {r.practice_id: (r.change_month, r.months_before, r.months_after, round(r.mean_before, 9), round(r.mean_after, 9)) for r in reports.practice_change_points(rates).collect()}
    assert got == {
        "step": (dt.date(2023, 9, 1), 7, 8, 1.0, 5.0),
        "flat": (dt.date(2023, 7, 1), 6, 8, 0.1, 0.1),
        "zero": (dt.date(2023, 7, 1), 6, 6, 0.0, 0.0),
    }


def test_range_changes_add_up_to_all_results(spark, tiny_dir):
    impact = jobs.range_change_impact(spark, tiny_dir)
    results = jobs.ingest_coded_feed(spark, tiny_dir)
    per_category = impact.groupBy("test_code", F.col("old_category").alias("result_category")).agg(F.sum("results").alias("n"))
    expected = results.groupBy("test_code", "result_category").agg(F.count("*").alias("n"))
    assert per_category.exceptAll(expected).count() == 0 and expected.exceptAll(per_category).count() == 0
