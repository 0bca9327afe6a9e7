"""Releases from stored counts, and what successive releases give away.  All facts are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from labtally.functions.dates import in_window
from labtally.operators import disclosure, release
from labtally.operators.feeds import FACT_COLUMNS

D = dt.date
RUNS = [D(2023, 1, 31), D(2023, 2, 28), D(2023, 4, 30), D(2023, 5, 31), D(2028, 2, 29), D(2028, 3, 31)]
MONTHS = [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1), D(2027, 12, 1)]


@pytest.fixture(scope="module")
def lookups(spark):
    aliases = spark.createDataFrame([("lab_b", "POT", "K"), ("lab_b", "K+", "K")], "lab_id string, alias string, test_code string")
    practices = [(p, m, "C", "Name", 1000) for p in ("P1", "P2") for m in MONTHS if (p, m) != ("P2", MONTHS[1])]
    return aliases, spark.createDataFrame(practices, "practice_id string, month date, ccg_id string, practice_name string, total_list_size long")


@pytest.fixture(scope="module")
def facts(spark):
    """Facts by run: small and large additions, thin months, unmapped and missing codes, a run without facts."""
    rng, rows = random.Random(5), []
    for run in RUNS:
        for month in MONTHS:
            if run == RUNS[2] or month > run or (run.year == 2028 and month.year == 2023 and month.month == 1):
                continue
            for lab, code in [("lab_a", "K"), ("lab_a", None), ("lab_b", "POT"), ("lab_b", "K+"), ("lab_b", "unmapped")]:
                for practice in ("P1", "P2", "P3"):
                    n = rng.choice([0, 1, 2, 3, 5, 6, 9, 80 if month == MONTHS[2] else 7])
                    rows += [(lab, month, code, practice, 0, run)] * n
    return spark.createDataFrame(rows, "lab_id string, month date, test_code string, practice_id string, result_category int, run_date date").cache()


def published(facts, run, lookups):
    held = facts.where((F.col("run_date") <= F.lit(run)) & in_window("month", run))
    return {tuple(r[c] for c in release.CELL_KEY): (r["count"], r.error) for r in release.publish(held.select(*FACT_COLUMNS), *lookups).collect()}


def test_differences_equal_those_of_whole_releases(spark, facts, lookups):
    releases, expected = [published(facts, run, lookups) for run in RUNS], []
    for run, before, after in zip(RUNS[1:], releases, releases[1:]):
        for cell, (count, error) in after.items():
            old, old_error = before.get(cell, (0, 1))
            if not error and not old_error and 1 <= count - old <= 5:
                expected.append((run, *cell, old, count))
    got = disclosure.differences(facts, RUNS, *lookups).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected)) and len({r[0] for r in expected}) > 2
    assert disclosure.differences(facts.limit(0), [], *lookups).count() == 0
