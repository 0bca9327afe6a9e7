"""Scheduled runs: the record of files, expiry, and a replay that equals the runs one by one."""

import datetime as dt

import pytest
from labtally.plans.publish import publish, replay, rows_by_run, run_arrivals
from labtally.sources.tables import SCHEMAS, Tables

D = dt.date


RUNS = ["2021-02-28", "2021-03-31", "2026-01-31"]


def cells(spark, folder):
    return sorted(map(str, spark.read.option("header", True).csv(f"{folder}/release/all").collect()))


def test_rows_are_not_dealt_out_by_file(spark, tiny_dir, capsys):
    """A few large files would otherwise leave most rows to a few tasks."""
    t = Tables(spark, tiny_dir)
    rows_by_run(t, run_arrivals(t)).explain()
    assert "hashpartitioning(source_file" not in capsys.readouterr().out
