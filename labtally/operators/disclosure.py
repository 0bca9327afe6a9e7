"""What successive releases give away together.

A release hides counts of 1 to 5.  But if it shows 20 results for a cell and the
next one 22, anyone can tell that two results arrived in between.  ``differences``
lists those cells for every monthly run.

No release is rebuilt for that.  A cell can differ only in runs that added facts to
it, so running sums over those runs give its counts, and which months a release
trims follows from small tables of totals by lab, month and run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.functions.dates import in_window
from labtally.operators import release
from labtally.settings import SUPPRESS_BELOW


def shown_months(cells: DataFrame, runs: Column) -> DataFrame:
    """``run_date, lab_id, month`` of the months that each run's release does not trim.

    ``cells`` hold each cell's counts before and after the runs that changed it.
    """
    before = F.when(F.col("previous_count") > 0, release.published_count(F.col("previous_count"))).otherwise(0)
    change = F.sum(release.published_count(F.col("count")) - before)
    changes = cells.groupBy("lab_id", "month", F.col("run_date").alias("since")).agg(change.alias("count"))
    held = changes.withColumn("run_date", F.explode(F.filter(runs, lambda r: r >= F.col("since"))))
    totals = release.month_totals(held.where(in_window("month", F.col("run_date"))), by=("run_date", "lab_id"))
    return totals.where("kept").select("run_date", "lab_id", "month")


def differences(facts: DataFrame, run_dates: list[dt.date], aliases: DataFrame, practice_months: DataFrame) -> DataFrame:
    """Cells whose exact count rose by a number that suppression would hide.

    ``facts`` have the ``run_date`` of the run that stored them, and ``run_dates``
    are those of all runs, also of runs without facts.  Cells suppressed, trimmed or
    without a list size in either of two successive releases are not listed.
    """
    key = release.CELL_KEY
    runs = F.array(*map(F.lit, sorted(run_dates))).cast("array<date>")
    added = facts.where(release.known_cell()).groupBy("run_date", *key).agg(F.count("*").alias("true_count"))
    added = release.canonicalise_tests(added, aliases).groupBy("run_date", *key).agg(F.sum("true_count").alias("added"))
    so_far = F.sum("added").over(Window.partitionBy(*key).orderBy("run_date"))
    cells = added.withColumn("count", so_far).withColumn("previous_count", F.col("count") - F.col("added"))

    shown = shown_months(cells, runs)
    shown_before = shown.withColumnRenamed("run_date", "previous_run")
    small = cells.where((F.col("previous_count") >= SUPPRESS_BELOW) & (F.col("added") < SUPPRESS_BELOW))
    small = small.withColumn("previous_run", F.array_max(F.filter(runs, lambda r: r < F.col("run_date"))))
    return (
        small.join(shown, ["run_date", "lab_id", "month"], "left_semi")
        .join(shown_before, ["previous_run", "lab_id", "month"], "left_semi")
        .join(practice_months, ["practice_id", "month"], "left_semi")
        .select("run_date", *key, "previous_count", "count")
    )
