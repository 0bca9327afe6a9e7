"""Feeds as declarations: what a laboratory sends, and how its rows become facts.

A :class:`Feed` names the columns it needs, the fields to derive from them, the
row checks in their order, and how results are classified.  :func:`feed_rows`
turns any declaration into one narrow projection of built-in expressions; links
of practice codes and range bands are its only joins.  A new laboratory needs a
declaration, not a change of this library:

    def fields(as_of):
        return {"month": D.month_of(F.to_date("taken")), "practice_id": F.col("gp"), "test_code": F.col("test"),
                "age": X.whole_years("age"), "sex": F.col("sex")}

    def checks(as_of):
        return [Check("age", F.col("age").isNull(), reject=True), Check("date", F.col("month").isNull(), reject=True), outside_window(as_of)]

    feed = Feed("lab_x", ("taken", "gp", "test", "age", "sex", "result"), "result", fields, checks, bands_of="lab_b")
    facts = ingest_declared(feed, raw_rows, tables, "2025-12-31", "/out/rejects")
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.functions import classify as C
from labtally.functions import dates as D
from labtally.functions import text as X
from labtally.operators.dims import bands_by_test, practice_link_map
from labtally.settings import DEFAULT_AS_OF
from labtally.sources.tables import FEED_OF_LAB, Tables

LINEAGE = ["source_file", "line_no", "file_modified"]
FIELDS = ("month", "test_code", "practice_id", "age", "sex")
AsOf = dt.date | Column


@dataclass(frozen=True)
class Check:
    """One step of a feed's row checks.

    ``fails`` is true for rows that fail; ``reject`` says whether such a
    row is rejected (logged with ``reason``) or just dropped.
    """

    reason: str
    fails: Column
    reject: bool = False


def outside_window(as_of: AsOf) -> Check:
    """Drops months that the retention window of ``as_of`` does not cover."""
    return Check("window", ~D.in_window("month", as_of))


@dataclass(frozen=True)
class Feed:
    """A laboratory's feed.

    ``result`` is the column of raw result texts; ``numeric``, ``value`` and
    ``direction`` are read from it.  ``fields`` gives ``month``, ``test_code``,
    ``practice_id``, ``age``, ``sex`` and whatever else the checks need.  Results
    are classified either by ``category`` or by the range bands of lab
    ``bands_of``.  ``links`` names a lab of the practice links and the column to
    look up there; ``target_code`` and ``linked`` come from it.  ``only`` leaves out
    rows that are no results at all.
    """

    lab_id: str
    required_columns: tuple[str, ...]
    result: str
    fields: Callable[[AsOf], dict[str, Column]]
    checks: Callable[[AsOf], list[Check]]
    category: Callable[[], Column] | None = None
    bands_of: str | None = None
    links: tuple[str, str] | None = None
    only: Callable[[], Column] | None = None


def keeps(condition: Column) -> Column:
    """A keep-only-if condition where null (e.g. a missing code) does not keep."""
    return F.coalesce(condition, F.lit(False))


def first_failure(checks: list[Check]) -> Column:
    """``struct(outcome, reason)`` of the first failing check, or kept."""

    def status(outcome: str, reason: str | None) -> Column:
        return F.struct(F.lit(outcome).alias("outcome"), F.lit(reason).cast("string").alias("reason"))

    result = status("kept", None)
    for check in reversed(checks):
        failed = status("rejected" if check.reject else "dropped", check.reason)
        result = F.when(keeps(check.fails), failed).otherwise(result)
    return result


def classify_by_range_table(df: DataFrame, range_bands: DataFrame, lab_id: str) -> DataFrame:
    """Attach the test's band array (broadcast left join) and classify."""
    bands = bands_by_test(range_bands, lab_id)
    joined = df.join(bands, df["test_code"] == bands["test"], "left").drop("test")
    return C.with_band_category(joined).drop("bands")


def feed_rows(feed: Feed, raw: DataFrame, tables: Tables, as_of: AsOf, windowed: bool = True) -> DataFrame:
    """Normalised rows of a feed, whatever became of them.

    Without ``windowed``, months outside the retention window stay.
    """
    df = raw.where(feed.only()) if feed.only else raw
    if feed.links:
        lab_id, column = feed.links
        links = practice_link_map(tables.practice_links, lab_id).withColumn("linked", F.lit(True))
        df = df.join(links, df[column] == links["code"], "left").drop("code")
    df = X.with_parsed_result(df, feed.result).withColumns(feed.fields(as_of))
    if feed.bands_of:
        df = classify_by_range_table(df, tables.range_bands, feed.bands_of)
    else:
        df = df.withColumns({"result_category": feed.category(), "band_order": F.lit(None)})
    checks = [c for c in feed.checks(as_of) if windowed or c.reason != "window"]
    return df.withColumn("status", first_failure(checks)).select(
        F.lit(feed.lab_id).alias("lab_id"),
        *LINEAGE,
        "month",
        "test_code",
        "practice_id",
        F.col("age").cast("double").alias("age"),
        F.col("sex").cast("string").alias("sex"),
        "value",
        "direction",
        "result_category",
        F.col("band_order").cast("int").alias("band_order"),
        "status.outcome",
        "status.reason",
    )


def require_complete(feed: Feed, raw: DataFrame, as_of: AsOf, known: tuple[str, ...] = tuple(FEED_OF_LAB)) -> None:
    """Refuse a declaration that can't work, before any row is read."""
    problems = []
    if not feed.lab_id or feed.lab_id in known:
        problems.append(f"lab code {feed.lab_id!r} is missing or in use")
    if missing := [f for f in FIELDS if f not in feed.fields(as_of)]:
        problems.append(f"no field {', '.join(missing)}")
    if not feed.checks(as_of):
        problems.append("no checks")
    if (feed.category is None) == (feed.bands_of is None):
        problems.append("results need either a category or range bands")
    if missing := [c for c in (*feed.required_columns, feed.result, *LINEAGE) if c not in raw.columns]:
        problems.append(f"the feed lacks columns: {', '.join(missing)}")
    if problems:
        raise ValueError(f"feed {feed.lab_id!r}: {'; '.join(problems)}")


def ingest_declared(feed: Feed, raw: DataFrame, tables: Tables, as_of: dt.date | str = DEFAULT_AS_OF, rejects_dir: str | None = None) -> DataFrame:
    """Facts of a newly declared laboratory; its rejected rows go to ``rejects_dir`` with their reason."""
    day = D.as_date(as_of)
    require_complete(feed, raw, day)
    needed = list(dict.fromkeys([*feed.required_columns, feed.result, *LINEAGE]))
    rows = feed_rows(feed, raw.select(*needed), tables, day)
    if rejects_dir:
        rejected = rows.where(F.col("outcome") == "rejected").select("source_file", "line_no", "reason")
        rejected.write.mode("overwrite").parquet(f"{rejects_dir.rstrip('/')}/lab_id={feed.lab_id}")
    return rows.where(F.col("outcome") == "kept").select("lab_id", "month", "test_code", "practice_id", "result_category")
