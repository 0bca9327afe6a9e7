"""Reference-range tables: building them, and checking the bands they hold.

Two labs supply ranges in raw forms that must be turned into the band
table used for classification (``test, min_adult_age, max_adult_age,
low_f, low_m, high_f, high_m``):

* versioned rows that give only an upper age per test and sex, several
  versions each (:func:`build_ranges_from_versions`);
* two labelled sheets with text age labels and text bounds
  (:func:`build_ranges_from_sheets`).

Range tables are small fixed lookups, so their windows and self joins
stay tiny whatever the volume of results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.functions.dates import timestamp_date
from labtally.functions.text import NUMBER
from labtally.operators import feeds
from labtally.operators.declared import classify_by_range_table
from labtally.sources.tables import Tables

BAND_COLUMNS = ["test", "min_adult_age", "max_adult_age", "low_f", "low_m", "high_f", "high_m"]
# A missing valid-from date counts as this day when picking the latest version.
OLDEST_VERSION = dt.date(1901, 1, 1)
# Upper age used when a range row gives none.
DEFAULT_MAX_AGE = 120.0
# Bands must reach past this age to count as adult bands.
ADULT_BAND_FLOOR = 18.0


def latest_range_versions(range_versions: DataFrame) -> DataFrame:
    """Usable versioned rows, defaulted, keeping the latest version per test, sex and age.

    Usable rows are active, unconditional, and in years or without an age
    unit.  A null age means 120 and a null sex means both (``B``).  Tied
    latest versions are all kept, so a real conflict stays visible.
    """
    usable = range_versions.filter(
        F.col("active_range")
        & (F.col("age_units").isNull() | (F.col("age_units") == "Y"))
        & F.col("conditional_code").isNull()
    ).select(
        F.col("test_format_code").alias("test"),
        F.coalesce(F.col("sex"), F.lit("B")).alias("sex"),
        F.coalesce(F.col("age"), F.lit(DEFAULT_MAX_AGE)).alias("age"),
        F.col("flag_range_low").alias("low"),
        F.col("flag_range_high").alias("high"),
        F.coalesce(F.col("date_valid_from"), F.lit(OLDEST_VERSION)).alias("valid_from"),
    )
    newest = Window.partitionBy("test", "sex", "age").orderBy(F.col("valid_from").desc())
    return usable.withColumn("_rank", F.rank().over(newest)).filter("_rank = 1").drop("_rank")


def range_version_conflicts(latest: DataFrame) -> DataFrame:
    """Groups whose latest versions disagree on a bound."""
    return (
        latest.groupBy("test", "age", "sex")
        .agg(
            F.count_distinct("low").alias("n_low"),
            F.count_distinct("high").alias("n_high"),
        )
        .filter((F.col("n_low") > 1) | (F.col("n_high") > 1))
        .select(
            "test",
            F.col("age").cast("double").alias("age"),
            "sex",
            F.col("n_low").cast("long").alias("n_low"),
            F.col("n_high").cast("long").alias("n_high"),
        )
    )


def _bounds_by_sex(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: max low and high for F, M and B, with F and M falling back to B."""

    def bound(col: str, sex: str) -> Column:
        return F.max(F.when(F.col("sex") == sex, F.col(col)))

    wide = df.groupBy(*keys).agg(
        *[bound(c, s).alias(f"{c}_{s.lower()}") for c in ("low", "high") for s in ("F", "M", "B")]
    )
    return wide.select(
        *keys,
        F.coalesce("low_f", "low_b").alias("low_f"),
        F.coalesce("low_m", "low_b").alias("low_m"),
        F.coalesce("high_f", "high_b").alias("high_f"),
        F.coalesce("high_m", "high_b").alias("high_m"),
    )


def bands_from_upper_ages(bounds: DataFrame) -> DataFrame:
    """Turn per-sex upper ages into adult bands.

    Per test and sex the ages are sorted: a lone age gives the band
    ``(0, age)``; of several, the youngest is dropped and every other age
    gives ``(previous age, age)``.  Bands must end after age 18.
    """
    per_sex = bounds.select(
        "test",
        "age",
        F.inline(
            F.array(
                F.struct(F.lit("F").alias("sex"), F.col("low_f").alias("low"), F.col("high_f").alias("high")),
                F.struct(F.lit("M").alias("sex"), F.col("low_m").alias("low"), F.col("high_m").alias("high")),
            )
        ),
    ).filter(F.col("low").isNotNull() | F.col("high").isNotNull())
    by_age = Window.partitionBy("test", "sex").orderBy("age")
    ages = Window.partitionBy("test", "sex")
    banded = per_sex.withColumns(
        {"_previous": F.lag("age").over(by_age), "_n": F.count(F.lit(1)).over(ages)}
    ).select(
        "test",
        "sex",
        "low",
        "high",
        F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(F.col("_previous")).alias("min_adult_age"),
        F.col("age").alias("max_adult_age"),
    )
    banded = banded.filter(
        F.col("min_adult_age").isNotNull() & (F.col("max_adult_age") > ADULT_BAND_FLOOR)
    )
    return banded.groupBy("test", "min_adult_age", "max_adult_age").agg(
        F.max(F.when(F.col("sex") == "F", F.col("low"))).alias("low_f"),
        F.max(F.when(F.col("sex") == "M", F.col("low"))).alias("low_m"),
        F.max(F.when(F.col("sex") == "F", F.col("high"))).alias("high_f"),
        F.max(F.when(F.col("sex") == "M", F.col("high"))).alias("high_m"),
    )


def build_ranges_from_versions(range_versions: DataFrame) -> DataFrame:
    """Adult bands from versioned rows that give only upper ages."""
    latest = latest_range_versions(range_versions)
    bounds = _bounds_by_sex(latest, ["test", "age"])
    return bands_from_upper_ages(bounds).select(
        "test",
        F.col("min_adult_age").cast("double"),
        F.col("max_adult_age").cast("double"),
        "low_f",
        "low_m",
        "high_f",
        "high_m",
    )


def adult_min_age(label: Column) -> Column:
    """Lower age of an adult age label, null for labels that are not adult.

    ``All`` starts at 0; ``15+ years`` to ``20+ years`` start at their
    number; ``8+ years`` starts at 8.  ``50+ years``, ``Adult``,
    ``0-1 years`` and blanks are not adult labels.
    """
    lead = F.substring(label, 1, 2).try_cast("int")
    return (
        F.when(label == "All", F.lit(0.0))
        .when(label == "8+ years", F.lit(8.0))
        .when(label.endswith("+ years") & lead.between(15, 20), lead.cast("double"))
    )


def plain_number(c: Column) -> Column:
    return F.regexp_extract(c, rf"^({NUMBER})$", 1).try_cast("double")


def build_ranges_from_sheets(range_sheets: DataFrame) -> DataFrame:
    """Adult bands from the labelled range sheets (both sheets together).

    Rows need an adult age label and plain-number bounds; per code, name
    and lower age the bounds are taken per sex with F and M falling back
    to B, and every band runs to age 120.
    """
    rows = range_sheets.select(
        F.col("code").alias("test"),
        "name",
        F.trim(F.col("sex")).alias("sex"),
        adult_min_age(F.col("age")).alias("min_adult_age"),
        plain_number(F.col("low")).alias("low"),
        plain_number(F.col("high")).alias("high"),
    ).filter(
        F.col("min_adult_age").isNotNull() & F.col("low").isNotNull() & F.col("high").isNotNull()
    )
    bounds = _bounds_by_sex(rows, ["test", "name", "min_adult_age"])
    return bounds.select(
        "test",
        "name",
        "min_adult_age",
        F.lit(DEFAULT_MAX_AGE).alias("max_adult_age"),
        "low_f",
        "low_m",
        "high_f",
        "high_m",
    )


def _whole_age_span(prefix: str = "") -> tuple[Column, Column]:
    return (
        F.floor(F.col(f"{prefix}min_adult_age")).cast("int"),
        F.floor(F.col(f"{prefix}max_adult_age")).cast("int"),
    )


def range_band_gaps(range_bands: DataFrame, first_age: int = 18, last_age: int = 119) -> DataFrame:
    """Maximal runs of adult whole ages that no band of a test covers."""
    spans = F.collect_list(
        F.struct(
            F.floor("min_adult_age").cast("int").alias("lo"),
            F.floor("max_adult_age").cast("int").alias("hi"),
        )
    )
    tests = range_bands.groupBy("lab_id", "test").agg(spans.alias("spans"))
    ages = tests.select(
        "lab_id",
        "test",
        "spans",
        F.explode(F.sequence(F.lit(first_age), F.lit(last_age))).alias("age"),
    )
    uncovered = ages.filter(
        ~F.exists("spans", lambda s: (s["lo"] <= F.col("age")) & (F.col("age") < s["hi"]))
    )
    order = Window.partitionBy("lab_id", "test").orderBy("age")
    runs = uncovered.withColumn("_run", F.col("age") - F.row_number().over(order))
    return runs.groupBy("lab_id", "test", "_run").agg(
        F.min("age").cast("int").alias("gap_from"), F.max("age").cast("int").alias("gap_to")
    ).drop("_run")


def overlapping_range_bands(range_bands: DataFrame) -> DataFrame:
    """Pairs of bands of one lab and test whose whole-age spans share an age."""
    a = range_bands.select(
        "lab_id", "test", F.col("band_order").alias("first_band"),
        F.floor("min_adult_age").cast("int").alias("a_lo"),
        F.floor("max_adult_age").cast("int").alias("a_hi"),
    )
    b = range_bands.select(
        "lab_id", "test", F.col("band_order").alias("second_band"),
        F.floor("min_adult_age").cast("int").alias("b_lo"),
        F.floor("max_adult_age").cast("int").alias("b_hi"),
    )
    pairs = a.join(b, ["lab_id", "test"]).filter(F.col("first_band") < F.col("second_band"))
    return pairs.select(
        "lab_id",
        "test",
        F.col("first_band").cast("int"),
        F.col("second_band").cast("int"),
        F.greatest("a_lo", "b_lo").alias("overlap_from"),
        (F.least("a_hi", "b_hi") - 1).alias("overlap_to"),
    ).filter(F.col("overlap_from") <= F.col("overlap_to"))


def range_change_impact(kept_rows: DataFrame, new_ranges: DataFrame, lab_id: str) -> DataFrame:
    """Results per test, present category and category under ``new_ranges``, unchanged ones included.

    Bands of a test apply in order of their ages.  Tests without new bands get "no range".
    """
    by_age = Window.partitionBy("test").orderBy("min_adult_age", "max_adult_age")
    bands = new_ranges.withColumns({"lab_id": F.lit(lab_id), "band_order": F.row_number().over(by_age)})
    old = kept_rows.withColumnRenamed("result_category", "old_category").drop("band_order")
    new = classify_by_range_table(old, bands, lab_id).withColumnRenamed("result_category", "new_category")
    return new.groupBy("test_code", "old_category", "new_category").agg(F.count(F.lit(1)).alias("results"))


def ranges_over_time(range_versions: DataFrame) -> DataFrame:
    """Bands of every test for every day on which one of its versions starts: (test, since, ...).

    A test's versions up to a day are built as if they were a test of their own.
    """
    start = F.coalesce("date_valid_from", F.lit(OLDEST_VERSION))
    days = range_versions.groupBy("test_format_code").agg(F.collect_set(start).alias("days"))
    until = range_versions.join(days, "test_format_code").withColumn("since", F.explode(F.filter("days", lambda day: day >= start)))
    dated = until.withColumn("test_format_code", dated_code(F.col("since"), F.col("test_format_code")))
    return build_ranges_from_versions(dated)


def dated_code(since: Column, test: Column) -> Column:
    """A test code that also tells since when its ranges hold; always ten characters longer."""
    return F.concat(F.coalesce(F.date_format(since, "yyyy-MM-dd"), F.lit("no version")), test)


def classify_at_date(coded_feed: DataFrame, range_versions: DataFrame, as_of: dt.date | str, tables: Tables) -> DataFrame:
    """lab_b facts, classified against the ranges in force on the day each test was ordered."""
    by_age = Window.partitionBy("test").orderBy("min_adult_age", "max_adult_age")
    bands = ranges_over_time(range_versions).withColumns({"lab_id": F.lit("lab_b"), "band_order": F.row_number().over(by_age)})
    start = F.coalesce("date_valid_from", F.lit(OLDEST_VERSION))
    days = range_versions.groupBy(F.col("test_format_code").alias("test_result_code")).agg(F.collect_set(start).alias("days"))
    ordered = timestamp_date("test_order_date", "yyyy-MM-dd HH:mm:ss")
    since = F.array_max(F.filter("days", lambda day: day <= ordered))
    dated = coded_feed.join(days, "test_result_code", "left").withColumn("test_result_code", dated_code(since, F.col("test_result_code")))
    facts = feeds.ingest_feed(tables.with_tables(coded_feed=dated, range_bands=bands), "lab_b", as_of)
    return facts.withColumn("test_code", F.expr("substring(test_code, 11)"))
