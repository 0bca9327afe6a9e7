"""Lookup dimensions.

All lookups here are small (hundreds to tens of thousands of rows) while facts
grow with the data.  Spark broadcasts a lookup as long as its files are under
its size threshold, and joins by shuffle beyond it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.functions.text import is_blank, strip
from labtally.settings import STANDARD_PRACTICE


# Alias columns of the code sheet per lab; lab_a sends canonical codes.
ALIAS_COLUMNS = {
    "lab_a": (),
    "lab_b": ("code_lab_b",),
    "lab_c": ("code_lab_c", "other_code_lab_c"),
    "lab_d": ("code_lab_d",),
    "lab_e": ("code_lab_e",),
}


def displayed_codes(test_codes: DataFrame) -> DataFrame:
    return test_codes.filter(F.col("show_in_app"))


def alias_dimension(test_codes: DataFrame) -> DataFrame:
    """Long table ``(lab_id, alias, test_code)`` of local codes to canonical codes.

    Every lab with alias columns maps its canonical codes to themselves and
    each non-blank alias (kept as written) to its canonical code.  Rows are
    distinct, so an alias equal to its canonical code appears once.
    """
    shown = displayed_codes(test_codes)
    parts = []
    for lab, columns in ALIAS_COLUMNS.items():
        if not columns:
            continue
        entries = [F.struct(F.col("canonical_code").alias("alias"))]
        for c in columns:
            entries.append(
                F.struct(F.when(~is_blank(strip(F.col(c))), F.col(c)).alias("alias"))
            )
        parts.append(
            shown.select(
                F.lit(lab).alias("lab_id"),
                F.col("canonical_code").alias("test_code"),
                F.explode(F.array(*entries)).alias("entry"),
            )
            .select("lab_id", F.col("entry.alias").alias("alias"), "test_code")
            .filter(F.col("alias").isNotNull())
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def practice_link_map(practice_links: DataFrame, lab_id: str) -> DataFrame:
    """``(code, target_code)`` for one lab, one row per code.

    Repeated lines are merged.  Should a code ever carry two targets, the
    greatest one is taken so the choice is the same on every run.
    """
    return (
        practice_links.filter(F.col("lab_id") == lab_id)
        .groupBy("code")
        .agg(F.max("target_code").alias("target_code"))
    )


def bands_by_test(range_bands: DataFrame, lab_id: str) -> DataFrame:
    """``(test, bands)`` where ``bands`` is the test's band array in file order."""
    band = F.struct(
        "band_order",
        "min_adult_age",
        "max_adult_age",
        "low_f",
        "low_m",
        "high_f",
        "high_m",
    )
    return (
        range_bands.filter(F.col("lab_id") == lab_id)
        .groupBy("test")
        .agg(F.sort_array(F.collect_list(band)).alias("bands"))
    )


def build_practice_months(practices: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Standard general practices (setting 4) by month with list size.

    A practice without any list-size row keeps one row with null month
    and size.
    """
    standard = practices.filter(F.col("setting") == STANDARD_PRACTICE)
    joined = standard.join(
        list_sizes, standard["code"] == list_sizes["row_id"], "left"
    )
    return joined.select(
        F.col("ccg").alias("ccg_id"),
        F.col("code").alias("practice_id"),
        F.col("name").alias("practice_name"),
        F.col("date").alias("month"),
        F.col("total_list_size"),
    )
