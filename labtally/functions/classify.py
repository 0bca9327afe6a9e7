"""Result categories as Spark Column expressions.

Categories: -1 under range, 0 within range, 1 over range, 2 no reference
range, 3 non-numeric result, 4 unknown sex, 5 insufficient data (a
censored value that cannot be placed), 6 no band for the age, 7 invalid
reference range.  In every rule list below the first rule that holds wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.functions.text import NUMBER, col_of, is_blank
from labtally.settings import NO_UPPER_LIMIT


def compare_to_range(value: Column, direction: Column, low: Column, high: Column) -> Column:
    """Place a value against an inclusive ``[low, high]`` range.

    Censored values already carry their 1e-7 shift.  Above high gives 1,
    or 5 when the value is only known to be below a limit; below low gives
    -1, or 5 when only known to be above; within gives 0, except that
    ``<x`` is 5 unless low is 0 and ``>x`` is 5 unless high is the
    no-upper-limit marker.
    """
    return (
        F.when(value > high, F.when(direction == "<", 5).otherwise(1))
        .when(value < low, F.when(direction == ">", 5).otherwise(-1))
        .when(direction == "<", F.when(low == 0, 0).otherwise(5))
        .when(direction == ">", F.when(high == NO_UPPER_LIMIT, 0).otherwise(5))
        .otherwise(0)
        .cast("int")
    )


def band_for_age(bands: Column, age: Column) -> Column:
    """The first band (lowest ``band_order``) whose whole-year span holds the age.

    ``bands`` is an array of band structs sorted by ``band_order``; a band
    holds ``age`` when ``floor(min_adult_age) <= age < floor(max_adult_age)``.
    """
    held = F.filter(
        bands,
        lambda b: (F.floor(b["min_adult_age"]) <= age) & (age < F.floor(b["max_adult_age"])),
    )
    return F.get(held, 0)


def classify_by_bands(
    bands: Column, value: Column, direction: Column, age: Column, sex: Column
) -> Column:
    """Category from a lab's range table (bands of the result's test), as one expression.

    ``bands`` is null when the test has no range at all.  Inside pipelines
    prefer :func:`with_band_category`, which evaluates the band once.
    """
    band = band_for_age(bands, age)
    return _band_rules(bands.isNull(), value, direction, band, sex)


def _band_rules(no_range: Column, value: Column, direction: Column, band: Column, sex: Column) -> Column:
    female = sex == "F"
    low = F.when(female, band["low_f"]).otherwise(band["low_m"])
    high = F.when(female, band["high_f"]).otherwise(band["high_m"])
    return (
        F.when(no_range, 2)
        .when(value.isNull(), 3)
        .when(band.isNull(), 6)
        .when(~F.coalesce(sex.isin("M", "F"), F.lit(False)), 4)
        .when(low.isNull() | high.isNull(), 7)
        .otherwise(compare_to_range(value, direction, low, high))
        .cast("int")
    )


def with_band_category(
    df: DataFrame,
    bands: str = "bands",
    value: str = "value",
    direction: str = "direction",
    age: str = "age",
    sex: str = "sex",
    out: str = "result_category",
) -> DataFrame:
    """Add the range-table category, choosing the band once per row.

    Also adds ``band_order`` of the chosen band (null when none applies).
    """
    df = df.withColumn("_band", band_for_age(F.col(bands), F.col(age)))
    female = F.col(sex) == "F"
    df = df.withColumns(
        {
            "_no_range": F.col(bands).isNull(),
            "_low": F.when(female, F.col("_band.low_f")).otherwise(F.col("_band.low_m")),
            "_high": F.when(female, F.col("_band.high_f")).otherwise(F.col("_band.high_m")),
            "band_order": F.col("_band.band_order"),
        }
    )
    v, d, lo, hi = F.col(value), F.col(direction), F.col("_low"), F.col("_high")
    category = (
        F.when(F.col("_no_range"), 2)
        .when(v.isNull(), 3)
        .when(F.col("band_order").isNull(), 6)
        .when(~F.coalesce(F.col(sex).isin("M", "F"), F.lit(False)), 4)
        .when(lo.isNull() | hi.isNull(), 7)
        .otherwise(compare_to_range(v, d, lo, hi))
        .cast("int")
    )
    return df.withColumn(out, category).drop("_band", "_no_range", "_low", "_high")


INLINE_RANGE_PATTERN = rf"^{NUMBER}[{{]{NUMBER}$"


def inline_range_bounds(range_text: Column | str) -> Column:
    """Split ``low{high`` into ``struct(low, high)``; both null unless exactly two numbers."""
    whole = F.regexp_extract(col_of(range_text), INLINE_RANGE_PATTERN, 0)
    return F.struct(
        F.substring_index(whole, "{", 1).try_cast("double").alias("low"),
        F.substring_index(whole, "{", -1).try_cast("double").alias("high"),
    )


def classify_by_inline_bounds(
    blank: Column, low: Column, high: Column, value: Column, direction: Column
) -> Column:
    """Category from a range carried on the row, given its parsed bounds.

    A blank range gives 2; a range that is not two numbers (null bounds)
    gives 7; a non-numeric result 3; a high of 0 gives 7; else compare.
    """
    return (
        F.when(blank, 2)
        .when(low.isNull() | high.isNull(), 7)
        .when(value.isNull(), 3)
        .when(high == 0, 7)
        .otherwise(compare_to_range(value, direction, low, high))
        .cast("int")
    )


def classify_by_inline_range(range_text: Column, value: Column, direction: Column) -> Column:
    """Category from a range carried on the result row (``low{high``)."""
    bounds = inline_range_bounds(range_text)
    return classify_by_inline_bounds(
        is_blank(range_text), bounds["low"], bounds["high"], value, direction
    )


# Worded flags and the category each stands for; other words drop the row.
WORD_FLAGS = {
    "High": 1,
    "High Critical": 1,
    "Low": -1,
    "Low Critical": -1,
    "Normal": 0,
}


def classify_by_word_flag(flag: Column, numeric: Column) -> Column:
    """Category from a worded flag; null for a word outside the list."""
    pairs = []
    for word, category in WORD_FLAGS.items():
        pairs += [F.lit(word), F.lit(category)]
    return (
        F.when(~numeric, 3)
        .when(is_blank(flag), 2)
        .otherwise(F.try_element_at(F.create_map(*pairs), flag))
        .cast("int")
    )


# Letter flags and their categories; anything else means no range.
LETTER_FLAGS = {"H": 1, "L": -1, "N": 0}


def classify_by_letter_flag(flag: Column) -> Column:
    pairs = []
    for letter, category in LETTER_FLAGS.items():
        pairs += [F.lit(letter), F.lit(category)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), flag), F.lit(2)).cast("int")


def category_name(category: Column | str) -> Column:
    """Display name of a category code; null for an unknown code."""
    from labtally.settings import CATEGORY_NAMES

    pairs = []
    for code, name in CATEGORY_NAMES.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), col_of(category))
