"""Shareable extracts: pseudonymised rows and fixed-size samples.

Both are driven by a seeded hash of each row's identity (file and line),
never by the row's position in a partition, so a retried task repeats its
draws.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Replacement values for de-identified workbook rows.
PLACEHOLDER_SPECIMEN = "X000000"
PLACEHOLDER_SEX = "U"
# Stated ages drawn for de-identified rows.
SAMPLE_AGES = ("25y", "40y", "52y", "67y", "81y")
# De-identified dates fall in this many days before the reference day.
DATE_SPREAD_DAYS = 600


def row_draw(seed: int, *cols: str) -> Column:
    """A non-negative pseudo-random long per row, stable for a given seed."""
    return F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))


def sample_rows(df: DataFrame, n: int, seed: int = 17, identity: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement.

    Rows are ordered by a seeded hash of their identity and the first
    ``n`` are taken; Spark keeps only ``n`` candidates per partition before
    merging them, so no partition is gathered whole.
    """
    return df.withColumn("_draw", row_draw(seed, *identity)).orderBy("_draw", *identity).limit(n).drop("_draw")


def deidentify_letter_rows(
    letter_feed: DataFrame,
    practices: DataFrame,
    reference_day: dt.date,
    seed: int | None = None,
) -> DataFrame:
    """A shareable copy of lab_d workbook rows.

    Specimen numbers and sex become constants; the three dates of a row
    become one drawn date within the last 600 days of ``reference_day``,
    kept in the feed's own text layout; the stated age and the practice
    are drawn from fixed lists (practices from the practice lookup, with
    a neutral name).  Test codes, results, units and flags are kept.

    File, line and arrival time are left out and rows are shuffled.  Draws use
    a secret seed of their own in every run, so that nobody who holds the
    original rows can repeat them; give ``seed`` only to test.
    """
    seed = secrets.randbits(62) if seed is None else seed
    pool = practices.filter(F.col("setting") == 4).select(F.col("code").alias("_practice"))
    # The pool is a slice of the practice lookup, so numbering it in one window is bounded.
    pool = pool.withColumn("_slot", F.row_number().over(Window.orderBy("_practice")) - 1)
    size = pool.count()
    draw, age_draw = row_draw(seed, "source_file", "line_no"), row_draw(seed + 2, "source_file", "line_no")
    day = F.date_sub(F.lit(reference_day), (draw % DATE_SPREAD_DAYS).cast("int"))
    day_text = F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 00:00:00"))
    ages = F.array(*[F.lit(a) for a in SAMPLE_AGES])
    rows = letter_feed.withColumns(
        {
            "lab_number": F.lit(PLACEHOLDER_SPECIMEN),
            "date_request_made": day_text,
            "date_specimen_collected": day_text,
            "date_specimen_received": day_text,
            "age_on_request": F.element_at(ages, (age_draw % len(SAMPLE_AGES) + 1).cast("int")),
            "sex": F.lit(PLACEHOLDER_SEX),
            "_order": row_draw(seed + 3, "source_file", "line_no"),
            "_slot": (F.xxhash64(F.lit(seed + 1), F.col("source_file"), F.col("line_no")) % max(size, 1) + max(size, 1)) % max(size, 1),
        }
    )
    joined = rows.join(pool, "_slot", "left")
    return joined.withColumns(
        {
            "requesting_organisation_code": F.col("_practice"),
            "requesting_organisation_desc": F.concat(F.lit("Practice "), F.col("_slot").cast("string")),
        }
    ).repartition("_order").sortWithinPartitions("_order").drop("_order", "_slot", "_practice", "source_file", "line_no", "file_modified")
