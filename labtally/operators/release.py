"""From classified facts to the published table of monthly counts.

The release is built in a fixed order, and the order is part of its
meaning:

1. canonical test codes: lab_a already sends canonical codes; every other
   lab's local code is replaced through the alias dimension and rows
   without a mapping are dropped, so a test and its aliases merge
   *before* counting;
2. count facts per ``lab_id, month, test_code, practice_id,
   result_category`` (only observed cells, no zero cells);
3. small counts are suppressed: a count under 6 is published as 3 with
   error 2, other counts with error 0;
4. thin months are trimmed: per lab, a month stays only if its total
   (after step 3) is strictly above 5% of the lab's busiest month;
5. practice metadata is attached by an inner join on practice and month,
   so cells of unknown practices or months without a list size go.

The only shuffle of fact rows is the count in step 2, which Spark does
with a map-side partial aggregation; every later step works on cells,
whose number is bounded by labs x months x tests x practices x
categories rather than by the number of results.

True counts of separate batches add up, so a release can also start from the
counts that every stored batch keeps (:func:`publish_counts`).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.settings import (
    SUPPRESS_BELOW,
    SUPPRESSED_COUNT,
    SUPPRESSED_ERROR,
    THIN_MONTH_SHARE,
)

CELL_KEY = ["lab_id", "month", "test_code", "practice_id", "result_category"]
RELEASE_COLUMNS = [
    *CELL_KEY,
    "count",
    "error",
    "ccg_id",
    "practice_name",
    "total_list_size",
]
# Labs whose feed already carries canonical test codes.
CANONICAL_LABS = ("lab_a",)


def canonicalise_tests(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Step 1: replace local test codes by canonical codes, dropping unmapped ones."""
    dim = aliases.filter(~F.col("lab_id").isin(*CANONICAL_LABS)).select(
        F.col("lab_id").alias("_lab"),
        F.col("alias").alias("_alias"),
        F.col("test_code").alias("_canonical"),
        F.lit(True).alias("_mapped"),
    )
    # One join for all labs: a stream reads its files once for every branch of its plan.
    joined = facts.join(dim, (facts["lab_id"] == dim["_lab"]) & (facts["test_code"] == dim["_alias"]), "left")
    canonical = F.col("lab_id").isin(*CANONICAL_LABS)
    test_code = F.when(canonical, F.col("test_code")).otherwise(F.col("_canonical"))
    return joined.filter(canonical | F.col("_mapped")).withColumn("test_code", test_code).select(*facts.columns)


def known_cell() -> Column:
    """lab_id, month and practice_id are never null for a kept fact.

    Saying so keeps the plan of the cells identical wherever they are joined on
    those keys, so Spark computes the facts once and reuses the shuffle.
    """
    return F.col("lab_id").isNotNull() & F.col("month").isNotNull() & F.col("practice_id").isNotNull()


def count_cells(facts: DataFrame) -> DataFrame:
    """Step 2: true count per cell.

    Every fact is counted; a lab_a result sent without a test name forms
    its own cell with a null test code rather than being lost.
    """
    return facts.filter(known_cell()).groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("true_count"))


def add_up(counts: DataFrame) -> DataFrame:
    """Step 2 from counts: ``true_count`` per cell over all batches."""
    return counts.filter(known_cell()).groupBy(*CELL_KEY).agg(F.sum("true_count").alias("true_count"))


def published_count(true_count: Column, below: int = SUPPRESS_BELOW) -> Column:
    """The count that a release shows for a cell."""
    return F.when(true_count < below, F.lit(SUPPRESSED_COUNT)).otherwise(true_count).cast("long")


def suppress(cells: DataFrame, below: int = SUPPRESS_BELOW) -> DataFrame:
    """Step 3: published ``count`` and ``error`` from the true count."""
    small = F.col("true_count") < below
    return cells.withColumns(
        {
            "count": published_count(F.col("true_count"), below),
            "error": F.when(small, F.lit(SUPPRESSED_ERROR)).otherwise(F.lit(0)).cast("int"),
        }
    )


def month_totals(cells: DataFrame, share: str = THIN_MONTH_SHARE, by: tuple[str, ...] = ("lab_id",)) -> DataFrame:
    """Per lab (or other ``by``) and month: published total, ratio to the busiest month, kept flag.

    The comparison is done exactly in whole numbers (``total * d > busiest * n``
    for the share ``n / d``), so a month at exactly the threshold share is
    trimmed and no decimal rounding moves a month across it.
    """
    ratio = Fraction(share)
    totals = cells.groupBy(*by, "month").agg(F.sum("count").alias("total"))
    busiest = F.max("total").over(Window.partitionBy(*by))
    return totals.withColumns(
        {
            "_busiest": busiest,
        }
    ).select(
        *by,
        "month",
        F.col("total").cast("long").alias("total"),
        (F.col("total") / F.col("_busiest")).cast("double").alias("ratio"),
        (
            F.col("total") * F.lit(ratio.denominator) > F.col("_busiest") * F.lit(ratio.numerator)
        ).alias("kept"),
    )


def trim_thin_months(cells: DataFrame, share: str = THIN_MONTH_SHARE) -> DataFrame:
    """Step 4: keep only cells of months above the lab's thin-month threshold."""
    keep = month_totals(cells, share).filter("kept").select("lab_id", "month")
    # One row per lab and month in the retention window: a few hundred rows
    # whatever the data volume, so it is broadcast without a count.
    return cells.join(F.broadcast(keep), ["lab_id", "month"], "left_semi")


def attach_practice_metadata(cells: DataFrame, practice_months: DataFrame) -> DataFrame:
    """Step 5: add commissioning group, name and list size; unmatched cells go."""
    dim = (
        practice_months.filter(F.col("month").isNotNull()).select(
            "practice_id", "month", "ccg_id", "practice_name", "total_list_size"
        )
    )
    return cells.join(dim, ["practice_id", "month"], "inner")


def published_cells(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Steps 1 to 3: canonical, counted and suppressed cells (all months)."""
    return suppress(count_cells(canonicalise_tests(facts, aliases)))


def publish(facts: DataFrame, aliases: DataFrame, practice_months: DataFrame) -> DataFrame:
    """Steps 1 to 5: the release."""
    cells = trim_thin_months(published_cells(facts, aliases))
    return attach_practice_metadata(cells, practice_months).select(*RELEASE_COLUMNS)


def publish_counts(counts: DataFrame, aliases: DataFrame, practice_months: DataFrame) -> DataFrame:
    """The release from true counts per batch and sent test code instead of facts."""
    cells = trim_thin_months(suppress(add_up(canonicalise_tests(counts, aliases))))
    return attach_practice_metadata(cells, practice_months).select(*RELEASE_COLUMNS)


def estimate_from_labels(cells: DataFrame, count_col: str = "count") -> DataFrame:
    """Turn a text count with ``1-5`` (or legacy ``1-6``) labels into count and error."""
    label = F.col(count_col)
    suppressed = label.isin("1-5", "1-6")
    return cells.withColumns(
        {
            "count": F.when(suppressed, F.lit(SUPPRESSED_COUNT))
            .otherwise(label.try_cast("long"))
            .cast("long"),
            "error": F.when(suppressed, F.lit(SUPPRESSED_ERROR)).otherwise(F.lit(0)).cast("int"),
        }
    )


def release_from_counts(
    labelled_cells: DataFrame,
    practice_links: DataFrame,
    practice_months: DataFrame,
    local_code_labs: tuple[str, ...] = ("lab_e",),
) -> DataFrame:
    """Republish from per-lab tables that are already counted and suppressed.

    ``labelled_cells`` holds ``lab_id, month, test_code, practice_id,
    result_category`` and a text ``count`` where small counts read
    ``1-5`` (or the older ``1-6``).  Labs in ``local_code_labs`` carry
    their local practice code, which is mapped back to the national code
    (cells with no mapping or an empty one are dropped).  Labels become
    count 3 with error 2; then thin months are trimmed and practice
    metadata attached exactly as in :func:`publish`.
    """
    local = labelled_cells.filter(F.col("lab_id").isin(*local_code_labs))
    national = labelled_cells.filter(~F.col("lab_id").isin(*local_code_labs))
    links = (
        practice_links.filter(F.col("lab_id").isin(*local_code_labs))
        .groupBy(F.col("lab_id").alias("_lab"), F.col("code").alias("_code"))
        .agg(F.max("target_code").alias("_target"))
    )
    mapped = (
        local.join(links, (local["lab_id"] == links["_lab"]) & (local["practice_id"] == links["_code"]))
        .filter(F.coalesce(F.col("_target"), F.lit("")) != "")
        .withColumn("practice_id", F.col("_target"))
        .select(*labelled_cells.columns)
    )
    cells = estimate_from_labels(national.unionByName(mapped))
    trimmed = trim_thin_months(cells)
    return attach_practice_metadata(trimmed, practice_months).select(*RELEASE_COLUMNS)
