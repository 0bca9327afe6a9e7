"""Suggestions for the hand-kept mappings: canonical test codes and practices of unknown codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.functions.text import is_blank, strip
from labtally.operators import dims
from labtally.settings import STANDARD_PRACTICE


def suggest_code_mappings(kept_rows: DataFrame, test_codes: DataFrame) -> DataFrame:
    """The nearest canonical codes of every test code that has none, with typical values of both.

    Results are counted by value first, so medians need no sort of all results.
    Only the displayed codes of the hand-kept sheet go through the driver.
    """
    aliases = dims.alias_dimension(test_codes)
    values = kept_rows.groupBy("lab_id", "test_code", "value").agg(F.count("*").alias("n"))
    median = F.percentile("value", F.lit(0.5), F.col("n"))
    codes = values.where(F.col("test_code").isNotNull() & (F.col("lab_id") != "lab_a"))
    known = aliases.select("lab_id", F.col("alias").alias("test_code")).distinct()
    unmapped = codes.join(known, ["lab_id", "test_code"], "left_anti").groupBy("lab_id", "test_code")

    shown = [r[0] for r in dims.displayed_codes(test_codes).select("canonical_code").distinct().orderBy("canonical_code").collect()]

    def plain(code: Column) -> Column:
        return F.upper(strip(code))

    candidates = F.transform(
        F.array(*map(F.lit, shown)).cast("array<string>"),
        lambda c: F.struct(F.levenshtein(plain(F.col("test_code")), plain(c)).alias("distance"), c.alias("candidate")),
    )
    nearest = F.filter("candidates", lambda c: c["distance"] == F.array_min("candidates")["distance"])
    mapped = aliases.select("lab_id", F.col("alias").alias("test_code"), F.col("test_code").alias("candidate"))
    levels = values.join(mapped, ["lab_id", "test_code"]).groupBy("candidate").agg(median.alias("candidate_median"))
    return (
        unmapped.agg(F.sum("n").alias("results"), median.alias("code_median"))
        .withColumn("candidates", candidates)
        .select("lab_id", "test_code", "results", "code_median", F.inline(nearest))
        .join(levels, "candidate", "left")
        .select("lab_id", "test_code", "candidate", "distance", "results", "code_median", "candidate_median")
    )


def suggest_practice_links(letter_feed: DataFrame, practice_links: DataFrame, practices: DataFrame) -> DataFrame:
    """Practices named by the rows of requester codes that neither the practices nor lab_d's links know."""
    linked = practice_links.where((F.col("lab_id") == "lab_d") & ~is_blank("target_code")).select("code")
    known = practices.select("code").unionByName(linked).distinct()

    def plain(name: str) -> Column:
        return F.lower(F.btrim(F.regexp_replace(name, r"\s+", " ")))

    sent = letter_feed.select(F.col("requesting_organisation_code").alias("code"), F.col("requesting_organisation_desc").alias("name"))
    sent = sent.where(~is_blank("code") & ~F.coalesce(F.col("name").contains("Hospital"), F.lit(False)))
    by_name = sent.groupBy("code", plain("name").alias("name")).agg(F.count("*").alias("n")).join(known, "code", "left_anti")
    standard = practices.where(F.col("setting") == STANDARD_PRACTICE).select(F.col("code").alias("practice_id"), plain("name").alias("name"))
    standard = standard.where(~is_blank("name"))
    results = by_name.groupBy("code").agg(F.sum("n").alias("results"))
    named = by_name.join(standard, "name").groupBy("code", "practice_id").agg(F.sum("n").alias("named"))
    return (
        results.join(named, "code", "left").na.fill(0, ["named"])
        .select("code", "practice_id", "results", "named", (F.col("named") / F.col("results")).alias("share"))
    )
