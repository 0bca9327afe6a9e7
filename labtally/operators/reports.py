"""Reports over the release, the facts and the raw feeds.

Every report is an aggregation keyed on practices, tests, months or
files.  Groups are bounded by the lookups (practices, tests, months in
the window), so window functions over them never gather a growing set of
rows into one task; where a report needs a per-group distribution
(deciles, quantiles) it uses Spark's percentile aggregates, which keep at
most one value per practice (exact) or a bounded sketch (approximate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.functions.classify import category_name
from labtally.operators.release import CELL_KEY
from labtally.sources.tables import LAB_OF_FEED

DECILES = list(range(10, 100, 10))


def _count() -> Column:
    return F.count(F.lit(1))


def _month_index(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


# --- over the release -------------------------------------------------------


def practice_test_rates(release: DataFrame) -> DataFrame:
    """Results per 1,000 registered patients per practice, month and test."""
    g = release.groupBy("practice_id", "month", "test_code").agg(
        F.sum("count").cast("long").alias("results"),
        F.sum("error").cast("long").alias("error"),
        F.sum(F.when(F.col("result_category").isin(-1, 1), F.col("count")).otherwise(0))
        .cast("long")
        .alias("out_of_range"),
        F.max("total_list_size").alias("total_list_size"),
        F.max("ccg_id").alias("ccg_id"),
        F.max("practice_name").alias("practice_name"),
    )
    size = F.col("total_list_size")
    rate = F.when(size.isNotNull() & (size != 0), F.col("results") * 1000.0 / size)
    return g.select(
        "practice_id",
        "month",
        "test_code",
        "ccg_id",
        "practice_name",
        "results",
        "error",
        "out_of_range",
        F.col("total_list_size").cast("long"),
        rate.cast("double").alias("rate_per_1000"),
    )


def _rated(rates: DataFrame) -> DataFrame:
    return rates.filter(F.col("rate_per_1000").isNotNull())


def practice_rate_deciles(rates: DataFrame) -> DataFrame:
    """Exact deciles (linear interpolation) of practice rates per test and month."""
    fractions = F.array(*[F.lit(p / 100.0) for p in DECILES])
    g = _rated(rates).groupBy("test_code", "month").agg(
        F.percentile(F.col("rate_per_1000"), fractions).alias("_values"),
        _count().alias("practices"),
    )
    return _explode_deciles(g)


# Fractions asked of the sketch: the answer is at most 0.1 % of a group off in rank.
FINE_GRID = 1000


def approx_quantiles(
    df: DataFrame, keys: list[str], value: str, fractions: list[float], accuracy: int = 10000
) -> DataFrame:
    """Per group: ``n`` and ``_values``, one sketch value per fraction, in order.

    Spark's sketch answers fraction ``p`` with the element of 1-based rank
    ``ceil(p * n)``, up to one rank away from the quantile position
    ``(n - 1) * p``.  In small groups one rank matters, so the sketch is
    asked for a grid of 1,000 fractions and the element at rank
    ``round((n - 1) * p)`` is read from it.  Memory per group stays bounded
    by the sketch size.
    """
    grid = F.array(*[F.lit(k / FINE_GRID) for k in range(1, FINE_GRID + 1)])
    g = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        _count().alias("n"),
        F.percentile_approx(F.col(value), grid, accuracy).alias("_grid"),
    )
    picks = []
    for p in fractions:
        rank = F.round((F.col("n") - 1) * F.lit(p))
        slot = (F.floor(rank * FINE_GRID / F.col("n")) + 1).cast("int")
        picks.append(F.element_at("_grid", slot))
    return g.select(*keys, "n", F.array(*picks).alias("_values"))


def approx_practice_rate_deciles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles from a bounded-memory quantile sketch, at most 1% of the group size off in rank."""
    g = approx_quantiles(_rated(rates), ["test_code", "month"], "rate_per_1000", [p / 100.0 for p in DECILES], accuracy)
    return _explode_deciles(g.withColumnRenamed("n", "practices"))


def _explode_deciles(g: DataFrame) -> DataFrame:
    deciles = F.array(*[F.lit(p) for p in DECILES])
    return g.select(
        "test_code",
        "month",
        F.inline(F.arrays_zip(deciles.alias("decile"), F.col("_values").alias("value"))),
        F.col("practices").cast("long"),
    ).select(
        "test_code",
        "month",
        F.col("decile").cast("int"),
        F.col("value").cast("double"),
        "practices",
    )


def outlier_practices(rates: DataFrame, min_practices: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Practices whose rate is more than ``z_limit`` standard deviations from the mean."""
    group = Window.partitionBy("test_code", "month")
    stats = _rated(rates).select(
        "test_code",
        "month",
        "practice_id",
        "rate_per_1000",
        F.count(F.lit(1)).over(group).alias("_n"),
        F.avg("rate_per_1000").over(group).alias("mean_rate"),
        F.stddev_pop("rate_per_1000").over(group).alias("_sd"),
    )
    z = (F.col("rate_per_1000") - F.col("mean_rate")) / F.col("_sd")
    return (
        stats.filter((F.col("_n") >= min_practices) & (F.col("_sd") > 0))
        .withColumn("z", z)
        .filter(F.abs("z") > z_limit)
        .select("test_code", "month", "practice_id", "rate_per_1000", "mean_rate", "z")
    )


def rolling_12_month_rates(rates: DataFrame) -> DataFrame:
    """Results over the month and the 11 months before it, per practice and test."""
    span = (
        Window.partitionBy("practice_id", "test_code")
        .orderBy(_month_index("month"))
        .rangeBetween(-11, 0)
    )
    size = F.col("total_list_size")
    out = rates.select(
        "practice_id",
        "month",
        "test_code",
        size,
        F.sum("results").over(span).cast("long").alias("results_12m"),
        F.count(F.lit(1)).over(span).cast("int").alias("months_present"),
    )
    return out.select(
        "practice_id",
        "month",
        "test_code",
        "results_12m",
        "months_present",
        F.when(size.isNotNull() & (size != 0), F.col("results_12m") * 1000.0 / size)
        .cast("double")
        .alias("rate_12m"),
    )


def ccg_monthly_counts(release: DataFrame) -> DataFrame:
    return release.groupBy("ccg_id", "month", "test_code", "result_category").agg(
        F.sum("count").cast("long").alias("results"),
        F.sum("error").cast("long").alias("error"),
        F.count_distinct("practice_id").cast("long").alias("practices"),
    )


def year_over_year_change(release: DataFrame) -> DataFrame:
    yearly = release.groupBy("ccg_id", "test_code", F.year("month").alias("year")).agg(
        F.sum("count").cast("long").alias("results")
    )
    previous = yearly.select(
        F.col("ccg_id").alias("_ccg"),
        F.col("test_code").alias("_test"),
        (F.col("year") + 1).alias("_year"),
        F.col("results").alias("prev_results"),
    )
    same = F.col("ccg_id").eqNullSafe(F.col("_ccg")) & F.col("test_code").eqNullSafe(F.col("_test"))
    joined = yearly.join(previous, same & (F.col("year") == F.col("_year")), "left")
    prev = F.col("prev_results")
    return joined.select(
        "ccg_id",
        "test_code",
        F.col("year").cast("int"),
        "results",
        prev.cast("long").alias("prev_results"),
        F.when(prev.isNotNull() & (prev != 0), F.col("results") / prev - 1)
        .cast("double")
        .alias("change"),
    )


def test_coverage_by_lab(release: DataFrame) -> DataFrame:
    return release.groupBy("lab_id", "test_code").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").cast("long").alias("months"),
        F.sum("count").cast("long").alias("results"),
    )


def top_tests_per_practice(release: DataFrame, top: int = 5) -> DataFrame:
    totals = release.groupBy("practice_id", "test_code").agg(
        F.sum("count").cast("long").alias("results")
    )
    order = Window.partitionBy("practice_id").orderBy(
        F.col("results").desc(), F.col("test_code").asc_nulls_last()
    )
    return (
        totals.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= top)
        .select("practice_id", "rank", "test_code", "results")
    )


def label_categories(release: DataFrame) -> DataFrame:
    return release.select(
        *CELL_KEY, "count", "error", category_name("result_category").alias("category_name")
    )


def error_share_report(release: DataFrame, share: float = 0.1) -> DataFrame:
    per_category = release.groupBy("lab_id", "test_code", "result_category").agg(
        _count().alias("_rows")
    )
    n = F.sum("_rows").over(Window.partitionBy("lab_id", "test_code"))
    shares = per_category.withColumn("share", (F.col("_rows") / n).cast("double"))
    return shares.filter((F.col("result_category") > 1) & (F.col("share") > share)).select(
        "lab_id", "test_code", F.col("result_category").cast("int"), "share"
    )


def pseudonymise_practices(release: DataFrame) -> DataFrame:
    """Replace practice codes by their 0-based position in code order.

    The mapping is built from the distinct practice codes only.  Release
    practices are a subset of the practice lookup, so ranking them in one
    window touches at most that lookup's size, not the data's.
    """
    codes = release.select("practice_id").distinct()
    mapping = codes.withColumn(
        "_n", (F.row_number().over(Window.orderBy(F.col("practice_id").cast("binary"))) - 1).cast("string")
    )
    joined = release.join(mapping, "practice_id")
    return joined.select(
        "lab_id",
        "month",
        "test_code",
        F.col("_n").alias("practice_id"),
        "result_category",
        "count",
        "error",
        "ccg_id",
        F.concat(F.col("_n"), F.lit(" SURGERY")).alias("practice_name"),
        "total_list_size",
    )


def first_order_month(release: DataFrame) -> DataFrame:
    return release.groupBy("practice_id", "test_code").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").cast("long").alias("months"),
    )


def seasonal_test_profile(release: DataFrame) -> DataFrame:
    monthly = release.groupBy("test_code", "month").agg(F.sum("count").alias("_total"))
    return monthly.groupBy("test_code", F.month("month").cast("int").alias("month_of_year")).agg(
        _count().cast("long").alias("years"),
        F.avg("_total").cast("double").alias("mean_results"),
    )


def practice_change_points(rates: DataFrame, shortest_part: int = 6) -> DataFrame:
    """Per practice and test: the split of its months into two parts that lie closest to their own means.

    Both parts have at least ``shortest_part`` months with a rate.  Sums of squares
    come from running sums, so splits closer than rounding (a billionth of the
    squared rates) are tied and the earliest wins.
    """
    rate, series = F.col("rate_per_1000"), Window.partitionBy("practice_id", "test_code")
    earlier = series.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    splits = _rated(rates).select(
        "practice_id",
        "test_code",
        F.col("month").alias("change_month"),
        F.count(rate).over(earlier).cast("int").alias("months_before"),
        (F.count(rate).over(series) - F.count(rate).over(earlier)).cast("int").alias("months_after"),
        (F.sum(rate).over(earlier)).alias("_before"),
        (F.sum(rate).over(series)).alias("_all"),
        F.sum(rate * rate).over(series).alias("_squares"),
    )
    splits = splits.where((F.col("months_before") >= shortest_part) & (F.col("months_after") >= shortest_part))
    splits = splits.withColumns(
        {
            "mean_before": F.col("_before") / F.col("months_before"),
            "mean_after": (F.col("_all") - F.col("_before")) / F.col("months_after"),
        }
    )
    explained = F.col("months_before") * F.col("mean_before") ** 2 + F.col("months_after") * F.col("mean_after") ** 2
    splits = splits.withColumn("_spread", F.col("_squares") - explained)
    tied = splits.withColumn("_least", F.min("_spread").over(series)).where("_spread - _least <= 1e-9 * _squares")
    found = F.struct("change_month", "months_before", "months_after", "mean_before", "mean_after")
    return tied.groupBy("practice_id", "test_code").agg(F.min(found).alias("s")).select("practice_id", "test_code", "s.*")


def practice_rank_within_ccg(rates: DataFrame) -> DataFrame:
    group = Window.partitionBy("ccg_id", "test_code", "month")
    ranked = _rated(rates).select(
        "ccg_id",
        "test_code",
        "month",
        "practice_id",
        "rate_per_1000",
        F.dense_rank().over(group.orderBy(F.col("rate_per_1000").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(group).cast("long").alias("practices"),
    )
    return ranked


def lab_practice_overlap(release: DataFrame) -> DataFrame:
    g = release.groupBy("practice_id", "month").agg(
        F.count_distinct("lab_id").cast("long").alias("labs"),
        F.sort_array(F.collect_set("lab_id")).alias("lab_ids"),
        F.sum("count").cast("long").alias("results"),
    )
    return g.filter(F.col("labs") >= 2)


# --- over release steps -----------------------------------------------------


def thin_month_report(month_totals: DataFrame) -> DataFrame:
    return month_totals.select("lab_id", "month", "total", "ratio", "kept")


def unknown_practices(trimmed_cells: DataFrame, practice_months: DataFrame) -> DataFrame:
    """Cells dropped at the practice join, with why: no such practice, or no such month."""
    months = practice_months.filter(F.col("month").isNotNull()).select("practice_id", "month")
    known = practice_months.select("practice_id").distinct().withColumn("_known", F.lit(True))
    lost = trimmed_cells.join(months, ["practice_id", "month"], "left_anti")
    lost = lost.join(known, "practice_id", "left")
    return lost.groupBy("lab_id", "practice_id").agg(
        _count().cast("long").alias("cells"),
        F.sum("count").cast("long").alias("results"),
        F.when(F.max("_known"), F.lit("no_month")).otherwise(F.lit("no_practice")).alias("reason"),
    )


def list_size_gaps(trimmed_cells: DataFrame, practices: DataFrame, list_sizes: DataFrame) -> DataFrame:
    standard = practices.filter(F.col("setting") == 4).select(F.col("code").alias("practice_id"))
    sized = list_sizes.select(F.col("row_id").alias("practice_id"), F.col("date").alias("month"))
    cells = trimmed_cells.join(standard, "practice_id", "left_semi")
    cells = cells.join(sized, ["practice_id", "month"], "left_anti")
    return cells.groupBy("practice_id", "month").agg(
        _count().cast("long").alias("cells"), F.sum("count").cast("long").alias("results")
    )


def suppression_impact(published_cells: DataFrame) -> DataFrame:
    """Per lab and month, true against published totals of released cells."""
    return published_cells.groupBy("lab_id", "month").agg(
        _count().cast("long").alias("cells"),
        F.sum(F.when(F.col("true_count") < 6, 1).otherwise(0)).cast("long").alias("suppressed_cells"),
        F.sum("true_count").cast("long").alias("true_total"),
        F.sum("count").cast("long").alias("published_total"),
        F.sum("error").cast("long").alias("max_error"),
    )


def release_changes(release_a: DataFrame, release_b: DataFrame) -> DataFrame:
    """Cells whose published count or error differs between two releases."""
    a = release_a.select(*CELL_KEY, F.col("count").alias("count_a"), F.col("error").alias("error_a"))
    b = release_b.select(*CELL_KEY, F.col("count").alias("count_b"), F.col("error").alias("error_b"))
    # Grouping keeps cells without a test code together, which a join would not.
    values = ["count_a", "error_a", "count_b", "error_b"]
    both = a.unionByName(b, allowMissingColumns=True).groupBy(*CELL_KEY).agg(*(F.max(v).alias(v) for v in values))
    differs = ~F.col("count_a").eqNullSafe(F.col("count_b")) | ~F.col("error_a").eqNullSafe(
        F.col("error_b")
    )
    return both.filter(differs).select(*CELL_KEY, "count_a", "error_a", "count_b", "error_b")


# --- over facts -------------------------------------------------------------


def approx_distinct_practices_per_test(canonical_facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    return canonical_facts.groupBy("test_code", "month").agg(
        F.approx_count_distinct("practice_id", rsd).cast("long").alias("practices")
    )


def category_mix_by_lab_test(canonical_facts: DataFrame) -> DataFrame:
    g = canonical_facts.groupBy("lab_id", "test_code", "result_category").agg(
        _count().cast("long").alias("results")
    )
    total = F.sum("results").over(Window.partitionBy("lab_id", "test_code"))
    return g.withColumn("share", (F.col("results") / total).cast("double"))


def unmapped_test_codes(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    local = facts.filter(F.col("lab_id") != "lab_a")
    dim = aliases.select("lab_id", F.col("alias").alias("test_code")).distinct()
    lost = local.join(dim, ["lab_id", "test_code"], "left_anti")
    return lost.groupBy("lab_id", "test_code").agg(
        _count().cast("long").alias("results"),
        F.count_distinct("month").cast("long").alias("months"),
    )


def censored_result_share(kept_rows: DataFrame) -> DataFrame:
    return kept_rows.groupBy("lab_id", "test_code").agg(
        _count().cast("long").alias("results"),
        F.sum(F.when(F.col("direction") == "<", 1).otherwise(0)).cast("long").alias("below"),
        F.sum(F.when(F.col("direction") == ">", 1).otherwise(0)).cast("long").alias("above"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("non_numeric"),
    )


def result_value_summary(kept_rows: DataFrame) -> DataFrame:
    return (
        kept_rows.filter(F.col("value").isNotNull())
        .groupBy("lab_id", "test_code")
        .agg(
            _count().cast("long").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("sd_value"),
        )
    )


def approx_result_quantiles(kept_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    g = approx_quantiles(kept_rows, ["lab_id", "test_code"], "value", [0.05, 0.5, 0.95], accuracy)
    return g.select(
        "lab_id",
        "test_code",
        F.col("n").cast("long").alias("n"),
        F.col("_values")[0].alias("p05"),
        F.col("_values")[1].alias("p50"),
        F.col("_values")[2].alias("p95"),
    )


def band_usage(kept_rows: DataFrame) -> DataFrame:
    used = kept_rows.filter(
        F.col("lab_id").isin("lab_b", "lab_e")
        & F.col("value").isNotNull()
        & F.col("band_order").isNotNull()
    )
    return used.groupBy("lab_id", "band_order", "result_category").agg(
        _count().cast("long").alias("results")
    )


def file_main_months(kept_rows: DataFrame) -> DataFrame:
    """Per delivered file: most frequent month of its facts (earliest on ties)."""
    per_month = kept_rows.groupBy("lab_id", "source_file", "month").agg(_count().alias("_n"))
    best = F.max(F.struct(F.col("_n"), F.datediff(F.lit("1970-01-01"), F.col("month")).alias("_early"), F.col("month")))
    return per_month.groupBy("lab_id", "source_file").agg(
        best["month"].alias("main_month"),
        best["_n"].cast("long").alias("n"),
        F.sum("_n").cast("long").alias("total"),
    )


def late_arrival_profile(kept_rows: DataFrame) -> DataFrame:
    """Results per lab and lag, from one count per file and month; results without a file have no lag."""
    counts = kept_rows.where("source_file is not null").groupBy("lab_id", "source_file", "month").agg(_count().alias("_n"))
    most_first = Window.partitionBy("lab_id", "source_file").orderBy(F.desc("_n"), "month")
    counts = counts.withColumn("_main", F.first("month").over(most_first))
    lag = (_month_index("_main") - _month_index("month")).cast("int")
    return counts.groupBy("lab_id", lag.alias("lag")).agg(F.sum("_n").alias("results"))


def ingest_audit(rows: DataFrame) -> DataFrame:
    """Per delivered file: rows read, kept, rejected and dropped, and its main month."""
    outcome = F.col("outcome")
    per_month = rows.groupBy(
        "lab_id", "source_file", F.when(outcome == "kept", F.col("month")).alias("_kmonth")
    ).agg(
        _count().alias("_read"),
        F.sum(F.when(outcome == "kept", 1).otherwise(0)).alias("_kept"),
        F.sum(F.when(outcome == "rejected", 1).otherwise(0)).alias("_rejected"),
        F.max("file_modified").alias("_modified"),
    )
    best = F.max(
        F.when(
            F.col("_kmonth").isNotNull(),
            F.struct(
                F.col("_kept"),
                F.datediff(F.lit("1970-01-01"), F.col("_kmonth")).alias("_early"),
                F.col("_kmonth").alias("month"),
            ),
        )
    )
    g = per_month.groupBy("lab_id", "source_file").agg(
        F.max("_modified").alias("file_modified"),
        F.sum("_read").cast("long").alias("rows_read"),
        F.sum("_kept").cast("long").alias("rows_kept"),
        F.sum("_rejected").cast("long").alias("rows_rejected"),
        best["month"].alias("main_month"),
    )
    return g.select(
        "lab_id",
        "source_file",
        "file_modified",
        "rows_read",
        "rows_kept",
        "rows_rejected",
        (F.col("rows_read") - F.col("rows_kept") - F.col("rows_rejected")).alias("rows_dropped"),
        "main_month",
    )


def rejection_summary(rows: DataFrame) -> DataFrame:
    """Rejected rows per file and reason, from one count per file and reason; other rows count under no reason."""
    reason = F.when(F.col("outcome") == "rejected", F.col("reason"))
    counts = rows.where("source_file is not null").groupBy("lab_id", "source_file", reason.alias("reason")).agg(_count().alias("rejected"))
    counts = counts.withColumn("read", F.sum("rejected").over(Window.partitionBy("lab_id", "source_file")))
    share = (F.col("rejected") / F.col("read")).alias("share")
    return counts.where("reason is not null").select("lab_id", "source_file", "reason", "rejected", "read", share)


# --- over raw feeds -----------------------------------------------------------


def _content_columns(feed: DataFrame, exclude: tuple[str, ...]) -> list[str]:
    return [c for c in feed.columns if c not in exclude]


def _row_hashes(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row's texts; null differs from every text."""
    content = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in columns]
    return [F.xxhash64(*content).alias("_h1"), F.xxhash64(F.lit("second"), *content).alias("_h2")]


def file_fingerprints(feed: DataFrame, lab_id: str) -> DataFrame:
    """Order-free fingerprint of each file's rows (without its name and arrival time).

    Two 64-bit row hashes are summed per file in 32-bit halves, which
    cannot overflow, together with the row count.  Files with equal
    fingerprints hold the same multiset of rows.
    """
    cols = _content_columns(feed, ("source_file", "file_modified"))
    hashed = feed.select("source_file", *_row_hashes(cols))
    sums = []
    for h in ("_h1", "_h2"):
        sums.append(F.sum(F.col(h).bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"{h}_lo"))
        sums.append(F.sum(F.shiftrightunsigned(F.col(h), 32)).alias(f"{h}_hi"))
    return hashed.groupBy("source_file").agg(_count().cast("long").alias("rows"), *sums).withColumn(
        "lab_id", F.lit(lab_id)
    )


def duplicate_deliveries(feeds_by_table: dict[str, DataFrame]) -> DataFrame:
    """Pairs of files of one feed with identical content under different names."""
    parts = []
    for table, feed in feeds_by_table.items():
        prints = file_fingerprints(feed, LAB_OF_FEED[table])
        key = ["lab_id", "rows", "_h1_lo", "_h1_hi", "_h2_lo", "_h2_hi"]
        a = prints.select(*key, F.col("source_file").alias("first_file"))
        b = prints.select(*key, F.col("source_file").alias("second_file"))
        pairs = a.join(b, key).filter(F.col("first_file").cast("binary") < F.col("second_file").cast("binary"))
        parts.append(pairs.select("lab_id", "first_file", "second_file", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_result_lines(feeds_by_table: dict[str, DataFrame]) -> DataFrame:
    """Per file: lines that repeat another line of the same file (all columns but line_no)."""
    parts = []
    for table, feed in feeds_by_table.items():
        cols = _content_columns(feed, ("line_no",))
        hashed = feed.select("source_file", *_row_hashes(cols))
        copies = hashed.groupBy("source_file", "_h1", "_h2").agg(_count().alias("_copies"))
        per_file = copies.groupBy("source_file").agg(
            F.sum("_copies").cast("long").alias("lines"), _count().cast("long").alias("_distinct")
        )
        parts.append(
            per_file.select(
                F.lit(LAB_OF_FEED[table]).alias("lab_id"),
                "source_file",
                "lines",
                (F.col("lines") - F.col("_distinct")).alias("repeats"),
            ).filter(F.col("repeats") > 0)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pending_files(feeds_by_table: dict[str, DataFrame], cutoff) -> DataFrame:
    parts = []
    for table, feed in feeds_by_table.items():
        parts.append(
            feed.filter(F.col("file_modified") > F.lit(cutoff))
            .groupBy("source_file")
            .agg(F.max("file_modified").alias("file_modified"), _count().cast("long").alias("rows"))
            .select(F.lit(LAB_OF_FEED[table]).alias("lab_id"), "source_file", "file_modified", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_local_sources(local_feed: DataFrame, practice_links: DataFrame) -> DataFrame:
    rows = local_feed.filter(
        F.col("patient_category").isin("GP", "ZE")
        & (F.coalesce(F.col("dob"), F.lit("")) != "")
        & (F.coalesce(F.col("date_collected"), F.lit("")) != "")
    )
    links = (
        practice_links.filter(F.col("lab_id") == "lab_e")
        .groupBy(F.col("code").alias("source"))
        .agg(F.max(F.coalesce(F.col("target_code"), F.lit("")) != "").alias("_has_target"))
    )
    joined = rows.select("source").join(links, "source", "left")
    lost = joined.filter(~F.coalesce(F.col("_has_target"), F.lit(False)))
    return lost.groupBy("source").agg(
        _count().cast("long").alias("rows"),
        F.when(F.max(F.col("_has_target").isNull()), F.lit("no_link"))
        .otherwise(F.lit("empty_target"))
        .alias("reason"),
    )
