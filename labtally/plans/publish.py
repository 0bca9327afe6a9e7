"""The scheduled job: validate, store facts and rejects, rebuild and write the release.

``publish(spark, data_dir, out_dir)`` runs the whole monthly job over a
folder of delivered tables and writes:

* ``rejects/``  rejected rows with their reason (no patient fields), by lab and batch;
* ``history/``  facts partitioned by ``lab_id``, ``batch_id`` and ``month``;
* ``history-counts/``  their true counts per cell, which the release adds up;
* ``files/``  the record of delivered files, by batch;
* ``batch_id=…/release/all/``  the all-lab release, gzip CSV with header;
* ``batch_id=…/release/by_lab/lab_id=…/``  one release per lab, same format;
* ``batch_id=…/practice_months/``  the practice-month table sorted by practice and month;
* ``batch_id=…/test_codes/``  the displayed code sheet;
* ``batch_id=…/bands/``  band tables built from versioned ranges and from sheets.

Every check runs before anything is written.  A run takes only files that no
earlier batch has taken, with or without facts, and drops stored months that its
retention window no longer covers.  The record of files is written after facts and
rejects, and a batch counts only once it is there.  A re-run with the same
``batch_id`` replaces that batch's output and nothing else.

``replay(spark, data_dir, out_dir)`` fills an empty store as if the job had run at
the end of every month in which a file arrived.  ``publish_originals`` starts from the
labs' original files instead of feed tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.dates import as_date, in_window
from labtally.operators import dims, feeds, history, quality, ranges, release, runs
from labtally.session import apply_defaults, checkpoint_dir, local_session
from labtally.settings import DEFAULT_AS_OF
from labtally.sources import deliveries, files
from labtally.sources.tables import FEED_OF_LAB, Tables


def validate(spark: SparkSession, t: Tables, data_dir: str) -> None:
    """Fail before writing when a table lacks a column, codes repeat or ranges conflict."""
    quality.require_empty(quality.check_required_columns(spark, data_dir), "missing columns")
    quality.require_empty(quality.check_unique_codes(t.test_codes), "repeated test codes or names")
    quality.require_empty(
        ranges.range_version_conflicts(ranges.latest_range_versions(t.range_versions)),
        "conflicting latest range versions",
    )


def store(spark: SparkSession, out_dir: str, rows: DataFrame, files: DataFrame, batch_id: str, as_of: dt.date) -> None:
    """Write a batch's rejects, facts and record of files, in this order, and drop expired months.

    ``rows`` come from :func:`used_rows` and are let go afterwards.
    """
    for lab_id in FEED_OF_LAB:
        own = feeds.rejects_of(rows.where(F.col("lab_id") == lab_id)).drop("lab_id")
        history.overwrite_folder(own, history.batch_folder(f"{out_dir}/rejects", lab_id, batch_id))
    facts = feeds.traced_facts(rows).where(in_window("month", as_of))
    history.write_batch(facts, f"{out_dir}/history", batch_id)
    runs.write_record(runs.record_of(files, rows), f"{out_dir}/files", batch_id)
    rows.unpersist()
    history.expire(spark, f"{out_dir}/history", as_of)


def used_rows(rows: DataFrame) -> DataFrame:
    """What is stored or counted of normalised rows, computed once.

    They are kept by column, so writing one lab's facts or rejects reads little of the others.
    """
    return feeds.stored_rows(rows).persist()


def release_of_history(spark: SparkSession, t: Tables, out_dir: str, as_of: dt.date) -> DataFrame:
    """The release over the stored counts of all finished batches."""
    counts = history.retained_counts(spark, f"{out_dir}/history", as_of)
    return release.publish_counts(
        runs.recorded_facts(counts, runs.read_record(spark, f"{out_dir}/files")),
        dims.alias_dimension(t.test_codes),
        dims.build_practice_months(t.practices, t.list_sizes),
    )


def write_release(released: DataFrame, folder: str) -> None:
    """The release as gzip CSV, for all labs together and one by one."""
    released = released.checkpoint()
    files.write_release_csv(released, f"{folder}/all")
    by_lab = released.write.mode("overwrite").option("header", True).option("compression", "gzip")
    by_lab.partitionBy("lab_id").csv(f"{folder}/by_lab")


def publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    batch_id: str | None = None,
) -> None:
    apply_defaults(spark)
    t = Tables(spark, data_dir)
    validate(spark, t, data_dir)
    day = as_date(as_of)
    batch_id = batch_id or f"as-of-{day:%Y%m%d}"
    out_dir = out_dir.rstrip("/")

    record = runs.read_record(spark, f"{out_dir}/files")
    new_files = history.from_new_files(runs.arrivals(t), record, batch_id).withColumn("as_of", F.lit(day))
    rows = used_rows(history.from_new_files(feeds.all_feed_rows(t, day), record, batch_id))
    facts = feeds.traced_facts(rows)
    quality.require_empty(quality.month_domain_violations(facts, day), "facts outside the retention window")
    stored = history.read_history_if_any(spark, f"{out_dir}/history")
    if stored is not None:
        report = history.check_batch(runs.recorded_facts(stored, record), facts, batch_id, day)
        quality.require_empty(report.filter("failed"), "batch would load a stored month again")
    store(spark, out_dir, rows, new_files, batch_id, day)

    run = f"{out_dir}/batch_id={batch_id}"
    write_release(release_of_history(spark, t, out_dir, day), f"{run}/release")
    dims.build_practice_months(t.practices, t.list_sizes).orderBy("practice_id", "month").write.mode("overwrite").parquet(f"{run}/practice_months")
    dims.displayed_codes(t.test_codes).drop("notes").write.mode("overwrite").parquet(f"{run}/test_codes")
    files.write_table(ranges.build_ranges_from_versions(t.range_versions), f"{run}/bands/from_versions")
    files.write_table(ranges.build_ranges_from_sheets(t.range_sheets), f"{run}/bands/from_sheets")


def run_arrivals(t: Tables) -> DataFrame:
    """All delivered files with the day of the monthly run that takes them, as ``as_of``."""
    checkpoint_dir(t.spark)
    return runs.arrivals(t).withColumn("as_of", runs.month_end(F.col("arrived"))).checkpoint()


def rows_by_run(t: Tables, arrived: DataFrame) -> DataFrame:
    """Normalised rows of all feeds, every file read with the as-of date of its own run.

    The list of files has one row per file, so it goes to where the rows are: few files
    may hold most rows, and dealing rows out by file would leave those to a few tasks.
    """

    def dated(lab_id: str, table: str) -> DataFrame:
        own = arrived.where(F.col("lab_id") == lab_id).select("source_file", "as_of")
        return feeds.feed_rows(t.with_tables(**{table: t.get(table).join(F.broadcast(own), "source_file")}), lab_id, F.col("as_of"))

    return reduce(DataFrame.unionByName, [dated(lab_id, table) for lab_id, table in FEED_OF_LAB.items()])


def replay(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Fill a store as the monthly runs so far would have, in one pass over the deliveries.

    Every file is read with the as-of date of its own run.  Repeated deliveries
    count again: double loads are not checked.
    """
    t, out_dir = Tables(spark, data_dir), out_dir.rstrip("/")
    arrived = run_arrivals(t)
    last = arrived.agg(F.max("as_of")).first()[0] or DEFAULT_AS_OF
    rows = used_rows(rows_by_run(t, arrived))
    batch_id = f"through-{last:%Y%m%d}"
    store(spark, out_dir, rows, arrived, batch_id, last)
    write_release(release_of_history(spark, t, out_dir, last), f"{out_dir}/batch_id={batch_id}/release")


def publish_originals(
    spark: SparkSession, t: Tables, originals: DataFrame, out_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, batch_id: str | None = None
) -> DataFrame:
    """Read new original files, store what they hold, publish, and tell what became of every file.

    ``originals`` holds ``lab_id, source_file, file_modified, content``.  Refused files
    are recorded with their problem and not read again.
    """
    day, out_dir = as_date(as_of), out_dir.rstrip("/")
    batch_id = batch_id or f"as-of-{day:%Y%m%d}"
    checkpoint_dir(spark)
    record = runs.read_record(spark, f"{out_dir}/files")
    decoded = deliveries.decode_files(history.from_new_files(originals, record, batch_id)).checkpoint()
    delivered = deliveries.delivered_files(decoded).withColumnRenamed("file_modified", "arrived").withColumn("as_of", F.lit(day))
    rows = used_rows(feeds.all_feed_rows(t.with_tables(**deliveries.feed_tables(decoded)), day))
    store(spark, out_dir, rows, delivered, batch_id, day)
    released = release_of_history(spark, t, out_dir, day).checkpoint()
    write_release(released, f"{out_dir}/batch_id={batch_id}/release")
    record = runs.read_record(spark, f"{out_dir}/files")
    facts = runs.recorded_facts(history.read_history(spark, f"{out_dir}/history"), record)
    return runs.file_report(record, facts, dims.alias_dimension(t.test_codes), released)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Publish monthly laboratory result counts.")
    parser.add_argument("data_dir", help="folder of delivered tables (one Parquet file per table)")
    parser.add_argument("out_dir", help="output folder (history, rejects, release, lookups)")
    parser.add_argument("--as-of", default=str(DEFAULT_AS_OF), help="as-of date, yyyy-mm-dd")
    parser.add_argument("--batch-id", default=None, help="name of this batch in the history")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session()
    publish(spark, args.data_dir, args.out_dir, args.as_of, args.batch_id)


if __name__ == "__main__":
    main()
