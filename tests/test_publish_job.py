"""The scheduled job writes what the queries return, and a re-run changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from labtally.plans import jobs
from labtally.plans.publish import publish


def test_publish_writes_release_history_and_lookups(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="labtally-publish-")
    publish(spark, tiny_dir, out, batch_id="b1")
    publish(spark, tiny_dir, out, batch_id="b1")
    stored = spark.read.parquet(os.path.join(out, "history"))
    assert stored.count() == jobs.all_lab_facts(spark, tiny_dir).count()
    release = jobs.publish_release(spark, tiny_dir)
    written = spark.read.option("header", True).csv(os.path.join(out, "batch_id=b1", "release", "all"))
    cast = written.select(
        "lab_id", F.col("month").cast("date").alias("month"), "test_code", "practice_id",
        F.col("result_category").cast("int").alias("result_category"), F.col("count").cast("long").alias("count"),
        F.col("error").cast("int").alias("error"), "ccg_id", "practice_name",
        F.col("total_list_size").cast("long").alias("total_list_size"),
    )
    assert cast.exceptAll(release).count() == 0 and release.exceptAll(cast).count() == 0
    by_lab = spark.read.option("header", True).csv(os.path.join(out, "batch_id=b1", "release", "by_lab"))
    assert by_lab.count() == release.count()
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == jobs.reject_log(spark, tiny_dir).count()
    assert set(rejects.columns) == {"source_file", "line_no", "reason", "lab_id", "batch_id"}
    months = spark.read.parquet(os.path.join(out, "batch_id=b1", "practice_months"))
    assert months.count() == jobs.build_practice_months(spark, tiny_dir).count()


def test_pseudonyms_do_not_read_the_deliveries_again(spark, tiny_dir):
    """The release is built once; its rows and the list of practices both come from that."""
    pseudonymised = jobs.pseudonymise_practices(spark, tiny_dir)
    assert pseudonymised.inputFiles() == []
    assert pseudonymised.count() == jobs.publish_release(spark, tiny_dir).count()
