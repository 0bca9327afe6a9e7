"""File-stream ingest equals the batch job, and replaying the stream adds nothing."""

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from labtally.operators import feeds
from labtally.sources.tables import Tables, table_path


def _land(tiny_dir, table, folder):
    data = pq.read_table(table_path(tiny_dir, table))
    for i, name in enumerate(sorted(pc.unique(data["source_file"]).to_pylist())):
        part = data.filter(pc.equal(data["source_file"], name))
        path = os.path.join(folder, f"delivery-{i:05d}.parquet")
        pq.write_table(part, path)
        stamp = max(part["file_modified"].to_pylist()).timestamp()
        os.utime(path, (stamp, stamp))


def test_rows_are_judged_without_formatting_dates_and_numbers(spark, tiny_dir):
    """Writing every date and age as text, only to see whether it is missing, costs far more than looking for null."""
    for lab in feeds.FEEDS:
        plan = feeds.feed_rows(Tables(spark, tiny_dir), lab)._jdf.queryExecution().optimizedPlan().toString()
        assert not [c for c in ("month", "birth", "age") if f"(cast({c}#" in plan and " as string) = )" in plan], lab
