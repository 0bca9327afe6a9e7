"""Helpers for intermediate tables: free column names, and results written in between."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from labtally.session import checkpoint_dir


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Each name, with underscores added while ``df`` has a column of that name in any case."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once, as Parquet in the shared checkpoint folder.

    Survives lost executors as ``checkpoint()`` does, but is compressed and read by
    column.  The files stay until that folder is cleaned.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
