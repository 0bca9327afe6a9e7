"""Readers for lookup files and writers for outputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A lookup CSV read with its declared schema; text such as ``NA`` stays text."""
    return by_name(spark.read.option("header", True).option("escape", '"').csv(path), schema)


def by_name(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` wherever they stand in a file of texts, in their declared types."""
    return rows.select(*(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema))


def read_range_table_csv(spark: SparkSession, path: str, lab_id: str) -> DataFrame:
    """A lab's range-table CSV, numbered in file order as ``band_order``.

    The file is small; it is read as one partition so the row numbers
    follow the file's order.
    """
    schema = T.StructType(
        [T.StructField("test", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in ("min_adult_age", "max_adult_age", "low_f", "low_m", "high_f", "high_m")]
    )
    rows = (
        by_name(spark.read.option("header", True).option("encoding", "ISO-8859-1").csv(path), schema)
        .coalesce(1)
        .withColumn("band_order", F.monotonically_increasing_id().cast("int"))
    )
    return rows.select(F.lit(lab_id).alias("lab_id"), "test", "min_adult_age", "max_adult_age",
                       "low_f", "low_m", "high_f", "high_m", "band_order")


# --- writers -----------------------------------------------------------------------


def write_release_csv(release: DataFrame, path: str) -> None:
    """Write a release as gzip-compressed CSV with a header, in parallel."""
    release.write.mode("overwrite").option("header", True).option("compression", "gzip").csv(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_typed_csvs(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Many headered CSVs under one declared schema; no paths gives an empty typed table."""
    if not paths:
        return spark.createDataFrame([], schema)
    parts = [read_lookup_csv(spark, path, schema) for path in paths]
    return reduce(DataFrame.unionByName, parts)
