"""Original deliveries: files as the laboratories send them, read into the feed tables.

A delivered file is a row of ``(lab_id, source_file, file_modified, content)``,
from a table or from a folder (:func:`files_in`).  Files are decoded inside
Spark tasks.  A task decodes a file to its end before the first row leaves it,
so a damaged file gives no rows and harms no other file; rows are held and handed
over in compact batches.  Input files are only ever read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.sources.decoders import Layout, Unusable, decode
from labtally.sources.tables import ARCHIVE_FIELDS, FEED_OF_LAB, LINEAGE_FIELDS, SCHEMAS

LAYOUTS = {
    "lab_a": Layout("csv"),
    "lab_b": Layout("zip", "ISO-8859-1"),
    "lab_c": Layout("zip", "ISO-8859-1"),
    "lab_d": Layout("workbook"),
    "lab_e": Layout("workbook", header=False),
}
ROWS_AT_ONCE = 10_000
FILE = ["lab_id", "source_file", "file_modified"]
DECODED = (
    "lab_id string, source_file string, file_modified timestamp, member string, member_index int, line_no long, "
    "fields array<string>, rows_read long, problem string"
)
ARROW = pa.schema(
    [
        ("lab_id", pa.string()), ("source_file", pa.string()), ("file_modified", pa.timestamp("us", "UTC")), ("member", pa.string()),
        ("member_index", pa.int32()), ("line_no", pa.int64()), ("fields", pa.list_(pa.string())), ("rows_read", pa.int64()), ("problem", pa.string()),
    ]
)


def delivered_columns(table: str) -> list[str]:
    """The columns of a feed table that come from the file itself."""
    added = {f.name for f in [*LINEAGE_FIELDS, *ARCHIVE_FIELDS]}
    return [f.name for f in SCHEMAS[table] if f.name not in added]


COLUMNS = {lab: delivered_columns(table) for lab, table in FEED_OF_LAB.items()}


def files_in(spark: SparkSession, folder: str, lab_id: str, name_glob: str | None = None) -> DataFrame:
    """The files of a folder and its subfolders as deliveries of one laboratory."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    reader = reader.option("pathGlobFilter", name_glob) if name_glob else reader
    return reader.load(folder).select(
        F.lit(lab_id).alias("lab_id"), F.col("path").alias("source_file"), F.col("modificationTime").alias("file_modified"), "content"
    )


def decode_files(files: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS, columns: Mapping[str, list[str]] = COLUMNS) -> DataFrame:
    """All rows of all usable files, and one closing row per file.

    Rows have a ``line_no`` that runs through the members of an archive.  A
    closing row has none; it holds ``rows_read``, and the ``problem`` of a file
    that gives no rows.
    """

    def read(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                lab, path, at, content = (part.column(c)[i].as_py() for c in (*FILE, "content"))
                held: list[pa.RecordBatch] = []
                rows: list[tuple] = []
                lines, problem = 0, None

                def pack(rows: list[tuple]) -> pa.RecordBatch:
                    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows, strict=True), ARROW.types, strict=True)], schema=ARROW)

                try:
                    if lab not in layouts:
                        raise Unusable("unknown laboratory")
                    for lines, (member, index, fields) in enumerate(decode(content or b"", layouts[lab], columns[lab]), 1):
                        rows.append((lab, path, at, member, index, lines, fields, None, None))
                        if len(rows) == ROWS_AT_ONCE:
                            held.append(pack(rows))
                            rows = []
                except Unusable as why:
                    held, rows, lines, problem = [], [], 0, str(why)
                yield from held
                yield pack([*rows, (lab, path, at, None, None, None, None, lines, problem)])

    return files.select(*FILE, "content").mapInArrow(read, DECODED)


def delivered_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("line_no").isNotNull()).drop("rows_read", "problem")


def delivered_files(decoded: DataFrame) -> DataFrame:
    """One row per file with ``rows_read`` and, if it gave no rows for a fault, the ``problem``."""
    return decoded.where(F.col("line_no").isNull()).select(*FILE, "rows_read", "problem")


def feed_table(decoded: DataFrame, lab_id: str) -> DataFrame:
    """Delivered rows of one laboratory with the declared columns of its feed table."""
    place = {c: i for i, c in enumerate(COLUMNS[lab_id])}
    schema = SCHEMAS[FEED_OF_LAB[lab_id]]
    own = delivered_rows(decoded).where(F.col("lab_id") == lab_id)
    return own.select(*(F.col("fields")[place[f.name]].alias(f.name) if f.name in place else F.col(f.name) for f in schema))


def feed_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """All feed tables by name."""
    return {table: feed_table(decoded, lab) for lab, table in FEED_OF_LAB.items()}


def write_feed_tables(decoded: DataFrame, folder: str) -> None:
    """Write the feed tables and the list of rejected files as Parquet."""
    for name, table in feed_tables(decoded).items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    delivered_files(decoded).where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{folder}/rejected_files")
