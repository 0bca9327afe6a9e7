"""Declared schemas of the delivered tables and a loader for a folder of them.

Every feed column arrives as nullable text exactly as the laboratory sent
it; three lineage columns end every feed: ``source_file`` (the delivery),
``line_no`` (1-based line in that file) and ``file_modified`` (arrival
time).  Lookups carry their own types.  Nothing is inferred: tables are
read with these schemas so a renamed or missing column is caught by
:func:`labtally.operators.quality.check_required_columns` before any row
is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

LINEAGE_FIELDS = [
    T.StructField("source_file", S),
    T.StructField("line_no", T.LongType()),
    T.StructField("file_modified", T.TimestampType()),
]
ARCHIVE_FIELDS = [
    T.StructField("member", S),
    T.StructField("member_index", T.IntegerType()),
]


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


LETTER_FEED = T.StructType(
    _text(
        "lab_number",
        "date_request_made",
        "date_specimen_collected",
        "date_specimen_received",
        "requesting_organisation_code",
        "requesting_organisation_desc",
        "age_on_request",
        "sex",
        "requested_test_code",
        "test_performed",
        "test_result",
        "test_result_units",
        "test_result_range",
    )
    + LINEAGE_FIELDS
)

FLAG_FEED = T.StructType(
    _text(
        "specimen_id",
        "submitter_name",
        "test_result_name",
        "test_result_value",
        "test_result_units",
        "test_result",
        "patient_age",
        "patient_sex",
        "collected_datetime",
    )
    + LINEAGE_FIELDS
)

CODED_FEED = T.StructType(
    _text(
        "specimen_id",
        "test_order_date",
        "patient_dob",
        "patient_gender",
        "specialty_code",
        "practice_code",
        "test_result_code",
        "test_result",
    )
    + [LINEAGE_FIELDS[0]]
    + ARCHIVE_FIELDS
    + LINEAGE_FIELDS[1:]
)

INLINE_FEED = T.StructType(
    _text(
        "specimen_id",
        "specimen_taken_date",
        "patient_age",
        "requestor_organisation_code",
        "analyte_lab_code",
        "analyte_result_measurement",
        "reference_range",
        "analyte_units",
    )
    + [LINEAGE_FIELDS[0]]
    + ARCHIVE_FIELDS
    + LINEAGE_FIELDS[1:]
)

# The local workbook has no header; these are its fifteen fields in order.
LOCAL_FEED_POSITIONS = (
    "episode",
    "date_collected",
    "time_collected",
    "date_received",
    "time_received",
    "dept",
    "result",
    "stat",
    "test_code",
    "dob",
    "sex",
    "requester",
    "source",
    "patient_number",
    "patient_category",
)
LOCAL_FEED = T.StructType(_text(*LOCAL_FEED_POSITIONS) + LINEAGE_FIELDS)

PRACTICES = T.StructType(
    [
        T.StructField("code", S),
        T.StructField("name", S),
        T.StructField("ccg", S),
        T.StructField("setting", T.IntegerType()),
    ]
)

LIST_SIZES = T.StructType(
    [
        T.StructField("row_id", S),
        T.StructField("date", T.DateType()),
        T.StructField("total_list_size", T.LongType()),
    ]
)

TEST_CODES = T.StructType(
    [
        T.StructField("canonical_code", S),
        T.StructField("testname", S),
        T.StructField("readcode", S),
        T.StructField("show_in_app", T.BooleanType()),
        T.StructField("code_lab_b", S),
        T.StructField("code_lab_c", S),
        T.StructField("other_code_lab_c", S),
        T.StructField("code_lab_d", S),
        T.StructField("code_lab_e", S),
        T.StructField("notes", S),
    ]
)

PRACTICE_LINKS = T.StructType(_text("lab_id", "code", "target_code"))

RANGE_BANDS = T.StructType(
    [
        T.StructField("lab_id", S),
        T.StructField("test", S),
        T.StructField("min_adult_age", T.DoubleType()),
        T.StructField("max_adult_age", T.DoubleType()),
        T.StructField("low_f", T.DoubleType()),
        T.StructField("low_m", T.DoubleType()),
        T.StructField("high_f", T.DoubleType()),
        T.StructField("high_m", T.DoubleType()),
        T.StructField("band_order", T.IntegerType()),
    ]
)

RANGE_VERSIONS = T.StructType(
    [
        T.StructField("test_format_code", S),
        T.StructField("age_units", S),
        T.StructField("conditional_code", S),
        T.StructField("sex", S),
        T.StructField("active_range", T.BooleanType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("flag_range_low", T.DoubleType()),
        T.StructField("flag_range_high", T.DoubleType()),
        T.StructField("date_valid_from", T.DateType()),
    ]
)

RANGE_SHEETS = T.StructType(
    _text(
        "sheet",
        "name",
        "completed_on",
        "code",
        "sex",
        "age",
        "lc_crr",
        "low",
        "high",
        "units",
        "reference",
        "comment_code",
        "unnamed_12",
    )
)

SCHEMAS: dict[str, T.StructType] = {
    "letter_feed": LETTER_FEED,
    "flag_feed": FLAG_FEED,
    "coded_feed": CODED_FEED,
    "inline_feed": INLINE_FEED,
    "local_feed": LOCAL_FEED,
    "practices": PRACTICES,
    "list_sizes": LIST_SIZES,
    "test_codes": TEST_CODES,
    "practice_links": PRACTICE_LINKS,
    "range_bands": RANGE_BANDS,
    "range_versions": RANGE_VERSIONS,
    "range_sheets": RANGE_SHEETS,
}

# Which laboratory sends which feed.
FEED_OF_LAB = {
    "lab_a": "flag_feed",
    "lab_b": "coded_feed",
    "lab_c": "inline_feed",
    "lab_d": "letter_feed",
    "lab_e": "local_feed",
}
LAB_OF_FEED = {feed: lab for lab, feed in FEED_OF_LAB.items()}


def table_path(data_dir: str, name: str) -> str:
    return str(Path(data_dir) / f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazily loaded tables of one data folder.

    Attribute access (``tables.letter_feed``) reads the table on first use;
    a DataFrame may also be supplied up front, which is how tests and
    incremental jobs swap in a subset of files.
    """

    spark: SparkSession
    data_dir: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir", "overrides"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self.overrides:
            if self.data_dir is None:
                raise KeyError(f"table {name!r} was not supplied")
            df = read_table(self.spark, self.data_dir, name)
            self.overrides[name] = df
        return self.overrides[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced, e.g. feeds limited to a batch."""
        merged = dict(self.overrides)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)
