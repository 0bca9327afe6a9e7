"""The five laboratory feeds, from raw rows to classified facts.

Each feed is declared as a :class:`labtally.operators.declared.Feed`.  A
*normalised row* keeps its lineage (``source_file``, ``line_no``,
``file_modified``), the derived fields (``month``, ``test_code``,
``practice_id``, ``age``, ``sex``, ``value``, ``direction``,
``result_category``) and an ``outcome``:

* ``kept``      the row becomes one fact;
* ``dropped``   a filter left it out on purpose (hospital requester,
                blank fields, specialty, under age, outside the window...);
* ``rejected``  it could not be used (bad age, date, birth date or
                practice) and goes to the rejects table with ``reason``.

Checks run in the feed's own order and the first failing one decides.
Everything is one narrow stage of built-in expressions; the only lookups
(practice links and range bands) are broadcast, so facts never shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.functions import classify as C
from labtally.functions import dates as D
from labtally.functions import text as X
from labtally.operators import declared
from labtally.operators.declared import AsOf, Check, Feed, keeps, outside_window
from labtally.settings import ADULT_AGE, DEFAULT_AS_OF, LAB_IDS, LOCAL_TEST_RECODES
from labtally.sources.tables import FEED_OF_LAB, Tables

FACT_COLUMNS = ["lab_id", "month", "test_code", "practice_id", "result_category"]
REJECT_REASONS = ("age", "date", "birth", "practice")
# Date layouts of the local workbook, tried in this order.
LOCAL_DATE_FORMATS = ("dd/MM/yy", "dd/MM/yyyy", "d MMM yyyy", "d MMM yy")


def under_age() -> Check:
    return Check("under_age", F.col("age") < ADULT_AGE)


def unusable(reason: str, field: str) -> Check:
    """Rejects rows without this date or number."""
    return Check(reason, F.col(field).isNull(), reject=True)


def no_practice() -> Check:
    return Check("practice", X.is_blank("practice_id"), reject=True)


# --- lab_a: worded flags; the test name is the test code --------------------------


def flag_fields(as_of: AsOf) -> dict[str, Column]:
    return {
        "age": X.whole_years("patient_age"),
        "month": D.month_of(F.try_to_date(F.col("collected_datetime"), "d/M/yyyy")),
        "practice_id": X.practice_code_in_brackets("submitter_name"),
        "test_code": F.col("test_result_name"),
        "sex": F.col("patient_sex"),
    }


def flag_checks(as_of: AsOf) -> list[Check]:
    return [
        Check("blank", X.is_blank("collected_datetime") | X.is_blank("patient_age")),
        unusable("age", "age"),
        under_age(),
        unusable("date", "month"),
        outside_window(as_of),
        no_practice(),
        Check("flag", F.col("result_category").isNull()),
    ]


# --- lab_b: first archive member, month of birth, range table ----------------------


def coded_fields(as_of: AsOf) -> dict[str, Column]:
    day, birth = D.timestamp_date("test_order_date", "yyyy-MM-dd HH:mm:ss"), D.month_year_birth("patient_dob")
    return {
        "birth": birth,
        "month": D.month_of(day),
        "age": D.age_in_years(birth, day),
        "practice_id": F.col("practice_code"),
        "test_code": F.col("test_result_code"),
        "sex": F.col("patient_gender"),
    }


def coded_checks(as_of: AsOf) -> list[Check]:
    return [
        Check("blank", X.is_blank("test_order_date") | X.is_blank("patient_dob")),
        Check("specialty", ~keeps(F.col("specialty_code").isin("600", "180"))),
        unusable("date", "month"),
        unusable("birth", "birth"),
        under_age(),
        outside_window(as_of),
        no_practice(),
    ]


# --- lab_c: a ``low{high`` range on each row ----------------------------------------


def inline_fields(as_of: AsOf) -> dict[str, Column]:
    return {
        "age": X.whole_years("patient_age"),
        "month": D.month_of(F.try_to_date(F.col("specimen_taken_date"), "yyyy-MM-dd")),
        "practice_id": F.col("requestor_organisation_code"),
        "test_code": F.col("analyte_lab_code"),
        "sex": F.lit(None),
        "bounds": C.inline_range_bounds("reference_range"),
    }


def inline_category() -> Column:
    low, high = F.col("bounds.low"), F.col("bounds.high")
    return C.classify_by_inline_bounds(X.is_blank("reference_range"), low, high, F.col("value"), F.col("direction"))


def inline_checks(as_of: AsOf) -> list[Check]:
    return [
        Check("blank", X.is_blank("specimen_taken_date") | X.is_blank("patient_age")),
        unusable("age", "age"),
        under_age(),
        unusable("date", "month"),
        outside_window(as_of),
        no_practice(),
    ]


# --- lab_d: letter flags, branch practice codes, three dates --------------------------


def letter_fields(as_of: AsOf) -> dict[str, Column]:
    days = map(D.midnight_date, ("date_request_made", "date_specimen_collected", "date_specimen_received"))
    return {
        "age": X.leading_years("age_on_request"),
        "month": D.month_of(F.coalesce(*days)),
        "practice_id": F.when(F.col("linked"), F.col("target_code")).otherwise(F.col("requesting_organisation_code")),
        "test_code": F.col("test_performed"),
        "sex": F.col("sex"),
    }


def letter_checks(as_of: AsOf) -> list[Check]:
    return [
        Check("hospital", F.col("requesting_organisation_desc").contains("Hospital")),
        unusable("age", "age"),
        under_age(),
        unusable("date", "month"),
        outside_window(as_of),
        no_practice(),
        Check("no_test", X.is_blank("test_code")),
    ]


# --- lab_e: local practice codes, renamed tests, many date layouts ----------------------


def local_fields(as_of: AsOf) -> dict[str, Column]:
    birth, collected = (D.past_date(c, LOCAL_DATE_FORMATS, as_of) for c in ("dob", "date_collected"))
    return {
        "birth": birth,
        "month": D.month_of(collected),
        "age": D.age_in_years(birth, collected),
        "practice_id": F.col("target_code"),
        "test_code": X.recode("test_code", LOCAL_TEST_RECODES),
        "sex": F.col("sex"),
    }


def local_checks(as_of: AsOf) -> list[Check]:
    return [
        Check("blank", X.is_blank("dob") | X.is_blank("date_collected")),
        Check("category", ~keeps(F.col("patient_category").isin("GP", "ZE"))),
        Check("unmapped_source", F.col("linked").isNull() | X.is_blank("target_code")),
        unusable("birth", "birth"),
        unusable("date", "month"),
        under_age(),
        outside_window(as_of),
    ]


FEEDS = {
    "lab_a": Feed(
        "lab_a",
        ("submitter_name", "test_result_name", "test_result_value", "test_result", "patient_age", "patient_sex", "collected_datetime"),
        "test_result_value",
        flag_fields,
        flag_checks,
        category=lambda: C.classify_by_word_flag(F.col("test_result"), F.col("numeric")),
    ),
    "lab_b": Feed(
        "lab_b",
        ("test_order_date", "patient_dob", "patient_gender", "specialty_code", "practice_code", "test_result_code", "test_result", "member_index"),
        "test_result",
        coded_fields,
        coded_checks,
        bands_of="lab_b",
        only=lambda: F.col("member_index") == 0,
    ),
    "lab_c": Feed(
        "lab_c",
        ("specimen_taken_date", "patient_age", "requestor_organisation_code", "analyte_lab_code", "analyte_result_measurement", "reference_range"),
        "analyte_result_measurement",
        inline_fields,
        inline_checks,
        category=inline_category,
    ),
    "lab_d": Feed(
        "lab_d",
        (
            "date_request_made",
            "date_specimen_collected",
            "date_specimen_received",
            "requesting_organisation_code",
            "requesting_organisation_desc",
            "age_on_request",
            "sex",
            "test_performed",
            "test_result",
            "test_result_range",
        ),
        "test_result",
        letter_fields,
        letter_checks,
        category=lambda: C.classify_by_letter_flag(F.col("test_result_range")),
        links=("lab_d", "requesting_organisation_code"),
    ),
    "lab_e": Feed(
        "lab_e",
        ("date_collected", "result", "test_code", "dob", "sex", "source", "patient_category"),
        "result",
        local_fields,
        local_checks,
        bands_of="lab_e",
        links=("lab_e", "source"),
    ),
}


def feed_rows(
    tables: Tables, lab_id: str, as_of: dt.date | str | Column = DEFAULT_AS_OF, windowed: bool = True
) -> DataFrame:
    """Normalised rows of one lab's feed (all outcomes).

    Without ``windowed``, months outside the retention window stay.
    """
    return declared.feed_rows(FEEDS[lab_id], tables.get(FEED_OF_LAB[lab_id]), tables, D.as_date(as_of), windowed)


def all_feed_rows(
    tables: Tables,
    as_of: dt.date | str = DEFAULT_AS_OF,
    lab_ids: tuple[str, ...] = LAB_IDS,
    windowed: bool = True,
) -> DataFrame:
    return reduce(DataFrame.unionByName, [feed_rows(tables, lab, as_of, windowed) for lab in lab_ids])


def kept(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("outcome") == "kept")


def facts_of(rows: DataFrame) -> DataFrame:
    """One fact per kept row: ``lab_id, month, test_code, practice_id, result_category``."""
    return kept(rows).select(*FACT_COLUMNS)


def traced_facts(rows: DataFrame) -> DataFrame:
    """Facts with the delivered file they came from, as the history stores them."""
    return kept(rows).select(*FACT_COLUMNS, "source_file")


def ingest_feed(tables: Tables, lab_id: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Classified facts of one lab."""
    return facts_of(feed_rows(tables, lab_id, as_of))


def all_lab_facts(tables: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Facts of all five labs, every row kept (a bag, not a set)."""
    return facts_of(all_feed_rows(tables, as_of))


def stored_rows(rows: DataFrame) -> DataFrame:
    """The columns of normalised rows that are stored or counted: facts, lineage and outcome.

    Batches and streams keep these in memory or on disk, so each row is normalised
    once however often it is counted or written.
    """
    return rows.select(*FACT_COLUMNS, "source_file", "line_no", "outcome", "reason")


def rejects_of(rows: DataFrame, raw_rows: bool = False) -> DataFrame:
    """Rejected rows with the first failing reason.

    Patient fields stay out unless ``raw_rows`` is set, in which case the
    normalised row is added as JSON.
    """
    out = rows.filter(F.col("outcome") == "rejected")
    cols = [F.col("lab_id"), F.col("source_file"), F.col("line_no"), F.col("reason")]
    if raw_rows:
        cols.append(F.to_json(F.struct(*[c for c in rows.columns])).alias("row_json"))
    return out.select(*cols)


def reject_log(tables: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return rejects_of(all_feed_rows(tables, as_of))
