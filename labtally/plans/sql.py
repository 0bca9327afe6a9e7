"""DuckDB SQL stating what the core queries return, used to test the Spark plans.

Each constant is one SELECT over the delivered tables registered as views
under their own names, with the default as-of date 2025-12-31 (retention
window 2020-12-01 to 2025-12-01).  The statements share building blocks
written once below; they follow the same rules as the Spark code but are
written independently, row by row, as a reader of the rules would.
"""

from __future__ import annotations

# Plain decimal number grammar (RE2 and Java agree on it).
NUM = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
WINDOW_FIRST = "DATE '2020-12-01'"
WINDOW_LAST = "DATE '2025-12-01'"
AS_OF = "DATE '2025-12-31'"


def _text(raw: str) -> str:
    return (
        f"regexp_replace(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g'), "
        f"'^([0-9.]+) +[0-9. ]+%$', '\\1')"
    )


def _number(raw: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({_text(raw)}, '^[<>]?({NUM})$', 1), '') AS DOUBLE)"


def _direction(raw: str) -> str:
    return (
        f"CASE WHEN {_number(raw)} IS NOT NULL AND left({_text(raw)}, 1) IN ('<', '>') "
        f"THEN left({_text(raw)}, 1) END"
    )


def _value(raw: str) -> str:
    return (
        f"({_number(raw)} + CASE left({_text(raw)}, 1) WHEN '<' THEN -1e-7 "
        f"WHEN '>' THEN 1e-7 ELSE 0.0 END)"
    )


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def _outside(month: str) -> str:
    return f"({month} < {WINDOW_FIRST} OR {month} > {WINDOW_LAST})"


def _compare(value: str, direction: str, low: str, high: str) -> str:
    return f"""CASE WHEN {value} > {high} THEN CASE WHEN {direction} = '<' THEN 5 ELSE 1 END
        WHEN {value} < {low} THEN CASE WHEN {direction} = '>' THEN 5 ELSE -1 END
        WHEN {direction} = '<' THEN CASE WHEN {low} = 0 THEN 0 ELSE 5 END
        WHEN {direction} = '>' THEN CASE WHEN {high} = 99999 THEN 0 ELSE 5 END
        ELSE 0 END"""


def _band_category(rows: str, lab: str) -> str:
    """Rows of ``rows`` with result_category from the lab's first matching band."""
    return f"""(
    SELECT r.*,
      CASE WHEN NOT r.has_range THEN 2
           WHEN r.value IS NULL THEN 3
           WHEN r.band_order IS NULL THEN 6
           WHEN r.sex IS NULL OR r.sex NOT IN ('M', 'F') THEN 4
           WHEN r.low IS NULL OR r.high IS NULL THEN 7
           ELSE {_compare('r.value', 'r.direction', 'r.low', 'r.high')} END AS result_category
    FROM (
      SELECT q.*,
        CASE WHEN q.sex = 'F' THEN b.low_f ELSE b.low_m END AS low,
        CASE WHEN q.sex = 'F' THEN b.high_f ELSE b.high_m END AS high
      FROM (
        SELECT p.*,
          EXISTS (SELECT 1 FROM range_bands x WHERE x.lab_id = '{lab}' AND x.test = p.test_code) AS has_range,
          (SELECT min(x.band_order) FROM range_bands x
            WHERE x.lab_id = '{lab}' AND x.test = p.test_code
              AND floor(x.min_adult_age) <= p.age AND p.age < floor(x.max_adult_age)) AS band_order
        FROM {rows} p
      ) q
      LEFT JOIN range_bands b ON b.lab_id = '{lab}' AND b.band_order = q.band_order
    ) r
  )"""


def _local_date(x: str) -> str:
    parsed = f"""COALESCE(
      CASE WHEN regexp_matches({x}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}$')
           THEN CAST(try_strptime('20' || substr({x}, 7, 2) || '-' || substr({x}, 4, 2) || '-' || substr({x}, 1, 2), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_matches({x}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
           THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}$')
           THEN CAST(try_strptime({x}, '%d %b %Y') AS DATE) END,
      CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{2}}$')
           THEN CAST(try_strptime(regexp_replace({x}, '([0-9]{{2}})$', '20\\1'), '%d %b %Y') AS DATE) END)"""
    return f"(CASE WHEN {parsed} > {AS_OF} THEN CAST({parsed} - INTERVAL 100 YEAR AS DATE) ELSE {parsed} END)"


def _midnight(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} 00:00:00$') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d %H:%M:%S') AS DATE) END"
    )


LETTER_ROWS = f"""(
  SELECT 'lab_d' AS lab_id, source_file, line_no, file_modified, month, test_code, practice_id,
    age, sex, value, direction, result_category,
    CASE WHEN contains(COALESCE(requesting_organisation_desc, ''), 'Hospital') THEN 'dropped'
         WHEN age IS NULL THEN 'age'
         WHEN age < 18 THEN 'dropped'
         WHEN month IS NULL THEN 'date'
         WHEN {_outside('month')} THEN 'dropped'
         WHEN {_blank('practice_id')} THEN 'practice'
         WHEN {_blank('test_code')} THEN 'dropped'
         ELSE 'kept' END AS status
  FROM (
    SELECT f.*,
      TRY_CAST(NULLIF(regexp_extract(f.age_on_request, '^\\s*([0-9]+)y', 1), '') AS DOUBLE) AS age,
      date_trunc('month', COALESCE({_midnight('f.date_request_made')}, {_midnight('f.date_specimen_collected')},
                                   {_midnight('f.date_specimen_received')})) AS month,
      CASE WHEN l.code IS NOT NULL THEN l.target_code ELSE f.requesting_organisation_code END AS practice_id,
      f.test_performed AS test_code,
      {_value('f.test_result')} AS value,
      {_direction('f.test_result')} AS direction,
      CASE f.test_result_range WHEN 'H' THEN 1 WHEN 'L' THEN -1 WHEN 'N' THEN 0 ELSE 2 END AS result_category
    FROM letter_feed f
    LEFT JOIN (SELECT code, max(target_code) AS target_code FROM practice_links
               WHERE lab_id = 'lab_d' GROUP BY code) l
      ON f.requesting_organisation_code = l.code
  )
)"""

FLAG_ROWS = f"""(
  SELECT 'lab_a' AS lab_id, source_file, line_no, file_modified, month, test_code, practice_id,
    age, sex, value, direction, result_category,
    CASE WHEN {_blank('collected_datetime')} OR {_blank('patient_age')} THEN 'dropped'
         WHEN age IS NULL THEN 'age'
         WHEN age < 18 THEN 'dropped'
         WHEN month IS NULL THEN 'date'
         WHEN {_outside('month')} THEN 'dropped'
         WHEN {_blank('practice_id')} THEN 'practice'
         WHEN result_category IS NULL THEN 'dropped'
         ELSE 'kept' END AS status
  FROM (
    SELECT f.*, f.patient_sex AS sex, f.test_result_name AS test_code,
      TRY_CAST(NULLIF(regexp_extract(f.patient_age, '^\\s*([0-9]+)\\s*$', 1), '') AS DOUBLE) AS age,
      date_trunc('month', CASE WHEN regexp_matches(f.collected_datetime, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
                               THEN CAST(try_strptime(f.collected_datetime, '%d/%m/%Y') AS DATE) END) AS month,
      regexp_extract(f.submitter_name, '^.*[(]([A-Z][0-9]{{5}})[0-9]*[)]', 1) AS practice_id,
      {_value('f.test_result_value')} AS value,
      {_direction('f.test_result_value')} AS direction,
      CASE WHEN {_number('f.test_result_value')} IS NULL THEN 3
           WHEN {_blank('f.test_result')} THEN 2
           WHEN f.test_result IN ('High', 'High Critical') THEN 1
           WHEN f.test_result IN ('Low', 'Low Critical') THEN -1
           WHEN f.test_result = 'Normal' THEN 0 END AS result_category
    FROM flag_feed f
  )
)"""

CODED_BASE = f"""(
  SELECT *, date_diff('day', birth, day) / 365.0 AS age, date_trunc('month', day) AS month
  FROM (
    SELECT f.source_file, f.line_no, f.file_modified, f.test_order_date, f.patient_dob, f.specialty_code,
      f.practice_code AS practice_id, f.test_result_code AS test_code, f.patient_gender AS sex,
      CASE WHEN regexp_matches(f.test_order_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
           THEN CAST(try_strptime(f.test_order_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day,
      CASE WHEN regexp_matches(f.patient_dob, '^[0-9]{{1,2}}-[0-9]{{4}}$')
                AND TRY_CAST(split_part(f.patient_dob, '-', 1) AS INTEGER) BETWEEN 1 AND 12
           THEN make_date(TRY_CAST(split_part(f.patient_dob, '-', 2) AS INTEGER),
                          TRY_CAST(split_part(f.patient_dob, '-', 1) AS INTEGER), 1) END AS birth,
      {_value('f.test_result')} AS value,
      {_direction('f.test_result')} AS direction
    FROM coded_feed f WHERE f.member_index = 0
  )
)"""

CODED_ROWS = f"""(
  SELECT 'lab_b' AS lab_id, source_file, line_no, file_modified, month, test_code, practice_id,
    age, sex, value, direction, result_category, band_order,
    CASE WHEN {_blank('test_order_date')} OR {_blank('patient_dob')} THEN 'dropped'
         WHEN specialty_code IS NULL OR specialty_code NOT IN ('600', '180') THEN 'dropped'
         WHEN day IS NULL THEN 'date'
         WHEN birth IS NULL THEN 'birth'
         WHEN age < 18 THEN 'dropped'
         WHEN {_outside('month')} THEN 'dropped'
         WHEN {_blank('practice_id')} THEN 'practice'
         ELSE 'kept' END AS status
  FROM {_band_category(CODED_BASE, 'lab_b')}
)"""

INLINE_ROWS = f"""(
  SELECT 'lab_c' AS lab_id, source_file, line_no, file_modified, month, test_code, practice_id,
    age, sex, value, direction,
    CASE WHEN {_blank('reference_range')} THEN 2
         WHEN low IS NULL OR high IS NULL THEN 7
         WHEN value IS NULL THEN 3
         WHEN high = 0 THEN 7
         ELSE {_compare('value', 'direction', 'low', 'high')} END AS result_category,
    CASE WHEN {_blank('specimen_taken_date')} OR {_blank('patient_age')} THEN 'dropped'
         WHEN age IS NULL THEN 'age'
         WHEN age < 18 THEN 'dropped'
         WHEN month IS NULL THEN 'date'
         WHEN {_outside('month')} THEN 'dropped'
         WHEN {_blank('practice_id')} THEN 'practice'
         ELSE 'kept' END AS status
  FROM (
    SELECT f.*, CAST(NULL AS VARCHAR) AS sex,
      f.requestor_organisation_code AS practice_id, f.analyte_lab_code AS test_code,
      TRY_CAST(NULLIF(regexp_extract(f.patient_age, '^\\s*([0-9]+)\\s*$', 1), '') AS DOUBLE) AS age,
      date_trunc('month', CASE WHEN regexp_matches(f.specimen_taken_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                               THEN CAST(try_strptime(f.specimen_taken_date, '%Y-%m-%d') AS DATE) END) AS month,
      TRY_CAST(NULLIF(regexp_extract(f.reference_range, '^({NUM})[{{]({NUM})$', 1), '') AS DOUBLE) AS low,
      TRY_CAST(NULLIF(regexp_extract(f.reference_range, '^({NUM})[{{]({NUM})$', 2), '') AS DOUBLE) AS high,
      {_value('f.analyte_result_measurement')} AS value,
      {_direction('f.analyte_result_measurement')} AS direction
    FROM inline_feed f
  )
)"""

LOCAL_BASE = f"""(
  SELECT *, date_diff('day', birth, day) / 365.0 AS age, date_trunc('month', day) AS month
  FROM (
    SELECT f.source_file, f.line_no, f.file_modified, f.dob, f.date_collected, f.patient_category, f.sex,
      l.code AS link_code, l.target_code AS practice_id,
      CASE f.test_code WHEN 'HB2' THEN 'HB' WHEN 'KX' THEN 'K' WHEN 'ALT3' THEN 'ALT' WHEN 'CRP1' THEN 'CRP'
           WHEN 'TSH9' THEN 'TSH' WHEN 'GLUF' THEN 'GLU' WHEN 'FER2' THEN 'FER' ELSE f.test_code END AS test_code,
      {_local_date('f.dob')} AS birth,
      {_local_date('f.date_collected')} AS day,
      {_value('f.result')} AS value,
      {_direction('f.result')} AS direction
    FROM local_feed f
    LEFT JOIN (SELECT code, max(target_code) AS target_code FROM practice_links
               WHERE lab_id = 'lab_e' GROUP BY code) l
      ON f.source = l.code
  )
)"""

LOCAL_ROWS = f"""(
  SELECT 'lab_e' AS lab_id, source_file, line_no, file_modified, month, test_code, practice_id,
    age, sex, value, direction, result_category, band_order,
    CASE WHEN {_blank('dob')} OR {_blank('date_collected')} THEN 'dropped'
         WHEN patient_category IS NULL OR patient_category NOT IN ('GP', 'ZE') THEN 'dropped'
         WHEN link_code IS NULL OR {_blank('practice_id')} THEN 'dropped'
         WHEN birth IS NULL THEN 'birth'
         WHEN day IS NULL THEN 'date'
         WHEN age < 18 THEN 'dropped'
         WHEN {_outside('month')} THEN 'dropped'
         ELSE 'kept' END AS status
  FROM {_band_category(LOCAL_BASE, 'lab_e')}
)"""

ROW_COLUMNS = (
    "lab_id, source_file, line_no, file_modified, month, test_code, practice_id, "
    "age, sex, value, direction, result_category, status"
)
ALL_ROWS = f"""(
  SELECT {ROW_COLUMNS} FROM {FLAG_ROWS}
  UNION ALL SELECT {ROW_COLUMNS} FROM {CODED_ROWS}
  UNION ALL SELECT {ROW_COLUMNS} FROM {INLINE_ROWS}
  UNION ALL SELECT {ROW_COLUMNS} FROM {LETTER_ROWS}
  UNION ALL SELECT {ROW_COLUMNS} FROM {LOCAL_ROWS}
)"""

FACT_SELECT = (
    "SELECT lab_id, CAST(month AS DATE) AS month, test_code, practice_id, "
    "CAST(result_category AS INTEGER) AS result_category"
)


def _facts_of(rows: str) -> str:
    return f"{FACT_SELECT} FROM {rows} WHERE status = 'kept'"


INGEST_FLAG_FEED = _facts_of(FLAG_ROWS)
INGEST_CODED_FEED = _facts_of(CODED_ROWS)
INGEST_INLINE_FEED = _facts_of(INLINE_ROWS)
INGEST_LETTER_FEED = _facts_of(LETTER_ROWS)
INGEST_LOCAL_FEED = _facts_of(LOCAL_ROWS)
ALL_LAB_FACTS = _facts_of(ALL_ROWS)

REJECT_LOG = f"""SELECT lab_id, source_file, line_no, status AS reason FROM {ALL_ROWS}
WHERE status IN ('age', 'date', 'birth', 'practice')"""

PARSE_RESULT_TEXT = f"""SELECT raw, {_number('raw')} IS NOT NULL AS numeric,
  {_value('raw')} AS value, {_direction('raw')} AS direction
FROM (
  SELECT test_result AS raw FROM letter_feed
  UNION SELECT test_result_value FROM flag_feed
  UNION SELECT test_result FROM coded_feed
  UNION SELECT analyte_result_measurement FROM inline_feed
  UNION SELECT result FROM local_feed
) WHERE raw IS NOT NULL"""

ALIAS_DIMENSION_BODY = """(
  SELECT DISTINCT lab_id, alias, test_code FROM (
    SELECT l.lab_id, canonical_code AS alias, canonical_code AS test_code
      FROM test_codes, (VALUES ('lab_b'), ('lab_c'), ('lab_d'), ('lab_e')) l(lab_id)
      WHERE show_in_app
    UNION ALL SELECT 'lab_b', code_lab_b, canonical_code FROM test_codes WHERE show_in_app AND trim(code_lab_b) <> ''
    UNION ALL SELECT 'lab_c', code_lab_c, canonical_code FROM test_codes WHERE show_in_app AND trim(code_lab_c) <> ''
    UNION ALL SELECT 'lab_c', other_code_lab_c, canonical_code FROM test_codes WHERE show_in_app AND trim(other_code_lab_c) <> ''
    UNION ALL SELECT 'lab_d', code_lab_d, canonical_code FROM test_codes WHERE show_in_app AND trim(code_lab_d) <> ''
    UNION ALL SELECT 'lab_e', code_lab_e, canonical_code FROM test_codes WHERE show_in_app AND trim(code_lab_e) <> ''
  )
)"""
ALIAS_DIMENSION = f"SELECT * FROM {ALIAS_DIMENSION_BODY}"

PRACTICE_MONTHS_BODY = """(
  SELECT p.ccg AS ccg_id, p.code AS practice_id, p.name AS practice_name,
         s.date AS month, s.total_list_size
  FROM practices p LEFT JOIN list_sizes s ON p.code = s.row_id
  WHERE p.setting = 4
)"""
BUILD_PRACTICE_MONTHS = f"SELECT * FROM {PRACTICE_MONTHS_BODY}"

CANONICAL_FACTS = f"""(
  SELECT lab_id, month, test_code, practice_id, result_category FROM ({ALL_LAB_FACTS}) WHERE lab_id = 'lab_a'
  UNION ALL
  SELECT f.lab_id, f.month, a.test_code, f.practice_id, f.result_category
  FROM ({ALL_LAB_FACTS}) f JOIN {ALIAS_DIMENSION_BODY} a ON f.lab_id = a.lab_id AND f.test_code = a.alias
  WHERE f.lab_id <> 'lab_a'
)"""

SUPPRESSED_CELLS = f"""(
  SELECT *, CASE WHEN true_count < 6 THEN 3 ELSE true_count END AS count,
            CASE WHEN true_count < 6 THEN 2 ELSE 0 END AS error
  FROM (
    SELECT lab_id, month, test_code, practice_id, result_category, count(*) AS true_count
    FROM {CANONICAL_FACTS}
    GROUP BY ALL
  )
)"""

MONTH_TOTALS = f"""(
  SELECT lab_id, month, total, total / max(total) OVER (PARTITION BY lab_id) AS ratio,
         total > 0.05 * max(total) OVER (PARTITION BY lab_id) AS kept
  FROM (SELECT lab_id, month, sum(count) AS total FROM {SUPPRESSED_CELLS} GROUP BY ALL)
)"""

RELEASE_BODY = f"""(
  SELECT c.lab_id, c.month, c.test_code, c.practice_id, c.result_category,
         CAST(c.count AS BIGINT) AS count, CAST(c.error AS INTEGER) AS error,
         pm.ccg_id, pm.practice_name, pm.total_list_size
  FROM {SUPPRESSED_CELLS} c
  JOIN {MONTH_TOTALS} t ON c.lab_id = t.lab_id AND c.month = t.month AND t.kept
  JOIN {PRACTICE_MONTHS_BODY} pm ON c.practice_id = pm.practice_id AND c.month = pm.month
)"""
PUBLISH_RELEASE = f"SELECT * FROM {RELEASE_BODY}"

THIN_MONTH_REPORT = f"""SELECT lab_id, month, CAST(total AS BIGINT) AS total, CAST(ratio AS DOUBLE) AS ratio, kept
FROM {MONTH_TOTALS}"""

PRACTICE_TEST_RATES = f"""SELECT practice_id, month, test_code, max(ccg_id) AS ccg_id,
  max(practice_name) AS practice_name, sum(count) AS results, sum(error) AS error,
  sum(CASE WHEN result_category IN (-1, 1) THEN count ELSE 0 END) AS out_of_range,
  max(total_list_size) AS total_list_size,
  CASE WHEN max(total_list_size) IS NULL OR max(total_list_size) = 0 THEN NULL
       ELSE sum(count) * 1000.0 / max(total_list_size) END AS rate_per_1000
FROM {RELEASE_BODY} GROUP BY practice_id, month, test_code"""

CCG_MONTHLY_COUNTS = f"""SELECT ccg_id, month, test_code, result_category, sum(count) AS results,
  sum(error) AS error, count(DISTINCT practice_id) AS practices
FROM {RELEASE_BODY} GROUP BY ALL"""

CHECK_UNIQUE_CODES = f"""
SELECT 'code' AS kind, canonical_code AS value, count(*) AS n FROM test_codes
  WHERE show_in_app AND canonical_code IS NOT NULL GROUP BY canonical_code HAVING count(*) > 1
UNION ALL
SELECT 'name', testname, count(*) FROM test_codes
  WHERE show_in_app AND testname IS NOT NULL GROUP BY testname HAVING count(*) > 1
UNION ALL
SELECT 'alias', lab_id || ':' || alias, count(DISTINCT test_code) FROM {ALIAS_DIMENSION_BODY}
  GROUP BY lab_id, alias HAVING count(DISTINCT test_code) > 1"""


KEPT_ROWS = f"(SELECT * FROM {ALL_ROWS} WHERE status = 'kept')"
LINE_COUNTS = """(
  SELECT 'lab_a' AS lab_id, source_file, count(*) AS n, max(file_modified) AS file_modified FROM flag_feed GROUP BY source_file
  UNION ALL SELECT 'lab_b', source_file, count(*), max(file_modified) FROM coded_feed WHERE member_index = 0 GROUP BY source_file
  UNION ALL SELECT 'lab_c', source_file, count(*), max(file_modified) FROM inline_feed GROUP BY source_file
  UNION ALL SELECT 'lab_d', source_file, count(*), max(file_modified) FROM letter_feed GROUP BY source_file
  UNION ALL SELECT 'lab_e', source_file, count(*), max(file_modified) FROM local_feed GROUP BY source_file
)"""

MAIN_MONTHS = f"""(
  SELECT lab_id, source_file, month AS main_month, n, total FROM (
    SELECT lab_id, source_file, month, n, sum(n) OVER (PARTITION BY lab_id, source_file) AS total,
           row_number() OVER (PARTITION BY lab_id, source_file ORDER BY n DESC, month) AS rk
    FROM (SELECT lab_id, source_file, month, count(*) AS n FROM {KEPT_ROWS} GROUP BY ALL)
  ) WHERE rk = 1
)"""
DOMINANT_MONTH_PER_FILE = f"SELECT lab_id, source_file, CAST(main_month AS DATE) AS main_month, n, total FROM {MAIN_MONTHS}"

INGEST_AUDIT = f"""SELECT l.lab_id, l.source_file, l.file_modified, l.n AS rows_read,
  COALESCE(k.kept, 0) AS rows_kept, COALESCE(r.rejected, 0) AS rows_rejected,
  l.n - COALESCE(k.kept, 0) - COALESCE(r.rejected, 0) AS rows_dropped, CAST(m.main_month AS DATE) AS main_month
FROM {LINE_COUNTS} l
LEFT JOIN (SELECT lab_id, source_file, count(*) AS kept FROM {KEPT_ROWS} GROUP BY ALL) k USING (lab_id, source_file)
LEFT JOIN (SELECT lab_id, source_file, count(*) AS rejected FROM ({REJECT_LOG}) GROUP BY ALL) r USING (lab_id, source_file)
LEFT JOIN {MAIN_MONTHS} m USING (lab_id, source_file)"""

REJECTION_SUMMARY = f"""SELECT r.lab_id, r.source_file, r.reason, count(*) AS rejected, max(l.n) AS read,
  count(*) / max(l.n) AS share
FROM ({REJECT_LOG}) r JOIN {LINE_COUNTS} l USING (lab_id, source_file) GROUP BY ALL"""

LATE_ARRIVAL_PROFILE = f"""SELECT k.lab_id,
  CAST((year(m.main_month) * 12 + month(m.main_month)) - (year(k.month) * 12 + month(k.month)) AS INTEGER) AS lag,
  count(*) AS results
FROM {KEPT_ROWS} k JOIN {MAIN_MONTHS} m USING (lab_id, source_file) GROUP BY ALL"""

CENSORED_RESULT_SHARE = f"""SELECT lab_id, test_code, count(*) AS results,
  count(*) FILTER (WHERE direction = '<') AS below, count(*) FILTER (WHERE direction = '>') AS above,
  count(*) FILTER (WHERE value IS NULL) AS non_numeric
FROM {KEPT_ROWS} GROUP BY ALL"""

RESULT_VALUE_SUMMARY = f"""SELECT lab_id, test_code, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
  avg(value) AS mean_value, stddev_samp(value) AS sd_value
FROM {KEPT_ROWS} WHERE value IS NOT NULL GROUP BY ALL"""

UNMAPPED_TEST_CODES = f"""SELECT f.lab_id, f.test_code, count(*) AS results, count(DISTINCT f.month) AS months
FROM ({ALL_LAB_FACTS}) f
WHERE f.lab_id <> 'lab_a'
  AND NOT EXISTS (SELECT 1 FROM {ALIAS_DIMENSION_BODY} a WHERE a.lab_id = f.lab_id AND a.alias = f.test_code)
GROUP BY ALL"""

SUGGEST_CODE_MAPPINGS = f"""WITH pairs AS (
  SELECT u.*, c.canonical_code AS candidate, levenshtein(upper(trim(u.test_code)), upper(trim(c.canonical_code))) AS distance
  FROM ({UNMAPPED_TEST_CODES}) u, (SELECT DISTINCT canonical_code FROM test_codes WHERE show_in_app) c
  WHERE u.test_code IS NOT NULL
)
SELECT p.lab_id, p.test_code, p.candidate, CAST(p.distance AS INTEGER) AS distance, p.results,
  (SELECT median(value) FROM {KEPT_ROWS} k WHERE k.lab_id = p.lab_id AND k.test_code = p.test_code) AS code_median,
  (SELECT median(value) FROM {KEPT_ROWS} k JOIN {ALIAS_DIMENSION_BODY} a ON k.lab_id = a.lab_id AND k.test_code = a.alias
   WHERE a.test_code = p.candidate) AS candidate_median
FROM pairs p WHERE p.distance = (SELECT min(q.distance) FROM pairs q WHERE q.lab_id = p.lab_id AND q.test_code = p.test_code)"""

SUGGEST_PRACTICE_LINKS = r"""WITH sent AS (
  SELECT requesting_organisation_code AS code, lower(trim(regexp_replace(requesting_organisation_desc, '\s+', ' ', 'g'))) AS name
  FROM letter_feed
  WHERE requesting_organisation_code <> '' AND (requesting_organisation_desc IS NULL OR NOT contains(requesting_organisation_desc, 'Hospital'))
    AND requesting_organisation_code NOT IN (SELECT code FROM practices)
    AND requesting_organisation_code NOT IN (SELECT code FROM practice_links WHERE lab_id = 'lab_d' AND target_code <> '' AND code IS NOT NULL)
), hits AS (
  SELECT s.code, p.code AS practice_id, count(*) AS named
  FROM sent s JOIN practices p ON p.setting = 4 AND s.name <> '' AND s.name = lower(trim(regexp_replace(p.name, '\s+', ' ', 'g'))) GROUP BY ALL
)
SELECT s.code, h.practice_id, s.results, coalesce(h.named, 0) AS named, coalesce(h.named, 0) / s.results AS share
FROM (SELECT code, count(*) AS results FROM sent GROUP BY code) s LEFT JOIN hits h ON s.code = h.code"""

TRIMMED_CELLS = f"""(
  SELECT c.* FROM {SUPPRESSED_CELLS} c JOIN {MONTH_TOTALS} t ON c.lab_id = t.lab_id AND c.month = t.month AND t.kept
)"""

UNKNOWN_PRACTICES = f"""SELECT c.lab_id, c.practice_id, count(*) AS cells, sum(c.count) AS results,
  CASE WHEN max(CASE WHEN pm.practice_id IS NULL THEN 0 ELSE 1 END) = 1 THEN 'no_month' ELSE 'no_practice' END AS reason
FROM {TRIMMED_CELLS} c
LEFT JOIN (SELECT DISTINCT practice_id FROM {PRACTICE_MONTHS_BODY}) pm ON c.practice_id = pm.practice_id
WHERE NOT EXISTS (SELECT 1 FROM {PRACTICE_MONTHS_BODY} x WHERE x.practice_id = c.practice_id AND x.month = c.month)
GROUP BY ALL"""

LIST_SIZE_GAPS = f"""SELECT c.practice_id, c.month, count(*) AS cells, sum(c.count) AS results
FROM {TRIMMED_CELLS} c
WHERE c.practice_id IN (SELECT code FROM practices WHERE setting = 4)
  AND NOT EXISTS (SELECT 1 FROM list_sizes s WHERE s.row_id = c.practice_id AND s.date = c.month)
GROUP BY ALL"""

SUPPRESSION_IMPACT = f"""SELECT c.lab_id, c.month, count(*) AS cells, count(*) FILTER (WHERE c.true_count < 6) AS suppressed_cells,
  sum(c.true_count) AS true_total, sum(c.count) AS published_total, sum(c.error) AS max_error
FROM {TRIMMED_CELLS} c
WHERE EXISTS (SELECT 1 FROM {PRACTICE_MONTHS_BODY} x WHERE x.practice_id = c.practice_id AND x.month = c.month)
GROUP BY ALL"""

LABEL_CATEGORIES = f"""SELECT lab_id, month, test_code, practice_id, result_category, count, error,
  CASE result_category WHEN -1 THEN 'Under range' WHEN 0 THEN 'Within range' WHEN 1 THEN 'Over range'
    WHEN 2 THEN 'No ref range' WHEN 3 THEN 'Non-numeric result' WHEN 4 THEN 'Unknown sex'
    WHEN 5 THEN 'Insufficient data' WHEN 6 THEN 'Underage for ref range' WHEN 7 THEN 'Invalid ref range' END AS category_name
FROM {RELEASE_BODY}"""

ERROR_SHARE_REPORT = f"""SELECT lab_id, test_code, result_category, share FROM (
  SELECT lab_id, test_code, result_category,
    count(*) / sum(count(*)) OVER (PARTITION BY lab_id, test_code) AS share
  FROM {RELEASE_BODY} GROUP BY lab_id, test_code, result_category
) WHERE result_category > 1 AND share > 0.1"""

TEST_COVERAGE_BY_LAB = f"""SELECT lab_id, test_code, min(month) AS first_month, max(month) AS last_month,
  count(DISTINCT month) AS months, sum(count) AS results FROM {RELEASE_BODY} GROUP BY ALL"""

TOP_TESTS_PER_PRACTICE = f"""SELECT practice_id, CAST(rk AS INTEGER) AS rank, test_code, results FROM (
  SELECT practice_id, test_code, sum(count) AS results,
    row_number() OVER (PARTITION BY practice_id ORDER BY sum(count) DESC, test_code COLLATE C) AS rk
  FROM {RELEASE_BODY} GROUP BY practice_id, test_code
) WHERE rk <= 5"""

FIRST_ORDER_MONTH = f"""SELECT practice_id, test_code, min(month) AS first_month, max(month) AS last_month,
  count(DISTINCT month) AS months FROM {RELEASE_BODY} GROUP BY ALL"""

SEASONAL_TEST_PROFILE = f"""SELECT test_code, CAST(month(month) AS INTEGER) AS month_of_year, count(*) AS years,
  avg(total) AS mean_results
FROM (SELECT test_code, month, sum(count) AS total FROM {RELEASE_BODY} GROUP BY ALL) GROUP BY ALL"""

YEAR_OVER_YEAR_CHANGE = f"""WITH y AS (
  SELECT ccg_id, test_code, CAST(year(month) AS INTEGER) AS year, sum(count) AS results FROM {RELEASE_BODY} GROUP BY ALL
)
SELECT a.ccg_id, a.test_code, a.year, a.results, b.results AS prev_results,
  CASE WHEN b.results IS NULL OR b.results = 0 THEN NULL ELSE a.results / b.results - 1 END AS change
FROM y a LEFT JOIN y b ON a.ccg_id IS NOT DISTINCT FROM b.ccg_id AND a.test_code IS NOT DISTINCT FROM b.test_code AND b.year = a.year - 1"""

LAB_PRACTICE_OVERLAP = f"""SELECT practice_id, month, count(DISTINCT lab_id) AS labs,
  list_sort(list(DISTINCT lab_id)) AS lab_ids, sum(count) AS results
FROM {RELEASE_BODY} GROUP BY ALL HAVING count(DISTINCT lab_id) >= 2"""

CATEGORY_MIX_BY_LAB_TEST = f"""SELECT lab_id, test_code, result_category, count(*) AS results,
  count(*) / sum(count(*)) OVER (PARTITION BY lab_id, test_code) AS share
FROM {CANONICAL_FACTS} GROUP BY lab_id, test_code, result_category"""

RATES_BODY = f"({PRACTICE_TEST_RATES})"

PRACTICE_RATE_DECILES = f"""SELECT test_code, month, CAST(i * 10 AS INTEGER) AS decile, q[i] AS value, practices
FROM (
  SELECT test_code, month, count(*) AS practices,
    quantile_cont(rate_per_1000, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
  FROM {RATES_BODY} WHERE rate_per_1000 IS NOT NULL GROUP BY test_code, month
), (SELECT unnest(range(1, 10)) AS i)"""

OUTLIER_PRACTICES = f"""SELECT test_code, month, practice_id, rate_per_1000, mean_rate,
  (rate_per_1000 - mean_rate) / sd AS z
FROM (
  SELECT *, avg(rate_per_1000) OVER g AS mean_rate, stddev_pop(rate_per_1000) OVER g AS sd, count(*) OVER g AS n
  FROM {RATES_BODY} WHERE rate_per_1000 IS NOT NULL
  WINDOW g AS (PARTITION BY test_code, month)
) WHERE n >= 10 AND sd > 0 AND abs((rate_per_1000 - mean_rate) / sd) > 3"""

ROLLING_12_MONTH_RATES = f"""SELECT a.practice_id, a.month, a.test_code, sum(b.results) AS results_12m,
  CAST(count(*) AS INTEGER) AS months_present,
  CASE WHEN a.total_list_size IS NULL OR a.total_list_size = 0 THEN NULL
       ELSE sum(b.results) * 1000.0 / a.total_list_size END AS rate_12m
FROM {RATES_BODY} a JOIN {RATES_BODY} b
  ON a.practice_id = b.practice_id AND a.test_code IS NOT DISTINCT FROM b.test_code
 AND b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month
GROUP BY a.practice_id, a.month, a.test_code, a.total_list_size"""

PRACTICE_RANK_WITHIN_CCG = f"""SELECT ccg_id, test_code, month, practice_id, rate_per_1000,
  CAST(dense_rank() OVER (PARTITION BY ccg_id, test_code, month ORDER BY rate_per_1000 DESC) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY ccg_id, test_code, month) AS practices
FROM {RATES_BODY} WHERE rate_per_1000 IS NOT NULL"""

PSEUDONYMISE_PRACTICES = f"""WITH ids AS (
  SELECT practice_id, CAST(row_number() OVER (ORDER BY practice_id COLLATE C) - 1 AS VARCHAR) AS n
  FROM (SELECT DISTINCT practice_id FROM {RELEASE_BODY})
)
SELECT r.lab_id, r.month, r.test_code, ids.n AS practice_id, r.result_category, r.count, r.error, r.ccg_id,
  ids.n || ' SURGERY' AS practice_name, r.total_list_size
FROM {RELEASE_BODY} r JOIN ids USING (practice_id)"""

RANGE_LAB_ROWS = f"""(SELECT * FROM {CODED_ROWS} UNION ALL SELECT * FROM {LOCAL_ROWS})"""

CLASSIFY_BY_RANGE_TABLE = f"""SELECT DISTINCT lab_id, test_code, age, sex, value, direction,
  CAST(result_category AS INTEGER) AS result_category
FROM {RANGE_LAB_ROWS} WHERE status = 'kept'"""

PENDING_FILES = """SELECT lab_id, source_file, max(file_modified) AS file_modified, count(*) AS rows FROM (
  SELECT 'lab_a' AS lab_id, source_file, file_modified FROM flag_feed
  UNION ALL SELECT 'lab_b', source_file, file_modified FROM coded_feed
  UNION ALL SELECT 'lab_c', source_file, file_modified FROM inline_feed
  UNION ALL SELECT 'lab_d', source_file, file_modified FROM letter_feed
  UNION ALL SELECT 'lab_e', source_file, file_modified FROM local_feed
) WHERE file_modified > TIMESTAMP '2025-07-01 00:00:00' GROUP BY ALL"""

UNMAPPED_LOCAL_SOURCES = """SELECT f.source, count(*) AS rows,
  CASE WHEN max(l.code) IS NULL THEN 'no_link' ELSE 'empty_target' END AS reason
FROM local_feed f
LEFT JOIN (SELECT code, bool_or(COALESCE(target_code, '') <> '') AS has_target FROM practice_links
           WHERE lab_id = 'lab_e' GROUP BY code) l ON f.source = l.code
WHERE f.patient_category IN ('GP', 'ZE') AND COALESCE(f.dob, '') <> '' AND COALESCE(f.date_collected, '') <> ''
  AND NOT COALESCE(l.has_target, false)
GROUP BY f.source"""

REFRESH_TEST_CODES = """SELECT canonical_code, testname, code_lab_b, code_lab_c, other_code_lab_c, code_lab_d, code_lab_e
FROM test_codes WHERE show_in_app"""

OVERLAPPING_RANGE_BANDS = """SELECT a.lab_id, a.test, a.band_order AS first_band, b.band_order AS second_band,
  CAST(greatest(floor(a.min_adult_age), floor(b.min_adult_age)) AS INTEGER) AS overlap_from,
  CAST(least(floor(a.max_adult_age), floor(b.max_adult_age)) - 1 AS INTEGER) AS overlap_to
FROM range_bands a JOIN range_bands b ON a.lab_id = b.lab_id AND a.test = b.test AND a.band_order < b.band_order
WHERE greatest(floor(a.min_adult_age), floor(b.min_adult_age)) <= least(floor(a.max_adult_age), floor(b.max_adult_age)) - 1"""

RANGE_BAND_GAPS = """WITH ages AS (SELECT unnest(range(18, 120)) AS age),
uncovered AS (
  SELECT t.lab_id, t.test, a.age FROM (SELECT DISTINCT lab_id, test FROM range_bands) t, ages a
  WHERE NOT EXISTS (SELECT 1 FROM range_bands b WHERE b.lab_id = t.lab_id AND b.test = t.test
                      AND floor(b.min_adult_age) <= a.age AND a.age < floor(b.max_adult_age))
)
SELECT lab_id, test, CAST(min(age) AS INTEGER) AS gap_from, CAST(max(age) AS INTEGER) AS gap_to FROM (
  SELECT *, age - row_number() OVER (PARTITION BY lab_id, test ORDER BY age) AS grp FROM uncovered
) GROUP BY lab_id, test, grp"""

CHECK_MONTH_DOMAIN = f"""SELECT lab_id, CAST(month AS DATE) AS month, count(*) AS n FROM (
  {ALL_ROWS.replace(_outside('month'), 'FALSE')}
) WHERE status = 'kept' AND (month IS NULL OR {_outside('month')}) GROUP BY ALL"""

LATEST_VERSIONS = """(
  SELECT * FROM (
    SELECT test_format_code AS test, COALESCE(sex, 'B') AS sex, COALESCE(age, 120.0) AS age,
      flag_range_low AS low, flag_range_high AS high,
      rank() OVER (PARTITION BY test_format_code, COALESCE(sex, 'B'), COALESCE(age, 120.0)
                   ORDER BY COALESCE(date_valid_from, DATE '1901-01-01') DESC) AS rk
    FROM range_versions
    WHERE active_range AND (age_units IS NULL OR age_units = 'Y') AND conditional_code IS NULL
  ) WHERE rk = 1
)"""

CHECK_RANGE_CONFLICTS = f"""SELECT test, age, sex, count(DISTINCT low) AS n_low, count(DISTINCT high) AS n_high
FROM {LATEST_VERSIONS} GROUP BY ALL HAVING count(DISTINCT low) > 1 OR count(DISTINCT high) > 1"""

BUILD_RANGES_FROM_VERSIONS = f"""WITH wide AS (
  SELECT test, age,
    COALESCE(max(low) FILTER (WHERE sex = 'F'), max(low) FILTER (WHERE sex = 'B')) AS low_f,
    COALESCE(max(high) FILTER (WHERE sex = 'F'), max(high) FILTER (WHERE sex = 'B')) AS high_f,
    COALESCE(max(low) FILTER (WHERE sex = 'M'), max(low) FILTER (WHERE sex = 'B')) AS low_m,
    COALESCE(max(high) FILTER (WHERE sex = 'M'), max(high) FILTER (WHERE sex = 'B')) AS high_m
  FROM {LATEST_VERSIONS} GROUP BY test, age
),
per_sex AS (
  SELECT test, age, 'F' AS sex, low_f AS low, high_f AS high FROM wide WHERE low_f IS NOT NULL OR high_f IS NOT NULL
  UNION ALL
  SELECT test, age, 'M', low_m, high_m FROM wide WHERE low_m IS NOT NULL OR high_m IS NOT NULL
),
banded AS (
  SELECT test, sex, low, high, age AS max_adult_age,
    CASE WHEN count(*) OVER (PARTITION BY test, sex) = 1 THEN 0.0
         ELSE lag(age) OVER (PARTITION BY test, sex ORDER BY age) END AS min_adult_age
  FROM per_sex
)
SELECT test, min_adult_age, max_adult_age,
  max(low) FILTER (WHERE sex = 'F') AS low_f, max(low) FILTER (WHERE sex = 'M') AS low_m,
  max(high) FILTER (WHERE sex = 'F') AS high_f, max(high) FILTER (WHERE sex = 'M') AS high_m
FROM banded WHERE min_adult_age IS NOT NULL AND max_adult_age > 18
GROUP BY test, min_adult_age, max_adult_age"""

BUILD_RANGES_FROM_SHEETS = f"""WITH rows AS (
  SELECT code AS test, name, trim(sex) AS sex,
    CASE WHEN age = 'All' THEN 0.0 WHEN age = '8+ years' THEN 8.0
         WHEN suffix(age, '+ years') AND TRY_CAST(substr(age, 1, 2) AS INTEGER) BETWEEN 15 AND 20
           THEN CAST(substr(age, 1, 2) AS DOUBLE) END AS min_adult_age,
    TRY_CAST(NULLIF(regexp_extract(low, '^({NUM})$', 1), '') AS DOUBLE) AS low,
    TRY_CAST(NULLIF(regexp_extract(high, '^({NUM})$', 1), '') AS DOUBLE) AS high
  FROM range_sheets
)
SELECT test, name, min_adult_age, 120.0 AS max_adult_age,
  COALESCE(max(low) FILTER (WHERE sex = 'F'), max(low) FILTER (WHERE sex = 'B')) AS low_f,
  COALESCE(max(low) FILTER (WHERE sex = 'M'), max(low) FILTER (WHERE sex = 'B')) AS low_m,
  COALESCE(max(high) FILTER (WHERE sex = 'F'), max(high) FILTER (WHERE sex = 'B')) AS high_f,
  COALESCE(max(high) FILTER (WHERE sex = 'M'), max(high) FILTER (WHERE sex = 'B')) AS high_m
FROM rows WHERE min_adult_age IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL
GROUP BY test, name, min_adult_age"""

def _feed_columns(table: str, exclude: tuple[str, ...]) -> list[str]:
    from labtally.sources.tables import SCHEMAS

    return [f.name for f in SCHEMAS[table].fields if f.name not in exclude]


FEEDS_BY_LAB = (
    ("lab_a", "flag_feed"),
    ("lab_b", "coded_feed"),
    ("lab_c", "inline_feed"),
    ("lab_d", "letter_feed"),
    ("lab_e", "local_feed"),
)


def _repeated_lines(lab: str, table: str) -> str:
    cols = ", ".join(_feed_columns(table, ("line_no",)))
    return (
        f"SELECT '{lab}' AS lab_id, source_file, sum(c) AS lines, sum(c) - count(*) AS repeats "
        f"FROM (SELECT {cols}, count(*) AS c FROM {table} GROUP BY {cols}) "
        f"GROUP BY source_file HAVING sum(c) - count(*) > 0"
    )


REPEATED_RESULT_LINES = "\nUNION ALL\n".join(_repeated_lines(lab, t) for lab, t in FEEDS_BY_LAB)


def _duplicate_files(lab: str, table: str) -> str:
    cols = _feed_columns(table, ("source_file", "file_modified"))
    listed = ", ".join(cols)
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in cols)
    return f"""SELECT '{lab}' AS lab_id, m.f1 AS first_file, m.f2 AS second_file, n1.rows FROM (
    SELECT a.source_file AS f1, b.source_file AS f2, count(*) AS matched
    FROM (SELECT source_file, {listed}, count(*) AS c FROM {table} GROUP BY ALL) a
    JOIN (SELECT source_file, {listed}, count(*) AS c FROM {table} GROUP BY ALL) b
      ON a.source_file < b.source_file AND a.c = b.c AND {same}
    GROUP BY 1, 2
  ) m
  JOIN (SELECT source_file, count(*) AS groups, sum(c) AS rows
        FROM (SELECT source_file, {listed}, count(*) AS c FROM {table} GROUP BY ALL) GROUP BY 1) n1
    ON n1.source_file = m.f1
  JOIN (SELECT source_file, count(*) AS groups, sum(c) AS rows
        FROM (SELECT source_file, {listed}, count(*) AS c FROM {table} GROUP BY ALL) GROUP BY 1) n2
    ON n2.source_file = m.f2
  WHERE m.matched = n1.groups AND m.matched = n2.groups"""


DUPLICATE_DELIVERIES = "\nUNION ALL\n".join(_duplicate_files(lab, t) for lab, t in FEEDS_BY_LAB)


CELL_COUNTS = f"""SELECT lab_id, month, test_code, practice_id, result_category, count(*) AS results
FROM {CANONICAL_FACTS} GROUP BY ALL"""

BAND_USAGE = f"""SELECT lab_id, band_order, CAST(result_category AS INTEGER) AS result_category, count(*) AS results
FROM {RANGE_LAB_ROWS}
WHERE status = 'kept' AND value IS NOT NULL AND band_order IS NOT NULL
GROUP BY ALL"""

CHECK_DOUBLE_LOAD = f"""WITH f AS (SELECT lab_id, source_file, month, file_modified FROM {KEPT_ROWS}),
h AS (SELECT * FROM f WHERE file_modified <= TIMESTAMP '2025-12-31 00:00:00'),
b AS (SELECT * FROM f WHERE file_modified > TIMESTAMP '2025-12-31 00:00:00'),
c AS (SELECT lab_id, source_file, month, count(*) AS n FROM h GROUP BY ALL),
m AS (SELECT lab_id, source_file, arg_max(month, n * 100000 - date_diff('day', DATE '1900-01-01', CAST(month AS DATE))) AS month FROM c GROUP BY ALL),
l AS (SELECT lab_id, CAST(max(month) AS DATE) AS latest_month FROM m GROUP BY lab_id),
t AS (SELECT l.lab_id, l.latest_month,
  (SELECT count(*) FROM h WHERE h.lab_id = l.lab_id AND h.month = l.latest_month) AS old,
  (SELECT count(*) FROM b WHERE b.lab_id = l.lab_id AND b.month = l.latest_month) AS new
  FROM l)
SELECT lab_id, latest_month, old, new, new * 5 >= old AS failed FROM t"""
