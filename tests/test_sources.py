"""Original deliveries: decoding, faults and feed tables.  All files here are made up for the tests."""

import csv
import datetime as dt
import io
import os
import tempfile
import zipfile

from labtally.sources import deliveries, files

ARRIVED = dt.datetime(2024, 2, 3, 4, 5)
FLAG = deliveries.COLUMNS["lab_a"]
CODED = deliveries.COLUMNS["lab_b"]
LETTER = deliveries.COLUMNS["lab_d"]
LOCAL = deliveries.COLUMNS["lab_e"]


def csv_bytes(rows, encoding="utf-8"):
    text = io.StringIO()
    csv.writer(text).writerows(rows)
    return text.getvalue().encode(encoding)


def zip_bytes(**members):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("folder/", "")
        for name, content in members.items():
            archive.writestr(f"{name}.csv", content)
    return data.getvalue()


NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook_bytes(*sheets, active=0, shared=(), about=""):
    """A workbook whose sheets are given as the cells' XML, row by row.  Style 1 is a date, style 2 a share."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        tabs = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="r{i}"/>' for i in range(len(sheets)))
        book = f'{about}<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{tabs}</sheets>'
        archive.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{LINKS}">{book}</workbook>')
        links = "".join(f'<Relationship Id="r{i}" Type="x" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets)))
        archive.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{LINKS.replace("officeDocument", "package")}">{links}</Relationships>')
        for i, rows in enumerate(sheets):
            body = "".join(f"<row>{row}</row>" for row in rows)
            archive.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
        archive.writestr("xl/sharedStrings.xml", f"<sst {NS}>{''.join(f'<si>{s}</si>' for s in shared)}</sst>")
        formats = '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/><numFmt numFmtId="165" formatCode="0.0&quot; days&quot;"/></numFmts>'
        styles = '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
        archive.writestr("xl/styles.xml", f"<styleSheet {NS}>{formats}{styles}</styleSheet>")
    return data.getvalue()


def text(*values):
    return "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values)


def read(spark, *files):
    """Rows as (file, member, index, line, fields) and files as {file: (rows, problem)}."""
    given = spark.createDataFrame([(*f, ARRIVED) for f in files], "lab_id string, source_file string, content binary, file_modified timestamp")
    out = deliveries.decode_files(given).collect()
    rows = sorted((r.source_file, r.member, r.member_index, r.line_no, r.fields) for r in out if r.line_no is not None)
    return rows, {r.source_file: (r.rows_read, r.problem) for r in out if r.line_no is None}


def test_csv_text_stays_as_delivered(spark):
    order = ["comments", *reversed(FLAG)]
    full = ["x", " 3/1/2024", "M", "45", "High", "", "<4, see\r\nnote", 'a "b"', "Élm (A12345)", "S1 "]
    content = csv_bytes([order, full, [], full[:4], [""] * 10, ["only a comment"], full])
    rows, found = read(spark, ("lab_a", "f.csv", b"\xef\xbb\xbf" + content))
    whole = [v or None for v in reversed(full[1:])]
    assert [r[3] for r in rows] == [1, 2, 3] and found == {"f.csv": (3, None)}
    assert rows[0][4] == rows[2][4] == whole
    assert rows[1][4] == [None] * 6 + ["45", "M", " 3/1/2024"]


def test_archives_count_every_member(spark):
    one, two = csv_bytes([CODED, [f"a{i}" for i in CODED]]), csv_bytes([CODED[::-1], ["5 µmol", *"1234567"]], "ISO-8859-1")
    rows, found = read(spark, ("lab_b", "f.zip", zip_bytes(first=one, second=two)))
    assert [r[1:4] for r in rows] == [("first.csv", 0, 1), ("second.csv", 1, 2)]
    assert rows[1][4] == [*"7654321", "5 µmol"] and found == {"f.zip": (2, None)}


def test_faulty_files_give_no_rows_and_harm_no_other(spark):
    good = csv_bytes([CODED, ["x"] * 8])
    many = csv_bytes([CODED, *[[f"{i}" * 9] * 8 for i in range(20_000)]])
    broken = bytearray(zip_bytes(first=good, second=many))
    broken[len(broken) // 2] ^= 255  # damages the second member only
    short = csv_bytes([CODED[1:], ["x"] * 7])
    rows, found = read(
        spark,
        ("lab_b", "broken.zip", bytes(broken)), ("lab_b", "cut.zip", zip_bytes(first=good)[:90]), ("lab_b", "short.zip", zip_bytes(first=good, second=short)),
        ("lab_b", "none.zip", zip_bytes()), ("lab_a", "bytes.csv", b"\xff" + csv_bytes([FLAG])), ("lab_a", "null.csv", None),
        ("lab_z", "z.csv", good), ("lab_b", "good.zip", zip_bytes(first=good)), ("lab_a", "header.csv", csv_bytes([FLAG])),
    )
    assert [r[0] for r in rows] == ["good.zip"]
    assert found.pop("good.zip") == (1, None) and found.pop("header.csv") == (0, None)
    assert {n for n, _ in found.values()} == {0} and all(problem for _, problem in found.values())
    assert found["short.zip"][1] == f"lacks columns: {CODED[0]}" and found["z.csv"][1] == "unknown laboratory"


def test_workbook_cells(spark):
    cells = (
        '<c r="A9" t="s"><v>0</v></c><c r="C9" s="1"><v>45108</v></c><c r="D9" s="1"><v>45108.75</v></c><c r="E9"><v>13.500000000000001</v></c>'
        '<c r="F9"><v>5.0</v></c><c r="G9"><v>1.2E-5</v></c><c r="H9" t="str"><v>12y</v></c><c r="I9" t="b"><v>1</v></c><c r="J9" s="2"><v>3</v></c><c r="L9"/>'
    )
    shared = ["<r><t>L</t></r><r><t> 1</t></r><rPh><t>el</t></rPh>"]
    content = workbook_bytes([text("notes")], [text(*LETTER), "", cells, text("", ""), text("L2")], active=1, shared=shared)
    rows, found = read(spark, ("lab_d", "w.xlsx", content))
    assert rows[0][4] == ["L 1", None, "2023-07-01 00:00:00", "2023-07-01 18:00:00", "13.5", "5", "0.000012", "12y", "TRUE", "3", None, None, None]
    assert [(r[3], r[4][0]) for r in rows] == [(1, "L 1"), (2, "L2")] and found == {"w.xlsx": (2, None)}


def test_workbook_by_position_and_other_calendar(spark):
    content = workbook_bytes(["", text("E1") + '<c r="B1" s="1"><v>1</v></c><c r="P1"><v>7</v></c>'], about='<workbookPr date1904="1"/>')
    rows, _ = read(spark, ("lab_e", "w", content))
    assert rows == [("w", None, None, 1, ["E1", "1904-01-02 00:00:00", *[None] * 13])] and len(LOCAL) == 15


def test_feed_tables_from_a_folder(spark, tmp_path):
    (tmp_path / "in" / "2024").mkdir(parents=True)
    (tmp_path / "in" / "2024" / "a.csv").write_bytes(csv_bytes([FLAG, list("abcdefghi")]))
    (tmp_path / "in" / "b.csv").write_bytes(b"no,columns")
    decoded = deliveries.decode_files(deliveries.files_in(spark, str(tmp_path / "in"), "lab_a", "*.csv"))
    deliveries.write_feed_tables(decoded, str(tmp_path / "out"))
    table = spark.read.parquet(str(tmp_path / "out" / "flag_feed.parquet"))
    assert table.columns == [f.name for f in deliveries.SCHEMAS["flag_feed"]]
    row = table.first()
    assert table.count() == 1 and "".join(row[:9]) == "abcdefghi" and row.line_no == 1 and row.source_file.endswith("2024/a.csv")
    assert spark.read.parquet(str(tmp_path / "out" / "letter_feed.parquet")).count() == 0
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_files")).collect()
    assert [(r.source_file[-5:], r.rows_read) for r in rejected] == [("b.csv", 0)] and rejected[0].problem.startswith("lacks columns")
    assert sorted(os.listdir(tmp_path / "in")) == ["2024", "b.csv"]


def test_release_writer_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="labtally-out-")
    df = spark.createDataFrame([("lab_a", dt.date(2024, 1, 1), "K", 6)], "lab_id string, month date, test_code string, count long")
    files.write_release_csv(df, os.path.join(folder, "release"))
    back = spark.read.option("header", True).csv(os.path.join(folder, "release")).collect()
    assert [(r.lab_id, r.month, r.test_code, r["count"]) for r in back] == [("lab_a", "2024-01-01", "K", "6")]
    assert any(name.endswith(".gz") for name in os.listdir(os.path.join(folder, "release")))
