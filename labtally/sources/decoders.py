"""Decoding of delivered files: CSV, ZIP archives of CSV, and workbooks.

``decode`` turns the bytes of one file into rows of text in the order of the
columns asked for.  Text stays exactly as delivered; only empty fields become
null.  A file that can't be read to its end, or lacks a column in any of its
members, raises :class:`Unusable` with the reason.  The decoders need nothing
beyond the standard library on executors.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from xml.etree import ElementTree as ET

Row = list[str | None]
Member = tuple[str | None, int | None, Iterable[Row]]


class Unusable(Exception):
    """A delivered file that gives no rows; the message says why."""


@dataclass(frozen=True)
class Layout:
    """How a laboratory packs its rows.  Without ``header`` the fields stand in the order of the feed's columns."""

    kind: str  # csv, zip or workbook
    encoding: str = "utf-8-sig"
    header: bool = True


# --- CSV ------------------------------------------------------------------------


def csv_rows(data: bytes, encoding: str) -> Iterator[Row]:
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.StringIO(data.decode(encoding), newline=""))


def zip_members(data: bytes, encoding: str) -> Iterator[Member]:
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        for index, item in enumerate(i for i in archive.infolist() if not i.is_dir()):
            yield item.filename, index, csv_rows(archive.read(item), encoding)


# --- workbooks -------------------------------------------------------------------

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PACKAGE = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def plain_decimal(number: str) -> str:
    """A stored number without exponent, trailing zeros or the noise beyond the 15 digits that workbooks keep."""
    text = number if re.fullmatch("-?[0-9]+", number) else format(Decimal(f"{float(number):.15g}"), "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def serial_date(number: str, from_1904: bool) -> str:
    """A day count as date and time.  Day 60 is a 29 February that 1900 did not have."""
    seconds = round(float(number) * 86_400)
    if from_1904:
        start = dt.datetime(1904, 1, 1)
    else:
        start = dt.datetime(1899, 12, 31 if seconds < 60 * 86_400 else 30)
    return f"{start + dt.timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S}"


def rich_text(item: ET.Element) -> str:
    """Text of a string item; hints on pronunciation are not part of it."""
    text = "".join(t.text or "" for t in [*item.findall(f"{MAIN}t"), *item.findall(f"{MAIN}r/{MAIN}t")])
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)


def column_number(ref: str) -> int:
    number = 0
    for letter in re.match("[A-Z]+", ref)[0]:
        number = 26 * number + ord(letter) - 64
    return number - 1


class Workbook:
    """The active sheet of a workbook."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive, self.names = archive, set(archive.namelist())
        book = ET.fromstring(archive.read("xl/workbook.xml"))
        about = book.find(f"{MAIN}workbookPr")
        self.from_1904 = about is not None and about.get("date1904") in ("1", "true")
        view = book.find(f"{MAIN}bookViews/{MAIN}workbookView")
        sheet = book.findall(f"{MAIN}sheets/{MAIN}sheet")[int(view.get("activeTab", "0")) if view is not None else 0]
        links = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels")).findall(f"{PACKAGE}Relationship")
        target = next(x.get("Target") for x in links if x.get("Id") == sheet.get(f"{REL}id"))
        self.sheet = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        self.texts = [rich_text(x) for x in self.part("xl/sharedStrings.xml", f"{MAIN}si")]
        styles = ET.fromstring(archive.read("xl/styles.xml")) if "xl/styles.xml" in self.names else ET.Element("none")
        plain = {x.get("numFmtId"): re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", x.get("formatCode", "")) for x in styles.iter(f"{MAIN}numFmt")}
        self.dated = [
            int(x.get("numFmtId", "0")) in DATE_FORMATS or bool(re.search("[dmyhs]", plain.get(x.get("numFmtId"), ""), re.I))
            for x in styles.findall(f"{MAIN}cellXfs/{MAIN}xf")
        ]

    def part(self, name: str, tag: str) -> Iterator[ET.Element]:
        """Elements of one part of the file, each freed after use."""
        if name in self.names:
            for _, item in ET.iterparse(self.archive.open(name)):
                if item.tag == tag:
                    yield item
                    item.clear()

    def text(self, cell: ET.Element) -> str | None:
        kind, value = cell.get("t", "n"), cell.findtext(f"{MAIN}v")
        if kind == "inlineStr":
            return "".join(rich_text(x) for x in cell.findall(f"{MAIN}is"))
        if value is None or kind in ("str", "e"):
            return value
        if kind == "s":
            return self.texts[int(value)]
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        if kind == "d":
            return f"{dt.datetime.fromisoformat(value):%Y-%m-%d %H:%M:%S}"
        style = int(cell.get("s", "0"))
        return serial_date(value, self.from_1904) if style < len(self.dated) and self.dated[style] else plain_decimal(value)

    def rows(self) -> Iterator[Row]:
        if self.sheet not in self.names:
            raise Unusable("unreadable: no active sheet")
        for row in self.part(self.sheet, f"{MAIN}row"):
            cells: Row = []
            for cell in row.findall(f"{MAIN}c"):
                at = column_number(cell.get("r")) if cell.get("r") else len(cells)
                cells += [None] * (at - len(cells))
                cells.append(self.text(cell))
            yield cells


# --- one file ---------------------------------------------------------------------


def members(data: bytes, layout: Layout) -> Iterator[Member]:
    if layout.kind == "zip":
        yield from zip_members(data, layout.encoding)
    elif layout.kind == "csv":
        yield None, None, csv_rows(data, layout.encoding)
    else:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            yield None, None, Workbook(archive).rows()


def in_order(rows: Iterable[Row], columns: list[str], header: bool) -> Iterator[Row]:
    """Fields in the order of ``columns``; rows without any are left out."""
    places = list(range(len(columns)))
    if header:
        names = next((row for row in map(list, rows) if any(row)), [])
        if missing := [c for c in columns if c not in names]:
            raise Unusable(f"lacks columns: {', '.join(missing)}")
        places = [names.index(c) for c in columns]
    for row in rows:
        fields = [row[i] or None if i < len(row) else None for i in places]
        if any(fields):
            yield fields


def decode(data: bytes, layout: Layout, columns: list[str]) -> Iterator[tuple[str | None, int | None, Row]]:
    """``(member, member_index, fields)`` of every row of a file."""
    found = False
    try:
        for name, index, rows in members(data, layout):
            found = True
            for fields in in_order(rows, columns, layout.header):
                yield name, index, fields
    except Unusable:
        raise
    except Exception as problem:  # damaged bytes can break any part of a decoder
        raise Unusable(f"unreadable: {type(problem).__name__}") from problem
    if not found:
        raise Unusable("unreadable: empty archive")
