"""Minimal Office Open XML spreadsheet reader and writer for a single sheet of values."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.etree import ElementTree

MAX_SHEET_ROWS = 1_048_576
MAX_CELL_CHARS = 32_767

# Namespaces and static workbook parts, as defined by ECMA-376.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_FIXED_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
    f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml"'
    f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}
# IDs of the built-in number formats for dates.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}

_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")


def column_letters(number: int) -> str:
    """Convert the zero-based column index ``number`` to column letters: A, B, ..., Z, AA, ..."""
    return (column_letters(number // 26 - 1) if number >= 26 else "") + chr(
        ord("A") + number % 26
    )


def build_workbook(rows: Iterable[str]) -> bytes:
    """Build a single-sheet workbook from the given ``<row>`` elements."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in _FIXED_PARTS.items():
            archive.writestr(name, _XML_DECLARATION + xml)
        with io.TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>'
            )
            sheet.writelines(rows)
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()


def read_sheet_rows(
    workbook: BinaryIO,
) -> Iterator[tuple[list[str | None], list[bool]]]:
    """Yield each row of the first sheet as string values and flags marking the cells stored as text."""
    with zipfile.ZipFile(workbook) as archive:

        def find_all(part: str, xpath: str) -> list[ElementTree.Element]:
            return (
                ElementTree.fromstring(archive.read(part)).findall(xpath)
                if part in archive.namelist()
                else []
            )

        shared_strings = [
            _extract_text(item) for item in find_all("xl/sharedStrings.xml", "{*}si")
        ]
        date_formats = _DATE_FORMAT_IDS | {
            num_format.get("numFmtId")
            for num_format in find_all("xl/styles.xml", "{*}numFmts/{*}numFmt")
            if re.search(
                "[dy]",
                re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", num_format.get("formatCode")),
                re.IGNORECASE,
            )
        }
        styles = find_all("xl/styles.xml", "{*}cellXfs/{*}xf")
        date_styles = {
            str(idx)
            for idx, style in enumerate(styles)
            if style.get("numFmtId") in date_formats
        }
        uses_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in find_all("xl/workbook.xml", "{*}workbookPr")
        )
        epoch = datetime(1904, 1, 1) if uses_1904 else datetime(1899, 12, 30)

        first_sheet = find_all("xl/workbook.xml", "{*}sheets/{*}sheet")[0]
        relationship_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        targets = {
            item.get("Id"): item.get("Target")
            for item in find_all("xl/_rels/workbook.xml.rels", "*")
        }
        with archive.open(
            posixpath.join("/xl", targets[relationship_id]).lstrip("/")
        ) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    yield _parse_cells(element, shared_strings, date_styles, epoch)
                    element.clear()


def _parse_cells(
    row: ElementTree.Element,
    shared_strings: list[str],
    date_styles: set[str],
    epoch: datetime,
):
    values, is_text = [], []
    for cell in row:
        column_number = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            column_number = column_number * 26 + ord(letter) - ord("A") + 1
        n_skipped = column_number - 1 - len(values)
        cell_type = cell.get("t", "n")
        raw_value = next(
            (child.text for child in cell if child.tag.endswith("}v")), None
        )
        value = _extract_text(cell) if cell_type == "inlineStr" else raw_value
        if not value or cell_type == "e":
            value = None
        elif cell_type == "s":
            value = shared_strings[int(value)] or None
        elif cell_type == "b":
            value = "true" if value == "1" else "false"
        elif cell_type == "n" and cell.get("s") in date_styles:
            timestamp = epoch + timedelta(milliseconds=round(float(value) * 86_400_000))
            value = timestamp.isoformat().removesuffix("T00:00:00")
        values += [None] * n_skipped + [value]
        is_text += [False] * n_skipped + [cell_type in ("s", "str", "inlineStr")]
    return values, is_text


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate the text runs under ``element``, skipping phonetic hints and decoding ``_xHHHH_`` escapes."""
    if element.tag.endswith("}t"):
        return _ESCAPED_CHARACTER.sub(
            lambda match: chr(int(match[1], 16)), element.text or ""
        )
    return "".join(
        _extract_text(child) for child in element if not child.tag.endswith("}rPh")
    )
