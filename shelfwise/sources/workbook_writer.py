"""Writing a report as one spreadsheet workbook (.xlsx).

For reports that people open: a sheet holds at most 1,048,576 rows and 16,384 columns, and a
workbook is one file, so rows come one by one and only the compressed sheets are held."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

MOST_ROWS = 1_048_576
_MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
# Style 1 shows a serial day as date and time (built-in format 22).
_STYLES = f"{_HEAD}<styleSheet {_MAIN}><fonts><font/></fonts><fills><fill/></fills><borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>" \
    '<cellXfs><xf/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'


def _cell(value: object) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, datetime):
        days = (value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value) - datetime(1899, 12, 30)
        return f'<c s="1"><v>{days.days + Decimal(days.seconds) / 86400}</v></c>'
    if isinstance(value, (int, float, Decimal)):
        return f"<c><v>{value}</v></c>"
    text = escape(str(value), {"\r": "&#13;"})
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _sheet(rows: Iterable[Iterable[object]]) -> Iterator[bytes]:
    yield f"{_HEAD}<worksheet {_MAIN}><sheetData>".encode()
    for number, row in enumerate(rows, 1):
        if number > MOST_ROWS:
            raise ValueError(f"a sheet holds at most {MOST_ROWS} rows")
        yield f'<row r="{number}">{"".join(map(_cell, row))}</row>'.encode()
    yield b"</sheetData></worksheet>"


def workbook_bytes(sheets: dict[str, Iterable[Iterable[object]]]) -> bytes:
    """A workbook with the given sheets, in order, each given as its rows.

    Numbers, dates (UTC) and texts become cells of these kinds; None leaves a cell empty."""
    parts = {name: f"worksheets/sheet{i}.xml" for i, name in enumerate(sheets, 1)}
    listed = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="s{i}"/>' for i, name in enumerate(parts, 1))
    related = "".join(f'<Relationship Id="s{i}" Type="{_OFFICE}/worksheet" Target="{part}"/>' for i, part in enumerate(parts.values(), 1))
    types = "".join(f'<Override PartName="/xl/{part}" ContentType="{_TYPE}.worksheet+xml"/>' for part in parts.values())
    fixed = {
        "[Content_Types].xml": f'{_HEAD}<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPE}.sheet.main+xml"/><Override PartName="/xl/styles.xml" ContentType="{_TYPE}.styles+xml"/>{types}</Types>',
        "_rels/.rels": f'{_HEAD}<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="w" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'{_HEAD}<workbook {_MAIN} xmlns:r="{_OFFICE}"><sheets>{listed}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'{_HEAD}<Relationships xmlns="{_PACKAGE}/relationships">{related}<Relationship Id="y" Type="{_OFFICE}/styles" Target="styles.xml"/></Relationships>',
        "xl/styles.xml": _STYLES,
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in fixed.items():
            book.writestr(name, text)
        for name, rows in sheets.items():
            with book.open(f"xl/{parts[name]}", "w", force_zip64=True) as part:
                for piece in _sheet(rows):
                    part.write(piece)
    return out.getvalue()
