"""A minimal ``.xlsx`` writer. All workbook contents in the tests are synthetic."""

import io
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

from plantlake.schemas import SHEETS, Sheet

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Style 1 is a built-in date format, 2 a custom date format, and 3 a date-like number format.
_STYLES = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def build_export(
    rows: dict[Sheet, list[list]], without: Sheet | None = None, **options
) -> bytes:
    """Build a six-sheet export workbook. Sheets missing from ``rows`` are left empty."""
    sheets = {
        sheet.name: rows.get(sheet, [])
        for sheet in reversed(SHEETS)
        if sheet != without
    }
    return build_workbook({"Sommaire": [["ignored"], ["too"]]} | sheets, **options)


def build_workbook(
    sheets: dict[str, list[list]], inline: bool = False, settings: str = ""
) -> bytes:
    """Build a workbook, omitting ``None`` cells and empty rows as spreadsheet programs do."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if isinstance(value, str) and inline:
            value = RawCell('t="inlineStr"', f"<is><t>{escape(value)}</t></is>")
        elif isinstance(value, str):
            value = RawCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def render_row(row_no: int, values: list) -> str:
        non_null = [
            (_column_letters(n), value)
            for n, value in enumerate(values)
            if value is not None
        ]
        cells = "".join(
            render_cell(f"{letters}{row_no}", value) for letters, value in non_null
        )
        return f'<row r="{row_no}">{cells}</row>' if values else ""

    parts = {"styles.xml": _STYLES}
    rels = ""
    sheet_entries = ""
    for n, (name, rows) in enumerate(sheets.items()):
        data = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, 1)
        )
        parts[f"s{n}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'
        )
        rels += f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/s{n}.xml"/>'
        sheet_entries += (
            f'<sheet name={quoteattr(name)} sheetId="{n + 9}" r:id="r{n}"/>'
        )
    for part in ("styles", "sharedStrings"):
        rels += f'<Relationship Id="to-{part}" Type="{RELATIONSHIPS_NS}/{part}" Target="{part}.xml"/>'
    items = "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    parts["sharedStrings.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{items}</sst>'
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels}</Relationships>"
    body = f"{settings}<sheets>{sheet_entries}</sheets>"
    parts["workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{body}</workbook>'
    )

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(ZipInfo(f"xl/{name}"), xml, ZIP_DEFLATED)
    return buffer.getvalue()


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
