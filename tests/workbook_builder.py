"""Helpers that build XLSX files with synthetic content for the tests."""

import io
from dataclasses import dataclass
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

HEADER = ["Social", "Url", "Views", "Likes", "Comments", "Shares", "ER", "Text", "Date"]

_SPREADSHEETML_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
)
_PACKAGE_RELS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)
_OFFICE_RELS_NS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def workbook(
    rows: list[list],
    shared: bool = False,
    sheet: str = "sheet1",
    addressed: bool = True,
) -> bytes:
    """Build a workbook with ``rows`` in its first sheet. None skips a cell and an empty list skips a row."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
            shared_strings.append(f"<si>{text}</si>")
            value = (
                RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
                if shared
                else RawCell("inlineStr", f"<is>{text}</is>")
            )
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value}</v>")
        return f'<c{render_ref_attr(address)} t="{value.kind}">{value.xml}</c>'

    def render_ref_attr(address: object) -> str:
        return f' r="{address}"' if addressed else ""

    rows_xml = "".join(
        f"<row{render_ref_attr(row_no)}>"
        + "".join(
            render_cell(f"{column}{row_no}", value)
            for column, value in zip(ascii_uppercase, row)
            if value is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
        if row
    )
    parts = {
        "xl/workbook.xml": f'<workbook {_SPREADSHEETML_XMLNS} xmlns:r="{_OFFICE_RELS_NS_URI}"><sheets>'
        '<sheet name="Export" sheetId="7" r:id="first"/><sheet name="Notes" sheetId="1" r:id="second"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships {_PACKAGE_RELS_XMLNS}>"
        f'<Relationship Id="second" Type="{_OFFICE_RELS_NS_URI}/worksheet" Target="worksheets/notes.xml"/>'
        f'<Relationship Id="first" Type="{_OFFICE_RELS_NS_URI}/worksheet" Target="worksheets/{sheet}.xml"/>'
        f'<Relationship Id="text" Type="{_OFFICE_RELS_NS_URI}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/notes.xml": f"<worksheet {_SPREADSHEETML_XMLNS}><sheetData/></worksheet>",
        f"xl/worksheets/{sheet}.xml": f"<worksheet {_SPREADSHEETML_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEETML_XMLNS}>{''.join(shared_strings) if shared else ''}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_export_workbook(rows: list[tuple], **options: object) -> bytes:
    """Build a workbook with the standard export header from (url, views, likes, comments, er, text, date) rows."""
    data_rows = [["VX", *row[:4], 0, *row[4:]] for row in rows]
    return workbook([HEADER, *data_rows], **options)
