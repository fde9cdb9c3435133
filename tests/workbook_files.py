"""Build small xlsx test files using the different cell encodings found in source workbooks."""

import io
import re
import zipfile
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a cell's attributes and content, inserted verbatim after the cell reference."""


ERROR_CELL = RawCell('t="e"><v>#N/A</v>')


def make_workbook(sheets, inline=False, addressed=lambda row_no: True):
    """Return xlsx bytes for a mapping of sheet name to rows. Sheets are stored in the ZIP in reverse order."""
    shared_strings = []

    def render_cell_body(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if not isinstance(value, str):
            return f"><v>{value!r}</v>"
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "_x000D_"})}</t>'
        if inline:
            return f't="inlineStr"><is>{text}</is>'
        shared_strings.append(f"<si>{text}</si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_no, values):
        cells = [
            f'<c r="{chr(65 + col_index)}{row_no}" {render_cell_body(value)}</c>'
            for col_index, value in enumerate(values)
            if value is not None
        ]
        xml = (
            f'<row r="{row_no}">{"".join(cells)}</row>'
            if values or not addressed(row_no + 1)
            else ""
        )
        return xml if addressed(row_no) else re.sub(r' r="\w+"', "", xml)

    parts = {}
    sheets_xml = ""
    relationships_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/texts.xml"/>'
    for sheet_no, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        rows_xml = "".join(render_row(*entry) for entry in enumerate(rows, 1))
        parts[f"xl/worksheets/sheet{sheet_no}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="{name}" r:id="r{sheet_no}"/>'
        relationships_xml += f'<Relationship Id="r{sheet_no}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet{sheet_no}.xml"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/texts.xml"] = f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member in sorted(parts):
            archive.writestr(zipfile.ZipInfo(member), parts[member])
    return buffer.getvalue()
