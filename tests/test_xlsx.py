"""Workbook cells that writers may store in short forms."""

from __future__ import annotations

import io
import zipfile

from pvlake.sources.xlsx import parse_workbook

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows: str) -> bytes:
    """A one-sheet workbook made up for the test."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONS}"><sheets>'
                                       '<sheet name="S" sheetId="1" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">'
                                                  '<Relationship Id="a" Target="worksheets/s.xml"/></Relationships>')
        zf.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_cells_without_references_follow_the_one_before():
    cells = parse_workbook(workbook('<row><c><v>1</v></c><c/><c><v>2</v></c></row>'
                                    '<row r="4"><c r="C4"><v>3</v></c><c><v>4</v></c></row><row><c><v>5</v></c></row>'), "w")
    assert [(row, col, value) for _, _, _, row, col, _, value in cells] == [
        (0, 0, "1"), (0, 2, "2"), (3, 2, "3"), (3, 3, "4"), (4, 0, "5")]


def test_iso_dates_become_date_times():
    cells = parse_workbook(workbook('<row><c t="d"><v>2024-03-01</v></c><c t="d"><v>2024-03-01T06:05:00.000</v></c></row>'), "w")
    assert [c[-1] for c in cells] == ["2024-03-01 00:00:00", "2024-03-01 06:05:00"]
