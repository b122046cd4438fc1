"""Read xlsx workbooks in parallel into one table of typed cells.

Spark has no Excel source.  Workbooks are read as binary files and each one
is unzipped and parsed with the standard library inside ``mapInPandas`` on
the executors, so any number of workbooks is read in parallel and only the
cell rows leave the task.  A workbook is parsed in one task; its size is
that of one file.

Output columns: workbook (path relative to the root), sheet, sheet_pos,
row_idx, col_idx (from 0), kind (``s`` text, ``n`` number, ``d`` date-time,
``b`` boolean, ``e`` error) and value (numbers as written, date-times as
``yyyy-MM-dd HH:mm:ss``, text verbatim).  Empty cells are not returned.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = ("workbook string, sheet string, sheet_pos int, row_idx int, col_idx int, "
               "kind string, value string")

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 §18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

_REF = re.compile(r"([A-Z]+)(\d+)")
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]')


def column_index(letters: str) -> int:
    """0-based index of a column name such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    body = _QUOTED.sub("", code).lower()
    return any(ch in body for ch in "ymdhs")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(f"{_MAIN}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{_MAIN}numFmt"):
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    out = set()
    xfs = root.find(f"{_MAIN}cellXfs")
    for idx, xf in enumerate(xfs.findall(f"{_MAIN}xf") if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
            out.add(idx)
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.findall(f"{_MAIN}si")]


def _sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """([(sheet name, part path)] in workbook order, 1904 date system?)."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{_PKG_REL}Relationship")}
    pr = book.find(f"{_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    out = []
    for s in book.find(f"{_MAIN}sheets").findall(f"{_MAIN}sheet"):
        target = targets[s.get(f"{_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out, date1904


def excel_datetime(serial: float, date1904: bool = False) -> str:
    """``yyyy-MM-dd HH:mm:ss`` of an Excel serial date, rounded to the second."""
    origin = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
    return (origin + timedelta(seconds=round(serial * 86400))).strftime("%Y-%m-%d %H:%M:%S")


def iso_datetime(text: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` of an ISO 8601 cell value; a date alone means midnight."""
    return datetime.fromisoformat(text.strip()).strftime("%Y-%m-%d %H:%M:%S")


def _placed_cells(sheet: ET.Element):
    """(row, column, cell) from 0; rows and cells without a reference follow the one before."""
    row = -1
    for line in sheet.iter(f"{_MAIN}row"):
        row = int(line.get("r")) - 1 if line.get("r") else row + 1
        col = -1
        for cell in line.findall(f"{_MAIN}c"):
            ref = _REF.match(cell.get("r", ""))
            col = column_index(ref.group(1)) if ref else col + 1
            yield row, col, cell


def parse_workbook(data: bytes, name: str) -> list[tuple]:
    """All non-empty cells of one xlsx file as CELL_SCHEMA tuples."""
    rows = []
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        strings = _shared_strings(zf)
        dates = _date_styles(zf)
        sheets, date1904 = _sheets(zf)
        for pos, (sheet, part) in enumerate(sheets):
            root = ET.fromstring(zf.read(part))
            for row, col, c in _placed_cells(root):
                t = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                text = v.text if v is not None else None
                if t == "s" and text is not None:
                    kind, value = "s", strings[int(text)]
                elif t == "inlineStr":
                    kind, value = "s", "".join(x.text or "" for x in c.iter(f"{_MAIN}t"))
                elif t == "str":
                    kind, value = "s", text
                elif t == "b":
                    kind, value = "b", None if text is None else ("TRUE" if text.strip() == "1" else "FALSE")
                elif t == "e":
                    kind, value = "e", text
                elif t == "d":
                    kind, value = "d", None if text is None else iso_datetime(text)
                elif text is not None and int(c.get("s", "0")) in dates:
                    kind, value = "d", excel_datetime(float(text), date1904)
                else:
                    kind, value = "n", text
                if value is None or (kind == "s" and value == ""):
                    continue
                rows.append((name, sheet, pos, row, col, kind, value))
    return rows


def _parse_batches(batches):
    for pdf in batches:
        for name, content in zip(pdf["workbook"], pdf["content"]):
            yield pd.DataFrame(parse_workbook(bytes(content), name),
                               columns=["workbook", "sheet", "sheet_pos", "row_idx", "col_idx", "kind", "value"])


def read_workbook_cells(spark: SparkSession, root: str, glob: str = "*.xlsx") -> DataFrame:
    """Cells of every workbook under ``root`` whose file name matches ``glob``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", root).strip("/")
    rel = F.regexp_extract(F.col("path"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/*" + re.escape(bare) + r"/(.*)$", 1)
    # Files are the unit of parallelism: each workbook is parsed whole by one task.
    named = files.select(rel.alias("workbook"), "content")
    return named.mapInPandas(_parse_batches, CELL_SCHEMA)
