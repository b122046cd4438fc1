"""Workbook cells as tables.

Spreadsheets arrive as one row per non-empty cell ``(workbook, sheet,
sheet_pos, row_idx, col_idx, kind, value)``, for any number of plants.  The
functions here promote header rows to column names and turn sheets into
records with joins and grouped aggregation, so every plant's workbooks are
processed in parallel and no sheet passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.functions.columns import file_name

OVERVIEW_BOOK = "System_Overview.xlsx"
TICKETS_BOOK = "Tickets.xlsx"
TARIFF_PREFIX = "feed-in-tariffs"
RECENT_TICKETS_SHEET = "2020-2026"
LEGACY_TICKETS_SHEET = "2019-2020"
OVERVIEW_HEADER_ROW = 2


@dataclass(frozen=True)
class SheetSpec:
    """Which sheets of which workbooks to read, and the header row."""

    book_name: str | None = None         # exact file name, e.g. Tickets.xlsx
    book_prefix: str | None = None       # file-name prefix, e.g. feed-in-tariffs
    sheet_name: str | None = None        # sheet by name ...
    sheet_pos: int | None = None         # ... or by position
    header_row: int = 0

    def predicate(self) -> Column:
        cond = F.lit(True)
        name = file_name("workbook")
        if self.book_name is not None:
            cond = cond & (name == self.book_name)
        if self.book_prefix is not None:
            cond = cond & name.startswith(self.book_prefix)
        if self.sheet_name is not None:
            cond = cond & (F.col("sheet") == self.sheet_name)
        if self.sheet_pos is not None:
            cond = cond & (F.col("sheet_pos") == self.sheet_pos)
        return cond


OVERVIEW = SheetSpec(book_name=OVERVIEW_BOOK, sheet_pos=0, header_row=OVERVIEW_HEADER_ROW)
RECENT_TICKETS = SheetSpec(book_name=TICKETS_BOOK, sheet_name=RECENT_TICKETS_SHEET, header_row=0)
LEGACY_TICKETS = SheetSpec(book_name=TICKETS_BOOK, sheet_name=LEGACY_TICKETS_SHEET, header_row=0)
DICTIONARY = SheetSpec(sheet_pos=0, header_row=0)
TARIFFS = SheetSpec(book_prefix=TARIFF_PREFIX, sheet_pos=0)


def select_sheet(cells: DataFrame, spec: SheetSpec) -> DataFrame:
    # A cell table holds each (workbook, sheet, row_idx, col_idx) once, so no
    # de-duplication (and no shuffle) is needed here.
    return cells.where(spec.predicate())


def sheet_to_table(cells: DataFrame, spec: SheetSpec) -> DataFrame:
    """Every body cell below the header row with the header text of its column.

    Columns: workbook, sheet, row_idx, col_idx, column_name, kind, value.
    ``column_name`` is NULL when the column has no header cell.
    """
    sheet = select_sheet(cells, spec)
    header = (sheet.where(F.col("row_idx") == spec.header_row)
              .select("workbook", "sheet", "col_idx", F.col("value").alias("column_name")))
    body = sheet.where(F.col("row_idx") > spec.header_row)
    return (body.join(header, ["workbook", "sheet", "col_idx"], "left")
            .select("workbook", "sheet", "row_idx", "col_idx", "column_name", "kind", "value"))


def sheets_to_table(cells: DataFrame, specs: list[SheetSpec]) -> DataFrame:
    out = None
    for spec in specs:
        part = sheet_to_table(cells, spec)
        out = part if out is None else out.unionByName(part)
    return out


def records(table: DataFrame, columns: dict[str, str], by_position: dict[str, int] | None = None,
            keys: tuple[str, ...] = ("workbook", "sheet", "row_idx")) -> DataFrame:
    """Pivot a :func:`sheet_to_table` result into one record per sheet row.

    ``columns`` maps an output prefix to the exact header text; each yields
    ``<prefix>`` (value) and ``<prefix>_kind``.  ``by_position`` picks cells by
    column index instead of header.  Conditional aggregation keeps the output
    schema fixed, so no pass over the data is needed to discover pivot values.
    """
    aggs = []
    for out, header in columns.items():
        hit = F.col("column_name") == header
        aggs += [F.max(F.when(hit, F.col("value"))).alias(out),
                 F.max(F.when(hit, F.col("kind"))).alias(out + "_kind")]
    for out, pos in (by_position or {}).items():
        hit = F.col("col_idx") == pos
        aggs += [F.max(F.when(hit, F.col("value"))).alias(out),
                 F.max(F.when(hit, F.col("kind"))).alias(out + "_kind")]
    return table.groupBy(*keys).agg(*aggs)


def detect_date_header(cells: DataFrame, spec: SheetSpec = TARIFFS, rows: int = 3) -> DataFrame:
    """Which of the top ``rows`` rows of each sheet holds dates in most columns.

    width is the sheet's greatest ``col_idx``; a row qualifies when more than
    half of columns 1..width hold a date-time cell (blanks and text count
    against).  Columns: workbook, sheet, header_row (NULL if none), n_dates,
    width.
    """
    sheet = select_sheet(cells, spec)
    width = sheet.groupBy("workbook", "sheet").agg(F.max("col_idx").alias("width"))
    counts = (sheet.where((F.col("row_idx") < rows) & (F.col("col_idx") >= 1))
              .groupBy("workbook", "sheet", "row_idx")
              .agg(F.count_if(F.col("kind") == "d").alias("n_dates")))
    scored = counts.join(width, ["workbook", "sheet"])
    qualifying = F.when(F.col("n_dates") > F.col("width") / 2, F.col("row_idx"))
    per_sheet = scored.groupBy("workbook", "sheet").agg(
        F.min(qualifying).alias("header_row"),
        F.max("n_dates").alias("max_dates"),
        F.min_by("n_dates", qualifying).alias("header_dates"),
    )
    out = (width.join(per_sheet, ["workbook", "sheet"], "left")
           .select("workbook", "sheet", F.col("header_row").cast("int").alias("header_row"),
                   F.coalesce(F.when(F.col("header_row").isNotNull(), F.col("header_dates")),
                              F.col("max_dates"), F.lit(0)).cast("int").alias("n_dates"),
                   F.col("width").cast("int").alias("width")))
    return out
