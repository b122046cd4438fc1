"""Small made-up inputs for tests: wide exports and workbook cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = ("workbook string, sheet string, sheet_pos int, row_idx int, col_idx int, "
               "kind string, value string")


def wide(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    """A wide export with plant and timestamp text first and double readings after."""
    schema = ", ".join(["plant string", "timestamp string"] + [f"`{c}` double" for c in columns])
    return spark.createDataFrame(rows, schema)


def cells(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CELL_SCHEMA)


def sheet(workbook: str, name: str, pos: int, grid: dict[tuple[int, int], tuple[str, str]]) -> list[tuple]:
    """Cell rows from {(row, col): (kind, value)}."""
    return [(workbook, name, pos, r, c, k, v) for (r, c), (k, v) in sorted(grid.items())]
