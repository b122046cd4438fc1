"""Data behind charts: the rows a bar, line, scatter or pie chart draws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("bar", "line", "scatter", "pie")


def chart_series(df: DataFrame, kind: str, x: str, y: str, color: str | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """(x, y, series) rows for bar, line and scatter charts, after the columns in ``keep``; (name, value, share) for pie.

    A pie ignores ``color``: values are summed per ``x`` and each slice's share
    of the grand total (a scalar sub-query, not a single-partition window) is
    attached.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown chart kind {kind!r}; expected one of {', '.join(KINDS)}")
    if kind == "pie":
        slices = df.groupBy(F.col(x).alias("name")).agg(F.sum(y).alias("value"))
        total = df.select(F.sum(y)).scalar()
        return slices.select("name", "value", (F.col("value") / total).alias("share"))
    series = F.col(color).cast("string") if color else F.lit(None).cast("string")
    return df.select(*keep, F.col(x).alias("x"), F.col(y).alias("y"), series.alias("series"))
