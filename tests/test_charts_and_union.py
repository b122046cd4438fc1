"""Chart data shaping and stacking exports with different inverter sets."""

from __future__ import annotations

import pytest

from pvlake.operators.charts import chart_series
from pvlake.operators.conform import fact_power
from pvlake.operators.star import Star
from pvlake.plans import performance
from pvlake.sources.wide import union_exports
from tests.builders import wide


def test_pie_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("a", 3.0, "y"), ("b", 4.0, "x")], "k string, v double, c string")
    rows = {r.name: (r.value, r.share) for r in chart_series(df, "pie", "k", "v", "c").collect()}
    assert rows == {"a": (4.0, 0.5), "b": (4.0, 0.5)}


def test_line_keeps_rows_and_series(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, None)], "k string, v double, c string")
    assert sorted(chart_series(df, "line", "k", "v", "c").collect()) == [("a", 1.0, "x"), ("b", 2.0, None)]


def test_unknown_chart_kind(spark):
    with pytest.raises(ValueError):
        chart_series(spark.range(1), "radar", "id", "id")


def test_union_exports_with_different_inverters(spark):
    a = wide(spark, ["inv_01_01_001_p_ac_kw"], [("A", "2020.01.01 10:00", 1.0)])
    b = wide(spark, ["inv_01_01_002_p_ac_kw"], [("B", "2020.01.01 10:00", 2.0), ("B", "2020.01.01 10:00", 2.0)])
    both = union_exports(a, b)
    assert both.count() == 3
    rows = fact_power(both, channels=("p_ac_kw",)).where("p_ac_kw IS NOT NULL").collect()
    assert sorted((r.plant, r.inverter_id) for r in rows) == [("A", "INV 01.01.001"), ("B", "INV 01.01.002"),
                                                               ("B", "INV 01.01.002")]


def test_chart_points_hold_every_row_of_their_sources(spark, sf001):
    points = performance.chart_points(spark, sf001)
    counts = {r.chart: r["count"] for r in points.groupBy("chart").count().collect()}
    star = Star.from_dir(spark, sf001)
    assert counts == {"bar": star.inverter_summary().count(), "line": star.monthly_pr().count(), "scatter": star.daily_pr().count()}
    used = {"bar": "x_text", "line": "x_time", "scatter": "x_number"}
    for r in points.collect():
        assert all(r[axis] is None for chart, axis in used.items() if chart != r.chart) and (r.series is None) == (r.chart == "bar")
