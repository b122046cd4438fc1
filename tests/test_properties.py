"""Whole-table properties that must hold on any input."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pvlake.functions import normalize_id, normalize_label
from pvlake.operators import faults as FL
from pvlake.operators import tariffs as TF
from pvlake.operators.star import Star
from pvlake.sources.wide import discover


def test_melt_has_one_row_per_wide_row_and_inverter(spark, sf01):
    star = Star.from_dir(spark, sf01)
    n_inv = len([i for i in discover(star.monitoring.columns) if i.p_ac_column])
    assert star.fact_power.count() == star.monitoring.count() * n_inv
    assert star.fact_plant.count() == star.monitoring.count()


def test_daily_energy_sums_to_monthly(spark, sf01):
    star = Star.from_dir(spark, sf01)
    daily = (star.energy("day").groupBy("plant", "inverter_id", F.trunc("day", "month").alias("m"))
             .agg(F.sum("kwh").alias("kwh"), F.sum("n_slots").alias("n")))
    monthly = star.energy("month").select("plant", "inverter_id", F.to_date("month").alias("m"),
                                          F.col("kwh").alias("kwh2"), F.col("n_slots").alias("n2"))
    for r in daily.join(monthly, ["plant", "inverter_id", "m"], "full").collect():
        assert r.n == r.n2
        assert (r.kwh is None and r.kwh2 is None) or math.isclose(r.kwh, r.kwh2, rel_tol=1e-9, abs_tol=1e-9)


def test_classifying_and_pricing_keep_row_counts(spark, sf01):
    star = Star.from_dir(spark, sf01)
    assert FL.classify_faults(star.fault_events, star.dim_error_desc).count() == star.fault_events.count()
    day = star.energy("day")
    assert TF.daily_revenue(day, star.dim_tariff).count() == day.count()


# Made-up inverter labels: digit runs, separators and words in any order.
labels = st.lists(st.sampled_from(list("0123456789") + ["12", "001", "0065", " ", ".", " .", "-", "_", "WR ", "INV ",
                                                      "Wechselrichter ", "/", "ü", "x"]),
                  max_size=10).map("".join)


@settings(max_examples=1, deadline=None)
@given(st.lists(labels, min_size=200, max_size=200))
def test_label_normalisers_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(normalize_id("x")).collect()]
    assert got == [normalize_label(v) for v in values]
    again = spark.createDataFrame([(g,) for g in got], "x string").select(normalize_id("x")).collect()
    assert [r[0] for r in again] == got          # normalising an id gives itself
