"""Forecasts never see their own day and beat simple rules on days held out."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pvlake.plans import forecasts

DAY0 = dt.date(2021, 1, 1)


def made_up_days(n=60):
    """Plants with changing weather, with a steady trend, and with a single day."""
    pick = random.Random(10)
    rows = [("SP-weather", DAY0 + dt.timedelta(days=k), pick.uniform(100, 5000)) for k in range(n) if k % 9]
    rows += [("SP-trend", DAY0 + dt.timedelta(days=k), 100.0 * k) for k in range(n)]
    return rows + [("SP-new", DAY0, 50.0)]


def forecast(spark, rows):
    return {(r.plant, r.day): r for r in forecasts.forecast_energy(spark.createDataFrame(rows, "plant string, day date, kwh double")).collect()}


def test_energy_forecast_rests_on_earlier_days_and_beats_the_last_day(spark):
    rows = made_up_days()
    got = forecast(spark, rows)
    last = {p: max(d for q, d, _ in rows if q == p) for p, _, _ in rows}
    first = {p: min(d for q, d, _ in rows if q == p) for p, _, _ in rows}
    assert got.keys() == {(p, d) for p, d, _ in rows if d > first[p]} | {(p, d + dt.timedelta(days=1)) for p, d in last.items()}
    assert all(r.forecast_kwh >= 0 for r in got.values())
    for plant in ("SP-weather", "SP-trend"):
        days = sorted((d, k) for p, d, k in rows if p == plant)
        naive = sum(abs(b[1] - a[1]) for a, b in zip(days, days[1:]))
        error = sum(abs(r.forecast_kwh - r.actual_kwh) for (p, _), r in got.items() if p == plant and r.actual_kwh is not None)
        assert error < 0.9 * naive if plant == "SP-weather" else error <= 1.05 * naive
    cut = DAY0 + dt.timedelta(days=30)
    changed = forecast(spark, [(p, d, k if d < cut else 9e9) for p, d, k in rows])
    assert all(changed[key].forecast_kwh == r.forecast_kwh for key, r in got.items() if key[1] <= cut)


def test_fault_forecast_beats_the_base_rate_on_held_out_days(spark):
    # Made-up fleet: every third inverter has spells of warnings, the others hardly ever report any.
    pick = random.Random(11)
    days, faults = [], []
    for i in range(30):
        for k in range(90):
            day = DAY0 + dt.timedelta(days=k)
            days.append(("SP-1", f"INV {i}", day, pick.uniform(50, 60)))
            if pick.random() < (0.4 if i % 3 == 0 else 0.005):
                faults += [("SP-1", f"INV {i}", dt.datetime.combine(day, dt.time(12, 5 * m)), "warning") for m in range(pick.randrange(1, 10))]
    energy = spark.createDataFrame(days, "plant string, inverter_id string, day date, kwh double")
    events = spark.createDataFrame(faults, "plant string, inverter_id string, ts timestamp_ntz, severity string")
    rows = forecasts.fault_features(energy, events).cache()
    cut = F.lit(DAY0 + dt.timedelta(days=60))
    # What is known at the cut: days whose week had passed by then.
    history, later = rows.where(F.col("day") < F.date_sub(cut, 7)), rows.where((F.col("day") >= cut) & F.col("followed").isNotNull())
    judged = forecasts.with_fault_chance(history, later).select("followed", "probability").collect()
    rate = history.agg(F.avg("followed")).first()[0]
    brier = sum((r.followed - r.probability) ** 2 for r in judged) / len(judged)
    assert brier < 0.5 * sum((r.followed - rate) ** 2 for r in judged) / len(judged)
    # Features of a day stay the same whatever comes after it.
    early = forecasts.fault_features(energy.where(F.col("day") < cut), events.where(F.col("ts") < cut)).select("inverter_id", "day", *forecasts.FEATURES)
    assert early.exceptAll(rows.select(*early.columns)).isEmpty()


def test_fault_forecast_has_a_row_per_inverter(spark, sf001):
    got = forecasts.fault_forecast(spark, sf001).collect()
    assert got and len({(r.plant, r.inverter_id) for r in got}) == len(got) and all(0 <= r.probability <= 1 for r in got)
