"""Runs of consecutive slots and tariffs in force, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pvlake.operators.runs import runs
from pvlake.operators.tariffs import daily_revenue, tariff_days


def brute_runs(slots):
    """Runs per key by walking the sorted slots, the obvious way."""
    out = []
    by_key = {}
    for key, ts in slots:
        by_key.setdefault(key, set()).add(ts)
    for key, times in by_key.items():
        seq = sorted(times)
        start = prev = seq[0]
        n = 1
        for t in seq[1:]:
            if t - prev == dt.timedelta(minutes=5):
                n += 1
            else:
                out.append((key, start, prev, n))
                start, n = t, 1
            prev = t
        out.append((key, start, prev, n))
    return sorted(out)


def test_runs_match_brute_force_across_month_borders(spark):
    rng = random.Random(7)
    base = dt.datetime(2020, 1, 31, 22, 0)
    slots = []
    for key in ["a", "b"]:
        t = base
        for _ in range(400):
            t += dt.timedelta(minutes=rng.choice([5, 5, 5, 10, 3]))   # gaps and off-grid steps
            slots.append((key, t))
    slots += slots[:20]                                               # repeated slots
    df = spark.createDataFrame(slots, "k string, ts timestamp_ntz").distinct()
    got = sorted((r.k, r.start_ts, r.end_ts, r.n_slots) for r in runs(df, ["k"]).collect())
    assert got == brute_runs(slots)


def test_run_measures_merge(spark):
    t0 = dt.datetime(2020, 2, 29, 23, 50)
    rows = [("a", t0 + dt.timedelta(minutes=5 * i), float(50 - i)) for i in range(5)]
    r = runs(spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double"), ["k"],
             measures={"low": ("min", "v")}).first()
    assert (r.start_ts, r.end_ts, r.n_slots, r.low) == (t0, t0 + dt.timedelta(minutes=20), 5, 46.0)


def test_tariff_in_force(spark):
    tariff = spark.createDataFrame([
        ("P", "I", dt.date(2020, 1, 1), 10.0),
        ("P", "I", dt.date(2020, 1, 1), 12.0),     # same week twice: the highest counts
        ("P", "I", dt.date(2020, 1, 5), 20.0),     # next week starts early: the first is cut
        ("P", "I", dt.date(2020, 1, 20), 30.0),    # gap after Jan 11
    ], "plant string, inverter_id string, week_start date, tariff_ct_kwh double")
    days = {r.day: r.tariff_ct_kwh for r in tariff_days(tariff).collect()}
    assert days[dt.date(2020, 1, 4)] == 12.0
    assert days[dt.date(2020, 1, 5)] == 20.0
    assert days[dt.date(2020, 1, 11)] == 20.0
    assert dt.date(2020, 1, 12) not in days
    assert days[dt.date(2020, 1, 26)] == 30.0 and dt.date(2020, 1, 27) not in days
    energy = spark.createDataFrame([("P", "I", dt.date(2020, 1, 4), 100.0), ("P", "I", dt.date(2020, 1, 15), 50.0),
                                    ("P", "I", dt.date(2020, 1, 16), None)],
                                   "plant string, inverter_id string, day date, kwh double")
    rev = {r.day: (r.tariff_ct_kwh, r.revenue_eur) for r in daily_revenue(energy, tariff).collect()}
    assert rev == {dt.date(2020, 1, 4): (12.0, 12.0), dt.date(2020, 1, 15): (None, None),
                   dt.date(2020, 1, 16): (None, None)}
