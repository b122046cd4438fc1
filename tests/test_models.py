"""Models, sketches and robust statistics against brute-force computations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from pvlake.plans.analytics import fit_expected_power, sigma_clip


def test_expected_power_fit_matches_numpy(spark):
    rng = random.Random(3)
    rows = []
    for inv, (a, b) in {"I1": (9.0, -0.04), "I2": (4.5, -0.02)}.items():
        for _ in range(60):
            g, t = rng.uniform(100, 1000), rng.uniform(-5, 60)
            p = a * g / 1000 + b * g / 1000 * (t - 25) + rng.gauss(0, 0.05)
            rows.append(("P", inv, p, g, t))
    df = spark.createDataFrame(rows, "plant string, inverter_id string, p_ac_kw double, irradiation_wm2 double, "
                                     "temp_module_c double")
    got = {r.inverter_id: r for r in fit_expected_power(df).collect()}
    for inv in ("I1", "I2"):
        sub = [r for r in rows if r[1] == inv]
        x = np.array([[g / 1000, g / 1000 * (t - 25)] for _, _, _, g, t in sub])
        y = np.array([p for _, _, p, _, _ in sub])
        (a, b), *_ = np.linalg.lstsq(x, y, rcond=None)
        r2 = 1 - ((y - x @ [a, b]) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert math.isclose(got[inv].a, a, rel_tol=1e-7) and math.isclose(got[inv].b, b, rel_tol=1e-6)
        assert math.isclose(got[inv].r2, r2, rel_tol=1e-6) and got[inv].n == 60


def test_expected_power_needs_twenty_rows(spark):
    df = spark.createDataFrame([("P", "I", 1.0, 500.0, 25.0)] * 19,
                               "plant string, inverter_id string, p_ac_kw double, irradiation_wm2 double, "
                               "temp_module_c double")
    assert fit_expected_power(df).count() == 0


def brute_clip(values, k=2.5):
    kept = list(values)
    passes = 0
    while True:
        passes += 1
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
        if s == 0:
            return kept, m, passes
        out = [v for v in kept if abs(v - m) > k * s]
        if not out:
            return kept, m, passes
        kept = [v for v in kept if abs(v - m) <= k * s]


def test_sigma_clip_matches_brute_force():
    rng = random.Random(11)
    for _ in range(50):
        values = [rng.gauss(0.8, 0.03) for _ in range(rng.randint(1, 40))] + [rng.choice([0.1, 0.2, 1.4])] * rng.randint(0, 3)
        keep, mean, passes = sigma_clip(np.array(values))
        kept, m, p = brute_clip(values)
        assert sorted(np.array(values)[keep].tolist()) == sorted(kept)
        assert math.isclose(mean, m, rel_tol=1e-12) and passes == p


def test_degradation_slope_matches_polyfit(spark, monkeypatch):
    from pvlake.plans import analytics
    months = [dt.datetime(2016 + i // 12, i % 12 + 1, 1) for i in range(0, 30, 3)]
    prs = [0.82 - 0.004 * i + (0.01 if i % 2 else -0.01) for i in range(len(months))]
    mpr = spark.createDataFrame([("P", "I", m, pr) for m, pr in zip(months, prs)] + [("P", "I", months[0], 1.7)],
                                "plant string, inverter_id string, month timestamp_ntz, pr double")

    class MonthlyOnly:
        def monthly_pr(self):
            return mpr

    monkeypatch.setattr(analytics, "star", lambda spark, data_dir: MonthlyOnly())
    row = analytics.degradation_trend(spark, "unused").first()
    x = [((m.year - 2016) * 12 + m.month - 1) / 12 for m in months]
    slope, intercept = np.polyfit(x, prs, 1)
    assert row.n_months == len(months)
    assert math.isclose(row.slope_per_year, slope, rel_tol=1e-9)
    assert math.isclose(row.intercept, intercept, rel_tol=1e-9)


def test_sketches_stay_within_their_bounds(spark, sf01):
    from pvlake.operators.star import Star
    from pvlake.plans.analytics import faulted_slots_approx, power_quantiles_approx
    star = Star.from_dir(spark, sf01)
    positive = star.power.where("p_ac_kw > 0").groupBy("plant", "inverter_id").agg(
        F.sort_array(F.collect_list("p_ac_kw")).alias("v"))
    exact = {(r.plant, r.inverter_id): r.v for r in positive.collect()}
    for r in power_quantiles_approx(spark, sf01).collect():
        values = exact[(r.plant, r.inverter_id)]
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)
    distinct = {(r.plant, r.month): r.n for r in star.fault_events.selectExpr(
        "plant", "trunc(to_date(ts), 'month') AS month", "inverter_id", "ts").distinct()
        .groupBy("plant", "month").count().withColumnRenamed("count", "n").collect()}
    for r in faulted_slots_approx(spark, sf01).collect():
        assert abs(r.approx_slots - distinct[(r.plant, r.month)]) <= 0.05 * distinct[(r.plant, r.month)]
