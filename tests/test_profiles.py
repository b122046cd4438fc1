"""Daily power profiles against pandas."""

from __future__ import annotations

import math

import pandas as pd

from pvlake.operators.star import Star
from pvlake.plans import analytics


def test_daily_profiles_match_pandas(spark, sf01):
    power = Star.from_dir(spark, sf01).power
    got = {(r.plant, r.inverter_id): [r[f"h{h:02d}"] for h in range(24)]
           for r in analytics.daily_profiles(power).collect()}
    pdf = power.where("p_ac_kw IS NOT NULL").toPandas()
    pdf["hour"] = pd.to_datetime(pdf["ts"]).dt.hour
    means = pdf.groupby(["plant", "inverter_id", "hour"])["p_ac_kw"].mean()
    for (plant, inv), values in got.items():
        m = means.loc[(plant, inv)]
        peak = m.max()
        for h in range(24):
            want = 0.0 if h not in m.index or peak in (0, None) or pd.isna(peak) else max(m[h], 0.0) / peak
            assert math.isclose(values[h], want, abs_tol=1e-9)


def test_clusters_cover_every_inverter(spark, sf01):
    rows = analytics.inverter_profile_clusters(spark, sf01).collect()
    n = Star.from_dir(spark, sf01).power.select("plant", "inverter_id").distinct().count()
    assert len(rows) == n and all(0 <= r.cluster < analytics.PROFILE_CLUSTERS for r in rows)
