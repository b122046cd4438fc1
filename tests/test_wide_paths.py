"""Wide-row shortcuts give the same rows as the plain melted forms, repeats included."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from pvlake.operators import energy as E
from pvlake.operators.star import Star
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd_star(spark):
    return Star.from_dir(spark, os.path.join(data_root(), "odd"))


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_aligned_pairs_match_plain_join(odd_star):
    fast = odd_star.aligned()
    plain = E.align_power_plant(odd_star.power, odd_star.fact_plant)
    assert fast.columns == plain.columns
    assert fast.exceptAll(plain).count() == 0 and plain.exceptAll(fast).count() == 0


@pytest.mark.parametrize("grain", [None, "day", "month"])
def test_wide_energy_matches_melted(odd_star, grain):
    fast = {tuple(r[:-2]): (r.kwh, r.n_slots) for r in odd_star.energy(grain).collect()}
    plain = {tuple(r[:-2]): (r.kwh, r.n_slots) for r in E.energy(odd_star.power, grain).collect()}
    assert fast.keys() == plain.keys()
    assert all(_close(fast[k][0], plain[k][0]) and fast[k][1] == plain[k][1] for k in plain)


def test_daylight_energy_matches_pairs(odd_star):
    fast = {(r.plant, r.inverter_id): r.daylight_kwh
            for r in E.daylight_energy_from_wide(odd_star.monitoring).collect()}
    pairs = E.align_power_plant(odd_star.power, odd_star.fact_plant).where("altitude_deg > 0")
    plain = {(r.plant, r.inverter_id): r.k for r in pairs.groupBy("plant", "inverter_id")
             .agg((F.sum("p_ac_kw") / 12).alias("k")).collect()}
    assert fast.keys() == plain.keys() and all(_close(fast[k], plain[k]) for k in plain)
