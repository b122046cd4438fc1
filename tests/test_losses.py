"""Production losses by cause and their value, on small made-up exports and by their laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from pvlake.operators.slots import loss_breakdown, slot_gaps
from pvlake.operators.star import Star
from pvlake.plans import analytics, revenue
from tests.builders import wide
from tests.conftest import data_root

A, B = "inv_01_02_011_p_ac_kw", "inv_01_02_012_p_ac_kw"
PLANT = ["weather_irradiation_ghi_w_m2", "sun_altitude_deg", "weather_temperature_module_c", "plant_dv_pct", "plant_evu_pct"]
# Made-up slots of a noon hour: 1000 W/m2 and 25 degrees, so that 10 kW are expected of either inverter.
SLOTS = [  # time, power of A, power of B, irradiance, altitude, temperature, direct marketer, grid operator
    ("12:00", 10.0, 4.0, 1000.0, 30.0, 25.0, 100.0, 100.0),
    ("12:05", 6.0, None, 1000.0, 30.0, 25.0, 60.0, 100.0),
    ("12:05", 8.0, None, 1000.0, -1.0, 25.0, 60.0, None),   # the same slot sent again
    ("12:10", 5.0, 5.0, 1000.0, 30.0, 25.0, None, 50.0),
    ("12:15", 9.0, 9.0, None, 30.0, 25.0, 50.0, 50.0),      # no irradiance: left out
    ("23:00", 9.0, 9.0, 1000.0, -5.0, 25.0, 100.0, 100.0),  # night: left out
]


@pytest.fixture(scope="module")
def small(spark):
    monitoring = wide(spark, [A, B, *PLANT], [("SP-1", f"2020.05.04 {s[0]}", *s[1:]) for s in SLOTS])
    errors = wide(spark, ["inv_01_02_011_error", "inv_01_02_012_error"],
                  [("SP-1", "2020.05.04 12:00", 0.0, 7.0), ("SP-1", "2020.05.04 12:10", None, 7.0), ("SP-1", "2020.05.04 12:10", 0.0, 0.0)])
    return Star(spark, monitoring, errors, stored={"dim_tariff": spark.createDataFrame(
        [("SP-1", "INV 01.02.011", dt.date(2020, 5, 1), 12.0)], "plant string, inverter_id string, week_start date, tariff_ct_kwh double")})


@pytest.fixture(scope="module")
def gaps(spark, small):
    model = spark.createDataFrame([("SP-1", f"INV 01.02.01{i}", 10.0, -0.1) for i in (1, 2)], "plant string, inverter_id string, a double, b double")
    return slot_gaps(small, model)


def test_each_slot_has_its_first_cause(gaps):
    got = {(r.ts.strftime("%H:%M"), r.inverter_id[-1]): (r.expected, r.measured, r.cause) for r in gaps.collect()}
    assert got == {("12:00", "1"): (10.0, 10.0, "other"), ("12:00", "2"): (10.0, 4.0, "fault"),
                   ("12:05", "1"): (10.0, 7.0, "curtailment"), ("12:05", "2"): (10.0, 0.0, "unmeasured"),
                   ("12:10", "1"): (10.0, 5.0, "curtailment"), ("12:10", "2"): (10.0, 5.0, "fault")}


def test_losses_add_up_by_cause(gaps):
    rows = {r.inverter_id[-1]: r for r in loss_breakdown(gaps).collect()}
    assert [round(rows["1"][c] * 12, 9) for c in ("expected_kwh", "measured_kwh", "curtailment_kwh", "fault_kwh", "unmeasured_kwh", "other_kwh")] == [30, 22, 8, 0, 0, 0]
    assert [round(rows["2"][c] * 12, 9) for c in ("expected_kwh", "measured_kwh", "curtailment_kwh", "fault_kwh", "unmeasured_kwh", "other_kwh")] == [30, 9, 0, 11, 10, 0]
    assert rows["1"].month == dt.date(2020, 5, 1)


def test_episode_is_valued_with_who_ordered_it(small, gaps):
    episode, = revenue.episode_losses(small, gaps).collect()
    assert (episode.start_ts.strftime("%H:%M"), episode.end_ts.strftime("%H:%M"), episode.ordered_by) == ("12:05", "12:15", "both")
    assert math.isclose(episode.lost_kwh, 8 / 12) and math.isclose(episode.compensation_eur, 8 / 12 * 0.12) and episode.unpriced_kwh == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_laws_hold(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    lost = {}
    for r in analytics.production_loss_breakdown(spark, data_dir).collect():
        assert math.isclose(r.expected_kwh, r.measured_kwh + r.curtailment_kwh + r.fault_kwh + r.unmeasured_kwh + r.other_kwh, rel_tol=1e-9, abs_tol=1e-6)
        lost[r.plant] = lost.get(r.plant, 0.0) + r.curtailment_kwh
    episodes = revenue.curtailment_compensation(spark, data_dir).collect()
    for plant, kwh in lost.items():
        assert math.isclose(kwh, sum(e.lost_kwh for e in episodes if e.plant == plant), rel_tol=1e-9, abs_tol=1e-6)
