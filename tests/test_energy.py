"""PR, average PR, summary and curtailment arithmetic on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pvlake.operators import energy as E
from pvlake.operators.star import Star
from tests.builders import wide

PLANT_SCHEMA = ("plant string, ts timestamp_ntz, irradiation_wm2 double, altitude_deg double, "
                "dv_pct double, evu_pct double, plant_pac_kw double")


def slots(n, start=dt.datetime(2020, 6, 1, 10, 0)):
    return [start + dt.timedelta(minutes=5 * i) for i in range(n)]


@pytest.fixture
def hour_of_sun(spark):
    power = spark.createDataFrame([("P", t, "I1", 8.0) for t in slots(12)] +
                                  [("P", t, "I0", 8.0) for t in slots(12)],
                                  "plant string, ts timestamp_ntz, inverter_id string, p_ac_kw double")
    plant = spark.createDataFrame([("P", t, 1000.0, 30.0, 100.0, 100.0, -16.0) for t in slots(12)], PLANT_SCHEMA)
    dims = spark.createDataFrame([("P", "I1", 10.0, 2, 20), ("P", "I0", 0.0, 0, 0)],
                                 "plant string, inverter_id string, kwp double, n_strings long, n_modules long")
    return power, plant, dims


def test_monthly_pr_hand_case(hour_of_sun):
    power, plant, dims = hour_of_sun
    rows = {r.inverter_id: r for r in E.monthly_pr(power, plant, dims).collect()}
    assert (rows["I1"].kwh, rows["I1"].sun_kwh_m2, rows["I1"].pr) == (8.0, 1.0, 0.8)
    assert rows["I0"].pr is None                  # zero capacity keeps the row, PR NULL


def test_daily_pr_needs_a_sunny_day(hour_of_sun):
    power, plant, dims = hour_of_sun
    assert E.daily_pr(power, plant, dims).count() == 2
    dim = plant.withColumn("irradiation_wm2", plant.irradiation_wm2 * 0.5)   # exactly 0.5 kWh/m2
    assert E.daily_pr(power, dim, dims).count() == 0


def test_average_pr_example(spark):
    month = spark.createDataFrame([("P", "I", v) for v in [0.0, 1.5, 1.501, -0.1, None]],
                                  "plant string, inverter_id string, pr double")
    row = E.average_pr(month).first()
    assert (row.avg_pr, row.n_months) == (0.75, 2)


def test_average_pr_rounds_ties_away(spark):
    month = spark.createDataFrame([("P", "I", 0.001), ("P", "I", 0.002)], "plant string, inverter_id string, pr double")
    assert E.average_pr(month).first().avg_pr == 0.002     # 1.5 thousandths rounds up


def test_summary_keeps_nameplates_without_facts(spark, hour_of_sun):
    power, plant, dims = hour_of_sun
    dims = dims.unionByName(spark.createDataFrame([("P", "I9", 5.0, 1, 1)], dims.schema))
    faults = spark.createDataFrame([("P", t, "I1") for t in slots(6)], "plant string, ts timestamp_ntz, inverter_id string")
    rows = {r.inverter_id: r for r in E.inverter_summary(power, plant, faults, dims).collect()}
    assert (rows["I9"].lifetime_kwh, rows["I9"].avg_pr, rows["I9"].fault_hours) == (None, None, 0.0)
    assert (rows["I1"].lifetime_kwh, rows["I1"].specific_yield_kwh_per_kwp, rows["I1"].avg_pr,
            rows["I1"].fault_hours) == (8.0, 1.0, 0.8, 1.0)
    assert rows["I0"].specific_yield_kwh_per_kwp is None


def test_curtailment_flags_three_valued(spark):
    rows = [(100.0, 100.0), (18.0, 100.0), (0.0, 100.0), (None, 60.0), (None, 100.0)]
    plant = spark.createDataFrame([("P", dt.datetime(2020, 1, 1, 0, 5 * i), None, None, dv, evu, None)
                                   for i, (dv, evu) in enumerate(rows)], PLANT_SCHEMA)
    flags = [r.curtailed for r in E.curtailment_flags(plant).orderBy("ts").collect()]
    assert flags == [False, True, True, True, None]
    hours = E.curtailment_hours(plant).first()
    assert (hours.dv_hours, hours.evu_hours, hours.any_hours) == (2 / 12, 1 / 12, 3 / 12)


def test_daylight_yield_counts_repeated_slots(spark):
    t = dt.datetime(2020, 6, 1, 12, 0)
    power = spark.createDataFrame([("P", t, "I", 6.0), ("P", t, "I", 6.0)],
                                  "plant string, ts timestamp_ntz, inverter_id string, p_ac_kw double")
    plant = spark.createDataFrame([("P", t, 1.0, 10.0, 100.0, 100.0, 0.0)] * 2, PLANT_SCHEMA)
    dims = spark.createDataFrame([("P", "I", 1.0)], "plant string, inverter_id string, kwp double")
    row = E.daylight_specific_yield(power, plant, dims).first()
    assert row.daylight_kwh == 4 * 6.0 / 12       # 2 x 2 pairs


def test_lifetime_energy_fails_on_text_that_is_no_time(spark):
    rows = [("P", "2020.06.01 10:00", 12.0), ("P", None, 12.0)]
    good = E.energy_from_wide(wide(spark, ["inv_01_02_003_p_ac_kw"], rows), None).select("kwh").collect()
    assert [r.kwh for r in good] == [2.0]
    bad = wide(spark, ["inv_01_02_003_p_ac_kw"], [*rows, ("P", "yesterday", 1.0)])   # made up for the test
    with pytest.raises(Exception, match="yesterday"):
        E.energy_from_wide(bad, None).select("kwh").collect()


def test_monthly_and_daily_pr_read_the_telemetry_once(spark, sf001, capsys):
    star = Star.from_dir(spark, sf001)
    for report in (star.monthly_pr(), star.daily_pr()):
        report.explain()
        scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "timestamp#" in line]
        assert len(scans) == 1
