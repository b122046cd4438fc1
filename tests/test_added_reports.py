"""String outages, plant availability and ticket durations against plain Python."""

from __future__ import annotations

import math
import statistics

from pvlake.operators.star import Star
from pvlake.plans import analytics, faults, performance, quality
from tests.test_runs_tariffs import brute_runs


def test_string_outages_are_runs_of_flagged_slots(spark, sf01):
    slots = analytics.dc_string_anomaly_slots(Star.from_dir(spark, sf01)).collect()
    want = brute_runs([((r.plant, r.inverter_id), r.ts) for r in slots])
    got = sorted(((r.plant, r.inverter_id), r.start_ts, r.end_ts, r.n_slots)
                 for r in analytics.string_outage_incidents(spark, sf01).collect())
    assert got == want


def test_plant_availability_weights_by_capacity(spark, sf01):
    rows = performance.inverter_availability(spark, sf01).collect()
    caps = {(r.plant, r.inverter_id): r.kwp for r in Star.from_dir(spark, sf01).dim_inverters.collect()}
    for r in performance.plant_availability_monthly(spark, sf01).collect():
        mine = [x for x in rows if x.plant == r.plant and x.month == r.month]
        w = sum(caps.get((x.plant, x.inverter_id)) or 0.0 for x in mine)
        a = sum(x.availability * (caps.get((x.plant, x.inverter_id)) or 0.0) for x in mine) / w
        assert r.n_inverters == len(mine) and math.isclose(r.availability, a, rel_tol=1e-9)
        assert math.isclose(r.unweighted_availability, statistics.fmean(x.availability for x in mine), rel_tol=1e-9)


def test_ticket_resolution_counts_and_means(spark, sf01):
    tickets = quality.unified_tickets(spark, sf01).collect()
    for r in quality.ticket_resolution_times(spark, sf01).collect():
        mine = [t for t in tickets if t.plant == r.plant and t.category == r.category]
        closed = [t.duration_hours for t in mine if t.duration_hours is not None]
        assert (r.n_tickets, r.n_closed) == (len(mine), len(closed))
        if closed:
            assert math.isclose(r.mean_hours, statistics.fmean(closed), rel_tol=1e-9)
            assert r.median_hours in closed and r.max_hours == max(closed)


def test_fault_actions_cover_every_reported_fault(spark, sf001):
    rows = faults.fault_actions(spark, sf001).collect()
    reported = faults.classify_faults(spark, sf001)
    assert abs(sum(r.fault_hours for r in rows) * 12 - reported.count()) < 1e-6
    assert len(rows) == reported.select("plant", "inverter_id", "error_code").distinct().count()
    assert all((r.severity is None) == (r.action is None) for r in rows)
    assert all("DC insulation" in r.action for r in rows if r.hex == "0A0013")
