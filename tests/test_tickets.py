"""Tickets: unified view and overlap with fault incidents, against brute force."""

from __future__ import annotations

import datetime as dt

from pvlake.operators import faults as FL
from pvlake.operators.star import Star
from pvlake.plans import quality


def _text(row):
    return tuple(str(x) for x in row)


def test_ticket_fault_match_brute_force(spark, sf01):
    star = Star.from_dir(spark, sf01)
    tickets = [r for r in quality.unified_tickets_frame(star).collect()
               if r.inverter_id is not None and r.start_ts is not None]
    incidents = FL.incidents(star.fault_events).collect()
    horizon = max(i.end_ts for i in incidents)
    want = []
    for t in tickets:
        end = t.end_ts or max(horizon, t.start_ts)
        hits = [i for i in incidents if i.plant == t.plant and i.inverter_id == t.inverter_id
                and t.start_ts <= i.end_ts and i.start_ts <= end]
        want.append((t.plant, t.inverter_id, t.source, t.start_ts, t.end_ts, len(hits),
                     round(sum(i.hours for i in hits), 9)))
    got = [(r.plant, r.inverter_id, r.source, r.start_ts, r.end_ts, r.n_incidents, round(r.fault_hours, 9))
           for r in quality.ticket_fault_match(spark, sf01).collect()]
    assert sorted(got, key=_text) == sorted(want, key=_text)


def test_unified_ticket_times(spark):
    from pyspark.sql import functions as F
    legacy = spark.createDataFrame(
        [("P", dt.date(2020, 5, 5), "09:09", dt.date(2020, 5, 12), "25:00", "Wechselrichter 01.03.024",
          " Isolationsfehler ", 172.2)],
        "plant string, start_date date, start_time string, end_date date, end_time string, component string, "
        "fault_type string, duration_hours double")
    for c in ["affected_components_count", "duration_days", "kwp_of_affected_components", "incident_duration_days"]:
        legacy = legacy.withColumn(c, F.lit(None).cast("string" if c == "affected_components_count" else "double"))
    recent = spark.createDataFrame([("P", "WR 1.1.4", dt.datetime(2020, 1, 1, 4, 20), None, "Störung ", "x")],
                                   "plant string, component string, startdate timestamp_ntz, enddate timestamp_ntz, "
                                   "category string, bemerkung string")
    star = Star.from_tables(spark, {"tickets_recent": recent, "tickets_legacy": legacy})
    rows = {r.source: r for r in quality.unified_tickets_frame(star).collect()}
    assert rows["legacy"].start_ts == dt.datetime(2020, 5, 5, 9, 9) and rows["legacy"].end_ts is None
    assert rows["legacy"].category == "isolationsfehler" and rows["legacy"].inverter_id == "INV 01.03.024"
    assert rows["recent"].duration_hours is None and rows["recent"].category == "störung"
