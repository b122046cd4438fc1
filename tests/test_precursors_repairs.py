"""Early warnings and repair effects against brute force on made-up histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pvlake.plans import faults, quality

T0 = dt.datetime(2021, 3, 1)


def test_precursors_match_brute_force(spark):
    pick = random.Random(8)
    rows = {("SP-1", f"INV {k}", pick.choice([1, 2, 3, -1, 50, 60]), T0 + dt.timedelta(hours=pick.randrange(0, 2500))) for k in range(6) for _ in range(40)}
    rows |= {("SP-1", "INV busy", pick.choice([1, 50]), T0 + dt.timedelta(minutes=5 * pick.randrange(0, 20_000))) for _ in range(600)}
    rows |= {("SP-2", "INV edge", 1, T0), ("SP-2", "INV edge", 50, T0 + dt.timedelta(hours=168)), ("SP-2", "INV edge", 60, T0)}
    incidents = spark.createDataFrame(sorted(rows), "plant string, inverter_id string, error_code long, start_ts timestamp_ntz")
    critical = [50, 60, 70]
    leads = {}
    for p, i, code, start in rows:
        for c in critical:
            later = [(s - start).total_seconds() / 3600 for q, j, other, s in rows if (q, j, other) == (p, i, c) and s > start]
            leads.setdefault((code, c), []).append(min(later) if later and min(later) <= 168 else None)
    want = {}
    for (code, c), found in leads.items():
        near = [x for x in found if x is not None]
        if code != c and near:
            everyone = [x for (other, d), xs in leads.items() if d == c and other != c for x in xs]
            share = len(near) / len(found)
            want[code, c] = (len(found), len(near), share, sum(near) / len(near), share / (sum(x is not None for x in everyone) / len(everyone)))
    got = {(r.error_code, r.critical_code): tuple(r)[2:] for r in
           faults.precursors(incidents, spark.createDataFrame([(c,) for c in critical], "error_code long")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_repair_effects_match_brute_force(spark):
    pick = random.Random(9)
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(days=n)
    seen = {("SP-1", i, day(n)) for i in "ab" for n in range(70) if pick.random() < 0.8}
    n_faults = {k: pick.randrange(1, 50) for k in seen if pick.random() < 0.3} | {("SP-1", "a", day(200)): 5}
    pr = {k: pick.choice([None, 0.5, 0.8]) for k in seen if pick.random() < 0.6}
    at = lambda n, h: dt.datetime.combine(day(n), dt.time(h))
    tickets = [("SP-1", i, pick.choice(["recent", "legacy"]), pick.choice([None, "repair"]), at(n, 3), at(n + pick.randrange(-2, 20), 23)) for i in "abc" for n in range(0, 80, 5)]
    tickets += tickets[:3] + [("SP-1", "a", "recent", None, at(190, 1), at(195, 1))]  # repeats, and a time without telemetry

    def figures(i, days):
        own = [("SP-1", i, d) for d in days]
        n, values = sum(k in seen for k in own), [pr[k] for k in own if pr.get(k) is not None]
        return n, sum(n_faults.get(k, 0) for k in own) * 5 / 60 if n else None, sum(values) / len(values) if values else None

    want = []
    for t in tickets:
        before = figures(t[1], [t[4].date() - dt.timedelta(days=k) for k in range(1, 15)])
        after = figures(t[1], [t[5].date() + dt.timedelta(days=k) for k in range(1, 15)])
        want.append((*t, *[x for pair in zip(before, after) for x in pair]))
    key = "plant string, inverter_id string, day date"
    got = quality.repair_effects(
        spark.createDataFrame(tickets, "plant string, inverter_id string, source string, category string, start_ts timestamp_ntz, end_ts timestamp_ntz"),
        spark.createDataFrame(sorted(seen), key), spark.createDataFrame([(*k, n) for k, n in n_faults.items()], key + ", n_faults long"),
        spark.createDataFrame([(*k, p) for k, p in pr.items()], key + ", pr double")).collect()
    tidy = lambda rows: sorted(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in rows)
    assert tidy(got) == tidy(want)


def test_reversed_ticket_meets_the_incident_around_it(spark, monkeypatch):
    at = lambda h: dt.datetime(2021, 5, 31 if h < 24 else 1, h % 24)
    star = type("Star", (), {"fault_events": spark.createDataFrame(
        [("SP-1", "INV 1", 7, at(8) + dt.timedelta(minutes=5 * k)) for k in range(37)], "plant string, inverter_id string, error_code long, ts timestamp_ntz")})
    tickets = spark.createDataFrame([("SP-1", "INV 1", "recent", at(10), at(9)), ("SP-1", "INV 1", "recent", at(12), at(9))],
                                    "plant string, inverter_id string, source string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    monkeypatch.setattr(quality, "star", lambda *_: star)
    monkeypatch.setattr(quality, "unified_tickets_frame", lambda _: tickets)
    got = {r.start_ts.hour: r.n_incidents for r in quality.ticket_fault_match(spark, "").collect()}
    assert got == {10: 1, 12: 0}
