"""SQL requests answered side by side, and what the crew is told to do."""

from __future__ import annotations

import json

from pvlake.plans import faults, loading


def test_a_bad_request_does_not_stop_the_others(spark, sf001):
    requests = [*loading.EXAMPLE_REQUESTS, "SELECT raise_error('fails while it runs')", "SELECT count(*) AS n FROM fact_plant"]
    rows = loading.answer_sql_requests(spark, sf001, requests).collect()
    by_request = {n: [r for r in rows if r.request_no == n] for n in range(1, 7)}
    faults_ = sorted(tuple(r) for r in spark.table("fault_events").select("plant", "inverter_id", "ts", "error_code").collect())
    shown = [json.loads(r.record) for r in by_request[1]]
    assert [r.row_no for r in by_request[1]] == list(range(1, min(200, len(faults_)) + 1))
    assert [(r["plant"], r["inverter_id"], r["ts"], r["error_code"]) for r in shown] == [(p, i, t.isoformat(), c) for p, i, t, c in faults_[:200]]
    assert {(r.total_rows, r.truncated) for r in by_request[1]} == {(len(faults_), len(faults_) > 200)}
    assert [tuple(r)[1:] for r in by_request[2]] == [("empty", None, None, 0, False)]
    assert all([tuple(r)[1:] for r in by_request[n]] == [("error", None, None, None, None)] for n in (3, 4, 5))
    assert json.loads(by_request[6][0].record)["n"] == spark.table("fact_plant").count()


def test_plan_never_guesses_a_repair(spark, sf01):
    rows = faults.fault_action_plan(spark, sf01).collect()
    rank = {"critical": 0, "warning": 1, "info": 2, None: 3}
    order = [(rank[r.severity], -r.fault_hours, r.plant, r.inverter_id, r.error_code) for r in rows]
    assert rows and order == sorted(order)
    assert all(r.action and r.validated == (r.severity is not None) and (r.action == faults.NO_ACTION) != r.validated for r in rows)
