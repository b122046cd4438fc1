"""Regular power series against a plain version that goes slot by slot."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pvlake.operators import series
from tests.builders import wide

COLUMNS = ["inv_01_02_011_p_ac_kw", "inv_01_02_012_p_ac_kw"]
START = dt.datetime(2020, 1, 31, 22, 0)


def plain_series(rows):
    """{(plant, inverter position, ts): (value, readings, status)} from (plant, ts, a, b) rows."""
    out = {}
    for plant in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == plant and r[1].minute % 5 == 0]
        slots = [min(r[1] for r in own)]
        while slots[-1] < max(r[1] for r in own):
            slots.append(slots[-1] + dt.timedelta(minutes=5))
        for k in (0, 1):
            found = {t: [r[2 + k] for r in own if r[1] == t and r[2 + k] is not None] for t in slots}
            known = [i for i, t in enumerate(slots) if found[t]]
            mean = {i: sum(set(found[slots[i]])) / len(set(found[slots[i]])) for i in known}
            for i, t in enumerate(slots):
                before, after = max((j for j in known if j < i), default=None), min((j for j in known if j > i), default=None)
                if i in mean:
                    out[plant, k, t] = (mean[i], len(found[t]), "measured")
                elif before is not None and after is not None and after - before - 1 <= 12:
                    out[plant, k, t] = (mean[before] + (mean[after] - mean[before]) * (i - before) / (after - before), 0, "interpolated")
                else:
                    out[plant, k, t] = (None, 0, "missing")
    return out


@pytest.mark.parametrize("stretch", [16, 8192])
def test_matches_the_plain_version(spark, monkeypatch, stretch):
    monkeypatch.setattr(series, "STRETCH_SLOTS", stretch)  # short stretches put many gaps on their borders
    pick = random.Random(6)
    rows = []
    for plant in ("SP-1", "SP-2"):
        # Made-up gaps: exactly 12 and 13 slots, a long one, single NULLs, repeats, re-sent and off-grid rows.
        gone = {*range(10, 22), *range(30, 43), *range(60, 110)}
        for i in range(150):
            ts = START + dt.timedelta(minutes=5 * i)
            if i in gone and plant == "SP-1":
                continue
            row = (plant, ts, None if i in gone or pick.random() < 0.2 else round(pick.uniform(0, 9), 2), None if i < 5 or i > 140 else float(i))
            rows += [row] * pick.choice([1, 1, 2])
            if pick.random() < 0.1:
                rows += [(plant, ts, 5.5, None), (plant, ts, 6.5, 1.0), (plant, ts + dt.timedelta(minutes=2), 99.0, 99.0)]
    export = wide(spark, COLUMNS, [(p, f"{t.year}.{t.month}.{t.day} {t.hour}:{t.minute:02d}", a, b) for p, t, a, b in rows])
    got = {(r.plant, int(r.inverter_id[-1]) - 1, r.ts): r for r in series.clean_power_series(export).collect()}
    want = plain_series(rows)
    assert got.keys() == want.keys()
    for key, (value, n, status) in want.items():
        assert (got[key].n_readings, got[key].status) == (n, status), key
        assert got[key].p_ac_kw == pytest.approx(value) if value is not None else got[key].p_ac_kw is None


def test_empty_export(spark):
    assert series.clean_power_series(wide(spark, COLUMNS, [])).count() == 0
