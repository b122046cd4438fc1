"""Grid disturbances on a small made-up history with known groups."""

from __future__ import annotations

import datetime as dt

from pvlake.plans import faults

T0 = dt.datetime(2021, 3, 1)


def test_pauses_divide_disturbances(spark, sf01):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    month = 720 * 60
    rows = [("P", "a", 7, at(0)), ("P", "b", 5, at(15)), ("P", "a", 5, at(15)), ("P", "a", 5, at(15)), ("P", "c", 5, at(31)),
            ("P", "a", 7, at(month)), ("P", "a", 7, at(month + 32)), ("Q", "a", 7, at(5)), ("Q", "a", 7, None)]
    events = spark.createDataFrame(rows, "plant string, inverter_id string, error_code long, ts timestamp_ntz")
    got = sorted(map(tuple, faults.disturbances(events).collect()))
    assert got == [("P", at(0), at(15), [5, 7], 2, 2, 0), ("P", at(31), at(31), [5], 1, 1, 1),
                   ("P", at(month), at(month), [7], 1, 1, 2), ("P", at(month + 32), at(month + 32), [7], 1, 1, 1),
                   ("Q", at(5), at(5), [7], 1, 1, 0)]
    found = faults.grid_disturbances(spark, sf01)
    assert found.count() > 0 and found.schema["previous_30_days"].dataType.simpleString() == "int"
