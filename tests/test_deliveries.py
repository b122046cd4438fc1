"""Deliveries that arrive twice, out of order, and after a stop leave the tables of one full load."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest

from pvlake import deliveries as D
from pvlake import warehouse as W
from pvlake.operators.star import TABLES, Star
from tests.builders import cells, sheet, wide

POWER, ERROR = ["inv_01_02_011_p_ac_kw", "sun_altitude_deg"], ["inv_01_02_011_error"]
# Made-up exports of three years, with a repeated row and a year without faults.
MONITORING = {"2019": [("SP-1", "2019.12.31 23:55", 1.0, -3.0)] * 2, "2020": [("SP-1", "2020.1.1 0:00", None, -2.0), ("SP-2", "2020.06.01 12:00", 5.0, 50.0)],
              "2021": [("SP-2", "2021.06.01 12:00", 6.0, 50.0)]}
ERRORS = {"2019": [("SP-1", "2019.12.31 23:55", 7.0)], "2020": [("SP-1", "2020.1.1 0:00", 8.0), ("SP-1", "2020.1.1 0:05", 0.0)], "2021": []}


@pytest.fixture
def inputs(spark):
    books = cells(spark, sheet("plants/SP-1/Additional_Data/Tickets.xlsx", "2020-2026", 0,
                               {(0, 0): ("s", "Component"), (1, 0): ("s", "INV 01.02.011")}))
    dictionary = cells(spark, sheet("Errorcodes/errorcodes_description.xlsx", "Fehlercodes", 0,
                                    {(0, 1): ("s", "Hex"), (0, 2): ("s", "Dezimal"), (0, 3): ("s", "Code"), (1, 1): ("s", "000007"), (1, 2): ("n", "7")}))
    years = {y: (wide(spark, POWER, MONITORING[y]), wide(spark, ERROR, ERRORS[y])) for y in MONITORING}
    return years, books, dictionary


def stored(spark):
    return {name: sorted(map(str, W.read_stored(spark, name).collect())) for name in TABLES}


def full_load(spark, monitoring, errors, books, dictionary):
    star = Star(spark, wide(spark, POWER, monitoring), wide(spark, ERROR, errors), books, dictionary)
    return {name: sorted(map(str, star.table(name).collect())) for name in TABLES}


def everything(rows):
    return [row for part in rows.values() for row in part]


def test_stopped_and_repeated_deliveries_equal_one_load(spark, inputs, monkeypatch):
    years, *books = inputs
    source = uuid.uuid4().hex
    assert D.DeliveredStar(spark, source).deliver("2021", *years["2021"], *books)
    before = stored(spark)

    with monkeypatch.context() as stopped:
        stopped.setattr(D, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            D.DeliveredStar(spark, source).deliver("2020", *years["2020"])
    assert stored(spark) == before  # nothing of the stopped delivery shows

    star = D.DeliveredStar(spark, source)
    assert [star.deliver(y, *years[y], *books) for y in ("2021", "2020", "2019", "2020", "2019")] == [False, True, True, False, False]
    assert stored(spark) == full_load(spark, everything(MONITORING), everything(ERRORS), *books)
    log = {(r.part, r.table_name): r.n_rows for r in star.log().collect()}
    assert log == {("2019", "fact_power"): 2, ("2019", "fact_plant"): 2, ("2019", "fault_events"): 1, ("2020", "fact_power"): 2, ("2020", "fact_plant"): 2,
                   ("2020", "fault_events"): 1, ("2021", "fact_power"): 1, ("2021", "fact_plant"): 1, ("2021", "fault_events"): 0}


def test_a_delivery_is_summed_up_without_reading_its_tables_again(spark, inputs, monkeypatch):
    years, *books = inputs
    monkeypatch.setattr(D, "store_table", lambda *given: W.store_table(*given) and None)  # stored, but not handed back
    star = D.DeliveredStar(spark, uuid.uuid4().hex)
    star.deliver("2020", *years["2020"], *books)
    star.deliver("2021", *years["2021"])
    star.correct("2020", *[export.distinct().where("plant = 'SP-1'") for export in years["2020"]])
    new_year, june, next_june = datetime(2020, 1, 1), datetime(2020, 6, 1, 12), datetime(2021, 6, 1, 12)
    assert {tuple(r) for r in star.log().collect()} == {
        ("delivery", "2020", "fact_power", 2, new_year, june), ("delivery", "2020", "fact_plant", 2, new_year, june),
        ("delivery", "2020", "fault_events", 1, new_year, new_year),
        ("delivery", "2021", "fact_power", 1, next_june, next_june), ("delivery", "2021", "fact_plant", 1, next_june, next_june),
        ("delivery", "2021", "fault_events", 0, None, None),
        ("correction", "2020", "fact_power", 1, new_year, new_year), ("correction", "2020", "fact_plant", 1, new_year, new_year),
        ("correction", "2020", "fault_events", 1, new_year, new_year)}


def test_a_correction_replaces_its_delivery_only(spark, inputs):
    years, *books = inputs
    star = D.DeliveredStar(spark, uuid.uuid4().hex)
    with pytest.raises(LookupError):
        star.correct("2019", *years["2019"])
    for year, exports in years.items():
        star.deliver(year, *exports, *books)
    assert star.correct("2019", *[export.distinct() for export in years["2019"]])
    assert not star.correct("2019", *years["2019"])  # already applied
    assert stored(spark) == full_load(spark, [MONITORING["2019"][0], *MONITORING["2020"], *MONITORING["2021"]], everything(ERRORS), *books)


def test_another_load_in_between_starts_the_tables_anew(spark, inputs):
    years, *books = inputs
    source = uuid.uuid4().hex
    D.DeliveredStar(spark, source).deliver("2019", *years["2019"], *books)
    D.DeliveredStar(spark, uuid.uuid4().hex).deliver("2020", *years["2020"], *books)
    assert D.DeliveredStar(spark, source).deliver("2019", *years["2019"], *books)
    assert W.read_stored(spark, "fact_power").count() == 2
