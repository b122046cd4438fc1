"""Melting the wide exports and conforming workbook cells, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pvlake.operators import conform
from pvlake.sources.cells import detect_date_header
from tests.builders import cells, sheet, wide

MON = ["inv_01_01_001_p_ac_kw", "inv_01_01_001_i_dc_a", "inv_01_01_001_u_dc_v", "inv_01_01_002_p_ac_kw",
       "weather_irradiation_ghi_w_m2", "sun_altitude_deg", "plant_dv_pct", "plant_evu_pct",
       "janitza_p_ac_kw", "weather_irradiation_poa_backup_w_m2"]


@pytest.fixture
def monitoring(spark):
    return wide(spark, MON, [
        ("P1", "2020.1.1 10:00", 5.0, 8.0, 600.0, 4.0, 700.0, 20.0, 100.0, 100.0, -9.0, 900.0),
        ("P1", "2020.01.01 10:05", None, None, None, None, None, None, None, None, None, None),
        ("P1", "2020.01.01 10:05", None, None, None, None, None, None, None, None, None, None),
    ])


def test_fact_power_keeps_every_row_and_inverter(monitoring):
    fp = conform.fact_power(monitoring)
    rows = fp.orderBy("ts", "inverter_id").collect()
    assert len(rows) == 3 * 2                     # input rows x inverters, repeats and all-NULL kept
    first = rows[0]
    assert (first.inverter_id, first.p_ac_kw, first.i_dc_a, first.u_dc_v) == ("INV 01.01.001", 5.0, 8.0, 600.0)
    assert rows[1].inverter_id == "INV 01.01.002" and rows[1].i_dc_a is None   # no DC columns
    assert rows[2].ts == dt.datetime(2020, 1, 1, 10, 5)


def test_power_only_melt_matches_full_melt(monitoring):
    full = conform.fact_power(monitoring).select("plant", "ts", "inverter_id", "p_ac_kw")
    narrow = conform.fact_power(monitoring, channels=("p_ac_kw",))
    assert sorted(full.collect()) == sorted(narrow.collect())


@pytest.mark.parametrize("size", [1, 2, 16])
def test_power_melted_in_groups_has_the_same_rows(spark, monitoring, size):
    odd = wide(spark, MON, [(None, "2020.01.01 10:10", 1.0, *[None] * 9), ("", None, 2.0, *[None] * 9)])
    for export in (monitoring, monitoring.union(odd), monitoring.limit(0), monitoring.select("plant", "timestamp", "sun_altitude_deg")):
        grouped, whole = conform.fact_power_in_groups(export, size), conform.fact_power(export)
        assert grouped.dtypes == whole.dtypes
        assert sorted(map(str, grouped.collect())) == sorted(map(str, whole.collect()))


def test_fact_plant_picks_leftmost_and_fills_missing(monitoring):
    row = conform.fact_plant(monitoring).orderBy("ts").first()
    assert row.irradiation_wm2 == 700.0           # ghi comes before the backup sensor
    assert row.plant_pac_kw == -9.0 and row.temp_ambient_c is None and row.cosphi is None


def test_fault_events_filter_and_codes(spark, monitoring):
    errors = wide(spark, ["inv_01_01_001_error", "inv_01_01_001_operational_state", "inv_01_01_002_error",
                          "inv_01_09_066_error"], [
        ("P1", "2020.01.01 10:00", 0.0, 1.0, None, 655379.0),
        ("P1", "2020.01.01 10:05", 655379.0, 2.5, -1.0, 655379.0),
    ])
    fe = conform.fault_events(errors, monitoring).orderBy("inverter_id").collect()
    assert [(r.inverter_id, r.error_code, r.op_state) for r in fe] == [
        ("INV 01.01.001", 655379, 2), ("INV 01.01.002", -1, None)]


def test_bad_timestamp_fails(spark):
    bad = wide(spark, ["inv_01_01_001_p_ac_kw"], [("P1", "yesterday", 1.0)])
    with pytest.raises(Exception):
        conform.fact_power(bad).collect()


OVERVIEW = "plants/P1/Additional_Data/System_Overview.xlsx"
HEADERS = ["WR-Type", "Description", "Location", "Manufacturer", "Module Type", "kWp Module", "Modules",
           "PDC (kWp)", "Strings"]


def overview(rows):
    grid = {(2, c): ("s", h) for c, h in enumerate(HEADERS)}
    for r, values in enumerate(rows, start=3):
        for c, v in enumerate(values):
            if v is not None:
                grid[(r, c)] = ("n" if isinstance(v, (int, float)) else "s", str(v))
    return sheet(OVERVIEW, "Übersicht", 0, grid)


def test_dim_inverters_merges_subarrays(spark):
    rows = overview([
        ["Inverter", "WR 1.1.1", None, "Maker", "B", 0.4, 25, 10.0, 2],
        ["Inverter", "WR 01 .01 .001", "Roof", None, "A", 0.3, 10, 5.0, 1],
        ["Meter", "WR 1.1.9", "Roof", None, None, None, None, 3.0, None],
        ["Inverter", "WR 1.1.2", None, None, None, "n/a", "0,4", None, None],
    ])
    dim = {r.inverter_id: r for r in conform.dim_inverters(cells(spark, rows)).collect()}
    one = dim["INV 01.01.001"]
    assert (one.location, one.manufacturer, one.module_type, one.kwp, one.n_modules, one.wp_per_module) == (
        "Roof", "Maker", "A + B", 15.0, 35, 0.4)
    two = dim["INV 01.01.002"]
    assert (two.kwp, two.module_type, two.n_modules, two.n_strings, two.wp_per_module) == (0.0, "", 0, 0, None)
    assert "INV 01.01.009" not in dim            # not an inverter row


TARIFF = "plants/P1/Additional_Data/feed-in-tariffs_2020-01.xlsx"


def test_dim_tariff_values_and_labels(spark):
    grid = {(0, 0): ("s", "junk"), (1, 0): ("s", "Woche"),
            (1, 1): ("d", "2020-01-03 00:00:00"), (1, 2): ("d", "2020-01-10 00:00:00"),
            (1, 3): ("d", "2020-01-17 00:00:00"), (1, 4): ("d", "2020-01-24 00:00:00"),
            (2, 0): ("s", "WR 1.1.1"), (2, 1): ("n", "12.5"), (2, 2): ("n", "0"), (2, 3): ("s", "n/a"),
            (3, 0): ("s", "Total"), (3, 1): ("n", "99")}
    got = sorted((r.inverter_id, str(r.week_start), r.tariff_ct_kwh)
                 for r in conform.dim_tariff(cells(spark, sheet(TARIFF, "Tabelle1", 0, grid))).collect())
    assert got == [("INV 01.01.001", "2020-01-03", 12.5), ("INV 01.01.001", "2020-01-10", 0.0)]


def test_date_header_needs_more_than_half(spark):
    grid = {(1, 1): ("d", "2020-01-03 00:00:00"), (1, 2): ("d", "2020-01-10 00:00:00"),
            (1, 3): ("s", "KW 3"), (1, 4): ("s", "KW 4"), (2, 0): ("s", "WR 1.1.1"), (2, 4): ("n", "1")}
    out = detect_date_header(cells(spark, sheet(TARIFF, "Tabelle1", 0, grid))).first()
    assert (out.header_row, out.n_dates, out.width) == (None, 2, 4)
    assert conform.dim_tariff(cells(spark, sheet(TARIFF, "Tabelle1", 0, grid))).count() == 0


def test_ticket_headers_are_cleaned_and_renamed(spark):
    book = "plants/P1/Additional_Data/Tickets.xlsx"
    grid = {(0, 0): ("s", "Start Date"), (0, 1): ("s", "Uhrzeit Beginn"),
            (0, 2): ("s", "Störungsart / Beanstandung"), (1, 0): ("d", "2019-06-20 00:00:00"),
            (1, 1): ("s", "09:03"), (1, 2): ("s", "Isolationsfehler")}
    heads = {r.raw_header: r.final_name for r in conform.ticket_headers(cells(spark, sheet(book, "2019-2020", 0, grid))).collect()}
    assert heads == {"Start Date": "start_date", "Uhrzeit Beginn": "start_time",
                     "Störungsart / Beanstandung": "fault_type"}
    legacy = conform.tickets_legacy(cells(spark, sheet(book, "2019-2020", 0, grid))).first()
    assert (legacy.plant, str(legacy.start_date), legacy.start_time, legacy.fault_type) == (
        "P1", "2019-06-20", "09:03", "Isolationsfehler")
