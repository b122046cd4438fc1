"""Column functions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from pvlake.functions import (
    clean_name,
    code_to_hex,
    epoch_ms,
    from_epoch_ms,
    hex_to_code,
    lenient_number,
    month_start,
    normalize_id,
    normalize_label,
    parse_ts,
    round_half_away,
    to_code,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_ts_padded_and_unpadded(spark):
    df = one_col(spark, ["2016.12.31 22:00", "2019.3.7 6:05", "2019.03.07 06:05", None])
    got = [r[0] for r in df.select(parse_ts("x")).collect()]
    assert got == [dt.datetime(2016, 12, 31, 22, 0), dt.datetime(2019, 3, 7, 6, 5),
                   dt.datetime(2019, 3, 7, 6, 5), None]


def test_parse_ts_fails_on_junk(spark):
    df = one_col(spark, ["junk"])
    with pytest.raises(Exception):
        df.select(parse_ts("x")).collect()


@pytest.mark.parametrize("label, expected", [
    ("WR 01 .01 .001", "INV 01.01.001"),
    ("WR 1.2.3", "INV 01.02.003"),
    ("INV 01.01.001 / P_AC (kW)", "INV 01.01.001"),
    ("WR 1.2", None),
    (None, None),
    ("123.4.5678", "INV 123.04.5678"),
    ("1.2.3.4", "INV 01.02.003"),
    ("Wechselrichter 01.02.011", "INV 01.02.011"),
])
def test_normalize_id(spark, label, expected):
    got = one_col(spark, [label]).select(normalize_id("x")).first()[0]
    assert got == expected
    assert normalize_label(label) == expected


def test_normalize_id_is_idempotent(spark):
    df = one_col(spark, ["WR 1.2.3", "INV 123.04.5678"]).select(normalize_id("x").alias("x"))
    again = df.select(normalize_id("x").alias("y"), "x").collect()
    assert all(r.x == r.y for r in again)


@pytest.mark.parametrize("raw, expected", [
    ("Störungsart / Beanstandung", "stoerungsart_beanstandung"),
    (" Ausmaß (%) ", "ausmass"),
    ("Café", "café"),
    ("Anzahl/Ausmaß betroffener Komponente", "anzahl_ausmass_betroffener_komponente"),
    ("Incident duration (days)", "incident_duration_days"),
])
def test_clean_name(spark, raw, expected):
    assert one_col(spark, [raw]).select(clean_name("x")).first()[0] == expected


def test_lenient_number(spark):
    got = [r[0] for r in one_col(spark, ["12.5", "0", "n/a", "", "0,4", "1d", "NaN", " 7 ", "-3e2", None])
           .select(lenient_number("x")).collect()]
    assert got == [12.5, 0.0, None, None, None, None, None, 7.0, -300.0, None]


def test_round_half_away_scaled(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.1245,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got[0] == 1.0            # 1.005 * 100 is 100.49999... in binary
    assert [r[0] for r in df.select(round_half_away("x", 0)).collect()][1:3] == [3.0, -3.0]
    assert got[4] is None


def test_to_code_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.7,), (2.5,), (3.5,), (-1.0,)], "x double")
    assert [r[0] for r in df.select(to_code("x")).collect()] == [3, 2, 4, -1]


def test_hex_round_trip(spark):
    df = one_col(spark, ["0A0013", "0a0013", "zz"])
    got = [r[0] for r in df.select(hex_to_code("x")).collect()]
    assert got == [655379, 655379, None]
    back = spark.createDataFrame([(655379,)], "x long").select(code_to_hex("x")).first()[0]
    assert back == "0A0013"


def test_month_start_and_epoch_ms_are_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 55),)], "ts timestamp_ntz")
    row = df.select(month_start("ts").alias("m")).select("m", epoch_ms("m").alias("ms")).first()
    assert row.m == dt.datetime(2024, 3, 1)
    assert row.ms == 1709251200000
    back = df.select(month_start("ts").alias("m")).select(epoch_ms("m").alias("ms")).select(
        from_epoch_ms("ms")).first()[0]
    assert back == dt.datetime(2024, 3, 1)

