"""Loading, restarting, the SQL surface and JSON previews."""

from __future__ import annotations

import json
import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from pvlake import warehouse as W
from pvlake.operators.star import TABLES
from pvlake.plans import loading


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_load_twice_equals_once_and_restart(spark, sf001):
    first = counts(W.load_all(spark, sf001))
    snapshot = {t: sorted(W.read_stored(spark, t).collect()) for t in ["fact_plant", "dim_inverters", "dim_tariff"]}
    with pytest.raises(W.LoadStopped):
        W.load_all(spark, sf001, stop_after=2)
    again = counts(W.load_all(spark, sf001))
    assert first == again and set(first) == set(TABLES)
    for t, rows in snapshot.items():
        assert sorted(W.read_stored(spark, t).collect()) == rows


def most_inverters_in_a_file(fact_power):
    return fact_power.groupBy(F.input_file_name()).agg(F.countDistinct("inverter_id").alias("n")).agg(F.max("n")).first()[0]


def test_a_load_melts_few_inverters_in_each_task(spark, sf001):
    stored = W.load_tables(spark, sf001)["fact_power"]
    assert stored.select("inverter_id").distinct().count() > 16 >= most_inverters_in_a_file(stored)


def test_a_load_that_stops_melts_few_inverters_in_each_task(spark, sf001, monkeypatch):
    stored, store = {}, W.store_table
    monkeypatch.setattr(W, "store_table", lambda spark, df, name, version: stored.update({name: store(spark, df, name, version)}))
    with pytest.raises(W.LoadStopped):
        W.load_tables(spark, sf001, stop_after=1)
    assert most_inverters_in_a_file(stored["fact_power"]) <= 16


@pytest.mark.parametrize("text", [
    "DROP TABLE fact_power",
    "INSERT INTO fact_plant SELECT * FROM fact_plant",
    "WITH x AS (SELECT 1) INSERT INTO fact_plant SELECT * FROM fact_plant",
    "SELECT 1; DROP TABLE fact_power",
    "CREATE TABLE t AS SELECT 1",
    "SELECT reflect('java.lang.System', 'setProperty', 'a', 'b')",
    "SELECT r'\\', `java_method`('java.lang.System', 'setProperty', 'a', 'b')",
])
def test_run_sql_refuses_changes(spark, sf001, text):
    W.load_all(spark, sf001)
    with pytest.raises(PermissionError):
        W.run_sql(spark, text)


def test_run_sql_reads_views(spark, sf001):
    W.load_all(spark, sf001)
    out = W.run_sql(spark, "SELECT inverter_id, avg_pr FROM v_inverter_summary ORDER BY inverter_id LIMIT 3")
    assert out.columns == ["inverter_id", "avg_pr"] and out.count() == 3


@pytest.mark.parametrize("text", ["SELECT 'a;b' AS x", "SELECT 'a;b' AS x; -- done; over", "SELECT 'a;b' AS x -- last"])
def test_run_sql_takes_semicolons_in_text_and_comments(spark, text):
    assert W.run_sql(spark, text).first().x == "a;b"


@pytest.mark.parametrize("n, shown, truncated", [(0, 0, None), (200, 200, False), (201, 200, True)])
def test_preview_json_limits(spark, n, shown, truncated):
    df = spark.range(n).selectExpr("id", "CAST(NULL AS STRING) AS note",
                                   "TIMESTAMP_NTZ'2020-01-02 03:04:05' AS ts")
    rows = W.preview_json(df, ["id"]).collect()
    assert len(rows) == shown
    if rows:
        assert rows[0].row_no == 1 and rows[0].total_rows == n and rows[0].truncated is truncated
        record = json.loads(rows[0].record)
        assert record == {"id": 0, "note": None, "ts": "2020-01-02T03:04:05"}


def test_stored_rows_outlive_later_and_simultaneous_loads(spark, sf001):
    first = W.load_tables(spark, sf001)["dim_inverters"]
    want = first.count()
    with ThreadPoolExecutor(2) as pool:
        both = list(pool.map(lambda _: W.load_tables(spark, sf001)["dim_inverters"], range(2)))
    assert [df.count() for df in (first, *both)] == [want] * 3


def test_jobs_can_store_tables_at_the_same_time(spark, sf001):
    jobs = [loading.build_dim_tariff, loading.build_dim_inverters, loading.build_fault_events, loading.build_fact_plant] * 2
    with ThreadPoolExecutor(len(jobs)) as pool:
        counts = list(pool.map(lambda job: job(spark, sf001).count(), jobs))
    assert counts[:4] == counts[4:] and min(counts) > 0


def test_stopped_load_stays_invisible(spark):
    table = spark.range(3).toDF("error_code")
    W.store_table(spark, table, "trial")
    W.store_table(spark, table.limit(1), "trial", version=W.new_version())
    assert W.read_stored(spark, "trial").count() == 3


def test_stored_load_serves_until_its_inputs_change(spark, sf001, tmp_path, monkeypatch):
    data_dir = shutil.copytree(sf001, tmp_path / "inputs")
    want = {name: df.count() for name, df in W.current_tables(spark, str(data_dir)).items()}

    def loaded_again(*_):
        raise RuntimeError("loaded again")

    monkeypatch.setattr(W, "load_tables", loaded_again)
    assert {name: df.count() for name, df in W.current_tables(spark, str(data_dir)).items()} == want
    os.utime(data_dir / "dictionary_cells.parquet", (1, 1))
    with pytest.raises(RuntimeError, match="loaded again"):
        W.current_tables(spark, str(data_dir))


def test_preview_keeps_the_order_of_the_result(spark):
    rows = W.preview_json(spark.range(5).orderBy("id", ascending=False), limit=2).collect()
    assert [(r.row_no, json.loads(r.record)["id"], r.total_rows, r.truncated) for r in rows] == [(1, 4, 5, True), (2, 3, 5, True)]
