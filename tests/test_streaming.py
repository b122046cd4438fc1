"""Streams over several arrival files, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
import uuid

from pvlake.operators import energy as E
from pvlake.plans import quality
from pvlake.operators.star import Star
from pvlake.streaming import jobs


def split_into_files(spark, data_dir, name, parts):
    """Write the export as several files of an arrival folder, rows kept in file order."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    rows = df.collect()
    step = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    # Flatten: one parquet file per arrival, named in order.
    out = tempfile.mkdtemp(prefix="arrivals-flat-")
    for i in range(parts):
        sub = os.path.join(folder, f"part{i}")
        if os.path.isdir(sub):
            f = [x for x in os.listdir(sub) if x.endswith(".parquet")][0]
            os.link(os.path.join(sub, f), os.path.join(out, f"{name}_{i:03d}.parquet"))
    return out


def test_daily_energy_stream_with_restart(spark, sf001):
    folder = split_into_files(spark, sf001, "monitoring_wide", 3)
    source = f"{folder}/monitoring_wide_*.parquet"
    jobs.run_daily_energy_stream(spark, source, files_per_batch=1)
    again = jobs.run_daily_energy_stream(spark, source, files_per_batch=1)   # restart: nothing new
    batch = E.energy(Star.from_dir(spark, sf001).power, "day")
    key = ("plant", "inverter_id", "day")
    got = {tuple(r[k] for k in key): (r.kwh, r.n_slots) for r in again.collect()}
    want = {tuple(r[k] for k in key): (r.kwh, r.n_slots) for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, (kwh, n) in want.items():
        assert got[k][1] == n
        assert (kwh is None and got[k][0] is None) or abs(got[k][0] - kwh) < 1e-9


def test_replayed_batch_changes_nothing(spark):
    table = jobs.DailyEnergyTable(spark, f"trial-{uuid.uuid4().hex}")
    day = dt.date(2021, 3, 31)
    sums = lambda *rows: spark.createDataFrame(rows, jobs.DAILY_ENERGY)
    assert table.add(0, sums(("SP-1", "INV 1", day, None, 2), ("SP-1", "INV 1", day + dt.timedelta(days=1), 1.0, 1)))
    assert table.add(1, sums(("SP-1", "INV 1", day, 4.0, 3))) and not table.add(1, sums(("SP-1", "INV 1", day, 4.0, 3)))
    assert table.add(2, sums()) and table.add(3, sums(("SP-1", "INV 2", day, None, 1)))
    assert sorted(tuple(r)[1:] for r in table.read().collect()) == [
        ("INV 1", day, 4.0, 5), ("INV 1", day + dt.timedelta(days=1), 1.0, 1), ("INV 2", day, None, 1)]


SECOND_SESSION = """
import sys
from pvlake.session import get_session
from pvlake.streaming import jobs
source, warehouse = sys.argv[1:]
spark = get_session(master="local[2]", conf={"spark.pvlake.warehouse.dir": warehouse, "spark.sql.shuffle.partitions": "2",
                                             "spark.checkpoint.dir": warehouse + "/checkpoints"})
rows = jobs.run_daily_energy_stream(spark, source, files_per_batch=1).groupBy().sum("n_slots").first()[0]
episodes = jobs.run_curtailment_stream(spark, source, files_per_batch=1).count()
print("found", rows, episodes)
"""


def test_a_new_session_goes_on_where_the_last_one_stopped(spark, sf001):
    """Half of the files arrive before the first session ends, the rest before the second starts."""
    arrived, later = split_into_files(spark, sf001, "monitoring_wide", 4), tempfile.mkdtemp(prefix="arrivals-later-")
    warehouse = tempfile.mkdtemp(prefix="streams-")
    found = []
    for files in (sorted(os.listdir(arrived))[:2], sorted(os.listdir(arrived))[2:], []):
        for f in files:
            os.link(os.path.join(arrived, f), os.path.join(later, f))
        out = subprocess.run([sys.executable, "-c", SECOND_SESSION, f"{later}/monitoring_wide_*.parquet", warehouse],
                             capture_output=True, text=True, timeout=600, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
        found.append(next((line for line in out.stdout.splitlines() if line.startswith("found")), out.stderr[-2000:]))
    star = Star.from_dir(spark, sf001)
    assert found[1] == found[2] == f"found {star.power.count()} {quality.curtailment_episodes(spark, sf001).count()}"
    assert found[0] != found[1]


def test_fault_event_stream_counts_rows_once(spark, sf001):
    folder = split_into_files(spark, sf001, "errorcodes_wide", 2)
    source = f"{folder}/errorcodes_wide_*.parquet"
    mon = spark.read.parquet(f"{sf001}/monitoring_wide.parquet")
    jobs.run_fault_event_stream(spark, source, mon, files_per_batch=1)
    got = jobs.run_fault_event_stream(spark, source, mon, files_per_batch=1)
    want = Star.from_dir(spark, sf001).fault_events
    assert sorted(got.collect()) == sorted(want.collect())


def test_curtailment_stream_equals_batch(spark, sf001):
    folder = split_into_files(spark, sf001, "monitoring_wide", 3)
    source = f"{folder}/monitoring_wide_*.parquet"
    got = jobs.run_curtailment_stream(spark, source, files_per_batch=1)
    want = quality.curtailment_episodes(spark, sf001)
    assert sorted(got.collect()) == sorted(want.collect())
