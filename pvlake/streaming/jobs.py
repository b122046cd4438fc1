"""Structured Streaming jobs over arriving export files.

Exports land as Parquet files in a folder; a stream reads every file matching
a glob, in arrival order.  Progress lives in a checkpoint under the shared
checkpoint folder, so a stopped job restarts where it left off:

* fault events are appended through the file sink, whose commit log makes
  each input row count exactly once;
* daily energy is a stored table: each micro-batch adds its sums to the months
  it touches and publishes their new versions together with its own number, so a
  replayed batch is recognised and changes nothing, and late rows simply add to
  their day;
* curtailment episodes log the curtailed rows the same way and, after each
  batch, recompute the episodes of the plants that batch touched, replacing
  only those plants' partitions of the episode table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.functions.columns import format_period
from pvlake.operators import conform
from pvlake.operators import energy as E
from pvlake.plans.quality import curtailment_slots, episodes_from_slots
from pvlake.session import checkpoint_root, path_key, table_path, warehouse_root
from pvlake.sources.wide import ERRORS, MONITORING, read_table
from pvlake.warehouse import new_version, publish, published

EPISODE_COLUMNS = ["plant", "start_ts", "end_ts", "n_slots", "hours", "min_allowed_pct"]


def stream_locations(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """(output folder, progress folder) of a stream job reading ``source``.

    Both are fixed places in the warehouse, so that a new session goes on where
    the last one stopped.
    """
    key = f"{name}-{path_key(source)}"
    return f"{warehouse_root(spark)}/streams/{key}", f"{warehouse_root(spark)}/stream_progress/{key}"


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``source`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


# ------------------------------------------------------------------ fault events

def run_fault_event_stream(spark: SparkSession, source: str, monitoring: DataFrame,
                           files_per_batch: int | None = None) -> DataFrame:
    """Consume every file matching ``source`` and return the fault-event table."""
    out, ck = stream_locations(spark, "fault_events", source)
    schema = spark.read.parquet(source).schema
    events = conform.fault_events(read_stream(spark, source, schema, files_per_batch), monitoring)
    _run(events.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", ck).outputMode("append"))
    return spark.read.schema(events.schema).parquet(out)


def stream_fault_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the fault-event table current from arriving error-export files."""
    monitoring = read_table(spark, data_dir, MONITORING)
    return run_fault_event_stream(spark, f"{data_dir.rstrip('/')}/{ERRORS}*.parquet", monitoring)


# ------------------------------------------------------------------ daily energy

DAILY_ENERGY = "plant string, inverter_id string, day date, kwh double, n_slots bigint"


class DailyEnergyTable:
    """Stored daily energy in parts by month; only the months that a batch touches are written anew."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def _entries(self) -> DataFrame:
        return published(self.spark).where(F.col("table_name") == self.name)

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The table, or its rows in these months (``yyyy-MM``)."""
        newest = self._entries().where(F.col("part").isNotNull()).groupBy("part").agg(F.max("version").alias("version"))
        root = table_path(self.spark, self.name)
        paths = [f"{root}/version={r.version}/month={r.part}" for r in newest.collect()  # one row per month
                 if months is None or r.part in months]
        if not paths:
            return self.spark.createDataFrame([], DAILY_ENERGY)
        names = [c.split(" ")[0] for c in DAILY_ENERGY.split(", ")]
        return self.spark.read.schema(DAILY_ENERGY).option("basePath", root).parquet(*paths).select(*names)

    def add(self, batch_id: int, sums: DataFrame) -> bool:
        """Add a batch's daily sums, all or none of them; return False if the batch was added before.

        A day whose readings were all NULL so far keeps NULL energy.
        """
        if not self._entries().where(F.col("step") == str(batch_id)).isEmpty():
            return False
        checkpoint_root(self.spark)
        sums = sums.checkpoint()  # small next to the readings, and used twice
        months = [r[0] for r in sums.select(format_period("day")).distinct().collect()]
        merged = self.read(months).unionByName(sums).groupBy("plant", "inverter_id", "day").agg(
            F.sum("kwh").alias("kwh"), F.sum("n_slots").cast("long").alias("n_slots"))
        version = new_version()
        (merged.withColumn("month", format_period("day")).repartition("month").write
         .partitionBy("month").parquet(f"{table_path(self.spark, self.name)}/version={version}"))
        publish(self.spark, [{"table_name": self.name, "version": version, "part": month, "step": str(batch_id)} for month in months or [None]])
        return True


def run_daily_energy_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume ``source`` and return the stored daily-energy table."""
    _, ck = stream_locations(spark, "daily_energy_table", source)
    table = DailyEnergyTable(spark, f"stream_daily_energy-{path_key(source)}")
    schema = spark.read.parquet(source).schema
    _run(read_stream(spark, source, schema, files_per_batch).writeStream
         .foreachBatch(lambda batch, batch_id: table.add(batch_id, E.energy_from_wide(batch, "day")) and None)
         .option("checkpointLocation", ck))
    return table.read()


def stream_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily energy current from arriving telemetry files."""
    return run_daily_energy_stream(spark, f"{data_dir.rstrip('/')}/{MONITORING}*.parquet")


# ------------------------------------------------------------------ curtailment episodes

def run_curtailment_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume ``source`` and return the stored curtailment episodes."""
    out, ck = stream_locations(spark, "curtailment", source)
    slot_log, episodes = f"{out}/slots", f"{out}/episodes"
    schema = spark.read.parquet(source).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Only curtailed rows decide a slot's state and its least allowed power.
        plant = (conform.fact_plant(batch).where(E.is_curtailed())
                 .select("plant", "ts", "dv_pct", "evu_pct"))
        plant.write.mode("overwrite").parquet(f"{slot_log}/batch_id={batch_id}")
        touched = plant.select("plant").distinct()
        rows = spark.read.parquet(slot_log).join(touched, "plant", "left_semi")
        fresh = episodes_from_slots(curtailment_slots(rows))
        # Only the touched plants' partitions are replaced.
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("plant").parquet(episodes))

    _run(read_stream(spark, source, schema, files_per_batch).writeStream
         .foreachBatch(write_batch).option("checkpointLocation", ck))
    schema = "start_ts timestamp_ntz, end_ts timestamp_ntz, n_slots int, hours double, " \
             "min_allowed_pct double, plant string"
    return spark.read.schema(schema).parquet(episodes).select(*EPISODE_COLUMNS)


def stream_curtailment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep curtailment episodes current from arriving telemetry files."""
    return run_curtailment_stream(spark, f"{data_dir.rstrip('/')}/{MONITORING}*.parquet")
