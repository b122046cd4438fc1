"""Incremental maintenance: monthly PR refresh and upserts of re-sent telemetry.

Both keep their state as plain Parquet folders under the warehouse root and
rewrite only the partitions a new batch touches (dynamic partition
overwrite).  New partition contents are checkpointed before they are
written, which cuts the lineage back to the table being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pvlake.functions.columns import month_start, parse_ts, round_half_away, safe_ratio
from pvlake.operators import conform
from pvlake.operators.star import Star
from pvlake.session import checkpoint_root, path_key, table_path
from pvlake.sources.wide import MONITORING, read_table
from pvlake.warehouse import new_version

MONTHLY_PR_COLUMNS = ["plant", "inverter_id", "month", "kwh", "kwp", "sun_kwh_m2", "pr"]
SPLIT_TS = "2021-01-01 00:00:00"


def _sums(monitoring: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Additive monthly sums of one batch: (energy per inverter, irradiance per plant)."""
    power = conform.fact_power(monitoring, channels=("p_ac_kw",))
    energy = power.groupBy("plant", "inverter_id", month_start("ts").alias("month")).agg(
        F.sum("p_ac_kw").alias("p_sum"), F.count("p_ac_kw").alias("p_count"))
    plant = conform.fact_plant(monitoring)
    sun = plant.groupBy("plant", month_start("ts").alias("month")).agg(
        F.sum("irradiation_wm2").alias("g_sum"), F.count("irradiation_wm2").alias("g_count"))
    return energy, sun


def _pr_from_sums(energy: DataFrame, sun: DataFrame, dim_inverters: DataFrame) -> DataFrame:
    e = energy.groupBy("plant", "inverter_id", "month").agg(F.sum("p_sum").alias("p"), F.sum("p_count").alias("pc"))
    g = sun.groupBy("plant", "month").agg(F.sum("g_sum").alias("g"), F.sum("g_count").alias("gc"))
    kwh = F.when(F.col("pc") > 0, F.col("p") / 12)
    ins = F.when(F.col("gc") > 0, F.col("g") / 12 / 1000)
    joined = (e.select("plant", "inverter_id", "month", kwh.alias("kwh_raw"))
              .join(g.select("plant", "month", ins.alias("sun_raw")), ["plant", "month"])
              .join(dim_inverters.select("plant", "inverter_id", "kwp"), ["plant", "inverter_id"]))
    return joined.select("plant", "inverter_id", "month",
                         round_half_away("kwh_raw", 1).alias("kwh"), "kwp",
                         round_half_away("sun_raw", 1).alias("sun_kwh_m2"),
                         round_half_away(safe_ratio(safe_ratio("kwh_raw", "kwp"), F.col("sun_raw")), 3).alias("pr"))


class MonthlyPrStore:
    """Stored monthly PR with per-batch sum logs, refreshed one batch at a time."""

    def __init__(self, spark: SparkSession, name: str = "monthly_pr_incremental"):
        self.spark = spark
        root = table_path(spark, name)
        self.energy_log, self.sun_log, self.table = f"{root}/energy_log", f"{root}/sun_log", f"{root}/pr"

    def merge(self, batch_id: str, monitoring: DataFrame, dim_inverters: DataFrame) -> None:
        """Log the batch's sums and recompute the PR of the months it touches."""
        energy, sun = _sums(monitoring)
        # Re-running a batch replaces its own log folder, so it never counts twice.
        energy.write.mode("overwrite").parquet(f"{self.energy_log}/batch={batch_id}")
        sun.write.mode("overwrite").parquet(f"{self.sun_log}/batch={batch_id}")
        # Both sums have a row for each month of the batch; the log's sums are far fewer than readings.
        touched = self.spark.read.parquet(f"{self.sun_log}/batch={batch_id}").select("month").distinct()
        all_e = self.spark.read.parquet(self.energy_log).join(touched, "month", "left_semi")
        all_g = self.spark.read.parquet(self.sun_log).join(touched, "month", "left_semi")
        checkpoint_root(self.spark)
        fresh = _pr_from_sums(all_e, all_g, dim_inverters).checkpoint()
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.table))

    def read(self) -> DataFrame:
        schema = ("plant string, inverter_id string, kwh double, kwp double, sun_kwh_m2 double, pr double, "
                  "month timestamp_ntz")
        return self.spark.read.schema(schema).parquet(self.table).select(*MONTHLY_PR_COLUMNS)


def refresh_monthly_pr_incremental(spark: SparkSession, data_dir: str, split: str = SPLIT_TS) -> DataFrame:
    """Store monthly PR from rows before ``split``, then merge the later rows as a second batch.

    Each call stores a new version, so nothing of an earlier input stays.
    """
    s = Star.from_dir(spark, data_dir)
    ts = parse_ts("timestamp")
    cut = F.lit(split).cast("timestamp_ntz")
    store = MonthlyPrStore(spark, f"monthly_pr_incremental-{path_key(data_dir)}/version-{new_version()}")
    store.merge("initial", s.monitoring.where(ts < cut), s.dim_inverters)
    store.merge("second", s.monitoring.where(~(ts < cut)), s.dim_inverters)
    return store.read()


# ------------------------------------------------------------------ upserts

def newest_rows(wide: DataFrame) -> DataFrame:
    """Keep the newest row per (plant, slot) of a wide export.

    Re-sent slots are appended to later files or later in the same file, so
    "newest" is the greatest (file modification time, file path, row index).
    """
    pos = F.struct(F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"),
                   F.col("_metadata.row_index"))
    cols = list(wide.columns)
    ranked = wide.select(parse_ts("timestamp").alias("_ts"), *cols, pos.alias("_pos"))
    newest = ranked.groupBy("plant", "_ts").agg(F.max_by(F.struct(*cols), "_pos").alias("r"))
    return newest.select("r.*")


def upsert_readings(spark: SparkSession, updates: DataFrame, name: str = "fact_power_latest") -> DataFrame:
    """Upsert the newest readings of ``updates`` into a fact table keyed by (plant, ts, inverter).

    Only the (plant, month) partitions the updates touch are rewritten: their
    stored rows without a newer reading are kept, and the new readings
    replace the rest.
    """
    path = table_path(spark, name)
    power = conform.fact_power(newest_rows(updates)).withColumn("month", month_start("ts"))
    touched = power.select("plant", "month").distinct()
    try:
        stored = spark.read.schema(power.schema).parquet(path)
        current = stored.join(touched, ["plant", "month"], "left_semi")
        kept = current.join(power.select("plant", "ts", "inverter_id"), ["plant", "ts", "inverter_id"], "left_anti")
        merged = kept.select(*power.columns).unionByName(power)
    except AnalysisException:
        merged = power  # first load: nothing stored yet
    checkpoint_root(spark)
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("plant", "month").parquet(path))
    return spark.read.schema(power.schema).parquet(path).select(*conform.FACT_POWER_COLUMNS)


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading per plant, inverter and slot of the telemetry export, upserted into storage."""
    wide = read_table(spark, data_dir, MONITORING)
    return upsert_readings(spark, wide, f"fact_power_latest-{path_key(data_dir)}")
