"""Revenue jobs and the monthly operations report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.functions.columns import day_of, month_date
from pvlake.operators import energy as E
from pvlake.operators import tariffs as TF
from pvlake.operators.runs import runs
from pvlake.operators.star import Star
from pvlake.plans.analytics import production_gaps
from pvlake.warehouse import store_table

SLOT_HOURS = 5 / 60.0


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star schema over the raw inputs in ``data_dir``."""
    return Star.from_dir(spark, data_dir)


def _daily_revenue(s: Star) -> DataFrame:
    return TF.daily_revenue(s.energy("day"), s.dim_tariff)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy priced with the weekly tariff in force; unpriced days kept."""
    return _daily_revenue(star(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly euros with priced and unpriced energy."""
    return TF.monthly_revenue(_daily_revenue(star(spark, data_dir)))


def tariff_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverters with energy on days no tariff covers."""
    gaps = _daily_revenue(star(spark, data_dir)).where(F.col("tariff_ct_kwh").isNull())
    return gaps.groupBy("plant", "inverter_id").agg(
        F.count(F.lit(1)).alias("unpriced_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("unpriced_kwh"))


def monthly_plant_report_frame(s: Star) -> DataFrame:
    """One row per plant and month with energy, meter, insolation, revenue, faults and curtailment."""
    energy = (s.energy("month_date").groupBy("plant", "month")
              .agg(F.sum("kwh").alias("kwh")))
    meter = (E.meter_energy(s.fact_plant).groupBy("plant", month_date("day").alias("month"))
             .agg(F.sum("meter_kwh").alias("meter_kwh")))
    sun = E.insolation(s.fact_plant, "month_date").select("plant", "month", "sun_kwh_m2")
    revenue = (TF.monthly_revenue(_daily_revenue(s)).groupBy("plant", "month")
               .agg(F.sum("revenue_eur").alias("revenue_eur"), F.sum("unpriced_kwh").alias("unpriced_kwh")))
    faults = (s.fault_events.groupBy("plant", month_date("ts").alias("month"))
              .agg((F.count(F.lit(1)) * SLOT_HOURS).alias("fault_hours")))
    curtailed = (E.curtailment_hours(s.fact_plant).groupBy("plant", month_date("day").alias("month"))
                 .agg(F.sum("any_hours").alias("curtailed_hours")))
    keys = ["plant", "month"]
    out = (energy.join(sun, keys, "full").join(meter, keys, "left").join(revenue, keys, "left")
           .join(faults, keys, "left").join(curtailed, keys, "left"))
    return out.select("plant", "month", "kwh", "meter_kwh", "sun_kwh_m2", "revenue_eur",
                      F.coalesce("unpriced_kwh", F.lit(0.0)).alias("unpriced_kwh"),
                      F.coalesce("fault_hours", F.lit(0.0)).alias("fault_hours"),
                      F.coalesce("curtailed_hours", F.lit(0.0)).alias("curtailed_hours"))


def monthly_plant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as a table partitioned by month and return the stored rows."""
    report = monthly_plant_report_frame(star(spark, data_dir))
    return store_table(spark, report, "monthly_plant_report", partitions=["month"])


# ------------------------------------------------------------------ curtailment claims

def episode_losses(s: Star, gaps: DataFrame) -> DataFrame:
    """Energy and euros that each curtailment episode cost, with who ordered it.

    ``gaps`` are the slots' gaps by cause.  Losses are priced per inverter and day,
    summed per plant slot, and added up along the episode's run of slots.
    """
    lost = gaps.where(F.col("cause") == "curtailment").select(
        "plant", "inverter_id", "ts", day_of("ts").alias("day"), ((F.col("expected") - F.col("measured")) / E.SLOTS_PER_HOUR).alias("kwh"))
    priced = lost.join(TF.tariff_days(s.dim_tariff), ["plant", "inverter_id", "day"], "left")
    per_slot = priced.groupBy("plant", "ts").agg(
        F.sum("kwh").alias("lost"), F.sum(F.col("kwh") * F.col("tariff_ct_kwh") / 100).alias("eur"),
        F.sum(F.when(F.col("tariff_ct_kwh").isNull(), F.col("kwh"))).alias("unpriced"))
    slots = (s.fact_plant.where(E.is_curtailed()).groupBy("plant", "ts")
             .agg(F.max(F.coalesce(F.col("dv_pct") < 100, F.lit(False))).alias("dv"),
                  F.max(F.coalesce(F.col("evu_pct") < 100, F.lit(False))).alias("evu"))
             .join(per_slot, ["plant", "ts"], "left"))
    episodes = runs(slots, ["plant"], measures={"dv": ("max", "dv"), "evu": ("max", "evu"), "lost": ("sum", "lost"),
                                                "eur": ("sum", "eur"), "unpriced": ("sum", "unpriced")})
    ordered_by = F.when(F.col("dv") & F.col("evu"), "both").when(F.col("dv"), "direct marketer").otherwise("grid operator")
    return episodes.select("plant", "start_ts", "end_ts", ordered_by.alias("ordered_by"), F.coalesce("lost", F.lit(0.0)).alias("lost_kwh"),
                           F.col("eur").alias("compensation_eur"), F.coalesce("unpriced", F.lit(0.0)).alias("unpriced_kwh"))


def curtailment_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each curtailment episode cost in energy and euros, as the basis for compensation claims."""
    s = star(spark, data_dir)
    return episode_losses(s, production_gaps(s))
