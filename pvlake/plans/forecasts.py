"""Forecasts that are tested on the past: each day's forecast rests on earlier days only."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.functions.columns import day_of, safe_ratio
from pvlake.operators import faults as FL
from pvlake.operators.star import Star
from pvlake.session import checkpoint_root

# ------------------------------------------------------------------ energy

TYPICAL_DAYS = 14


def forecast_energy(plant_days: DataFrame, typical_days: int = TYPICAL_DAYS) -> DataFrame:
    """(plant, day, actual_kwh, forecast_kwh) from one (plant, day, kwh) row per day with energy.

    Two simple rules compete: the last day's energy, and the median of the last
    two weeks.  Each day takes the rule that had the smaller mean error at that
    plant on the days before; the median also wins ties, as weather changes from
    day to day.  The day after the last one has a forecast and no actual value.
    """
    by_day = Window.partitionBy("plant").orderBy("day")
    coming = plant_days.groupBy("plant").agg(F.date_add(F.max("day"), 1).alias("day"), F.lit(None).cast("double").alias("kwh"))
    recent = F.array_sort(F.collect_list("kwh").over(by_day.rowsBetween(-typical_days, -1)))
    n = F.size("recent")
    median = (F.get("recent", F.floor((n - 1) / 2).cast("int")) + F.get("recent", F.floor(n / 2).cast("int"))) / 2
    rules = (plant_days.unionByName(coming).select("plant", "day", "kwh", F.lag("kwh").over(by_day).alias("last"), recent.alias("recent"))
             .where(F.col("last").isNotNull()).select("plant", "day", "kwh", "last", median.alias("typical")))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    errors = {rule: F.coalesce(F.sum(F.abs(F.col(rule) - F.col("kwh"))).over(before), F.lit(0.0)) for rule in ("last", "typical")}
    best = F.when(errors["typical"] <= errors["last"], F.col("typical")).otherwise(F.col("last"))
    return rules.select("plant", "day", F.col("kwh").alias("actual_kwh"), F.greatest(best, F.lit(0.0)).alias("forecast_kwh"))


def energy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's energy for the coming day, and the same forecast for every past day next to what came."""
    days = Star.from_dir(spark, data_dir).energy("day").groupBy("plant", "day").agg(F.sum("kwh").alias("kwh"))
    return forecast_energy(days.where(F.col("kwh").isNotNull()))


# ------------------------------------------------------------------ faults

FORECAST_DAYS = 7
FEATURES = ["faulted_today", "serious_week", "serious_month", "any_week", "spells_month", "yield_gap"]
LEAST_TRAINING_ROWS = 50


def fault_features(energy_days: DataFrame, faults: DataFrame, horizon_days: int = FORECAST_DAYS) -> DataFrame:
    """One row per inverter and day: what was known at its end, and whether a serious fault followed within ``horizon_days``.

    ``energy_days`` has (plant, inverter_id, day, kwh), ``faults`` classified fault
    rows.  Features: serious fault hours of the day, week and month, hours of any
    fault in the week, days with a serious fault in the month, and how far the
    inverter stayed behind its plant's mean energy in the week.  ``followed`` is
    NULL where the record ends before the horizon does and nothing came so far.
    """
    serious = F.col("severity").isin("critical", "warning")
    daily = faults.groupBy("plant", "inverter_id", day_of("ts").alias("day")).agg(
        (F.count_if(serious) * FL.SLOT_HOURS).alias("serious"), (F.count(F.lit(1)) * FL.SLOT_HOURS).alias("any"))
    peers = Window.partitionBy("plant", "day")
    behind = F.coalesce(1 - safe_ratio("kwh", F.avg("kwh").over(peers)), F.lit(0.0))
    rows = (energy_days.select("plant", "inverter_id", "day", behind.alias("behind"))
            .join(daily, ["plant", "inverter_id", "day"], "left").fillna(0.0, ["serious", "any"])
            .withColumn("_d", F.datediff("day", F.lit("1970-01-01").cast("date"))))
    own = Window.partitionBy("plant", "inverter_id").orderBy("_d")
    back = lambda days: own.rangeBetween(1 - days, 0)
    came = F.max("serious").over(own.rangeBetween(1, horizon_days)) > 0
    complete = F.max("_d").over(own.rowsBetween(Window.currentRow, Window.unboundedFollowing)) >= F.col("_d") + horizon_days
    return rows.select(
        "plant", "inverter_id", "day", F.log1p("serious").alias("faulted_today"),
        F.log1p(F.sum("serious").over(back(7))).alias("serious_week"), F.log1p(F.sum("serious").over(back(30))).alias("serious_month"),
        F.log1p(F.sum("any").over(back(7))).alias("any_week"), F.sum((F.col("serious") > 0).cast("double")).over(back(30)).alias("spells_month"),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.avg("behind").over(back(7)))).alias("yield_gap"),
        F.when(F.coalesce(came, F.lit(False)), 1.0).when(complete, 0.0).alias("followed"),
        (F.lead("_d").over(own).isNull()).alias("latest"))


def with_fault_chance(history: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with ``probability``, from a logistic regression on the rows of ``history`` whose outcome is known.

    With fewer than 50 such rows, or one outcome only, everyone gets the history's rate.
    """
    known = history.where(F.col("followed").isNotNull())
    n, rate = known.agg(F.count(F.lit(1)), F.avg("followed")).first()
    if n < LEAST_TRAINING_ROWS or rate in (0.0, 1.0):
        return asked.withColumn("probability", F.lit(float(rate or 0.0)))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="followed", probabilityCol="_p", predictionCol="_k", rawPredictionCol="_r",
                               regParam=0.01).fit(vector.transform(known))
    return model.transform(vector.transform(asked)).withColumn("probability", vector_to_array("_p")[1]).drop("_features", "_p", "_k", "_r")


def fault_forecast(spark: SparkSession, data_dir: str, horizon_days: int = FORECAST_DAYS) -> DataFrame:
    """Each inverter's chance of a critical or warning fault within a week after its last day of data."""
    s = Star.from_dir(spark, data_dir)
    checkpoint_root(spark)
    rows = fault_features(s.energy("day"), FL.classify_faults(s.fault_events, s.dim_error_desc), horizon_days).checkpoint()
    return with_fault_chance(rows, rows.where("latest")).select(
        "plant", "inverter_id", F.col("day").alias("as_of"), *FEATURES, "probability", (F.col("probability") >= 0.5).alias("predicted_fault"))
