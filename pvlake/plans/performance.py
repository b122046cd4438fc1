"""Energy, insolation, performance-ratio and ranking jobs.

Each job takes a SparkSession and the folder holding the raw inputs and
returns a lazy DataFrame; nothing is collected.  Plans start at the raw wide
exports, so Catalyst prunes the inverter columns and pushes plant filters
into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.functions.columns import (
    epoch_ms,
    parse_ts,
    format_period,
    month_date,
    month_start,
    round_half_away,
    safe_ratio,
)
from pvlake.operators import energy as E
from pvlake.operators.charts import chart_series
from pvlake.operators.conform import fact_power as melt_power
from pvlake.operators.slots import inverter_slots
from pvlake.operators.star import Star
from pvlake.sources.wide import discover, qcol

DEFAULT_PLANT = "SP-00-000"
DEFAULT_INVERTER = "INV 01.02.011"
TEMP_COEFFICIENT = -0.004  # relative power change per kelvin of module temperature


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star schema over the raw inputs in ``data_dir``."""
    return Star.from_dir(spark, data_dir)


def _top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank (a bounded top-k, not a global sort)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ------------------------------------------------------------------ PR views

def monthly_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly PR per inverter; also published as ``v_inverter_month_pr``."""
    s = star(spark, data_dir)
    df = s.monthly_pr()
    df.createOrReplaceTempView("v_inverter_month_pr")
    return df


def daily_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PR per inverter on sunny days; also published as ``v_inverter_day_pr``."""
    s = star(spark, data_dir)
    df = s.daily_pr()
    df.createOrReplaceTempView("v_inverter_day_pr")
    return df


def inverter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per nameplate; also published as ``v_inverter_summary``."""
    s = star(spark, data_dir)
    df = s.inverter_summary()
    df.createOrReplaceTempView("v_inverter_summary")
    return df


def average_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of each inverter's plausible monthly PR."""
    s = star(spark, data_dir)
    return E.average_pr(s.monthly_pr())


# ------------------------------------------------------------------ energy

def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh and slot count per inverter and calendar day."""
    return star(spark, data_dir).energy("day")


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh and slot count per inverter and calendar month."""
    return star(spark, data_dir).energy("month")


def lifetime_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh and slot count per inverter over the whole record."""
    return star(spark, data_dir).energy(None)


def daily_insolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant insolation per day in kWh/m²."""
    return E.insolation(star(spark, data_dir).fact_plant, "day")


def monthly_insolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant insolation per month in kWh/m²."""
    return E.insolation(star(spark, data_dir).fact_plant, "month")


def fault_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulted rows and hours per inverter."""
    return E.fault_hours(star(spark, data_dir).fault_events)


def sunny_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant-days with more than 0.5 kWh/m² of insolation."""
    ins = E.insolation(star(spark, data_dir).fact_plant, "day")
    return ins.where(F.col("sun_kwh_m2") > E.SUNNY_DAY_KWH_M2).select("plant", "day", "sun_kwh_m2")


def daylight_specific_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight kWh per kWp for each inverter, lowest first."""
    s = star(spark, data_dir)
    return s.daylight_specific_yield()


def align_power_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inverter reading paired with each plant row of its slot."""
    s = star(spark, data_dir)
    return s.aligned()


def slice_series(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                 inverter_id: str = DEFAULT_INVERTER, start: str = "2016-01-01 00:00:00",
                 end: str = "2016-01-03 00:00:00") -> DataFrame:
    """One inverter's readings in [start, end).

    The plant filter reaches the Parquet scan and only that inverter's three
    columns are read: the melt is restricted to it.
    """
    s = star(spark, data_dir)
    wide = s.monitoring.where(F.col("plant") == plant)
    power = melt_power(wide, inverter_ids=[inverter_id])
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return power.where((F.col("inverter_id") == inverter_id) & (F.col("ts") >= lo) & (F.col("ts") < hi))


# ------------------------------------------------------------------ rankings

def lowest_energy(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` inverters with the least lifetime energy."""
    life = star(spark, data_dir).energy(None)
    rounded = life.select("plant", "inverter_id", round_half_away("kwh", 0).alias("kwh"))
    top = _top(rounded, [F.col("kwh").asc_nulls_last(), "plant", "inverter_id"], k)
    return top.select("rank", "plant", "inverter_id", "kwh")


def worst_performers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` inverters with the lowest average PR."""
    summary = inverter_summary(spark, data_dir)
    top = _top(summary, [F.col("avg_pr").asc_nulls_last(), "plant", "inverter_id"], k)
    return top.select("rank", "plant", "inverter_id", "avg_pr", "specific_yield_kwh_per_kwp",
                      "lifetime_kwh", "fault_hours")


def monthly_energy_series(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                          inverter_id: str = DEFAULT_INVERTER) -> DataFrame:
    """One inverter's energy per month, in time order."""
    s = star(spark, data_dir)
    power = melt_power(s.monitoring.where(F.col("plant") == plant), inverter_ids=[inverter_id])
    month = E.energy(power.where(F.col("inverter_id") == inverter_id), "month")
    return month.select("month", round_half_away("kwh", 0).alias("kwh")).orderBy("month")


def pr_trend(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
             inverter_id: str = DEFAULT_INVERTER, months: int = 24) -> DataFrame:
    """Monthly PR of one inverter for the ``months`` calendar months ending at the plant's last data."""
    s = star(spark, data_dir)
    wide = s.monitoring.where(F.col("plant") == plant)
    plant_rows = s.fact_plant.where(F.col("plant") == plant)
    power = melt_power(wide, inverter_ids=[inverter_id])
    mpr = E.monthly_pr(power, plant_rows, s.dim_inverters.where(F.col("plant") == plant))
    as_of = plant_rows.select(F.max("ts")).scalar()
    last = month_start(as_of)
    first = F.add_months(F.to_date(last), -(months - 1)).cast("timestamp_ntz")
    return (mpr.where((F.col("inverter_id") == inverter_id) & (F.col("month") >= first) & (F.col("month") <= last))
            .select("month", "kwh", "sun_kwh_m2", "pr").orderBy("month"))


def peak_generation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k slots per plant by meter magnitude.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a plant holding much of the data never sorts in one task.
    """
    plant = star(spark, data_dir).fact_plant.where(F.col("plant_pac_kw").isNotNull())
    w = Window.partitionBy("plant").orderBy(F.abs("plant_pac_kw").desc(), F.col("ts").asc())
    return (plant.select("plant", "ts", "plant_pac_kw", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("plant", F.col("rank").cast("int"), "ts", "plant_pac_kw"))


def pr_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly PR labelled poor, watch, healthy or high."""
    mpr = monthly_pr(spark, data_dir)
    pr = F.col("pr")
    health = (F.when(pr < 0.65, "poor").when(pr < 0.75, "watch")
              .when(pr <= 0.85, "healthy").when(pr > 0.85, "high"))
    return mpr.select("plant", "inverter_id", "month", "pr", health.alias("health"))


def rank_within_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverters ranked by monthly PR within their plant (dense rank)."""
    mpr = monthly_pr(spark, data_dir).where(F.col("pr").isNotNull())
    w = Window.partitionBy("plant", "month")
    return mpr.select("plant", "month", "inverter_id", "pr",
                      F.dense_rank().over(w.orderBy(F.col("pr").desc())).cast("int").alias("pr_rank"),
                      F.count(F.lit(1)).over(w).cast("int").alias("n_ranked"))


def rolling_7day_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily PR over the 7 calendar days ending on each day (a range window on day number)."""
    dpr = daily_pr(spark, data_dir).withColumn("day", F.to_date("day"))
    dnum = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("plant", "inverter_id").orderBy(dnum).rangeBetween(-6, 0)
    return dpr.select("plant", "inverter_id", "day", "pr",
                      F.count("pr").over(w).cast("int").alias("n_days"),
                      F.avg("pr").over(w).alias("pr_7d"))


def month_over_month_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy next to the previous calendar month's, with the change."""
    month = star(spark, data_dir).energy("month").select("plant", "inverter_id", "month", "kwh")
    prev = month.select("plant", "inverter_id",
                        F.add_months(F.to_date("month"), 1).cast("timestamp_ntz").alias("month"),
                        F.col("kwh").alias("prev_kwh"))
    out = month.join(prev, ["plant", "inverter_id", "month"], "left")
    change = F.when(F.col("prev_kwh") != 0, (F.col("kwh") - F.col("prev_kwh")) / F.col("prev_kwh") * 100)
    return out.select("plant", "inverter_id", "month", "kwh", "prev_kwh", change.alias("change_pct"))


# ------------------------------------------------------------------ plant level

def plant_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant-level daily energy, capacity, insolation and PR."""
    s = star(spark, data_dir)
    day = E.with_sun(s.energy("day", sun=True), s.fact_plant, "day")
    plates = s.dim_inverters.select("plant", "inverter_id", F.lit(True).alias("_named"))
    plant_kwp = s.dim_inverters.groupBy("plant").agg(F.sum("kwp").alias("plant_kwp"))
    per_day = (day.join(plates, ["plant", "inverter_id"], "left")
               .groupBy("plant", "day")
               .agg(F.sum(F.when(F.col("_named"), F.col("kwh_raw"))).alias("kwh"),
                    F.sum("kwh_raw").alias("all_kwh"), F.max("sun_raw").alias("sun_kwh_m2")))
    out = per_day.join(plant_kwp, "plant", "left")
    # PR is unknown where any of its three inputs is missing or 0.
    pr = F.when(F.col("kwh") != 0, safe_ratio(safe_ratio("kwh", "plant_kwp"), F.col("sun_kwh_m2")))
    return out.select("plant", "day", "kwh", "all_kwh", "plant_kwp", "sun_kwh_m2", pr.alias("plant_pr"))


def temperature_corrected_pr(spark: SparkSession, data_dir: str, gamma: float = TEMP_COEFFICIENT) -> DataFrame:
    """Monthly PR corrected to 25 °C module temperature."""
    s = star(spark, data_dir)
    sunny = (F.col("altitude_deg") > 0) & F.col("irradiation_wm2").isNotNull() & F.col("temp_module_c").isNotNull()
    per_kwp = F.when(sunny, F.col("irradiation_wm2") / 1000 * (1 + F.lit(gamma) * (F.col("temp_module_c") - 25)))
    slots = inverter_slots(s, {"m": F.count(per_kwp).cast("double"), "e": F.sum(per_kwp)}, F.col("m") > 0, faults=False)
    # Sums over all pairs of a reading and a plant row of its slot.
    agg = slots.where(F.col("n") > 0).groupBy("plant", "inverter_id", month_date("ts").alias("month")).agg(
        F.sum(F.col("m") * F.col("n")).cast("long").alias("n_slots"), F.sum(F.col("m") * F.col("p")).alias("p"), F.sum(F.col("e") * F.col("n")).alias("e"))
    return agg.join(s.dim_inverters.select("plant", "inverter_id", "kwp"), ["plant", "inverter_id"]).select(
        "plant", "inverter_id", "month", "n_slots", safe_ratio("p", F.col("e") * F.col("kwp")).alias("pr_tc"))


def dc_conversion_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly DC-to-AC conversion efficiency per inverter."""
    p = star(spark, data_dir).fact_power
    ok = (F.col("p_ac_kw").isNotNull() & F.col("i_dc_a").isNotNull() & F.col("u_dc_v").isNotNull()
          & (F.col("p_ac_kw") > 0) & (F.col("i_dc_a") * F.col("u_dc_v") > 0))
    agg = (p.where(ok).groupBy("plant", "inverter_id", month_date("ts").alias("month"))
           .agg(F.count(F.lit(1)).alias("n_slots"),
                (F.sum("p_ac_kw") / 12).alias("ac_kwh"),
                (F.sum(F.col("i_dc_a") * F.col("u_dc_v") / 1000) / 12).alias("dc_kwh")))
    return agg.select("plant", "inverter_id", "month", "n_slots", "ac_kwh", "dc_kwh",
                      safe_ratio("ac_kwh", "dc_kwh").alias("efficiency"))


def inverter_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of daylight slots in which each inverter produced without a fault, per month.

    Computed per slot on the wide exports: one aggregation per export keyed
    by (plant, ts) gives, for every inverter column, whether any row of the
    slot produced or reported a fault.  The per-slot rows join on the same
    keys, are counted per (plant, month), and only those counts are melted,
    so no (slot x inverter) rows are ever shuffled.
    """
    s = star(spark, data_dir)
    inverters = [i for i in discover(s.monitoring.columns, s.errors.columns) if i.p_ac_column]
    ts = parse_ts("timestamp").alias("ts")
    daylight = (s.fact_plant.groupBy("plant", "ts")
                .agg(F.max(F.col("altitude_deg") > 0).alias("daylight"))
                .where(F.col("daylight")))
    produced = s.monitoring.groupBy("plant", ts).agg(
        *[F.max(F.coalesce(qcol(i.p_ac_column) > 0, F.lit(False))).alias(f"_p{n}") for n, i in enumerate(inverters)])
    faulted = s.errors.groupBy("plant", ts).agg(
        *[F.max(F.coalesce((qcol(i.error_column) != 0), F.lit(False))).alias(f"_f{n}")
          for n, i in enumerate(inverters) if i.error_column])
    slots = daylight.join(produced, ["plant", "ts"], "left").join(faulted, ["plant", "ts"], "left")

    def available(n: int, i) -> F.Column:
        ok = F.coalesce(F.col(f"_p{n}"), F.lit(False))
        if i.error_column:
            ok = ok & ~F.coalesce(F.col(f"_f{n}"), F.lit(False))
        return F.sum(ok.cast("long")).alias(f"_a{n}")

    per_month = slots.groupBy("plant", month_date("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("daylight_slots"), *[available(n, i) for n, i in enumerate(inverters)])
    # Every telemetry row yields a reading for every inverter column, so each
    # plant with daylight slots has all of them.
    out = per_month.unpivot(["plant", "month", "daylight_slots"],
                            [F.col(f"_a{n}").alias(i.inverter_id) for n, i in enumerate(inverters)],
                            "inverter_id", "available_slots")
    return out.select("plant", "inverter_id", "month", "daylight_slots",
                      F.col("available_slots").cast("long").alias("available_slots"),
                      (F.col("available_slots") / F.col("daylight_slots")).alias("availability"))


def plant_availability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity-weighted availability per plant and month.

    Each inverter's monthly availability is weighted by its installed kWp
    (inverters without a nameplate carry no weight), the way operations
    contracts state plant availability.
    """
    inv = inverter_availability(spark, data_dir)
    caps = star(spark, data_dir).dim_inverters.select("plant", "inverter_id", "kwp")
    rows = inv.join(caps, ["plant", "inverter_id"], "left")
    weight = F.coalesce("kwp", F.lit(0.0))
    agg = rows.groupBy("plant", "month").agg(
        F.count(F.lit(1)).alias("n_inverters"), F.max("daylight_slots").alias("daylight_slots"),
        F.sum(weight).alias("kwp"), F.sum(F.col("availability") * weight).alias("weighted"),
        F.avg("availability").alias("unweighted_availability"))
    return agg.select("plant", "month", "n_inverters", "daylight_slots", "kwp",
                      safe_ratio("weighted", "kwp").alias("availability"), "unweighted_availability")


# ------------------------------------------------------------------ meter, curtailment, fleet

def meter_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant-meter energy per day from the meter's magnitude."""
    return E.meter_energy(star(spark, data_dir).fact_plant)


def meter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverter energy against the plant meter per day, with the loss."""
    s = star(spark, data_dir)
    inv = s.energy("day").groupBy("plant", "day").agg(F.sum("kwh").alias("inverter_kwh"))
    meter = E.meter_energy(s.fact_plant)
    out = inv.join(meter, ["plant", "day"], "full")
    loss = F.when(F.col("inverter_kwh") != 0,
                  (F.col("inverter_kwh") - F.col("meter_kwh")) / F.col("inverter_kwh") * 100)
    return out.select("plant", "day", "inverter_kwh", "meter_kwh", loss.alias("loss_pct"))


def curtailment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-valued throttling flags per plant row."""
    return E.curtailment_flags(star(spark, data_dir).fact_plant)


def curtailment_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours throttled by DV, by EVU and by either, per plant and day."""
    return E.curtailment_hours(star(spark, data_dir).fact_plant)


def fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: inverter count, capacity range, distinct sizes and data span."""
    s = star(spark, data_dir)
    caps = s.dim_inverters.groupBy("plant").agg(
        F.count(F.lit(1)).alias("n_inverters"), F.sum("kwp").alias("total_kwp"),
        F.min("kwp").alias("min_kwp"), F.max("kwp").alias("max_kwp"),
        F.count_distinct("kwp").alias("n_sizes"))
    span = s.fact_plant.groupBy("plant").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    out = caps.join(span, "plant", "full")
    return out.select("plant", F.coalesce("n_inverters", F.lit(0)).cast("long").alias("n_inverters"),
                      "total_kwp", "min_kwp", "max_kwp",
                      F.coalesce("n_sizes", F.lit(0)).cast("long").alias("n_sizes"), "first_ts", "last_ts")


def monthly_energy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant energy per month with a period label and epoch milliseconds."""
    month = star(spark, data_dir).energy("month")
    per_plant = month.groupBy("plant", "month").agg(F.sum("kwh").alias("kwh"))
    return per_plant.select("plant", format_period("month").alias("period"),
                            epoch_ms("month").alias("month_ms"), "kwh")


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of three charts per plant: average PR as bars, monthly PR as lines, daily yield over insolation as a scatter.

    Text, time and number on the x axis have a column each; a chart uses one.
    """
    s = star(spark, data_dir)
    day = s.daily_pr().select("plant", "inverter_id", "sun_kwh_m2", safe_ratio("kwh", "kwp").alias("yield"))
    charts = [("bar", s.inverter_summary(), "inverter_id", "avg_pr", None, "x_text"),
              ("line", s.monthly_pr(), "month", "pr", "inverter_id", "x_time"),
              ("scatter", day, "sun_kwh_m2", "yield", "inverter_id", "x_number")]
    types = {"x_text": "string", "x_time": "timestamp_ntz", "x_number": "double"}
    parts = []
    for kind, rows, x, y, series, axis in charts:
        points = chart_series(rows, kind, x, y, series, keep=("plant",))
        parts.append(points.select(F.lit(kind).alias("chart"), "plant", "series",
                                   *[(F.col("x") if a == axis else F.lit(None)).cast(t).alias(a) for a, t in types.items()], "y"))
    return reduce(DataFrame.unionByName, parts)
