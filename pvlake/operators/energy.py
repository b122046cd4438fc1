"""Energy, insolation and performance-ratio metrics.

Samples are 5-minute means, so energy is Σ kW / 12 (kWh) and insolation is
Σ W/m² / 12 / 1000 (kWh/m²).  Every metric aggregates before it joins: the
facts are reduced per (plant, inverter, period) with map-side partial
aggregation, and only those small aggregates meet the nameplates and the
plant's insolation.  Working from the raw export, energy is summed and
readings are paired with plant rows on the wide rows (one per slot) and
melted afterwards, which moves 65 times fewer rows than melting first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.functions.columns import (
    day_of,
    day_start,
    month_date,
    month_start,
    parse_ts,
    round_half_away,
    safe_ratio,
    zero_if_null,
)
from pvlake.sources.wide import discover, qcol, resolve_channels

SLOTS_PER_HOUR = 12
SUNNY_DAY_KWH_M2 = 0.5
PLAUSIBLE_PR = (0.0, 1.5)

# Period columns by grain: (name, expression over ts).
GRAINS = {
    "day": ("day", day_of),
    "day_ts": ("day", day_start),
    "month": ("month", month_start),
    "month_date": ("month", month_date),
}


def _period(grain: str):
    name, fn = GRAINS[grain]
    return fn("ts").alias(name), name


def energy(fact_power: DataFrame, grain: str | None) -> DataFrame:
    """kWh and slot count per (plant, inverter_id[, period]); gaps not filled, repeats counted."""
    keys = [F.col("plant"), F.col("inverter_id")]
    if grain is not None:
        keys.append(_period(grain)[0])
    return fact_power.groupBy(*keys).agg(
        (F.sum("p_ac_kw") / SLOTS_PER_HOUR).alias("kwh"),
        F.count(F.lit(1)).alias("n_slots"))


def energy_from_wide(monitoring: DataFrame, grain: str | None,
                     inverter_ids: list[str] | None = None, sun: bool = False) -> DataFrame:
    """:func:`energy` computed on the wide export before melting.

    Each inverter column is summed per (plant[, period]) over the wide rows
    and only the aggregated rows are unpivoted, so the aggregation sees one
    row per slot instead of one per slot and inverter (65 times fewer), and
    the period is derived once per slot.  Sums, NULL handling and slot counts
    are those of the melted form: a wide row yields one fact row per inverter.
    With ``sun``, ``sun_kwh_m2`` is the plant's insolation in the period, as
    :func:`insolation` gives it, summed in the same pass over the same rows.
    """
    inverters = [i for i in discover(monitoring.columns) if i.p_ac_column
                 and (inverter_ids is None or i.inverter_id in inverter_ids)]
    keys = [F.col("plant")]
    names = ["plant"]
    if grain is not None:
        name, fn = GRAINS[grain]
        keys.append(fn(parse_ts("timestamp")).alias(name))
        names.append(name)
    else:  # no period needs the time, yet text that is no time must fail the job here too
        monitoring = monitoring.where(F.col("timestamp").isNull() | parse_ts("timestamp").isNotNull())
    sums = [F.sum(qcol(i.p_ac_column)).alias(f"_e{n}") for n, i in enumerate(inverters)]
    shared = [F.count(F.lit(1)).alias("n_slots")]
    if sun:
        shared.append((F.sum(_plant_channel(monitoring, "irradiation_wm2")) / SLOTS_PER_HOUR / 1000).alias("sun_kwh_m2"))
    agg = monitoring.groupBy(*keys).agg(*shared, *sums)
    kept = ["n_slots", "sun_kwh_m2"][:len(shared)]
    long = agg.unpivot(names + kept, [F.col(f"_e{n}").alias(i.inverter_id) for n, i in enumerate(inverters)],
                       "inverter_id", "p_sum")
    return long.select("plant", "inverter_id", *names[1:], (F.col("p_sum") / SLOTS_PER_HOUR).alias("kwh"), *kept)


def _plant_channel(monitoring: DataFrame, alias: str):
    """The export's column for a plant channel, NULL if it has none."""
    source = {a: s for a, s, _ in resolve_channels(monitoring.columns)}[alias]
    return (qcol(source) if source else F.lit(None)).cast("double")


def insolation(fact_plant: DataFrame, grain: str) -> DataFrame:
    """kWh/m² and row count per (plant, period); NULL readings ignored."""
    period, _ = _period(grain)
    return fact_plant.groupBy("plant", period).agg(
        (F.sum("irradiation_wm2") / SLOTS_PER_HOUR / 1000).alias("sun_kwh_m2"),
        F.count(F.lit(1)).alias("n_slots"))


def with_sun(period_energy: DataFrame, fact_plant: DataFrame, grain: str) -> DataFrame:
    """(plant, inverter_id, period, kwh_raw, sun_raw); ``sun_raw`` is NULL without plant rows.

    Energy from the wide export brings its insolation along; else it is joined.
    """
    _, period = _period(grain)
    if "sun_kwh_m2" not in period_energy.columns:
        sun = insolation(fact_plant, grain).select("plant", period, "sun_kwh_m2", F.lit(True).alias("has_plant_rows"))
        period_energy = period_energy.join(sun, ["plant", period], "left")
    else:
        period_energy = period_energy.withColumn("has_plant_rows", F.col("plant").isNotNull() & F.col(period).isNotNull())
    return period_energy.select("plant", "inverter_id", period, F.col("kwh").alias("kwh_raw"),
                                F.when(F.col("has_plant_rows"), F.col("sun_kwh_m2")).alias("sun_raw"), "has_plant_rows")


def performance_ratio(fact_power: DataFrame, fact_plant: DataFrame, dim_inverters: DataFrame,
                      grain: str = "month", sun_places: int = 1, sunny_only: bool = False,
                      period_energy: DataFrame | None = None) -> DataFrame:
    """PR = (kWh / kWp) / insolation per inverter and period, from unrounded inputs.

    Inverter periods without a plant period or a nameplate drop out.  kWh is
    shown to 1 place, insolation to ``sun_places``, PR to 3; PR is NULL when
    kWp or insolation is 0 or NULL.  ``sunny_only`` keeps periods whose
    unrounded insolation exceeds 0.5 kWh/m².
    """
    _, period = _period(grain)
    if period_energy is None:
        period_energy = energy(fact_power, grain)
    rows = with_sun(period_energy, fact_plant, grain).where("has_plant_rows")
    if sunny_only:
        rows = rows.where(F.col("sun_raw") > SUNNY_DAY_KWH_M2)
    joined = rows.join(dim_inverters.select("plant", "inverter_id", "kwp"), ["plant", "inverter_id"])
    return joined.select(
        "plant", "inverter_id", period,
        round_half_away("kwh_raw", 1).alias("kwh"),
        "kwp",
        round_half_away("sun_raw", sun_places).alias("sun_kwh_m2"),
        round_half_away(safe_ratio(safe_ratio("kwh_raw", "kwp"), F.col("sun_raw")), 3).alias("pr"))


def monthly_pr(fact_power: DataFrame, fact_plant: DataFrame, dim_inverters: DataFrame,
               month_energy: DataFrame | None = None) -> DataFrame:
    return performance_ratio(fact_power, fact_plant, dim_inverters, "month", sun_places=1,
                             period_energy=month_energy)


def daily_pr(fact_power: DataFrame, fact_plant: DataFrame, dim_inverters: DataFrame,
             day_energy: DataFrame | None = None) -> DataFrame:
    return performance_ratio(fact_power, fact_plant, dim_inverters, "day_ts", sun_places=2, sunny_only=True,
                             period_energy=day_energy)


def average_pr(month_pr: DataFrame) -> DataFrame:
    """Unweighted mean of plausible, already rounded monthly PR per inverter.

    The mean is taken exactly in integer thousandths and rounded half away
    from zero, so summation order cannot move a tie.
    """
    lo, hi = PLAUSIBLE_PR
    plausible = month_pr.where(F.col("pr").isNotNull() & F.col("pr").between(lo, hi))
    agg = plausible.groupBy("plant", "inverter_id").agg(
        F.sum(F.round(F.col("pr") * 1000, 0).cast("long")).alias("s"),
        F.count(F.lit(1)).alias("n_months"))
    # Non-negative values: floor((2s + n) / 2n) is s / n rounded half up.
    thousandths = F.expr("(2 * s + n_months) div (2 * n_months)")
    return agg.select("plant", "inverter_id", (thousandths / 1000.0).alias("avg_pr"), "n_months")


def fault_hours(fault_events: DataFrame) -> DataFrame:
    """Faulted rows and hours (rows × 5 / 60) per inverter, night and repeats included."""
    return (fault_events.groupBy("plant", "inverter_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("plant", "inverter_id", "n_rows", (F.col("n_rows") * 5 / 60.0).alias("fault_hours")))


def inverter_summary(fact_power: DataFrame, fact_plant: DataFrame, fault_events: DataFrame,
                     dim_inverters: DataFrame, month_energy: DataFrame | None = None) -> DataFrame:
    """One row per nameplate: capacity, lifetime kWh, specific yield, average PR, fault hours.

    Lifetime energy and average monthly PR come from one pass: monthly energy
    meets the plant's monthly insolation, where there is any, and the nameplate, so
    every month adds to the lifetime sum while only months that have a PR
    (insolation and capacity present, as in :func:`monthly_pr`) enter the
    average.  The telemetry is therefore aggregated once, not once per figure.
    """
    lo, hi = PLAUSIBLE_PR
    if month_energy is None:
        month_energy = energy(fact_power, "month")
    caps = dim_inverters.select("plant", "inverter_id", "kwp")
    pr = round_half_away(safe_ratio(safe_ratio("kwh_raw", "kwp"), F.col("sun_raw")), 3)
    rows = (with_sun(month_energy, fact_plant, "month").join(caps, ["plant", "inverter_id"], "left")
            .select("plant", "inverter_id", "kwh_raw", pr.alias("pr")))
    plausible = F.col("pr").isNotNull() & F.col("pr").between(lo, hi)
    per_inverter = rows.groupBy("plant", "inverter_id").agg(
        F.sum("kwh_raw").alias("life_kwh"),
        F.sum(F.when(plausible, F.round(F.col("pr") * 1000, 0).cast("long"))).alias("s"),
        F.count_if(plausible).alias("n_months"))
    # Non-negative values: floor((2s + n) / 2n) is s / n rounded half up.
    avg = F.when(F.col("n_months") > 0, F.expr("(2 * s + n_months) div (2 * n_months)") / 1000.0)
    faults = fault_hours(fault_events).select("plant", "inverter_id", "fault_hours")
    out = (dim_inverters.select("plant", "inverter_id", "kwp", "n_strings", "n_modules")
           .join(per_inverter.select("plant", "inverter_id", "life_kwh", avg.alias("avg_pr")),
                 ["plant", "inverter_id"], "left")
           .join(faults, ["plant", "inverter_id"], "left"))
    return out.select(
        "plant", "inverter_id", "kwp", "n_strings", "n_modules",
        round_half_away("life_kwh", 0).alias("lifetime_kwh"),
        round_half_away(safe_ratio("life_kwh", "kwp"), 0).alias("specific_yield_kwh_per_kwp"),
        round_half_away("avg_pr", 3).alias("avg_pr"),
        round_half_away(zero_if_null("fault_hours"), 0).alias("fault_hours"))


def align_power_plant(fact_power: DataFrame, fact_plant: DataFrame,
                      plant_cols: tuple[str, ...] = ("irradiation_wm2", "altitude_deg", "temp_module_c",
                                                     "dv_pct", "evu_pct")) -> DataFrame:
    """Each inverter reading with every plant row of the same plant and exact ts."""
    plant = fact_plant.select("plant", "ts", *plant_cols)
    return (fact_power.select("plant", "ts", "inverter_id", "p_ac_kw")
            .join(plant, ["plant", "ts"])
            .select("plant", "ts", "inverter_id", "p_ac_kw", *plant_cols))


def _wide_power(monitoring: DataFrame, *others):
    """(plant, ts, _p0.._pN, others) of the wide export and the inverter ids of the _p columns."""
    inverters = [i for i in discover(monitoring.columns) if i.p_ac_column]
    cols = [qcol(i.p_ac_column).alias(f"_p{n}") for n, i in enumerate(inverters)]
    return monitoring.select("plant", parse_ts("timestamp").alias("ts"), *cols, *others), [i.inverter_id for i in inverters]


def align_from_wide(monitoring: DataFrame, fact_plant: DataFrame,
                    plant_cols: tuple[str, ...] = ("irradiation_wm2", "altitude_deg", "temp_module_c",
                                                   "dv_pct", "evu_pct")) -> DataFrame:
    """:func:`align_power_plant` joining wide rows first and melting the pairs after.

    A wide row carries all inverters of a slot, so joining it with the
    slot's plant rows and then unpivoting yields exactly the (power row,
    plant row) pairs, while the join shuffles one row per slot instead of
    one per slot and inverter.
    """
    wide, ids = _wide_power(monitoring)
    joined = wide.join(fact_plant.select("plant", "ts", *plant_cols), ["plant", "ts"])
    long = joined.unpivot(["plant", "ts", *plant_cols], [F.col(f"_p{n}").alias(i) for n, i in enumerate(ids)],
                          "inverter_id", "p_ac_kw")
    return long.select("plant", "ts", "inverter_id", "p_ac_kw", *plant_cols)


def daylight_energy_from_wide(monitoring: DataFrame) -> DataFrame:
    """Daylight kWh per (plant, inverter_id) over power/plant pairs, summed on wide rows.

    The export holds both sides of each pair, so a slot's pairs sum to its power
    times its number of daylight rows, and no join is needed.
    """
    wide, ids = _wide_power(monitoring, _plant_channel(monitoring, "altitude_deg").alias("altitude_deg"))
    slots = (wide.where(F.col("plant").isNotNull() & F.col("ts").isNotNull()).groupBy("plant", "ts")
             .agg(F.count_if(F.col("altitude_deg") > 0).alias("mult"),
                  *[F.sum(f"_p{n}").alias(f"_p{n}") for n in range(len(ids))]))
    sums = (slots.where("mult > 0").groupBy("plant")
            .agg(*[F.sum(F.col(f"_p{n}") * F.col("mult")).alias(f"_p{n}") for n in range(len(ids))]))
    long = sums.unpivot(["plant"], [F.col(f"_p{n}").alias(i) for n, i in enumerate(ids)], "inverter_id", "p")
    return long.select("plant", "inverter_id", (F.col("p") / SLOTS_PER_HOUR).alias("daylight_kwh"))


def daylight_specific_yield(fact_power: DataFrame, fact_plant: DataFrame, dim_inverters: DataFrame,
                            daylight_energy: DataFrame | None = None) -> DataFrame:
    """Daylight kWh / kWp per inverter, lowest first.

    Power rows pair with plant rows of equal (plant, ts), so a repeated slot
    multiplies.  The daylight plant rows are first reduced to a multiplicity
    per (plant, ts); each power row is weighted by it, which gives the sum
    over all pairs with one shuffle of the power rows on (plant, ts) and
    without materialising the product.
    """
    if daylight_energy is not None:
        kwh = daylight_energy
    else:
        sunlit = daylight(fact_plant).groupBy("plant", "ts").agg(F.count(F.lit(1)).alias("mult"))
        kwh = (fact_power.select("plant", "ts", "inverter_id", "p_ac_kw")
               .join(sunlit, ["plant", "ts"])
               .groupBy("plant", "inverter_id")
               .agg((F.sum(F.col("p_ac_kw") * F.col("mult")) / SLOTS_PER_HOUR).alias("daylight_kwh")))
    out = kwh.join(dim_inverters.select("plant", "inverter_id", "kwp"), ["plant", "inverter_id"])
    return (out.select("plant", "inverter_id", "kwp", "daylight_kwh",
                       round_half_away(safe_ratio("daylight_kwh", "kwp"), 0).alias("kwh_per_kwp"))
            .orderBy(F.col("kwh_per_kwp").asc_nulls_last(), "plant", "inverter_id"))


# ------------------------------------------------------------- curtailment

def daylight(fact_plant: DataFrame) -> DataFrame:
    """Plant rows with the sun above the horizon (NULL altitude is not daylight)."""
    return fact_plant.where(F.col("altitude_deg") > 0)


def curtailment_flags(fact_plant: DataFrame) -> DataFrame:
    """Three-valued throttling flags per plant row (value = percent allowed)."""
    dv = F.col("dv_pct") < 100
    evu = F.col("evu_pct") < 100
    return fact_plant.select("plant", "ts", "dv_pct", "evu_pct",
                             dv.alias("dv_curtailed"), evu.alias("evu_curtailed"),
                             (dv | evu).alias("curtailed"))


def is_curtailed():
    """Plain boolean: a NULL on one side with the other below 100 counts."""
    return F.coalesce((F.col("dv_pct") < 100) | (F.col("evu_pct") < 100), F.lit(False))


def curtailment_hours(fact_plant: DataFrame) -> DataFrame:
    """Hours throttled by DV, by EVU and by either, per plant and day (rows / 12)."""
    return fact_plant.groupBy("plant", day_of("ts").alias("day")).agg(
        (F.count_if(F.coalesce(F.col("dv_pct") < 100, F.lit(False))) / SLOTS_PER_HOUR).alias("dv_hours"),
        (F.count_if(F.coalesce(F.col("evu_pct") < 100, F.lit(False))) / SLOTS_PER_HOUR).alias("evu_hours"),
        (F.count_if(is_curtailed()) / SLOTS_PER_HOUR).alias("any_hours"))


def meter_energy(fact_plant: DataFrame) -> DataFrame:
    """Plant-meter kWh per plant and day from |P| (generation is stored negative)."""
    return fact_plant.groupBy("plant", day_of("ts").alias("day")).agg(
        (F.sum(F.abs("plant_pac_kw")) / SLOTS_PER_HOUR).alias("meter_kwh"))
