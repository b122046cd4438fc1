"""Fault jobs: descriptions, severity, triage, incidents and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.functions.columns import (
    day_of,
    epoch_seconds,
    hex_to_code,
    lenient_number,
    month_date,
    parse_ts,
    round_half_away,
)
from pvlake.operators import energy as E
from pvlake.operators import faults as FL
from pvlake.operators.charts import chart_series
from pvlake.operators.star import Star
from pvlake.plans.performance import DEFAULT_INVERTER, DEFAULT_PLANT
from pvlake.session import checkpoint_root
from pvlake.sources import cells as C

SLOT_HOURS = FL.SLOT_HOURS
BROADCAST_PLANTS = 1_000_000


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star schema over the raw inputs in ``data_dir``."""
    return Star.from_dir(spark, data_dir)


def _top(df: DataFrame, order: list, k: int) -> DataFrame:
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def describe_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fault row with each dictionary listing of its code; unknown codes keep NULLs."""
    s = star(spark, data_dir)
    return FL.describe_faults(s.fault_events, s.dim_error_desc)


def faults_for_hex(spark: SparkSession, data_dir: str, hex_code: str = "0A0013") -> DataFrame:
    """Fault rows of the code(s) the dictionary lists under ``hex_code``."""
    s = star(spark, data_dir)
    return FL.faults_for_hex(s.fault_events, s.dim_error_desc, hex_code)


def lookup_hex(spark: SparkSession, data_dir: str, hex_code: str = "0A0011") -> DataFrame:
    """Decimal code, component and description of a hex code, one row per listing."""
    d = star(spark, data_dir).dim_error_desc
    return FL.codes_for_hex(d, hex_code).select("error_code", "component", "description")


def classify_fault_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dictionary entry with its severity and recommended action."""
    return FL.classify_codes(star(spark, data_dir).dim_error_desc)


def classify_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fault row with hex, description and severity of its code."""
    s = star(spark, data_dir)
    return FL.classify_faults(s.fault_events, s.dim_error_desc)


def fault_triage(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                 inverter_id: str = DEFAULT_INVERTER, hex_code: str | None = None) -> DataFrame:
    """Per error code of one inverter: hours, first and last seen, description and severity."""
    s = star(spark, data_dir)
    faults = s.fault_events.where((F.col("plant") == plant) & (F.col("inverter_id") == inverter_id))
    rows = FL.classify_faults(faults, s.dim_error_desc)
    if hex_code is not None:
        rows = rows.where(F.col("hex") == hex_code)
    out = rows.groupBy("error_code").agg(
        F.first("hex").alias("hex"), F.first("description").alias("description"),
        F.first("severity").alias("severity"),
        (F.count(F.lit(1)) * SLOT_HOURS).alias("fault_hours"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    return out.orderBy(F.col("fault_hours").desc(), "error_code")


def fault_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to do about each code that an inverter reported, with its severity, hours and last time seen.

    Codes that no rule covers keep a NULL severity and action.
    """
    s = star(spark, data_dir)
    seen = s.fault_events.groupBy("plant", "inverter_id", "error_code").agg(
        (F.count(F.lit(1)) * SLOT_HOURS).alias("fault_hours"), F.max("ts").alias("last_seen"))
    told = FL.one_listing_per_code(FL.classify_codes(s.dim_error_desc), ["hex", "description", "severity", "action"])
    return seen.join(told, "error_code", "left").select(
        "plant", "inverter_id", "error_code", "hex", "description", "severity", "action", "fault_hours", "last_seen")


def top_faults_by_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Codes by fault hours; a code listed twice counts its rows twice (every listing joins)."""
    s = star(spark, data_dir)
    per_code = s.fault_events.groupBy("error_code").agg(F.count(F.lit(1)).alias("n"))
    desc = s.dim_error_desc.select("error_code", "description")
    joined = per_code.join(F.broadcast(desc), "error_code", "left")
    agg = joined.groupBy("error_code", "description").agg(F.sum("n").alias("n"))
    hours = agg.select("error_code", "description", round_half_away(F.col("n") * 5 / 60.0, 0).alias("hours"))
    top = _top(hours, [F.col("hours").desc(), F.col("error_code").asc_nulls_last(),
                       F.col("description").asc_nulls_last()], k)
    return top.select("rank", "error_code", "description", "hours")


def top_error_codes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent codes, an occurrence being one faulted inverter slot."""
    s = star(spark, data_dir)
    occ = s.fault_events.groupBy("error_code").agg(F.count(F.lit(1)).alias("occurrences"))
    listing = FL.one_listing_per_code(s.dim_error_desc, ["hex", "description"])
    joined = occ.join(F.broadcast(listing), "error_code", "left")
    top = _top(joined, [F.col("occurrences").desc(), F.col("error_code").asc()], k)
    return top.select("rank", "error_code", "description", "occurrences")


def fault_severity_pie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie-chart data: fault hours per severity and each slice's share."""
    rows = classify_faults(spark, data_dir).select(
        F.coalesce("severity", F.lit("unclassified")).alias("name"), F.lit(1).alias("n"))
    # Slice by fault rows, then convert whole counts to hours (exact shares).
    return chart_series(rows, "pie", "name", "n").select(
        "name", (F.col("value") * SLOT_HOURS).alias("hours"), "share")


def unknown_fault_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported codes missing from the dictionary, with counts, inverters and time span."""
    s = star(spark, data_dir)
    known = s.dim_error_desc.where(F.col("error_code").isNotNull()).select("error_code").distinct()
    unknown = s.fault_events.join(F.broadcast(known), "error_code", "left_anti")
    return unknown.groupBy("error_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("plant", "inverter_id").alias("n_inverters"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def validate_error_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems per dictionary row: hex/decimal mismatch, repeated codes, lower-case hex, untrimmed text."""
    cells = star(spark, data_dir).dictionary_cells
    rec = C.records(C.sheet_to_table(cells, C.DICTIONARY),
                    {"hex": "Hex", "dezimal": "Dezimal", "description": "Code"})
    dez = lenient_number("dezimal")
    code = F.when(dez == F.floor(dez), dez.cast("long"))
    rows = rec.select("row_idx", "hex", "description", dez.alias("dez"), code.alias("error_code"))
    by_code = Window.partitionBy("dez")
    mismatch = (F.col("dez").isNull() | hex_to_code(F.upper("hex")).isNull()
                | (F.col("dez") != hex_to_code(F.upper("hex")).cast("double")))
    rows = rows.withColumn("_n_code", F.count(F.lit(1)).over(by_code))
    dup = F.col("dez").isNotNull() & (F.col("_n_code") > 1)
    problems = F.array_compact(F.array(
        F.when(mismatch, F.lit("hex_mismatch")),
        F.when(dup, F.lit("duplicate_code")),
        F.when(F.col("hex").rlike("[a-z]"), F.lit("hex_case")),
        F.when(F.col("description").rlike(r"^\s|\s$"), F.lit("untrimmed"))))
    return (rows.select("row_idx", F.explode(problems).alias("problem"), "hex", "error_code", "description")
            .select(F.col("row_idx").cast("int"), "problem", "hex", "error_code", "description"))


def fault_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive 5-minute slots with the same code on one inverter."""
    return FL.incidents(star(spark, data_dir).fault_events)


def fault_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy lost in faulted daylight slots: kWp × irradiance / 1000 × own average PR / 12."""
    s = star(spark, data_dir)
    slot_sun = (s.fact_plant.groupBy("plant", "ts")
                .agg(F.max(F.col("altitude_deg") > 0).alias("daylight"), F.avg("irradiation_wm2").alias("irr"))
                .where(F.col("daylight") & F.col("irr").isNotNull()))
    summary = s.inverter_summary()
    rated = summary.where(F.col("avg_pr").isNotNull()).select("plant", "inverter_id", "kwp", "avg_pr")
    slots = s.fault_events.select("plant", "inverter_id", "ts").distinct()
    lost = (slots.join(slot_sun, ["plant", "ts"]).join(rated, ["plant", "inverter_id"])
            .groupBy("plant", "inverter_id", month_date("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_slots"),
                 F.sum(F.col("kwp") * F.col("irr") / 1000 * F.col("avg_pr") / 12).alias("lost_kwh")))
    return lost


def diagnose_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inverter-day: energy, insolation, daylight hours curtailed and faulted, and a verdict."""
    s = star(spark, data_dir)
    day = (E.with_sun(s.energy("day", sun=True), s.fact_plant, "day")
           .select("plant", "inverter_id", "day", F.col("kwh_raw").alias("kwh"), F.col("sun_raw").alias("sun_kwh_m2")))
    daylight = s.fact_plant.where(F.col("altitude_deg") > 0)
    curtailed = (daylight.groupBy("plant", day_of("ts").alias("day"))
                 .agg((F.count_if(E.is_curtailed()) / 12.0).alias("curtailed_hours")))
    daylight_slots = daylight.select("plant", "ts").distinct()
    faulted = (s.fault_events.join(daylight_slots, ["plant", "ts"], "left_semi")
               .groupBy("plant", "inverter_id", day_of("ts").alias("day"))
               .agg((F.count(F.lit(1)) / 12.0).alias("faulted_hours")))
    out = (day.join(curtailed, ["plant", "day"], "left")
           .join(faulted, ["plant", "inverter_id", "day"], "left"))
    ch = F.coalesce("curtailed_hours", F.lit(0.0))
    fh = F.coalesce("faulted_hours", F.lit(0.0))
    verdict = (F.when((ch > 0) & (fh > 0), "both").when(ch > 0, "curtailment")
               .when(fh > 0, "fault").otherwise("neither"))
    return out.select("plant", "inverter_id", "day", "kwh", "sun_kwh_m2",
                      ch.alias("curtailed_hours"), fh.alias("faulted_hours"), verdict.alias("verdict"))


def _last_days(s: Star, days: int) -> Star:
    """``s`` with only the export rows of each plant's last ``days`` days."""
    checkpoint_root(s.spark)
    last = (s.fact_plant.groupBy(F.col("plant").alias("_plant")).agg(F.to_date(F.max("ts")).alias("_last"))).checkpoint()
    if last.count() <= BROADCAST_PLANTS:  # one narrow row per plant
        last = F.broadcast(last)
    day = F.to_date(parse_ts("timestamp"))
    recent = (F.col("plant") == F.col("_plant")) & (day <= F.col("_last")) & (day > F.date_sub("_last", days))
    return Star(s.spark, s.monitoring.join(last, recent, "left_semi"), s.errors.join(last, recent, "left_semi"),
                s.workbook_cells, s.dictionary_cells)


def dispatch_list(spark: SparkSession, data_dir: str, days: int = 7, poor_pr: float = 0.65) -> DataFrame:
    """Inverters with critical or warning faults, or mean daily PR below 0.65, in each plant's last 7 days."""
    s = _last_days(star(spark, data_dir), days)
    faults = (FL.classify_faults(s.fault_events, s.dim_error_desc)
              .groupBy("plant", "inverter_id")
              .agg((F.count_if(F.col("severity") == "critical") * SLOT_HOURS).alias("critical_hours"),
                   (F.count_if(F.col("severity") == "warning") * SLOT_HOURS).alias("warning_hours")))
    pr = s.daily_pr().groupBy("plant", "inverter_id").agg(F.avg("pr").alias("mean_pr"))
    out = faults.join(pr, ["plant", "inverter_id"], "full").select(
        "plant", "inverter_id",
        F.coalesce("critical_hours", F.lit(0.0)).alias("critical_hours"),
        F.coalesce("warning_hours", F.lit(0.0)).alias("warning_hours"), "mean_pr")
    flagged = out.where((F.col("critical_hours") > 0) | (F.col("warning_hours") > 0)
                        | (F.col("mean_pr") < poor_pr))
    return flagged.orderBy(F.col("critical_hours").desc(), F.col("warning_hours").desc(),
                           F.col("mean_pr").asc_nulls_last(), "plant", "inverter_id")


# ------------------------------------------------------------------ early warnings

LEAD_HOURS = 168


def next_critical(incidents: DataFrame, critical: DataFrame, hours: int = LEAD_HOURS) -> DataFrame:
    """(error_code, critical_code, lead_hours): each incident with each critical code that comes next on its inverter within ``hours``.

    ``critical`` holds the critical codes.  Time is cut into stretches of
    ``hours``; critical incidents also stand in the stretch before their own, so
    the next one within reach is always in the incident's own stretch.  One sweep
    from late to early then carries the latest start seen, without pairing
    incidents.  Only codes that the inverter ever reports are looked for.
    """
    second = F.col("start_s")
    stretch = F.floor(second / (hours * 3600))
    rows = incidents.select("plant", "inverter_id", "error_code", epoch_seconds("start_ts").alias("start_s"))
    own = rows.join(F.broadcast(critical.select("error_code")), "error_code", "left_semi").withColumn("critical_code", F.col("error_code"))
    asks = rows.join(own.select("plant", "inverter_id", "critical_code").distinct(), ["plant", "inverter_id"]).select(
        *own.columns, stretch.alias("stretch"), F.lit(None).cast("bigint").alias("next_s"))
    marks = own.select("*", F.explode(F.array(stretch, stretch - 1)).alias("stretch"), second.alias("next_s"))
    later = (Window.partitionBy("plant", "inverter_id", "critical_code", "stretch").orderBy(-second)
             .rangeBetween(Window.unboundedPreceding, -1))
    swept = asks.unionByName(marks).withColumn("found", F.min("next_s").over(later)).where(F.col("next_s").isNull())
    return (swept.select("error_code", "critical_code", ((F.col("found") - second) / 3600.0).alias("lead_hours"))
            .where(F.col("lead_hours") <= hours))


def precursors(incidents: DataFrame, critical: DataFrame) -> DataFrame:
    """How often each code's incidents are followed by each critical code, against those of all other codes."""
    totals = incidents.groupBy("error_code").agg(F.count(F.lit(1)).alias("n_incidents"))
    pairs = (next_critical(incidents, critical).where(F.col("error_code") != F.col("critical_code")).groupBy("error_code", "critical_code")
             .agg(F.count(F.lit(1)).alias("n_followed"), F.avg("lead_hours").alias("mean_lead_hours")))
    own = totals.select(F.col("error_code").alias("critical_code"), F.col("n_incidents").alias("_own"))
    others = incidents.select(F.count(F.lit(1))).scalar() - F.col("_own")
    share = F.col("n_followed") / F.col("n_incidents")
    usual = F.sum("n_followed").over(Window.partitionBy("critical_code")) / others  # one row per pair of codes
    return pairs.join(totals, "error_code").join(own, "critical_code").select(
        "error_code", "critical_code", "n_incidents", "n_followed", share.alias("share"), "mean_lead_hours", (share / usual).alias("lift"))


def fault_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault codes that tend to precede critical faults on the same inverter within a week."""
    s = star(spark, data_dir)
    listing = FL.one_listing_per_code(FL.classify_codes(s.dim_error_desc), ["hex", "description", "severity"])
    return precursors(FL.incidents(s.fault_events), listing.where(F.col("severity") == "critical"))


NO_ACTION = "No validated action exists for this code; consult the manufacturer's service manual"


def fault_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to do about every fault that the inverters reported, most urgent first.

    Codes without a validated rule refer to the service manual; no repair is guessed.
    """
    s = star(spark, data_dir)
    seen = s.fault_events.groupBy("plant", "inverter_id", "error_code").agg(
        (F.count(F.lit(1)) * 5 / 60.0).alias("fault_hours"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    told = FL.one_listing_per_code(FL.classify_codes(s.dim_error_desc), ["hex", "description", "severity", "action"])
    urgency = F.when(F.col("severity") == "critical", 0).when(F.col("severity") == "warning", 1).when(F.col("severity") == "info", 2).otherwise(3)
    return (seen.join(F.broadcast(told), "error_code", "left")
            .select("plant", "inverter_id", "error_code", "hex", "description", "severity", F.col("severity").isNotNull().alias("validated"),
                    F.when(F.col("severity").isNotNull(), F.col("action")).otherwise(NO_ACTION).alias("action"), "fault_hours", "first_seen", "last_seen")
            .orderBy(urgency, F.col("fault_hours").desc(), "plant", "inverter_id", "error_code"))


#: Hex codes of faults that come from the grid.
GRID_HEX = ("0A0011", "0A0018", "0A0019", "0A000D", "0A000E", "0A0012")


def disturbances(events: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Fault events of each plant in groups that no pause of over ``gap_minutes`` divides, whatever the inverter or code.

    Each plant's events shrink to one row per slot before they are put in order.
    """
    seconds = lambda ts: F.expr(f"timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', {ts})")
    slots = (events.where("ts IS NOT NULL").groupBy("plant", "ts")
             .agg(F.collect_set(F.struct("inverter_id", "error_code")).alias("faults"))
             .withColumn("n", F.size(F.array_distinct("faults.inverter_id"))))
    order = Window.partitionBy("plant").orderBy("ts")
    pause = seconds("ts") - F.lag(seconds("ts")).over(order)
    numbered = (slots.withColumn("new", F.when(pause <= 60 * gap_minutes, 0).otherwise(1))
                .withColumn("number", F.sum("new").over(order)))
    month = Window.partitionBy("plant").orderBy(seconds("start_ts")).rangeBetween(-720 * 3600, -1)
    return (numbered.select("plant", "number", "ts", "n", F.explode("faults").alias("fault")).groupBy("plant", "number")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.sort_array(F.collect_set("fault.error_code")).alias("error_codes"),
                 F.count_distinct("fault.inverter_id").cast("int").alias("n_inverters"), F.max("n").alias("peak_inverters"))
            .withColumn("previous_30_days", F.count(F.lit(1)).over(month).cast("int")).drop("number"))


def grid_disturbances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid faults of a plant's inverters grouped into disturbances, to take up recurring ones with the grid operator."""
    s = star(spark, data_dir)
    codes = s.dim_error_desc.where(F.col("hex").isin(*GRID_HEX)).select("error_code").distinct()
    return disturbances(s.fault_events.join(F.broadcast(codes), "error_code"))
