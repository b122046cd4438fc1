"""Data-quality, episode and ticket jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.functions.columns import (
    day_of,
    every_5_minutes,
    month_date,
    normalize_id,
    parse_ts,
)
from pvlake.operators import conform
from pvlake.operators import energy as E
from pvlake.operators import faults as FL
from pvlake.operators.runs import runs
from pvlake.operators.series import clean_power_series as clean_series
from pvlake.operators.star import Star
from pvlake.session import checkpoint_root
from pvlake.warehouse import store_table
from pvlake.sources.wide import is_power_header, qcol

STALE_MIN_SLOTS = 12  # one hour of 5-minute slots


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star schema over the raw inputs in ``data_dir``."""
    return Star.from_dir(spark, data_dir)


def row_fingerprint(df: DataFrame) -> F.Column:
    """64-bit fingerprint of a whole row that tells NULL apart from any value.

    Spark's row hashes skip NULL fields, so the NULL pattern is hashed too.
    Fingerprints are only compared between rows of the same slot (a handful),
    where a 64-bit collision is out of reach (about 1e-13 over a million
    slots).  Comparing them instead of whole rows lets duplicate and
    conflict checks shuffle three columns rather than every column.
    """
    cols = [qcol(c) for c in df.columns]
    # The NULL pattern as 63-bit masks, one per block of 63 columns.
    masks = []
    for start in range(0, len(cols), 63):
        block = cols[start:start + 63]
        masks.append(sum((F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(block)),
                         F.lit(0)).cast("long"))
    return F.xxhash64(*cols, *masks)


def quality_frames(monitoring: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(per-plant report, rows of conflicting slots) for the telemetry export.

    ``materialize`` checkpoints the per-slot summary (one small row per slot)
    so that writing both outputs scans and fingerprints the export once.
    """
    power_cols = [qcol(c) for c in monitoring.columns if is_power_header(c)]
    null_power = sum((c.isNull().cast("long") for c in power_cols), F.lit(0).cast("long"))
    rows = monitoring.select("plant", parse_ts("timestamp").alias("ts"),
                             row_fingerprint(monitoring).alias("fp"), null_power.alias("null_power"))
    per_slot = rows.groupBy("plant", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("fp").alias("n_distinct"),
        F.sum("null_power").alias("null_power"))
    if materialize:
        checkpoint_root(monitoring.sparkSession)
        per_slot = per_slot.checkpoint()
    report = per_slot.groupBy("plant").agg(
        F.sum("n").cast("long").alias("n_rows"),
        (F.sum("n") - F.sum("n_distinct")).cast("long").alias("duplicate_rows"),
        F.count_if(F.col("n_distinct") >= 2).cast("long").alias("conflicting_slots"),
        F.sum(F.when(~every_5_minutes("ts"), F.col("n")).otherwise(0)).cast("long").alias("off_grid_rows"),
        F.sum("null_power").cast("long").alias("null_power"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    conflicts = per_slot.where(F.col("n_distinct") >= 2).select("plant", "ts")
    quarantine = (monitoring.withColumn("ts", parse_ts("timestamp"))
                  .join(conflicts, ["plant", "ts"], "left_semi"))
    return report, quarantine


def monitoring_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the telemetry export; store the report and quarantine conflicting slots."""
    report, quarantine = quality_frames(star(spark, data_dir).monitoring, materialize=True)
    store_table(spark, quarantine, "monitoring_quarantine")
    return store_table(spark, report, "monitoring_quality_report")


def slot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing 5-minute slots per plant and day of the plant's on-grid span.

    Expected slots are counted arithmetically per day, so no slot grid is
    generated; only the plant's days are expanded.
    """
    plant = star(spark, data_dir).fact_plant.select("plant", "ts").where(every_5_minutes("ts"))
    span = plant.groupBy("plant").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    days = span.select("plant", "lo", "hi",
                       F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"))
    first = F.greatest(F.col("lo"), F.col("day").cast("timestamp_ntz"))
    last = F.least(F.col("hi"), F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS 55 MINUTES"))
    days = days.select("plant", "day", first.alias("first"), last.alias("last"))
    days = days.select("plant", "day",
                       (F.expr("timestampdiff(SECOND, first, last)") / 300 + 1).cast("int").alias("expected"))
    present = plant.distinct().groupBy("plant", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("present"))
    out = days.join(present, ["plant", "day"], "left")
    p = F.coalesce("present", F.lit(0)).cast("int")
    return out.select("plant", "day", p.alias("present_slots"), (F.col("expected") - p).cast("int").alias("missing_slots"))


def stale_irradiance_sensor(spark: SparkSession, data_dir: str, min_slots: int = STALE_MIN_SLOTS) -> DataFrame:
    """Runs of at least an hour of daylight slots repeating one non-zero irradiance value."""
    fp = star(spark, data_dir).fact_plant
    vals = (fp.where((F.col("altitude_deg") > 0) & F.col("irradiation_wm2").isNotNull()
                     & (F.col("irradiation_wm2") != 0))
            .select("plant", "ts", F.col("irradiation_wm2").alias("value")).distinct())
    single = vals.groupBy("plant", "ts").agg(F.count(F.lit(1)).alias("k"), F.first("value").alias("value"))
    slots = single.where(F.col("k") == 1).select("plant", "value", "ts")
    r = runs(slots, ["plant", "value"])
    return (r.where(F.col("n_slots") >= min_slots)
            .select("plant", "start_ts", "end_ts", F.col("n_slots").cast("int").alias("n_slots"), "value"))


def curtailment_slots(fact_plant: DataFrame) -> DataFrame:
    """Distinct curtailed (plant, ts) with the least power allowed over the slot's rows."""
    return (fact_plant.groupBy("plant", "ts")
            .agg(F.max(E.is_curtailed()).alias("curtailed"),
                 F.min(F.least("dv_pct", "evu_pct")).alias("allowed"))
            .where(F.col("curtailed")).select("plant", "ts", "allowed"))


def episodes_from_slots(slots: DataFrame) -> DataFrame:
    """Curtailment episodes from distinct curtailed slots."""
    r = runs(slots, ["plant"], measures={"min_allowed_pct": ("min", "allowed")})
    return r.select("plant", "start_ts", "end_ts", F.col("n_slots").cast("int").alias("n_slots"),
                    (F.col("n_slots") / 12.0).alias("hours"), "min_allowed_pct")


def curtailment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of throttled plant slots with length and least power allowed."""
    return episodes_from_slots(curtailment_slots(star(spark, data_dir).fact_plant))


def nameplate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverters whose nameplate sub-arrays disagree or are several."""
    rec = conform.nameplate_records(star(spark, data_dir).workbook_cells)
    agg = rec.groupBy("plant", "inverter_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_subarrays"),
        F.count_distinct("location").cast("int").alias("n_locations"),
        F.count_distinct("manufacturer").cast("int").alias("n_manufacturers"),
        F.count_distinct("module_type").cast("int").alias("n_module_types"))
    return agg.where((F.col("n_subarrays") > 1) | (F.col("n_locations") > 1)
                     | (F.col("n_manufacturers") > 1) | (F.col("n_module_types") > 1))


def _at_time(day: str, time: str) -> F.Column:
    ok = F.col(day).isNotNull() & F.col(time).rlike(r"^([01]?\d|2[0-3]):[0-5]\d$")
    text = F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), F.col(time))
    return F.when(ok, F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd H:mm")))


def unified_tickets_frame(s: Star) -> DataFrame:
    """Recent and legacy tickets as one table (for a given star schema)."""
    recent = s.tickets_recent.select(
        "plant", F.lit("recent").alias("source"), normalize_id("component").alias("inverter_id"), "component",
        F.col("startdate").alias("start_ts"), F.col("enddate").alias("end_ts"),
        F.lower(F.trim("category")).alias("category"),
        (F.expr("timestampdiff(SECOND, startdate, enddate)") / 3600.0).alias("duration_hours"))
    legacy = s.tickets_legacy.select(
        "plant", F.lit("legacy").alias("source"), normalize_id("component").alias("inverter_id"), "component",
        _at_time("start_date", "start_time").alias("start_ts"), _at_time("end_date", "end_time").alias("end_ts"),
        F.lower(F.trim("fault_type")).alias("category"), "duration_hours")
    return recent.unionByName(legacy)


def unified_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and legacy tickets as one table with inverter id, times and category."""
    return unified_tickets_frame(star(spark, data_dir))


def ticket_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and ticket category: tickets, closed tickets and their duration in hours.

    The median is approximate (rank error at most 1/10000 of the tickets).
    """
    t = unified_tickets_frame(star(spark, data_dir))
    closed = F.col("duration_hours").isNotNull()
    return t.groupBy("plant", "category").agg(
        F.count(F.lit(1)).alias("n_tickets"), F.count_if(closed).alias("n_closed"),
        F.avg("duration_hours").alias("mean_hours"),
        F.percentile_approx("duration_hours", 0.5, 10_000).alias("median_hours"),
        F.max("duration_hours").alias("max_hours"))


def ticket_fault_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault incidents overlapping each inverter ticket's span.

    A range join becomes an equi-join on (plant, inverter, month): tickets
    and incidents are expanded to the months they cover, and each overlapping
    pair is kept only in the first month both cover, so it counts once.
    Open-ended tickets run to the last incident month of the data.
    """
    s = star(spark, data_dir)
    tickets = (unified_tickets_frame(s)
               .where(F.col("inverter_id").isNotNull() & F.col("start_ts").isNotNull())
               .groupBy("plant", "inverter_id", "source", "start_ts", "end_ts")
               .agg(F.count(F.lit(1)).alias("copies")))
    inc = FL.incidents(s.fault_events)
    horizon = inc.select(F.max("end_ts")).scalar()
    t_end = F.coalesce(F.col("end_ts"), F.greatest(horizon, F.col("start_ts")))

    def months(lo, hi):
        return F.explode(F.sequence(month_date(lo), month_date(hi), F.expr("INTERVAL 1 MONTH")))

    # A ticket whose times are reversed meets the incidents that cover both of them.
    ends = tickets.select("*", t_end.alias("_t_end")).select("*", F.least("start_ts", "_t_end").alias("_lo"), F.greatest("start_ts", "_t_end").alias("_hi"))
    t = ends.withColumn("month", months("_lo", "_hi"))
    i = inc.select("plant", "inverter_id", F.col("start_ts").alias("i_start"), F.col("end_ts").alias("i_end"),
                   "hours").withColumn("month", months("i_start", "i_end"))
    pairs = (t.join(i, ["plant", "inverter_id", "month"])
             .where((F.col("start_ts") <= F.col("i_end")) & (F.col("i_start") <= F.col("_t_end"))
                    & (F.col("month") == F.greatest(month_date("_lo"), month_date("i_start")))))
    matched = pairs.groupBy("plant", "inverter_id", "source", "start_ts", "end_ts").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.sum("hours").alias("fault_hours"))
    keys = ["plant", "inverter_id", "source", "start_ts", "end_ts"]
    # end_ts may be NULL (open ticket), so the keys are compared NULL-safely.
    cond = [F.col("t." + k).eqNullSafe(F.col("m." + k)) for k in keys]
    out = tickets.alias("t").join(matched.alias("m"), cond, "left")
    return (out.select(*[F.col("t." + k).alias(k) for k in keys],
                       F.coalesce("m.n_incidents", F.lit(0)).cast("long").alias("n_incidents"),
                       F.coalesce("m.fault_hours", F.lit(0.0)).alias("fault_hours"),
                       F.explode(F.array_repeat(F.lit(1), F.col("t.copies").cast("int"))).alias("_c"))
            .drop("_c"))


# ------------------------------------------------------------------ repairs

REPAIR_DAYS = 14


def repair_effects(tickets: DataFrame, telemetry_days: DataFrame, fault_days: DataFrame, day_pr: DataFrame, days: int = REPAIR_DAYS) -> DataFrame:
    """Each ticket with days of telemetry, fault hours and mean PR in the ``days`` before its start and after its end.

    The daily tables are keyed by (plant, inverter_id, day): ``telemetry_days``
    names the days with readings, ``fault_days`` has ``n_faults``, ``day_pr`` has
    ``pr``.  A ticket expands to the days around it, which meet the daily rows on
    equal keys, so overlapping tickets do not disturb each other.
    """
    keys = tickets.columns
    alike = tickets.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    start, end = F.to_date("start_ts"), F.to_date("end_ts")
    spans = {"before": (F.date_sub(start, days), F.date_sub(start, 1)), "after": (F.date_add(end, 1), F.date_add(end, days))}
    around = alike.select("*", F.explode(F.array(*[F.struct(F.lit(name).alias("span"), F.sequence(*ends).alias("days")) for name, ends in spans.items()])).alias("_s"))
    around = around.select("*", F.explode("_s.days").alias("day"))
    near = ["plant", "inverter_id", "day"]
    joined = (around.join(telemetry_days.select(*near, F.lit(1).alias("_seen")), near, "left")
              .join(fault_days.select(*near, "n_faults"), near, "left").join(day_pr.select(*near, "pr"), near, "left"))

    def figures(span: str) -> list:
        inside = F.col("_s.span") == span
        seen = F.count(F.when(inside, F.col("_seen")))
        faults = F.coalesce(F.sum(F.when(inside, F.col("n_faults"))), F.lit(0)) * 5 / 60.0
        return [seen.cast("int").alias(f"days_{span}"), F.when(seen > 0, faults).alias(f"fault_hours_{span}"),
                F.avg(F.when(inside, F.col("pr"))).alias(f"pr_{span}")]

    found = joined.groupBy(*keys, "_copies").agg(*figures("before"), *figures("after"))
    return found.select(*keys, *[f"{c}_{span}" for c in ("days", "fault_hours", "pr") for span in spans],
                        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("col")


def repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether repairs helped: every closed inverter ticket with fault hours and PR two weeks before and after it."""
    s = star(spark, data_dir)
    tickets = unified_tickets_frame(s).where("inverter_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL").select(
        "plant", "inverter_id", "source", "category", "start_ts", "end_ts")
    faults = s.fault_events.groupBy("plant", "inverter_id", day_of("ts").alias("day")).agg(F.count(F.lit(1)).alias("n_faults"))
    pr = s.daily_pr().select("plant", "inverter_id", F.to_date("day").alias("day"), "pr")
    return repair_effects(tickets, s.energy("day"), faults, pr)


def clean_power_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one regular power series per inverter, each value marked as measured, interpolated or missing."""
    return store_table(spark, clean_series(star(spark, data_dir).monitoring), "clean_power_series", partitions=["plant"])
