"""Raw inputs to the star schema.

* ``fact_power`` and ``fault_events`` melt the wide exports in one pass over
  a single scan: an ``Expand`` built by ``unpivot`` (one channel) or SQL
  ``UNPIVOT`` (several).  Only the named inverter columns are read, and
  filters on ``plant`` reach Parquet.
* ``fact_plant`` is a projection with renamed, optional channels.
* The dimensions and ticket tables come from workbook cells through
  :mod:`pvlake.sources.cells`, with joins and grouped aggregation.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.functions.columns import (
    clean_name,
    join_distinct,
    lenient_number,
    normalize_id,
    parse_ts,
    plant_of_path,
    to_code,
)
from pvlake.sources import cells as C
from pvlake.sources.wide import discover, qcol, resolve_channels

FACT_POWER_COLUMNS = ["plant", "ts", "inverter_id", "p_ac_kw", "i_dc_a", "u_dc_v"]


def _optional(name: str | None, dtype: str = "double"):
    return qcol(name).cast(dtype) if name else F.lit(None).cast(dtype)


POWER_CHANNELS = {"p_ac_kw": "p_ac_column", "i_dc_a": "i_dc_column", "u_dc_v": "u_dc_column"}


def fact_power(monitoring: DataFrame, inverter_ids: list[str] | None = None,
               channels: tuple[str, ...] = ("p_ac_kw", "i_dc_a", "u_dc_v")) -> DataFrame:
    """One row per telemetry row and inverter with the given channels (all-NULL rows kept).

    Only the named channels' columns are read, so a power-only melt keeps
    the scan narrow enough for vectorised reads and whole-stage codegen.
    ``inverter_ids`` restricts the melt to those inverters.
    """
    inverters = [i for i in discover(monitoring.columns) if i.p_ac_column
                 and (inverter_ids is None or i.inverter_id in inverter_ids)]
    if not inverters:
        types = ", ".join(f"{c} double" for c in channels)
        return monitoring.sparkSession.createDataFrame(
            [], f"plant string, ts timestamp_ntz, inverter_id string, {types}")
    # Parse the time once per wide row, before the row fans out per inverter.
    timed = monitoring.withColumn("ts", parse_ts("timestamp"))
    if len(channels) == 1:
        attr = POWER_CHANNELS[channels[0]]
        values = [_optional(getattr(i, attr)).alias(i.inverter_id) for i in inverters]
        long = timed.unpivot(["plant", "ts"], values, "inverter_id", channels[0])
        return long.select("plant", "ts", "inverter_id", channels[0])
    # Several channels: a multi-value UNPIVOT, which plans as one Expand over
    # plain columns (about twice as fast as stack() or unpivoting structs).
    sources = {i.inverter_id: [getattr(i, POWER_CHANNELS[c]) for c in channels] for i in inverters}
    long = unpivot_columns(timed, ["plant", "ts"], sources, list(channels), "inverter_id")
    return long.select("plant", "ts", "inverter_id", *channels)


def fact_power_in_groups(monitoring: DataFrame, size: int = 16) -> DataFrame:
    """The rows of :func:`fact_power`, with a scan and tasks of their own for each ``size`` inverters.

    For storing the whole table: every task sorts its melted rows by plant before it
    writes them.  A scan reads only its group's columns, so a task holds a few
    inverters' rows of a Parquet row group instead of all of them.
    """
    ids = [i.inverter_id for i in discover(monitoring.columns)]
    groups = [ids[n:n + size] for n in range(0, len(ids), size)]
    return reduce(DataFrame.union, [fact_power(monitoring, group) for group in groups or [ids]])


def unpivot_columns(df: DataFrame, ids: list[str], sources: dict[str, list[str | None]],
                    value_names: list[str], name_column: str) -> DataFrame:
    """Multi-value unpivot: one row per input row and key of ``sources``.

    ``sources`` maps each key (e.g. an inverter id) to its source columns, one
    per value name; ``None`` stands for a channel the key lacks (NULL).  The
    DataFrame API unpivots one value column only, so this goes through SQL's
    ``UNPIVOT INCLUDE NULLS`` on a temporary view that is dropped again once
    the plan is analysed.
    """
    missing = {}
    columns = {}
    for n, (key, cols) in enumerate(sources.items()):
        filled = []
        for j, c in enumerate(cols):
            if c is None:
                c = f"_missing_{n}_{j}"
                missing[c] = F.lit(None).cast("double")
            filled.append(c)
        columns[key] = filled
    base = df.withColumns(missing) if missing else df
    view = f"_pvlake_unpivot_{uuid.uuid4().hex}"
    base.createOrReplaceTempView(view)

    def q(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    groups = ", ".join("(" + ", ".join(q(c) for c in cols) + ") AS " + q(key)
                       for key, cols in columns.items())
    sql = (f"SELECT {', '.join(q(c) for c in ids)}, {q(name_column)}, {', '.join(q(v) for v in value_names)} "
           f"FROM {view} UNPIVOT INCLUDE NULLS (({', '.join(q(v) for v in value_names)}) "
           f"FOR {q(name_column)} IN ({groups}))")
    try:
        return df.sparkSession.sql(sql)
    finally:
        df.sparkSession.catalog.dropTempView(view)


def fact_plant(monitoring: DataFrame) -> DataFrame:
    """One row per telemetry row with the ten plant channels (absent ones NULL)."""
    channels = [_optional(src).alias(alias) for alias, src, _ in resolve_channels(monitoring.columns)]
    return monitoring.select("plant", parse_ts("timestamp").alias("ts"), *channels)


def fault_events(errors: DataFrame, monitoring: DataFrame) -> DataFrame:
    """One row per error-export row and inverter whose code is set and not 0.

    Inverters come from the telemetry headers; one with no code column is skipped.
    """
    inverters = [i for i in discover(monitoring.columns, errors.columns) if i.error_column]
    if not inverters:
        return errors.sparkSession.createDataFrame(
            [], "plant string, ts timestamp_ntz, inverter_id string, error_code bigint, op_state bigint")
    # Few rows report any fault, so the rest go before each row fans out; text that is no time still fails the job.
    faulted = reduce(or_, [qcol(i.error_column) != 0 for i in inverters])
    unread = F.col("timestamp").isNotNull() & parse_ts("timestamp").isNull()
    timed = errors.where(faulted | unread).withColumn("ts", parse_ts("timestamp"))
    sources = {i.inverter_id: [i.error_column, i.state_column] for i in inverters}
    long = unpivot_columns(timed.select("plant", "ts", *[qcol(c) for cols in sources.values() for c in cols if c]),
                           ["plant", "ts"], sources, ["code", "state"], "inverter_id")
    return (long.where(F.col("code").isNotNull() & (F.col("code") != 0))
            .select("plant", "ts", "inverter_id",
                    to_code("code").alias("error_code"), to_code("state").alias("op_state")))


# ---------------------------------------------------------------- dictionary

def dim_error_desc(dictionary_cells: DataFrame) -> DataFrame:
    """Code dictionary from the first sheet of the error workbook; text verbatim, repeats kept."""
    table = C.sheet_to_table(dictionary_cells, C.DICTIONARY)
    rec = C.records(table, {"hex": "Hex", "dezimal": "Dezimal", "description": "Code"},
                    by_position={"component": 0})
    return rec.select(
        "component", "hex",
        F.bround(lenient_number("dezimal"), 0).cast("long").alias("error_code"),
        "description")


# ---------------------------------------------------------------- nameplates

OVERVIEW_HEADERS = {
    "wr_type": "WR-Type", "description": "Description", "location": "Location",
    "manufacturer": "Manufacturer", "module_type": "Module Type", "kwp_module": "kWp Module",
    "modules": "Modules", "pdc": "PDC (kWp)", "strings": "Strings",
}


def nameplate_records(workbook_cells: DataFrame) -> DataFrame:
    """Inverter sub-array rows of the system-overview sheets, with parsed numbers."""
    table = C.sheet_to_table(workbook_cells, C.OVERVIEW)
    rec = C.records(table, OVERVIEW_HEADERS)
    return (rec.where((F.col("wr_type") == "Inverter") & normalize_id("description").isNotNull())
            .select(plant_of_path("workbook").alias("plant"),
                    normalize_id("description").alias("inverter_id"),
                    "row_idx", "location", "manufacturer", "module_type",
                    lenient_number("kwp_module").alias("wp_per_module"),
                    lenient_number("modules").alias("n_modules"),
                    lenient_number("pdc").alias("kwp"),
                    lenient_number("strings").alias("n_strings"),
                    "workbook"))


def _first_in_row_order(c: str):
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_idx")))


def dim_inverters(workbook_cells: DataFrame) -> DataFrame:
    """One nameplate row per (plant, inverter_id), sub-arrays merged."""
    rec = nameplate_records(workbook_cells)
    return rec.groupBy("plant", "inverter_id").agg(
        _first_in_row_order("location").alias("location"),
        _first_in_row_order("manufacturer").alias("manufacturer"),
        join_distinct("module_type").alias("module_type"),
        F.max("wp_per_module").alias("wp_per_module"),
        F.coalesce(F.round(F.sum("n_modules"), 0).cast("long"), F.lit(0).cast("long")).alias("n_modules"),
        F.coalesce(F.sum("kwp"), F.lit(0.0)).alias("kwp"),
        F.coalesce(F.round(F.sum("n_strings"), 0).cast("long"), F.lit(0).cast("long")).alias("n_strings"),
    )


# ---------------------------------------------------------------- tariffs

def tariff_cells(workbook_cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(header detection per workbook, first-sheet cells of tariff workbooks)."""
    sheet = C.select_sheet(workbook_cells, C.TARIFFS)
    return C.detect_date_header(workbook_cells, C.TARIFFS), sheet


def dim_tariff(workbook_cells: DataFrame) -> DataFrame:
    """Weekly ct/kWh per plant and inverter from the inverter-by-week matrices.

    Workbooks without a date row contribute nothing (the loader warns).  Zero
    prices, repeated weeks and overlapping workbooks are all kept.
    """
    header, sheet = tariff_cells(workbook_cells)
    found = header.where(F.col("header_row").isNotNull()).select("workbook", "sheet", "header_row")
    dates = (sheet.join(found, ["workbook", "sheet"])
             .where((F.col("row_idx") == F.col("header_row")) & (F.col("kind") == "d") & (F.col("col_idx") >= 1))
             .select("workbook", "sheet", "col_idx",
                     F.to_date(F.to_timestamp_ntz(F.col("value"), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("week_start")))
    labels = (sheet.join(found, ["workbook", "sheet"])
              .where((F.col("row_idx") > F.col("header_row")) & (F.col("col_idx") == 0))
              .select("workbook", "sheet", "row_idx", normalize_id("value").alias("inverter_id"))
              .where(F.col("inverter_id").isNotNull()))
    prices = (sheet.where(F.col("col_idx") >= 1)
              .select("workbook", "sheet", "row_idx", "col_idx", lenient_number("value").alias("tariff_ct_kwh"))
              .where(F.col("tariff_ct_kwh").isNotNull()))
    return (prices.join(labels, ["workbook", "sheet", "row_idx"])
            .join(dates, ["workbook", "sheet", "col_idx"])
            .select(plant_of_path("workbook").alias("plant"), "inverter_id", "week_start", "tariff_ct_kwh"))


# ---------------------------------------------------------------- tickets

# Renames applied to cleaned legacy ticket headers.
TICKET_RENAMES = {
    "uhrzeit_beginn": "start_time",
    "datum_ende": "end_date",
    "uhrzeit_ende": "end_time",
    "komponente": "component",
    "anzahl_ausmass_betroffener_komponente": "affected_components_count",
    "stoerungsart_beanstandung": "fault_type",
    "dauer_in_stunden": "duration_hours",
    "dauer_in_tagen": "duration_days",
}


def final_header_name(c) -> F.Column:
    """Cleaned header after the German-to-English renames."""
    cleaned = clean_name(c)
    out = cleaned
    for src, dst in TICKET_RENAMES.items():
        out = F.when(cleaned == src, F.lit(dst)).otherwise(out)
    return out


def _ticket_cells(workbook_cells: DataFrame, spec: C.SheetSpec) -> DataFrame:
    table = C.sheet_to_table(workbook_cells, spec)
    return table.withColumn("column_name", final_header_name(F.col("column_name")))


def _pick(name: str):
    hit = F.col("column_name") == name
    return F.max(F.when(hit, F.col("value"))).alias(name), F.max(F.when(hit, F.col("kind"))).alias(name + "_kind")


def _pivot(table: DataFrame, names: list[str]) -> DataFrame:
    aggs = [a for n in names for a in _pick(n)]
    return table.groupBy("workbook", "sheet", "row_idx").agg(*aggs)


def _datetime(value: str, kind: str):
    return F.when(F.col(kind) == "d", F.to_timestamp_ntz(F.col(value), F.lit("yyyy-MM-dd HH:mm:ss")))


RECENT_TICKET_COLUMNS = ["plant", "component", "startdate", "enddate", "category", "bemerkung"]
LEGACY_TICKET_COLUMNS = ["plant", "start_date", "start_time", "end_date", "end_time", "component",
                         "affected_components_count", "fault_type", "duration_hours", "duration_days",
                         "kwp_of_affected_components", "incident_duration_days"]


def tickets_recent(workbook_cells: DataFrame) -> DataFrame:
    rec = _pivot(_ticket_cells(workbook_cells, C.RECENT_TICKETS),
                 ["component", "startdate", "enddate", "category", "bemerkung"])
    return rec.select(plant_of_path("workbook").alias("plant"), "component",
                      _datetime("startdate", "startdate_kind").alias("startdate"),
                      _datetime("enddate", "enddate_kind").alias("enddate"),
                      "category", "bemerkung")


def tickets_legacy(workbook_cells: DataFrame) -> DataFrame:
    names = LEGACY_TICKET_COLUMNS[1:]
    rec = _pivot(_ticket_cells(workbook_cells, C.LEGACY_TICKETS), names)

    def day(n):
        return F.to_date(_datetime(n, n + "_kind"))

    return rec.select(plant_of_path("workbook").alias("plant"),
                      day("start_date").alias("start_date"), "start_time",
                      day("end_date").alias("end_date"), "end_time", "component",
                      "affected_components_count", "fault_type",
                      *[lenient_number(n).alias(n) for n in
                        ["duration_hours", "duration_days", "kwp_of_affected_components",
                         "incident_duration_days"]])


def ticket_headers(workbook_cells: DataFrame) -> DataFrame:
    """Raw row-0 headers of both ticket sheets with their cleaned and final names."""
    heads = (C.select_sheet(workbook_cells, C.RECENT_TICKETS)
             .unionByName(C.select_sheet(workbook_cells, C.LEGACY_TICKETS))
             .where((F.col("row_idx") == 0) & (F.col("kind") == "s"))
             .select("sheet", F.col("value").alias("raw_header")).distinct())
    return heads.select("sheet", "raw_header", clean_name("raw_header").alias("clean_name"),
                        final_header_name(F.col("raw_header")).alias("final_name"))


def inverter_labels(workbook_cells: DataFrame) -> DataFrame:
    """Every distinct inverter label of nameplate, tariff and ticket sheets, normalised."""
    text = F.col("kind").isin("s", "n")
    overview = (C.select_sheet(workbook_cells, C.OVERVIEW)
                .where((F.col("col_idx") == 1) & (F.col("row_idx") > C.OVERVIEW_HEADER_ROW)))
    tariffs = (C.select_sheet(workbook_cells, C.TARIFFS)
               .where((F.col("col_idx") == 0) & (F.col("row_idx") >= 2)))
    recent = (C.select_sheet(workbook_cells, C.RECENT_TICKETS)
              .where((F.col("col_idx") == 0) & (F.col("row_idx") > 0)))
    legacy = (C.select_sheet(workbook_cells, C.LEGACY_TICKETS)
              .where((F.col("col_idx") == 4) & (F.col("row_idx") > 0)))
    labels = overview.unionByName(tariffs).unionByName(recent).unionByName(legacy).where(text)
    return labels.select(F.col("value").alias("label")).distinct().select(
        "label", normalize_id("label").alias("inverter_id"))

