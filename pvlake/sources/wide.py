"""Wide 5-minute exports: reading, header discovery and the parsed-time scan.

The telemetry export has one row per plant and slot and one column per
inverter channel; the error export likewise per inverter code and state.
Which inverters and channels exist is read from the Parquet schema, so the
planner can turn the wide rows into long rows with a single ``Expand`` over
one scan (no per-inverter union, no Python on the executors).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvlake.functions.columns import parse_ts
from pvlake.functions.labels import leftmost_match, normalize_label, padded_key

MONITORING = "monitoring_wide"
ERRORS = "errorcodes_wide"
WORKBOOK_CELLS = "workbook_cells"
DICTIONARY_CELLS = "dictionary_cells"

# Plant channels of the telemetry export: conformed name and the substrings
# its source header must all contain (case-insensitive, leftmost match wins).
PLANT_CHANNELS: list[tuple[str, list[str]]] = [
    ("irradiation_wm2", ["Irradiation"]),
    ("altitude_deg", ["Altitude"]),
    ("temp_ambient_c", ["Ambient"]),
    ("temp_module_c", ["Temperature", "Module"]),
    ("dv_pct", ["dv_pct"]),
    ("evu_pct", ["evu_pct"]),
    ("plant_pac_kw", ["Janitza", "P_AC"]),
    ("cosphi", ["CosPhi"]),
    ("grid_i_ac_a", ["Janitza", "I_AC"]),
    ("grid_s_kva", ["S_AC"]),
]

# Per-inverter channels: conformed name, export, and the text the header
# must contain besides the inverter's padded key.
INVERTER_CHANNELS: list[tuple[str, str, str]] = [
    ("p_ac_column", MONITORING, "P_AC"),
    ("i_dc_column", MONITORING, "I_DC"),
    ("u_dc_column", MONITORING, "U_DC"),
    ("error_column", ERRORS, "Error"),
    ("state_column", ERRORS, "operational_state"),
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_power_header(name: str) -> bool:
    """Inverter AC-power headers: start with ``inv_``, end with ``_p_ac_kw`` (case-sensitive)."""
    return name.startswith("inv_") and name.endswith("_p_ac_kw")


@dataclass(frozen=True)
class InverterColumns:
    inverter_id: str
    p_ac_column: str | None
    i_dc_column: str | None
    u_dc_column: str | None
    error_column: str | None
    state_column: str | None


def discover(monitoring_columns: list[str], error_columns: list[str] | None = None) -> list[InverterColumns]:
    """Inverters named by the telemetry power headers, with their source columns.

    Inverters that only the error export names are ignored.
    """
    ids = sorted({i for i in (normalize_label(c) for c in monitoring_columns if is_power_header(c)) if i})
    out = []
    for inverter_id in ids:
        key = padded_key(inverter_id)
        found = {}
        for name, source, text in INVERTER_CHANNELS:
            cols = monitoring_columns if source == MONITORING else (error_columns or [])
            found[name] = leftmost_match(cols, [key, text])[0]
        out.append(InverterColumns(inverter_id, **found))
    return out


def resolve_channels(monitoring_columns: list[str]) -> list[tuple[str, str | None, int]]:
    """(alias, source column or None, number of matching headers) per plant channel."""
    return [(alias, *leftmost_match(monitoring_columns, needles)) for alias, needles in PLANT_CHANNELS]


def resolve_channel_columns(spark: SparkSession, monitoring: DataFrame) -> DataFrame:
    """Channel-to-header mapping as a DataFrame (ten rows, one per alias)."""
    rows = resolve_channels(monitoring.columns)
    schema = "alias string, source_column string, n_matches int"
    return spark.createDataFrame(rows, schema)


def discover_inverters(spark: SparkSession, monitoring: DataFrame, errors: DataFrame) -> DataFrame:
    rows = [tuple(vars(i).values()) for i in discover(monitoring.columns, errors.columns)]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ["inverter_id", "p_ac_column", "i_dc_column", "u_dc_column",
                            "error_column", "state_column"]])
    return spark.createDataFrame(rows, schema)


def qcol(name: str):
    """Column reference that tolerates dots and spaces in header names."""
    return F.col("`" + name.replace("`", "``") + "`")


def union_exports(*exports: DataFrame) -> DataFrame:
    """Stack several wide exports (e.g. one file per plant), repeats kept.

    Plants have different inverter sets, so columns are matched by name and
    a column missing from one export is NULL in its rows.
    """
    out = exports[0]
    for other in exports[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def count_values(wide: DataFrame) -> F.Column:
    """Number of non-NULL numeric cells of a wide row."""
    numeric = [c for c, t in wide.dtypes if t in ("double", "float", "int", "bigint", "smallint", "tinyint")]
    if not numeric:
        return F.lit(0)
    return sum((qcol(c).isNotNull().cast("int") for c in numeric), F.lit(0)).cast("int")


def scan_wide_exports(monitoring: DataFrame, errors: DataFrame) -> DataFrame:
    """Both exports, one row per input row, with parsed ``ts`` and a non-NULL cell count."""
    def one(wide: DataFrame, source: str) -> DataFrame:
        return wide.select(F.lit(source).alias("source"), "plant", "timestamp",
                           parse_ts("timestamp").alias("ts"), count_values(wide).alias("n_values"))
    return one(monitoring, "monitoring").unionByName(one(errors, "errors"))
