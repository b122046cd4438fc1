"""Storing the star schema and serving it to SQL.

Tables are Parquet folders under :func:`pvlake.session.warehouse_root`, with a
subfolder for each version.  A load writes all tables under a new version and
publishes them together when the last one is complete, so a load that was
stopped stays invisible and readers of an older version are not disturbed.
What is published stands in a log: each publication is one small file in a folder
of its own, so jobs that publish at the same time never touch each other's files.
A load can grow by parts (see :mod:`pvlake.deliveries`); a table then consists of
the versions of all its parts.  Facts are partitioned by plant, so per-plant reads
prune whole folders.
"""

from __future__ import annotations

import logging
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pvlake.operators.conform import fact_power_in_groups
from pvlake.operators.star import SCHEMAS, TABLES, Star
from pvlake.session import path_key, table_path
from pvlake.sources.cells import detect_date_header
from pvlake.sources.wide import DICTIONARY_CELLS, ERRORS, MONITORING, WORKBOOK_CELLS

log = logging.getLogger(__name__)

# Physical layout per table: (partition columns, sort columns within files).
# Facts are partitioned by plant and keep the exports' arrival order, which is
# already close to time order; sorting 65 melted rows per slot by inverter
# cost more than half of the load and is not needed, since single-inverter
# jobs read only that inverter's columns of the wide export.
LAYOUT: dict[str, tuple[list[str], list[str]]] = {
    "fact_power": (["plant"], []),
    "fact_plant": (["plant"], []),
    "fault_events": (["plant"], []),
}

PUBLISHED = "published"
# ``load`` is the load that a version belongs to.  A load that grows has one version for each ``part``;
# the newest one counts.  ``step`` names what was done, with the rows and times that came in.
PUBLISHED_SCHEMA = ("table_name string, version string, inputs string, load string, part string, step string, "
                    "n_rows bigint, first_ts timestamp_ntz, last_ts timestamp_ntz")


class LoadStopped(RuntimeError):
    """Raised when a load is stopped on purpose after some tables."""


def new_version() -> str:
    """A name for one load; names sort by time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def store_table(spark: SparkSession, df: DataFrame, name: str, version: str | None = None,
                partitions: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the stored rows.

    A version is never changed afterwards, so the returned rows stay readable
    whatever is loaded later or at the same time.  Given a ``version``, the
    caller publishes it (see :func:`publish_version`); else this does.
    """
    parts, order = LAYOUT.get(name, (partitions or [], []))
    out = df.sortWithinPartitions(*order) if order else df
    writer = out.write.format("parquet")
    if parts:
        writer = writer.partitionBy(*parts)
    made = version or new_version()
    writer.save(_version_path(spark, name, made))
    if version is None:
        publish_version(spark, [name], made)
    return _read_version(spark, name, made, df.schema)


def publish_version(spark: SparkSession, names: list[str], version: str, inputs: str | None = None) -> None:
    """Make a version of these tables the current one, all at once, by a single committed write.

    ``inputs`` is the state of the raw inputs that a whole load read, see :func:`input_state`.
    """
    publish(spark, [{"table_name": name, "version": version, "inputs": inputs, "load": version} for name in names])


def publish(spark: SparkSession, entries: list[dict]) -> None:
    """Add these entries to the log of publications; they appear together, in one file."""
    fields = [f.strip().split(" ")[0] for f in PUBLISHED_SCHEMA.split(",")]
    rows = [tuple(entry.get(f) for f in fields) for entry in entries]
    (spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1)
     .write.parquet(f"{table_path(spark, PUBLISHED)}/entry-{new_version()}"))


def published(spark: SparkSession) -> DataFrame:
    """The log of publications, empty if nothing was ever stored."""
    try:
        return (spark.read.schema(PUBLISHED_SCHEMA).option("recursiveFileLookup", "true").parquet(table_path(spark, PUBLISHED))
                .withColumn("load", F.coalesce("load", "version")))
    except AnalysisException:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)


def current_versions(spark: SparkSession, name: str) -> tuple[str | None, list[str]]:
    """(load, versions) that make up the table now: the newest version of each part of its newest load."""
    entries = published(spark).where(F.col("table_name") == name)
    rows = (entries.groupBy("load", "part").agg(F.max("version").alias("version"))
            .where(F.col("load") == entries.select(F.max("load")).scalar()).collect())  # one row per part
    return (rows[0].load if rows else None), sorted(r.version for r in rows)


def _version_path(spark: SparkSession, name: str, version: str) -> str:
    return f"{table_path(spark, name)}/version={version}"


def _read_version(spark: SparkSession, name: str, version: str | list[str], schema) -> DataFrame:
    paths = [_version_path(spark, name, v) for v in ([version] if isinstance(version, str) else version)]
    reader = spark.read.option("basePath", table_path(spark, name))  # several versions make one scan
    if schema is None:
        return reader.parquet(*paths).drop("version")
    names = schema.fieldNames() if hasattr(schema, "fieldNames") else [
        f.strip().split(" ")[0] for f in schema.split(",")]
    return reader.schema(schema).parquet(*paths).select(*names)


def read_stored(spark: SparkSession, name: str, schema=None) -> DataFrame:
    """The current version of a stored table, with its declared column order and types."""
    _, versions = current_versions(spark, name)
    if not versions:
        raise LookupError(f"table {name} was never loaded")
    return _read_version(spark, name, versions, schema if schema is not None else SCHEMAS.get(name))


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A short text that changes whenever a file of the raw inputs comes, goes or is rewritten."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in (MONITORING, ERRORS, WORKBOOK_CELLS, DICTIONARY_CELLS)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "length", "modificationTime")  # the files' content is not read
    n, marks = files.agg(F.count(F.lit(1)), F.bit_xor(mark)).first()
    return f"{path_key(data_dir)}-{n}-{marks}"


def current_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The latest stored load of these inputs as they are now; they are loaded if there is none."""
    version = published(spark).where(F.col("inputs") == input_state(spark, data_dir)).agg(F.max("version")).first()[0]
    if version is None:
        return load_tables(spark, data_dir)
    return {name: _read_version(spark, name, version, SCHEMAS[name]) for name in TABLES}


def stored_star(spark: SparkSession) -> Star:
    """The stored tables as a :class:`Star` (fails if a table was never loaded)."""
    return Star.from_tables(spark, {t: read_stored(spark, t) for t in TABLES})


def missing_date_headers(star: Star) -> list[str]:
    """Tariff workbooks whose date row cannot be found (one name per workbook)."""
    bad = detect_date_header(star.workbook_cells).where(F.col("header_row").isNull())
    return [r.workbook for r in bad.select("workbook").distinct().collect()]


def publish_views(star: Star) -> dict[str, DataFrame]:
    """Register the tables and the three published views as temporary views."""
    views = {}
    for t in TABLES:
        star.table(t).createOrReplaceTempView(t)
    views["v_inverter_month_pr"] = star.monthly_pr()
    views["v_inverter_day_pr"] = star.daily_pr()
    views["v_inverter_summary"] = star.inverter_summary()
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, as one Spark job over the stored data."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _to_store(source: Star, name: str) -> DataFrame:
    """Table ``name`` of the raw inputs, planned for writing all of it."""
    return fact_power_in_groups(source.monitoring) if name == "fact_power" else source.table(name)


def load_tables(spark: SparkSession, data_dir: str, stop_after: int | None = None,
                parallel: int = 4) -> dict[str, DataFrame]:
    """Load raw inputs into the eight tables and publish the views; return the stored tables.

    A tariff workbook without a date row only logs a warning; any other
    failure (for example an unparseable timestamp) stops the load.  The
    tables are independent, so up to ``parallel`` of them are written at
    once (Spark runs the jobs side by side); ``stop_after`` stops on purpose
    after that many tables, one at a time (restart tests).
    """
    inputs = input_state(spark, data_dir)
    source = Star.from_dir(spark, data_dir)
    for workbook in missing_date_headers(source):
        log.warning("tariff workbook without a date row, skipped: %s", workbook)
    version = new_version()
    if stop_after is not None:
        for name in TABLES[:stop_after]:
            store_table(spark, _to_store(source, name), name, version)
        raise LoadStopped(f"load stopped after {stop_after} tables")
    plans = {name: _to_store(source, name) for name in TABLES}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(store_table, spark, df, name, version) for name, df in plans.items()}
        stored = {name: f.result() for name, f in futures.items()}
    publish_version(spark, TABLES, version, inputs)
    publish_views(Star.from_tables(spark, stored))
    return stored


def load_all(spark: SparkSession, data_dir: str, stop_after: int | None = None) -> DataFrame:
    """Run :func:`load_tables` and return (table_name, row_count) per stored table."""
    return row_counts(load_tables(spark, data_dir, stop_after))


# ------------------------------------------------------------------ SQL surface

_FORBIDDEN = re.compile(r"^\s*(insert|update|delete|merge|drop|create|alter|truncate|refresh|cache|uncache|"
                        r"set|reset|add|load|msck|use|grant|revoke|analyze)\b", re.IGNORECASE)
# Functions that call any Java method, and the clause that can name them in a string.
_CALLS_JAVA = re.compile(r"\b(?:(?:try_)?reflect|(?:try_)?java_method|identifier)`?\s*\(", re.IGNORECASE)
# Raw strings, strings and comments: text that Spark does not read as SQL.
_QUIET = re.compile(r"""\br'[^']*'|\br"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/""",
                    re.IGNORECASE | re.DOTALL)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run read-only SQL over the published tables and views.

    The text is first analysed as a sub-query (``SELECT * FROM (...)``): only
    a query passes, so commands such as DROP or a CTE that inserts are
    refused before anything runs.  The original text is then run, which keeps
    its ``ORDER BY``.  Functions that call Java methods are refused too.  This
    guards against accidents; it is not a security boundary.
    """
    bare = _QUIET.sub(lambda m: " " * len(m.group()), text)
    end = len(bare.rstrip().rstrip(";"))
    body, bare = text[:end], bare[:end]
    if ";" in bare or _FORBIDDEN.match(bare) or _CALLS_JAVA.search(bare):
        raise PermissionError("only a single read-only query is allowed")
    try:
        spark.sql(f"SELECT * FROM (\n{body}\n) AS q")
    except (AnalysisException, Exception) as exc:
        raise PermissionError(f"not a read-only query: {exc}") from exc
    return spark.sql(body)


def preview_json(result: DataFrame, order_by: list[str] | None = None, limit: int = 200) -> DataFrame:
    """First ``limit`` rows in order as JSON records, with the total and a cut flag.

    Without ``order_by`` the rows keep the order that ``result`` itself has.

    Only ``limit`` rows are ever sorted together (top-k per partition, then
    merged); the total is a scalar sub-query over the whole result.
    """
    total = result.select(F.count(F.lit(1))).scalar()
    head = (result.orderBy(*order_by) if order_by else result).limit(limit)
    record = F.to_json(F.struct(*[F.col(c) for c in result.columns]),
                       {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
                        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"})
    placed = head.select(record.alias("record"), F.monotonically_increasing_id().alias("_place"))
    w = Window.orderBy("_place")
    return placed.select(F.row_number().over(w).cast("int").alias("row_no"), "record",
                       total.cast("long").alias("total_rows"), (total > limit).alias("truncated"))


# ------------------------------------------------------------------ catalog

def describe_catalog(tables: dict[str, DataFrame], views: dict[str, DataFrame]) -> DataFrame:
    """One row per object and column with its type and the object's row count."""
    spark = next(iter(tables.values())).sparkSession
    meta = []
    for kind, objs in (("table", tables), ("view", views)):
        for name, df in objs.items():
            for pos, field in enumerate(df.schema.fields, start=1):
                meta.append((name, kind, pos, field.name, field.dataType.simpleString()))
    cols = spark.createDataFrame(meta, "object_name string, object_type string, ordinal int, "
                                       "column_name string, data_type string")
    counts = row_counts({**tables, **views}).withColumnRenamed("table_name", "object_name")
    return (cols.join(F.broadcast(counts), "object_name", "left")
            .select("object_name", "object_type", "ordinal", "column_name", "data_type", "row_count"))


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts, duplicate grain keys, total kWp and tariff week range per table."""
    grains = {
        "fact_power": ["plant", "ts", "inverter_id"],
        "fault_events": ["plant", "ts", "inverter_id"],
        "fact_plant": ["plant", "ts"],
        "dim_error_desc": ["error_code"],
        "dim_inverters": ["plant", "inverter_id"],
        "dim_tariff": ["plant", "inverter_id", "week_start"],
    }
    parts = []
    for name, df in tables.items():
        n = df.agg(F.count(F.lit(1)).alias("row_count"),
                   (F.sum("kwp") if name == "dim_inverters" else F.lit(None).cast("double")).alias("total_kwp"),
                   (F.min("week_start") if name == "dim_tariff" else F.lit(None).cast("date")).alias("first_date"),
                   (F.max("week_start") if name == "dim_tariff" else F.lit(None).cast("date")).alias("last_date"))
        if name in grains:
            distinct = df.select(*grains[name]).distinct().agg(F.count(F.lit(1)).alias("n_keys"))
            n = n.withColumn("n_keys", distinct.select("n_keys").scalar())
            dup = (F.col("row_count") - F.col("n_keys")).cast("long")
        else:
            n = n.withColumn("n_keys", F.lit(None).cast("long"))
            dup = F.lit(None).cast("long")
        parts.append(n.select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
                              dup.alias("duplicate_keys"), "total_kwp", "first_date", "last_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
