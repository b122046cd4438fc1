"""Load jobs: raw inputs to stored star-schema tables, and the load's building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvlake import warehouse as W
from pvlake.operators import conform
from pvlake.operators.star import Star
from pvlake.sources import cells as C
from pvlake.sources import wide


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star schema over the raw inputs in ``data_dir``."""
    return Star.from_dir(spark, data_dir)


def _build(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return W.store_table(spark, star(spark, data_dir).table(name), name)


def build_fact_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melt the telemetry export and store ``fact_power``."""
    return _build(spark, data_dir, "fact_power")


def build_fact_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the plant channels and store ``fact_plant``."""
    return _build(spark, data_dir, "fact_plant")


def build_fault_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melt the error export and store ``fault_events``."""
    return _build(spark, data_dir, "fault_events")


def build_dim_error_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the error-code dictionary."""
    return _build(spark, data_dir, "dim_error_desc")


def build_dim_inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge nameplate sub-arrays and store ``dim_inverters``."""
    return _build(spark, data_dir, "dim_inverters")


def build_dim_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly tariffs; warn about tariff workbooks without a date row."""
    s = star(spark, data_dir)
    for workbook in W.missing_date_headers(s):
        W.log.warning("tariff workbook without a date row, skipped: %s", workbook)
    return W.store_table(spark, s.dim_tariff, "dim_tariff")


def build_tickets_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and store the recent service tickets."""
    return _build(spark, data_dir, "tickets_recent")


def build_tickets_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and store the legacy (German-headed) service tickets."""
    return _build(spark, data_dir, "tickets_legacy")


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight tables, publish the views and return row counts."""
    return W.load_all(spark, data_dir)


def rerun_load_after_stop(spark: SparkSession, data_dir: str, stop_after: int = 3) -> DataFrame:
    """Stop a load part-way, then run it again; the finished state equals one clean run."""
    try:
        W.load_all(spark, data_dir, stop_after=stop_after)
    except W.LoadStopped:
        pass
    return W.load_all(spark, data_dir)


def scan_wide_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports with parsed time and the number of filled readings per row."""
    s = star(spark, data_dir)
    return wide.scan_wide_exports(s.monitoring, s.errors)


def resolve_channel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source header of each conformed plant channel."""
    return wide.resolve_channel_columns(spark, star(spark, data_dir).monitoring)


def discover_inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverters of the telemetry headers with their power, DC, error and state columns."""
    s = star(spark, data_dir)
    return wide.discover_inverters(spark, s.monitoring, s.errors)


def sheet_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body cells of the known workbook sheets under their header text."""
    s = star(spark, data_dir)
    books = C.sheets_to_table(s.workbook_cells, [C.OVERVIEW, C.RECENT_TICKETS, C.LEGACY_TICKETS])
    return books.unionByName(C.sheet_to_table(s.dictionary_cells, C.DICTIONARY))


def detect_date_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the top three rows of each tariff workbook holds the week dates."""
    return (C.detect_date_header(star(spark, data_dir).workbook_cells)
            .select("workbook", "header_row", "n_dates", "width"))


def normalize_inverter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inverter label of the workbooks with its normalised id."""
    return conform.inverter_labels(star(spark, data_dir).workbook_cells)


def clean_ticket_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticket headers with their cleaned and renamed column names."""
    return conform.ticket_headers(star(spark, data_dir).workbook_cells)


# ------------------------------------------------------------------ query surface
# These read the latest stored load of the inputs and load them only if there is none.

def _loaded(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    tables = W.current_tables(spark, data_dir)
    views = W.publish_views(Star.from_tables(spark, tables))
    return tables, views


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored tables: rows, duplicate grain keys, total kWp, tariff range."""
    tables, _ = _loaded(spark, data_dir)
    return W.load_audit(tables)


def describe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored table and view with its columns, types and row count."""
    tables, views = _loaded(spark, data_dir)
    return W.describe_catalog(tables, views)


# The prose question behind the worst-performer ranking, as plain SQL.
WORST_BY_PR_SQL = """
SELECT plant, inverter_id, avg_pr, specific_yield_kwh_per_kwp, fault_hours
FROM v_inverter_summary
WHERE avg_pr IS NOT NULL
ORDER BY avg_pr ASC, plant, inverter_id
LIMIT 5
"""


def run_readonly_sql(spark: SparkSession, data_dir: str, text: str = WORST_BY_PR_SQL) -> DataFrame:
    """Run read-only SQL over the stored tables and their views."""
    _loaded(spark, data_dir)
    return W.run_sql(spark, text)


MONTHS_BY_PR_SQL = "SELECT * FROM v_inverter_month_pr ORDER BY pr DESC NULLS LAST, plant, inverter_id, month"


def preview_sql(spark: SparkSession, data_dir: str, text: str = MONTHS_BY_PR_SQL) -> DataFrame:
    """First 200 rows of any read-only SQL result as JSON records, with its total and a cut flag."""
    return W.preview_json(run_readonly_sql(spark, data_dir, text))


def preview_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 200 monthly-PR rows as JSON records with the total and a cut flag."""
    s = star(spark, data_dir)
    month = s.monthly_pr()
    return W.preview_json(month, ["plant", "inverter_id", "month"])


# Requests as engineers send them: a long listing, one without rows, one with a wrong column, one that would drop a table.
EXAMPLE_REQUESTS = [
    "SELECT plant, inverter_id, ts, error_code FROM fault_events ORDER BY plant, inverter_id, ts, error_code",
    "SELECT plant, inverter_id, n_strings FROM v_inverter_summary WHERE fault_hours < 0",
    "SELECT no_such_column FROM fact_power",
    "DROP TABLE fact_plant",
]


def answer_sql_requests(spark: SparkSession, data_dir: str, requests: list[str] | None = None) -> DataFrame:
    """The first 200 rows of each request as JSON records, answered from the stored tables.

    A request that is invalid, fails while it runs or would change anything gives
    one row with status ``error`` and does not stop the others; its reason is logged.
    """
    _loaded(spark, data_dir)
    rows = []
    for number, text in enumerate(EXAMPLE_REQUESTS if requests is None else requests, start=1):
        try:
            found = W.preview_json(W.run_sql(spark, text)).collect()  # 200 records at most
        except Exception as problem:  # whatever a request does wrong stays its own
            W.log.warning("SQL request %d failed: %s", number, str(problem).partition("\n")[0])
            rows.append((number, "error", None, None, None, None))
            continue
        rows += [(number, "ok", r.row_no, r.record, r.total_rows, r.truncated) for r in found] or [(number, "empty", None, None, 0, False)]
    return spark.createDataFrame(rows, "request_no int, status string, row_no int, record string, total_rows bigint, truncated boolean")
