"""The star schema as lazily built DataFrames.

``Star.from_dir`` reads the four raw inputs of a data folder and exposes the
eight conformed tables as DataFrames whose plans start at those inputs, so a
report pays only for the scans and columns it uses.  ``Star.from_warehouse``
exposes the same tables as stored by :mod:`pvlake.warehouse`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pvlake.operators import conform
from pvlake.operators import energy as E
from pvlake.sources.wide import DICTIONARY_CELLS, ERRORS, MONITORING, WORKBOOK_CELLS, read_table

TABLES = ["fact_power", "fact_plant", "fault_events", "dim_error_desc", "dim_inverters",
          "dim_tariff", "tickets_recent", "tickets_legacy"]

# Declared column order and types of the star-schema tables.
SCHEMAS = {
    "fact_power": "plant string, ts timestamp_ntz, inverter_id string, p_ac_kw double, i_dc_a double, "
                  "u_dc_v double",
    "fact_plant": "plant string, ts timestamp_ntz, irradiation_wm2 double, altitude_deg double, "
                  "temp_ambient_c double, temp_module_c double, dv_pct double, evu_pct double, "
                  "plant_pac_kw double, cosphi double, grid_i_ac_a double, grid_s_kva double",
    "fault_events": "plant string, ts timestamp_ntz, inverter_id string, error_code bigint, op_state bigint",
    "dim_error_desc": "component string, hex string, error_code bigint, description string",
    "dim_inverters": "plant string, inverter_id string, location string, manufacturer string, "
                     "module_type string, wp_per_module double, n_modules bigint, kwp double, n_strings bigint",
    "dim_tariff": "plant string, inverter_id string, week_start date, tariff_ct_kwh double",
    "tickets_recent": "plant string, component string, startdate timestamp_ntz, enddate timestamp_ntz, "
                      "category string, bemerkung string",
    "tickets_legacy": "plant string, start_date date, start_time string, end_date date, end_time string, "
                      "component string, affected_components_count string, fault_type string, "
                      "duration_hours double, duration_days double, kwp_of_affected_components double, "
                      "incident_duration_days double",
}


class Star:
    def __init__(self, spark: SparkSession, monitoring: DataFrame | None = None,
                 errors: DataFrame | None = None, workbook_cells: DataFrame | None = None,
                 dictionary_cells: DataFrame | None = None, stored: dict[str, DataFrame] | None = None):
        self.spark = spark
        self._raw = {MONITORING: monitoring, ERRORS: errors, WORKBOOK_CELLS: workbook_cells,
                     DICTIONARY_CELLS: dictionary_cells}
        self._stored = stored or {}

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> Star:
        star = cls(spark)
        star._dir = data_dir
        return star

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> Star:
        return cls(spark, stored=tables)

    def raw(self, name: str) -> DataFrame:
        if self._raw.get(name) is None:
            self._raw[name] = read_table(self.spark, self._dir, name)
        return self._raw[name]

    @property
    def monitoring(self) -> DataFrame:
        return self.raw(MONITORING)

    @property
    def errors(self) -> DataFrame:
        return self.raw(ERRORS)

    @property
    def workbook_cells(self) -> DataFrame:
        return self.raw(WORKBOOK_CELLS)

    @property
    def dictionary_cells(self) -> DataFrame:
        return self.raw(DICTIONARY_CELLS)

    def _table(self, name: str, build) -> DataFrame:
        return self._stored[name] if name in self._stored else build()

    @cached_property
    def fact_power(self) -> DataFrame:
        return self._table("fact_power", lambda: conform.fact_power(self.monitoring))

    @cached_property
    def power(self) -> DataFrame:
        """(plant, ts, inverter_id, p_ac_kw): the AC-power part of ``fact_power``, read alone."""
        if "fact_power" in self._stored:
            return self._stored["fact_power"].select("plant", "ts", "inverter_id", "p_ac_kw")
        return conform.fact_power(self.monitoring, channels=("p_ac_kw",))

    def energy(self, grain: str | None, sun: bool = False) -> DataFrame:
        """kWh and slot count per (plant, inverter_id[, period]), see :func:`energy.energy`.

        From raw inputs it is aggregated on the wide rows before melting;
        from stored tables it aggregates ``fact_power``.  With ``sun``, the wide
        rows also give the plant's insolation (see :func:`energy.with_sun`).
        """
        if "fact_power" in self._stored:
            return E.energy(self.power, grain)
        return E.energy_from_wide(self.monitoring, grain, sun=sun)

    def aligned(self) -> DataFrame:
        """Each AC reading with every plant row of its slot (see ``align_power_plant``)."""
        if "fact_power" in self._stored:
            return E.align_power_plant(self.power, self.fact_plant)
        return E.align_from_wide(self.monitoring, self.fact_plant)

    def daylight_specific_yield(self) -> DataFrame:
        daylight_kwh = None if "fact_power" in self._stored else E.daylight_energy_from_wide(
            self.monitoring)
        return E.daylight_specific_yield(self.power, self.fact_plant, self.dim_inverters, daylight_kwh)

    def monthly_pr(self) -> DataFrame:
        return E.monthly_pr(self.power, self.fact_plant, self.dim_inverters, self.energy("month", sun=True))

    def daily_pr(self) -> DataFrame:
        return E.daily_pr(self.power, self.fact_plant, self.dim_inverters, self.energy("day_ts", sun=True))

    def inverter_summary(self) -> DataFrame:
        return E.inverter_summary(self.power, self.fact_plant, self.fault_events, self.dim_inverters,
                                  self.energy("month", sun=True))

    @cached_property
    def fact_plant(self) -> DataFrame:
        return self._table("fact_plant", lambda: conform.fact_plant(self.monitoring))

    @cached_property
    def fault_events(self) -> DataFrame:
        return self._table("fault_events", lambda: conform.fault_events(self.errors, self.monitoring))

    @cached_property
    def dim_error_desc(self) -> DataFrame:
        return self._table("dim_error_desc", lambda: conform.dim_error_desc(self.dictionary_cells))

    @cached_property
    def dim_inverters(self) -> DataFrame:
        return self._table("dim_inverters", lambda: conform.dim_inverters(self.workbook_cells))

    @cached_property
    def dim_tariff(self) -> DataFrame:
        return self._table("dim_tariff", lambda: conform.dim_tariff(self.workbook_cells))

    @cached_property
    def tickets_recent(self) -> DataFrame:
        return self._table("tickets_recent", lambda: conform.tickets_recent(self.workbook_cells))

    @cached_property
    def tickets_legacy(self) -> DataFrame:
        return self._table("tickets_legacy", lambda: conform.tickets_legacy(self.workbook_cells))

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return getattr(self, name)
