"""Adding exports to the stored star schema as they are delivered.

A delivery brings new rows of both wide exports.  Its fact rows are written as a
version of their own and then published, all three tables together with the
delivery's line in the log.  A stopped delivery was never published, so nobody saw
it and the next run does it again; one that is in the log is skipped.  Stored rows
are neither rewritten nor read to add more.  A correction is published in the same
way and takes the place of the delivery that it corrects.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pvlake.operators.star import TABLES, Star
from pvlake.warehouse import current_versions, new_version, publish, published, store_table

FACTS = ["fact_power", "fact_plant", "fault_events"]
DIMENSIONS = [name for name in TABLES if name not in FACTS]


class DeliveredStar:
    """The stored star schema of one source of deliveries.

    ``source`` names it.  As long as its tables are the current ones, they grow;
    if another load has taken their place, the first delivery starts them anew.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark, self.source = spark, source
        own = published(spark).where(F.col("inputs") == source).agg(F.max("load")).first()[0]
        self.load = own if own and all(current_versions(spark, name)[0] == own for name in TABLES) else None

    def log(self) -> DataFrame:
        """(step, part, table_name, n_rows, first_ts, last_ts): what each delivery and correction brought, per fact table."""
        entries = published(self.spark).where((F.col("load") == F.lit(self.load)) & F.col("table_name").isin(FACTS))
        # Two runs that did one step at the same time both stand in the log; the newest counts, as it does for the tables.
        newest = F.max_by(F.struct("n_rows", "first_ts", "last_ts"), "version")
        return entries.groupBy("step", "part", "table_name").agg(newest.alias("_n")).select("step", "part", "table_name", "_n.*")

    def deliver(self, name: str, monitoring: DataFrame, errors: DataFrame,
                workbook_cells: DataFrame | None = None, dictionary_cells: DataFrame | None = None) -> bool:
        """Add a delivery's rows; return whether that was still to be done.

        The first delivery brings the workbooks and the dictionary along.
        """
        return self._add("delivery", name, Star(self.spark, monitoring, errors, workbook_cells, dictionary_cells))

    def correct(self, name: str, monitoring: DataFrame, errors: DataFrame, correction: str = "correction") -> bool:
        """Put these rows in place of those that delivery ``name`` added; a later ``correction`` needs a name of its own."""
        if not self._done("delivery", name):
            raise LookupError(f"delivery {name} was never loaded")
        return self._add(correction, name, Star(self.spark, monitoring, errors))

    def _done(self, step: str, name: str) -> bool:
        if self.load is None:
            return False
        same = (F.col("load") == self.load) & (F.col("step") == step) & (F.col("part") == name)
        return not published(self.spark).where(same).isEmpty()

    def _add(self, step: str, name: str, rows: Star) -> bool:
        if self._done(step, name):
            return False
        version = new_version()
        load = self.load or version
        tables = FACTS if self.load else TABLES

        def store(table: str) -> dict:
            if table not in FACTS:
                store_table(self.spark, rows.table(table), table, version)
                return {}
            seen = Observation()  # filled while the rows are written, so the stored table is not read again
            summed = rows.table(table).observe(seen, F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            store_table(self.spark, summed, table, version)
            return seen.get

        with ThreadPoolExecutor(len(FACTS)) as pool:  # each table is planned, stored and summed up without waiting for the others
            sums = dict(zip(tables, pool.map(store, tables)))
        entries = [{"table_name": t, "version": version, "inputs": self.source, "load": load} for t in tables]
        for entry in entries:
            if entry["table_name"] in FACTS:
                entry.update(part=name, step=step, **sums[entry["table_name"]])
        publish(self.spark, entries)
        self.load = load
        return True
