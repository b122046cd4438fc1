"""Runs of consecutive 5-minute slots (gaps and islands) without hot partitions.

A run is a maximal sequence of one key's slots in which each ts is exactly one
step after the previous.  A window over a whole key would put a plant that
holds a third of the data into one task, so runs are found in two levels:

1. Within (key, calendar month) buckets, a ``lag``/running-sum window cuts the
   slots into fragments.  Buckets bound the size of every sort.
2. Fragments (far fewer rows than slots) are stitched across bucket borders
   with the same window over the key alone: a fragment continues the previous
   one when it starts exactly one step after that one ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.functions.columns import month_date

_MERGE = {"min": F.min, "max": F.max, "sum": F.sum}


def _islands(df: DataFrame, part: list[str], start: str, end: str, step: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(start)
    with_prev = df.withColumn("_prev_end", F.lag(end).over(w))
    new_run = F.when(F.col("_prev_end").isNull(), 1).when(
        F.expr(f"timestampdiff(SECOND, _prev_end, `{start}`)") != step, 1).otherwise(0)
    return (with_prev.withColumn("_new", new_run)
            .withColumn("_rid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_prev_end", "_new"))


def runs(slots: DataFrame, keys: list[str], ts: str = "ts", step_seconds: int = 300,
         measures: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Maximal runs of consecutive slots per key.

    ``slots`` must hold distinct (keys, ts).  ``measures`` maps an output name
    to (``min``/``max``/``sum``, input column), aggregated over each run.
    Returns keys, start_ts, end_ts, n_slots and the measures.
    """
    measures = measures or {}
    base = slots.select(*keys, F.col(ts).alias("start_ts"), F.col(ts).alias("end_ts"),
                        F.lit(1).cast("long").alias("n_slots"),
                        month_date(ts).alias("_bucket"),
                        *[F.col(src).alias(name) for name, (_, src) in measures.items()])
    lvl1 = _islands(base, keys + ["_bucket"], "start_ts", "end_ts", step_seconds)
    frags = lvl1.groupBy(*keys, "_bucket", "_rid").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("n_slots").alias("n_slots"),
        *[_MERGE[how](name).alias(name) for name, (how, _) in measures.items()])
    lvl2 = _islands(frags.drop("_rid"), keys, "start_ts", "end_ts", step_seconds)
    return lvl2.groupBy(*keys, "_rid").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("n_slots").alias("n_slots"),
        *[_MERGE[how](name).alias(name) for name, (how, _) in measures.items()]).drop("_rid")

