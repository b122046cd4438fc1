"""Regular 5-minute power series with short gaps filled.

Every slot from a plant's first to its last reading gets a row per inverter.  A
plant's record is cut into stretches of four weeks, each with an hour of its
neighbours on either side, so gaps at the borders are filled as anywhere else and
no task ever holds a whole plant.  Within a stretch all inverters are filled at
once, as the columns of one matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.functions.columns import epoch_seconds, every_5_minutes, parse_ts
from pvlake.sources.wide import discover, qcol

STEP_SECONDS = 300
STRETCH_SLOTS = 8192
MAX_GAP_SLOTS = 12
STATUS = ["measured", "interpolated", "missing"]


def slot_means(slots: np.ndarray, readings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slots, counts, means): each slot's readings per column and the mean of its distinct ones, NaN without any."""
    order = np.argsort(slots, kind="stable")
    slots, readings = slots[order], readings[order]
    found, first, rows = np.unique(slots, return_index=True, return_counts=True)
    counts = np.add.reduceat((~np.isnan(readings)).astype(np.int32), first, axis=0)
    means = readings[first].copy()
    for i in np.flatnonzero(rows > 1):  # repeated and re-sent rows
        values = np.sort(readings[first[i]:first[i] + rows[i]], axis=0)  # NaN comes last
        new = ~np.isnan(values)
        new[1:] &= values[1:] != values[:-1]
        kinds = new.sum(axis=0)
        means[i] = np.where(kinds > 0, np.where(new, values, 0).sum(axis=0) / np.maximum(kinds, 1), np.nan)
    return found, counts, means


def fill_gaps(values: np.ndarray, longest: int = MAX_GAP_SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """(filled, status) of a matrix with a row per slot: NaN runs of at most ``longest`` rows between two values become straight lines."""
    n = len(values)
    place = np.broadcast_to(np.arange(n)[:, None], values.shape)
    known = ~np.isnan(values)
    before = np.maximum.accumulate(np.where(known, place, -1), axis=0)
    after = np.minimum.accumulate(np.where(known, place, n)[::-1], axis=0)[::-1]
    fill = ~known & (before >= 0) & (after < n) & (after - before <= longest + 1)
    rows, columns = np.nonzero(fill)
    low, high = before[fill], after[fill]
    start, end = values[low, columns], values[high, columns]
    filled = values.copy()
    filled[fill] = start + (end - start) * (rows - low) / (high - low)
    return filled, np.where(known, 0, np.where(fill, 1, 2)).astype(np.int8)


def clean_power_series(monitoring: DataFrame) -> DataFrame:
    """(plant, inverter_id, ts, p_ac_kw, n_readings, status) for every slot of the plant's record and every inverter.

    Rows off the 5-minute grid are ignored.  ``p_ac_kw`` is the mean of the slot's
    distinct readings (measured), on the straight line between the neighbours of a
    gap of up to an hour (interpolated), or NULL (missing).
    """
    inverters = [i for i in discover(monitoring.columns) if i.p_ac_column]
    width = len(inverters)
    rows = (monitoring.select("plant", parse_ts("timestamp").alias("ts"), F.array(*[qcol(i.p_ac_column).cast("double") for i in inverters]).alias("p"))
            .where(every_5_minutes("ts")).select("plant", F.floor(epoch_seconds("ts") / STEP_SECONDS).alias("slot"), "p"))
    stretch = lambda c: F.floor(c / STRETCH_SLOTS)
    halo = MAX_GAP_SLOTS + 1
    dealt = rows.select("plant", F.explode(F.array_distinct(F.array(*[stretch(F.col("slot") + d) for d in (-halo, 0, halo)]))).alias("stretch"),
                        "slot", "p", F.lit(None).cast("bigint").alias("last"))
    # One more row per stretch says which of its slots belong to the plant's record, as a stretch may have no readings.
    span = rows.groupBy("plant").agg(F.min("slot").alias("first"), F.max("slot").alias("end"))
    frames = (span.select("plant", "first", "end", F.explode(F.sequence(stretch(F.col("first")), stretch(F.col("end")))).alias("stretch"))
              .select("plant", "stretch", F.greatest("first", F.col("stretch") * STRETCH_SLOTS).alias("slot"), F.lit(None).cast("array<double>").alias("p"),
                      F.least("end", (F.col("stretch") + 1) * STRETCH_SLOTS - 1).alias("last")))

    def clean(table: pa.Table) -> pa.Table:
        slots, last = table["slot"].to_numpy(), table["last"].to_numpy()
        frame = np.flatnonzero(~np.isnan(last.astype(float)))
        plant = table["plant"][:1].combine_chunks()
        if not len(frame):  # only neighbours' slots beyond the record's ends
            return out_schema.empty_table()
        first, end = int(slots[frame[0]]), int(last[frame[0]])
        data = table.filter(pa.array(np.isnan(last.astype(float))))
        values, counts = np.full((end - first + 1 + 2 * halo, width), np.nan), np.zeros((end - first + 1 + 2 * halo, width), np.int32)
        if len(data):
            readings = data["p"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            found, n, means = slot_means(data["slot"].to_numpy(), readings)
            near = (found >= first - halo) & (found <= end + halo)
            values[found[near] - first + halo], counts[found[near] - first + halo] = means[near], n[near]
        filled, status = (x[halo:-halo] for x in fill_gaps(values))
        cells = pa.array(filled.ravel(), from_pandas=True)
        ends = pa.array(np.arange(len(filled) + 1, dtype=np.int32) * width)
        lists = [pa.ListArray.from_arrays(ends, c) for c in (cells, pa.array(counts[halo:-halo].ravel()), pa.array(status.ravel().astype(np.int32)))]
        return pa.Table.from_arrays([pa.array(plant.to_pylist() * len(filled), pa.string()), pa.array(np.arange(first, end + 1)), *lists], schema=out_schema)

    out_schema = pa.schema([("plant", pa.string()), ("slot", pa.int64()), ("p", pa.list_(pa.float64())), ("n", pa.list_(pa.int32())), ("s", pa.list_(pa.int32()))])
    series = dealt.unionByName(frames).groupBy("plant", "stretch").applyInArrow(clean, "plant string, slot bigint, p array<double>, n array<int>, s array<int>")
    names = F.array(*[F.lit(i.inverter_id) for i in inverters])
    cells = series.withColumn("id", names).select("plant", F.expr(f"timestampadd(SECOND, slot * {STEP_SECONDS}, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("ts"),
                          F.explode(F.arrays_zip("id", "p", "n", "s")).alias("c"))
    status = F.element_at(F.array(*map(F.lit, STATUS)), F.col("c.s") + 1)
    return cells.select("plant", F.col("c.id").alias("inverter_id"), "ts", F.col("c.p").alias("p_ac_kw"), F.col("c.n").alias("n_readings"), status.alias("status"))
