"""Readings per plant slot and inverter, from one pass over the telemetry export.

A slot may hold several rows (repeated or re-sent), and each power reading pairs
with each plant row of its slot.  Sums over such pairs are products of sums: those
of the slot's plant channels and those of each inverter's power.  So the wide rows
are aggregated once per slot and melted afterwards; the export is never joined to
itself.  Faults come from the few error rows that report any.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.functions.columns import month_date, parse_ts
from pvlake.operators.conform import unpivot_columns
from pvlake.operators.energy import SLOTS_PER_HOUR, is_curtailed
from pvlake.operators.star import Star
from pvlake.sources.wide import discover, qcol, resolve_channels

CHANNELS = ("irradiation_wm2", "altitude_deg", "temp_module_c", "dv_pct", "evu_pct")


def _faulted_slots(s: Star, codes: dict[int, str]) -> DataFrame:
    """(plant, ts, _f0.._fN): whether each inverter reported a code in the slot; slots without any are absent."""
    faulted = s.errors.where(reduce(or_, [qcol(c) != 0 for c in codes.values()]))
    return faulted.groupBy("plant", parse_ts("timestamp").alias("ts")).agg(
        *[F.max(F.coalesce(qcol(c) != 0, F.lit(False))).alias(f"_f{n}") for n, c in codes.items()])


def inverter_slots(s: Star, plant: dict[str, Column], keep: Column, faults: bool = True, squares: bool = False) -> DataFrame:
    """One row per slot and inverter: plant, ts, the ``plant`` measures, inverter_id, n, p, (pp,) faulted.

    ``plant`` holds aggregates over the slot's rows, which have the columns of
    ``CHANNELS``; ``keep`` is a condition on them.  ``n`` counts the inverter's
    readings, ``p`` and ``pp`` are their sum and sum of squares.
    """
    inverters = [i for i in discover(s.monitoring.columns, s.errors.columns if faults else None) if i.p_ac_column]
    sources = {a: c for a, c, _ in resolve_channels(s.monitoring.columns)}
    channels = [(qcol(sources[a]) if sources[a] else F.lit(None)).cast("double").alias(a) for a in CHANNELS]
    rows = s.monitoring.select("plant", parse_ts("timestamp").alias("ts"), *channels,
                               *[qcol(i.p_ac_column).alias(f"_p{n}") for n, i in enumerate(inverters)])
    sums = [a for n in range(len(inverters)) for a in (
        F.count(f"_p{n}").cast("double").alias(f"_n{n}"), F.sum(f"_p{n}").alias(f"_s{n}"),
        *([F.sum(F.col(f"_p{n}") * F.col(f"_p{n}")).alias(f"_q{n}")] if squares else []))]
    slots = rows.groupBy("plant", "ts").agg(*[c.alias(name) for name, c in plant.items()], *sums).where(keep)
    codes = {n: i.error_column for n, i in enumerate(inverters) if i.error_column} if faults else {}
    if codes:
        slots = slots.join(_faulted_slots(s, codes), ["plant", "ts"], "left")
    slots = slots.withColumns({f"_f{n}": F.coalesce(F.col(f"_f{n}"), F.lit(False)) if n in codes else F.lit(False)
                               for n in range(len(inverters))})
    names = ["n", "p", *(["pp"] if squares else []), "faulted"]
    columns = {i.inverter_id: [f"_n{n}", f"_s{n}", *([f"_q{n}"] if squares else []), f"_f{n}"] for n, i in enumerate(inverters)}
    return unpivot_columns(slots, ["plant", "ts", *plant], columns, names, "inverter_id")


def training_sums(s: Star) -> DataFrame:
    """Sums for a least-squares fit of power by irradiance and temperature, per inverter.

    They run over all pairs of a power reading and a plant row of its slot with
    daylight, irradiance, module temperature and no curtailment, in slots
    without a fault of the inverter.
    """
    open_row = (F.col("altitude_deg") > 0) & F.col("irradiation_wm2").isNotNull() & F.col("temp_module_c").isNotNull() & (
        ((F.col("dv_pct") < 100) | (F.col("evu_pct") < 100)) == F.lit(False))
    g = F.when(open_row, F.col("irradiation_wm2") / 1000)
    x = g * (F.col("temp_module_c") - 25)
    rows = inverter_slots(s, {"m": F.count(g).cast("double"), "g": F.sum(g), "x": F.sum(x), "gg": F.sum(g * g), "gx": F.sum(g * x), "xx": F.sum(x * x)},
                          F.col("m") > 0, squares=True)
    clean = rows.where(~F.col("faulted") & (F.col("n") > 0))
    products = {"n": ("m", "n"), "s11": ("gg", "n"), "s12": ("gx", "n"), "s22": ("xx", "n"), "s1y": ("g", "p"), "s2y": ("x", "p"),
                "syy": ("m", "pp"), "sy": ("m", "p")}
    return clean.groupBy("plant", "inverter_id").agg(*[F.sum(F.col(a) * F.col(b)).alias(name) for name, (a, b) in products.items()]).withColumn(
        "n", F.col("n").cast("long"))


def slot_gaps(s: Star, model: DataFrame) -> DataFrame:
    """(plant, ts, inverter_id, expected, measured, cause) of each daylight slot and inverter in ``model``, powers in kW.

    The slot's mean irradiance and module temperature give the expected power;
    slots that lack either are left out.  ``measured`` is the mean reading, 0 if
    there is none.  ``cause`` is the first that applies: unmeasured, fault,
    curtailment, other.
    """
    rows = inverter_slots(s, {"sunlit": F.max(F.col("altitude_deg") > 0), "g": F.avg("irradiation_wm2") / 1000, "t": F.avg("temp_module_c"),
                              "curtailed": F.max(is_curtailed())},
                          F.col("sunlit") & F.col("g").isNotNull() & F.col("t").isNotNull())
    expected = F.greatest(F.lit(0.0), F.col("a") * F.col("g") + F.col("b") * F.col("g") * (F.col("t") - 25))
    cause = F.when(F.col("n") == 0, "unmeasured").when(F.col("faulted"), "fault").when(F.col("curtailed"), "curtailment").otherwise("other")
    return rows.join(model.select("plant", "inverter_id", "a", "b"), ["plant", "inverter_id"]).select(
        "plant", "ts", "inverter_id", expected.alias("expected"), F.when(F.col("n") > 0, F.col("p") / F.col("n")).otherwise(0.0).alias("measured"),
        cause.alias("cause"))


def loss_breakdown(gaps: DataFrame) -> DataFrame:
    """Expected and measured kWh per inverter and month, and the gap between them by cause."""
    gap = F.col("expected") - F.col("measured")
    return gaps.groupBy("plant", "inverter_id", month_date("ts").alias("month")).agg(
        (F.sum("expected") / SLOTS_PER_HOUR).alias("expected_kwh"), (F.sum("measured") / SLOTS_PER_HOUR).alias("measured_kwh"),
        *[(F.sum(F.when(F.col("cause") == cause, gap).otherwise(0.0)) / SLOTS_PER_HOUR).alias(f"{cause}_kwh")
          for cause in ("curtailment", "fault", "unmeasured", "other")])
