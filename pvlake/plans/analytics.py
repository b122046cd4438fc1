"""Fleet analytics: sketches, robust statistics, trends and models.

Heavy lifting stays in Spark aggregates: quantiles and distinct counts use
mergeable sketches, regressions are solved from per-group sums, and the only
Python on executors is the per-(plant, day) sigma clip over at most one
plant's inverters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvlake.functions.columns import day_of, month_date, safe_ratio
from pvlake.operators import conform
from pvlake.operators import energy as E
from pvlake.operators.runs import runs
from pvlake.operators.slots import inverter_slots, loss_breakdown, slot_gaps, training_sums
from pvlake.operators.star import Star
from pvlake.session import checkpoint_root
from pvlake.warehouse import store_table

QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000          # rank error at most n / 10000
DISTINCT_RSD = 0.01                 # relative standard deviation of the distinct-count sketch
SIGMA_CLIP = 2.5
MIN_TRAINING_ROWS = 20
MIN_TREND_MONTHS = 3
TREND_ORIGIN = "2016-01-01"
PROFILE_CLUSTERS = 4
DC_MIN_IRRADIANCE = 200.0           # W/m², below this the DC current says little about strings
DC_LOW_RATIO = 0.7                  # flag below 70 % of the inverter's typical current per irradiance


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star schema over the raw inputs in ``data_dir``."""
    return Star.from_dir(spark, data_dir)


def power_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of positive AC power per inverter (rank error ≤ 1e-4 · n)."""
    p = star(spark, data_dir).power.where(F.col("p_ac_kw") > 0)
    q = F.percentile_approx("p_ac_kw", QUANTILES, QUANTILE_ACCURACY)
    agg = p.groupBy("plant", "inverter_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("plant", "inverter_id", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def faulted_slots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct faulted (inverter, slot) pairs per plant and month (HyperLogLog++)."""
    f = star(spark, data_dir).fault_events
    return f.groupBy("plant", month_date("ts").alias("month")).agg(
        F.approx_count_distinct(F.struct("inverter_id", "ts"), DISTINCT_RSD).cast("double").alias("approx_slots"))


# ------------------------------------------------------------------ sigma clip

SIGMA_SCHEMA = T.StructType([
    T.StructField("plant", T.StringType()), T.StructField("day", T.TimestampNTZType()),
    T.StructField("n_start", T.IntegerType()), T.StructField("n_kept", T.IntegerType()),
    T.StructField("clipped_mean", T.DoubleType()), T.StructField("iterations", T.IntegerType()),
    T.StructField("outliers", T.ArrayType(T.StringType())),
])


def sigma_clip(values: np.ndarray, k: float = SIGMA_CLIP) -> tuple[np.ndarray, float, int]:
    """Iteratively drop values farther than k population standard deviations from the mean.

    Returns (kept mask, final mean, passes made including the last that removed nothing).
    """
    keep = np.ones(len(values), dtype=bool)
    passes = 0
    while True:
        passes += 1
        kept = values[keep]
        m = float(kept.mean())
        s = float(kept.std())
        if s == 0:
            return keep, m, passes
        out = keep & (np.abs(values - m) > k * s)
        if not out.any():
            return keep, m, passes
        keep &= ~out


def _clip_batches(batches):
    for pdf in batches:
        rows = []
        for plant, day, ids, prs in zip(pdf["plant"], pdf["day"], pdf["ids"], pdf["prs"]):
            values = np.asarray(prs, dtype=float)
            keep, mean, passes = sigma_clip(values)
            names = np.asarray(ids, dtype=object)
            rows.append((plant, day, len(values), int(keep.sum()), mean, passes, sorted(names[~keep].tolist())))
        yield pd.DataFrame(rows, columns=SIGMA_SCHEMA.fieldNames())


def pr_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped fleet mean of daily PR per plant and day.

    Each (plant, day) group holds at most one value per inverter of the
    plant, so the values are gathered per group and clipped in Arrow batches.
    """
    s = star(spark, data_dir)
    dpr = s.daily_pr().where(F.col("pr").isNotNull())
    groups = dpr.groupBy("plant", "day").agg(
        F.sort_array(F.collect_list(F.struct("inverter_id", "pr"))).alias("v"))
    packed = groups.select("plant", "day", F.col("v.inverter_id").alias("ids"), F.col("v.pr").alias("prs"))
    return packed.mapInPandas(_clip_batches, SIGMA_SCHEMA)


# ------------------------------------------------------------------ models

def fit_expected_power(readings: DataFrame) -> DataFrame:
    """Expected-power coefficients per inverter from single readings with their irradiance and module temperature."""
    g, p = F.col("irradiation_wm2") / 1000, F.col("p_ac_kw")
    x = g * (F.col("temp_module_c") - 25)
    products = {"s11": g * g, "s12": g * x, "s22": x * x, "s1y": g * p, "s2y": x * p, "syy": p * p, "sy": p}
    return fit_power_sums(readings.groupBy("plant", "inverter_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(product).alias(name) for name, product in products.items()]))


def fit_power_sums(sums: DataFrame) -> DataFrame:
    """Least squares without intercept, p = a·G + b·G·(T − 25), solved from :func:`pvlake.operators.slots.training_sums`."""
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    a = safe_ratio(F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12"), det)
    b = safe_ratio(F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12"), det)
    fitted = sums.where(F.col("n") >= MIN_TRAINING_ROWS).select("*", a.alias("a"), b.alias("b"))
    ssr = (F.col("syy") - 2 * F.col("a") * F.col("s1y") - 2 * F.col("b") * F.col("s2y")
           + F.col("a") * F.col("a") * F.col("s11") + 2 * F.col("a") * F.col("b") * F.col("s12")
           + F.col("b") * F.col("b") * F.col("s22"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return fitted.select("plant", "inverter_id", "n", "a", "b", (1 - safe_ratio(ssr, sst)).alias("r2"))


def expected_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store each inverter's expected-power coefficients; return the model table."""
    model = fit_power_sums(training_sums(star(spark, data_dir)))
    return store_table(spark, model, "expected_power_model")


def production_gaps(s: Star) -> DataFrame:
    """Expected and measured power of every daylight slot and inverter, with the cause of the gap between them."""
    checkpoint_root(s.spark)
    # One small row per inverter; the fit reads the whole export and should not run again with every use.
    return slot_gaps(s, fit_power_sums(training_sums(s)).checkpoint())


def production_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and measured energy per inverter and month, and what the gap between them is due to."""
    return loss_breakdown(production_gaps(star(spark, data_dir)))


UNDERPERFORMANCE_RATIO = 0.85


def underperformance_days(spark: SparkSession, data_dir: str, threshold: float = UNDERPERFORMANCE_RATIO) -> DataFrame:
    """Daily measured energy against the energy the expected-power model predicts.

    The model (see :func:`expected_power_model`) is fitted per inverter on
    clean slots; every daylight slot with irradiance and module temperature
    is then scored, so faults and curtailment show up as missing energy.
    Days whose ratio is below ``threshold`` are flagged.
    """
    s = star(spark, data_dir)
    model = fit_power_sums(training_sums(s)).select("plant", "inverter_id", "a", "b")
    sunny = (F.col("altitude_deg") > 0) & F.col("irradiation_wm2").isNotNull() & F.col("temp_module_c").isNotNull()
    sky = F.when(sunny, F.struct((F.col("irradiation_wm2") / 1000).alias("g"), (F.col("temp_module_c") - 25).alias("t")))
    slots = inverter_slots(s, {"sky": F.collect_list(sky)}, F.size("sky") > 0, faults=False).where(F.col("n") > 0)  # mostly one row per slot
    rows = slots.join(model, ["plant", "inverter_id"])
    expected = F.aggregate("sky", F.lit(0.0), lambda total, row: total + F.greatest(F.col("a") * row.g + F.col("b") * row.g * row.t, F.lit(0.0)))
    daily = rows.groupBy("plant", "inverter_id", day_of("ts").alias("day")).agg(
        F.sum(F.size("sky") * F.col("n")).cast("long").alias("n_slots"), (F.sum(F.size("sky") * F.col("p")) / 12).alias("actual_kwh"),
        (F.sum(expected * F.col("n")) / 12).alias("expected_kwh"))
    ratio = safe_ratio("actual_kwh", "expected_kwh")
    return daily.select("plant", "inverter_id", "day", "n_slots", "actual_kwh", "expected_kwh",
                        ratio.alias("ratio"), (ratio < threshold).alias("underperforming"))


def degradation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS slope per year of plausible monthly PR, with the intercept at 2016-01."""
    s = star(spark, data_dir)
    mpr = s.monthly_pr()
    ok = mpr.where(F.col("pr").isNotNull() & F.col("pr").between(0, 1.5))
    x = F.months_between(F.to_date("month"), F.lit(TREND_ORIGIN).cast("date")) / 12
    agg = ok.select("plant", "inverter_id", "pr", x.alias("x")).groupBy("plant", "inverter_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.regr_slope("pr", "x").alias("slope_per_year"),
        F.regr_intercept("pr", "x").alias("intercept"))
    return agg.where(F.col("n_months") >= MIN_TREND_MONTHS)


# ------------------------------------------------------------------ clustering

def daily_profiles(fact_power: DataFrame) -> DataFrame:
    """Per inverter, mean AC power per hour of day scaled by its peak hour (24 features)."""
    hourly = (fact_power.where(F.col("p_ac_kw").isNotNull())
              .groupBy("plant", "inverter_id", F.hour("ts").alias("hour"))
              .agg(F.avg("p_ac_kw").alias("p")))
    peak = F.max("p").over(Window.partitionBy("plant", "inverter_id"))
    scaled = hourly.select("plant", "inverter_id", "hour",
                           F.coalesce(safe_ratio(F.greatest(F.col("p"), F.lit(0.0)), peak), F.lit(0.0)).alias("v"))
    wide = scaled.groupBy("plant", "inverter_id").agg(
        *[F.max(F.when(F.col("hour") == h, F.col("v"))).alias(f"h{h:02d}") for h in range(24)])
    return wide.fillna(0.0)


def inverter_profile_clusters(spark: SparkSession, data_dir: str, k: int = PROFILE_CLUSTERS) -> DataFrame:
    """k-means (Spark MLlib) over normalised daily power profiles of every inverter."""
    checkpoint_root(spark)
    prof = daily_profiles(star(spark, data_dir).power).checkpoint()  # one row per inverter, read in every iteration
    cols = [f"h{h:02d}" for h in range(24)]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(prof)
    model = KMeans(k=k, seed=7, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    peak_hour = F.array_position(F.array(*[F.col(c) for c in cols]), F.array_max(F.array(*[F.col(c) for c in cols]))) - 1
    return out.select("plant", "inverter_id", F.col("cluster").cast("int").alias("cluster"),
                      peak_hour.cast("int").alias("peak_hour"),
                      F.aggregate(F.array(*[F.col(c) for c in cols]), F.lit(0.0), lambda a, x: a + x).alias("profile_area"))


# ------------------------------------------------------------------ DC strings

def dc_string_anomaly_slots(s: Star) -> DataFrame:
    """Flagged slots of :func:`dc_string_anomalies` for a star schema."""
    pairs = (conform.fact_power(s.monitoring, channels=("i_dc_a",))
             .join(s.fact_plant.select("plant", "ts", "irradiation_wm2", "altitude_deg", "dv_pct", "evu_pct"),
                   ["plant", "ts"]))
    bright = pairs.where((F.col("altitude_deg") > 0) & (F.col("irradiation_wm2") >= DC_MIN_IRRADIANCE)
                         & F.col("i_dc_a").isNotNull() & ~E.is_curtailed())
    ratio = bright.withColumn("ratio", F.col("i_dc_a") / (F.col("irradiation_wm2") / 1000))
    typical = ratio.groupBy("plant", "inverter_id").agg(
        F.percentile_approx("ratio", 0.5, QUANTILE_ACCURACY).alias("typical_ratio"))
    flagged = (ratio.join(typical, ["plant", "inverter_id"])
               .where(F.col("ratio") < DC_LOW_RATIO * F.col("typical_ratio")))
    return flagged.select("plant", "inverter_id", "ts", "i_dc_a", "irradiation_wm2", "ratio", "typical_ratio",
                          (F.col("ratio") / F.col("typical_ratio")).alias("relative_current"))


def string_outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive 5-minute slots flagged by the DC string check, as incidents.

    A slot may appear twice when its plant row is repeated; slots are taken
    once, with their lowest relative current.
    """
    slots = (dc_string_anomaly_slots(star(spark, data_dir))
             .groupBy("plant", "inverter_id", "ts").agg(F.min("relative_current").alias("rel")))
    r = runs(slots, ["plant", "inverter_id"], measures={"min_relative_current": ("min", "rel"),
                                                         "rel_sum": ("sum", "rel")})
    return r.select("plant", "inverter_id", "start_ts", "end_ts", F.col("n_slots").cast("int").alias("n_slots"),
                    (F.col("n_slots") / 12.0).alias("hours"), "min_relative_current",
                    (F.col("rel_sum") / F.col("n_slots")).alias("mean_relative_current"))


def dc_string_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots whose DC current per unit irradiance is far below the inverter's typical value.

    The typical value is the inverter's approximate median ratio over bright,
    unthrottled daylight slots; slots under 70 % of it are flagged.
    """
    return dc_string_anomaly_slots(star(spark, data_dir))
