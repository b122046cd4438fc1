"""Feed-in tariffs in force and revenue.

A weekly price is in force from its ``week_start`` for 7 days, or until the
day before the inverter's next ``week_start`` if sooner; of several prices
for one week the highest counts.  The interval join becomes an equi-join:
each price expands to at most 7 (plant, inverter, day) rows, which meet the
daily energy on equal keys, so no range or nested-loop join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.functions.columns import month_date


def tariff_days(dim_tariff: DataFrame) -> DataFrame:
    """(plant, inverter_id, day, tariff_ct_kwh) for every day a price is in force."""
    weekly = (dim_tariff.where(F.col("week_start").isNotNull())
              .groupBy("plant", "inverter_id", "week_start")
              .agg(F.max("tariff_ct_kwh").alias("tariff_ct_kwh")))
    w = Window.partitionBy("plant", "inverter_id").orderBy("week_start")
    last = F.least(F.date_add("week_start", 6), F.date_sub(F.lead("week_start").over(w), 1))
    bounded = weekly.withColumn("last_day", last)
    return bounded.select("plant", "inverter_id", "tariff_ct_kwh",
                          F.explode(F.sequence("week_start", "last_day")).alias("day"))


def daily_revenue(daily_energy: DataFrame, dim_tariff: DataFrame) -> DataFrame:
    """Daily kWh with the price in force and euros; unpriced days kept with NULL."""
    prices = tariff_days(dim_tariff)
    return (daily_energy.select("plant", "inverter_id", "day", "kwh")
            .join(prices, ["plant", "inverter_id", "day"], "left")
            .select("plant", "inverter_id", "day", "kwh", "tariff_ct_kwh",
                    (F.col("kwh") * F.col("tariff_ct_kwh") / 100).alias("revenue_eur")))


def monthly_revenue(day_revenue: DataFrame) -> DataFrame:
    """Euros, priced and unpriced kWh per inverter and month."""
    priced = F.col("tariff_ct_kwh").isNotNull()
    return day_revenue.groupBy("plant", "inverter_id", month_date("day").alias("month")).agg(
        F.sum("revenue_eur").alias("revenue_eur"),
        F.coalesce(F.sum(F.when(priced, F.col("kwh"))), F.lit(0.0)).alias("priced_kwh"),
        F.coalesce(F.sum(F.when(~priced, F.col("kwh"))), F.lit(0.0)).alias("unpriced_kwh"))
