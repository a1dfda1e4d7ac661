"""Verification aggregates over warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fact_summary(prices: DataFrame) -> DataFrame:
    """Records, exact distinct regions, and min and max cents per kWh."""
    return prices.agg(F.count(F.lit(1)).alias("records"),
                      F.countDistinct("region").alias("states"),
                      F.min("price_cents_per_kwh").alias("min_price"),
                      F.max("price_cents_per_kwh").alias("max_price"))


def facility_summary_of(sites: DataFrame) -> DataFrame:
    """Facilities, and exact distinct non-NULL companies and states."""
    return sites.agg(F.count(F.lit(1)).alias("facilities"),
                     F.countDistinct("company").alias("companies"),
                     F.countDistinct("location_state").alias("states"))


def disclosed_total(subsidies: DataFrame) -> DataFrame:
    """States with a disclosed annual subsidy and the exact decimal total."""
    disclosed = subsidies.where(F.col("annual_subsidy_millions").isNotNull())
    return disclosed.agg(F.count(F.lit(1)).alias("states"),
                         F.sum("annual_subsidy_millions").cast("decimal(20,2)").alias("total_disclosed"))


def span_by_state(timeline: DataFrame) -> DataFrame:
    """First year, last year and rows per exact state value."""
    return timeline.groupBy("state").agg(F.min("year").alias("start_year"),
                                         F.max("year").alias("end_year"),
                                         F.count(F.lit(1)).alias("records"))


def group_counts(df: DataFrame, key: str, name: str = "records") -> DataFrame:
    """Rows per value of ``key``; NULL is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def summary_line(counts: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
    """Fold group counts into one text: ``prefix`` then 'k: n, k: n' in
    ascending binary order of the key (empty after the prefix if no groups).

    The folded list has one entry per group, which is the line itself.
    """
    entry = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("NULL")), F.lit(": "), F.col(value).cast("string"))
    folded = counts.agg(F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), entry.alias("e")))).alias("items"))
    return folded.select(F.concat(F.lit(prefix), F.coalesce(
        F.array_join(F.transform("items", lambda x: x["e"]), ", "), F.lit(""))).alias("text"))
