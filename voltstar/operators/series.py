"""Time-series and ranking helpers over aggregated rows.

Windows here always run over rows already aggregated to one per series
and period, partitioned by the series, so no window holds raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_name: str = "rank", spread: str | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties must already be
    broken by ``order``).

    With ``spread`` (a column that varies inside a group) each group is first
    cut into hash buckets of that column and only each bucket's best ``n``
    rows survive, so a very large group never sorts in one task; the top
    ``n`` of the survivors is exactly the top ``n`` of the group.
    """
    if spread is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
        w1 = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_local", F.row_number().over(w1)).where(F.col("_local") <= n).drop("_local")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def previous_period(df: DataFrame, series: list[str], period: str, value: str, prev_name: str) -> DataFrame:
    """Add the value of the immediately preceding period (period - 1) of the
    same series; a gap gives NULL rather than bridging to an older period."""
    w = Window.partitionBy(*series).orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    return df.withColumn(prev_name, F.when(prev_period == F.col(period) - 1, prev_value))


def missing_months(months: DataFrame, series: list[str], month: str, out: str) -> DataFrame:
    """Months strictly between a series' consecutive present months."""
    w = Window.partitionBy(*series).orderBy(month)
    nxt = F.lead(month).over(w)
    spans = months.withColumn("_next", nxt).where(F.col("_next") > F.add_months(F.col(month), 1))
    gaps = F.sequence(F.add_months(F.col(month), 1), F.add_months(F.col("_next"), -1), F.expr("INTERVAL 1 MONTH"))
    return spans.select(*series, F.explode(gaps).alias(out))


def fill_forward_months(monthly: DataFrame, series: list[str], month: str, value: str) -> DataFrame:
    """Dense months from each series' first to last month, with the last
    known value carried into months that have none.

    Input: one row per present month with ``value`` (possibly NULL). Output:
    ``month``, ``observed`` (the value, NULL in filled months) and ``carried``.
    """
    w = Window.partitionBy(*series).orderBy(month)
    carried = F.last(F.col(value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    staged = monthly.withColumn("_carried", carried).withColumn("_next", F.lead(month).over(w))
    span = F.sequence(F.col(month), F.coalesce(F.add_months(F.col("_next"), -1), F.col(month)),
                      F.expr("INTERVAL 1 MONTH"))
    exploded = staged.select(*series, F.col(month).alias("_first"), F.col(value).alias("_obs"), "_carried",
                             F.explode(span).alias(month))
    observed = F.when(F.col(month) == F.col("_first"), F.col("_obs"))
    return exploded.select(*series, month, observed.alias("observed"), F.col("_carried").alias("carried"))


def linear_fit(points: DataFrame, series: list[str], x: str, y: str, origin: float = 0.0) -> DataFrame:
    """Ordinary least-squares line per series: slope, intercept at
    ``x = origin`` and the number of points. Choosing an origin near the data
    (such as a year close to the points) avoids cancellation."""
    xc = F.col(x) - F.lit(origin)
    return points.groupBy(*series).agg(
        (F.covar_pop(xc, F.col(y)) / F.var_pop(xc)).alias("slope"),
        F.avg(y).alias("_my"), F.avg(xc).alias("_mx"), F.count(F.lit(1)).cast("int").alias("points"),
    ).select(*series, "slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"), "points")
