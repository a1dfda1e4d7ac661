"""Reporting tables over the price fact and its calendar attributes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.operators.relations import bounded_broadcast
from voltstar.operators.series import (fill_forward_months, linear_fit, missing_months,
                                       previous_period, top_n_per_group)
from voltstar.plans.calendar import build_calendar, calendar_rows
from voltstar.plans.prices import accepted_prices, number_prices, price_lines
from voltstar.sources.tables import read_table

SERIES = ["region", "sector"]
VIEW_CALENDAR = ["full_date", "year", "quarter", "month", "month_name", "week", "day_of_week", "is_weekend"]


def with_calendar(fact: DataFrame, calendar: DataFrame, bound: int | None) -> DataFrame:
    """Fact rows with the calendar attributes of their ``date_id``."""
    return fact.join(bounded_broadcast(calendar, bound), "date_id", "inner")


def price_view(spark: SparkSession, source_dir: str, keyed: bool = False) -> DataFrame:
    """Loaded price rows with calendar attributes; ``keyed`` adds price_id."""
    lines = price_lines(spark, source_dir)
    fact = number_prices(lines) if keyed else accepted_prices(lines)
    return with_calendar(fact, build_calendar(spark), calendar_rows())


def price_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price fact joined to its calendar day, as one wide table."""
    view = price_view(spark, source_dir, keyed=True)
    return view.select("price_id", "region", "sector", "price_type", "price_per_kwh",
                       "price_cents_per_kwh", "sales_mwh", *VIEW_CALENDAR)


def monthly_rollup(view: DataFrame) -> DataFrame:
    return view.groupBy("region", "sector", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("price_cents_per_kwh").cast("double")).alias("avg_price_cents"),
        F.min("price_cents_per_kwh").alias("min_price_cents"),
        F.max("price_cents_per_kwh").alias("max_price_cents"),
        F.sum("sales_mwh").cast("decimal(25,2)").alias("total_sales_mwh"))


def monthly_price_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, mean, min and max price and total sales per region, sector and month."""
    return monthly_rollup(price_view(spark, source_dir))


def yearly_change(view: DataFrame) -> DataFrame:
    yearly = view.groupBy(*SERIES, "year").agg(F.avg(F.col("price_cents_per_kwh").cast("double")).alias("avg_price_cents"))
    with_prev = previous_period(yearly, SERIES, "year", "avg_price_cents", "prev_avg_cents")
    pct = F.when(F.col("prev_avg_cents") != 0,
                 (F.col("avg_price_cents") - F.col("prev_avg_cents")) / F.col("prev_avg_cents") * 100)
    return with_prev.select(*SERIES, "year", "avg_price_cents", "prev_avg_cents", pct.alias("pct_change"))


def price_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean price per series and its change from the year before."""
    return yearly_change(price_view(spark, source_dir))


def sales_mix(view: DataFrame) -> DataFrame:
    sector = F.lower(F.trim("sector"))
    sales = (view.where(F.col("sector").isNotNull() & (sector != "all sectors"))
             .groupBy("region", "year", sector.alias("sector"))
             .agg(F.sum("sales_mwh").cast("decimal(25,2)").alias("sales_mwh"))
             .where(F.col("sales_mwh").isNotNull()))
    totals = sales.groupBy("region", "year").agg(F.sum("sales_mwh").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("sales_mwh").cast("double") / F.col("_total").cast("double"))
    return sales.join(totals, ["region", "year"]).select("region", "year", "sector", "sales_mwh", share.alias("share"))


def sector_sales_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sector's share of its region's yearly sales."""
    return sales_mix(price_view(spark, source_dir))


def top_regions(view: DataFrame, n: int = 5, sector: str = "residential") -> DataFrame:
    chosen = view.where((F.lower(F.trim("sector")) == sector) & F.col("price_cents_per_kwh").isNotNull())
    yearly = chosen.groupBy("year", "region").agg(F.avg(F.col("price_cents_per_kwh").cast("double")).alias("avg_price_cents"))
    ranked = top_n_per_group(yearly, ["year"], [F.desc("avg_price_cents"), F.asc("region")], n, spread="region")
    return ranked.select("year", "rank", "region", "avg_price_cents")


def top_states_by_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each year, the five regions with the highest mean residential price."""
    return top_regions(price_view(spark, source_dir))


def present_months(view: DataFrame) -> DataFrame:
    return view.select(*SERIES, F.trunc("full_date", "month").alias("month")).distinct()


def price_gap_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months missing inside each region and sector series."""
    return missing_months(present_months(price_view(spark, source_dir)), SERIES, "month", "missing_month")


def fill_forward(view: DataFrame) -> DataFrame:
    monthly = view.groupBy(*SERIES, F.trunc("full_date", "month").alias("month")).agg(
        F.avg(F.col("price_cents_per_kwh").cast("double")).alias("observed_cents"))
    dense = fill_forward_months(monthly, SERIES, "month", "observed_cents")
    filled = F.col("observed").isNull() & F.col("carried").isNotNull()
    return dense.select(*SERIES, "month", F.col("observed").alias("observed_cents"),
                        F.col("carried").alias("price_cents"), filled.alias("filled"))


def price_fill_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense monthly series carrying the last known price forward."""
    return fill_forward(price_view(spark, source_dir))


def seasonal_profile(view: DataFrame) -> DataFrame:
    return view.groupBy("region", "month").agg(
        F.max("month_name").alias("month_name"), F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("price_cents_per_kwh").cast("double")).alias("avg_price_cents"))


def seasonal_price_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per region and month of the year across all years."""
    return seasonal_profile(price_view(spark, source_dir))


def price_beside_subsidy(view: DataFrame, timeline: DataFrame) -> DataFrame:
    prices = view.groupBy("region", "year").agg(F.avg(F.col("price_cents_per_kwh").cast("double")).alias("avg_price_cents"))
    subsidy = timeline.groupBy(F.col("state").alias("region"), "year").agg(
        F.avg(F.col("subsidy_millions").cast("double")).alias("subsidy_millions"))
    return prices.join(subsidy, ["region", "year"], "left").select("region", "year", "avg_price_cents", "subsidy_millions")


def price_subsidy_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's yearly mean price beside the state's subsidy that year."""
    return price_beside_subsidy(price_view(spark, source_dir), read_table(spark, source_dir, "subsidy_years"))


PROJECTED_YEARS = (2027, 2028, 2029, 2030)


def yearly_points(view: DataFrame) -> DataFrame:
    """Mean price ``y`` per region, sector and year."""
    return (view.where(F.col("price_cents_per_kwh").isNotNull()).groupBy(*SERIES, "year")
            .agg(F.avg(F.col("price_cents_per_kwh").cast("double")).alias("y")))


def trend_projection(view: DataFrame, years=PROJECTED_YEARS, min_points: int = 3) -> DataFrame:
    points = yearly_points(view).withColumn("x", F.col("year").cast("double"))
    origin = 2000.0
    fit = linear_fit(points, SERIES, "x", "y", origin).where(F.col("points") >= min_points)
    projected = fit.select(*SERIES, "slope", "intercept", "points",
                           F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    return projected.select(*SERIES, F.col("year").cast("int").alias("year"),
                            (F.col("intercept") + F.col("slope") * (F.col("year") - F.lit(origin))).alias("projected_cents"),
                            "slope", "points")


def price_trend_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line yearly price trend per series, projected to 2027-2030."""
    return trend_projection(price_view(spark, source_dir))


def trend_backtest(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Each yearly point beside what the line through all earlier points of its
    series predicts, if there are at least ``min_points`` of them.

    Windows hold one row per series and year.
    """
    before = Window.partitionBy(*SERIES).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    since = F.col("year") - F.lit(2000.0)
    fitted = points.select(*SERIES, "year", F.col("y").alias("actual_cents"), F.regr_slope(F.col("y"), since).over(before).alias("slope"),
                           F.regr_intercept(F.col("y"), since).over(before).alias("intercept"), F.count("y").over(before).cast("int").alias("points"))
    predicted = fitted.where(F.col("points") >= min_points).withColumn("predicted_cents", F.col("intercept") + F.col("slope") * since)
    error = F.when(F.col("actual_cents") != 0, (F.col("predicted_cents") - F.col("actual_cents")) / F.col("actual_cents") * 100)
    return predicted.select(*SERIES, "year", "actual_cents", "predicted_cents", error.alias("error_pct"), "points")


def price_trend_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the straight-line projection would have predicted past years."""
    return trend_backtest(yearly_points(price_view(spark, source_dir)))


def _series_stats(df: DataFrame, *aggs) -> DataFrame:
    return df.groupBy(*[F.col(c).alias(f"_g_{c}") for c in SERIES]).agg(*aggs)


def _on_series(left: DataFrame, stats: DataFrame) -> DataFrame:
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in SERIES]
    return left.join(stats, cond).drop(*[f"_g_{c}" for c in SERIES])


def outlier_flags(fact: DataFrame, k: float = 5.0) -> DataFrame:
    """Rows more than ``k`` median absolute deviations from their series
    median (exact medians; the mean of the two middle values when even)."""
    priced = fact.where(F.col("price_cents_per_kwh").isNotNull())
    # Prices have four decimals, so a mean of two has five and one of two
    # deviations six: all are exact as decimals, as is the comparison.
    medians = _series_stats(priced, F.median("price_cents_per_kwh").cast("decimal(20,5)").alias("_median"))
    deviating = _on_series(priced, medians).withColumn(
        "_deviation", F.abs(F.col("price_cents_per_kwh").cast("decimal(20,5)") - F.col("_median")))
    mads = _series_stats(deviating, F.median("_deviation").cast("decimal(20,6)").alias("_mad"))
    far = F.col("_deviation") > F.lit(Decimal(str(k))) * F.col("_mad")
    return _on_series(deviating, mads).where(far).select(
        "price_id", "region", "sector", "price_cents_per_kwh", F.col("_median").cast("double").alias("median_cents"),
        F.col("_mad").cast("double").alias("mad_cents"))


def price_outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price rows far from their region and sector median."""
    return outlier_flags(number_prices(price_lines(spark, source_dir)))


def approx_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    priced = fact.where(F.col("price_cents_per_kwh").isNotNull())
    q = F.percentile_approx(F.col("price_cents_per_kwh").cast("double"), [0.5, 0.9], accuracy)
    return priced.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        *SERIES, "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per region and sector."""
    return approx_quantiles(accepted_prices(price_lines(spark, source_dir)))


def approx_distinct_utilities(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting utilities per raw state text."""
    from voltstar.functions.text import nullify
    raw = read_table(spark, source_dir, "price_rows")
    return raw.groupBy("state").agg(F.count(F.lit(1)).alias("lines"),
                                    F.approx_count_distinct(nullify(F.col("utility_id")), rsd).alias("utilities_approx"))


def weighted_monthly_price(view: DataFrame) -> DataFrame:
    """Per series and month: lines, lines with a price and positive sales,
    their sales, and the price weighted by those sales (NULL when none)."""
    weighted = F.col("price_cents_per_kwh").isNotNull() & (F.col("sales_mwh") > 0)
    grouped = view.groupBy("region", "sector", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(weighted).alias("weighted_rows"),
        F.sum(F.when(weighted, F.col("sales_mwh"))).cast("decimal(25,2)").alias("weighted_sales_mwh"),
        F.sum(F.when(weighted, F.col("price_cents_per_kwh") * F.col("sales_mwh"))).alias("_revenue"))
    price = F.col("_revenue").cast("double") / F.col("weighted_sales_mwh").cast("double")
    return grouped.select("region", "sector", "year", "month", "rows", "weighted_rows", "weighted_sales_mwh",
                          price.alias("weighted_price_cents"))


def sales_weighted_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retail price per region and sector weighted by each line's
    sales, so a large utility counts for more than a small one; lines with
    no price or with zero or negative sales carry no weight."""
    return weighted_monthly_price(price_view(spark, source_dir))


# ------------------------------------------------- reference SQL (DuckDB)

def _with_prices(body: str) -> str:
    from voltstar.plans.prices import PRICE_LINES_CTE
    return PRICE_LINES_CTE + body


PRICE_STAR_VIEW_SQL = _with_prices("""
SELECT f.price_id, f.region, f.sector, f.price_type, f.price_per_kwh, f.price_cents_per_kwh, f.sales_mwh,
  c.full_date, CAST(year(c.full_date) AS INTEGER) AS year, CAST(quarter(c.full_date) AS INTEGER) AS quarter,
  CAST(month(c.full_date) AS INTEGER) AS month, rpad(strftime(c.full_date, '%B'), 9, ' ') AS month_name,
  CAST(weekofyear(c.full_date) AS INTEGER) AS week, CAST(isodow(c.full_date) AS INTEGER) AS day_of_week,
  isodow(c.full_date) IN (6, 7) AS is_weekend
FROM price_fact f JOIN calendar c USING (date_id)
""")

MONTHLY_PRICE_BY_REGION_SQL = _with_prices("""
SELECT region, sector, year, month, CAST(count(*) AS BIGINT) AS rows,
  avg(CAST(price_cents_per_kwh AS DOUBLE)) AS avg_price_cents, min(price_cents_per_kwh) AS min_price_cents,
  max(price_cents_per_kwh) AS max_price_cents, CAST(sum(sales_mwh) AS DECIMAL(25,2)) AS total_sales_mwh
FROM price_view GROUP BY region, sector, year, month
""")

PRICE_YOY_CHANGE_SQL = _with_prices("""
, yearly AS (
  SELECT region, sector, year, avg(CAST(price_cents_per_kwh AS DOUBLE)) AS avg_price_cents
  FROM price_view GROUP BY region, sector, year
)
SELECT a.region, a.sector, a.year, a.avg_price_cents, b.avg_price_cents AS prev_avg_cents,
  CASE WHEN b.avg_price_cents <> 0 THEN (a.avg_price_cents - b.avg_price_cents) / b.avg_price_cents * 100 END AS pct_change
FROM yearly a LEFT JOIN yearly b
  ON a.region = b.region AND a.sector IS NOT DISTINCT FROM b.sector AND b.year = a.year - 1
""")

SECTOR_SALES_MIX_SQL = _with_prices("""
, s AS (
  SELECT region, year, lower(trim(sector)) AS sector, CAST(sum(sales_mwh) AS DECIMAL(25,2)) AS sales_mwh
  FROM price_view WHERE sector IS NOT NULL AND lower(trim(sector)) <> 'all sectors'
  GROUP BY region, year, lower(trim(sector)) HAVING count(sales_mwh) > 0
)
SELECT region, year, sector, sales_mwh,
  CASE WHEN sum(sales_mwh) OVER (PARTITION BY region, year) <> 0
    THEN CAST(sales_mwh AS DOUBLE) / CAST(sum(sales_mwh) OVER (PARTITION BY region, year) AS DOUBLE) END AS share
FROM s
""")

TOP_STATES_BY_PRICE_SQL = _with_prices("""
, y AS (
  SELECT year, region, avg(CAST(price_cents_per_kwh AS DOUBLE)) AS avg_price_cents FROM price_view
  WHERE lower(trim(sector)) = 'residential' AND price_cents_per_kwh IS NOT NULL GROUP BY year, region
), r AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY avg_price_cents DESC, region) AS INTEGER) AS rank,
    region, avg_price_cents FROM y
)
SELECT * FROM r WHERE rank <= 5
""")

PRICE_GAP_MONTHS_SQL = _with_prices("""
, m AS (SELECT DISTINCT region, sector, CAST(date_trunc('month', full_date) AS DATE) AS month FROM price_view),
b AS (SELECT region, sector, min(month) AS lo, max(month) AS hi FROM m GROUP BY region, sector),
d AS (SELECT region, sector, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT d.region, d.sector, d.month AS missing_month FROM d
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.region = d.region AND m.sector IS NOT DISTINCT FROM d.sector AND m.month = d.month)
""")

PRICE_FILL_FORWARD_SQL = _with_prices("""
, m AS (
  SELECT region, sector, CAST(date_trunc('month', full_date) AS DATE) AS month,
    avg(CAST(price_cents_per_kwh AS DOUBLE)) AS observed_cents
  FROM price_view GROUP BY region, sector, CAST(date_trunc('month', full_date) AS DATE)
),
b AS (SELECT region, sector, min(month) AS lo, max(month) AS hi FROM m GROUP BY region, sector),
d AS (SELECT region, sector, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
j AS (
  SELECT d.region, d.sector, d.month, m.observed_cents FROM d LEFT JOIN m
    ON m.region = d.region AND m.sector IS NOT DISTINCT FROM d.sector AND m.month = d.month
)
SELECT region, sector, month, observed_cents,
  last_value(observed_cents IGNORE NULLS) OVER (PARTITION BY region, sector ORDER BY month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_cents,
  observed_cents IS NULL AND last_value(observed_cents IGNORE NULLS) OVER (PARTITION BY region, sector ORDER BY month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NOT NULL AS filled
FROM j
""")

SEASONAL_PRICE_PROFILE_SQL = _with_prices("""
SELECT region, month, rpad(strftime(make_date(2000, month, 1), '%B'), 9, ' ') AS month_name,
  CAST(count(*) AS BIGINT) AS rows, avg(CAST(price_cents_per_kwh AS DOUBLE)) AS avg_price_cents
FROM price_view GROUP BY region, month
""")

PRICE_SUBSIDY_BY_YEAR_SQL = _with_prices("""
SELECT p.region, p.year, avg(CAST(p.price_cents_per_kwh AS DOUBLE)) AS avg_price_cents,
  (SELECT avg(CAST(s.subsidy_millions AS DOUBLE)) FROM subsidy_years s WHERE s.state = p.region AND s.year = p.year) AS subsidy_millions
FROM price_view p GROUP BY p.region, p.year
""")

PRICE_TREND_PROJECTION_SQL = _with_prices("""
, pts AS (
  SELECT region, sector, year, avg(CAST(price_cents_per_kwh AS DOUBLE)) AS y
  FROM price_view WHERE price_cents_per_kwh IS NOT NULL GROUP BY region, sector, year
), fit AS (
  SELECT region, sector, regr_slope(y, year) AS slope, regr_intercept(y, year) AS intercept,
    CAST(count(*) AS INTEGER) AS points FROM pts GROUP BY region, sector HAVING count(*) >= 3
)
SELECT region, sector, CAST(py AS INTEGER) AS year, intercept + slope * py AS projected_cents, slope, points
FROM fit, (VALUES (2027), (2028), (2029), (2030)) AS t(py)
""")

PRICE_TREND_BACKTEST_SQL = _with_prices("""
, pts AS (
  SELECT region, sector, year, avg(CAST(price_cents_per_kwh AS DOUBLE)) AS y
  FROM price_view WHERE price_cents_per_kwh IS NOT NULL GROUP BY region, sector, year
), fit AS (
  SELECT a.region, a.sector, a.year, a.y, regr_intercept(b.y, b.year - a.year) AS predicted, CAST(count(*) AS INTEGER) AS points
  FROM pts a JOIN pts b ON a.region = b.region AND a.sector IS NOT DISTINCT FROM b.sector AND b.year < a.year
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT region, sector, year, y AS actual_cents, predicted AS predicted_cents,
  CASE WHEN y <> 0 THEN (predicted - y) / y * 100 END AS error_pct, points
FROM fit
""")

PRICE_OUTLIER_FLAGS_SQL = _with_prices("""
, med AS (
  SELECT region, sector, median(CAST(price_cents_per_kwh AS DOUBLE)) AS median_cents
  FROM price_fact WHERE price_cents_per_kwh IS NOT NULL GROUP BY region, sector
), mad AS (
  SELECT f.region, f.sector, median(abs(CAST(f.price_cents_per_kwh AS DOUBLE) - m.median_cents)) AS mad_cents
  FROM price_fact f JOIN med m ON f.region = m.region AND f.sector IS NOT DISTINCT FROM m.sector
  WHERE f.price_cents_per_kwh IS NOT NULL GROUP BY f.region, f.sector
)
SELECT f.price_id, f.region, f.sector, f.price_cents_per_kwh, m.median_cents, d.mad_cents
FROM price_fact f
JOIN med m ON f.region = m.region AND f.sector IS NOT DISTINCT FROM m.sector
JOIN mad d ON f.region = d.region AND f.sector IS NOT DISTINCT FROM d.sector
WHERE f.price_cents_per_kwh IS NOT NULL AND abs(CAST(f.price_cents_per_kwh AS DOUBLE) - m.median_cents) > 5 * d.mad_cents
""")

SALES_WEIGHTED_PRICE_SQL = _with_prices("""
SELECT region, sector, year, month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE price_cents_per_kwh IS NOT NULL AND sales_mwh > 0) AS BIGINT) AS weighted_rows,
  CAST(sum(sales_mwh) FILTER (WHERE price_cents_per_kwh IS NOT NULL AND sales_mwh > 0) AS DECIMAL(25,2))
    AS weighted_sales_mwh,
  CAST(sum(price_cents_per_kwh * sales_mwh) FILTER (WHERE price_cents_per_kwh IS NOT NULL AND sales_mwh > 0) AS DOUBLE)
    / CAST(sum(sales_mwh) FILTER (WHERE price_cents_per_kwh IS NOT NULL AND sales_mwh > 0) AS DOUBLE)
    AS weighted_price_cents
FROM price_view GROUP BY region, sector, year, month
""")
