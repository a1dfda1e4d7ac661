"""Reports on electricity sales: household bills, the datacenters' share, and
whether the price files agree with the sales API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.functions.casts import try_cast
from voltstar.plans.maintenance import MERGE_PRICE_REVISIONS_SQL, REVISION_KEY, REVISION_VALUES
from voltstar.plans.payloads import LOAD_PAYLOAD_RECORDS_SQL, sales_records
from voltstar.plans.prices import price_lines
from voltstar.plans.site_reports import CONSUMPTION_STAR_VIEW_SQL, stored_sites, usage_days
from voltstar.plans.state_reports import plain, state_names
from voltstar.sources.tables import read_table


def utility_figures(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The latest accepted line of each price figure, with its ``month``.

    Lines without a utility are totals of a state, which repeat the others,
    and are left out.
    """
    loaded = lines.where("status = 'loaded' and utility_id is not null")
    latest = F.max(F.struct("landed_at", "src_file", "src_line", "parsed_date", *REVISION_VALUES, *keep)).alias("line")
    return loaded.groupBy(*REVISION_KEY).agg(latest).select(
        *REVISION_KEY, F.trunc("line.parsed_date", "month").alias("month"), *[f"line.{c}" for c in (*REVISION_VALUES, *keep)])


def bill_trend(figures: DataFrame) -> DataFrame:
    """Average bill per household, region and month, weighted by customers."""
    customers = F.when(F.col("customers").rlike(r"^[0-9]{1,12}\z"), try_cast(F.col("customers"), "bigint"))
    billed = figures.where(plain("sector") == "residential").withColumn("customers", customers).where(
        "customers > 0 and price_cents_per_kwh is not null and sales_mwh is not null")
    # A cent per kWh is ten dollars per MWh.
    dollars = F.sum(F.col("price_cents_per_kwh") * F.col("sales_mwh")).cast("double") * 10
    bills = billed.groupBy("region", "month").agg(F.sum("customers").alias("customers"), dollars.alias("dollars")).select(
        "region", "month", "customers", (F.col("dollars") / F.col("customers")).alias("bill_usd"))
    year_before = Window.partitionBy("region").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return bills.withColumn("change_usd", F.col("bill_usd") - F.first("bill_usd").over(year_before))


def customer_bill_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """What an average household pays a month in each region, and how much
    more that is than a year earlier."""
    return bill_trend(utility_figures(price_lines(spark, source_dir, keep=("customers",)), ("customers",)))


def grid_share(states: DataFrame, sites: DataFrame, usage: DataFrame, figures: DataFrame) -> DataFrame:
    """Energy that datacenters use as a share of all sales, per state and year.

    A month counts only if a state has both figures for it, so that a year
    reported in part by one side is not distorted. Both sides are summed per
    state text before the texts are looked up.
    """
    names = state_names(states)
    metered = (usage.groupBy("datacenter_id", F.trunc("full_date", "month").alias("month")).agg(F.sum("energy_consumed_mwh").alias("mwh"))
               .join(sites.select("datacenter_id", F.col("location_state").alias("text")), "datacenter_id"))
    sold = figures.where(plain("sector") != "all sectors").groupBy(F.col("region").alias("text"), "month").agg(F.sum("sales_mwh").alias("mwh"))
    used, total = (side.join(names, plain("text") == F.col("name")).groupBy("state", "month").agg(F.sum("mwh").alias(name)).where(
        F.col(name).isNotNull()) for side, name in ((metered, "used"), (sold, "sold")))
    yearly = used.join(total, ["state", "month"]).groupBy("state", F.year("month").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.sum("used").cast("decimal(25,2)").alias("datacenter_mwh"),
        F.sum("sold").cast("decimal(25,2)").alias("sold_mwh"))
    share = F.col("datacenter_mwh").cast("double") / F.col("sold_mwh").cast("double") * 100
    return yearly.withColumn("share_pct", F.when(F.col("sold_mwh") > 0, share))


def datacenter_grid_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the electricity sold in a state its datacenters use."""
    return grid_share(read_table(spark, source_dir, "subsidy_states"), stored_sites(spark, source_dir),
                      usage_days(spark, source_dir), utility_figures(price_lines(spark, source_dir)))


def reconcile_sales(records: DataFrame, figures: DataFrame) -> DataFrame:
    """Sales per state, sector and month as the API and the price files have
    them. Of several API records the one fetched last counts."""
    key = ["state", "sector", "month"]
    named = records.select(F.upper(F.trim("stateid")).alias("state"), plain("sector_name").alias("sector"), F.col("period_start").alias("month"),
                           F.struct("fetched_at", "payload_id", "record_index", "sales").alias("record"))
    reported = named.where("month between date'2020-01-01' and date'2035-12-01'").dropna(subset=key).groupBy(*key).agg(
        F.max("record").alias("record"))
    # The API counts in million kilowatt hours.
    api = reported.select(*key, (F.col("record.sales") * 1000).cast("decimal(25,2)").alias("api_mwh"))
    files = figures.groupBy(F.upper(F.trim("region")).alias("state"), plain("sector").alias("sector"), "month").agg(
        F.sum("sales_mwh").cast("decimal(25,2)").alias("file_mwh")).dropna(subset=key)
    return api.join(files, key, "full").select(
        *key, "api_mwh", "file_mwh", (F.col("file_mwh") - F.col("api_mwh")).cast("decimal(26,2)").alias("difference_mwh"))


def api_sales_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the monthly sales of the price files differ from the API's."""
    return reconcile_sales(sales_records(read_table(spark, source_dir, "api_payloads"), keep=("fetched_at",)),
                           utility_figures(price_lines(spark, source_dir)))


# ------------------------------------------------- reference SQL (DuckDB)

_FIGURES = f"""figures AS (
  SELECT f.*, CAST(date_trunc('month', DATE '2020-01-01' + CAST(date_id - 1 AS INTEGER)) AS DATE) AS month
  FROM ({MERGE_PRICE_REVISIONS_SQL}) f WHERE utility_id IS NOT NULL
)"""

CUSTOMER_BILL_TREND_SQL = f"""
WITH {_FIGURES},
landed AS (SELECT DISTINCT src_file, src_line, landed_at, customers FROM price_rows WHERE regexp_full_match(customers, '[0-9]{{1,12}}')),
bills AS (
  SELECT region, month, CAST(sum(CAST(customers AS BIGINT)) AS BIGINT) AS customers,
    sum(CAST(price_cents_per_kwh AS DOUBLE) / 100 * CAST(sales_mwh AS DOUBLE) * 1000) / sum(CAST(customers AS BIGINT)) AS bill_usd
  FROM figures JOIN landed USING (src_file, src_line, landed_at)
  WHERE lower(trim(sector)) = 'residential' AND CAST(customers AS BIGINT) > 0 AND price_cents_per_kwh IS NOT NULL AND sales_mwh IS NOT NULL
  GROUP BY region, month
)
SELECT b.*, b.bill_usd - e.bill_usd AS change_usd
FROM bills b LEFT JOIN bills e ON b.region = e.region AND b.month = e.month + INTERVAL 1 YEAR
"""

DATACENTER_GRID_SHARE_SQL = f"""
WITH {_FIGURES},
names AS (
  SELECT name, min(state) AS state FROM (
    SELECT lower(trim(state)) AS name, state FROM subsidy_states UNION ALL SELECT lower(trim(state_name)), state FROM subsidy_states) GROUP BY name
),
used AS (
  SELECT state, CAST(date_trunc('month', full_date) AS DATE) AS month, sum(energy_consumed_mwh) AS mwh
  FROM ({CONSUMPTION_STAR_VIEW_SQL}) JOIN names n ON lower(trim(location_state)) = n.name GROUP BY ALL
),
sold AS (
  SELECT state, month, sum(sales_mwh) AS mwh FROM figures JOIN names ON lower(trim(region)) = name
  WHERE lower(trim(sector)) <> 'all sectors' GROUP BY ALL
)
SELECT state, CAST(year(month) AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS months, CAST(sum(u.mwh) AS DECIMAL(25,2)) AS datacenter_mwh,
  CAST(sum(s.mwh) AS DECIMAL(25,2)) AS sold_mwh,
  CASE WHEN sum(s.mwh) > 0 THEN CAST(sum(u.mwh) AS DOUBLE) / CAST(sum(s.mwh) AS DOUBLE) * 100 END AS share_pct
FROM used u JOIN sold s USING (state, month) WHERE u.mwh IS NOT NULL AND s.mwh IS NOT NULL GROUP BY ALL
"""

API_SALES_RECONCILE_SQL = f"""
WITH {_FIGURES},
api AS (
  SELECT upper(trim(stateid)) AS state, lower(trim(sector_name)) AS sector, period_start AS month, CAST(sales * 1000 AS DECIMAL(25,2)) AS api_mwh
  FROM ({LOAD_PAYLOAD_RECORDS_SQL}) JOIN (SELECT DISTINCT payload_id, fetched_at FROM api_payloads) USING (payload_id)
  WHERE stateid IS NOT NULL AND sector_name IS NOT NULL AND period_start BETWEEN DATE '2020-01-01' AND DATE '2035-12-01'
  QUALIFY row_number() OVER (PARTITION BY ALL_KEYS ORDER BY fetched_at DESC NULLS LAST, payload_id DESC, record_index DESC) = 1
),
files AS (
  SELECT upper(trim(region)) AS state, lower(trim(sector)) AS sector, month, CAST(sum(sales_mwh) AS DECIMAL(25,2)) AS file_mwh
  FROM figures WHERE region IS NOT NULL AND sector IS NOT NULL GROUP BY ALL
)
SELECT state, sector, month, api_mwh, file_mwh, CAST(file_mwh - api_mwh AS DECIMAL(26,2)) AS difference_mwh
FROM api FULL JOIN files USING (state, sector, month)
""".replace("ALL_KEYS", "upper(trim(stateid)), lower(trim(sector_name)), period_start")
