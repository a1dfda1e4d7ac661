"""Reports that bring prices, facilities, energy and subsidies to one state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.plans.price_reports import price_view
from voltstar.plans.prices import PRICE_LINES_CTE
from voltstar.plans.site_reports import CONSUMPTION_STAR_VIEW_SQL, stored_sites, usage_days
from voltstar.session import freeze, scratch_path
from voltstar.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 2020, 2035


def plain(text: str) -> Column:
    """Text without outer blanks and letter case."""
    return F.lower(F.trim(text))


def state_names(states: DataFrame) -> DataFrame:
    """``name`` (plain code or state name) and the ``state`` it stands for. If
    several states share a name, the smallest code has it."""
    spelled = states.select("state", F.explode(F.array(plain("state"), plain("state_name"))).alias("name"))
    return spelled.where("name is not null").groupBy("name").agg(F.min("state").alias("state"))


def residential_prices(view: DataFrame, period: str) -> DataFrame:
    """Sum and number of residential prices per region text and period."""
    return view.where((plain("sector") == "residential") & F.col("price_cents_per_kwh").isNotNull()).groupBy("region", period).agg(
        F.sum("price_cents_per_kwh").alias("cents"), F.count(F.lit(1)).alias("prices"))


def impact_by_state(states: DataFrame, prices: DataFrame, sites: DataFrame, usage: DataFrame, subsidies: DataFrame,
                    outlook: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per state and year, and the state texts that name no state.

    Each source is first reduced to a row per state text and year. So a state
    text is looked up once, and none of its rows can count for two states.
    """
    names = state_names(states)
    of_site = usage.groupBy("datacenter_id", "year").agg(F.sum("energy_consumed_mwh").alias("energy"), F.count(F.lit(1)).alias("n"))
    sources = {
        "prices": residential_prices(prices, "year").select(F.col("region").alias("text"), "year", "cents", "prices", F.col("prices").alias("n")),
        "sites": sites.groupBy(F.col("location_state").alias("text"), F.year("opening_date").alias("year")).agg(
            F.count(F.lit(1)).alias("opened"), F.sum("capacity_mw").alias("capacity"), F.count(F.lit(1)).alias("n")),
        "readings": of_site.join(sites.select("datacenter_id", F.col("location_state").alias("text")), "datacenter_id").groupBy("text", "year").agg(
            F.sum("energy").alias("energy"), F.sum("n").alias("n")),
        "subsidies": subsidies.groupBy(F.col("state").alias("text"), "year").agg(
            F.sum("subsidy_millions").alias("millions"), F.count("subsidy_millions").alias("amounts"), F.count(F.lit(1)).alias("n"))}
    known, unknown = {}, []
    for source, rows in sources.items():
        named = freeze(rows.join(names, plain("text") == F.col("name"), "left"))
        known[source] = named.where("state is not null")
        unknown.append(named.where("state is null").groupBy(F.lit(source).alias("source"), "text").agg(F.sum("n").alias("rows")))
    each_year = F.explode(F.sequence(F.greatest(F.col("year"), F.lit(FIRST_YEAR)), F.lit(LAST_YEAR))).alias("year")
    opened = known["sites"].where(F.col("year") <= LAST_YEAR).select("state", "opened", "capacity", each_year)
    parts = [
        known["prices"].groupBy("state", "year").agg((F.sum("cents").cast("double") / F.sum("prices")).alias("residential_price_cents")),
        opened.groupBy("state", "year").agg(F.sum("opened").alias("facilities"), F.sum("capacity").cast("decimal(20,2)").alias("capacity_mw")),
        known["readings"].groupBy("state", "year").agg(F.sum("energy").cast("decimal(25,2)").alias("energy_mwh")),
        known["subsidies"].where("amounts > 0").groupBy("state", "year").agg((F.sum("millions").cast("double") / F.sum("amounts")).alias("subsidy_millions")),
    ]
    grid = states.select("state", F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR))).alias("year"))
    mart = reduce(lambda rows, part: rows.join(part, ["state", "year"], "left"), parts, grid)
    mart = mart.join(outlook.select("year", F.col("national_avg_price_cents").alias("national_price_cents")), "year", "left")
    return mart.select("state", "year", "residential_price_cents", F.coalesce("facilities", F.lit(0)).alias("facilities"), "capacity_mw", "energy_mwh",
                       "subsidy_millions", "national_price_cents"), reduce(DataFrame.unionByName, unknown)


def state_impact_mart(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the dashboard's table of states and years, and beside it the state
    texts that match no state, with their numbers of rows; return the first."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    mart, unmatched = impact_by_state(
        read_table(spark, source_dir, "subsidy_states"), price_view(spark, source_dir), stored_sites(spark, source_dir),
        usage_days(spark, source_dir), read_table(spark, source_dir, "subsidy_years"), read_table(spark, source_dir, "outlook_prices"))
    for name, rows in (("state_impact", mart), ("state_impact_unmatched", unmatched)):
        rows.coalesce(1).write.mode("overwrite").parquet(f"{warehouse}/{name}")
    return spark.read.parquet(f"{warehouse}/state_impact")


def price_impact(sites: DataFrame, prices: DataFrame, months: int = 12) -> DataFrame:
    """How residential prices moved around each facility's opening month, in
    its own state and everywhere else.

    The comparison group is the total of all prices less those of the state, so
    no price row is repeated, and facilities that share state and opening month
    share one calculation.
    """
    monthly = residential_prices(prices.withColumn("month", F.trunc("full_date", "month")), "month")
    own = freeze(monthly.groupBy(plain("region").alias("place"), "month").agg(F.sum("cents").alias("cents"), F.sum("prices").alias("prices")))
    total = own.groupBy("month").agg(F.sum("cents").alias("all_cents"), F.sum("prices").alias("all_prices"))
    placed = sites.where("opening_date is not null").select(
        "datacenter_id", "location_state", "opening_date", plain("location_state").alias("place"), F.trunc("opening_date", "month").alias("opened"))
    around = F.sequence(F.lit(-months), F.lit(months))
    window = placed.select("place", "opened").distinct().select("place", "opened", F.explode(around).alias("away")).where("away <> 0")
    joined = window.withColumn("month", F.add_months("opened", F.col("away"))).join(total, "month").join(own, ["place", "month"], "left")
    local = {c: F.coalesce(c, F.lit(0)) for c in ("cents", "prices")}
    other = {c: F.col(f"all_{c}") - local[c] for c in local}
    means = []
    for group, values in (("local", local), ("other", other)):
        for period, inside in (("before", F.col("away") < 0), ("after", F.col("away") > 0)):
            n = F.sum(F.when(inside, values["prices"]))
            means.append(F.when(n > 0, F.sum(F.when(inside, values["cents"])).cast("double") / n).alias(f"{group}_{period}"))
    names = ["local_before", "local_after", "other_before", "other_after"]
    impact = joined.groupBy("place", "opened").agg(*means).dropna(subset=names)
    change = (F.col("local_after") - F.col("local_before")) - (F.col("other_after") - F.col("other_before"))
    return placed.join(impact, ["place", "opened"]).select("datacenter_id", "location_state", "opening_date", *names, change.alias("impact_cents"))


def opening_price_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price changes after each stored facility opened, against other regions."""
    return price_impact(stored_sites(spark, source_dir), price_view(spark, source_dir))


# ------------------------------------------------- reference SQL (DuckDB)

def _usage_cte() -> str:
    return f"usage AS ({CONSUMPTION_STAR_VIEW_SQL})"


STATE_IMPACT_MART_SQL = PRICE_LINES_CTE + ", " + _usage_cte() + """,
names AS (
  SELECT name, min(state) AS state FROM (
    SELECT lower(trim(state)) AS name, state FROM subsidy_states UNION ALL SELECT lower(trim(state_name)), state FROM subsidy_states) GROUP BY name
),
price AS (
  SELECT n.state, p.year, avg(CAST(price_cents_per_kwh AS DOUBLE)) AS cents FROM price_view p JOIN names n ON lower(trim(p.region)) = n.name
  WHERE lower(trim(p.sector)) = 'residential' GROUP BY ALL
),
energy AS (
  SELECT n.state, u.year, sum(u.energy_consumed_mwh) AS mwh FROM usage u JOIN names n ON lower(trim(u.location_state)) = n.name GROUP BY ALL
),
subsidy AS (
  SELECT n.state, s.year, avg(CAST(s.subsidy_millions AS DOUBLE)) AS millions FROM subsidy_years s JOIN names n ON lower(trim(s.state)) = n.name GROUP BY ALL
),
site AS (
  SELECT n.state, year(d.opening_date) AS opened, d.capacity_mw FROM datacenter_sites d JOIN names n ON lower(trim(d.location_state)) = n.name
  WHERE d.opening_date IS NOT NULL
)
SELECT s.state, CAST(y.y AS INTEGER) AS year, p.cents AS residential_price_cents,
  (SELECT count(*) FROM site t WHERE t.state = s.state AND t.opened <= y.y) AS facilities,
  (SELECT sum(capacity_mw) FROM site t WHERE t.state = s.state AND t.opened <= y.y) AS capacity_mw,
  e.mwh AS energy_mwh, b.millions AS subsidy_millions, o.national_avg_price_cents AS national_price_cents
FROM subsidy_states s CROSS JOIN range(2020, 2036) y(y)
LEFT JOIN price p ON p.state = s.state AND p.year = y.y LEFT JOIN energy e ON e.state = s.state AND e.year = y.y
LEFT JOIN subsidy b ON b.state = s.state AND b.year = y.y LEFT JOIN outlook_prices o ON o.year = y.y
"""

OPENING_PRICE_IMPACT_SQL = PRICE_LINES_CTE + """,
price AS (
  SELECT lower(trim(region)) AS place, date_trunc('month', full_date) AS month, sum(CAST(price_cents_per_kwh AS DOUBLE)) AS cents,
    count(price_cents_per_kwh) AS n
  FROM price_view WHERE lower(trim(sector)) = 'residential' AND price_cents_per_kwh IS NOT NULL GROUP BY ALL
),
opening AS (
  SELECT DISTINCT lower(trim(location_state)) AS place, date_trunc('month', opening_date) AS opened FROM datacenter_sites WHERE opening_date IS NOT NULL
),
means AS (
  SELECT o.place, o.opened,
    sum(cents) FILTER (p.place = o.place AND month < opened) / sum(n) FILTER (p.place = o.place AND month < opened) AS local_before,
    sum(cents) FILTER (p.place = o.place AND month > opened) / sum(n) FILTER (p.place = o.place AND month > opened) AS local_after,
    sum(cents) FILTER (p.place <> o.place AND month < opened) / sum(n) FILTER (p.place <> o.place AND month < opened) AS other_before,
    sum(cents) FILTER (p.place <> o.place AND month > opened) / sum(n) FILTER (p.place <> o.place AND month > opened) AS other_after
  FROM opening o JOIN price p ON p.month BETWEEN o.opened - INTERVAL 12 MONTH AND o.opened + INTERVAL 12 MONTH GROUP BY ALL
)
SELECT datacenter_id, location_state, opening_date, local_before, local_after, other_before, other_after,
  (local_after - local_before) - (other_after - other_before) AS impact_cents
FROM datacenter_sites d JOIN means m ON lower(trim(d.location_state)) = m.place AND date_trunc('month', d.opening_date) = m.opened
WHERE local_before IS NOT NULL AND local_after IS NOT NULL AND other_before IS NOT NULL AND other_after IS NOT NULL
"""
