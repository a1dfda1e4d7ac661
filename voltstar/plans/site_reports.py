"""Reporting tables over facilities and their energy readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.operators.relations import bounded_broadcast
from voltstar.operators.series import top_n_per_group
from voltstar.plans.calendar import build_calendar, calendar_rows
from voltstar.plans.consumption import accepted_consumption, consumption_lines, number_consumption
from voltstar.sources.tables import read_table

SITE_COLUMNS = ["name", "company", "location_state", "is_ai_focused", "capacity_mw"]


def _with_days(fact: DataFrame) -> DataFrame:
    calendar = build_calendar(fact.sparkSession).select("date_id", "full_date", "year", "month", "is_weekend")
    return fact.join(bounded_broadcast(calendar, calendar_rows()), "date_id")


def usage_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid readings with calendar attributes, of unknown facilities too.

    One facility can hold a third of all readings. So reports reduce these
    rows to one per facility and period, which combines them where they are
    read, and only then look the facilities up.
    """
    return _with_days(accepted_consumption(consumption_lines(spark, source_dir, check_sites=False)))


def stored_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "datacenter_sites")


def of_sites(totals: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows whose facility is stored."""
    return totals.join(sites.select("datacenter_id"), "datacenter_id", "left_semi")


def consumption_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consumption fact with facility and calendar attributes."""
    fact = number_consumption(consumption_lines(spark, source_dir))
    return _with_days(fact.join(stored_sites(spark, source_dir).select("datacenter_id", *SITE_COLUMNS), "datacenter_id")).select(
        "consumption_id", "datacenter_id", "energy_consumed_mwh", "renewable_energy_mwh", "pue_ratio",
        *SITE_COLUMNS, "full_date", "year", "month", "is_weekend")


def _sum25(c: str):
    return F.sum(c).cast("decimal(25,2)")


def monthly_by_site(usage: DataFrame) -> DataFrame:
    both = F.col("energy_consumed_mwh").isNotNull() & F.col("renewable_energy_mwh").isNotNull()
    grouped = usage.groupBy("datacenter_id", "year", "month").agg(
        F.count(F.lit(1)).alias("days"),
        _sum25("energy_consumed_mwh").alias("energy_mwh"),
        _sum25("renewable_energy_mwh").alias("renewable_mwh"),
        F.sum(F.when(both, F.col("renewable_energy_mwh"))).alias("_ren"),
        F.sum(F.when(both, F.col("energy_consumed_mwh"))).alias("_en"),
        F.avg(F.col("pue_ratio").cast("double")).alias("avg_pue"))
    share = F.when(F.col("_en") != 0, F.col("_ren").cast("double") / F.col("_en").cast("double"))
    return grouped.select("datacenter_id", "year", "month", "days", "energy_mwh", "renewable_mwh",
                          share.alias("renewable_share"), "avg_pue")


def consumption_monthly_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly energy, renewable share and mean PUE per facility."""
    return of_sites(monthly_by_site(usage_days(spark, source_dir)), stored_sites(spark, source_dir))


def energy_share(usage: DataFrame, sites: DataFrame) -> DataFrame:
    by_site = usage.groupBy("datacenter_id", "year").agg(F.sum("energy_consumed_mwh").alias("energy_consumed_mwh"))
    yearly = (by_site.join(sites.select("datacenter_id", "company"), "datacenter_id").groupBy("company", "year").agg(_sum25("energy_consumed_mwh").alias("energy_mwh"))
              .where(F.col("energy_mwh").isNotNull()))
    totals = yearly.groupBy(F.col("year").alias("_y")).agg(F.sum("energy_mwh").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("energy_mwh").cast("double") / F.col("_total").cast("double"))
    return yearly.join(totals, F.col("year") == F.col("_y")).select("company", "year", "energy_mwh", share.alias("share"))


def company_energy_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each company's yearly energy and its share of that year's total."""
    return energy_share(usage_days(spark, source_dir), stored_sites(spark, source_dir))


def energy_cost(usage: DataFrame, sites: DataFrame, prices: DataFrame, sector: str = "commercial") -> DataFrame:
    monthly = (usage.groupBy("datacenter_id", "year", "month").agg(_sum25("energy_consumed_mwh").alias("energy_mwh"))
               .join(sites.select("datacenter_id", "location_state"), "datacenter_id"))
    rates = (prices.where(F.lower(F.trim("sector")) == sector)
             .groupBy(F.col("region").alias("_region"), F.col("year").alias("_year"), F.col("month").alias("_month"))
             .agg(F.avg(F.col("price_cents_per_kwh").cast("double")).alias("avg_price_cents")))
    joined = monthly.join(rates, (F.col("location_state") == F.col("_region")) & (F.col("year") == F.col("_year"))
                          & (F.col("month") == F.col("_month")), "left")
    cost = F.col("energy_mwh").cast("double") * 1000 * F.col("avg_price_cents") / 100
    return joined.select("datacenter_id", "year", "month", "location_state", "energy_mwh", "avg_price_cents",
                         cost.alias("cost_usd"))


def site_energy_cost(spark: SparkSession, source_dir: str, sector: str = "commercial") -> DataFrame:
    """Monthly electricity cost per facility at its state's mean price."""
    from voltstar.plans.price_reports import price_view
    return energy_cost(usage_days(spark, source_dir), stored_sites(spark, source_dir), price_view(spark, source_dir), sector)


def capacity_subsidy(sites: DataFrame, subsidies: DataFrame) -> DataFrame:
    per_state = sites.groupBy("location_state").agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("capacity_mw").cast("decimal(20,2)").alias("capacity_mw"),
        F.count_if(F.col("is_ai_focused")).alias("ai_facilities"))
    sub = subsidies.select(F.col("state").alias("_state"), "annual_subsidy_millions")
    joined = per_state.join(sub, F.col("location_state") == F.col("_state"), "left")
    per_mw = F.when(F.col("capacity_mw") > 0,
                    F.col("annual_subsidy_millions").cast("double") / F.col("capacity_mw").cast("double"))
    return joined.select("location_state", "facilities", "capacity_mw", "ai_facilities",
                         "annual_subsidy_millions", per_mw.alias("subsidy_per_mw"))


def state_capacity_subsidy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities, capacity and AI facilities per state beside its subsidy."""
    return capacity_subsidy(read_table(spark, source_dir, "datacenter_sites"),
                            read_table(spark, source_dir, "subsidy_states"))


def weekday_weekend_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily energy per facility on weekdays and on weekends."""
    usage = usage_days(spark, source_dir).groupBy("datacenter_id", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.col("energy_consumed_mwh").cast("double")).alias("avg_energy_mwh"))
    return of_sites(usage, stored_sites(spark, source_dir))


def top_sites(usage: DataFrame, sites: DataFrame, n: int = 10) -> DataFrame:
    yearly = (usage.groupBy("year", "datacenter_id").agg(_sum25("energy_consumed_mwh").alias("energy_mwh"))
              .where(F.col("energy_mwh").isNotNull()))
    ranked = top_n_per_group(of_sites(yearly, sites), ["year"], [F.desc("energy_mwh"), F.asc("datacenter_id")], n,
                             spread="datacenter_id")
    return ranked.select("year", "rank", "datacenter_id", "energy_mwh")


def top_sites_by_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each year, the ten facilities that used the most energy."""
    return top_sites(usage_days(spark, source_dir), stored_sites(spark, source_dir))


def gaps_in_readings(readings: DataFrame) -> DataFrame:
    days = (readings.where(F.col("datacenter_id").isNotNull())
            .select("datacenter_id", F.to_date("reading_ts").alias("day")).distinct())
    w = Window.partitionBy("datacenter_id").orderBy("day")
    spans = days.withColumn("_next", F.lead("day").over(w)).where(F.datediff("_next", "day") > 1)
    return spans.select("datacenter_id", F.date_add("day", 1).alias("gap_start"),
                        F.date_sub("_next", 1).alias("gap_end"),
                        (F.datediff("_next", "day") - 1).cast("int").alias("gap_days"))


def reading_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days with no reading inside each facility's reporting span."""
    return gaps_in_readings(read_table(spark, source_dir, "energy_readings"))


def grid_cells(sites: DataFrame) -> DataFrame:
    placed = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return placed.groupBy(F.floor("latitude").cast("int").alias("lat_cell"),
                          F.floor("longitude").cast("int").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("capacity_mw").cast("decimal(20,2)").alias("capacity_mw"),
        F.count_if(F.col("is_ai_focused")).alias("ai_facilities"))


def capacity_grid_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility counts and capacity per one-degree latitude/longitude cell."""
    return grid_cells(read_table(spark, source_dir, "datacenter_sites"))


def measured_against_outlook(usage: DataFrame, sites: DataFrame, outlook: DataFrame) -> DataFrame:
    by_site = usage.groupBy("datacenter_id", "year").agg(F.sum("energy_consumed_mwh").alias("energy_consumed_mwh"))
    measured = of_sites(by_site, sites).groupBy("year").agg((F.sum("energy_consumed_mwh").cast("double") / 1_000_000).alias("measured_twh"))
    out = outlook.select(F.col("year").alias("_year"), F.col("us_dc_consumption_twh").alias("outlook_twh"), "data_type")
    joined = measured.join(out, F.col("year") == F.col("_year"), "full_outer")
    coverage = F.when(F.col("outlook_twh") != 0, F.col("measured_twh") / F.col("outlook_twh").cast("double"))
    return joined.select(F.coalesce("year", "_year").alias("year"), "measured_twh", "outlook_twh", "data_type",
                         coverage.alias("coverage"))


def measured_vs_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measured facility energy per year against the national outlook."""
    return measured_against_outlook(usage_days(spark, source_dir), stored_sites(spark, source_dir),
                                    read_table(spark, source_dir, "outlook_consumption"))


def renewable_gap(usage: DataFrame, sites: DataFrame) -> DataFrame:
    """Per facility and year: metered days, the declared renewable
    percentage and the metered one (renewable over consumed energy, over
    days reporting both), and metered minus declared.

    The readings are reduced to one row per facility and year before the
    facility attributes join, so the join never sees raw readings.
    """
    both = F.col("energy_consumed_mwh").isNotNull() & F.col("renewable_energy_mwh").isNotNull()
    yearly = usage.groupBy("datacenter_id", "year").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.when(both, F.col("renewable_energy_mwh"))).alias("_ren"),
        F.sum(F.when(both, F.col("energy_consumed_mwh"))).alias("_en"))
    measured = F.when(F.col("_en") != 0, F.col("_ren").cast("double") / F.col("_en").cast("double") * 100)
    declared = sites.select("datacenter_id", F.col("renewable_energy_pct").alias("declared_pct"))
    joined = yearly.join(declared, "datacenter_id").withColumn("measured_pct", measured)
    return joined.select("datacenter_id", "year", "days", "declared_pct", "measured_pct",
                         (F.col("measured_pct") - F.col("declared_pct").cast("double")).alias("gap_pct"))


def site_renewable_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each facility's declared renewable share against the share its meter
    readings report, per year."""
    return renewable_gap(usage_days(spark, source_dir), stored_sites(spark, source_dir))


# ------------------------------------------------- reference SQL (DuckDB)

def _with_view(body: str) -> str:
    from voltstar.plans.consumption import CONSUMPTION_LINES_CTE
    return CONSUMPTION_LINES_CTE + """,
cons_view AS (
  SELECT f.*, s.name, s.company, s.location_state, s.is_ai_focused, s.capacity_mw, c.full_date,
    CAST(year(c.full_date) AS INTEGER) AS year, CAST(month(c.full_date) AS INTEGER) AS month,
    isodow(c.full_date) IN (6, 7) AS is_weekend
  FROM cons_fact f JOIN datacenter_sites s USING (datacenter_id) JOIN calendar c USING (date_id)
)
""" + body


CONSUMPTION_STAR_VIEW_SQL = _with_view("""
SELECT consumption_id, datacenter_id, energy_consumed_mwh, renewable_energy_mwh, pue_ratio, name, company,
  location_state, is_ai_focused, capacity_mw, full_date, year, month, is_weekend FROM cons_view
""")

CONSUMPTION_MONTHLY_BY_SITE_SQL = _with_view("""
SELECT datacenter_id, year, month, CAST(count(*) AS BIGINT) AS days,
  CAST(sum(energy_consumed_mwh) AS DECIMAL(25,2)) AS energy_mwh,
  CAST(sum(renewable_energy_mwh) AS DECIMAL(25,2)) AS renewable_mwh,
  CASE WHEN sum(energy_consumed_mwh) FILTER (WHERE renewable_energy_mwh IS NOT NULL) <> 0 THEN
    CAST(sum(renewable_energy_mwh) FILTER (WHERE energy_consumed_mwh IS NOT NULL) AS DOUBLE)
    / CAST(sum(energy_consumed_mwh) FILTER (WHERE renewable_energy_mwh IS NOT NULL) AS DOUBLE) END AS renewable_share,
  avg(CAST(pue_ratio AS DOUBLE)) AS avg_pue
FROM cons_view GROUP BY datacenter_id, year, month
""")

COMPANY_ENERGY_SHARE_SQL = _with_view("""
, y AS (
  SELECT company, year, CAST(sum(energy_consumed_mwh) AS DECIMAL(25,2)) AS energy_mwh FROM cons_view
  GROUP BY company, year HAVING count(energy_consumed_mwh) > 0
)
SELECT company, year, energy_mwh,
  CASE WHEN sum(energy_mwh) OVER (PARTITION BY year) <> 0
    THEN CAST(energy_mwh AS DOUBLE) / CAST(sum(energy_mwh) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM y
""")

STATE_CAPACITY_SUBSIDY_SQL = """
SELECT d.location_state, CAST(count(*) AS BIGINT) AS facilities, CAST(sum(d.capacity_mw) AS DECIMAL(20,2)) AS capacity_mw,
  CAST(count(*) FILTER (WHERE d.is_ai_focused) AS BIGINT) AS ai_facilities,
  any_value(s.annual_subsidy_millions) AS annual_subsidy_millions,
  CASE WHEN sum(d.capacity_mw) > 0 THEN CAST(any_value(s.annual_subsidy_millions) AS DOUBLE) / CAST(sum(d.capacity_mw) AS DOUBLE) END AS subsidy_per_mw
FROM datacenter_sites d LEFT JOIN subsidy_states s ON s.state = d.location_state
GROUP BY d.location_state
"""

WEEKDAY_WEEKEND_USAGE_SQL = _with_view("""
SELECT datacenter_id, is_weekend, CAST(count(*) AS BIGINT) AS days, avg(CAST(energy_consumed_mwh AS DOUBLE)) AS avg_energy_mwh
FROM cons_view GROUP BY datacenter_id, is_weekend
""")

TOP_SITES_BY_ENERGY_SQL = _with_view("""
, y AS (
  SELECT year, datacenter_id, CAST(sum(energy_consumed_mwh) AS DECIMAL(25,2)) AS energy_mwh FROM cons_view
  GROUP BY year, datacenter_id HAVING count(energy_consumed_mwh) > 0
), r AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY energy_mwh DESC, datacenter_id) AS INTEGER) AS rank,
    datacenter_id, energy_mwh FROM y
)
SELECT * FROM r WHERE rank <= 10
""")

READING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT datacenter_id, CAST(reading_ts AS DATE) AS day FROM energy_readings WHERE datacenter_id IS NOT NULL),
n AS (SELECT datacenter_id, day, lead(day) OVER (PARTITION BY datacenter_id ORDER BY day) AS nxt FROM d)
SELECT datacenter_id, CAST(day + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end, CAST(nxt - day - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt - day > 1
"""

CAPACITY_GRID_CELLS_SQL = """
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
  CAST(count(*) AS BIGINT) AS facilities, CAST(sum(capacity_mw) AS DECIMAL(20,2)) AS capacity_mw,
  CAST(count(*) FILTER (WHERE is_ai_focused) AS BIGINT) AS ai_facilities
FROM datacenter_sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""

MEASURED_VS_OUTLOOK_SQL = _with_view("""
, m AS (SELECT year, CAST(sum(energy_consumed_mwh) AS DOUBLE) / 1000000 AS measured_twh FROM cons_view GROUP BY year)
SELECT coalesce(m.year, o.year) AS year, m.measured_twh, o.us_dc_consumption_twh AS outlook_twh, o.data_type,
  CASE WHEN o.us_dc_consumption_twh <> 0 THEN m.measured_twh / CAST(o.us_dc_consumption_twh AS DOUBLE) END AS coverage
FROM m FULL OUTER JOIN outlook_consumption o ON m.year = o.year
""")


def _site_cost_sql() -> str:
    from voltstar.plans.prices import PRICE_LINES_CTE
    from voltstar.plans.consumption import CONSUMPTION_LINES_CTE
    cons = CONSUMPTION_LINES_CTE.strip()[len("WITH"):].replace("calendar AS (", "calendar2 AS (", 1)
    cons = cons.replace("JOIN calendar c", "JOIN calendar2 c")
    return PRICE_LINES_CTE + "," + cons + """,
cons_view AS (
  SELECT f.*, s.location_state, CAST(year(c.full_date) AS INTEGER) AS year, CAST(month(c.full_date) AS INTEGER) AS month
  FROM cons_fact f JOIN datacenter_sites s USING (datacenter_id) JOIN calendar c USING (date_id)
), m AS (
  SELECT datacenter_id, year, month, any_value(location_state) AS location_state,
    CAST(sum(energy_consumed_mwh) AS DECIMAL(25,2)) AS energy_mwh FROM cons_view GROUP BY datacenter_id, year, month
), r AS (
  SELECT region, year, month, avg(CAST(price_cents_per_kwh AS DOUBLE)) AS avg_price_cents FROM price_view
  WHERE lower(trim(sector)) = 'commercial' GROUP BY region, year, month
)
SELECT m.datacenter_id, m.year, m.month, m.location_state, m.energy_mwh, r.avg_price_cents,
  CAST(m.energy_mwh AS DOUBLE) * 1000 * r.avg_price_cents / 100 AS cost_usd
FROM m LEFT JOIN r ON r.region = m.location_state AND r.year = m.year AND r.month = m.month
"""


SITE_ENERGY_COST_SQL = _site_cost_sql()

SITE_RENEWABLE_GAP_SQL = _with_view("""
, y AS (
  SELECT datacenter_id, year, CAST(count(*) AS BIGINT) AS days,
    sum(renewable_energy_mwh) FILTER (WHERE energy_consumed_mwh IS NOT NULL AND renewable_energy_mwh IS NOT NULL) AS ren,
    sum(energy_consumed_mwh) FILTER (WHERE energy_consumed_mwh IS NOT NULL AND renewable_energy_mwh IS NOT NULL) AS en
  FROM cons_view GROUP BY datacenter_id, year
), m AS (
  SELECT y.datacenter_id, y.year, y.days, s.renewable_energy_pct AS declared_pct,
    CASE WHEN en <> 0 THEN CAST(ren AS DOUBLE) / CAST(en AS DOUBLE) * 100 END AS measured_pct
  FROM y JOIN datacenter_sites s USING (datacenter_id)
)
SELECT datacenter_id, year, days, declared_pct, measured_pct, measured_pct - CAST(declared_pct AS DOUBLE) AS gap_pct FROM m
""")
