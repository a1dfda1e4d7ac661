"""Warehouse maintenance: cascading deletes, clustered layout, revision
merges, landing audits and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.functions.casts import try_cast
from voltstar.functions.text import normal_text, nullify
from voltstar.operators.groups import connected_groups
from voltstar.operators.relations import bounded_broadcast, cascade_delete
from voltstar.plans.calendar import build_calendar, calendar_rows
from voltstar.plans.consumption import consumption_lines, number_consumption
from voltstar.plans.prices import number_prices, price_lines
from voltstar.session import scratch_path
from voltstar.sources.storage import grid_write
from voltstar.sources.tables import read_table
from voltstar.sources.versions import PartedTable, month_number

#: Landed lines that one task of an audit compares.
LINES_AT_ONCE = 250_000


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def cascade_delete_dates(spark: SparkSession, source_dir: str, first: str = "2024-01-01", last: str = "2024-12-31",
                         warehouse: str | None = None) -> DataFrame:
    """Delete calendar days ``first``..``last`` and every fact row on them.

    New versions are written children first (both facts), then the
    calendar, so no written version ever holds an orphan. Returns the rows
    that remain in both facts.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    calendar = build_calendar(spark)
    day = F.col("full_date")
    deleted = bounded_broadcast(calendar.where(day.between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
                                .select("date_id"), calendar_rows())
    facts = {"fact_electricity_prices": number_prices(price_lines(spark, source_dir)),
             "fact_energy_consumption": number_consumption(consumption_lines(spark, source_dir))}
    kept = {name: _write(df, f"{warehouse}/{name}") for name, df in cascade_delete(facts, deleted, ["date_id"]).items()}
    _write(calendar.join(deleted, "date_id", "left_anti"), f"{warehouse}/dim_date")
    prices = kept["fact_electricity_prices"].select(F.lit("fact_electricity_prices").alias("table_name"),
                                                    F.col("price_id").alias("row_id"), "date_id")
    usage = kept["fact_energy_consumption"].select(F.lit("fact_energy_consumption").alias("table_name"),
                                                   F.col("consumption_id").alias("row_id"), "date_id")
    return prices.unionByName(usage)


def cascade_delete_sites(spark: SparkSession, source_dir: str, condition: str = "capacity_mw < 0",
                         warehouse: str | None = None) -> DataFrame:
    """Delete facilities where ``condition`` is true (NULL keeps the row)
    and their consumption rows; the fact is written before the dimension.
    Returns the remaining facility and consumption rows."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    sites = read_table(spark, source_dir, "datacenter_sites")
    cond = F.expr(condition)
    deleted = sites.where(cond).select("datacenter_id")
    usage = number_consumption(consumption_lines(spark, source_dir))
    kept_usage = _write(cascade_delete({"c": usage}, deleted, ["datacenter_id"])["c"],
                        f"{warehouse}/fact_energy_consumption")
    kept_sites = _write(sites.where(~F.coalesce(cond, F.lit(False))), f"{warehouse}/dim_datacenters")
    return kept_sites.select(F.lit("dim_datacenters").alias("table_name"), F.col("datacenter_id").alias("row_id")) \
        .unionByName(kept_usage.select(F.lit("fact_energy_consumption").alias("table_name"),
                                       F.col("consumption_id").alias("row_id")))


def clustered_price_write(spark: SparkSession, source_dir: str, location: str | None = None,
                          files: int | None = None) -> DataFrame:
    """Write the price fact in files that each cover few dates and few regions,
    ordered by date_id and then region; read it back."""
    location = location or scratch_path(spark, "fact_electricity_prices")
    grid_write(number_prices(price_lines(spark, source_dir)), location, "date_id", "region", files)
    return spark.read.parquet(location)


REVISION_KEY = ["region", "utility_id", "date_id", "sector"]
REVISION_VALUES = ["price_per_kwh", "price_cents_per_kwh", "sales_mwh"]
REVISION_COLUMNS = REVISION_KEY + REVISION_VALUES + ["src_file", "src_line", "landed_at"]


def revision_rows(lines: DataFrame) -> DataFrame:
    """Loaded price lines as revision rows: key, values and line origin."""
    return lines.where(F.col("status") == "loaded").select(*REVISION_COLUMNS)


def merge_revisions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep, per key, the row with the latest landed_at, then the larger
    src_file, then the larger src_line (NULL keys equal each other).

    The pick is a max over structs, a partial-then-final aggregate: it does
    not depend on how rows are split into batches or ordered, and merging a
    batch twice changes nothing.
    """
    rows = batch.select(*REVISION_COLUMNS) if current is None else \
        current.select(*REVISION_COLUMNS).unionByName(batch.select(*REVISION_COLUMNS))
    latest = F.max(F.struct("landed_at", "src_file", "src_line", *REVISION_VALUES)).alias("_w")
    merged = rows.groupBy(*REVISION_KEY).agg(latest)
    return merged.select(*REVISION_KEY, *[F.col(f"_w.{c}").alias(c) for c in REVISION_VALUES],
                         "_w.src_file", "_w.src_line", "_w.landed_at")


def merge_price_revisions(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the folder's landed price lines into the current table of
    ``warehouse``, which starts empty. Only the months of those lines are
    rewritten, and a merge that stops halfway leaves the table as it was."""
    current = PartedTable(spark, f"{warehouse or scratch_path(spark, 'warehouse')}/current_prices", month_number(F.col("date_id")))
    batch = revision_rows(price_lines(spark, source_dir))
    current.merge(batch, merge_revisions)
    stored = current.read()
    return batch if stored is None else stored


def landing_audit(raw: DataFrame) -> DataFrame:
    """One row per file. The lines are dealt by file and line number into parts
    of about ``LINES_AT_ONCE``, so the memory of a task does not grow with the
    table, and every distinct count is a plain count of groups."""
    parts = raw.count() // LINES_AT_ONCE + 1
    deliveries = (raw.select("src_file", "src_line", "landed_at").repartition(parts, "src_file", "src_line")
                  .groupBy("src_file", "src_line", "landed_at").agg(F.count(F.lit(1)).alias("rows")))
    lines = deliveries.groupBy("src_file", "src_line").agg(F.sum("rows").alias("rows"), F.count("landed_at").alias("deliveries"))
    files = lines.groupBy("src_file").agg(
        F.sum("rows").alias("rows"), F.count("src_line").alias("distinct_lines"), F.max("src_line").alias("max_line"),
        (F.sum("rows") - F.sum(F.when(F.col("src_line").isNull(), 0).otherwise(F.col("deliveries")))).alias("repeated_rows"))
    landings = raw.select(F.col("src_file").alias("_file"), "landed_at").distinct().groupBy("_file").agg(
        F.count("landed_at").alias("landings"), F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    return files.join(landings, F.col("src_file").eqNullSafe(F.col("_file"))).select(
        "src_file", "landings", "rows", "distinct_lines", "max_line", "repeated_rows", "first_landed_at", "last_landed_at")


def landing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landings, lines and line numbers per landed price file."""
    return landing_audit(read_table(spark, source_dir, "price_rows"))


def late_lines(lines: DataFrame, limit_days: int = 90) -> DataFrame:
    dated = lines.where(F.col("parsed_date").isNotNull())
    data_month = F.trunc("parsed_date", "month")
    month_end = F.to_timestamp_ntz(F.add_months(data_month, 1))
    late = F.floor(F.expr("timestampdiff(SECOND, _month_end, landed_at)") / 86400).cast("int")
    staged = dated.select("src_file", "src_line", "landed_at", data_month.alias("data_month"),
                          month_end.alias("_month_end"))
    return staged.select("src_file", "src_line", "landed_at", "data_month", late.alias("days_late")) \
        .where(F.col("days_late") > limit_days)


def late_price_rows(spark: SparkSession, source_dir: str, limit_days: int = 90) -> DataFrame:
    """Price lines that landed more than ``limit_days`` after their month."""
    return late_lines(price_lines(spark, source_dir), limit_days)


SITE_IDENTITY = ["name", "company", "location_city", "location_state"]


def site_duplicates(sites: DataFrame) -> DataFrame:
    groups = (sites.groupBy(*[F.col(c).alias(f"_g_{c}") for c in SITE_IDENTITY])
              .agg(F.min("datacenter_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in SITE_IDENTITY]
    return sites.join(groups, cond).select("datacenter_id", "keep_id", "group_size")


def site_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities stored more than once, with the id to keep."""
    return site_duplicates(read_table(spark, source_dir, "datacenter_sites"))


def facility_groups(raw: DataFrame) -> DataFrame:
    """Landed facility lines grouped by transitive links: equal normal name
    and company, or equal normal company and coordinates at 3 decimals."""
    line_id = ["src_file", "src_line", "landed_at"]
    lines = raw.dropDuplicates(line_id)
    name = normal_text(nullify(F.col("name")))
    company = normal_text(nullify(F.col("company")))
    lat = F.round(try_cast(nullify(F.col("latitude")), "decimal(10,8)"), 3)
    lon = F.round(try_cast(nullify(F.col("longitude")), "decimal(11,8)"), 3)
    staged = lines.select(*line_id, name.alias("_name"), company.alias("_company"), lat.alias("_lat"), lon.alias("_lon"))
    by_name = F.when(F.col("_name").isNotNull() & F.col("_company").isNotNull(), F.struct("_name", "_company"))
    by_place = F.when(F.col("_company").isNotNull() & F.col("_lat").isNotNull() & F.col("_lon").isNotNull(),
                      F.struct("_company", "_lat", "_lon"))
    grouped = connected_groups(staged, line_id, F.struct("src_file", "src_line"), {"name": by_name, "place": by_place})
    return grouped.select(*line_id, F.col("group_label.src_file").alias("group_file"),
                          F.col("group_label.src_line").alias("group_line"))


def facility_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed facility lines grouped into the facilities they describe."""
    return facility_groups(read_table(spark, source_dir, "facility_rows"))


# ------------------------------------------------- reference SQL (DuckDB)

LANDING_FILE_AUDIT_SQL = """
SELECT src_file, CAST(count(DISTINCT landed_at) AS BIGINT) AS landings, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT src_line) AS BIGINT) AS distinct_lines, max(src_line) AS max_line,
  CAST(count(*) - count(DISTINCT (src_line, landed_at)) AS BIGINT) AS repeated_rows,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM price_rows GROUP BY src_file
"""

SITE_DUPLICATE_GROUPS_SQL = """
WITH g AS (
  SELECT name, company, location_city, location_state, min(datacenter_id) AS keep_id, CAST(count(*) AS BIGINT) AS group_size
  FROM datacenter_sites GROUP BY ALL HAVING count(*) >= 2
)
SELECT s.datacenter_id, g.keep_id, g.group_size FROM datacenter_sites s JOIN g
  ON s.name IS NOT DISTINCT FROM g.name AND s.company IS NOT DISTINCT FROM g.company
  AND s.location_city IS NOT DISTINCT FROM g.location_city AND s.location_state IS NOT DISTINCT FROM g.location_state
"""


def _late_sql() -> str:
    from voltstar.plans.prices import PRICE_LINES_CTE
    return PRICE_LINES_CTE + """,
l AS (
  SELECT src_file, src_line, landed_at, CAST(date_trunc('month', parsed_date) AS DATE) AS data_month,
    CAST(date_trunc('month', parsed_date) + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end
  FROM price_lines WHERE parsed_date IS NOT NULL
)
SELECT src_file, src_line, landed_at, data_month,
  CAST(floor((epoch(landed_at) - epoch(month_end)) / 86400) AS INTEGER) AS days_late
FROM l WHERE floor((epoch(landed_at) - epoch(month_end)) / 86400) > 90
"""


LATE_PRICE_ROWS_SQL = _late_sql()


def _merge_sql() -> str:
    from voltstar.plans.prices import PRICE_LINES_CTE
    return PRICE_LINES_CTE + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY region, utility_id, date_id, sector
    ORDER BY landed_at DESC, src_file DESC, src_line DESC) AS rn
  FROM price_fact
)
SELECT region, utility_id, date_id, sector, price_per_kwh, price_cents_per_kwh, sales_mwh, src_file, src_line, landed_at
FROM r WHERE rn = 1
"""


MERGE_PRICE_REVISIONS_SQL = _merge_sql()


def _cascade_dates_sql() -> str:
    from voltstar.plans.prices import PRICE_LINES_CTE
    from voltstar.plans.consumption import CONSUMPTION_LINES_CTE
    cons = CONSUMPTION_LINES_CTE.strip()[len("WITH"):].replace("calendar AS (", "calendar2 AS (", 1)
    cons = cons.replace("JOIN calendar c", "JOIN calendar2 c")
    return PRICE_LINES_CTE + "," + cons + """
SELECT 'fact_electricity_prices' AS table_name, price_id AS row_id, date_id FROM price_fact
WHERE date_id NOT IN (SELECT date_id FROM calendar WHERE full_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
UNION ALL
SELECT 'fact_energy_consumption', consumption_id, date_id FROM cons_fact
WHERE date_id NOT IN (SELECT date_id FROM calendar WHERE full_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
"""


CASCADE_DELETE_DATES_SQL = _cascade_dates_sql()


def _cascade_sites_sql() -> str:
    from voltstar.plans.consumption import CONSUMPTION_LINES_CTE
    return CONSUMPTION_LINES_CTE + """
SELECT 'dim_datacenters' AS table_name, datacenter_id AS row_id FROM datacenter_sites WHERE NOT coalesce(capacity_mw < 0, FALSE)
UNION ALL
SELECT 'fact_energy_consumption', consumption_id FROM cons_fact
WHERE datacenter_id NOT IN (SELECT datacenter_id FROM datacenter_sites WHERE capacity_mw < 0)
"""


CASCADE_DELETE_SITES_SQL = _cascade_sites_sql()


def _clustered_sql() -> str:
    from voltstar.plans.prices import LOAD_PRICES_SQL
    return LOAD_PRICES_SQL


CLUSTERED_PRICE_WRITE_SQL = _clustered_sql()
