"""The facility load: landed datacenter CSV lines to the facility dimension.

Renames ``city``, ``state`` and ``renewable_pct`` to the dimension's names,
turns missing tokens into NULL, conforms every column to its declared type
and rules, maps the AI flag (true/false in any case, else NULL), stamps one
load time and numbers accepted lines after the stored maximum key in
(landed_at, src_file, src_line) order. Copies of a line load again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.functions.dates import timestamp_literal
from voltstar.operators.contracts import conform
from voltstar.operators.keys import next_key, number_frozen, ordered_freeze
from voltstar.operators.warehouse import DIM_DATACENTERS
from voltstar.plans.prices import LoadResult, RejectedRows
from voltstar.sources.publish import complete_loads, fingerprint, publish
from voltstar.sources.storage import align_to, path_exists
from voltstar.sources.tables import read_landed, read_table

LINE_KEY = ["landed_at", "src_file", "src_line"]
RENAMES = {"city": "location_city", "state": "location_state", "renewable_pct": "renewable_energy_pct"}
DIM_COLUMNS = DIM_DATACENTERS.names


def classify_facility_lines(raw: DataFrame) -> DataFrame:
    """Every landed line with conformed dimension columns (no key and no load
    time yet), its sorted ``reasons`` and ``status`` loaded or rejected."""
    renamed = raw.withColumnsRenamed(RENAMES)
    conformed = conform(renamed, DIM_DATACENTERS, text_input=True,
                        exclude=("datacenter_id", "last_updated"), keep=tuple(LINE_KEY))
    status = F.when(F.size("reasons") > 0, F.lit("rejected")).otherwise(F.lit("loaded"))
    return conformed.withColumn("status", status)


def _finish(numbered: DataFrame, as_of) -> DataFrame:
    return numbered.withColumn("last_updated", timestamp_literal(as_of)).select(*DIM_COLUMNS)


def facility_rejections(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("status") == "rejected").select("src_file", "src_line", "landed_at", "reasons")


def facility_audit(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("input_rows"),
                     F.count_if(F.col("status") == "loaded").alias("loaded"),
                     F.count_if(F.col("status") == "rejected").alias("rejected"))


def latest_landing(raw: DataFrame):
    """The newest landing time of a batch: a reproducible load time."""
    return raw.agg(F.max("landed_at").alias("t")).first()["t"]


def load_facility_lines(lines: DataFrame, stored: DataFrame | None, table_path: str, quarantine_path: str,
                        as_of: datetime | None = None, on_violation: str = "quarantine",
                        start: int | None = None, first_rows: DataFrame | None = None,
                        completed: dict[str, int] | None = None) -> LoadResult:
    """Append accepted lines to the facility dimension at ``table_path``.

    Keys continue after the largest key of ``stored`` (the rows already in
    the dimension) unless ``start`` is given. ``as_of`` defaults to the time captured once at the
    start of the load. ``first_rows``, if given, start the table before the
    new rows. A strict load writes nothing if any line is rejected. A load
    that stopped halfway can be repeated: no row is lost or doubled. If the
    caller has already completed stopped loads, it passes them as ``completed``.
    """
    as_of = as_of or datetime.now()
    frozen = ordered_freeze(lines, LINE_KEY)
    audit = facility_audit(frozen).first().asDict()
    if on_violation == "fail" and audit["rejected"]:
        raise RejectedRows(f"{audit['rejected']} facility lines break the dimension's rules")
    batch = fingerprint(frozen, *LINE_KEY, "status")
    completed = {**complete_loads(frozen.sparkSession, table_path), **(completed or {})}
    if batch in completed:
        return LoadResult(table_path, quarantine_path, audit, completed[batch], frozen)
    if start is None:
        start = next_key(stored, "datacenter_id") if stored is not None else 1
    rows = _finish(number_frozen(frozen.where(F.col("status") == "loaded"), "datacenter_id", start), as_of)
    parts = [] if first_rows is None else [(table_path, align_to(first_rows.select(*DIM_COLUMNS), DIM_DATACENTERS))]
    publish(frozen.sparkSession, table_path, [*parts, (table_path, align_to(rows, DIM_DATACENTERS)),
                                              (quarantine_path, facility_rejections(frozen))], batch, start)
    return LoadResult(table_path, quarantine_path, audit, start, frozen)


def facility_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify_facility_lines(read_landed(spark, source_dir, "facility_rows"))


# ---------------------------------------------------------------- jobs

def load_facilities(spark: SparkSession, source_dir: str, as_of: datetime | None = None,
                    warehouse: str | None = None, on_violation: str = "quarantine") -> DataFrame:
    """Append the folder's landed facility lines after its stored sites.

    The dimension in ``warehouse`` starts as a copy of the stored sites; the
    accepted lines are appended with keys after the stored maximum and the
    appended rows are returned as written. The load time defaults to the
    newest landing time, so a rerun stamps the same value.
    """
    from voltstar.session import scratch_path
    warehouse = warehouse or scratch_path(spark, "warehouse")
    result = append_facilities(read_landed(spark, source_dir, "facility_rows"), read_table(spark, source_dir, "datacenter_sites"),
                               warehouse, as_of, on_violation)
    return spark.read.parquet(result.table_path).where(F.col("datacenter_id") >= result.first_key)


def append_facilities(raw: DataFrame, sites: DataFrame, warehouse: str, as_of: datetime | None = None,
                      on_violation: str = "quarantine") -> LoadResult:
    """Append landed lines to the facility dimension of ``warehouse``, which
    starts as a copy of ``sites``."""
    spark, table_path = raw.sparkSession, f"{warehouse}/dim_datacenters"
    completed = complete_loads(spark, table_path)
    started = path_exists(spark, table_path)
    return load_facility_lines(classify_facility_lines(raw), spark.read.parquet(table_path) if started else sites, table_path,
                               f"{warehouse}/facility_quarantine", as_of or latest_landing(raw), on_violation,
                               first_rows=None if started else sites, completed=completed)


def facility_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed facility lines the load rejects, with every rule each breaks."""
    return facility_rejections(facility_lines(spark, source_dir))


def facility_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One audit row for a facility load: lines read, loaded and rejected."""
    return facility_audit(facility_lines(spark, source_dir))


def facility_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities, distinct companies and distinct states of the stored sites."""
    from voltstar.operators.summaries import facility_summary_of
    return facility_summary_of(read_table(spark, source_dir, "datacenter_sites"))


# ------------------------------------------------- reference SQL (DuckDB)

def _nullify_sql(c: str) -> str:
    from voltstar.plans.prices import MISSING_LIST_SQL
    return f"CASE WHEN {c} IN {MISSING_LIST_SQL} THEN NULL ELSE {c} END"


def _date_sql(c: str) -> str:
    return f"""CASE
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({c} AS DATE)
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}') THEN TRY_CAST({c} || '-01' AS DATE)
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') THEN TRY_CAST(substr({c}, 1, 10) AS DATE)
      WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
        THEN TRY_CAST(substr({c}, 7, 4) || '-' || substr({c}, 1, 2) || '-' || substr({c}, 4, 2) AS DATE)
    END"""


# Classified facility lines over the landed ``facility_rows`` view.
FACILITY_LINES_CTE = f"""
WITH fac_src AS (
  SELECT src_file, src_line, landed_at,
    {_nullify_sql('name')} AS name, {_nullify_sql('company')} AS company,
    {_nullify_sql('city')} AS city, {_nullify_sql('state')} AS state,
    {_nullify_sql('latitude')} AS t_lat, {_nullify_sql('longitude')} AS t_lon,
    {_nullify_sql('capacity_mw')} AS t_cap, {_nullify_sql('renewable_pct')} AS t_ren,
    {_nullify_sql('opening_date')} AS t_open, {_nullify_sql('is_ai_focused')} AS t_ai
  FROM facility_rows
),
fac_parsed AS (
  SELECT *, TRY_CAST(t_lat AS DECIMAL(10,8)) AS lat, TRY_CAST(t_lon AS DECIMAL(11,8)) AS lon,
    TRY_CAST(t_cap AS DECIMAL(10,2)) AS cap, TRY_CAST(t_ren AS DECIMAL(5,2)) AS ren,
    {_date_sql('t_open')} AS opening,
    CASE lower(t_ai) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS ai
  FROM fac_src
),
fac_lines AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN name IS NULL THEN 'name_missing' END,
    CASE WHEN length(rtrim(name)) > 255 THEN 'name_too_long' END,
    CASE WHEN company IS NULL THEN 'company_missing' END,
    CASE WHEN length(rtrim(company)) > 100 THEN 'company_too_long' END,
    CASE WHEN length(rtrim(city)) > 100 THEN 'city_too_long' END,
    CASE WHEN state IS NULL THEN 'state_missing' END,
    CASE WHEN length(rtrim(state)) > 2 THEN 'state_too_long' END,
    CASE WHEN t_lat IS NOT NULL AND lat IS NULL THEN 'latitude_invalid' END,
    CASE WHEN lat < 24 OR lat > 71 THEN 'latitude_out_of_range' END,
    CASE WHEN t_lon IS NOT NULL AND lon IS NULL THEN 'longitude_invalid' END,
    CASE WHEN lon < -180 OR lon > -66 THEN 'longitude_out_of_range' END,
    CASE WHEN t_cap IS NOT NULL AND cap IS NULL THEN 'capacity_invalid' END,
    CASE WHEN cap < 0 THEN 'capacity_negative' END,
    CASE WHEN t_ren IS NOT NULL AND ren IS NULL THEN 'renewable_invalid' END,
    CASE WHEN ren < 0 OR ren > 100 THEN 'renewable_out_of_range' END,
    CASE WHEN t_open IS NOT NULL AND opening IS NULL THEN 'opening_date_unparseable' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM fac_parsed
),
fac_loaded AS (
  SELECT CAST((SELECT coalesce(max(datacenter_id), 0) FROM datacenter_sites)
      + row_number() OVER (ORDER BY landed_at, src_file, src_line) AS BIGINT) AS datacenter_id,
    name, company, city AS location_city, rpad(rtrim(state), 2, ' ') AS location_state,
    lat AS latitude, lon AS longitude, cap AS capacity_mw, ai AS is_ai_focused,
    opening AS opening_date, ren AS renewable_energy_pct,
    (SELECT max(landed_at) FROM facility_rows) AS last_updated
  FROM fac_lines WHERE len(reasons) = 0
)
"""

LOAD_FACILITIES_SQL = FACILITY_LINES_CTE + "SELECT * FROM fac_loaded"

FACILITY_QUARANTINE_SQL = FACILITY_LINES_CTE + """
SELECT src_file, src_line, landed_at, reasons FROM fac_lines WHERE len(reasons) > 0
"""

FACILITY_LOAD_AUDIT_SQL = FACILITY_LINES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS input_rows,
  CAST(count(*) FILTER (WHERE len(reasons) = 0) AS BIGINT) AS loaded,
  CAST(count(*) FILTER (WHERE len(reasons) > 0) AS BIGINT) AS rejected
FROM fac_lines
"""

FACILITY_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS facilities, CAST(count(DISTINCT company) AS BIGINT) AS companies,
  CAST(count(DISTINCT location_state) AS BIGINT) AS states
FROM datacenter_sites
"""
