"""The consumption load: daily facility meter readings to the energy fact.

Resent copies of a reading (same ``reading_id``) load once. A reading whose
timestamp is not midnight of a calendar day is unmatched and dropped before
any rule. Doubles convert to their declared decimals at their shortest
decimal text, rounding half away from zero; NaN counts as missing. The
facility must exist in the facility dimension. Accepted readings get
``consumption_id`` 1..n in ``reading_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.operators.contracts import add_reason, conform
from voltstar.operators.keys import next_key, number_frozen, ordered_freeze
from voltstar.operators.relations import date_key_lookup
from voltstar.operators.warehouse import FACT_ENERGY_CONSUMPTION
from voltstar.plans.calendar import DEFAULT_END, DEFAULT_START, build_calendar, calendar_rows
from voltstar.plans.prices import LoadResult, RejectedRows
from voltstar.sources.publish import complete_loads, fingerprint, publish
from voltstar.sources.storage import align_to, path_exists
from voltstar.sources.tables import read_table, spread

FACT_COLUMNS = FACT_ENERGY_CONSUMPTION.names


def classify_readings(readings: DataFrame, sites: DataFrame | None, calendar: DataFrame,
                      calendar_bound: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct reading with conformed fact columns (no key),
    ``reasons`` and ``status`` (loaded, unmatched or rejected). Without
    ``sites`` the facility is not checked. ``keep`` names further columns of
    ``readings`` to carry along."""
    # A resent reading repeats the whole row, so whole-row distinct keeps
    # each reading_id once. It plans as a hash aggregate with no buffer,
    # where keeping one row per reading_id would need a sort-based one.
    distinct = readings.distinct()
    looked = date_key_lookup(distinct, calendar, "reading_ts", calendar_rows=calendar_bound)
    if sites is None:
        joined = looked.withColumn("_known", F.lit(True))
    else:
        known = sites.select("datacenter_id").distinct().withColumn("_known", F.lit(True))
        joined = looked.join(known, "datacenter_id", "left")
    conformed = conform(joined, FACT_ENERGY_CONSUMPTION, exclude=("consumption_id",),
                        keep=("reading_id", *keep, "_known"))
    flagged = conformed.withColumn(
        "_unknown", F.col("datacenter_id").isNotNull() & F.col("_known").isNull())
    with_reasons = add_reason(flagged, "_unknown", "datacenter_unknown").drop("_known")
    status = (F.when(F.col("date_id").isNull(), F.lit("unmatched"))
              .when(F.size("reasons") > 0, F.lit("rejected"))
              .otherwise(F.lit("loaded")))
    reasons = F.when(F.col("date_id").isNull(), F.array().cast("array<string>")).otherwise(F.col("reasons"))
    return with_reasons.withColumn("status", status).withColumn("reasons", reasons)


def consumption_lines(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                      check_sites: bool = True) -> DataFrame:
    calendar = build_calendar(spark, start, end)
    return classify_readings(spread(read_table(spark, source_dir, "energy_readings"), "reading_id"),
                             read_table(spark, source_dir, "datacenter_sites") if check_sites else None,
                             calendar, calendar_rows(start, end))


def accepted_consumption(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("status") == "loaded").select(*[c for c in FACT_COLUMNS if c != "consumption_id"])


def number_consumption(lines: DataFrame, start: int = 1) -> DataFrame:
    frozen = ordered_freeze(lines.where(F.col("status") == "loaded"), ["reading_id"])
    return number_frozen(frozen, "consumption_id", start).select(*FACT_COLUMNS)


def consumption_rejections(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("status") == "rejected").select("reading_id", "reasons")


def consumption_audit(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """Readings read, distinct readings, and loaded, unmatched and rejected
    distinct readings."""
    input_rows = readings.count()
    return lines.agg(F.lit(input_rows).cast("long").alias("input_rows"),
                     F.count(F.lit(1)).alias("distinct_readings"),
                     F.count_if(F.col("status") == "loaded").alias("loaded"),
                     F.count_if(F.col("status") == "unmatched").alias("unmatched"),
                     F.count_if(F.col("status") == "rejected").alias("rejected"))


def load_readings(lines: DataFrame, fact_path: str, quarantine_path: str,
                  on_violation: str = "quarantine", start: int | None = None) -> LoadResult:
    """Append accepted readings to the consumption fact at ``fact_path``.

    Keys go on after the stored ones unless ``start`` is given. A strict load
    writes nothing when any reading is rejected. A load that stopped halfway
    can be repeated: no row is lost or doubled.
    """
    frozen = ordered_freeze(lines, ["reading_id"])
    audit = frozen.agg(F.count_if(F.col("status") == "loaded").alias("loaded"),
                       F.count_if(F.col("status") == "unmatched").alias("unmatched"),
                       F.count_if(F.col("status") == "rejected").alias("rejected")).first().asDict()
    if on_violation == "fail" and audit["rejected"]:
        raise RejectedRows(f"{audit['rejected']} readings break the fact's rules")
    spark, batch = lines.sparkSession, fingerprint(frozen, "reading_id", "status")
    completed = complete_loads(spark, fact_path)
    if batch in completed:
        return LoadResult(fact_path, quarantine_path, audit, completed[batch], frozen)
    if start is None:
        start = next_key(spark.read.parquet(fact_path), "consumption_id") if path_exists(spark, fact_path) else 1
    fact = number_frozen(frozen.where(F.col("status") == "loaded"), "consumption_id", start).select(*FACT_COLUMNS)
    publish(spark, fact_path, [(fact_path, align_to(fact, FACT_ENERGY_CONSUMPTION)), (quarantine_path, consumption_rejections(frozen))],
            batch, start)
    return LoadResult(fact_path, quarantine_path, audit, start, frozen)


# ---------------------------------------------------------------- jobs

def load_consumption(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                     on_violation: str = "quarantine") -> DataFrame:
    """Load the folder's meter readings into the consumption fact of
    ``warehouse`` and return the fact as written. Keys go on after those of
    earlier loads."""
    from voltstar.session import scratch_path
    warehouse = warehouse or scratch_path(spark, "warehouse")
    fact_path = f"{warehouse}/fact_energy_consumption"
    result = load_readings(consumption_lines(spark, source_dir), fact_path, f"{warehouse}/consumption_quarantine", on_violation)
    return spark.read.parquet(result.table_path)


def consumption_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct readings the load rejects, with every rule each one breaks."""
    return consumption_rejections(consumption_lines(spark, source_dir))


def consumption_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings read, resent copies folded, loaded, unmatched and rejected."""
    readings = read_table(spark, source_dir, "energy_readings")
    return consumption_audit(readings, consumption_lines(spark, source_dir))


def consumption_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct readings naming a facility that the dimension lacks."""
    from voltstar.operators.relations import fk_orphans
    readings = read_table(spark, source_dir, "energy_readings").select("reading_id", "datacenter_id")
    sites = read_table(spark, source_dir, "datacenter_sites")
    return fk_orphans(readings, sites, ["datacenter_id"]).distinct()


# ------------------------------------------------- reference SQL (DuckDB)

def _dec_sql(c: str, p: int, s: int) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL({p},{s}))"


# Distinct readings classified against the default calendar and the sites.
CONSUMPTION_LINES_CTE = f"""
WITH calendar AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2036-01-01', INTERVAL 1 DAY) AS t(d)
),
readings AS (
  SELECT reading_id, any_value(datacenter_id) AS datacenter_id, any_value(reading_ts) AS reading_ts,
    any_value(CASE WHEN isnan(energy_consumed_mwh) THEN NULL ELSE energy_consumed_mwh END) AS e,
    any_value(CASE WHEN isnan(renewable_energy_mwh) THEN NULL ELSE renewable_energy_mwh END) AS r,
    any_value(CASE WHEN isnan(pue_ratio) THEN NULL ELSE pue_ratio END) AS p,
    any_value(source) AS source
  FROM energy_readings GROUP BY reading_id
),
cons_parsed AS (
  SELECT rd.*, c.date_id, s.datacenter_id IS NOT NULL AS known,
    {_dec_sql('e', 15, 2)} AS ev, {_dec_sql('r', 15, 2)} AS rv, {_dec_sql('p', 4, 2)} AS pv
  FROM readings rd
  LEFT JOIN calendar c ON rd.reading_ts = CAST(c.full_date AS TIMESTAMP)
  LEFT JOIN (SELECT DISTINCT datacenter_id FROM datacenter_sites) s ON rd.datacenter_id = s.datacenter_id
),
cons_lines AS (
  SELECT *, CASE WHEN date_id IS NULL THEN [] ELSE list_sort(list_filter([
    CASE WHEN datacenter_id IS NULL THEN 'datacenter_missing' END,
    CASE WHEN datacenter_id IS NOT NULL AND NOT known THEN 'datacenter_unknown' END,
    CASE WHEN e IS NOT NULL AND ev IS NULL THEN 'energy_invalid' END,
    CASE WHEN ev < 0 THEN 'energy_negative' END,
    CASE WHEN r IS NOT NULL AND rv IS NULL THEN 'renewable_invalid' END,
    CASE WHEN rv < 0 THEN 'renewable_negative' END,
    CASE WHEN p IS NOT NULL AND pv IS NULL THEN 'pue_invalid' END,
    CASE WHEN pv < 1 THEN 'pue_below_one' END,
    CASE WHEN length(rtrim(source)) > 100 THEN 'source_too_long' END
  ], lambda x: x IS NOT NULL)) END AS reasons,
  CASE WHEN date_id IS NULL THEN 'unmatched' WHEN len(list_filter([
    CASE WHEN datacenter_id IS NULL OR NOT known THEN 1 END,
    CASE WHEN (e IS NOT NULL AND ev IS NULL) OR ev < 0 THEN 1 END,
    CASE WHEN (r IS NOT NULL AND rv IS NULL) OR rv < 0 THEN 1 END,
    CASE WHEN (p IS NOT NULL AND pv IS NULL) OR pv < 1 THEN 1 END,
    CASE WHEN length(rtrim(source)) > 100 THEN 1 END], lambda x: x IS NOT NULL)) > 0 THEN 'rejected'
    ELSE 'loaded' END AS status
  FROM cons_parsed
),
cons_fact AS (
  SELECT CAST(row_number() OVER (ORDER BY reading_id) AS BIGINT) AS consumption_id, datacenter_id, date_id,
    ev AS energy_consumed_mwh, rv AS renewable_energy_mwh, pv AS pue_ratio, source
  FROM cons_lines WHERE status = 'loaded'
)
"""

LOAD_CONSUMPTION_SQL = CONSUMPTION_LINES_CTE + "SELECT * FROM cons_fact"

CONSUMPTION_QUARANTINE_SQL = CONSUMPTION_LINES_CTE + """
SELECT reading_id, reasons FROM cons_lines WHERE status = 'rejected'
"""

CONSUMPTION_LOAD_AUDIT_SQL = CONSUMPTION_LINES_CTE + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM energy_readings) AS input_rows,
  CAST(count(*) AS BIGINT) AS distinct_readings,
  CAST(count(*) FILTER (WHERE status = 'loaded') AS BIGINT) AS loaded,
  CAST(count(*) FILTER (WHERE status = 'unmatched') AS BIGINT) AS unmatched,
  CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected
FROM cons_lines
"""

CONSUMPTION_ORPHANS_SQL = """
SELECT DISTINCT reading_id, datacenter_id FROM energy_readings r
WHERE datacenter_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM datacenter_sites s WHERE s.datacenter_id = r.datacenter_id)
"""
