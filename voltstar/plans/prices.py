"""The retail price load: landed CSV lines to the electricity price fact.

Each landed line is classified once:

* ``rejected`` with ``['date_unparseable']`` when its date text is present
  but in no accepted form;
* ``unmatched`` when its date is missing or is not exactly midnight of a
  calendar day (dropped before any rule, as the loader always did);
* ``rejected`` when it breaks a rule of the price fact;
* ``loaded`` otherwise.

Loaded lines get ``price_id`` 1..n in (landed_at, src_file, src_line) order.
Exact copies of a line load again, as an append without a natural key does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.functions.dates import parse_timestamp
from voltstar.functions.text import nullify
from voltstar.operators.contracts import conform
from voltstar.operators.keys import number_frozen, ordered_freeze
from voltstar.operators.relations import date_key_lookup
from voltstar.operators.warehouse import FACT_ELECTRICITY_PRICES
from voltstar.plans.calendar import DEFAULT_END, DEFAULT_START, build_calendar, calendar_rows
from voltstar.sources.publish import complete_loads, fingerprint, publish
from voltstar.sources.storage import align_to
from voltstar.sources.tables import read_landed, spread

LINE_KEY = ["landed_at", "src_file", "src_line"]
FACT_COLUMNS = FACT_ELECTRICITY_PRICES.names


def classify_price_lines(raw: DataFrame, calendar: DataFrame, calendar_bound: int | None = None,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Every landed line with its conformed fact columns, reasons and status.

    Output columns: the line key, ``utility_id`` (missing tokens as NULL),
    ``date`` (text as landed), ``parsed_date``, the fact columns except
    ``price_id``, ``reasons`` and ``status``, and the landed columns in ``keep``.
    """
    date_text = nullify(F.col("date"))
    staged = raw.select(
        *LINE_KEY,
        nullify(F.col("utility_id")).alias("utility_id"),
        F.col("date"),
        parse_timestamp(date_text).alias("parsed_date"),
        (date_text.isNotNull() & parse_timestamp(date_text).isNull()).alias("_bad_date"),
        "state", "sectorName", "price_per_kwh", "price_cents_per_kwh", "sales_mwh", *keep,
    )
    looked = date_key_lookup(staged, calendar, "parsed_date", calendar_rows=calendar_bound)
    conformed = conform(
        looked, FACT_ELECTRICITY_PRICES,
        sources={"region": F.col("state"), "sector": F.col("sectorName")},
        text_input=True, exclude=("price_id",),
        keep=(*LINE_KEY, "utility_id", "date", "parsed_date", "_bad_date", *keep),
    )
    status = (F.when(F.col("_bad_date"), F.lit("rejected"))
              .when(F.col("date_id").isNull(), F.lit("unmatched"))
              .when(F.size("reasons") > 0, F.lit("rejected"))
              .otherwise(F.lit("loaded")))
    reasons = (F.when(F.col("_bad_date"), F.array(F.lit("date_unparseable")))
               .when(F.col("date_id").isNull(), F.array().cast("array<string>"))
               .otherwise(F.col("reasons")))
    return (conformed.withColumn("status", status).withColumn("reasons", reasons)
            .drop("_bad_date"))


def price_lines(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Classified lines of the landed ``price_rows`` table of a folder."""
    calendar = build_calendar(spark, start, end)
    return classify_price_lines(spread(read_landed(spark, source_dir, "price_rows"), *LINE_KEY), calendar,
                                calendar_rows(start, end), keep)


def accepted_prices(lines: DataFrame) -> DataFrame:
    """Loaded lines as fact rows without keys (for aggregates that need none)."""
    return lines.where(F.col("status") == "loaded").select(*[c for c in FACT_COLUMNS if c != "price_id"])


def number_prices(lines: DataFrame, start: int = 1) -> DataFrame:
    """Loaded lines as fact rows with dense ``price_id`` in line order."""
    frozen = ordered_freeze(lines.where(F.col("status") == "loaded"), LINE_KEY)
    return number_frozen(frozen, "price_id", start).select(*FACT_COLUMNS)


def price_audit(lines: DataFrame) -> DataFrame:
    """One row: lines read, loaded, unmatched and rejected, and the parsed
    date range of the whole input."""
    return lines.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") == "unmatched").alias("unmatched"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.min("parsed_date").alias("min_date"),
        F.max("parsed_date").alias("max_date"),
    )


def price_rejections(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("status") == "rejected").select("src_file", "src_line", "landed_at", "reasons")


def price_unmatched(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("status") == "unmatched").select(
        "src_file", "src_line", "landed_at", "date", "parsed_date")


@dataclass
class LoadResult:
    """Outcome of one load: where rows went, the audit row, the first new key
    and the classified lines."""

    table_path: str
    quarantine_path: str
    audit: dict
    first_key: int
    lines: DataFrame


def audit_by_file(lines: DataFrame) -> DataFrame:
    """Lines, loaded, unmatched and rejected per delivered file."""
    counts = [F.count_if(F.col("status") == status).alias(status) for status in ("loaded", "unmatched", "rejected")]
    return lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"), *counts)


class RejectedRows(Exception):
    """Raised by a strict load when any line breaks a rule; nothing is written."""


def load_price_lines(lines: DataFrame, fact_path: str, quarantine_path: str,
                     on_violation: str = "quarantine", start: int | None = None) -> LoadResult:
    """Append loaded lines to the price fact at ``fact_path``.

    The classified batch is frozen first, so the audited, quarantined and
    written rows are the same rows. ``price_id`` continues after the stored
    maximum unless ``start`` is given. With ``on_violation='fail'`` one
    rejected line fails the load before anything is written. A load that
    stopped halfway can be repeated: no row is lost or doubled.
    """
    spark = lines.sparkSession
    frozen = ordered_freeze(lines, LINE_KEY)
    audit = price_audit(frozen).first().asDict()
    if on_violation == "fail" and audit["rejected"]:
        raise RejectedRows(f"{audit['rejected']} price lines break the fact's rules")
    batch = fingerprint(frozen, *LINE_KEY, "status")
    completed = complete_loads(spark, fact_path)
    if batch in completed:
        return LoadResult(fact_path, quarantine_path, audit, completed[batch], frozen)
    if start is None:
        start = _next_stored_key(spark, fact_path, "price_id")
    fact = number_frozen(frozen.where(F.col("status") == "loaded"), "price_id", start).select(*FACT_COLUMNS)
    next_key = spark.createDataFrame([(start + int(audit["loaded"]),)], "next_key long")
    publish(spark, fact_path, [(fact_path, align_to(fact, FACT_ELECTRICITY_PRICES)), (quarantine_path, price_rejections(frozen)),
                               (_key_log(fact_path), next_key)], batch, start)
    return LoadResult(fact_path, quarantine_path, audit, start, frozen)


def _key_log(path: str) -> str:
    return f"{path.rstrip('/')}_key_log"


def _next_stored_key(spark: SparkSession, path: str, key: str) -> int:
    """One more than the largest stored key.

    Each load logs the next free key beside the table. The stored maximum
    is then read only from rows at or above the logged value, a filter that
    Parquet statistics answer by skipping almost every file, so a load does
    not scan the whole key column of a large fact. Keys written by a load
    that stopped before logging are still found. Without a log the whole
    column is scanned.
    """
    from voltstar.sources.storage import path_exists
    if not path_exists(spark, path):
        return 1
    stored = spark.read.parquet(path)
    floor = 1
    if path_exists(spark, _key_log(path)):
        floor = int(spark.read.parquet(_key_log(path)).agg(F.max("next_key")).first()[0] or 1)
        stored = stored.where(F.col(key) >= F.lit(floor))
    top = stored.agg(F.max(key).alias("m")).first()["m"]
    return max(int(top or 0) + 1, floor)


# ---------------------------------------------------------------- jobs

def load_prices(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                on_violation: str = "quarantine") -> DataFrame:
    """Load the landed price lines of ``source_dir`` into the price fact of
    ``warehouse`` (a new folder under the checkpoint folder by default) and
    return the fact as written."""
    from voltstar.session import scratch_path
    warehouse = warehouse or scratch_path(spark, "warehouse")
    result = load_price_lines(price_lines(spark, source_dir), f"{warehouse}/fact_electricity_prices",
                              f"{warehouse}/price_quarantine", on_violation)
    return spark.read.parquet(result.table_path)


def price_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed price lines the load rejects, each with every rule it breaks."""
    return price_rejections(price_lines(spark, source_dir))


def price_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One audit row for a price load of the folder's landed lines."""
    return price_audit(price_lines(spark, source_dir))


def unmatched_price_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines whose date is missing or is no calendar day at midnight."""
    return price_unmatched(price_lines(spark, source_dir))


def price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct regions and the cents-per-kWh range of the price fact."""
    from voltstar.operators.summaries import fact_summary
    return fact_summary(accepted_prices(price_lines(spark, source_dir)))


# ------------------------------------------------- reference SQL (DuckDB)

MISSING_LIST_SQL = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>')"

# The default calendar and the classified price lines, as DuckDB common
# table expressions over the landed ``price_rows`` view.
PRICE_LINES_CTE = f"""
WITH calendar AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2036-01-01', INTERVAL 1 DAY) AS t(d)
),
price_src AS (
  SELECT src_file, src_line, landed_at, date,
    CASE WHEN date IN {MISSING_LIST_SQL} THEN NULL ELSE date END AS dt,
    CASE WHEN state IN {MISSING_LIST_SQL} THEN NULL ELSE state END AS st,
    CASE WHEN sectorName IN {MISSING_LIST_SQL} THEN NULL ELSE sectorName END AS sn,
    CASE WHEN utility_id IN {MISSING_LIST_SQL} THEN NULL ELSE utility_id END AS utility_id,
    CASE WHEN price_per_kwh IN {MISSING_LIST_SQL} THEN NULL ELSE price_per_kwh END AS t1,
    CASE WHEN price_cents_per_kwh IN {MISSING_LIST_SQL} THEN NULL ELSE price_cents_per_kwh END AS t2,
    CASE WHEN sales_mwh IN {MISSING_LIST_SQL} THEN NULL ELSE sales_mwh END AS t3
  FROM price_rows
),
price_parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(dt, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(dt || ' 00:00:00' AS TIMESTAMP)
      WHEN regexp_full_match(dt, '\\d{{4}}-\\d{{2}}') THEN TRY_CAST(dt || '-01 00:00:00' AS TIMESTAMP)
      WHEN regexp_full_match(dt, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}')
        THEN TRY_CAST(substr(dt, 1, 10) || ' ' || substr(dt, 12, 8) AS TIMESTAMP)
      WHEN regexp_full_match(dt, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
        THEN TRY_CAST(substr(dt, 7, 4) || '-' || substr(dt, 1, 2) || '-' || substr(dt, 4, 2) || ' 00:00:00' AS TIMESTAMP)
    END AS parsed_date,
    TRY_CAST(t1 AS DECIMAL(10,4)) AS v1,
    TRY_CAST(t2 AS DECIMAL(10,4)) AS v2,
    TRY_CAST(t3 AS DECIMAL(15,2)) AS v3
  FROM price_src
),
price_lines AS (
  SELECT p.*, c.date_id,
    CASE
      WHEN p.dt IS NOT NULL AND p.parsed_date IS NULL THEN 'rejected'
      WHEN c.date_id IS NULL THEN 'unmatched'
      WHEN p.st IS NULL OR length(rtrim(p.st)) > 100
        OR (p.t1 IS NOT NULL AND p.v1 IS NULL) OR p.v1 < 0
        OR (p.t2 IS NOT NULL AND p.v2 IS NULL) OR p.v2 < 0
        OR (p.t3 IS NOT NULL AND p.v3 IS NULL)
        OR length(rtrim(p.sn)) > 50 THEN 'rejected'
      ELSE 'loaded'
    END AS status
  FROM price_parsed p LEFT JOIN calendar c ON p.parsed_date = CAST(c.full_date AS TIMESTAMP)
),
price_fact AS (
  SELECT CAST(row_number() OVER (ORDER BY landed_at, src_file, src_line) AS BIGINT) AS price_id,
    st AS region, date_id, v1 AS price_per_kwh, v2 AS price_cents_per_kwh, v3 AS sales_mwh,
    'average' AS price_type, sn AS sector,
    src_file, src_line, landed_at, utility_id
  FROM price_lines WHERE status = 'loaded'
),
price_view AS (
  SELECT f.*, c.full_date, CAST(year(c.full_date) AS INTEGER) AS year, CAST(month(c.full_date) AS INTEGER) AS month
  FROM price_fact f JOIN calendar c USING (date_id)
)
"""

LOAD_PRICES_SQL = PRICE_LINES_CTE + """
SELECT price_id, region, date_id, price_per_kwh, price_cents_per_kwh, sales_mwh, price_type, sector
FROM price_fact
"""

PRICE_LOAD_AUDIT_SQL = PRICE_LINES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS input_rows,
  CAST(count(*) FILTER (WHERE status = 'loaded') AS BIGINT) AS loaded,
  CAST(count(*) FILTER (WHERE status = 'unmatched') AS BIGINT) AS unmatched,
  CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected,
  min(parsed_date) AS min_date, max(parsed_date) AS max_date
FROM price_lines
"""

UNMATCHED_PRICE_ROWS_SQL = PRICE_LINES_CTE + """
SELECT src_file, src_line, landed_at, date, parsed_date FROM price_lines WHERE status = 'unmatched'
"""

PRICE_SUMMARY_SQL = PRICE_LINES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT region) AS BIGINT) AS states,
  min(price_cents_per_kwh) AS min_price, max(price_cents_per_kwh) AS max_price
FROM price_fact
"""
