"""Merging corrected readings and repeated facility lines into stored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.operators.keys import dense_keys, next_key
from voltstar.operators.warehouse import DIM_DATACENTERS, FACT_ENERGY_CONSUMPTION
from voltstar.plans.calendar import build_calendar, calendar_rows
from voltstar.plans.consumption import CONSUMPTION_LINES_CTE, classify_readings
from voltstar.plans.facilities import FACILITY_LINES_CTE, LINE_KEY, classify_facility_lines, facility_rejections
from voltstar.session import freeze, scratch_path
from voltstar.sources.tables import read_landed, read_table, spread
from voltstar.sources.versions import PartedTable

#: Rows with neighbouring ids that make up one part of a merged table.
IDS_PER_PART = 1_000_000

READING_VALUES = [c for c in FACT_ENERGY_CONSUMPTION.names if c != "consumption_id"]
READING_COLUMNS = ["reading_id", "consumption_id", *READING_VALUES, "revision", "received_at"]


def _part_of(key: str) -> Column:
    return F.floor(F.col(key) / IDS_PER_PART).cast("int")


def merge_readings(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per reading the version received last; on a tie a revision beats the
    first report, and a later revision an earlier one. The stored key stays."""
    rows = batch if stored is None else stored.select(READING_COLUMNS).unionByName(batch)
    version = F.struct("received_at", F.coalesce("revision", F.lit(-1).cast("long")).alias("nth"), *READING_VALUES, "revision")
    merged = rows.groupBy("reading_id").agg(F.max(version).alias("last"), F.min("consumption_id").alias("consumption_id"))
    return merged.select("reading_id", "consumption_id", "last.*").select(READING_COLUMNS)


def merge_reading_versions(table: PartedTable, rejected: PartedTable, versions: DataFrame) -> None:
    """Merge classified versions of readings into ``table``.

    Readings not yet stored get keys above the largest stored one, in the order
    of their ids. Versions that break a rule go to ``rejected``, each once, with the reasons.
    Merging the same versions again changes nothing.
    """
    frozen = freeze(versions)
    broken = frozen.where("status = 'rejected'").select("reading_id", "revision", "received_at", "reasons")
    rejected.merge(broken, lambda old, new: (new if old is None else old.unionByName(new)).distinct())
    accepted = frozen.where("status = 'loaded'").select("reading_id", *READING_VALUES, "revision", "received_at")
    stored = table.read()
    new = accepted.select("reading_id").distinct()
    if stored is not None:
        new = new.join(stored.select("reading_id"), "reading_id", "left_anti")
    keyed = dense_keys(new, "consumption_id", ["reading_id"], next_key(stored, "consumption_id") if stored is not None else 1)
    table.merge(accepted.join(keyed, "reading_id", "left").select(READING_COLUMNS), merge_readings)


def consumption_revision_merge(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the folder's meter readings, and then their corrections, into the
    consumption fact of ``warehouse``; return the latest accepted version of
    each reading."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    fact = PartedTable(spark, f"{warehouse}/fact_energy_consumption_latest", _part_of("reading_id"))
    rejected = PartedTable(spark, f"{warehouse}/reading_quarantine", _part_of("reading_id"))
    sites, calendar = read_table(spark, source_dir, "datacenter_sites"), build_calendar(spark)
    first = read_table(spark, source_dir, "energy_readings").withColumn("revision", F.lit(None).cast("long"))
    for versions in (first, read_table(spark, source_dir, "reading_revisions")):
        merge_reading_versions(fact, rejected, classify_readings(spread(versions, "reading_id"), sites, calendar, calendar_rows(),
                                                                 keep=("revision", "received_at")))
    return fact.read().select(READING_COLUMNS)


def _identity(name: str, company: str) -> Column:
    """Equal for rows about one facility; NULL if either part is missing."""
    return F.when(F.col(name).isNotNull() & F.col(company).isNotNull(), F.struct(F.lower(F.trim(name)), F.lower(F.trim(company))))


def upsert_facilities(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """``stored`` facilities with accepted landed ``lines`` merged in, and the
    column ``change``: inserted, updated or unchanged.

    A facility is known by its name and company, without outer blanks and
    letter case. Its latest line replaces the stored values if it landed after
    they were last updated; of several stored rows only the one with the
    smallest id can change. New facilities get the next ids in the order of
    their first lines.
    """
    values = [c for c in DIM_DATACENTERS.names if c not in ("datacenter_id", "last_updated")]
    line = F.struct(*LINE_KEY)
    latest = lines.groupBy(_identity("name", "company").alias("facility")).agg(
        F.max(F.struct(*LINE_KEY, *values)).alias("line"), F.min(line).alias("first_line"))
    known = stored.groupBy(_identity("name", "company").alias("facility")).agg(F.min("datacenter_id").alias("datacenter_id"))
    matched = freeze(latest.join(known.where("facility is not null"), "facility", "left"))
    news = matched.where("datacenter_id is not null").select("datacenter_id", "line")
    later = F.coalesce(F.col("line.landed_at").cast("timestamp_ntz") > F.col("last_updated"), F.lit(False))
    kept = stored.join(news, "datacenter_id", "left").select(
        "datacenter_id", *[F.when(later, F.col(f"line.{c}")).otherwise(F.col(c)).alias(c) for c in values],
        F.when(later, F.col("line.landed_at").cast("timestamp_ntz")).otherwise(F.col("last_updated")).alias("last_updated"),
        F.when(later, "updated").otherwise("unchanged").alias("change"))
    added = dense_keys(matched.where("datacenter_id is null").select("first_line", "line"), "datacenter_id", ["first_line"],
                       next_key(stored, "datacenter_id"))
    return kept.unionByName(added.select("datacenter_id", *[f"line.{c}" for c in values],
                                         F.col("line.landed_at").cast("timestamp_ntz").alias("last_updated"), F.lit("inserted").alias("change")))


def facility_upsert(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the folder's facility lines into the facility dimension of
    ``warehouse``, which starts as the stored sites, and return it.

    Rejected lines go to a quarantine table, each once. ``facility_merges``
    tells how many facilities each merge inserted, updated and left unchanged.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    table = PartedTable(spark, f"{warehouse}/dim_datacenters_merged", _part_of("datacenter_id"))
    rejected = PartedTable(spark, f"{warehouse}/facility_merge_quarantine", F.date_format("landed_at", "yyyyMM").cast("int"))
    stored = table.read()
    started = stored is not None
    stored = (stored if started else read_table(spark, source_dir, "datacenter_sites")).select(DIM_DATACENTERS.names)
    lines = freeze(classify_facility_lines(read_landed(spark, source_dir, "facility_rows")))
    rejected.merge(facility_rejections(lines), lambda old, new: (new if old is None else old.unionByName(new)).distinct())
    merged = freeze(upsert_facilities(stored, lines.where("status = 'loaded'")))
    table.merge(merged.where("change <> 'unchanged'") if started else merged,
                lambda _, batch: merged.join(batch.select(_part_of("datacenter_id").alias("touched")).distinct(),
                                             _part_of("datacenter_id") == F.col("touched"), "left_semi").select(DIM_DATACENTERS.names))
    merged.groupBy("change").agg(F.count(F.lit(1)).alias("facilities")).coalesce(1).write.mode("append").parquet(f"{warehouse}/facility_merges")
    return merged.select(DIM_DATACENTERS.names)


# ------------------------------------------------- reference SQL (DuckDB)

# The first reports and the corrections, classified like first reports.
_VERSION_LINES = CONSUMPTION_LINES_CTE.replace("WITH calendar", """WITH versions AS (
  SELECT *, CAST(NULL AS BIGINT) AS revision FROM energy_readings UNION ALL BY NAME SELECT * FROM reading_revisions
),
calendar""").replace("SELECT reading_id, any_value(datacenter_id)", "SELECT reading_id, revision, received_at, any_value(datacenter_id)").replace(
    "FROM energy_readings GROUP BY reading_id", "FROM versions GROUP BY reading_id, revision, received_at")

CONSUMPTION_REVISION_MERGE_SQL = _VERSION_LINES + """,
merged AS (
  SELECT *, bool_or(revision IS NULL) OVER (PARTITION BY reading_id) AS reported FROM cons_lines WHERE status = 'loaded'
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC, revision DESC NULLS LAST) = 1
)
SELECT reading_id, CAST(row_number() OVER (ORDER BY reported DESC, reading_id) AS BIGINT) AS consumption_id, datacenter_id, date_id,
  ev AS energy_consumed_mwh, rv AS renewable_energy_mwh, pv AS pue_ratio, source, revision, received_at
FROM merged
"""

FACILITY_UPSERT_SQL = FACILITY_LINES_CTE + """,
lines AS (
  SELECT *, lower(trim(name)) AS n, lower(trim(company)) AS c FROM fac_lines WHERE len(reasons) = 0
),
latest AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY n, c ORDER BY landed_at DESC, src_file DESC, src_line DESC) = 1
),
firsts AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY n, c ORDER BY landed_at, src_file, src_line) = 1
),
stored AS (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(name)), lower(trim(company)) ORDER BY datacenter_id) AS nth FROM datacenter_sites
),
added AS (
  SELECT l.*, row_number() OVER (ORDER BY f.landed_at, f.src_file, f.src_line) AS nth FROM latest l JOIN firsts f USING (n, c)
  WHERE NOT EXISTS (SELECT 1 FROM datacenter_sites s WHERE lower(trim(s.name)) = l.n AND lower(trim(s.company)) = l.c)
)
SELECT s.datacenter_id, s.name, s.company, s.location_city, s.location_state, s.latitude, s.longitude, s.capacity_mw, s.is_ai_focused,
  s.opening_date, s.renewable_energy_pct, s.last_updated
FROM stored s LEFT JOIN latest l ON s.nth = 1 AND lower(trim(s.name)) = l.n AND lower(trim(s.company)) = l.c AND l.landed_at > s.last_updated
WHERE l.n IS NULL
UNION ALL
SELECT s.datacenter_id, l.name, l.company, l.city, rpad(rtrim(l.state), 2, ' '), l.lat, l.lon, l.cap, l.ai, l.opening, l.ren, l.landed_at
FROM stored s JOIN latest l ON s.nth = 1 AND lower(trim(s.name)) = l.n AND lower(trim(s.company)) = l.c AND l.landed_at > s.last_updated
UNION ALL
SELECT (SELECT coalesce(max(datacenter_id), 0) FROM datacenter_sites) + nth, name, company, city, rpad(rtrim(state), 2, ' '), lat, lon, cap,
  ai, opening, ren, landed_at
FROM added
"""
