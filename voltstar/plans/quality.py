"""Quality reports over landed and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.operators.profiling import column_missing, enum_breaks, profile, repeated_key_values
from voltstar.operators.contracts import reasons, stored_checks
from voltstar.operators.warehouse import ALLOWED_DATA_TYPES, ALLOWED_REGION_TYPES, DIM_DATACENTERS
from voltstar.sources.tables import read_table

# The ten CSV fields of each landed dataset (the landing columns excluded).
PRICE_FIELDS = ["date", "state", "state_description", "sectorName", "sectorid", "utility_id",
                "price_per_kwh", "price_cents_per_kwh", "sales_mwh", "customers"]
FACILITY_FIELDS = ["name", "company", "city", "state", "latitude", "longitude", "capacity_mw",
                   "opening_date", "is_ai_focused", "renewable_pct"]
LANDING_COLUMNS = {"src_file", "src_line", "landed_at"}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows of each landed CSV."""
    return _union([
        profile(read_table(spark, source_dir, "price_rows"), PRICE_FIELDS).select(F.lit("price_rows").alias("dataset"), "*"),
        profile(read_table(spark, source_dir, "facility_rows"), FACILITY_FIELDS).select(F.lit("facility_rows").alias("dataset"), "*"),
    ])


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cells per column of the landed and stored tables."""
    parts = []
    for name in ("price_rows", "facility_rows", "datacenter_sites", "energy_readings"):
        df = read_table(spark, source_dir, name)
        tokens = set(df.columns) - LANDING_COLUMNS if name in ("price_rows", "facility_rows") else set()
        parts.append(column_missing(df, name, tokens))
    return _union(parts)


# Declared keys of the stored tables, and the natural grain of the timeline.
DECLARED_KEYS = [
    ("datacenter_sites", ["datacenter_id"]), ("subsidy_states", ["state"]),
    ("subsidy_years", ["id"]), ("subsidy_years", ["state", "year"]),
    ("outlook_consumption", ["year"]), ("outlook_prices", ["year"]),
    ("metric_values", ["metric"]), ("health_metrics", ["metric"]),
    ("grid_regions", ["region_id"]), ("grid_regions", ["region_name"]),
]


def key_uniqueness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key value occurring in two or more rows, per declared key."""
    return _union([repeated_key_values(read_table(spark, source_dir, t), t, keys) for t, keys in DECLARED_KEYS])


def enum_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the allowed region types and data types."""
    return _union([
        enum_breaks(read_table(spark, source_dir, "grid_regions"), "grid_regions", "region_type", ALLOWED_REGION_TYPES),
        enum_breaks(read_table(spark, source_dir, "outlook_consumption"), "outlook_consumption", "data_type", ALLOWED_DATA_TYPES),
        enum_breaks(read_table(spark, source_dir, "outlook_prices"), "outlook_prices", "data_type", ALLOWED_DATA_TYPES),
    ])


def site_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored facility rows breaking a declared rule of the facility dimension.

    Parquet keeps whatever was written, so widths, required columns and
    ranges are re-checked here as one narrow projection and filter: no
    shuffle, and only the checked columns are read from the scan.
    """
    sites = read_table(spark, source_dir, "datacenter_sites")
    flagged = sites.select("datacenter_id", reasons(stored_checks(DIM_DATACENTERS, skip=("datacenter_id",))).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


# ------------------------------------------------- reference SQL (DuckDB)

def _missing_sql(c: str, tokens: bool, double: bool) -> str:
    from voltstar.plans.prices import MISSING_LIST_SQL
    if double:
        return f"({c} IS NULL OR isnan({c}))"
    if tokens:
        return f"({c} IS NULL OR {c} IN {MISSING_LIST_SQL})"
    return f"({c} IS NULL)"


def _quality_sql(table: str, fields: list[str]) -> str:
    quoted = ", ".join(f'"{f}"' for f in fields)
    missing = " + ".join(f"CAST({_missing_sql(chr(34) + f + chr(34), True, False)} AS BIGINT)" for f in fields)
    return f"""SELECT '{table}' AS dataset, CAST(count(*) AS BIGINT) AS rows, 10 AS columns,
  CAST(coalesce(sum({missing}), 0) AS BIGINT) AS missing_values,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {quoted} FROM {table})) AS BIGINT) AS duplicate_rows
FROM {table}"""


QUALITY_REPORT_SQL = _quality_sql("price_rows", PRICE_FIELDS) + "\nUNION ALL\n" + _quality_sql("facility_rows", FACILITY_FIELDS)

# Column lists of the profiled tables: (name, holds missing tokens, is double).
_PROFILED = {
    "price_rows": [("src_file", False, False), ("src_line", False, False), ("landed_at", False, False)]
    + [(c, True, False) for c in PRICE_FIELDS],
    "facility_rows": [("src_file", False, False), ("src_line", False, False), ("landed_at", False, False)]
    + [(c, True, False) for c in FACILITY_FIELDS],
    "datacenter_sites": [(c, False, False) for c in (
        "datacenter_id", "name", "company", "location_city", "location_state", "latitude", "longitude",
        "capacity_mw", "is_ai_focused", "opening_date", "renewable_energy_pct", "last_updated")],
    "energy_readings": [("reading_id", False, False), ("datacenter_id", False, False), ("reading_ts", False, False),
                        ("energy_consumed_mwh", False, True), ("renewable_energy_mwh", False, True),
                        ("pue_ratio", False, True), ("source", False, False), ("received_at", False, False)],
}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {_missing_sql(chr(34) + c + chr(34), tok, dbl)}) AS BIGINT) AS missing FROM {t}"""
    for t, cols in _PROFILED.items() for c, tok, dbl in cols)

KEY_UNIQUENESS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{",".join(keys)}' AS key_columns,
  concat_ws('|', {", ".join(f"CAST({k} AS VARCHAR)" for k in keys)}) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM {t} WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)} GROUP BY {", ".join(keys)} HAVING count(*) > 1"""
    for t, keys in DECLARED_KEYS)

ENUM_VIOLATIONS_SQL = """
SELECT 'grid_regions' AS table_name, 'region_type' AS column_name, CAST(region_id AS VARCHAR) AS row_key, region_type AS value
FROM grid_regions WHERE region_type NOT IN ('state', 'iso_rto')
UNION ALL SELECT 'outlook_consumption', 'data_type', CAST(year AS VARCHAR), data_type
FROM outlook_consumption WHERE data_type NOT IN ('actual', 'projection')
UNION ALL SELECT 'outlook_prices', 'data_type', CAST(year AS VARCHAR), data_type
FROM outlook_prices WHERE data_type NOT IN ('actual', 'projection')
"""

SITE_RULE_VIOLATIONS_SQL = """
WITH flagged AS (
  SELECT datacenter_id, list_sort(list_filter([
    CASE WHEN name IS NULL THEN 'name_missing' END,
    CASE WHEN company IS NULL THEN 'company_missing' END,
    CASE WHEN location_state IS NULL THEN 'state_missing' END,
    CASE WHEN length(rtrim(name)) > 255 THEN 'name_too_long' END,
    CASE WHEN length(rtrim(company)) > 100 THEN 'company_too_long' END,
    CASE WHEN length(rtrim(location_city)) > 100 THEN 'city_too_long' END,
    CASE WHEN length(rtrim(location_state)) > 2 THEN 'state_too_long' END,
    CASE WHEN latitude < 24 OR latitude > 71 THEN 'latitude_out_of_range' END,
    CASE WHEN longitude < -180 OR longitude > -66 THEN 'longitude_out_of_range' END,
    CASE WHEN capacity_mw < 0 THEN 'capacity_negative' END,
    CASE WHEN renewable_energy_pct < 0 OR renewable_energy_pct > 100 THEN 'renewable_out_of_range' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM datacenter_sites
)
SELECT datacenter_id, reasons FROM flagged WHERE len(reasons) > 0
"""
