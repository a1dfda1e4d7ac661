"""The energy region dimension and the link from price regions to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.operators.contracts import add_reason, conform, repeated_keys
from voltstar.operators.keys import dense_keys, next_key
from voltstar.operators.warehouse import DIM_ENERGY_REGIONS
from voltstar.session import freeze, scratch_path
from voltstar.sources.storage import append_by_name, path_exists
from voltstar.sources.tables import read_table


def classify_regions(regions: DataFrame) -> DataFrame:
    """Grid regions with the dimension's rule codes: name required, at most
    100 characters and unique by exact text (every repeat fails), type at
    most 20 characters and 'state' or 'iso_rto' (NULL passes), operator at
    most 100 characters."""
    conformed = conform(regions, DIM_ENERGY_REGIONS)
    flagged = repeated_keys(conformed, ["region_name"], "_repeated")
    return add_reason(flagged, "_repeated", "region_name_repeated")


def region_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify_regions(read_table(spark, source_dir, "grid_regions"))


def accepted_regions(lines: DataFrame) -> DataFrame:
    return lines.where(F.size("reasons") == 0).select(*DIM_ENERGY_REGIONS.names)


def against_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """``lines`` with a reason for each name and each id that ``stored`` has."""
    for column in ("region_name", "region_id"):
        taken = stored.select(column).distinct().withColumn("_stored", F.lit(True))
        known = lines.join(taken, column, "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
        lines = add_reason(known, "_stored", f"{column}_stored")
    return lines


def load_grid_regions(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append to the energy region dimension and its quarantine; return the
    dimension as written. A name or id that is stored already is rejected."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    table_path = f"{warehouse}/dim_energy_regions"
    lines = region_lines(spark, source_dir)
    if path_exists(spark, table_path):
        lines = against_stored(lines, spark.read.parquet(table_path))
    lines = freeze(lines)
    accepted_regions(lines).write.mode("append").parquet(table_path)
    lines.where(F.size("reasons") > 0).select("region_id", "region_name", "reasons") \
        .write.mode("append").parquet(f"{warehouse}/region_quarantine")
    return lines.sparkSession.read.parquet(f"{warehouse}/dim_energy_regions")


def region_match(prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Per distinct price region: fact rows, the region whose name equals it
    exactly, and the smallest region whose name equals it after trimming
    and ignoring case."""
    counts = prices.groupBy("region").agg(F.count(F.lit(1)).alias("fact_rows"))
    exact = regions.groupBy(F.col("region_name").alias("region")).agg(F.min("region_id").alias("exact_region_id"))
    loose = (regions.groupBy(F.lower(F.trim("region_name")).alias("_loose"))
             .agg(F.min("region_id").alias("loose_region_id")))
    keyed = counts.withColumn("_loose", F.lower(F.trim("region")))
    return (keyed.join(exact, "region", "left").join(loose, "_loose", "left")
            .select("region", "fact_rows", "exact_region_id", "loose_region_id"))


def price_region_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link the price fact's free-text regions to the region dimension."""
    from voltstar.plans.prices import accepted_prices, price_lines
    return region_match(accepted_prices(price_lines(spark, source_dir)),
                        accepted_regions(region_lines(spark, source_dir)))


def new_regions(prices: DataFrame, stored: DataFrame) -> DataFrame:
    """Regions of the price fact that ``stored`` lacks, with the next ids.

    Names that differ only in letter case and outer blanks are one region,
    which takes the smallest spelling.
    """
    named = prices.groupBy(F.trim("region").alias("region_name")).agg(F.count(F.lit(1))).where("region_name <> ''")
    found = named.groupBy(F.lower("region_name").alias("_plain")).agg(F.min("region_name").alias("region_name"))
    missing = found.join(stored.select(F.lower(F.trim("region_name")).alias("_plain")), "_plain", "left_anti")
    return dense_keys(missing.select("region_name"), "region_id", ["region_name"], next_key(stored, "region_id"))


def region_dimension_sync(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Add the regions of the landed prices to the region dimension of
    ``warehouse``, which starts as the conformed grid regions; return it with
    ``added`` for what this run added. A second run adds nothing."""
    from voltstar.plans.prices import accepted_prices, price_lines
    warehouse = warehouse or scratch_path(spark, "warehouse")
    table_path = f"{warehouse}/dim_energy_regions"
    stored = spark.read.parquet(table_path) if path_exists(spark, table_path) else load_grid_regions(spark, source_dir, warehouse)
    stored = freeze(stored.select(DIM_ENERGY_REGIONS.names))
    fresh = conform(new_regions(accepted_prices(price_lines(spark, source_dir)), stored), DIM_ENERGY_REGIONS)
    checked = freeze(against_stored(fresh, stored))
    if not checked.where(F.size("reasons") > 0).isEmpty():
        raise ValueError("new regions repeat stored names or ids, or break the dimension's rules")
    added = accepted_regions(checked)
    if not added.isEmpty():
        append_by_name(added, DIM_ENERGY_REGIONS, table_path)
    return stored.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))


# ------------------------------------------------- reference SQL (DuckDB)

REGION_LINES_CTE = """
WITH region_lines AS (
  SELECT *, (region_name IS NULL OR length(rtrim(region_name)) > 100
    OR length(rtrim(region_type)) > 20 OR region_type NOT IN ('state', 'iso_rto')
    OR length(rtrim(grid_operator)) > 100
    OR (region_name IS NOT NULL AND count(*) OVER (PARTITION BY region_name) > 1)) AS bad
  FROM grid_regions
), region_dim AS (
  SELECT region_id, region_name, region_type, grid_operator, description FROM region_lines WHERE NOT coalesce(bad, FALSE)
)
"""

LOAD_GRID_REGIONS_SQL = REGION_LINES_CTE + "SELECT * FROM region_dim"


def _price_region_match_sql() -> str:
    from voltstar.plans.prices import PRICE_LINES_CTE
    return PRICE_LINES_CTE + """,
region_lines AS (
  SELECT *, (region_name IS NULL OR length(rtrim(region_name)) > 100
    OR length(rtrim(region_type)) > 20 OR region_type NOT IN ('state', 'iso_rto')
    OR length(rtrim(grid_operator)) > 100
    OR (region_name IS NOT NULL AND count(*) OVER (PARTITION BY region_name) > 1)) AS bad
  FROM grid_regions
), region_dim AS (
  SELECT * FROM region_lines WHERE NOT coalesce(bad, FALSE)
)
SELECT f.region, CAST(count(*) AS BIGINT) AS fact_rows,
  (SELECT min(region_id) FROM region_dim d WHERE d.region_name = f.region) AS exact_region_id,
  (SELECT min(region_id) FROM region_dim d WHERE lower(trim(d.region_name)) = lower(trim(f.region))) AS loose_region_id
FROM price_fact f GROUP BY f.region
"""


PRICE_REGION_MATCH_SQL = _price_region_match_sql()

REGION_DIMENSION_SYNC_SQL = PRICE_REGION_MATCH_SQL[:PRICE_REGION_MATCH_SQL.rindex("SELECT f.region")].rstrip() + """,
found AS (
  SELECT min(trim(region)) AS region_name FROM price_fact WHERE trim(region) <> '' GROUP BY lower(trim(region))
)
SELECT region_id, region_name, region_type, grid_operator, description, FALSE AS added FROM region_dim
UNION ALL
SELECT (SELECT coalesce(max(region_id), 0) FROM region_dim) + row_number() OVER (ORDER BY region_name), region_name, NULL, NULL, NULL, TRUE
FROM found WHERE lower(region_name) NOT IN (SELECT lower(trim(region_name)) FROM region_dim)
"""
