"""Seed tables and the warehouse rebuild.

The six seed inputs fill six warehouse tables by column name. A seed row is
stored only if it keeps every rule of its target: required columns,
decimal precision after rounding, text widths after trailing blanks, the
allowed data types, and a unique key (every row of a repeated key fails).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.operators.contracts import Table, add_reason, conform, repeated_keys
from voltstar.operators.warehouse import SEED_TARGETS, WAREHOUSE_TABLES
from voltstar.plans.calendar import build_calendar
from voltstar.sources.tables import read_table


def check_seed(rows: DataFrame, table: Table) -> DataFrame:
    """Seed rows conformed to ``table`` with ``row_key`` (the input's first
    column as text) and sorted ``missing:``/``overflow:``/``too_long:``/
    ``not_allowed:``/``repeated:`` codes."""
    first = rows.columns[0]
    conformed = conform(rows.withColumn("_row_key", F.col(first).cast("string")), table,
                        style="prefix", keep=("_row_key",))
    flagged = repeated_keys(conformed, list(table.key), "_repeated")
    code = "repeated:" + ",".join(table.key)
    return add_reason(flagged, "_repeated", code).withColumnRenamed("_row_key", "row_key")


def seed_checks(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Checked rows of every seed input, by target table name."""
    return {table.name: check_seed(read_table(spark, source_dir, name), table)
            for name, table in SEED_TARGETS.items()}


def seed_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed rows that break their target table's rules, with every code."""
    parts = [df.where(F.size("reasons") > 0).select(F.lit(name).alias("table_name"), "row_key", "reasons")
             for name, df in seed_checks(spark, source_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ddl(table: Table) -> str:
    return ", ".join(f"`{c.name}` {c.spark_type.simpleString()}" for c in table.columns)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rebuild_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Drop and recreate the eleven warehouse tables, empty, with their
    descriptions, in ``database`` (created at ``location`` if missing)."""
    where = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for table in WAREHOUSE_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table.name}`")
        comment = f" COMMENT {_quote(table.description)}" if table.description else ""
        spark.sql(f"CREATE TABLE `{database}`.`{table.name}` ({_ddl(table)}) USING parquet{comment}")


def populate(spark: SparkSession, source_dir: str, database: str) -> None:
    """Write the default calendar and the accepted seed rows."""
    build_calendar(spark).write.insertInto(f"`{database}`.`dim_date`")
    for name, checked in seed_checks(spark, source_dir).items():
        table = next(t for t in WAREHOUSE_TABLES if t.name == name)
        checked.where(F.size("reasons") == 0).select(*table.names).write.insertInto(f"`{database}`.`{name}`")


def table_report(spark: SparkSession, database: str) -> DataFrame:
    """Row count and description of each warehouse table, one scan each."""
    parts = []
    for table in WAREHOUSE_TABLES:
        description = spark.catalog.getTable(f"{database}.{table.name}").description
        parts.append(spark.table(f"`{database}`.`{table.name}`").agg(
            F.lit(table.name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.lit(description).cast("string").alias("description")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_warehouse(spark: SparkSession, source_dir: str, database: str | None = None,
                      location: str | None = None) -> DataFrame:
    """Reset the warehouse, write the calendar and seeds, report each table."""
    from voltstar.session import scratch_path
    database = database or f"voltstar_{uuid.uuid4().hex[:10]}"
    if location is None:
        location = scratch_path(spark, "catalog")
    rebuild_tables(spark, database, location)
    populate(spark, source_dir, database)
    return table_report(spark, database)


# ------------------------------------------------- reference SQL (DuckDB)

SEED_VIOLATIONS_SQL = """
WITH ss AS (
  SELECT 'state_subsidies' AS table_name, CAST(state AS VARCHAR) AS row_key, [
    CASE WHEN state IS NULL THEN 'missing:state' END,
    CASE WHEN state_name IS NULL THEN 'missing:state_name' END,
    CASE WHEN length(rtrim(state)) > 2 THEN 'too_long:state' END,
    CASE WHEN length(rtrim(state_name)) > 50 THEN 'too_long:state_name' END,
    CASE WHEN length(rtrim(source)) > 255 THEN 'too_long:source' END,
    CASE WHEN roi_per_dollar IS NOT NULL AND TRY_CAST(roi_per_dollar AS DECIMAL(5,2)) IS NULL THEN 'overflow:roi_per_dollar' END,
    CASE WHEN count(*) OVER (PARTITION BY rpad(rtrim(state), 2, ' ')) > 1 AND state IS NOT NULL THEN 'repeated:state' END
  ] AS codes FROM subsidy_states
), st AS (
  SELECT 'subsidy_timeline', CAST(id AS VARCHAR), [
    CASE WHEN id IS NULL THEN 'missing:id' END,
    CASE WHEN state IS NULL THEN 'missing:state' END,
    CASE WHEN year IS NULL THEN 'missing:year' END,
    CASE WHEN subsidy_millions IS NULL THEN 'missing:subsidy_millions' END,
    CASE WHEN length(rtrim(state)) > 2 THEN 'too_long:state' END,
    CASE WHEN length(rtrim(source)) > 255 THEN 'too_long:source' END,
    CASE WHEN count(*) OVER (PARTITION BY id) > 1 AND id IS NOT NULL THEN 'repeated:id' END
  ] FROM subsidy_years
), oc AS (
  SELECT 'dc_consumption_projections', CAST(year AS VARCHAR), [
    CASE WHEN year IS NULL THEN 'missing:year' END,
    CASE WHEN length(rtrim(data_type)) > 20 THEN 'too_long:data_type' END,
    CASE WHEN data_type NOT IN ('actual', 'projection') THEN 'not_allowed:data_type' END,
    CASE WHEN length(rtrim(source)) > 255 THEN 'too_long:source' END,
    CASE WHEN us_dc_pct_of_total IS NOT NULL AND TRY_CAST(us_dc_pct_of_total AS DECIMAL(5,2)) IS NULL THEN 'overflow:us_dc_pct_of_total' END,
    CASE WHEN count(*) OVER (PARTITION BY year) > 1 AND year IS NOT NULL THEN 'repeated:year' END
  ] FROM outlook_consumption
), op AS (
  SELECT 'price_projections', CAST(year AS VARCHAR), [
    CASE WHEN year IS NULL THEN 'missing:year' END,
    CASE WHEN length(rtrim(data_type)) > 20 THEN 'too_long:data_type' END,
    CASE WHEN data_type NOT IN ('actual', 'projection') THEN 'not_allowed:data_type' END,
    CASE WHEN length(rtrim(source)) > 255 THEN 'too_long:source' END,
    CASE WHEN count(*) OVER (PARTITION BY year) > 1 AND year IS NOT NULL THEN 'repeated:year' END
  ] FROM outlook_prices
), vm AS (
  SELECT 'virginia_metrics', CAST(metric AS VARCHAR), [
    CASE WHEN metric IS NULL THEN 'missing:metric' END,
    CASE WHEN length(rtrim(metric)) > 100 THEN 'too_long:metric' END,
    CASE WHEN length(rtrim(unit)) > 50 THEN 'too_long:unit' END,
    CASE WHEN length(rtrim(source)) > 255 THEN 'too_long:source' END,
    CASE WHEN count(*) OVER (PARTITION BY metric) > 1 AND metric IS NOT NULL THEN 'repeated:metric' END
  ] FROM metric_values
), ph AS (
  SELECT 'public_health_impact', CAST(metric AS VARCHAR), [
    CASE WHEN metric IS NULL THEN 'missing:metric' END,
    CASE WHEN length(rtrim(metric)) > 100 THEN 'too_long:metric' END,
    CASE WHEN length(rtrim(unit)) > 50 THEN 'too_long:unit' END,
    CASE WHEN length(rtrim(source)) > 255 THEN 'too_long:source' END,
    CASE WHEN count(*) OVER (PARTITION BY metric) > 1 AND metric IS NOT NULL THEN 'repeated:metric' END
  ] FROM health_metrics
), all_rows AS (
  SELECT * FROM ss UNION ALL SELECT * FROM st UNION ALL SELECT * FROM oc
  UNION ALL SELECT * FROM op UNION ALL SELECT * FROM vm UNION ALL SELECT * FROM ph
)
SELECT table_name, row_key, list_sort(list_filter(codes, lambda x: x IS NOT NULL)) AS reasons
FROM all_rows WHERE len(list_filter(codes, lambda x: x IS NOT NULL)) > 0
"""
