"""Data profiling: shape, missing cells and duplicate rows.

Duplicates are counted with one grouped aggregate over a digest of all
profiled columns (NULL equals NULL), so identical rows are combined on the map
side even when one row value holds a large share of the table, and a task keeps
32 bytes of a row however wide it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltstar.functions.text import is_missing


def missing_cell(df: DataFrame, name: str, tokens: bool) -> Column:
    """True when a cell counts as missing: NULL, NaN for floating columns,
    and with ``tokens`` the missing-value texts for string columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if tokens and isinstance(dtype, T.StringType):
        return is_missing(c)
    return c.isNull()


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of the cells of a row. Each cell is written with its length, so
    different rows never give the same text. -0.0 equals 0.0."""
    floating = {f.name for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    cells = [(F.col(c) + F.lit(0.0) if c in floating else F.col(c)).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in cells]), 256))


def profile(df: DataFrame, columns: list[str], tokens: bool = True) -> DataFrame:
    """One row: rows, columns, missing cells and duplicate rows over
    ``columns`` (rows equal in all of them, after the first of each group)."""
    missing_in_row = reduce(lambda a, b: a + b,
                            [missing_cell(df, c, tokens).cast("long") for c in columns])
    groups = df.select(row_digest(df, columns).alias("_row"), missing_in_row.alias("_missing")).groupBy("_row").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_missing").alias("_missing"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(columns)).cast("int").alias("columns"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("long").alias("missing_values"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def column_missing(df: DataFrame, table: str, token_columns: set[str]) -> DataFrame:
    """Per column of ``df``: the table's row count and its missing cells,
    from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(missing_cell(df, c, c in token_columns)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                      for i, c in enumerate(df.columns)])
    return df.agg(*aggs).select(F.lit(table).alias("table_name"), F.inline(cells), F.col("_rows").alias("rows")) \
        .select("table_name", "column_name", "rows", "missing")


def repeated_key_values(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Each non-NULL key value of ``keys`` that occurs in two or more rows."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counted = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    return counted.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                          F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                          "occurrences")


def enum_breaks(df: DataFrame, table: str, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Rows whose value is outside ``allowed`` (exact match; NULL passes)."""
    first = df.columns[0]
    return df.where(~F.col(column).isin(*allowed)).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(first).cast("string").alias("row_key"), F.col(column).alias("value"))
