"""Joins of the star schema: calendar lookup, orphans, cascades, wide views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstar.functions.dates import midnight_day

# A side is broadcast only when a row bound known before running proves it
# small; otherwise adaptive execution chooses from measured sizes.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int | None) -> DataFrame:
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df


def date_key_lookup(df: DataFrame, calendar: DataFrame, ts_column: str, key: str = "date_id",
                    truncate: bool = False, calendar_rows: int | None = None) -> DataFrame:
    """Left-join each row to the calendar day of a timestamp column.

    A timestamp matches only when it is exactly midnight of a calendar day,
    unless ``truncate`` is set; unmatched rows get a NULL ``key``.
    """
    ts = F.col(ts_column)
    day = F.to_date(ts) if truncate else midnight_day(ts)
    cal = calendar.select(F.col("full_date").alias("_cal_day"), F.col("date_id").alias(key))
    staged = df.withColumn("_lookup_day", day)
    joined = staged.join(bounded_broadcast(cal, calendar_rows),
                         F.col("_lookup_day") == F.col("_cal_day"), "left")
    return joined.drop("_lookup_day", "_cal_day")


def _present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def fk_orphans(child: DataFrame, parent: DataFrame, keys: list[str],
               parent_keys: list[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parent_keys = parent_keys or keys
    parents = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, keys)]).distinct()
    return child.where(_present(keys)).join(parents, keys, "left_anti").select(*child.columns)


def cascade_delete(children: dict[str, DataFrame], deleted: DataFrame, keys: list[str]) -> dict[str, DataFrame]:
    """Remove from each child every row whose key is among the deleted keys.

    Rows with a NULL key refer to nothing and stay.
    """
    gone = deleted.select(*keys).distinct()
    return {name: df.join(gone, keys, "left_anti").select(*df.columns) for name, df in children.items()}
