"""Decimal conformance and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltstar.functions.casts import try_cast


def to_decimal(c: Column, precision: int, scale: int, source: T.DataType | None) -> tuple[Column, Column]:
    """Convert a column to decimal(precision, scale).

    Values round half away from zero. Returns ``(value, invalid)`` where
    ``invalid`` is true when a present value does not fit or is not a
    number. Text must already have its missing tokens turned into NULL;
    NaN doubles count as missing.
    """
    target = f"decimal({precision},{scale})"
    if isinstance(source, (T.DoubleType, T.FloatType)):
        present = c.isNotNull() & ~F.isnan(c)
        value = F.when(present, try_cast(c, target))
    else:
        present = c.isNotNull()
        value = try_cast(c, target)
    return value, present & value.isNull()


def format_amount(c: Column, scale: int, grouped: bool = False) -> Column:
    """Text of a decimal rounded half to even to ``scale`` places,
    optionally with comma thousands separators."""
    rounded = F.bround(c, scale)
    if grouped:
        return F.format_number(rounded, scale)
    return try_cast(rounded, f"decimal(38,{scale})").cast("string")
