"""Casting that yields NULL instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import types as T


def try_cast(c: Column, to: str | T.DataType) -> Column:
    return c.try_cast(to)
