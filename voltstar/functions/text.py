"""Missing-value tokens, flag mapping and text normal forms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that the landed CSV files use for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>")


def is_missing(c: Column) -> Column:
    """True for NULL and for the exact missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def nullify(c: Column) -> Column:
    """Turn the missing-value tokens into NULL; other text is unchanged."""
    return F.when(~is_missing(c), c)


def map_boolean(c: Column) -> Column:
    """'true'/'false' in any letter case become booleans; anything else NULL."""
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def too_long(c: Column, limit: int) -> Column:
    """Longer than ``limit`` characters once trailing blanks are ignored."""
    return F.length(F.rtrim(c)) > F.lit(limit)


def fit_char(c: Column, width: int) -> Column:
    """Store text in a fixed-width field: trailing blanks cut, then padded."""
    return F.rpad(F.rtrim(c), width, " ")


def _normal_text_udf():
    # Built inside a factory so the function ships to Python workers by
    # value and workers need not import this package.
    def normal_form(s: pd.Series) -> pd.Series:
        import unicodedata

        def one(v):
            if v is None:
                return None
            return " ".join(unicodedata.normalize("NFC", v).split()).casefold()
        return s.map(one)
    return F.pandas_udf(normal_form, T.StringType())


normal_text = _normal_text_udf()
