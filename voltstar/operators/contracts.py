"""Declarative table rules, enforced as one projection before a write.

Parquet stores whatever it is given, so the rules a relational warehouse
checks on insert (required columns, decimal precision, text widths, ranges,
allowed values, key uniqueness) are expressed here as column expressions.
Every broken rule becomes a reason code; a row is accepted when it has none.

Two spellings of reason codes are used: ``name_missing`` style for the
loaders and ``missing:name`` style for seed tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltstar.functions.casts import try_cast
from voltstar.functions.dates import parse_date
from voltstar.functions.numbers import to_decimal
from voltstar.functions.text import fit_char, map_boolean, nullify, too_long

NO_DEFAULT = object()


@dataclass(frozen=True)
class Col:
    """One column of a warehouse table and the rules it carries."""

    name: str
    kind: str                      # decimal, varchar, char, text, int, long, boolean, date, timestamp
    precision: int = 0
    scale: int = 0
    length: int = 0                # width of varchar and char
    required: bool = False
    low: str | None = None         # inclusive bounds, as decimal text
    high: str | None = None
    allowed: tuple[str, ...] | None = None
    default: object = NO_DEFAULT
    code: str | None = None        # reason-code stem, defaults to the name
    range_code: str = "out_of_range"

    @property
    def spark_type(self) -> T.DataType:
        return {
            "decimal": T.DecimalType(self.precision, self.scale) if self.precision else None,
            "varchar": T.StringType(), "char": T.StringType(), "text": T.StringType(),
            "int": T.IntegerType(), "long": T.LongType(), "boolean": T.BooleanType(),
            "date": T.DateType(), "timestamp": T.TimestampNTZType(),
        }[self.kind]

    @property
    def stem(self) -> str:
        return self.code or self.name


@dataclass(frozen=True)
class Table:
    """A warehouse table: ordered columns, key columns and a description."""

    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    description: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])


def _code(col: Col, kind: str, style: str) -> str:
    if style == "prefix":
        return f"{kind}:{col.name}"
    return f"{col.stem}_{kind}"


def conform_column(c: Column, col: Col, source: T.DataType | None, style: str = "suffix"
                   ) -> tuple[Column, list[tuple[Column, str]]]:
    """Convert one input column to the column's type and list its rule checks.

    Text input must already have missing tokens turned into NULL. Returns the
    typed value and ``(broken, code)`` pairs; NULL passes every rule except
    ``required``.
    """
    checks: list[tuple[Column, str]] = []
    text_source = source is None or isinstance(source, T.StringType)
    if col.required:
        checks.append((c.isNull(), _code(col, "missing", style)))
    if col.kind == "decimal":
        value, bad = to_decimal(c, col.precision, col.scale, source)
        checks.append((bad, _code(col, "invalid" if style == "suffix" else "overflow", style)))
    elif col.kind in ("varchar", "char"):
        long_ = too_long(c, col.length)
        checks.append((F.coalesce(long_, F.lit(False)), _code(col, "too_long", style)))
        value = F.when(~long_, fit_char(c, col.length)).otherwise(c) if col.kind == "char" else c
    elif col.kind == "boolean":
        value = map_boolean(c) if text_source else c
    elif col.kind == "date":
        if text_source:
            value = parse_date(c)
            checks.append((c.isNotNull() & value.isNull(), _code(col, "unparseable", style)))
        else:
            value = c.cast("date")
    elif col.kind in ("int", "long"):
        value = try_cast(c, col.spark_type)
        checks.append((c.isNotNull() & value.isNull(), _code(col, "invalid" if style == "suffix" else "overflow", style)))
    elif col.kind == "timestamp":
        value = c if not text_source else try_cast(c, "timestamp_ntz")
    else:
        value = c
    if col.low is not None or col.high is not None:
        inside = F.lit(True)
        if col.low is not None:
            inside = inside & (value >= F.lit(Decimal(col.low)))
        if col.high is not None:
            inside = inside & (value <= F.lit(Decimal(col.high)))
        checks.append((~F.coalesce(inside, F.lit(True)), _code(col, col.range_code, style)))
    if col.allowed is not None:
        checks.append((~F.coalesce(value.isin(*col.allowed), F.lit(True)),
                       _code(col, "not_allowed", style)))
    return value.cast(col.spark_type) if col.kind != "decimal" else value, checks


def reasons(checks: list[tuple[Column, str]]) -> Column:
    """Sorted array of the codes whose check is true."""
    if not checks:
        return F.array().cast("array<string>")
    flagged = F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(code)) for bad, code in checks])
    # array_except drops the NULLs and repeats in one compiled expression;
    # lambda-based array functions would run interpreted.
    return F.sort_array(F.array_except(flagged, F.array(F.lit(None).cast("string"))))


def conform(df: DataFrame, table: Table, sources: dict[str, Column] | None = None,
            style: str = "suffix", text_input: bool = False, keep: tuple[str, ...] = (),
            reasons_col: str = "reasons", exclude: tuple[str, ...] = ()) -> DataFrame:
    """Conform ``df`` to ``table`` and add the array of broken-rule codes.

    ``sources`` maps target columns to input expressions (default: the column
    of the same name). Columns absent from the input take their default, an
    explicit NULL stays NULL. With ``text_input`` the missing tokens of text
    inputs become NULL first. ``keep`` lists input columns carried along;
    ``exclude`` lists table columns the caller fills later (such as keys).
    """
    sources = sources or {}
    types = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = [F.col(k) for k in keep]
    checks: list[tuple[Column, str]] = []
    for col in table.columns:
        if col.name in exclude:
            continue
        if col.name in sources:
            expr = sources[col.name]
            source_type = None
        elif col.name in types:
            expr = F.col(col.name)
            source_type = types[col.name]
        elif col.default is not NO_DEFAULT:
            out.append(F.lit(col.default).cast(col.spark_type).alias(col.name))
            continue
        else:
            out.append(F.lit(None).cast(col.spark_type).alias(col.name))
            if col.required:
                checks.append((F.lit(True), _code(col, "missing", style)))
            continue
        is_text = source_type is None or isinstance(source_type, T.StringType)
        if text_input and is_text:
            expr = nullify(expr)
        value, col_checks = conform_column(expr, col, source_type, style)
        out.append(value.alias(col.name))
        checks.extend(col_checks)
    return df.select(*out, reasons(checks).alias(reasons_col))


def repeated_keys(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's non-NULL key occurs more than once.

    Counts are a partial-then-final aggregate, so a hot key is combined on
    the map side; the repeated keys are joined back on the key.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    aliases = [f"_rk{i}" for i in range(len(keys))]
    counted = (df.where(present)
               .groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)]).count().where("count > 1")
               .select(*aliases, F.lit(True).alias(flag)))
    cond = [F.col(k) == F.col(a) for k, a in zip(keys, aliases)]
    joined = df.join(counted, cond, "left")
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def add_reason(df: DataFrame, flag: str, code: str, reasons_col: str = "reasons") -> DataFrame:
    """Merge one more flagged code into the sorted reasons array."""
    merged = F.when(F.col(flag), F.sort_array(F.array_union(
        F.col(reasons_col), F.array(F.lit(code))))).otherwise(F.col(reasons_col))
    return df.withColumn(reasons_col, merged).drop(flag)


def stored_checks(table: Table, skip: tuple[str, ...] = ()) -> list[tuple[Column, str]]:
    """Rule checks over a table already stored with its declared types.

    Only the rules a typed file cannot enforce remain: required columns,
    text widths (trailing blanks ignored), inclusive ranges and allowed
    values. NULL passes every rule except ``required``.
    """
    checks: list[tuple[Column, str]] = []
    for col in table.columns:
        if col.name in skip:
            continue
        c = F.col(col.name)
        if col.required:
            checks.append((c.isNull(), _code(col, "missing", "suffix")))
        if col.kind in ("varchar", "char"):
            checks.append((too_long(c, col.length), _code(col, "too_long", "suffix")))
        if col.low is not None:
            checks.append((c < F.lit(Decimal(col.low)), _code(col, col.range_code, "suffix")))
        if col.high is not None:
            checks.append((c > F.lit(Decimal(col.high)), _code(col, col.range_code, "suffix")))
        if col.allowed is not None:
            checks.append((~c.isin(*col.allowed), _code(col, "not_allowed", "suffix")))
    return checks
