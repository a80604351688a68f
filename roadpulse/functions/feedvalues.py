"""Typed extraction of loosely typed feed values held as VARIANT.

Poll documents are parsed once with ``try_parse_json``; every record field is
then read with an explicit target type and an explicit rule for what counts as
a valid value, instead of relying on schema inference (which silently nulls a
numeric string in a long field or a fraction in an integer field).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def field(v: Column, key: str) -> Column:
    """The VARIANT value under ``key`` (null when absent or when ``v`` is not an object)."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_integral(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.isin(*_INTEGRAL) | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit(False))


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(
        t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False)
    )


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == F.lit("STRING"), F.lit(False))


def as_long_exact(v: Column) -> Column:
    """An integral JSON number as bigint, else null (used for epoch-millisecond keys)."""
    return F.when(is_integral(v), F.try_variant_get(v, "$", "bigint"))


def _rounded_decimal(v: Column) -> Column:
    num = F.when(is_number(v) | is_string(v), F.try_variant_get(v, "$", "decimal(38,10)"))
    # round() on decimals is HALF_UP: half away from zero.
    return F.round(num, 0)


def as_int(v: Column) -> Column:
    """A number or numeric string, rounded half away from zero, as int; else null."""
    return _rounded_decimal(v).try_cast("int")


def as_long(v: Column) -> Column:
    return _rounded_decimal(v).try_cast("bigint")


def as_double(v: Column) -> Column:
    """A number or numeric string as double; else null."""
    return F.when(is_number(v) | is_string(v), F.try_variant_get(v, "$", "double"))


def as_bool(v: Column) -> Column:
    return F.when(vtype(v) == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))


def as_string(v: Column) -> Column:
    """A string kept as is; a number as its decimal text; anything else null."""
    return F.when(is_string(v) | is_number(v), F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """The feed's text rule: only a non-empty string survives, byte for byte; else null."""
    s = F.when(is_string(v), F.try_variant_get(v, "$", "string"))
    return F.when(s != F.lit(""), s)


def as_point(v: Column) -> Column:
    """``{x, y}`` with numeric x and y -> point; else null."""
    x, y = field(v, "x"), field(v, "y")
    ok = is_number(x) & is_number(y)
    return F.when(
        ok,
        F.struct(
            (F.try_variant_get(x, "$", "double") + F.lit(0.0)).alias("x"),
            (F.try_variant_get(y, "$", "double") + F.lit(0.0)).alias("y"),
        ),
    )


def as_line(v: Column) -> Column:
    """A list of ``{x, y}`` vertices -> line; null when not a list or any vertex is invalid."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    pts = F.transform(arr, as_point)
    return F.when(arr.isNotNull() & F.forall(pts, lambda p: p.isNotNull()), pts)
