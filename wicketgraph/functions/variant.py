"""Column helpers over Spark's variant type for reading loosely typed JSON.

A JSON key that is absent and a key that holds JSON null must be told apart:
casting a variant object to a struct whose fields are themselves ``variant``
gives SQL NULL for an absent key and a variant null for an explicit ``null``.
Every helper here is a built-in expression, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names that schema_of_variant gives for integer JSON numbers.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


# Put behind a text to see whether its first JSON value is all of it; long and random, so no text holds it.
_END_MARK = "end of text 6f1d0c52b7e94a3d8a0e4b7c91f2d365"


def with_end_mark(text: Column) -> Column:
    """``text`` as the first element of a JSON array whose second and last one is a mark.

    JSON readers stop after the first value. Only if the text is exactly one
    value does the mark come second; see :func:`marked_value`.
    """
    return F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]'))


def is_marked(parsed: Column) -> Column:
    """True when a parsed :func:`with_end_mark` text was exactly one value, which is then its first element."""
    return F.try_variant_get(parsed, "$[1]", "string") == F.lit(_END_MARK)


def marked_value(parsed: Column) -> Column:
    """The value from a parsed :func:`with_end_mark` text, or NULL when the text was not exactly one."""
    return F.when(is_marked(parsed), F.try_variant_get(parsed, "$[0]", "variant"))


def is_one_value(text: Column) -> Column:
    """True when the text is exactly one JSON value; objects may repeat keys."""
    items = F.from_json(with_end_mark(text), "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(F.get(items, 1) == F.lit(_END_MARK), F.lit(False))


def as_struct(v: Column, layout: str) -> Column:
    """The variant cast to ``layout`` when it is an object, else NULL."""
    return F.try_variant_get(v, "$", layout)


def as_array(v: Column) -> Column:
    """The variant as ``array<variant>`` when it is an array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def present(v: Column) -> Column:
    """True when the key was in its object, even with a JSON null value."""
    return v.isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def is_integer_or_null(v: Column) -> Column:
    """True for a JSON integer or JSON null; a number written with a fraction or exponent,
    text or a boolean is neither. (The variant parser stores ``4.0`` as a decimal.)"""
    return F.is_variant_null(v) | F.schema_of_variant(v).isin(*INTEGER_TYPES)


def text_or_default(v: Column, default: str) -> Column:
    """Scalar as text (numbers as their digits); ``default`` when absent; NULL for JSON null."""
    return F.when(v.isNull(), F.lit(default)).otherwise(F.try_variant_get(v, "$", "string"))


def long_or_default(v: Column, default: int) -> Column:
    return F.when(v.isNull(), F.lit(default).cast("bigint")).otherwise(
        F.try_variant_get(v, "$", "bigint")
    )


def text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def first_non_null(arr: Column) -> Column:
    return F.get(F.array_compact(arr), 0)
