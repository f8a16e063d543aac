"""JSON payload expressions on Spark's variant type.

A payload is parsed once into a variant; fields are then read with
``try_variant_get``, which tells an absent key (SQL null) from an explicit
JSON null (a variant null). Reading a field as ``variant`` first lets a job
check the JSON type before converting, so a number is never mistaken for
text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargopulse.functions.numbers import parse_number

# Optional JSON white space, then an opening brace.
_OBJECT_START = r"^[ \t\n\r]*\{"


def parse_json(text: Column) -> Column:
    """A variant, or null when the text is not valid JSON."""
    return F.try_parse_json(text)


def parse_object(text: Column) -> Column:
    """A variant when the text is a valid JSON object, else null."""
    return F.when(text.rlike(_OBJECT_START), F.try_parse_json(text))


def field(v: Column, path: str) -> Column:
    """The sub-value at ``path`` as a variant; SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def is_absent(x: Column) -> Column:
    """True when the key was not present (SQL null from the path read)."""
    return x.isNull()


def is_json_null(x: Column) -> Column:
    """True for an explicit JSON null, false for any other present value."""
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def kind(x: Column) -> Column:
    """The JSON type name of a value: STRING, BIGINT, DOUBLE, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(x)


def is_text(x: Column) -> Column:
    """True for a JSON string."""
    return F.coalesce(kind(x) == F.lit("STRING"), F.lit(False))


def is_object(x: Column) -> Column:
    """True for a JSON object."""
    return F.coalesce(kind(x).startswith("OBJECT"), F.lit(False))


def is_number(x: Column) -> Column:
    """True for a JSON number of any width."""
    k = kind(x)
    return F.coalesce(
        k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL"),
        F.lit(False),
    )


def as_text(x: Column) -> Column:
    """The value when it is JSON text, else null."""
    return F.when(is_text(x), F.try_variant_get(x, "$", "string"))


def as_double(x: Column) -> Column:
    """A finite JSON number, or decimal text, as a double; null otherwise."""
    number = F.when(is_number(x), F.try_variant_get(x, "$", "double")).otherwise(parse_number(F.trim(as_text(x))))
    return F.when(F.abs(number) < float("inf"), number)
