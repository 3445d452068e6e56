"""Column functions over Spark variants parsed from JSON text.

A variant keeps each JSON value's type, which plain ``from_json`` casts lose:
the number ``7`` and the string ``"7"`` must be told apart when validating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's names for integral variant scalars (JSON numbers written without a fraction
# that fit 64 bits).
INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def variant_type(v: Column) -> Column:
    """Spark's type name of a variant, e.g. ``STRING``, ``DECIMAL(4,2)``, ``VOID``."""
    return F.schema_of_variant(v)


def json_kind(v: Column) -> Column:
    """Coarse JSON kind of a variant field.

    One of ``absent`` (SQL NULL, the key was missing), ``null``, ``string``, ``number``,
    ``boolean``, ``array``, ``object``.
    """
    t = variant_type(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(
            t.isin(*INTEGRAL_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"),
            F.lit("number"),
        )
        .otherwise(F.lit("other"))
    )


def is_number(v: Column) -> Column:
    t = variant_type(v)
    return t.isin(*INTEGRAL_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def truthy(v: Column) -> Column:
    """JSON truthiness as a dynamic language reads it.

    Absent, null, false, 0, "" and empty containers are false; everything else,
    including the string ``"false"``, is true.
    """
    t = variant_type(v)
    as_double = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(is_number(v), F.isnan(as_double) | (as_double != 0))
        .when(t.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .otherwise(F.lit(True))
    )
