"""Rewriting tolerant JSON, as feeds send it, to strict JSON.

Spark's own JSON functions round long numbers, so this one step reads the text in Python.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.types import StringType


class Number(str):
    """A number with the digits it was sent with."""


def json_text(value) -> str:
    """A value read with its numbers as ``Number``, as JSON."""
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k)}: {json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(json_text, value)) + "]"
    return str(value) if isinstance(value, Number) else json.dumps(value)


def strict_text(body: str | None) -> str | None:
    """``body`` as strict JSON, or None when it isn't exactly one JSON value.

    Of keys that an object repeats the last counts; bare ``NaN`` and infinities become strings.
    """
    if body is None:
        return None
    try:
        return json_text(json.loads(body, parse_int=Number, parse_float=Number, parse_constant=str))
    except (ValueError, RecursionError):
        return None


# Not by Arrow, whose batches of thousands of pages take hundreds of megabytes; these have a hundred rows.
strict_json = F.udf(strict_text, StringType(), useArrow=False)
