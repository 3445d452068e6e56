"""Taking customers out of stored order data, while their orders stay.

Orders of a forgotten customer belong to customer 0 from then on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.coerce import NUMERIC_TEXT
from ..functions.strict_json import Number, json_text

NOBODY = 0
EXACT_DIGITS = 38  # numbers with more digits are read as floating point
NUMERIC = re.compile(NUMERIC_TEXT.replace(r"\z", r"\Z"))


def names_customer(value: object, customers: Collection[int]) -> bool:
    """Whether a JSON value reads as one of ``customers``, by the rule for order fields."""
    if isinstance(value, Number):
        exact = Decimal(value) if len(value) <= EXACT_DIGITS else Decimal(float(value))
        return exact in customers
    return isinstance(value, str) and bool(NUMERIC.match(value.strip(" "))) and Decimal(value.strip(" ")) in customers


def forget_in_body(body: str | None, customers: Collection[int]) -> str | None:
    """A page without the ``customers``: their records get customer 0 and lose their note.

    A body that can't be read becomes None if it holds a customer's number; any other body
    without the customers is returned as it is.
    """
    if body is None:
        return None
    try:
        page = json.loads(body, parse_int=Number, parse_float=Number, parse_constant=Number)
    except (ValueError, RecursionError):
        return None if any(int(digits) in customers for digits in re.findall("[0-9]+", body)) else body
    data = page.get("data") if isinstance(page, dict) else None
    found = [x for x in data if isinstance(x, dict) and names_customer(x.get("customer_id"), customers)] if isinstance(data, list) else []
    for record in found:
        record["customer_id"] = Number(NOBODY)
        record.pop("note", None)
    return json_text(page) if found else body


def forget_in_pages(attempts: DataFrame, customers: Collection[int]) -> DataFrame:
    """Landed attempts, row for row, without the customers."""
    listed = frozenset(customers)

    # Not by Arrow, whose batches of thousands of pages take hundreds of megabytes; these have a hundred rows.
    forget = F.udf(lambda body: forget_in_body(body, listed), "string", useArrow=False)
    return attempts.withColumn("body", forget("body"))


def forget_in_rows(rows: DataFrame, customers: Collection[int]) -> DataFrame:
    """Rows with a ``customer_id``, those of the customers with 0 instead."""
    listed = F.col("customer_id").isin(*customers)
    return rows.withColumn("customer_id", F.when(listed, F.lit(NOBODY).cast("long")).otherwise(F.col("customer_id")))
