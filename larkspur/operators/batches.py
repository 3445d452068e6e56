"""Write batches of a feed day's valid records, and the running total of rows sent.

Cutting records in load order into batches of ``size`` gives batch ``b`` exactly
``min(size, valid - (b - 1) * size)`` rows and a running total of ``min(b * size,
valid)``.  So the report needs only each feed day's count of valid records: no window
over the records, which would put a whole day into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pages import DAY_KEY

DEFAULT_BATCH_SIZE = 1000


def batch_progress(day_counts: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """``day_counts`` has ``feed_id, day, valid`` for passing feed days."""
    if size < 1:
        raise ValueError("batch size must be at least 1")
    n = F.col("valid")
    batches = F.ceil(n / F.lit(size)).cast("int")
    with_batches = day_counts.filter(n > 0).select(
        *DAY_KEY, n, F.explode(F.sequence(F.lit(1), batches)).alias("batch")
    )
    b = F.col("batch").cast("long")
    return with_batches.select(
        *DAY_KEY,
        F.col("batch").cast("int"),
        F.least(F.lit(size).cast("long"), n - (b - 1) * size).cast("int").alias("rows"),
        F.least(b * size, n).cast("long").alias("running_total"),
    )
