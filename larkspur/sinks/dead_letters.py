"""The dead-letter set: append-only JSON Lines partitioned by day.

Each rejected record is written with its JSON text and its error codes.  The sink
only appends: a rerun writes the same rows again and earlier files stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

COLUMNS = ["feed_id", "day", "row", "error"]


def append_dead_letters(rejects: DataFrame, path: str) -> None:
    """Append ``feed_id, day, row, error`` rows to the set at ``path``."""
    rejects.select(*COLUMNS).write.mode("append").partitionBy("day").json(path)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """All dead letters written to ``path`` so far."""
    return (
        spark.read.schema(schemas.DEAD_LETTER)
        .json(path)
        .select(F.col("feed_id"), F.col("day"), F.col("row"), F.col("error"))
    )
