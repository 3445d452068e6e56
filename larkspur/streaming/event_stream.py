"""The event stream stored as a table, each event once.

Events may be delivered again at any later time.  A micro-batch is compared only with stored
events of the dates it brings, and its part of the table is replaced when the batch runs again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from .. import schemas
from ..functions.timecols import utc_date
from ..runtime import persist
from .state import read_if_present, write_batch_part

STORED_EVENTS = StructType([*schemas.EVENTS, StructField("event_date", DateType())])


class EventWriter:
    """Adds the events of a micro-batch that the table at ``path`` doesn't have yet."""

    def __init__(self, path: str):
        self.path = path

    def _stored_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if read_if_present(spark, self.path) is None:
            return None
        with_batch = StructType([*STORED_EVENTS, StructField("batch_id", LongType())])
        return spark.read.schema(with_batch).parquet(self.path).filter(F.col("batch_id") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events = persist(batch.withColumn("event_date", utc_date(F.col("ts"))).distinct())
        new, stored = events, self._stored_before(batch.sparkSession, batch_id)
        if stored is not None:
            dates = [r[0] for r in events.select("event_date").distinct().collect()]
            same_dates = F.col("event_date").isin([d for d in dates if d])
            stored = stored.filter(same_dates | F.col("event_date").isNull() if None in dates else same_dates)
            same = [events[c].eqNullSafe(stored[c]) for c in STORED_EVENTS.fieldNames()]
            new = events.join(stored, same, "left_anti")
        write_batch_part(new, self.path, batch_id, partition_by=["event_date"])
        events.unpersist()


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_EVENTS).parquet(path).select(*STORED_EVENTS.fieldNames())


def run_event_stream(
    spark: SparkSession, source_dir: str, state_dir: str, file_glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Store what has arrived in ``source_dir`` since the last call; return the table."""
    reader = spark.readStream.schema(schemas.EVENTS).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = os.path.join(state_dir, "events")
    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(EventWriter(table))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_events(spark, table)
