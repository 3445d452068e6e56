"""The load run log: per-feed summaries and runs left unfinished."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.timecols import MICROS_PER_HOUR


def run_summary(runs: DataFrame) -> DataFrame:
    """Per feed: runs by outcome, unfinished runs, days run and the last successful day."""
    outcome = F.col("outcome")
    return runs.groupBy("feed_id").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(outcome == "success").cast("long").alias("succeeded"),
        F.count_if(outcome == "refused").cast("long").alias("refused"),
        F.count_if(outcome == "failed").cast("long").alias("failed"),
        F.count_if(F.col("finished_at").isNull()).cast("long").alias("unfinished"),
        F.count_distinct("day").cast("int").alias("days_run"),
        F.max(F.when(outcome == "success", F.col("day"))).alias("last_success_day"),
    )


def stale_runs(runs: DataFrame, as_of: Column, max_hours: float) -> DataFrame:
    """Unfinished runs started more than ``max_hours`` before ``as_of``, and whether a
    later run of the same feed day replaced them."""
    cutoff = F.unix_micros(as_of) - F.lit(int(max_hours * MICROS_PER_HOUR))
    latest = F.max("started_at").over(Window.partitionBy("feed_id", "day"))
    return (
        runs.withColumn("_latest", latest)
        .filter(F.col("finished_at").isNull() & (F.unix_micros("started_at") < cutoff))
        .select(
            "run_id", "feed_id", "day", "started_at",
            (F.col("_latest") > F.col("started_at")).alias("superseded"),
        )
    )


# Reference SQL (DuckDB) over the run log, for tests.
RUN_SUMMARY_SQL = """
SELECT feed_id, count(*) AS runs,
  count(*) FILTER (WHERE outcome = 'success') AS succeeded,
  count(*) FILTER (WHERE outcome = 'refused') AS refused,
  count(*) FILTER (WHERE outcome = 'failed') AS failed,
  count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
  count(DISTINCT day) AS days_run,
  max(day) FILTER (WHERE outcome = 'success') AS last_success_day
FROM load_runs GROUP BY feed_id
"""

STALE_RUNS_SQL = """
SELECT r.run_id, r.feed_id, r.day, r.started_at,
  EXISTS (SELECT 1 FROM load_runs o WHERE o.feed_id = r.feed_id AND o.day = r.day
          AND o.started_at > r.started_at) AS superseded
FROM load_runs r
WHERE r.finished_at IS NULL
  AND r.started_at < TIMESTAMPTZ '2026-09-25 00:00:00+00' - INTERVAL 6 HOUR
"""
