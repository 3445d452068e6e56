"""Batched loads into a relational table, applied as one upsert in the database.

JDBC writes from Spark are parallel and per partition, neither atomic across partitions
nor able to upsert.  So the rows (keys already made unique by the key collapse) are
written in batches of ``batch_size`` to a scratch table, and one set-based statement,
run by the caller's ``execute`` function inside a database transaction, merges the
scratch table into the target and drops it: the whole load applies or none of it.

The database must be reachable from every executor; an embedded database that only
one process can see cannot serve this job on a cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 1000


def postgres_upsert_sql(
    target: str, scratch: str, key: str, columns: Sequence[str], keep_on_update: Sequence[str] = ()
) -> str:
    """The merge statement for PostgreSQL: insert new keys, update the others."""
    cols = ", ".join(columns)
    updates = ", ".join(
        f"{c} = EXCLUDED.{c}" for c in columns if c != key and c not in keep_on_update
    )
    return (
        f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {scratch} "
        f"ON CONFLICT ({key}) DO UPDATE SET {updates}; DROP TABLE {scratch}"
    )


def batched_db_load(
    rows: DataFrame,
    url: str,
    target: str,
    key: str,
    properties: dict[str, str],
    execute: Callable[[str], None],
    keep_on_update: Sequence[str] = (),
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> int:
    """Write ``rows`` to a scratch table in batches, then merge it into ``target``.

    ``rows`` must have unique keys.  ``execute`` runs one SQL text in a transaction in
    the target database.  Returns the number of rows sent.
    """
    scratch = f"{target}_load_{uuid.uuid4().hex[:12]}"
    sent = rows.count()
    (
        rows.write.format("jdbc")
        .option("url", url)
        .option("dbtable", scratch)
        .option("batchsize", str(batch_size))
        .options(**properties)
        .mode("errorifexists")
        .save()
    )
    execute(postgres_upsert_sql(target, scratch, key, rows.columns, keep_on_update))
    return sent
