"""Write, audit, then publish a table in one step.

A new version of a table is written to its own folder apart from the live one, audited
(keys unique and present, required columns filled), and only then made visible by
repointing the catalog table at the new folder with one ``ALTER TABLE ... SET
LOCATION``.  Readers that resolve the table by name see the whole previous version or
the whole new one.  Any failure before the repoint leaves the previous version live;
old folders are kept, so a version can be restored by pointing back at it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class AuditError(RuntimeError):
    """A table version failed its audit and was not published."""


def quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def audit_table(df: DataFrame, key: Sequence[str], required: Sequence[str]) -> dict:
    """Count key duplicates and NULLs in ``required`` columns; one pass plus a key count."""
    nulls = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in required],
    ).first()
    distinct_keys = df.select(*key).distinct().count()
    report = {"rows": nulls["rows"], "duplicate_keys": nulls["rows"] - distinct_keys}
    report.update({f"null_{c}": nulls[c] for c in required})
    return report


def publish_table(
    df: DataFrame,
    name: str,
    root: str,
    key: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` under ``root`` and publish it.

    Returns the published table, read by name.
    """
    spark = df.sparkSession
    version = os.path.join(root, "versions", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(version)
    written = spark.read.parquet(version)
    report = audit_table(written, key, required)
    problems = {k: v for k, v in report.items() if k != "rows" and v}
    if problems:
        raise AuditError(f"table {name} not published, audit failed: {problems}")
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(version)}")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {quoted(version)}")
    return spark.table(name)


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
