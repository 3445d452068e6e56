"""Several tables that are published together.

Every release of the set writes each of its tables to a partition of its own.  Readers know the
tables by views that show the partition of the current release, which one small view names.  So
a single statement turns all tables to a new release; until then nothing of it can be seen.
Files of earlier releases stay, and whoever still reads them can finish.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from .publish import quoted, table_exists

RELEASE = "release_id"


class TableSet:
    """Tables ``name``_<member> with their files under ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark, self.name, self.root = spark, name, root

    def exists(self) -> bool:
        return table_exists(self.spark, f"{self.name}_current")

    def read(self, member: str) -> DataFrame:
        """The published table of a member."""
        return self.spark.table(f"{self.name}_{member}")

    def new_release(self) -> str:
        return uuid.uuid4().hex

    def write(self, release: str, member: str, rows: DataFrame) -> DataFrame:
        """Write a member's table for a release, and read it back; readers don't see it yet."""
        path = self._path(release, member)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _path(self, release: str, member: str) -> str:
        return os.path.join(self.root, member, f"{RELEASE}={release}")

    def publish(self, release: str, written: dict[str, DataFrame]) -> None:
        """Turn readers of all members to a release, whose tables have been ``written``."""
        spark, current = self.spark, f"{self.name}_current"
        if not self.exists():
            spark.sql(f"CREATE VIEW {current} AS SELECT '' AS {RELEASE}")
        for member, rows in written.items():
            view, releases = f"{self.name}_{member}", f"{self.name}_{member}_releases"
            if not table_exists(spark, releases):
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
                place = quoted(os.path.join(self.root, member))
                spark.sql(f"CREATE TABLE {releases} ({columns}, {RELEASE} STRING) USING parquet PARTITIONED BY ({RELEASE}) LOCATION {place}")
            spark.sql(f"ALTER TABLE {releases} ADD PARTITION ({RELEASE} = '{release}') LOCATION {quoted(self._path(release, member))}")
            if not table_exists(spark, view):
                names = ", ".join(f"`{name}`" for name in rows.columns)
                spark.sql(f"CREATE VIEW {view} AS SELECT {names} FROM {releases} WHERE {RELEASE} = (SELECT {RELEASE} FROM {current})")
        spark.sql(f"CREATE OR REPLACE VIEW {current} AS SELECT '{release}' AS {RELEASE}")
