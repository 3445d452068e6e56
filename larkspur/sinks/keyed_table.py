"""A table with a unique key, laid out so that a load rewrites only what it changes.

Rows lie in buckets of neighbouring keys: orders that are placed together are changed together, so
a night's load touches few buckets however large the table is.  A load writes new files for the
buckets it touches, audits them, and defines a table whose other partitions are the old files.
Readers know the table by the name of a view, which one statement then turns to the new
definition: they see the whole previous table or the whole new one.  Old files stay, so whoever
still reads the previous table can finish.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from .publish import AuditError, audit_table, quoted, table_exists

BUCKETS = 64
SPAN = 10_000  # consecutive keys that always share a bucket
BUCKET = "key_bucket"
PARTS = "larkspur.parts"


def bucket_of(key: str, buckets: int = BUCKETS, span: int = SPAN) -> Column:
    """The bucket of a whole-number key."""
    return F.pmod(F.floor(F.col(key) / span), F.lit(buckets)).cast("int")


def buckets_in(keys: DataFrame, key: str, buckets: int = BUCKETS, span: int = SPAN) -> list[int]:
    """The buckets that the keys of a frame lie in, ``buckets`` at most; null keys lie in none."""
    found = keys.select(bucket_of(key, buckets, span).alias(BUCKET)).distinct().collect()
    return sorted(r[0] for r in found if r[0] is not None)


class KeyedTable:
    """The table ``name`` with its files under ``root``; ``required`` columns must be filled."""

    def __init__(
        self, spark: SparkSession, name: str, root: str, key: str, schema: StructType, required: Sequence[str], buckets: int = BUCKETS, span: int = SPAN
    ) -> None:
        self.spark, self.name, self.root, self.key, self.schema, self.required = spark, name, root, key, schema, list(required)
        self.buckets, self.span = buckets, span

    def exists(self) -> bool:
        return table_exists(self.spark, self.name)

    def version(self) -> str:
        """The name of the partitioned table that readers see now; it never changes."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{PARTS}')").first()["value"]

    def touched(self, rows: DataFrame) -> list[int]:
        return buckets_in(rows, self.key, self.buckets, self.span)

    def read(self, touched: list[int] | None = None) -> DataFrame:
        """The table, or those of its buckets that are ``touched``; other files are not read."""
        if touched is None:
            return self.spark.table(self.name)
        return self.spark.table(self.version()).filter(F.col(BUCKET).isin(touched)).select(*self.schema.fieldNames())

    def _locations(self, parts: str) -> dict[int, str]:
        """Where each bucket of a partitioned table lies."""
        found = {}
        for row in self.spark.sql(f"SHOW PARTITIONS {parts}").collect():
            bucket = row["partition"].split("=")[1]
            about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {parts} PARTITION ({BUCKET} = {bucket})").filter("col_name = 'Location'")
            found[int(bucket)] = about.first()["data_type"]
        return found

    def replace(self, rows: DataFrame, touched: list[int] | None = None) -> DataFrame:
        """Publish ``rows`` as all there is in the ``touched`` buckets, by default in the whole table.

        Columns that the published table has beside ``schema`` keep their values.  Returns the
        published table.  It stays as it was if the audit or any earlier step fails.
        """
        if touched == []:
            return self.read()
        spark, version = self.spark, os.path.join(self.root, "versions", uuid.uuid4().hex)
        own, others = set(self.schema.fieldNames()), []
        if self.exists():
            others = [f for f in self.read().schema if f.name not in own]
        if others:
            now = spark.table(self.version())
            now = now if touched is None else now.filter(F.col(BUCKET).isin(touched))
            rows = rows.join(now.select(self.key, *(f.name for f in others)), self.key, "left")
        schema = StructType([*self.schema, *others])
        typed = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema), bucket_of(self.key, self.buckets, self.span).alias(BUCKET))
        typed.repartition(BUCKET).write.partitionBy(BUCKET).parquet(version)
        with_bucket = StructType([*schema]).add(BUCKET, IntegerType())
        written = spark.read.schema(with_bucket).parquet(version)
        problems = {k: v for k, v in audit_table(written, [self.key], self.required).items() if k != "rows" and v}
        if problems:
            raise AuditError(f"table {self.name} not published, audit failed: {problems}")
        filled = [r[0] for r in written.select(BUCKET).distinct().collect()]
        stray = set(filled) - set(filled if touched is None else touched)
        if stray:
            raise AuditError(f"table {self.name} not published, rows lie in other buckets: {sorted(stray)}")

        places = {} if touched is None or not self.exists() else self._locations(self.version())
        places = {b: path for b, path in places.items() if b not in touched} | {b: f"{version}/{BUCKET}={b}" for b in filled}
        parts = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in with_bucket)
        spark.sql(f"CREATE TABLE {parts} ({columns}) USING parquet PARTITIONED BY ({BUCKET}) LOCATION {quoted(version)}")
        if places:
            spark.sql(f"ALTER TABLE {parts} ADD " + " ".join(f"PARTITION ({BUCKET} = {b}) LOCATION {quoted(path)}" for b, path in sorted(places.items())))
        names = ", ".join(f"`{name}`" for name in schema.fieldNames())
        spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('{PARTS}' = '{parts}') AS SELECT {names} FROM {parts}")
        return self.read()
