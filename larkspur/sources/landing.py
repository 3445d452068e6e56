"""The landed pages as a table that keeps the attempts of a page together.

Choosing the accepted body of each page needs all its attempts in one place.  Stored in buckets of
the page key, they are there already, so no page body is shuffled however often the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.pages import PAGE_KEY

BUCKETS = 64


def land_pages(attempts: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Append fetched attempts to the catalog table ``table``, which is created when absent."""
    dealt = attempts.repartition(buckets, *PAGE_KEY)
    dealt.write.mode("append").format("parquet").bucketBy(buckets, *PAGE_KEY).sortBy(*PAGE_KEY).saveAsTable(table)
