"""larkspur: validated, repeatable ingestion of order and product data on Spark.

The library reads landed HTTP page attempts, walks each feed day's listing,
types and validates the order records inside, dead-letters rejects, refuses
feed days with too many rejects, and upserts the rest into keyed tables that
are published in one step.  Product fetches, an order change log and a load
run log are handled the same way.  Every operator is a DataFrame -> DataFrame
function built from Spark SQL expressions; side effects live in ``sinks``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
