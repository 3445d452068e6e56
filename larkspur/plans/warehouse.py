"""The modelled warehouse: all models from one state of the order table, published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.item_lines import sent_items
from ..operators.warehouse import build_models, fit_to_publish, model_totals
from ..runtime import new_work_dir
from ..sinks.publish import table_exists, unique_table_name
from ..sinks.table_set import TableSet
from ..sources import tables
from .order_load import DEFAULT_RUN_TS, OrderLoad, order_store


def warehouse_build(
    spark: SparkSession,
    tables_dir: str,
    run_ts: str = DEFAULT_RUN_TS,
    table: str | None = None,
    root: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Load every landed day, build the models on the order table and publish them; return their totals.

    ``table`` is the lasting order table, ``name`` the set of published models, ``root`` the folder for
    the files of both; all are new by default.  Each model is a table ``name``_<model>, and
    ``name``_builds tells what each was built from.  If a key fails or the models disagree on
    orders or revenue, the totals say so and all published models stay as they were.
    """
    table, root = table or unique_table_name("orders"), root or new_work_dir(spark, "warehouse")
    stored = spark.table(table) if table_exists(spark, table) else tables.staged_orders(spark, tables_dir)
    load = OrderLoad(tables.order_pages(spark, tables_dir), stored, run_ts, columns={"items": sent_items(F.col("rec"))})
    store = order_store(spark, table, root)
    load.run(store, f"{root}/dead_letters")

    models = TableSet(spark, name or unique_table_name("warehouse"), f"{root}/models")
    release = models.new_release()
    written = {model: models.write(release, model, rows) for model, rows in build_models(store.read(), load.passing).items()}
    load.release()
    pages = tables.table_path(tables_dir, "order_pages")
    source = F.when(F.col("model") == "order_item_lines", F.lit(pages)).otherwise(F.lit(store.version()))
    totals = reduce(DataFrame.unionByName, (model_totals(model, rows) for model, rows in written.items()))
    builds = models.write(release, "builds", totals.withColumn("built_from", source))
    if fit_to_publish(builds.collect()):
        models.publish(release, written | {"builds": builds})
    return builds.drop("built_from")
