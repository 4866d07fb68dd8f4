"""On-demand enrichment of non-address data: orders, line items and customers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin.operators import enrichment
from warmjoin.operators.enrichment import CACHE, LOOKUP, OUTCOME
from warmjoin.operators.lookup import Resolver, table_resolver
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import run_concurrently
from warmjoin.sources.workspace import Workspace


def _customer_resolver(ws: Workspace, key: str, values: Sequence[str]) -> Resolver:
    return table_resolver(
        ws.read("customer").select(F.col("c_custkey").alias(key), *values), key
    )


def enrich_any_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: str = "o_custkey",
    payload: Sequence[str] = ("o_totalprice",),
    values: Sequence[str] = ("c_name", "c_mktsegment"),
) -> DataFrame:
    """Enrich orders with customer data in yearly batches, looking up only referenced customers.

    Returns every order with ``via``: ``lookup`` in its customer's first year, ``cache`` afterwards,
    and ``failed`` if the customer does not exist. Matched customers are written to the ``cache`` table.
    """
    ws = Workspace(spark, data_dir, out_dir)
    orders = ws.read("orders").select(
        "o_orderkey", key, *payload, F.year("o_orderdate").alias("year")
    )
    customer_resolver = _customer_resolver(ws, key, values)
    result = enrichment.enrich_by_period(
        orders, None, customer_resolver, key, values, "year"
    )
    ws.table("cache").write(result.cache_updates.select(key, *values))
    via = F.when(F.col(OUTCOME).isin(CACHE, LOOKUP), F.col(OUTCOME)).otherwise("failed")
    return result.events.withColumn("via", via).drop("year", OUTCOME)


def enrich_chained(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each line item through chained lookups: its order, then that order's customer.

    The second stage runs on the first stage's distinct results, so the line items are joined only
    once. Returns them with ``outcome``: ``enriched``, ``no_order`` or ``no_customer``. Each stage
    writes its own cache table.
    """
    ws = Workspace(spark, data_dir, out_dir)
    line_items = ws.read("lineitem")
    orders = ws.read("orders").select(
        F.col("o_orderkey").alias("l_orderkey"), "o_custkey"
    )
    customer_cols = ["c_mktsegment"]

    order_resolver = table_resolver(orders, "l_orderkey")
    order_result = enrichment.enrich(
        line_items, None, order_resolver, "l_orderkey", ["o_custkey"]
    )

    order_lookups = order_result.answers.withColumnRenamed(OUTCOME, "order_outcome")
    customer_resolver = _customer_resolver(ws, "o_custkey", customer_cols)
    customer_result = enrichment.enrich(
        order_lookups, None, customer_resolver, "o_custkey", customer_cols
    )

    outcome = (
        F.when(F.col("order_outcome") != LOOKUP, "no_order")
        .when(F.col(OUTCOME) != LOOKUP, "no_customer")
        .otherwise("enriched")
    )
    chained_lookups, *_ = run_concurrently(
        spark,
        partial(materialize, customer_result.events.withColumn(OUTCOME, outcome)),
        partial(ws.table("order_cache").write, order_result.cache_updates),
        partial(ws.table("customer_cache").write, customer_result.cache_updates),
    )
    return enrichment.project_enriched(
        line_items, chained_lookups, "l_orderkey", ["o_custkey", *customer_cols]
    )
