"""Sales aggregates that are updated incrementally as orders arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from jazida.domain import ORDER_CREATED, UNKNOWN
from jazida.functions.dates import hour_start
from jazida.functions.money import sum_money
from jazida.functions.text import normalize_code, null_if_empty
from jazida.operators.lookup import Lookup
from jazida.plans.gold import revenue_by
from jazida.plans.silver import (
    ORDER_KEY,
    SILVER_ORDERS,
    conform_orders,
    latest_versions,
)
from jazida.plans.staging import typed_orders
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table, stream_table
from jazida.streaming.consumer import DEFAULT_CONSUMER, Consumer
from jazida.streaming.events import stream_messages, typed_events
from jazida.streaming.incremental import (
    EVENT_DATE,
    append_deduplicated,
    maintain_totals,
)

CHANNEL_REVENUE = TableSpec("gold", "vendas", "gld_vendas__receita_canal")
NEW_ORDERS = TableSpec(
    "silver", "vendas", "pedidos_criados", partition_by=(EVENT_DATE,)
)
HOURLY_SALES = TableSpec("gold", "vendas", "gld_vendas__categoria_hora")


def stream_orders_autoingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    consumer: Consumer = DEFAULT_CONSUMER
) -> DataFrame:
    """Upsert incoming order files into silver and update revenue per month and channel.

    A new version of an order retracts the previous version's contribution, even in another month.
    """
    lake = Lakehouse(spark, output_dir)
    silver = lake.table(SILVER_ORDERS)
    revenue = lake.table(CHANNEL_REVENUE)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        silver.merge(
            conform_orders(typed_orders(batch_df)), ORDER_KEY, resolve=latest_versions
        )
        maintain_totals(
            revenue, silver, revenue_by, ["ano_mes", "canal_venda"], "qtd_pedidos"
        )

    orders = stream_table(spark, data_dir, "pedidos_vendas", consumer.batch_size)
    return consumer.feed(lake, CHANNEL_REVENUE, orders, process_batch)


def categorized_orders(messages: DataFrame, category_lookup: Lookup) -> DataFrame:
    """Return order creation events enriched with the event hour and product category."""
    fields = ["sku_produto", "quantidade", "valor_total"]
    orders = category_lookup.join(
        typed_events(messages, "pedidos", fields, [ORDER_CREATED])
    )
    return orders.fillna({"categoria": UNKNOWN}).withColumn(
        "hour_start", hour_start("event_ts")
    )


def sales_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate order count, units and total amount by ``keys``."""
    return orders.groupBy(*keys).agg(
        count("*").alias("order_count"),
        zeroifnull(F.sum("quantidade")).alias("units"),
        sum_money("valor_total").alias("valor_total"),
    )


def stream_hourly_category_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    consumer: Consumer = DEFAULT_CONSUMER
) -> DataFrame:
    """Deduplicate streamed new orders and aggregate them by event hour and product category."""
    lake = Lakehouse(spark, output_dir)
    orders = lake.table(NEW_ORDERS)
    sales = lake.table(HOURLY_SALES)
    category = null_if_empty(normalize_code("categoria")).alias("categoria")
    products = read_table(spark, data_dir, "stg_dim_produto").select(
        "sku_produto", category
    )
    category_lookup = Lookup(products, ["sku_produto"])

    def process_batch(batch_df: DataFrame, _: str) -> None:
        append_deduplicated(orders, categorized_orders(batch_df, category_lookup))
        maintain_totals(
            sales, orders, sales_by, ["hour_start", "categoria"], "order_count"
        )

    messages = stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    return consumer.feed(lake, HOURLY_SALES, messages, process_batch)
