"""Diagnostics for failing key tests: duplicate order ids and orphaned orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct

from jazida.sources.raw import read_table


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return duplicate order ids with their row, version and distinct date counts."""
    versions = orders.groupBy("pedido_id", "data_pedido", "extraido_em").count()
    per_order = versions.groupBy("pedido_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        # Wrap the date in a struct so that null counts as a distinct value.
        count_distinct(struct("data_pedido")).alias("date_count"),
    )
    has_duplicate_date = col("row_count") > col("date_count")
    return per_order.filter("row_count > 1").withColumn(
        "repeats_date", has_duplicate_date
    )


def find_orphaned_customers(orders: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return customer ids referenced by orders but missing from the latest extract.

    ``last_extract`` distinguishes deleted customers from those that never appeared in an extract.
    """
    order_counts = (
        orders.dropna(subset="cliente_id")
        .groupBy("cliente_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("pedido_id").alias("order_count"),
        )
    )
    last_seen = extracts.groupBy("cliente_id").agg(
        F.max("data_extracao").alias("last_extract")
    )
    latest_extract_date = extracts.select(F.max("data_extracao")).scalar()
    is_missing = isnull("last_extract") | (col("last_extract") < latest_extract_date)
    return order_counts.join(last_seen, "cliente_id", "left").filter(is_missing)


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order ids, distinguishing redelivered rows from distinct versions."""
    return find_duplicate_orders(read_table(spark, data_dir, "pedidos_vendas"))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids on orders that are missing from the current customer register."""
    orders = read_table(spark, data_dir, "pedidos_vendas")
    return find_orphaned_customers(
        orders, read_table(spark, data_dir, "clientes_cadastro")
    )
