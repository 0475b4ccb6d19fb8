"""Inventory metrics built from streamed stock updates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from jazida.clock import RUN_DATE, utc_midnight
from jazida.domain import ORDER_CREATED, STOCK_UPDATED
from jazida.functions.dates import HOUR_SECONDS, utc_date
from jazida.operators.frames import explode_structs, make_struct
from jazida.operators.keyed import latest_per_key
from jazida.operators.ordered import OrderedGroups, find_consecutive_runs
from jazida.sources.workspace import materialize
from jazida.streaming.events import read_messages, typed_events

SALES_DAYS = 7

_EVENT_ORDER = ("event_ts", "event_id")


def extract_stock_updates(messages: DataFrame, product_key: str) -> DataFrame:
    """Return the stock update events with a non-null ``product_key`` and new quantity."""
    fields = [product_key, "quantidade_nova"]
    return typed_events(messages, "produtos", fields, [STOCK_UPDATED]).dropna(
        subset=fields
    )


def find_stockouts(messages: DataFrame) -> DataFrame:
    """Find each product's runs of consecutive out-of-stock updates and when it was restocked."""
    updates = materialize(extract_stock_updates(messages, "produto_id").distinct())
    runs = find_consecutive_runs(
        updates, ["produto_id"], _EVENT_ORDER, col("quantidade_nova") <= 0
    )
    return runs.select(
        "produto_id",
        col("first.event_id").alias("start_event_id"),
        col("first.event_ts").alias("started_at"),
        col("after.event_ts").alias("ended_at"),
        col("length").alias("updates"),
    )


def compute_units_sold(messages: DataFrame, end_date: date, days: int) -> DataFrame:
    """Sum the ``units`` ordered per SKU over the trailing ``days``, including cancelled orders."""
    return (
        typed_events(
            messages, "pedidos", ["sku_produto", "quantidade"], [ORDER_CREATED]
        )
        .filter(
            utc_date("event_ts").between(end_date - timedelta(days=days - 1), end_date)
        )
        .distinct()
        .groupBy("sku_produto")
        .agg(F.sum("quantidade").alias("units"))
    )


def build_stock_history(messages: DataFrame) -> DataFrame:
    """Build each SKU's ``stock`` intervals from ``start`` to ``end``; null bounds are open-ended.

    Opening stock is the first update's previous quantity, falling back to its new quantity.
    Negative stock is clamped to zero.
    """
    fields = ["sku_produto", "quantidade_nova", "quantidade_anterior"]
    updates = typed_events(messages, "produtos", fields, [STOCK_UPDATED]).dropna(
        subset=fields[:2]
    )
    sku_groups = OrderedGroups(
        materialize(updates.distinct()), ["sku_produto"], _EVENT_ORDER
    )
    event_ts = col("event_ts")
    new_quantity = col("quantidade_nova")
    opening_stock = when(
        isnull("previous"), coalesce("quantidade_anterior", new_quantity)
    )
    intervals = [
        make_struct(
            start=lit(None).cast("timestamp"), end=event_ts, stock=opening_stock
        ),
        make_struct(start=event_ts, end=col("following.event_ts"), stock=new_quantity),
    ]
    with_neighbours = sku_groups.with_neighbours(
        previous=["event_ts"], following=["event_ts"]
    )
    history = with_neighbours.select("sku_produto", explode_structs(intervals)).dropna(
        subset="stock"
    )
    return history.withColumn("stock", greatest("stock", lit(0)))


def compute_turnover(
    messages: DataFrame, end_date: date, days: int = SALES_DAYS
) -> DataFrame:
    """Compare each SKU's sales over the trailing ``days`` with time-weighted and closing stock."""
    end_ts = lit(utc_midnight(end_date + timedelta(days=1)))
    start_ts = lit(utc_midnight(end_date - timedelta(days=days - 1)))
    overlap = unix_micros(least("end", end_ts)) - unix_micros(
        greatest("start", start_ts)
    )
    hours = greatest(overlap, lit(0)) / (HOUR_SECONDS * 1e6)
    stock_stats = (
        build_stock_history(messages)
        .filter(hours > 0)
        .groupBy("sku_produto")
        .agg(
            (F.sum(hours * col("stock")) / (24 * days)).alias("mean_stock"),
            max_by("stock", greatest("start", start_ts)).alias("closing"),
            F.sum(when(col("stock") == 0, hours).otherwise(0.0)).alias(
                "stockout_hours"
            ),
        )
    )
    units = zeroifnull("units")
    return stock_stats.join(
        compute_units_sold(messages, end_date, days), "sku_produto", "left"
    ).select(
        "sku_produto",
        units.alias("units_sold"),
        "mean_stock",
        try_divide(units, "mean_stock").alias("turnover"),
        when(units > 0, col("closing") / units * days).alias("cover_days"),
        "stockout_hours",
    )


def compute_days_of_cover(
    messages: DataFrame, end_date: date, sales_days: int = SALES_DAYS
) -> DataFrame:
    """Compute how many days each SKU's latest stock will last at its recent sales rate."""
    stock = latest_per_key(
        extract_stock_updates(messages, "sku_produto"), ["sku_produto"], _EVENT_ORDER
    )
    sales = compute_units_sold(messages, end_date, sales_days)
    quantity = col("quantidade_nova")
    units = col("units")
    return stock.join(sales, "sku_produto", "left").select(
        "sku_produto",
        quantity.alias("estoque"),
        zeroifnull(units).alias("units_sold"),
        when(units > 0, quantity / (units / sales_days)).alias("cover_days"),
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a product was out of stock."""
    return find_stockouts(read_messages(spark, data_dir))


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    sales_days: int = SALES_DAYS
) -> DataFrame:
    """Compute each product's days of cover from its latest stock and last week of sales."""
    return compute_days_of_cover(read_messages(spark, data_dir), run_date, sales_days)


def stock_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = SALES_DAYS
) -> DataFrame:
    """Compute each SKU's weekly turnover, days of cover and stockout hours."""
    return compute_turnover(read_messages(spark, data_dir), run_date, days)
