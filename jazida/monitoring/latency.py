"""Measure data arrival delays against incremental load windows and latency targets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lit,
    percentile_approx,
    trunc,
    when,
)

from jazida.functions.dates import month_key, month_number, seconds_between, utc_date
from jazida.plans.gold import WATERMARK_MONTHS
from jazida.plans.silver import LOOKBACK_DAYS
from jazida.sources.raw import read_table
from jazida.streaming.events import parse_messages, read_messages

CHANGE_LOG_TARGET_SECONDS = 900
TOPIC_TARGET_SECONDS = 3_600

_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def compute_order_delays(orders: DataFrame) -> DataFrame:
    """Count order versions too late for the incremental silver and gold loads, per load month.

    The exact 95th percentile is computed from a histogram with one row per day of delay.
    """
    versions = (
        orders.select("pedido_id", "extraido_em", "data_pedido").dropna().distinct()
    )
    load_date = utc_date("extraido_em")
    delay = col("delay")
    count = col("versions")
    delay_months = month_number(load_date) - month_number("data_pedido")
    histogram = versions.groupBy(
        trunc(load_date, "month").alias("month"),
        datediff(load_date, "data_pedido").alias("delay"),
    ).agg(
        F.count("*").alias("versions"),
        count_if(delay_months > WATERMARK_MONTHS).alias("late_for_gold"),
    )
    window = Window.partitionBy("month")
    reaches_p95 = (
        F.sum(count).over(window.orderBy(delay)) * 100 >= F.sum(count).over(window) * 95
    )
    return (
        histogram.withColumn("covers_95", reaches_p95)
        .groupBy("month")
        .agg(
            month_key("month").alias("load_month"),
            F.sum(count).alias("versions"),
            F.sum(when(delay > LOOKBACK_DAYS, count).otherwise(0)).alias(
                "late_for_silver"
            ),
            F.sum("late_for_gold").alias("late_for_gold"),
            F.max(delay).alias("max_delay_days"),
            F.min(when(col("covers_95"), delay)).alias("p95_delay_days"),
        )
        .drop("month")
    )


def compute_feed_latencies(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute exact over-target counts and approximate latency quantiles by feed and arrival day."""
    topic_arrivals = (
        parse_messages(messages, ["event_ts"])
        .dropna(subset="event_ts")
        .select("topic", "event_ts", "msg_ts", lit(TOPIC_TARGET_SECONDS))
    )
    cdc_arrivals = (
        changes.select("lsn", "committed_at", "received_at")
        .distinct()
        .select(
            lit("cdc"), "committed_at", "received_at", lit(CHANGE_LOG_TARGET_SECONDS)
        )
    )
    arrivals = topic_arrivals.union(cdc_arrivals).toDF(
        "feed", "happened", "arrived", "target"
    )
    latency = seconds_between("happened", "arrived")
    quantiles = percentile_approx(
        latency, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return arrivals.groupBy("feed", utc_date("arrived").alias("arrival_date")).agg(
        F.count("*").alias("row_count"),
        count_if(latency > col("target")).alias("over_target"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many order versions arrive too late for the silver and gold windows."""
    return compute_order_delays(read_table(spark, data_dir, "pedidos_vendas"))


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily ingestion latency of the CDC feed and the topics against their targets."""
    changes = read_table(spark, data_dir, "pedidos_cdc")
    return compute_feed_latencies(read_messages(spark, data_dir), changes)
