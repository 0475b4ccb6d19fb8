"""Order funnel from creation to delivery, built from streamed order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from jazida.domain import (
    APPROVED,
    ORDER_CANCELLED,
    ORDER_CREATED,
    ORDER_UPDATED,
    PAYMENT_FAILED,
    PAYMENT_RECEIVED,
)
from jazida.functions.dates import utc_date
from jazida.streaming.events import read_messages, typed_events


def compute_daily_funnel(messages: DataFrame) -> DataFrame:
    """Count orders reaching each stage by creation date. Each stage requires the previous one."""
    events = typed_events(messages, "pedidos", ["pedido_id", "status", "status_novo"])
    event_type = col("event_type")
    new_status = when(event_type == ORDER_UPDATED, col("status_novo"))
    is_paid = bool_or((event_type == PAYMENT_RECEIVED) & (col("status") == APPROVED))
    is_shipped = is_paid & bool_or(new_status == "ENVIADO")
    stages = {
        "paid": is_paid,
        "shipped": is_shipped,
        "delivered": is_shipped & bool_or(new_status == "ENTREGUE"),
        "cancelled": bool_or(event_type == ORDER_CANCELLED),
        "payment_failed": bool_or(event_type == PAYMENT_FAILED),
    }
    created_date = utc_date(F.min(when(event_type == ORDER_CREATED, col("event_ts"))))
    return (
        events.groupBy("pedido_id")
        .agg(
            created_date.alias("created_date"),
            *(s.alias(name) for name, s in stages.items())
        )
        .dropna(subset=["pedido_id", "created_date"])
        .groupBy("created_date")
        .agg(
            count("*").alias("created"),
            *(count_if(name).alias(name) for name in stages)
        )
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid, shipped, delivered and cancelled orders by creation date."""
    return compute_daily_funnel(read_messages(spark, data_dir))
