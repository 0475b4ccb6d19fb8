"""Parse order events into typed columns and upsert them as silver orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    when,
)

from jazida.domain import (
    NO_SELLER,
    ORDER_CANCELLED,
    ORDER_CREATED,
    ORDER_UPDATED,
    UNKNOWN,
)
from jazida.functions.dates import utc_date
from jazida.functions.text import recode
from jazida.plans.silver import ORDER_KEY, SILVER_COLUMNS
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.workspace import materialize
from jazida.streaming.consumer import DEFAULT_CONSUMER, Consumer
from jazida.streaming.events import read_messages, stream_messages, typed_events
from jazida.streaming.incremental import append_and_compact
from jazida.streaming.landing import stream_landing

ORDER_EVENTS_VIEW = "stg_vendas__eventos"

# Streamed orders use a different ID space from the batch extracts, so they have their own tables.
STREAMED_ORDERS = TableSpec(
    "silver", "vendas", "slv_vendas__pedidos_eventos", sort_key="pedido_id"
)
QUARANTINED_ORDERS = TableSpec(
    "bronze", "vendas", "pedidos_eventos_quarentena", sort_key="pedido_id"
)
ORDER_MILESTONES = TableSpec(
    "bronze", "vendas", "pedidos_eventos_marcos", sort_key="pedido_id"
)

# Maps order service statuses to silver statuses.
SILVER_STATUSES = {
    "PENDENTE": "ABERTO",
    "PAGO": "PAGO",
    "ENVIADO": "FATURADO",
    "ENTREGUE": "FATURADO",
    "CANCELADO": "CANCELADO",
}

_ORDER_FIELDS = (
    "pedido_id",
    "cliente_id",
    "sku_produto",
    "quantidade",
    "valor_total",
    "status",
    "status_anterior",
    "status_novo",
    "valor",
    "metodo_pagamento",
)


def extract_order_milestones(messages: DataFrame) -> DataFrame:
    """Extract the order creation (``created``) or status change (``changed``) from each event."""
    fields = ["pedido_id", "cliente_id", "valor_total", "status", "status_novo"]
    event_types = [ORDER_CREATED, ORDER_UPDATED, ORDER_CANCELLED]
    events = typed_events(messages, "pedidos", fields, event_types).dropna(
        subset="pedido_id"
    )
    is_creation = col("event_type") == ORDER_CREATED
    creation = struct("event_ts", "event_id", "cliente_id", "valor_total", "status")
    status_change = struct("event_ts", "event_id", "status_novo")
    return events.select(
        col("pedido_id").cast("string"),
        when(is_creation, creation).alias("created"),
        when(~is_creation & isnotnull("status_novo"), status_change).alias("changed"),
    )


def fold_milestones(milestones: DataFrame) -> DataFrame:
    """Return the earliest creation and latest status change for each order."""
    aggregations = F.min("created").alias("created"), F.max("changed").alias("changed")
    return milestones.groupBy("pedido_id").agg(*aggregations)


def build_streamed_orders(order_state: DataFrame) -> DataFrame:
    """Convert aggregated milestones to silver rows, with a quarantine ``reason`` if invalid."""
    reported_status = coalesce("changed.status_novo", "created.status")
    status = recode(reported_status, SILVER_STATUSES)
    reason = when(isnull("created"), "no_creation").when(
        status.isNull(), "unusable_status"
    )
    return order_state.select(
        md5("pedido_id").alias("pedido_sk"),
        "pedido_id",
        md5(col("created.cliente_id").cast("string")).alias("cliente_sk"),
        utc_date("created.event_ts").alias("data_pedido"),
        "created.valor_total",
        status.alias("status"),
        lit(NO_SELLER).alias("vendedor_id"),
        lit(UNKNOWN).alias("canal_venda"),
        reported_status.alias("reported_status"),
        reason.alias("reason"),
    )


def order_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register typed, deduplicated order and payment events as the view ``stg_vendas__eventos``."""
    events = typed_events(
        read_messages(spark, data_dir), "pedidos", _ORDER_FIELDS
    ).distinct()
    events.createOrReplaceTempView(ORDER_EVENTS_VIEW)
    return events


def landing_to_silver_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    consumer: Consumer = DEFAULT_CONSUMER,
) -> DataFrame:
    """Upsert streamed orders into their silver table and quarantine incomplete ones.

    Streams from ``landing_dir`` if given, otherwise from the message log. Only new files are
    parsed, and only the affected orders are merged.
    """
    lake = Lakehouse(spark, output_dir)
    milestones = lake.table(ORDER_MILESTONES)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        updates = materialize(fold_milestones(extract_order_milestones(batch_df)))
        append_and_compact(milestones, updates, fold_milestones)
        order_state = fold_milestones(milestones.matching(updates.select(*ORDER_KEY)))
        orders = materialize(build_streamed_orders(order_state))
        lake.table(QUARANTINED_ORDERS).merge(
            orders, ORDER_KEY, keep=isnotnull("reason")
        )
        is_valid = isnotnull("data_pedido") & isnotnull("status")
        lake.table(STREAMED_ORDERS).merge(
            orders.select(*SILVER_COLUMNS), ORDER_KEY, keep=is_valid
        )

    if landing_dir:
        messages = stream_landing(spark, landing_dir, consumer.batch_size)
    else:
        messages = stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    return consumer.feed(lake, STREAMED_ORDERS, messages, process_batch)
