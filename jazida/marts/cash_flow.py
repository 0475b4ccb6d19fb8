"""The finance mart: receipts and refunds per day and payment method."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from jazida.domain import (
    APPROVED,
    PAYMENT_FAILED,
    PAYMENT_RECEIVED,
    PENDING,
    REFUNDED,
    UNKNOWN,
)
from jazida.functions.money import round_to_cents, sum_money
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.streaming.consumer import DEFAULT_CONSUMER, Consumer
from jazida.streaming.events import stream_messages, typed_events
from jazida.streaming.incremental import EVENT_DATE, append_deduplicated

PAYMENTS = TableSpec(
    "silver", "financeiro", "slv_financeiro__pagamentos", (EVENT_DATE,)
)
CASH_FLOW = TableSpec("gold", "financeiro", "gld_financeiro__fluxo_caixa")


def extract_payment_events(messages: DataFrame) -> DataFrame:
    """Extract received and failed payment events, with or without a matching order."""
    fields = ["pedido_id", "valor", "metodo_pagamento", "status"]
    events = typed_events(
        messages, "pedidos", fields, [PAYMENT_RECEIVED, PAYMENT_FAILED]
    )
    return events.fillna({"metodo_pagamento": UNKNOWN})


def compute_cash_flow(payments: DataFrame) -> DataFrame:
    """Sum receipts, refunds, pending and failed amounts by day and method, with running balance."""
    is_failed = col("event_type") == PAYMENT_FAILED

    def sum_received(status: str) -> Column:
        return sum_money("valor", ~is_failed & (col("status") == status))

    daily_totals = payments.groupBy(
        col(EVENT_DATE).alias("dia"), "metodo_pagamento"
    ).agg(
        count("*").alias("payments"),
        sum_received(APPROVED).alias("entradas"),
        sum_received(REFUNDED).alias("estornos"),
        sum_received(PENDING).alias("pendentes"),
        sum_money("valor", is_failed).alias("falhas"),
        round_to_cents(sum_received(APPROVED) - sum_received(REFUNDED)).alias(
            "fluxo_liquido"
        ),
    )
    running_window = Window.partitionBy("metodo_pagamento").orderBy("dia")
    return daily_totals.withColumn(
        "saldo", round_to_cents(F.sum("fluxo_liquido").over(running_window))
    )


def daily_cash_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    consumer: Consumer = DEFAULT_CONSUMER
) -> DataFrame:
    """Append new, deduplicated payment events to silver and store daily cash flow per method."""
    lake = Lakehouse(spark, output_dir)

    def process_batch(batch: DataFrame, _: str) -> None:
        append_deduplicated(lake.table(PAYMENTS), extract_payment_events(batch))

    messages = stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    return lake.store(
        CASH_FLOW,
        compute_cash_flow(consumer.feed(lake, PAYMENTS, messages, process_batch)),
    )
