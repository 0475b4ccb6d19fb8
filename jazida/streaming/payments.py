"""Match streamed orders to the payments approved within their payment window."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from jazida.domain import APPROVED, ORDER_CREATED, PAYMENT_RECEIVED
from jazida.functions.dates import add_hours, utc_date
from jazida.functions.labels import first_matching_label
from jazida.functions.money import round_to_cents
from jazida.operators.frames import explode_structs, make_struct, union_all
from jazida.operators.lookup import Lookup
from jazida.operators.ordered import OrderedGroups
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.table import VersionedTable
from jazida.sources.workspace import materialize
from jazida.streaming.consumer import DEFAULT_CONSUMER, Consumer
from jazida.streaming.events import stream_messages, typed_events
from jazida.streaming.incremental import (
    EVENT_DATE,
    append_deduplicated,
    collect_event_dates,
    pending_changes,
)

BILLING_EVENTS = TableSpec(
    "silver", "vendas", "eventos_cobranca", partition_by=(EVENT_DATE,)
)
PAYMENT_MATCHES = TableSpec(
    "gold", "vendas", "gld_vendas__pagamentos", partition_by=(EVENT_DATE,)
)
PAYMENT_HOURS = 24


def _is_order() -> Column:
    return col("event_type") == ORDER_CREATED


def extract_billing_events(messages: DataFrame) -> DataFrame:
    """Extract new orders and approved payments, each with its order ID and ``amount``."""
    fields = ["pedido_id", "valor_total", "valor", "status"]
    events = typed_events(
        messages, "pedidos", fields, [ORDER_CREATED, PAYMENT_RECEIVED]
    )
    amount = when(_is_order(), col("valor_total")).otherwise(col("valor"))
    return (
        events.dropna(subset="pedido_id")
        .filter(_is_order() | (col("status") == APPROVED))
        .select(
            "event_id", "event_type", "event_ts", "pedido_id", amount.alias("amount")
        )
    )


def match_payments(
    orders: DataFrame, payments: DataFrame, hours: int = PAYMENT_HOURS
) -> DataFrame:
    """Match each order to the payments with its order ID made within ``hours`` after its creation.

    Avoids a many-to-many join, since one ID may have many orders and payments. Instead, a running
    total of payments is computed in reverse time order and differenced at the window's boundaries.
    """
    # Timestamp ties sort as window end, payment, window start, so both boundaries are inclusive.
    window_bounds = [
        make_struct(side=-1, moment=add_hours("event_ts", hours)),
        make_struct(side=1, moment=col("event_ts")),
    ]
    timeline = union_all(
        [
            orders.select("*", explode_structs(window_bounds)),
            payments.withColumns({"side": lit(0), "moment": col("event_ts")}),
        ]
    ).withColumn("backwards", -unix_micros("moment"))
    side = col("side")
    ordered_groups = OrderedGroups(
        timeline, ["pedido_id"], ["backwards", "side", "event_id"]
    )
    running_totals = ordered_groups.with_running(
        sums={
            "payments": (side == 0).cast("int"),
            "paid": when(side == 0, col("amount")),
        },
        minimums={"paid_at": when(side == 0, col("event_ts"))},
    )
    payment_count = F.sum(side * col("payments_before"))
    paid_amount = round_to_cents(F.sum(side * col("paid_before")))
    first_paid_at = when(payment_count > 0, F.min("paid_at_before"))
    outcome = first_matching_label(
        {"unpaid": payment_count == 0, "paid": paid_amount >= col("amount")}, "partial"
    )
    return (
        running_totals.filter(side != 0)
        .groupBy("event_id", "pedido_id", "event_ts", "amount")
        .agg(
            payment_count.alias("payments"),
            paid_amount.alias("valor_pago"),
            first_paid_at.alias("first_paid_at"),
            outcome.alias("outcome"),
        )
        .withColumnsRenamed({"event_ts": "created_at", "amount": "valor_total"})
    )


def update_matches(matches: VersionedTable, events: VersionedTable, hours: int) -> None:
    """Recompute matches for orders that new events may affect, scanning only nearby dates."""
    changes, progress_properties = pending_changes(matches, events)
    affected_events = changes
    partition_filter = lit(True)
    if matches.exists():
        event_date = col(EVENT_DATE)
        day_offsets = range(ceil(hours / 24) + 1)
        order_dates = _shift_dates(
            collect_event_dates(changes), [-offset for offset in day_offsets]
        )
        candidate_events = events.read().filter(
            event_date.isin(_shift_dates(order_dates, day_offsets))
        )
        order_id_lookup = Lookup(changes.select("pedido_id").distinct(), ["pedido_id"])
        affected_events = materialize(order_id_lookup.join(candidate_events, "semi"))
        partition_filter = event_date.isin(order_dates)
    orders = affected_events.filter(_is_order() & partition_filter)
    payments = affected_events.filter(~_is_order())
    updates = match_payments(orders, payments, hours).withColumn(
        EVENT_DATE, utc_date("created_at")
    )
    matches.merge(
        updates, ["event_id"], within=partition_filter, properties=progress_properties
    )


def _shift_dates(dates: Iterable[date], day_offsets: Collection[int]) -> list[date]:
    return sorted(
        {day + timedelta(days=offset) for day in dates for offset in day_offsets}
    )


def stream_payment_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    hours: int = PAYMENT_HOURS,
    consumer: Consumer = DEFAULT_CONSUMER,
) -> DataFrame:
    """Report which streamed orders were fully paid on time, regardless of event arrival order."""
    lake = Lakehouse(spark, output_dir)
    events = lake.table(BILLING_EVENTS)
    matches = lake.table(PAYMENT_MATCHES)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        append_deduplicated(events, extract_billing_events(batch_df))
        update_matches(matches, events, hours)

    messages = stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    return consumer.feed(lake, PAYMENT_MATCHES, messages, process_batch).drop(
        EVENT_DATE
    )
