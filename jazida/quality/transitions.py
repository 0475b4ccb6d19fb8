"""Detection of status transitions that violate the order lifecycle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit, struct, when

from jazida.domain import ORDER_CANCELLED, ORDER_CREATED, ORDER_UPDATED
from jazida.functions.text import normalize_code, recode
from jazida.operators.ordered import OrderedGroups
from jazida.plans.change_log import DELETE
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize
from jazida.streaming.events import read_messages, typed_events

# Allowed status transitions in the order service and in the order database.
STREAM_STATUS_TRANSITIONS = {
    "PENDENTE": ["PAGO", "CANCELADO"],
    "PAGO": ["ENVIADO", "CANCELADO"],
    "ENVIADO": ["ENTREGUE"],
}
DATABASE_STATUS_TRANSITIONS = {
    "ABERTO": ["PAGO", "FATURADO", "CANCELADO"],
    "PAGO": ["FATURADO", "CANCELADO"],
    "FATURADO": ["DEVOLVIDO"],
}

# Tie-breaker for events with the same timestamp; other statuses sort last.
_STATUS_RANKS = {"PENDENTE": 0, "PAGO": 1, "ENVIADO": 2, "ENTREGUE": 3}


def extract_event_statuses(messages: DataFrame) -> DataFrame:
    """Extract each order event's status and its sort key (``position``) in the order's history."""
    event_types = [ORDER_CREATED, ORDER_UPDATED, ORDER_CANCELLED]
    events = typed_events(
        messages, "pedidos", ["pedido_id", "status", "status_novo"], event_types
    )
    is_create_event = col("event_type") == ORDER_CREATED
    status = normalize_code(
        when(is_create_event, col("status")).otherwise(col("status_novo"))
    )
    status_rank = coalesce(
        recode(status, _STATUS_RANKS), lit(len(_STATUS_RANKS))
    ).alias("stage")
    return events.select(
        col("event_id").alias("change_id"),
        col("pedido_id").cast("string"),
        status.alias("status"),
        col("event_ts").alias("changed_at"),
        struct("event_ts", status_rank, "event_id").alias("position"),
    )


def extract_cdc_statuses(changes: DataFrame) -> DataFrame:
    """Extract statuses from CDC inserts and updates, like :func:`extract_event_statuses`."""
    return changes.filter(col("op") != DELETE).select(
        col("lsn").cast("string").alias("change_id"),
        "pedido_id",
        normalize_code("depois.status").alias("status"),
        col("committed_at").alias("changed_at"),
        col("lsn").alias("position"),
    )


def find_invalid_transitions(
    statuses: DataFrame, allowed_transitions: Mapping[str, Sequence[str]], feed: str
) -> DataFrame:
    """Return the disallowed transitions between consecutive non-null statuses of each order."""
    deduplicated = materialize(
        statuses.dropna(subset=["pedido_id", "status"]).distinct()
    )
    transitions = OrderedGroups(
        deduplicated, ["pedido_id"], ["position"]
    ).with_neighbours(previous=["status"])
    old_status = col("previous.status")
    new_status = col("status")
    is_allowed = array_contains(
        recode(old_status, allowed_transitions), new_status
    ).eqNullSafe(True)
    return transitions.filter((old_status != new_status) & ~is_allowed).select(
        lit(feed).alias("feed"),
        "change_id",
        "pedido_id",
        old_status.alias("status_from"),
        new_status.alias("status_to"),
        "changed_at",
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid status transitions in the event stream and the CDC log."""
    event_statuses = extract_event_statuses(read_messages(spark, data_dir))
    cdc_statuses = extract_cdc_statuses(read_table(spark, data_dir, "pedidos_cdc"))
    stream_violations = find_invalid_transitions(
        event_statuses, STREAM_STATUS_TRANSITIONS, "stream"
    )
    return stream_violations.union(
        find_invalid_transitions(cdc_statuses, DATABASE_STATUS_TRANSITIONS, "cdc")
    )
