"""Parse raw messages into typed events. All transforms support batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, isnull, when

from jazida.domain import EVENT_TYPES
from jazida.functions.dates import parse_iso_timestamp
from jazida.functions.json_values import (
    as_boolean,
    as_integer,
    as_money,
    variant_to_struct,
    as_text,
    as_text_list,
    optimization_barrier,
    with_json_object,
)
from jazida.functions.labels import first_matching_label
from jazida.functions.text import recode
from jazida.operators.frames import explode_structs, make_struct, ensure_parallelism
from jazida.sources.raw import read_table, stream_table
from jazida.streaming.topic_log import (
    is_retained,
    read_topics,
    stream_topics,
    topics_folder,
)

VALID = "valid"

# Parser for each envelope field. The payload stays a variant and is null unless it is an object.
ENVELOPE_FIELDS = {
    "event_id": as_text,
    "event_type": as_text,
    "event_ts": lambda value: parse_iso_timestamp(value.try_cast("string")),
    "payload": lambda value: when(variant_to_struct(value).isNotNull(), value),
    "source": as_text,
    "correlation_id": as_text,
}

# Parser for each payload field, shared by all event types.
PAYLOAD_FIELDS = {
    "pedido_id": as_integer,
    "cliente_id": as_integer,
    "sku_produto": as_text,
    "quantidade": as_integer,
    "valor_total": as_money,
    "status": as_text,
    "status_anterior": as_text,
    "status_novo": as_text,
    "valor": as_money,
    "metodo_pagamento": as_text,
    "nome": as_text,
    "email": as_text,
    "cpf": as_text,
    "ativo": as_boolean,
    "campos_alterados": as_text_list,
    "produto_id": as_integer,
    "nome_produto": as_text,
    "categoria": as_text,
    "fabricante": as_text,
    "preco_unitario": as_money,
    "quantidade_anterior": as_integer,
    "quantidade_nova": as_integer,
}


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from the JSON topics in ``data_dir``, or else from ``fila_mensagens``."""
    if topics_folder(spark, data_dir).exists():
        return read_topics(spark, data_dir)
    return read_table(spark, data_dir, "fila_mensagens")


def read_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the messages not removed by a retention cleanup in ``data_dir`` or ``output_dir``."""
    return read_log(spark, data_dir).filter(is_retained(spark, data_dir, output_dir))


def stream_messages(
    spark: SparkSession, data_dir: str, max_files: int, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`read_messages`, but stream at most ``max_files`` files per micro-batch."""
    if topics_folder(spark, data_dir).exists():
        messages_df = stream_topics(spark, data_dir, max_files)
    else:
        messages_df = stream_table(spark, data_dir, "fila_mensagens", max_files)
    return messages_df.filter(is_retained(spark, data_dir, output_dir))


def parse_messages(
    messages_df: DataFrame, fields: Sequence[str] = (*ENVELOPE_FIELDS,)
) -> DataFrame:
    """Add ``is_json_object`` and envelope ``fields``; missing or wrongly typed values are null."""
    parsed_df = with_json_object(
        ensure_parallelism(messages_df), "_event", "msg_value", fields
    )
    event = col("_event")
    values = {name: ENVELOPE_FIELDS[name](event[name]) for name in fields}
    typed_df = parsed_df.withColumn(
        "_event", make_struct(is_json_object=event.isNotNull(), **values)
    )
    return typed_df.select(*messages_df.columns, explode_structs([event]))


def validation_status() -> Column:
    """Return a column with each parsed message's first topic schema violation, or ``valid``."""
    types_by_topic = {
        topic: list(event_types) for topic, event_types in EVENT_TYPES.items()
    }
    is_allowed_type = array_contains(
        recode(col("topic"), types_by_topic), col("event_type")
    )
    violations = {
        "not_json_object": ~col("is_json_object"),
        "bad_event_id": isnull("event_id"),
        "bad_event_type": ~is_allowed_type.eqNullSafe(True),
        "bad_event_ts": isnull("event_ts"),
        "bad_payload": isnull("payload"),
    }
    return first_matching_label(violations, VALID)


def typed_events(
    messages_df: DataFrame,
    topic: str,
    fields: Sequence[str],
    event_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return a topic's valid events with typed payload ``fields``, optionally filtered by type.

    Events are not deduplicated, so retries appear as identical rows.
    """
    messages_df = messages_df.filter(col("topic") == topic).select("msg_value")
    if event_types:
        # Prefilter, as parsing is expensive. In JSON a type name is literal or uses \u escapes.
        prefilters = (col("msg_value").contains(text) for text in (*event_types, "\\u"))
        messages_df = messages_df.filter(reduce(or_, prefilters))
    metadata_cols = ["event_id", "event_type", "event_ts"]
    events_df = (
        parse_messages(messages_df, [*metadata_cols, "payload"])
        .filter(col("event_type").isin(*(event_types or EVENT_TYPES[topic])))
        .filter("event_id IS NOT NULL AND event_ts IS NOT NULL AND payload IS NOT NULL")
        .select(
            *metadata_cols,
            optimization_barrier(variant_to_struct(col("payload"), fields)).alias(
                "payload"
            )
        )
    )
    values = {name: PAYLOAD_FIELDS[name](col("payload")[name]) for name in fields}
    return events_df.withColumns(values).drop("payload")
