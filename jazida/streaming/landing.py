"""Exactly-once ingestion of messages into bronze, with invalid messages quarantined."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    get_json_object,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from jazida.domain import TOPICS
from jazida.errors import JazidaError
from jazida.functions.dates import add_hours, hour_start, utc_date, utc_hour
from jazida.functions.text import null_if_empty
from jazida.operators.frames import union_all
from jazida.operators.lookup import Lookup
from jazida.sources.filesystem import StoragePath
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.table import SIGN_COLUMN
from jazida.sources.workspace import materialize
from jazida.streaming.consumer import DEFAULT_CONSUMER, Consumer
from jazida.streaming.events import (
    VALID,
    parse_messages,
    stream_messages,
    validation_status,
)
from jazida.streaming.incremental import append_once, pending_changes
from jazida.streaming.offsets import get_group_offsets
from jazida.streaming.topic_log import PARTITION_KEY

LANDED_EVENTS = TableSpec(
    "bronze", "eventos", "recebidos", ("event_date", "event_hour")
)
VALIDATED_EVENTS = TableSpec("bronze", "eventos", "validados", ("event_date",))
BACKLOG = TableSpec("bronze", "eventos", "retomados")
PROGRESS = TableSpec("bronze", "eventos", "progresso")

# Values of ``zone``, the top-level partition of a landing directory.
ACCEPTED, QUARANTINE = "accepted", "quarantine"

# Defaults for a missing event type, and for a missing source at landing and at validation.
UNKNOWN_TYPE = "UNKNOWN"
UNKNOWN_SOURCE = "unknown"
DEFAULT_SOURCE = "streaming-api"

_RAW_COLUMNS = ("msg_key", "msg_value", "msg_ts", "headers")


def get_group_spec(spec: TableSpec, group_id: str) -> TableSpec:
    """Return a table spec scoped to a consumer group, so that groups stay isolated."""
    return replace(spec, name=f"{spec.name}__{group_id}")


def read_landing(
    spark: SparkSession, path: str, zone: str | None = ACCEPTED
) -> DataFrame:
    """Read one or both zones of a landing directory, with each event's ``payload`` as JSON text.

    Zone, date and hour are inferred from the partition paths.
    """
    payload = get_json_object("msg_value", "$.payload")
    landing_df = spark.read.parquet(path).withColumn("payload", payload)
    return landing_df.filter(col("zone") == zone) if zone else landing_df


def stream_landing(spark: SparkSession, path: str, batch_files: int) -> DataFrame:
    """Stream a landing directory's accepted messages, up to ``batch_files`` files per trigger."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    landing_df = reader.option("maxFilesPerTrigger", batch_files).parquet(path)
    return landing_df.filter(col("zone") == ACCEPTED)


def land_stream(
    lake: Lakehouse,
    spec: TableSpec,
    stream: DataFrame,
    is_valid: Column,
    consumer: Consumer,
) -> DataFrame:
    """Write a stream under ``zone=<accepted|quarantine>/<partitions>`` and return the landed data.

    Both zones share one sink, so each message is parsed once and atomically committed to exactly
    one zone, even if the job is interrupted.
    """
    path = lake.folder(get_group_spec(spec, consumer.group_id))
    rows = stream.withColumns(
        {
            "_ingested_at": current_timestamp(),
            "zone": when(is_valid, ACCEPTED).otherwise(QUARANTINE),
            **{name: when(is_valid, col(name)) for name in spec.partition_by},
        }
    )
    partition_cols = ["zone", *spec.partition_by]
    writer = (
        rows.hint("rebalance", *partition_cols)
        .writeStream.format("parquet")
        .partitionBy(*partition_cols)
        .options(path=path, compression="snappy", maxRecordsPerFile=spec.max_file_rows)
    )
    consumer.run(writer, lake.checkpoint(consumer.group_id, spec))
    return lake.spark.read.schema(rows.schema).parquet(path)


def with_ingest_metadata(messages: DataFrame) -> DataFrame:
    """Project messages to the landing schema, adding source, event type and event time metadata.

    ``msg_value`` preserves the raw event, including its full payload.
    """
    fallback_id = concat(lit("msg_"), col("msg_offset").cast("string"))
    return parse_messages(messages).select(
        "topic",
        col("partition_id").alias("_partition"),
        col("msg_offset").alias("_offset"),
        coalesce(null_if_empty("msg_key"), fallback_id).alias("_event_id"),
        "event_id",
        coalesce("event_type", lit(UNKNOWN_TYPE)).alias("_event_type"),
        coalesce("source", lit(UNKNOWN_SOURCE)).alias("_source"),
        "correlation_id",
        "event_ts",
        *_RAW_COLUMNS,
        utc_date("event_ts").alias("event_date"),
        utc_hour("event_ts").alias("event_hour"),
    )


def land_topics(
    lake: Lakehouse,
    messages: DataFrame,
    topics: Sequence[str] | None,
    consumer: Consumer,
) -> DataFrame:
    """Land the given topics (or all) by event date and hour, and return the accepted messages.

    Messages without a parseable event timestamp are quarantined.
    """
    _ensure_subscription(lake, consumer.group_id, ",".join(sorted(topics or ["*"])))
    subscribed = messages.filter(col("topic").isin(*topics)) if topics else messages
    rows = with_ingest_metadata(subscribed)
    landing_df = land_stream(lake, LANDED_EVENTS, rows, isnotnull("event_ts"), consumer)
    return landing_df.filter(col("zone") == ACCEPTED).drop("zone")


def _ensure_subscription(lake: Lakehouse, group_id: str, topics: str) -> None:
    """Record a group's topics and reject changes, as its checkpoint would skip earlier messages."""
    subscription_file = StoragePath(
        lake.spark, f"{lake.checkpoint(group_id, LANDED_EVENTS)}.topics"
    )
    if not subscription_file.exists():
        subscription_file.create_text(topics)
    elif subscription_file.read_text() != topics:
        raise JazidaError(
            f"group {group_id} follows {subscription_file.read_text()}; use a new group"
        )


def hourly_counts(landing_df: DataFrame) -> DataFrame:
    """Count messages, distinct events and late arrivals per event hour, topic and type."""
    is_late = col("msg_ts") >= add_hours(hour_start("event_ts"), 1)
    event_type = col("_event_type").alias("event_type")
    return landing_df.groupBy("event_date", "event_hour", "topic", event_type).agg(
        count("*").alias("messages"),
        count_distinct("event_id").alias("events"),
        count_if(is_late).alias("late_messages"),
    )


def with_validation_status(messages: DataFrame) -> DataFrame:
    """Parse messages and add their validation status as ``verdict``.

    ``event_id`` and ``source`` are null for invalid messages.
    """
    validated = parse_messages(messages).withColumn("verdict", validation_status())
    is_valid = col("verdict") == VALID
    return validated.select(
        *PARTITION_KEY,
        "msg_offset",
        "verdict",
        when(is_valid, col("event_id")).alias("event_id"),
        when(is_valid, coalesce("source", lit(DEFAULT_SOURCE))).alias("source"),
        "event_type",
        "event_ts",
        *_RAW_COLUMNS,
        utc_date("event_ts").alias("event_date"),
    )


def land_backlog(
    lake: Lakehouse, messages: DataFrame, commits: DataFrame, consumer: Consumer
) -> DataFrame:
    """Land a consumer group's uncommitted messages and return its new offset per partition.

    Offsets are derived from the landed table, so they can never get ahead of the data.
    """
    start_offsets = materialize(get_group_offsets(commits, consumer.group_id))
    offset_lookup = Lookup(start_offsets, PARTITION_KEY)
    backlog_table = lake.table(get_group_spec(BACKLOG, consumer.group_id))
    progress_spec = get_group_spec(PROGRESS, consumer.group_id)
    committed_offset = zeroifnull("committed_offset")

    def aggregate_progress(df: DataFrame) -> DataFrame:
        return df.groupBy(*PARTITION_KEY).agg(
            F.sum("messages_landed").alias("messages_landed"),
            F.max("next_offset").alias("next_offset"),
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        unread = offset_lookup.join(batch_df).filter(
            col("msg_offset") >= committed_offset
        )
        append_once(backlog_table, unread.drop("committed_offset"), batch_name)
        changes, progress_properties = pending_changes(
            lake.table(progress_spec), backlog_table
        )
        progress_cols = {
            "messages_landed": col(SIGN_COLUMN),
            "next_offset": col("msg_offset") + 1,
        }
        updates = aggregate_progress(changes.withColumns(progress_cols))
        lake.table(progress_spec).merge(
            updates,
            PARTITION_KEY,
            resolve=aggregate_progress,
            properties=progress_properties,
        )

    progress_df = consumer.feed(lake, progress_spec, messages, process_batch)
    start_offset = zeroifnull(F.max("committed_offset"))
    return (
        union_all([progress_df, start_offsets])
        .groupBy(*PARTITION_KEY)
        .agg(
            start_offset.alias("start_offset"),
            zeroifnull(F.max("messages_landed")).alias("messages_landed"),
            coalesce(F.max("next_offset"), start_offset).alias("next_offset"),
        )
    )


def stream_bronze_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topics: tuple[str, ...] = TOPICS,
    consumer: Consumer = DEFAULT_CONSUMER,
) -> DataFrame:
    """Consume the event topics in micro-batches and land them in bronze by event date and hour."""
    messages = stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    landing_df = land_topics(Lakehouse(spark, output_dir), messages, topics, consumer)
    return landing_df.drop(*_RAW_COLUMNS, "_ingested_at")


def landing_hour_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    group_id: str = "landing-monitor",
) -> DataFrame:
    """Land a group's new messages from all topics and return hourly counts of its landed data."""
    consumer = Consumer(group_id)
    messages = stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    return hourly_counts(
        land_topics(Lakehouse(spark, output_dir), messages, None, consumer)
    )


def stream_event_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    consumer: Consumer = DEFAULT_CONSUMER,
) -> DataFrame:
    """Validate messages against their topic's schema; land valid ones and quarantine the rest."""
    rows = with_validation_status(
        stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    )
    lake = Lakehouse(spark, output_dir)
    landing_df = land_stream(
        lake, VALIDATED_EVENTS, rows, col("verdict") == VALID, consumer
    )
    return landing_df.select(
        *PARTITION_KEY, "msg_offset", "verdict", "event_id", "source"
    )


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    consumer: Consumer = DEFAULT_CONSUMER,
) -> DataFrame:
    """Resume a stalled consumer group from its committed offsets and land its backlog."""
    messages = stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    commits = read_table(spark, data_dir, "commits_consumidor")
    return land_backlog(Lakehouse(spark, output_dir), messages, commits, consumer)
