"""File-based topics, stored as JSON messages under ``<root>/topics/<topic>/partition_id=<n>/``."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    current_timestamp,
    isnull,
    lit,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)

from jazida.clock import RUN_DATE, utc_midnight
from jazida.functions.text import recode
from jazida.operators.frames import create_literal_df, make_struct, union_all
from jazida.operators.ordered import OrderedGroups
from jazida.sources.filesystem import StoragePath
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.workspace import spill

PARTITION_KEY = ("topic", "partition_id")
PARTITIONS = 4

# JSON repeats every field name in every message, so larger batches are compressed as ``.json.gz``.
# Gzip files are not splittable, so this also caps the number of messages per file.
MAX_PLAIN_MESSAGES = 500_000

# Stored separately from the messages, so offsets stay monotonic when retention empties a partition.
NEXT_OFFSETS = TableSpec("bronze", "eventos", "proximos_offsets")

# The log after the last retention cleanup. Its ``RETENTION_CUTOFF_PROPERTY`` applies to all readers.
RETAINED_MESSAGES = TableSpec("bronze", "eventos", "fila_mensagens")
RETENTION_CUTOFF_PROPERTY = "kept_since"

_OFFSET_TYPE = "struct<topic: string, partition_id: bigint, next_offset: bigint>"
_MESSAGE_SCHEMA = "key string, value {}, partition bigint, offset bigint, timestamp timestamp, headers string"
_READ_OPTIONS = {
    "timeZone": "UTC",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{json,json.gz}",
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def topics_folder(spark: SparkSession, root: str) -> StoragePath:
    """Return the topics directory under ``root``."""
    return StoragePath(spark, f"{root}/topics")


def read_topics(
    spark: SparkSession, root: str, value_type: str = "string"
) -> DataFrame:
    """Read all messages under ``root`` into the ``fila_mensagens`` schema.

    ``msg_value`` is JSON text, unless ``value_type`` specifies a struct to parse it into.
    """
    reader = spark.read.schema(_MESSAGE_SCHEMA.format(value_type)).options(
        **_READ_OPTIONS
    )
    return _to_log_schema(reader.json(str(topics_folder(spark, root))))


def stream_topics(spark: SparkSession, root: str, batch_files: int) -> DataFrame:
    """Stream messages like :func:`read_topics`, up to ``batch_files`` files per trigger."""
    reader = spark.readStream.schema(_MESSAGE_SCHEMA.format("string")).options(
        **_READ_OPTIONS
    )
    reader = reader.option("maxFilesPerTrigger", batch_files)
    return _to_log_schema(reader.json(str(topics_folder(spark, root))))


def _to_log_schema(messages: DataFrame) -> DataFrame:
    relative_path = substring_index("_metadata.file_path", "/", -3)
    return messages.select(
        substring_index(relative_path, "/", 1).alias("topic"),
        col("partition").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("msg_ts"),
        "headers",
    )


def kept_since(spark: SparkSession, *roots: str | None) -> datetime | None:
    """Return the latest retention cutoff across the given lakehouses, if any."""
    tables = (
        Lakehouse(spark, root).table(RETAINED_MESSAGES) for root in set(roots) - {None}
    )
    cutoffs = filter(
        None, (table.get_property(RETENTION_CUTOFF_PROPERTY) for table in tables)
    )
    return max(map(datetime.fromisoformat, cutoffs), default=None)


def is_retained(spark: SparkSession, *roots: str | None) -> Column:
    """Return a predicate for messages at or after the given lakehouses' latest retention cutoff."""
    cutoff = kept_since(spark, *roots)
    return col("msg_ts") >= cutoff if cutoff else lit(True)


def partition_for(key: Column | str, partitions: int) -> Column:
    """Deterministically hash a key to a partition. Null keys go to partition 0."""
    return when(isnull(key), 0).otherwise(pmod(xxhash64(key), partitions))


def next_offsets(messages: DataFrame) -> DataFrame:
    """Return the next offset (highest offset + 1) for each partition."""
    return messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def advance_next_offsets(lake: Lakehouse, offsets: DataFrame) -> None:
    """Store the next offset for each partition. Stored offsets never decrease."""
    table = lake.table(NEXT_OFFSETS)
    all_offsets = union_all([offsets, table.read()]) if table.exists() else offsets
    table.replace(
        all_offsets.groupBy(*PARTITION_KEY).agg(
            F.max("next_offset").alias("next_offset")
        )
    )


def publish(
    lake: Lakehouse,
    topic: str,
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    partitions: int = PARTITIONS,
    headers: Mapping[str, str] | None = None,
) -> None:
    """Append rows to a topic as messages, assigning offsets within each partition by ``order_by``.

    Multiple tasks assign offsets and write to each partition. Offsets are reserved before writing,
    so a failed batch leaves a detectable gap and never produces duplicate offsets.
    """
    partitioned = spill(
        rows.select(
            partition_for(key, partitions).alias("partition_id"),
            struct(*rows.columns).alias("value"),
        )
    ).withColumn("place", struct(*(f"value.{name}" for name in order_by)))
    # Safe to collect: one count per partition.
    partition_counts = dict(partitioned.groupBy("partition_id").count().collect())
    topic_dir = topics_folder(lake.spark, lake.root) / topic
    topic_dir.make_folder()
    if not partition_counts:
        return
    start_offset = recode(
        col("partition_id"), _reserve_offsets(lake, topic, partition_counts)
    )
    numbered = OrderedGroups(partitioned, ["partition_id"], ["place"]).with_running(
        {"sent": lit(1)}
    )
    header_items = (lit(text) for pair in (headers or {}).items() for text in pair)
    messages = numbered.select(
        col("value")[key].cast("string").alias("key"),
        "value",
        col("partition_id").alias("partition"),
        (start_offset + col("sent_before")).alias("offset"),
        current_timestamp().alias("timestamp"),
        create_map(*header_items).cast("map<string, string>").alias("headers"),
        "partition_id",
    )
    writer = messages.write.partitionBy("partition_id").options(**_WRITE_OPTIONS)
    if sum(partition_counts.values()) > MAX_PLAIN_MESSAGES:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=MAX_PLAIN_MESSAGES
        )
    writer.json(str(topic_dir), mode="append")


def _end_offsets(lake: Lakehouse, topic: str) -> dict[int, int]:
    """Return a topic's end offset per partition. Only externally created topics need a scan."""

    def collect_topic_offsets(offsets: DataFrame) -> dict[int, int]:
        return dict(offsets.filter(col("topic") == topic).drop("topic").collect())

    table = lake.table(NEXT_OFFSETS)
    stored_offsets = collect_topic_offsets(table.read()) if table.exists() else {}
    if stored_offsets or not (topics_folder(lake.spark, lake.root) / topic).names():
        return stored_offsets
    scanned_offsets = spill(next_offsets(read_topics(lake.spark, lake.root)))
    advance_next_offsets(lake, scanned_offsets)
    return collect_topic_offsets(scanned_offsets)


def _reserve_offsets(
    lake: Lakehouse, topic: str, partition_counts: Mapping[int, int]
) -> dict[int, int]:
    """Reserve an offset range for the batch in each partition and return the start offsets."""
    start_offsets = dict.fromkeys(partition_counts, 0) | _end_offsets(lake, topic)
    end_offsets = (
        make_struct(
            topic=topic,
            partition_id=partition,
            next_offset=start_offsets[partition] + count,
        )
        for partition, count in partition_counts.items()
    )
    advance_next_offsets(
        lake,
        create_literal_df(lake.spark, (end.cast(_OFFSET_TYPE) for end in end_offsets)),
    )
    return start_offsets


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str = "pedidos_vendas",
    partitions: int = PARTITIONS,
    extracted_since: date | None = None,
    batch_starts: tuple[date, ...] = (RUN_DATE.replace(day=1),),
) -> DataFrame:
    """Publish each distinct order row to a topic, keyed by customer, and return the topic's log.

    Rows are published in extraction order. Set ``extracted_since`` to skip earlier rows that were
    already published. Each date in ``batch_starts`` starts a new batch.
    """
    lake = Lakehouse(spark, output_dir)
    pending = read_table(spark, data_dir, "pedidos_vendas").distinct()
    if extracted_since:
        pending = pending.filter(col("extraido_em") >= utc_midnight(extracted_since))
    order_by = ["extraido_em", "pedido_id"]
    for batch_start in sorted(batch_starts):
        is_before_start = col("extraido_em") < utc_midnight(batch_start)
        publish(
            lake,
            topic,
            pending.filter(is_before_start),
            "cliente_id",
            order_by,
            partitions,
        )
        pending = pending.filter(~is_before_start)
    publish(lake, topic, pending, "cliente_id", order_by, partitions)

    log = read_topics(
        spark, lake.root, "struct<pedido_id: string, extraido_em: timestamp>"
    )
    return log.filter(col("topic") == topic).select(
        "msg_value.*", "msg_key", col("partition_id").cast("int"), "msg_offset"
    )
