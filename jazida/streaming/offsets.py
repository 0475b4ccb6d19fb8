"""Topic log offsets: consumer lag, polling, gap detection and retention."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    lit,
    max_by,
    row_number,
    shiftright,
    size,
    when,
    zeroifnull,
)

from jazida.clock import NOW
from jazida.domain import INGESTION_GROUP
from jazida.operators.frames import union_all
from jazida.operators.lookup import Lookup
from jazida.operators.ordered import OrderedGroups
from jazida.operators.ranges import MAX_RANGES, any_of, build_range_filter
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize
from jazida.streaming.events import read_log, read_messages
from jazida.streaming.topic_log import (
    RETENTION_CUTOFF_PROPERTY,
    PARTITION_KEY,
    RETAINED_MESSAGES,
    is_retained,
    kept_since,
    next_offsets,
    advance_next_offsets,
)

RETENTION_HOURS = 24.0
POLL_MESSAGES = 1_000
CONSUMER_PARTITION_KEY = ("group_id", *PARTITION_KEY)

_BLOCK_BITS = 12


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest ``committed_offset`` per group and partition, even if it is a rewind."""
    latest_offset = max_by("committed_offset", "committed_at").alias("committed_offset")
    return commits.groupBy(*CONSUMER_PARTITION_KEY).agg(latest_offset)


def get_group_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return :func:`get_committed_offsets` for a single consumer group."""
    return get_committed_offsets(commits.filter(col("group_id") == group_id)).drop(
        "group_id"
    )


def lag_by_partition(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's lag for every partition of the topics it has committed offsets for."""
    committed = get_committed_offsets(commits)
    end_offsets = (
        union_all([next_offsets(messages), committed.select(*PARTITION_KEY)])
        .groupBy(*PARTITION_KEY)
        .agg(zeroifnull(F.max("next_offset")).alias("end_offset"))
    )
    subscribed_partitions = (
        committed.select("group_id", "topic").distinct().join(end_offsets, "topic")
    )
    committed_offset = zeroifnull("committed_offset")
    return subscribed_partitions.join(
        committed, list(CONSUMER_PARTITION_KEY), "left"
    ).select(
        *CONSUMER_PARTITION_KEY,
        "end_offset",
        committed_offset.alias("committed_offset"),
        greatest(col("end_offset") - committed_offset, lit(0)).alias("lag"),
    )


def get_next_batches(
    messages: DataFrame, commits: DataFrame, limit: int = POLL_MESSAGES
) -> DataFrame:
    """Return up to ``limit`` messages per group and partition, starting at the committed offset.

    Message counts per offset block identify the few blocks needed, which avoids sorting the log or
    replicating it per group. The counts skip offsets that all groups have consumed, and message
    values are read only for the selected blocks.
    """
    offset = col("msg_offset")
    committed_offset = zeroifnull("committed_offset")
    committed = materialize(get_committed_offsets(commits))
    messages = messages.filter(_build_unread_prefilter(committed))
    messages_with_block = messages.withColumn("block", shiftright(offset, _BLOCK_BITS))
    block_stats = messages_with_block.groupBy(*PARTITION_KEY, "block").agg(
        count("*").alias("messages"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
    )
    block_window = Window.partitionBy(*CONSUMER_PARTITION_KEY).orderBy("block")
    # A block that spans the committed offset is only guaranteed to contain one unread message.
    min_unread = when(col("first") >= committed_offset, col("messages")).otherwise(1)
    required_blocks = materialize(
        block_stats.join(committed.select("group_id", "topic").distinct(), "topic")
        .join(committed, list(CONSUMER_PARTITION_KEY), "left")
        .filter(col("last") >= committed_offset)
        .withColumn("place", row_number().over(block_window))
        .filter(col("place") <= limit)
        .withColumn("unread_before", F.sum(min_unread).over(block_window) - min_unread)
        .filter(col("unread_before") < limit)
        .select(*CONSUMER_PARTITION_KEY, "block", "committed_offset", "first", "last")
    )
    block_lookup = Lookup(required_blocks, [*PARTITION_KEY, "block"])
    if block_lookup.is_broadcast:
        bounds = {name: (name, name) for name in PARTITION_KEY} | {
            "msg_offset": ("first", "last")
        }
        messages_with_block = messages_with_block.filter(
            build_range_filter(required_blocks, bounds)
        )
    batch_position = row_number().over(
        Window.partitionBy(*CONSUMER_PARTITION_KEY).orderBy(offset)
    )
    return (
        block_lookup.join(messages_with_block, "inner", offset >= committed_offset)
        .select(
            *CONSUMER_PARTITION_KEY,
            offset,
            batch_position.alias("batch_position"),
            "msg_key",
            "msg_value",
        )
        .filter(col("batch_position") <= limit)
    )


def _build_unread_prefilter(committed: DataFrame) -> Column:
    """Build a literal predicate excluding the largest offset ranges consumed by all subscribers."""
    subscriber_count = size(collect_set("group_id").over(Window.partitionBy("topic")))
    consumed_ranges = (
        committed.withColumn("followers", subscriber_count)
        .groupBy(*PARTITION_KEY, "followers")
        .agg(count("*").alias("groups"), F.min("committed_offset").alias("position"))
        .filter("groups = followers")
        .orderBy(desc("position"))
    )
    return ~any_of(
        (col("topic") == row.topic)
        & (col("partition_id") == row.partition_id)
        & (col("msg_offset") < row.position)
        for row in consumed_ranges.take(MAX_RANGES)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between consecutive messages in each partition."""
    offsets_df = messages.select(*PARTITION_KEY, "msg_offset", "msg_ts")
    ordered_groups = OrderedGroups(offsets_df, PARTITION_KEY, ["msg_offset"])
    offset = col("msg_offset")
    previous_offset = col("previous.msg_offset")
    gaps = ordered_groups.with_neighbours(previous=["msg_offset", "msg_ts"]).filter(
        offset - previous_offset > 1
    )
    return gaps.select(
        *PARTITION_KEY,
        (previous_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - previous_offset - 1).alias("missing"),
        col("previous.msg_ts").alias("before_ts"),
        col("msg_ts").alias("after_ts"),
    )


def retention_summary(
    messages: DataFrame,
    group_offsets: DataFrame,
    cutoff: datetime,
    was_retained: Column,
) -> DataFrame:
    """Summarize, per partition, the messages removed and retained by applying ``cutoff``."""
    offset = col("msg_offset")
    is_expired = col("msg_ts") < cutoff
    is_removed = is_expired & was_retained
    joined = Lookup(group_offsets, PARTITION_KEY).join(messages)
    return joined.groupBy(*PARTITION_KEY).agg(
        count_if(is_removed).alias("removed"),
        count_if(~is_expired).alias("kept"),
        F.min(when(~is_expired, offset)).alias("first_kept_offset"),
        (F.max(offset) + 1).alias("next_offset"),
        count_if(is_removed & (offset >= zeroifnull("committed_offset"))).alias(
            "removed_unread"
        ),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition."""
    commits = read_table(spark, data_dir, "commits_consumidor")
    return lag_by_partition(read_log(spark, data_dir), commits)


def topic_poll(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    limit: int = POLL_MESSAGES,
) -> DataFrame:
    """Fetch each consumer group's next batch of messages from every subscribed partition."""
    commits = read_table(spark, data_dir, "commits_consumidor")
    return get_next_batches(read_messages(spark, data_dir, output_dir), commits, limit)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the log, which indicate lost messages."""
    return find_offset_gaps(read_log(spark, data_dir))


def topic_retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = NOW,
    retention_hours: float = RETENTION_HOURS,
    group_id: str = INGESTION_GROUP,
) -> DataFrame:
    """Remove expired messages from the log and report how many a group had not yet consumed.

    The trimmed log is stored with its cutoff, which polls and streams on this lakehouse apply the
    next time they start. Offsets are unchanged, and an emptied partition keeps its next offset.
    """
    lake = Lakehouse(spark, output_dir)
    messages = read_log(spark, data_dir)
    cutoff = now - timedelta(hours=retention_hours)
    cutoff = max(cutoff, kept_since(spark, data_dir, output_dir) or cutoff)
    group_offsets = get_group_offsets(
        read_table(spark, data_dir, "commits_consumidor"), group_id
    )
    was_retained = is_retained(spark, data_dir, output_dir)
    summary = materialize(
        retention_summary(messages, group_offsets, cutoff, was_retained)
    )
    advance_next_offsets(lake, summary)
    retained = messages.filter(col("msg_ts") >= cutoff)
    lake.table(RETAINED_MESSAGES).replace(
        retained, {RETENTION_CUTOFF_PROPERTY: cutoff.isoformat()}
    )
    return summary
