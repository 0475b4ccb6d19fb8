"""Detect consumer groups that have stopped committing or rewound their offset on a partition."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    when,
    zeroifnull,
)

from jazida.clock import NOW
from jazida.functions.dates import hours_between
from jazida.operators.lookup import Lookup
from jazida.operators.ordered import OrderedGroups
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize
from jazida.streaming.events import read_messages
from jazida.streaming.offsets import CONSUMER_PARTITION_KEY


def summarize_offset_commits(commits: DataFrame) -> DataFrame:
    """Return the offset and last commit, advance and rewind times per group and partition."""
    ordered_commits = OrderedGroups(
        materialize(commits.distinct()), CONSUMER_PARTITION_KEY, ["committed_at"]
    )
    offset = col("committed_offset")
    prev_offset = zeroifnull("previous.committed_offset")
    committed_at = col("committed_at")
    return (
        ordered_commits.with_neighbours(previous=["committed_offset"])
        .groupBy(*CONSUMER_PARTITION_KEY)
        .agg(
            max_by(offset, committed_at).alias("committed_offset"),
            F.max(committed_at).alias("last_commit_at"),
            F.max(when(offset > prev_offset, committed_at)).alias("last_advance_at"),
            count_if(offset < prev_offset).alias("rewinds"),
            F.max(when(offset < prev_offset, committed_at)).alias("last_rewind_at"),
        )
    )


def compute_consumer_lag(messages: DataFrame, commit_stats: DataFrame) -> DataFrame:
    """Return the unread count and oldest unread timestamp per group and subscribed partition."""
    subscriptions = Lookup(
        commit_stats.select("topic", "group_id").distinct(), ["topic"]
    )
    offsets = Lookup(
        commit_stats.select(*CONSUMER_PARTITION_KEY, "committed_offset"),
        CONSUMER_PARTITION_KEY,
    )
    return (
        offsets.join(subscriptions.join(messages, "inner"))
        .filter(col("msg_offset") >= zeroifnull("committed_offset"))
        .groupBy(*CONSUMER_PARTITION_KEY)
        .agg(count("*").alias("unread"), F.min("msg_ts").alias("waiting_since"))
    )


def consumer_stalls(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW, stall_hours: float = 1.0
) -> DataFrame:
    """Find groups that stalled or rewound on a partition, and how long their lag has grown."""
    commit_stats = materialize(
        summarize_offset_commits(read_table(spark, data_dir, "commits_consumidor"))
    )
    with_lag = commit_stats.join(
        compute_consumer_lag(read_messages(spark, data_dir), commit_stats),
        list(CONSUMER_PARTITION_KEY),
        "full",
    )
    has_lag = col("unread") > 0
    is_active = (
        col("last_commit_at") >= now - timedelta(hours=stall_hours)
    ).eqNullSafe(True)
    lag_growth_hours = hours_between(
        greatest("waiting_since", "last_advance_at"), lit(now)
    )
    consumer_status = with_lag.fillna(
        0, ["committed_offset", "unread", "rewinds"]
    ).select(
        *CONSUMER_PARTITION_KEY,
        "committed_offset",
        "last_commit_at",
        "unread",
        (has_lag & ~is_active).alias("stalled"),
        "rewinds",
        "last_rewind_at",
        when(has_lag, lag_growth_hours).alias("growing_hours"),
    )
    return consumer_status.filter("stalled OR rewinds > 0")
