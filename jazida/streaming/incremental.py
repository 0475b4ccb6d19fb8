"""Incremental table updates with exactly-once semantics per micro-batch.

Progress is committed atomically with the corresponding rows. State is stored in the tables rather
than in a state store, so no watermark is needed and late events are never dropped.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jazida.functions.dates import utc_date
from jazida.monitoring.maintenance import SMALL_FILE_BYTES
from jazida.sources.table import SIGN_COLUMN, VersionedTable
from jazida.sources.workspace import materialize

EVENT_DATE = "event_date"

_LAST_BATCH = "last_batch"
_SOURCE_VERSION = "source_version"
_COMPACTED_ROWS = "folded_rows"

# Number of micro-batches between compactions (small-file compaction or a full table rewrite).
TIDY_EVERY = 64


def append_once(table: VersionedTable, rows: DataFrame, batch_name: str) -> None:
    """Append a micro-batch idempotently, skipping a replay of the last appended batch."""
    if table.get_property(_LAST_BATCH) != batch_name:
        table.append(rows, {_LAST_BATCH: batch_name})


def append_and_compact(
    table: VersionedTable,
    batch_df: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch to a merge-on-read table whose state is ``reduce_fn`` applied to its rows.

    ``reduce_fn`` must be insensitive to row order and duplicates. The table is only rewritten once
    it has doubled, so the amortized cost is constant and readers reduce at most twice the rows.
    """
    version = table.append(reduce_fn(batch_df)).number
    if version % TIDY_EVERY:
        return
    if table.read().count() > 2 * table.get_property(_COMPACTED_ROWS, 0):
        state = materialize(reduce_fn(table.read()))
        table.replace(state, {_COMPACTED_ROWS: state.count()})
    else:
        table.compact(SMALL_FILE_BYTES)


def append_deduplicated(table: VersionedTable, events: DataFrame) -> None:
    """Append events to a table partitioned by ``event_date``, deduplicating on ``event_id``.

    A retried event keeps its original timestamp, so only the batch's date partitions are scanned.
    """
    events = events.dropDuplicates(["event_id"]).withColumn(
        EVENT_DATE, utc_date("event_ts")
    )
    if table.exists():
        events = materialize(events)
        existing = table.read().filter(
            col(EVENT_DATE).isin(collect_event_dates(events))
        )
        events = events.join(existing, "event_id", "anti")
    table.append(events)


def collect_event_dates(events: DataFrame) -> list[date]:
    """Collect the distinct event dates to the driver (at most one value per calendar day)."""
    return [day for (day,) in events.select(EVENT_DATE).distinct().collect()]


def pending_changes(
    target: VersionedTable, source: VersionedTable
) -> tuple[DataFrame, dict]:
    """Return the signed changes in ``source`` that have not been applied to ``target`` yet.

    Also returns the table properties that mark them as applied. Commit these with the update.
    """
    applied_version = target.get_property(_SOURCE_VERSION, 0)
    latest_version = source.latest().number
    return source.changes(applied_version, latest_version), {
        _SOURCE_VERSION: latest_version
    }


def maintain_totals(
    totals: VersionedTable,
    source: VersionedTable,
    aggregate: Callable[..., DataFrame],
    keys: Sequence[str],
    row_count: str,
) -> None:
    """Incrementally maintain ``totals`` as ``aggregate(source, *keys)`` from the source's changes.

    All measures must be sums or counts. A group is deleted when its ``row_count`` drops to zero.
    """

    def sum_signed_measures(signed_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(col(name) * col(SIGN_COLUMN)).cast(sql_type).alias(name)
            for name, sql_type in signed_df.drop(SIGN_COLUMN, *keys).dtypes
        ]
        return signed_df.groupBy(*keys).agg(*sums)

    changes, progress_properties = pending_changes(totals, source)
    totals.merge(
        sum_signed_measures(aggregate(changes, SIGN_COLUMN, *keys)),
        keys,
        resolve=lambda df: sum_signed_measures(df.withColumn(SIGN_COLUMN, lit(1))),
        keep=col(row_count) > 0,
        properties=progress_properties,
    )
