"""Streaming query execution: consumer groups, micro-batch sizing and graceful shutdown."""

from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from jazida.domain import INGESTION_GROUP
from jazida.sources.lakehouse import Lakehouse, TableSpec

_QUERY_ID = "sql.streaming.queryId"

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Consumer:
    """Configuration for a streaming job. Each ``group_id`` has its own checkpoints.

    A micro-batch contains at most ``batch_size`` files, and pending batches run back to back. By
    default the job processes all available data and stops. With ``follow`` it polls every
    ``batch_timeout`` seconds until ``shutdown`` is set.
    """

    group_id: str = INGESTION_GROUP
    batch_size: int = 1_000
    batch_timeout: int = 60
    follow: bool = False
    shutdown: Event = field(default_factory=Event, compare=False)

    def run(self, writer: DataStreamWriter, checkpoint_location: str) -> None:
        """Run a streaming query, processing any data pending at shutdown before returning."""
        writer = writer.option("checkpointLocation", checkpoint_location)
        is_last_run = False
        while not is_last_run:
            is_last_run = not self.follow or self.shutdown.is_set()
            writer.trigger(availableNow=True).start().awaitTermination()
            self.shutdown.wait(0 if is_last_run else self.batch_timeout)

    def feed(
        self,
        lake: Lakehouse,
        target: TableSpec,
        stream_df: DataFrame,
        handler: BatchHandler,
    ) -> DataFrame:
        """Update ``target`` by calling ``handler`` on each micro-batch, then return its rows.

        ``handler`` must be idempotent: an interrupted batch is replayed with the same ID after
        a restart.
        """
        spark = lake.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df, f"{spark.sparkContext.getLocalProperty(_QUERY_ID)}/{batch_id}"
            )

        writer = stream_df.writeStream.foreachBatch(process_batch)
        self.run(writer, lake.checkpoint(self.group_id, target))
        if not lake.table(target).exists():
            handler(spark.createDataFrame([], stream_df.schema), "nothing has arrived")
        return lake.table(target).read()


DEFAULT_CONSUMER = Consumer()
