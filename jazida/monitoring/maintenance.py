"""Lakehouse table maintenance: compact the small files left by micro-batches and merges."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, struct, xxhash64

from jazida.errors import JazidaError
from jazida.operators.lookup import broadcast_if_small
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.table import VersionedTable
from jazida.sources.workspace import materialize

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 * 1024 * 1024
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Leave headroom below the target, since file sizes are only known after writing.
_TARGET_FILL_RATIO = 0.75
_MAX_ATTEMPTS = 4


def get_partition_sizes(table: VersionedTable) -> DataFrame:
    """Return the live file count, total bytes and largest file size of each partition."""
    size = col("_metadata.file_size").alias("_size")
    files = (
        table.read().select(*table.partition_by, "_metadata.file_path", size).distinct()
    )
    return files.groupBy(*table.partition_by).agg(
        count("*").alias("files"),
        F.sum("_size").alias("bytes"),
        F.max("_size").alias("largest"),
    )


def compact_to_size(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite partitions with an oversized file or more files than needed at half the target size.

    Small files compress poorly and distort the size estimate, so the output is measured and
    rewritten again if needed.
    """
    has_excess_files = col("files") > ceil(2 * col("bytes") / target_bytes)
    target_files = ceil(col("bytes") / (_TARGET_FILL_RATIO * target_bytes)).alias(
        "_files"
    )
    for _ in range(_MAX_ATTEMPTS):
        candidates = get_partition_sizes(table).filter(
            has_excess_files | (col("largest") > target_bytes)
        )
        plan = materialize(candidates.select(_partition_key(table), target_files))
        (num_files,) = plan.agg(F.sum("_files")).first()
        if not num_files:
            return
        # A global window is safe here: like the manifest, the plan has one row per partition.
        running_total = F.sum("_files").over(Window.partitionBy(lit(0)).orderBy("_key"))
        with_offsets = materialize(
            plan.withColumn("_files_before", running_total - col("_files"))
        )
        _apply_compaction_plan(table, broadcast_if_small(with_offsets), num_files)
    log.warning("%s may have files far from %d bytes", table.location, target_bytes)


def _partition_key(table: VersionedTable) -> Column:
    return struct(lit(0), *table.partition_by).alias("_key")


def _apply_compaction_plan(
    table: VersionedTable, plan: DataFrame, num_files: int
) -> None:
    def join_plan(df: DataFrame) -> DataFrame:
        return df.select("*", _partition_key(table)).join(plan, "_key")

    def repartition_by_plan(df: DataFrame) -> DataFrame:
        row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        partition_id = (col("_files_before") + pmod("_place", "_files")).cast("int")
        joined = join_plan(df.withColumn("_place", row_hash))
        return joined.repartitionById(num_files, partition_id).drop(
            "_place", *plan.columns
        )

    table.rewrite(table.folders_holding(join_plan), repartition_by_plan)


def compact_table(
    spark: SparkSession,
    *,
    output_dir: str,
    table: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a stored table, named ``layer.domain.table``, into files of up to a target size."""
    lake = Lakehouse(spark, output_dir)
    specs_by_name = {spec.full_name: spec for spec in lake.stored_tables()}
    if table not in specs_by_name:
        raise JazidaError(f"there is no table {table} in {output_dir}")
    compact_to_size(lake.table(specs_by_name[table]), target_bytes)
    return get_partition_sizes(lake.table(specs_by_name[table]))


def maintain_tables(lake: Lakehouse, now: datetime | None = None) -> list[str]:
    """Compact every table and list the files past their time-travel retention period.

    Deleting the listed files is left to storage lifecycle rules or an administrator.
    """
    expired = []
    for spec in lake.stored_tables():
        table = lake.table(spec)
        log.info(
            "%s: compacted %d files", spec.full_name, table.compact(SMALL_FILE_BYTES)
        )
        expired += table.expired_files(now or datetime.now(UTC))
    return expired
