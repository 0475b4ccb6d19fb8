"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from jazida.errors import JazidaError
from jazida.sources.filesystem import OwnFolder, StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]

_checkpointing_to_scratch: WeakSet[SparkContext] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, or else the context's checkpoint directory.

    If neither is set, only local sessions fall back to a temporary folder.
    """
    return spark.conf.get(CHECKPOINT_SETTING, None) or _get_local_temp_folder(
        spark.sparkContext
    )


@cache
def _get_local_temp_folder(context: SparkContext) -> str:
    if folder := context.getCheckpointDir():
        return folder
    if context.master.partition("[")[0] != "local":
        raise JazidaError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="jazida-")


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is removed when the Spark application exits."""
    return str(_create_owned_scratch_folder(spark))


def _create_owned_scratch_folder(spark: SparkSession) -> OwnFolder:
    folder = StoragePath(spark, shared_folder(spark)).new_folder("jazida-")
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to compute it once and truncate its lineage.

    Checkpoints may contain PII, so they go to a scratch folder that is removed on application exit.
    """
    context = rows.sparkSession.sparkContext
    if context not in _checkpointing_to_scratch:
        context.setCheckpointDir(scratch_folder(rows.sparkSession))
        _checkpointing_to_scratch.add(context)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet and read the result back.

    This enables column pruning and gives Spark accurate size statistics. Iterative jobs need the
    latter: a checkpoint inherits its plan's size estimate, which grows without bound under
    repeated self-joins.
    """
    return _materialize_as_parquet(rows, f"{scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`spill` whose temporary tables are removed when the block exits.

    Inside the block, shuffle files are cleaned up as soon as each query finishes, so a multi-step
    job only needs enough disk space for its largest step.
    """
    folder = _create_owned_scratch_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield lambda rows: _materialize_as_parquet(
            rows, str(folder.new_folder("rows-"))
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        folder.remove()


def _materialize_as_parquet(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
