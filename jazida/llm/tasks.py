"""Apply Python functions to texts inside Spark tasks, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jazida.sources.filesystem import StoragePath
from jazida.sources.workspace import scratch_folder

CHUNK_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and limit the Arrow batch size.

    Batches are kept small because executors and workers each hold several off-heap copies. A batch
    size already configured on the session is left unchanged.
    """
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    """Zip and distribute the library, unless it was loaded from an archive workers already have."""
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    archive_path = (
        StoragePath(spark, scratch_folder(spark)) / f"jazida-{uuid4().hex}.zip"
    )
    archive_path.create_bytes(buffer.getvalue())
    context.addPyFile(str(archive_path))


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.Array], tuple[Sequence[int] | None, Sequence]],
    schema: str,
    carried: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to chunks of texts, appending its output to the ``carried`` columns.

    ``func`` receives about ``CHUNK_BYTES`` of whole texts, with nulls replaced by empty strings. It
    returns the source text index of each output row (or None for one row per text) and the columns
    described by ``schema``.
    """
    prepare_workers(docs.sparkSession)
    input_df = docs.select(*carried, coalesce("text", lit("")).alias("text"))
    computed_schema = StructType.fromDDL(schema)
    output_schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])
    names = output_schema.names
    types = to_arrow_schema(computed_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            *passthrough, texts = chunk.columns
            text_indices, columns = func(texts)
            if text_indices is not None:
                passthrough = [column.take(text_indices) for column in passthrough]
            yield pa.record_batch(
                [*passthrough, *map(pa.array, columns, types)], names=names
            )

    return input_df.mapInArrow(process_batches, output_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[str], tuple],
    schema: str,
    carried: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Like :func:`map_chunks`, but ``func`` maps a single text to a single row."""

    def process_chunk(texts: pa.Array) -> tuple[None, list]:
        return None, list(zip(*map(func, texts.to_pylist())))

    return map_chunks(docs, process_chunk, schema, carried)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(lengths) - lengths) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
