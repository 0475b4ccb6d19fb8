"""Readers for raw input tables, stored as ``<name>.parquet`` or ``<name>/`` in a data folder."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jazida.sources.filesystem import StoragePath
from jazida.sources.schemas import RAW_SCHEMAS


def table_location(spark: SparkSession, data_dir: str, name: str) -> StoragePath:
    """Return a raw table's folder if it exists, otherwise its ``.parquet`` path."""
    folder = StoragePath(spark, f"{data_dir}/{name}")
    return folder if folder.exists() else StoragePath(spark, f"{folder}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, like: str | None = None
) -> DataFrame:
    """Read a raw table with its declared schema, or with the schema of table ``like``."""
    reader = spark.read.schema(RAW_SCHEMAS[like or name])
    return reader.parquet(str(table_location(spark, data_dir, name)))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int
) -> DataFrame:
    """Read a raw table as a stream, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    # The streaming file source only accepts a single file through a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name},{name}.parquet}}")


def list_raw_files(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> DataFrame:
    """Recursively list the files of raw tables in the ``arquivos_lake`` format.

    Only file metadata is read. Missing tables produce no rows.
    """

    def list_table_files(name: str) -> DataFrame:
        location = table_location(spark, data_dir, name)
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return reader.load([str(location)] if location.exists() else []).select(
            col("path").alias("caminho"),
            lit("bronze").alias("camada"),
            lit(name).alias("tabela"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_at"),
            lit(None).cast("timestamp").alias("replaced_at"),
        )

    return reduce(DataFrame.unionByName, map(list_table_files, table_names))
