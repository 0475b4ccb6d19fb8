"""Helpers for building and combining DataFrames."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, named_struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def make_struct(**fields: object) -> Column:
    """Build a named struct from columns and literals."""
    return named_struct(*(lit(item) for field in fields.items() for item in field))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct."""
    return inline(array(*structs))


def create_literal_df(spark: SparkSession, structs: Iterable[Column]) -> DataFrame:
    """Create a small DataFrame from literal structs without requiring a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_structs(structs))


def hash_isin(columns: Iterable[str], hashes: Collection[int]) -> Column:
    """Check if the columns' ``xxhash64`` is in ``hashes``. SQL avoids a JVM call per value."""
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    hashes_sql = ", ".join(map(str, hashes))
    return expr(f"xxhash64({columns_sql}) IN ({hashes_sql})") if hashes else lit(False)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions to use the cores, before expensive per-row work.

    Large scans already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism)
