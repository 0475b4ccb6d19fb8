"""Key-based operations: deduplication, uniqueness checks, null-safe joins and diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    desc_nulls_last,
    row_number,
    struct,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls rank lowest.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each map task
    emits one row per key and even a key with millions of versions causes no skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of ``df``. The check is lazy: duplicates fail the action that reads them."""
    assertion = assert_true(
        col("count") == 1, f"rows repeat the key ({', '.join(keys)})"
    )
    return df.groupBy(*keys).count().filter(assertion.isNull()).drop("count")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that a null key matches a null key."""
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), key_conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def diff_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose ``columns`` differ between two tables, each unique on ``keys``.

    Values are returned in the structs ``old`` and ``new``, null on a side that lacks the key.
    """
    values = struct(*columns)
    before = old.select(*keys, values.alias("old"))
    after = new.select(*keys, values.alias("new"))
    return join_null_safe(before, after, keys, "full").filter("NOT old <=> new")
