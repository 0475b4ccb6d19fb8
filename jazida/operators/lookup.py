"""Skew-aware joins between a large fact table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from jazida.operators.frames import hash_isin, get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024

# A hot key has at least this fraction of the fact rows, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001
MAX_SALTS = 1_024

_FIELD_BYTES = 8
_ROW_BYTES = 32


class Lookup:
    """The lookup side of a join, with its size estimated once for reuse across joins.

    A table within ``BROADCAST_BYTES`` is broadcast, which avoids shuffling the facts. A larger one
    uses a salted shuffle join: each hot key's facts are spread across many tasks, and its lookup
    rows are replicated to each of them. Pass a known upper bound on the size as ``max_bytes`` to
    skip the estimate.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], max_bytes: int | None = None
    ):
        self._keys = list(keys)
        self._rows = rows
        size_bytes = estimate_size_bytes(rows) if max_bytes is None else max_bytes
        self.is_broadcast = size_bytes <= BROADCAST_BYTES

    def join(
        self,
        facts: DataFrame,
        how: str = "left",
        where: Column | None = None,
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join facts on the keys and on ``where``. ``how`` is inner, left, semi or anti.

        If given, ``skewed_like`` is scanned for hot keys as a cheaper proxy for ``facts``.
        """
        if self.is_broadcast:
            join_keys, lookup = self._keys, broadcast(self._rows)
        else:
            join_keys = [*self._keys, "_salt"]
            facts, lookup = self._salted(facts, skewed_like or facts)
        if where is None:
            return facts.join(lookup, join_keys, how).drop("_salt")
        aliases = {key: f"_lookup_{key}" for key in join_keys}
        key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
        joined = facts.join(
            lookup.withColumnsRenamed(aliases), [*key_conditions, where], how
        )
        return joined.drop("_salt", *aliases.values())

    def _salted(
        self, facts: DataFrame, source: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        key_hash = xxhash64(*self._keys)
        hot_hashes = (
            source.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_FRACTION)
            .first()[0]
        )
        is_hot = hash_isin(self._keys, hot_hashes)
        hot_salt_count = min(8 * get_shuffle_partitions(facts), MAX_SALTS)
        salt_count = when(is_hot, hot_salt_count).otherwise(1).cast("bigint")
        # Salting by input partition spreads even exact duplicates and is stable on task retries.
        salt = spark_partition_id() % salt_count
        all_salts = explode(sequence(lit(0), salt_count - 1))
        return facts.withColumn("_salt", salt), self._rows.withColumn(
            "_salt", all_salts
        )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough. Intended for joins without hot keys."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Scan the rows to estimate how much memory they need in a hash table."""
    row_bytes = " + ".join([f"{_ROW_BYTES}L", *map(_field_bytes, rows.schema)])
    return rows.selectExpr(f"sum({row_bytes})").first()[0] or 0


def _field_bytes(field: StructField) -> str:
    value = f"`{field.name}`"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = f"to_json({value})"
    elif not isinstance(field.dataType, StringType | BinaryType):
        return str(_FIELD_BYTES)
    return f"{_FIELD_BYTES} + coalesce(octet_length({value}), 0)"
