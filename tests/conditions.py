"""Context managers for configuration overrides that must not affect results."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from jazida.operators import lookup, ordered, similarity


@contextmanager
def lowered_size_limits() -> Iterator[None]:
    """Lower size thresholds so small tables exercise salting, slicing and block splitting."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookup, "BROADCAST_BYTES", -1)
        patch.setattr(lookup, "MAX_SALTS", 3)
        patch.setattr(ordered, "MIN_SLICE_ROWS", 5)
        patch.setattr(similarity, "MAX_BLOCK_PAIRS", 150)
        yield


@contextmanager
def distant_time_zone(spark: SparkSession) -> Iterator[None]:
    """Temporarily use a session time zone whose day and hour boundaries both differ from UTC."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", original_time_zone)
