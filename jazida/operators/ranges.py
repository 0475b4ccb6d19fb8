"""Range predicates built from a small set of keys, for data skipping in scans."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, ntile

MAX_RANGES = 32


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; an empty input evaluates to false."""
    return reduce(or_, conditions, lit(False))


def build_range_filter(
    targets: DataFrame, bounds: Mapping[str, tuple[str, str]]
) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` literal ranges that covers all ``targets``.

    ``bounds`` maps each filter column to the two columns of ``targets`` that hold its lower and
    upper bound. Adjacent ranges are merged if there are too many. ``targets`` is sorted in one
    task, so it must be small enough to broadcast.
    """
    window = Window.partitionBy(lit(0)).orderBy(*(low for low, _ in bounds.values()))
    bound_exprs = [
        array(F.min(low), F.max(high)).alias(name)
        for name, (low, high) in bounds.items()
    ]
    ranges = targets.withColumn("_range", ntile(MAX_RANGES).over(window)).groupBy(
        "_range"
    )
    return any_of(
        reduce(and_, (col(name).between(*row[name]) for name in bounds))
        for row in ranges.agg(*bound_exprs).collect()
    )
