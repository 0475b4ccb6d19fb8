"""Window functions over ordered groups of any size.

A plain window sends a whole group to one task. Here a sample finds the groups that are too large
for that and places cut points along their order. Each slice between two cuts gets its own window,
and a summary of two rows per cut at most carries the results across. The sample decides only how
the work is divided; the results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from jazida.operators.frames import hash_isin
from jazida.operators.keyed import join_null_safe
from jazida.operators.lookup import Lookup
from jazida.sources.workspace import materialize, spill

MIN_SLICE_ROWS = 100_000
MAX_SLICE_BOUNDARIES = 4_096

_SAMPLES_PER_SLICE = 16
_SLICE = "_slice"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class _WindowAggregate(NamedTuple):
    """A window result in two parts, and how they combine."""

    in_slice: Column
    from_other_slices: Column
    merge: Callable[[Column, Column], Column]


def _add_slice_offset(in_slice: Column, from_other_slices: Column) -> Column:
    return in_slice + zeroifnull(from_other_slices)


class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, which must be unique within a group.

    The rows are read several times, so materialize them first if they are costly to compute.
    With ``drop_repeats``, a group may repeat a position, and one row of each position is kept.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_rows: int | None = None,
        *,
        drop_repeats: bool = False,
    ):
        self._keys, self._order = list(keys), list(order)
        self._within = Window.partitionBy(*keys, _SLICE).orderBy(*order)
        self._across = Window.partitionBy(*keys).orderBy(_SLICE)
        cuts = self._sample_cuts(rows, slice_rows or MIN_SLICE_ROWS)
        if drop_repeats and cuts:
            rows = spill(rows.dropDuplicates([*keys, *order]))
        elif drop_repeats:
            # No group is large, so the shuffle that the windows need finds the repeats as well.
            rows = rows.repartition(*keys).dropDuplicates([*keys, *order])
        self.cut_count = len(cuts)
        self._is_cut = hash_isin(keys, {cut.key_hash for cut in cuts})
        self.sliced = self._with_slice_numbers(rows, cuts)

    def with_neighbours(
        self, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> DataFrame:
        """Add the structs ``previous`` and ``following``: columns of the adjacent rows, or null."""
        before = struct(*previous)
        after = struct(*following)
        position = struct(*self._order)
        return self._with(
            previous=_WindowAggregate(
                lag(before).over(self._within),
                lag(max_by(before, position)).over(self._across),
                coalesce,
            ),
            following=_WindowAggregate(
                lead(after).over(self._within),
                lead(min_by(after, position)).over(self._across),
                coalesce,
            ),
        )

    def with_running(
        self, sums: Mapping[str, Column], minimums: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add ``<name>_before``: each sum or minimum over the group's earlier rows.

        Sums also give ``<name>_total``, over the whole group.
        """
        earlier = (Window.unboundedPreceding, -1)
        whole = (Window.unboundedPreceding, Window.unboundedFollowing)
        measures = {}
        for name, amount in sums.items():
            own = F.sum(zeroifnull(amount))
            measures[f"{name}_before"] = _WindowAggregate(
                zeroifnull(own.over(self._within.rowsBetween(*earlier))),
                F.sum(own).over(self._across.rowsBetween(*earlier)),
                _add_slice_offset,
            )
            measures[f"{name}_total"] = _WindowAggregate(
                own.over(self._within.rowsBetween(*whole)),
                F.sum(own).over(self._across.rowsBetween(*whole)) - own,
                _add_slice_offset,
            )
        for name, value in (minimums or {}).items():
            measures[f"{name}_before"] = _WindowAggregate(
                F.min(value).over(self._within.rowsBetween(*earlier)),
                F.min(F.min(value)).over(self._across.rowsBetween(*earlier)),
                least,
            )
        return self._with(**measures)

    def _with(self, **measures: _WindowAggregate) -> DataFrame:
        windowed = self.sliced.withColumns(
            {name: m.in_slice for name, m in measures.items()}
        )
        if not self.cut_count:
            return windowed.drop(_SLICE)
        slice_keys = [*self._keys, _SLICE]
        aliases = {name: f"_carried_{name}" for name in measures}
        summary = (
            self.sliced.filter(self._is_cut)
            .groupBy(*slice_keys)
            .agg(
                *(
                    m.from_other_slices.alias(aliases[name])
                    for name, m in measures.items()
                )
            )
        )
        # Every cut adds at most two slices, so the summary has at most 2 * MAX_CUTS rows.
        joined = join_null_safe(windowed, broadcast(summary), slice_keys, "left")
        merged = {
            name: m.merge(col(name), col(aliases[name])) for name, m in measures.items()
        }
        return joined.withColumns(merged).drop(_SLICE, *aliases.values())

    def _sample_cuts(self, rows: DataFrame, slice_rows: int) -> list[Row]:
        """Evenly spaced positions inside the groups that fill more than a slice."""
        row_count = rows.count()
        slices = min(row_count // slice_rows, MAX_SLICE_BOUNDARIES)
        if slices < 2:
            return []
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        columns = [*self._keys, *self._order]
        sample = (
            rows.select(*columns)
            .sample(fraction=slices * stride / row_count, seed=0)
            .orderBy(*columns)
            .limit(2 * slices * stride)
            .select(
                xxhash64(*self._keys).alias("key_hash"),
                to_json(struct(*columns), _JSON_OPTIONS).alias("position"),
            )
            .collect()
        )
        marks = sample[::stride]
        cuts = [end for start, end in pairwise(marks) if start.key_hash == end.key_hash]
        return cuts[:MAX_SLICE_BOUNDARIES]

    def _with_slice_numbers(self, rows: DataFrame, cuts: Sequence[Row]) -> DataFrame:
        """Count the cuts at or before each row, by binary search in a constant array.

        Each step is a projection of its own, because a lambda would run outside generated code.
        """
        columns = [*self._keys, *self._order]
        array_type = ArrayType(StructType([rows.schema[name] for name in columns]))
        text = "[" + ",".join(cut.position for cut in cuts) + "]"
        points = from_json(lit(text), array_type, _JSON_OPTIONS)
        position = struct(*columns)
        rows, passed = rows.withColumn(_SLICE, lit(0)), col(_SLICE)
        for bit in reversed(range(len(cuts).bit_length())):
            further = passed + (1 << bit)
            is_passed = self._is_cut & (try_element_at(points, further) <= position)
            rows = rows.withColumn(_SLICE, when(is_passed, further).otherwise(passed))
        return rows


def find_consecutive_runs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], in_run: Column
) -> DataFrame:
    """Find the longest stretches of consecutive rows that meet ``in_run``.

    One row per stretch: the keys, its ``length``, and the ``order`` columns of its ``first`` row
    and of the row ``after`` it as structs. ``after`` is null while the stretch lasts.
    """
    position = struct(*order)
    # A stretch and the row that ends it have seen the same number of breaks.
    numbered = OrderedGroups(rows, keys, order).with_running(
        {"breaks": (~in_run).cast("int")}
    )
    runs = numbered.groupBy(*keys, "breaks_before").agg(
        count_if(in_run).alias("length"),
        F.min(position).alias("first"),
        F.max(when(~in_run, position)).alias("after"),
    )
    return runs.filter("length > 0").drop("breaks_before")


def with_percent_rank(
    rows: DataFrame, value: str, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a column per scope: the percent rank of ``value`` among rows with equal scope columns.

    Null values get null and do not count. Only distinct values are ranked, so ties cost nothing.
    """
    # As JSON, the scopes share one key column, and null is a group like any other.
    groups = {name: to_json(struct(lit(name), *keys)) for name, keys in scopes.items()}
    entries = rows.dropna(subset=value).select(explode(array(*groups.values())), value)
    counts = materialize(entries.toDF("_group", value).groupBy("_group", value).count())
    running = OrderedGroups(counts, ["_group"], [value]).with_running(
        {"rows": col("count")}
    )
    rank = zeroifnull(try_divide("rows_before", col("rows_total") - 1)).alias("_rank")
    ranks = Lookup(
        materialize(running.select("_group", value, rank)), ["_group", value]
    )
    for name, group in groups.items():
        rows = ranks.join(rows.withColumn("_group", group)).withColumnRenamed(
            "_rank", name
        )
    return rows.drop("_group")
