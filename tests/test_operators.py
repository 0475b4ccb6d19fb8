"""Test skew-resistant operators against naive versions, on the small and large data code paths."""

from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from jazida.operators.graph import connected_components, shortest_paths
from jazida.operators.lookup import Lookup, estimate_size_bytes
from jazida.operators.ordered import OrderedGroups, find_consecutive_runs
from jazida.operators.similarity import (
    edit_distance_pairs,
    jaccard_pairs,
    expand_to_member_pairs,
)
from tests.builders import make_df
from tests.compare import collect_sorted


@pytest.fixture
def readings(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]), position, value)
        for position in range(400)
        for value in [rng.choice([None, 0, 0, 3, -4])]
    ]
    return make_df(spark, "key string, at int, value int", rows)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, readings, how):
    labels_df = make_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("k3", 3), (None, 4)]
    )
    joined_df = Lookup(labels_df, ["key"]).join(readings, how)
    assert collect_sorted(joined_df) == collect_sorted(
        readings.join(labels_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates_df = session.range(9_000, numPartitions=6).select(
        (col("id") % 1).alias("id")
    )
    joined_df = Lookup(session.range(5), ["id"]).join(duplicates_df, "inner")
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == 9_000 and len(partition_sizes) > 1


def test_lookup_broadcasts_only_when_estimated_size_is_small(spark):
    wide_df = spark.range(40).select("id", repeat(lit("x"), 1_000_000).alias("text"))
    assert estimate_size_bytes(wide_df) > 40_000_000
    assert not Lookup(wide_df, ["id"]).is_broadcast
    assert Lookup(wide_df.select("id"), ["id"]).is_broadcast


def test_skewed_group_is_split_into_slices_near_target_size(spark):
    df = spark.range(30_000).select((col("id") % 3 * col("id")).alias("key"), "id")
    sliced_df = OrderedGroups(df, ["key"], ["id"], slice_rows=500).sliced
    max_slice_rows = (
        sliced_df.groupBy(sliced_df.drop("id").columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 1_500


@pytest.mark.usefixtures("either_size")
def test_neighbours_match_window_lag_and_lead(readings):
    window = Window.partitionBy("key").orderBy("at")
    value = struct("value")
    expected_df = readings.select(
        "*", lag(value).over(window), lead(value).over(window)
    )
    actual_df = OrderedGroups(readings, ["key"], ["at"]).with_neighbours(
        ["value"], ["value"]
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.usefixtures("either_size")
def test_running_aggregates_match_plain_window(readings):
    group_window = Window.partitionBy("key")
    value = col("value")
    preceding_window = group_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = (
        zeroifnull(F.sum(value).over(window))
        for window in (preceding_window, group_window)
    )
    expected_df = readings.select("*", *sums, F.min(value).over(preceding_window))
    actual_df = OrderedGroups(readings, ["key"], ["at"]).with_running(
        {"sum": value}, {"low": value}
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.usefixtures("either_size")
def test_consecutive_runs_span_slice_boundaries(readings):
    hot_key_df = readings.filter("key = 'hot'").fillna(0)
    groups = groupby(collect_sorted(hot_key_df), key=lambda row: row[2] <= 0)
    expected = [
        (rows[0][1], len(rows))
        for is_match, run in groups
        if is_match
        for rows in [list(run)]
    ]
    runs_df = find_consecutive_runs(hot_key_df, ["key"], ["at"], col("value") <= 0)
    assert collect_sorted(runs_df.select("first.at", "length")) == expected


@pytest.mark.usefixtures("either_size")
def test_connected_components_of_chain_star_and_cycle(spark):
    chain = Random(2).sample(range(40), 40)
    subgraphs = [list(zip(chain, chain[1:])), [(199, leaf) for leaf in range(100, 199)]]
    subgraphs.append([(200, 201), (201, 202), (202, 200), (201, 200), (202, 202)])
    edges_df = make_df(
        spark, "a int, b int", [edge for subgraph in subgraphs for edge in subgraph]
    )
    components = [
        {node for edge in subgraph for node in edge} for subgraph in subgraphs
    ]
    expected = sorted((node, min(nodes)) for nodes in components for node in nodes)
    assert collect_sorted(connected_components(edges_df)) == expected


@pytest.mark.usefixtures("either_size")
def test_shortest_paths_handle_alternative_routes_and_cycles(spark):
    edges = [(n, n + 1) for n in range(9)] + [(1, 3), (5, 2), (4, 4), (0, 1), (None, 1)]
    origin = when(col("node") == 0, 0)
    paths_df = shortest_paths(make_df(spark, "node int, next int", edges), origin)
    assert collect_sorted(paths_df) == [
        (0, 1, 1),
        (0, 2, 2),
        *((0, n, n - 1) for n in range(3, 10)),
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = Random(3)
    suffixes = (
        "".join(rng.choices("abé\U0001f697", k=rng.randint(0, 5))) for _ in range(220)
    )
    texts = {rng.choice(["", "maria ", "maria "]) + suffix for suffix in suffixes}
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    pairs_df = edit_distance_pairs(
        make_df(spark, "text string", [(t,) for t in texts]), max_edits
    )
    assert sorted((*sorted(row[:2]), row[2]) for row in pairs_df.collect()) == [
        pair for pair in distances if pair[2] <= max_edits
    ]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_jaccard_join_matches_brute_force(spark, threshold):
    rng = Random(4)
    sets = [set(rng.sample(range(8), rng.randint(1, 5))) for _ in range(90)]
    sets += [set(rng.sample(range(20), rng.randint(16, 19))) for _ in range(30)]
    all_pairs = combinations(enumerate(sets), 2)
    scored_pairs = ((i, j, len(a & b) / len(a | b)) for (i, a), (j, b) in all_pairs)
    df = make_df(spark, "item int, elements array<int>", enumerate(map(sorted, sets)))
    assert collect_sorted(jaccard_pairs(df, threshold)) == [
        row for row in scored_pairs if row[2] >= threshold
    ]


@pytest.mark.usefixtures("either_size")
def test_item_pairs_expand_to_member_pairs(spark):
    members_df = make_df(
        spark, "id int, item string", [(3, "a"), (2, "b"), (1, "a"), (4, "c")]
    )
    item_pairs_df = make_df(
        spark, "item_a string, item_b string, score int", [("a", "b", 9)]
    )
    assert collect_sorted(expand_to_member_pairs(members_df, item_pairs_df, 0)) == [
        (1, 2, 9),
        (1, 3, 0),
        (2, 3, 9),
    ]
