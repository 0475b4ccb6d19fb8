"""Tests for versioned tables and the shared scratch directory."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, sha2, xxhash64

from jazida.errors import TableVersionError
from jazida.monitoring.maintenance import compact_to_size, get_partition_sizes
from jazida.sources.table import VersionedTable
from jazida.sources.workspace import materialize, shared_folder, spill, working_tables
from tests.builders import make_df
from tests.compare import collect_sorted

SCHEMA = "id int, value int, part string"
ROWS = [(None, 0, None), (1, 10, "a b"), (2, 20, "a b"), (3, 30, "100%/é")]


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path / "table"), partition_by=["part"]
    )
    versioned_table.replace(make_df(spark, SCHEMA, ROWS))
    return versioned_table


@pytest.mark.usefixtures("either_size")
def test_merge_upserts_rows_and_matches_null_keys(spark, table):
    table.merge(
        make_df(spark, SCHEMA, [(None, 5, None), (1, 11, "c"), (4, 40, "c")]), ["id"]
    )
    assert collect_sorted(table.read()) == [
        (None, 5, None),
        (1, 11, "c"),
        *ROWS[2:],
        (4, 40, "c"),
    ]


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    files_before = set(table.read().inputFiles())
    table.merge(make_df(spark, SCHEMA, [(3, 31, "100%/é")]), ["id"])
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert collect_sorted(table.changes(1, 2)) == [
        (3, 30, "100%/é", -1),
        (3, 31, "100%/é", 1),
    ]


def test_unmodified_partitions_keep_one_manifest_entry_each(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), ["part"], max_file_rows=1)
    rows = [(row_id, 0, "ab"[row_id % 2]) for row_id in range(6)]
    table.replace(make_df(spark, SCHEMA, rows))
    paths = table.delete_where(col("id") == 0).paths
    assert [
        sum(f"part={partition}" in path for path in paths) for partition in "ab"
    ] == [2, 1]
    assert collect_sorted(table.read()) == rows[1:]


@pytest.mark.usefixtures("either_size")
def test_merge_can_aggregate_rows_and_delete_keys(spark, table):
    def sum_values(df):
        return df.groupBy("id", "part").agg(F.sum("value").cast("int").alias("value"))

    deltas_df = make_df(spark, SCHEMA, [(1, -10, "a b"), (2, 1, "a b")])
    table.merge(deltas_df, ["id"], resolve=sum_values, keep=col("value") != 0)
    assert collect_sorted(table.read()) == [ROWS[0], (2, 21, "a b"), ROWS[3]]


def test_merge_rejects_duplicate_keys(spark, table):
    with pytest.raises(Exception, match="repeat the key"):
        table.merge(make_df(spark, SCHEMA, [(9, 1, "c"), (9, 2, "c")]), ["id"])
    assert collect_sorted(table.read()) == ROWS


def test_schema_evolution_is_visible_to_new_readers(spark, table):
    table.merge(make_df(spark, f"{SCHEMA}, note string", [(4, 40, "c", "new")]), ["id"])
    reloaded_df = VersionedTable(spark, table.location).read()
    assert collect_sorted(reloaded_df) == [
        *((*row, None) for row in ROWS),
        (4, 40, "c", "new"),
    ]


def test_failed_write_preserves_previous_version_and_can_be_retried(
    table, crash_before_publishing
):
    crash_before_publishing(table.location, 2)
    with pytest.raises(OSError, match="simulated"):
        table.delete_where(col("id") == 3)
    assert collect_sorted(table.read()) == ROWS
    table.delete_where(col("id") == 3)
    assert collect_sorted(table.read()) == ROWS[:3]


def test_second_concurrent_writer_fails_with_conflict(spark, table):
    def simulate_concurrent_write(df):
        VersionedTable(spark, table.location, ["part"]).delete_where(col("id") == 3)
        return df

    stale_files = table.files_holding(lambda df: df)
    with pytest.raises(TableVersionError, match="another writer"):
        table.rewrite(set(), simulate_concurrent_write)
    with pytest.raises(TableVersionError, match="another writer"):
        table.rewrite(stale_files, lambda df: df)
    assert collect_sorted(table.read()) == ROWS[:3]


def test_earlier_versions_stay_readable(table):
    table.truncate(table.read().schema)
    assert (collect_sorted(table.read()), collect_sorted(table.read(1))) == ([], ROWS)


def test_files_expire_only_after_time_travel_window(table):
    table.delete_where(col("id") == 3)
    now = datetime.now(UTC)
    assert table.expired_files(now + timedelta(days=6)) == []
    (expired_path,) = table.expired_files(now + timedelta(days=8))
    assert Path(expired_path).exists()


def test_purge_deletes_only_files_written_by_current_run(spark, table):
    reopened_table = VersionedTable(spark, table.location, ["part"])
    reopened_table.delete_where(col("id") == 1)
    reopened_table.delete_where(col("id") == 2)
    (unpurged_path,) = reopened_table.purge_history()
    remaining_files = Path(table.location).rglob("part=a b/*.parquet")
    assert [str(file.parent) for file in remaining_files] == [unpurged_path]
    with pytest.raises(TableVersionError, match="purged"):
        reopened_table.read(1)


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    table.append(make_df(spark, SCHEMA, [(4, 40, "a b")]))
    assert table.compact(small_bytes=10**6) == 2
    assert collect_sorted(table.read()) == [*ROWS, (4, 40, "a b")]
    assert len(table.read().inputFiles()) == 3
    assert table.compact(small_bytes=10**6) == 0


def test_compact_to_size_merges_and_splits_files_idempotently(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), ["part"])
    target_bytes = 200_000
    for partition, row_count, file_count in [
        ("scattered", 9_000, 40),
        (None, 9_000, 1),
        ("fine", 500, 1),
    ]:
        partition_df = spark.range(row_count, numPartitions=file_count).withColumn(
            "part", lit(partition).cast("string")
        )
        partition_df = partition_df.withColumn(
            "value", sha2(col("id").cast("string"), 256)
        )
        if not table.exists():
            table.truncate(partition_df.schema)
        table.rewrite(set(), lambda _: partition_df)
    rows_before, (unchanged_file,) = collect_sorted(table.read()), table.files_holding(
        lambda df: df.filter("part = 'fine'")
    )
    compact_to_size(table, target_bytes)
    for _, file_count, total_bytes, max_file_bytes in collect_sorted(
        get_partition_sizes(table)
    ):
        assert max_file_bytes <= target_bytes and file_count <= -(
            -2 * total_bytes // target_bytes
        )
    assert collect_sorted(
        table.read()
    ) == rows_before and unchanged_file in table.files_holding(lambda df: df)
    version = table.latest().number
    compact_to_size(table, target_bytes)
    assert table.latest().number == version


def test_lookup_of_few_keys_pushes_down_range_filters(spark, tmp_path, capsys):
    table = VersionedTable(spark, str(tmp_path / "table"), sort_key="id")
    table.replace(spark.range(20_000).orderBy(xxhash64("id")))
    lookup_keys = [(key,) for key in range(7, 20_000, 200)]
    matched_df = table.matching(make_df(spark, "id bigint", lookup_keys))
    matched_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(id,7)" in capsys.readouterr().out
        and collect_sorted(matched_df) == lookup_keys
    )
    stored_ids = pq.read_table(table.read().inputFiles()[0])["id"].to_pylist()
    assert stored_ids == sorted(stored_ids)


def test_working_tables_are_removed_on_context_exit(spark):
    with working_tables(spark) as write_temp_table:
        (file,) = write_temp_table(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).exists()


@pytest.mark.parametrize("cut_lineage", [materialize, spill])
def test_intermediate_results_are_computed_once(spark, cut_lineage):
    df = cut_lineage(spark.range(3).select(current_timestamp().alias("now")))
    assert df.collect() == df.select("now").collect()


def test_intermediate_results_are_written_to_shared_folder(spark):
    files = spill(spark.range(3)).inputFiles()
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert files and all(shared_dir in file for file in files)
