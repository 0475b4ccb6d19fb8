"""Tests for incremental Data Vault loads. All orders are synthetic."""

import pytest
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from jazida.plans.data_vault import (
    ORDER_HUB,
    ORDER_SATELLITE,
    with_business_key,
    load_changes,
    load_keys,
)
from tests.builders import make_df
from tests.compare import collect_sorted
from tests.workload import workload


def with_vault_metadata(df):
    metadata_columns = {
        "loaded_at": timestamp_seconds("second"),
        "record_source": lit("test"),
    }
    return with_business_key(df.withColumns(metadata_columns), "key")


def test_incremental_load_does_not_reshuffle_loaded_records(spark, lake):
    source_df = spark.range(20_000).selectExpr(
        "string(id % 10) AS key", "id AS second", "id AS value"
    )
    satellite = lake.table(ORDER_SATELLITE)
    with workload(spark) as initial_metrics:
        load_changes(
            satellite,
            with_vault_metadata(source_df.filter("second < 19900")),
            ["value"],
        )
    with workload(spark) as incremental_metrics:
        load_changes(satellite, with_vault_metadata(source_df), ["value"])
    assert satellite.read().filter("hash_key = md5(business_key)").count() == 20_000
    assert (
        19_900 <= initial_metrics["shuffled_rows"] < 21_000
        and incremental_metrics["shuffled_rows"] < 1_000
    )


@pytest.mark.usefixtures("either_size")
def test_history_is_correct_with_late_and_missing_records(spark, lake):
    hub = lake.table(ORDER_HUB)
    satellite = lake.table(ORDER_SATELLITE)
    initial_rows = [("A", 1, "x"), ("A", 3, "x")] * 6
    new_rows = [("A", 4, "x"), ("A", 5, "z")]
    late_rows = [("A", 2, "y"), ("B", 1, None)]
    for batch in (
        initial_rows,
        initial_rows + new_rows,
        initial_rows,
        initial_rows + new_rows,
        initial_rows[2:] + new_rows + late_rows,
    ):
        source_df = with_vault_metadata(
            make_df(spark, "key string, second int, value string", batch)
        )
        load_keys(hub, source_df)
        load_changes(satellite, source_df, ["value"])
    key_columns = ["business_key", unix_seconds("loaded_at")]
    assert collect_sorted(hub.read().select(*key_columns)) == [("A", 1), ("B", 1)]
    assert collect_sorted(satellite.read().select(*key_columns, "value")) == sorted(
        {*initial_rows, *late_rows, new_rows[1]}
    )
