"""Tests for the batch models' stored output and incremental behavior across runs."""

import os
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from jazida.definitions import render_definition_sql
from jazida.errors import GateFailed, SchemaContractError
from jazida.monitoring.health import BATCH_ALERTS, batch_health_report
from jazida.plans.bronze import (
    BRONZE_ORDERS,
    LOAD_PARTITION_COLUMNS,
    bronze_orders_load,
)
from jazida.plans.customer_history import CUSTOMER_HISTORY, apply_extracts
from jazida.plans.daily_batch import BATCH_RUNS, daily_batch_build
from jazida.plans.gold import (
    GOLD_REVENUE,
    backfill_months,
    gold_monthly_revenue,
    gold_refresh_differences,
    load_gold,
)
from jazida.plans.seeds import load_price_list
from jazida.plans.silver import (
    SILVER_ORDERS,
    conform_orders,
    load_silver,
    silver_orders_incremental,
    silver_time_travel,
)
from jazida.plans.staging import (
    STAGED_ORDERS,
    mask_customers,
    read_orders,
    stage_customers,
    stage_orders,
)
from jazida.quality.assertions import gold_recency_check, late_data_gap
from jazida.quality.results import TEST_RESULTS
from jazida.sources.raw import read_table
from tests.builders import utc_timestamp, make_customer, day, make_order, write_table
from tests.compare import assert_matches_sql, collect_sorted, run_sql


def test_bronze_preserves_raw_rows_and_limits_rows_per_file(spark, odd_dir, lake):
    bronze_orders_load(spark, odd_dir, output_dir=lake.root)
    totals_df = bronze_orders_load(
        spark, odd_dir, output_dir=lake.root, max_file_rows=10
    )
    bronze_df = lake.table(BRONZE_ORDERS).read()
    assert collect_sorted(bronze_df.drop(*LOAD_PARTITION_COLUMNS)) == collect_sorted(
        read_table(spark, odd_dir, "pedidos_vendas")
    )
    assert max(pq.read_metadata(file).num_rows for file in bronze_df.inputFiles()) == 10
    expected_sql = f"""
        SELECT extraido_em::DATE, count(*), count(DISTINCT pedido_id), sum(valor_total), 10
        FROM ({render_definition_sql("typed_orders")}) GROUP BY 1 ORDER BY 1
    """
    assert collect_sorted(totals_df) == run_sql(odd_dir, expected_sql)


def test_empty_input_writes_no_data_files(spark, empty_dir, lake):
    assert bronze_orders_load(spark, empty_dir, output_dir=lake.root).isEmpty()
    assert not list(Path(lake.root).rglob("*.parquet"))


def test_staging_creates_view_with_column_comments_and_enforces_schema(spark, odd_dir):
    stage_orders(spark, odd_dir)
    staged_df = spark.table("stg_vendas__pedidos")
    assert staged_df.columns[-1] == "_ingested_at"
    assert all(field.metadata["comment"] for field in staged_df.schema)
    wrong_type_df, extra_column_df = (
        staged_df.withColumn(name, lit(1)) for name in ("status", "extra")
    )
    for invalid_df in (staged_df.drop("status"), wrong_type_df, extra_column_df):
        with pytest.raises(SchemaContractError):
            STAGED_ORDERS.enforce(invalid_df)


def test_unmask_option_returns_raw_cpf(spark, inbox):
    write_table(inbox, "clientes_cadastro", [make_customer("C1")])
    assert stage_customers(spark, inbox, unmask=True).first().cpf == "52998224725"
    assert stage_customers(spark, inbox).first().cpf == "***.***.***-25"


def test_price_list_preserves_raw_csv_values(spark, inbox):
    Path(inbox, "dim_produto.csv").write_text(
        "id,produto_id,descricao,categoria,preco_atual\n"
        '1,S1,"Óleo ""5W"", 1 l\nsintético", filtros,9.90\n'
        "1,S2,Vela,,\n",
        encoding="utf-8",
    )
    assert collect_sorted(load_price_list(spark, inbox)) == [
        (
            1,
            "S1",
            'Óleo "5W", 1 l\nsintético',
            " filtros",
            Decimal("9.90"),
            ["unique_id"],
        ),
        (
            1,
            "S2",
            "Vela",
            None,
            None,
            ["not_null_categoria", "not_null_preco_atual", "unique_id"],
        ),
    ]


def test_silver_loads_late_rows_only_within_lookback_or_on_full_refresh(
    spark, inbox, lake
):
    silver_table = lake.table(SILVER_ORDERS)

    def load_and_collect(**options):
        load_silver(
            silver_table, read_orders(spark, inbox), day("2026-09-05"), **options
        )
        return collect_sorted(silver_table.read().select("pedido_id", "status"))

    write_table(
        inbox,
        "pedidos_vendas",
        [make_order("A", "2026-01-01"), make_order("B", "2026-09-02")],
    )
    assert load_and_collect() == [("A", "PAGO"), ("B", "PAGO")]
    returned_order = make_order("B", "2026-09-02", "2026-09-05", status="devolvido")
    write_table(
        inbox,
        "pedidos_vendas",
        [returned_order, make_order("C", "2026-09-01", "2026-09-05")],
    )
    assert (
        load_and_collect() == load_and_collect() == [("A", "PAGO"), ("B", "DEVOLVIDO")]
    )
    assert load_and_collect(lookback_days=4) == load_and_collect(full_refresh=True)
    assert (
        silver_table.read()
        .filter("_valid_from IS NOT NULL AND _valid_to IS NULL")
        .count()
        == 3
    )


def test_time_travel_lists_rows_changed_by_merge(spark, inbox, lake):
    initial_rows = [make_order("A", "2026-09-04"), make_order("B", "2026-09-04")]
    for rows in (
        initial_rows,
        [
            make_order("B", "2026-09-05", status="CANCELADO"),
            make_order("C", "2026-09-05"),
        ],
    ):
        write_table(inbox, "pedidos_vendas", rows)
        silver_orders_incremental(spark, inbox, output_dir=lake.root)
    changes_df = silver_time_travel(spark, output_dir=lake.root)
    assert collect_sorted(
        changes_df.select("pedido_id", "change", "old_status", "new_status")
    ) == [
        ("B", "updated", "PAGO", "CANCELADO"),
        ("C", "inserted", None, "PAGO"),
    ]


@pytest.fixture
def gold_and_newer_silver(spark, inbox, lake):
    """Return a gold table loaded through August and a newer silver DataFrame.

    In silver, one order has moved from May to June and two late orders have arrived.
    """
    gold_table = lake.table(GOLD_REVENUE)
    write_table(
        inbox,
        "pedidos_vendas",
        [make_order("A", "2026-05-31"), make_order("B", "2026-08-01")],
    )
    load_gold(gold_table, conform_orders(read_orders(spark, inbox)))
    new_rows = [
        make_order("A", "2026-06-01"),
        make_order("C", "2026-04-30"),
        make_order("D", "2026-08-02"),
    ]
    write_table(inbox, "pedidos_vendas", new_rows)
    return gold_table, conform_orders(read_orders(spark, inbox))


def orders_per_month(gold_table):
    return dict(gold_table.read().select("ano_mes", "qtd_pedidos").collect())


def test_gold_upserts_late_orders_within_watermark_without_deleting(
    gold_and_newer_silver,
):
    gold_table, silver_df = gold_and_newer_silver
    load_gold(gold_table, silver_df)
    assert orders_per_month(gold_table) == {"2026-05": 1, "2026-06": 1, "2026-08": 2}
    load_gold(gold_table, silver_df, months=4)
    assert orders_per_month(gold_table) == {
        "2026-04": 1,
        "2026-05": 1,
        "2026-06": 1,
        "2026-08": 2,
    }


@pytest.mark.usefixtures("gold_and_newer_silver")
def test_quality_checks_read_stored_gold_table(spark, inbox, lake):
    gap_df = late_data_gap(spark, inbox, output_dir=lake.root)
    assert collect_sorted(gap_df.select("ano_mes")) == [("2026-06",)]
    diff_df = gold_refresh_differences(spark, inbox, output_dir=lake.root)
    diff_rows = collect_sorted(diff_df.select("ano_mes", "kind"))
    assert diff_rows == [("2026-04", "missing"), ("2026-05", "stale")]


@pytest.mark.usefixtures("gold_and_newer_silver")
def test_gold_recency_check_fails_when_silver_has_later_month(spark, inbox, lake):
    assert (
        gold_recency_check(spark, inbox, output_dir=lake.root).first().status == "PASS"
    )
    write_table(inbox, "pedidos_vendas", [make_order("E", "2026-09-01")])
    recency_df = gold_recency_check(spark, inbox, output_dir=lake.root)
    assert collect_sorted(recency_df) == [("2026-09", "2026-08", "ERROR")]


def test_gold_records_load_timestamp(spark, inbox, lake):
    write_table(inbox, "pedidos_vendas", [make_order("A", "2026-09-01")])
    started_at = lit(datetime.now(UTC))
    gold_monthly_revenue(spark, inbox, output_dir=lake.root)
    assert (
        lake.table(GOLD_REVENUE)
        .read()
        .filter(col("_gold_loaded_at") >= started_at)
        .count()
        == 1
    )


def test_empty_gold_table_triggers_full_load(gold_and_newer_silver):
    gold_table, silver_df = gold_and_newer_silver
    gold_table.truncate(gold_table.read().schema)
    load_gold(gold_table, silver_df)
    assert orders_per_month(gold_table) == {"2026-04": 1, "2026-06": 1, "2026-08": 2}


def test_backfill_clears_stale_months_without_rewriting_other_partitions(
    gold_and_newer_silver,
):
    gold_table, silver_df = gold_and_newer_silver
    august_files = {
        file for file in gold_table.read().inputFiles() if "2026-08" in file
    }
    for _ in range(2):
        backfill_months(gold_table, silver_df, "2026-04", "2026-05")
        assert orders_per_month(gold_table) == {"2026-04": 1, "2026-08": 1}
    assert august_files < set(gold_table.read().inputFiles())


def test_incremental_history_load_is_idempotent_and_matches_snapshot(
    spark, odd_dir, lake
):
    history_table = lake.table(CUSTOMER_HISTORY)
    extracts_df = mask_customers(read_table(spark, odd_dir, "clientes_cadastro"))
    for (extract_date,) in collect_sorted(
        extracts_df.select("data_extracao").distinct()
    ):
        for _ in range(2):
            apply_extracts(
                history_table, extracts_df.filter(col("data_extracao") == extract_date)
            )
    assert_matches_sql(
        history_table.read(),
        odd_dir,
        render_definition_sql("customer_history_snapshot"),
    )


@pytest.fixture
def clean_inbox(inbox):
    """Write fresh input with no data quality errors; one returned order makes net revenue negative."""
    returned_order = make_order("B", "2026-08-01", status="DEVOLVIDO")
    files = [
        write_table(
            inbox, "pedidos_vendas", [make_order("A", "2026-09-04"), returned_order]
        ),
        write_table(inbox, "clientes_cadastro", [make_customer("C1")]),
        write_table(inbox, "dim_produto", []),
    ]
    for file in files:
        os.utime(file, (0, utc_timestamp("2026-09-05T12:00").timestamp()))
    return inbox


def test_batch_can_rerun_after_crash_and_succeeds_with_warnings(
    spark, clean_inbox, lake, crash_before_publishing
):
    def run_batch():
        return daily_batch_build(
            spark, clean_inbox, output_dir=lake.root, fail_on_error=True
        )

    crash_before_publishing(lake.folder(GOLD_REVENUE), 1)
    with pytest.raises(OSError, match="simulated"):
        run_batch()
    for _ in range(2):
        assert_matches_sql(
            run_batch(), clean_inbox, render_definition_sql("daily_batch_build")
        )
    runs_df = lake.table(BATCH_RUNS).read().select("warnings", "errors", "failed")
    assert collect_sorted(runs_df) == [(1, 0, False)] * 2
    assert lake.table(CUSTOMER_HISTORY).read().first().cpf == "***.***.***-25"


def test_errors_fail_batch_only_after_freshness_is_recorded(spark, clean_inbox, lake):
    orphan_order_file = write_table(
        clean_inbox, "pedidos_vendas", [make_order("C", "2026-09-04", cliente_id="C9")]
    )
    os.utime(orphan_order_file, (0, utc_timestamp("2026-09-09").timestamp()))
    with pytest.raises(GateFailed):
        daily_batch_build(
            spark,
            clean_inbox,
            output_dir=lake.root,
            run_date=day("2026-09-09"),
            fail_on_error=True,
        )
    errors_df = lake.table(TEST_RESULTS).read().filter("status = 'ERROR'")
    assert collect_sorted(errors_df.select("rule", "column_name")) == [
        ("freshness", "clientes_cadastro"),
        ("relationships", "cliente_id"),
    ]


def test_alert_fires_only_for_matching_test(spark, clean_inbox, lake):
    alerts = (*BATCH_ALERTS, "freshness_clientes_cadastro=parado")
    options = {"output_dir": lake.root, "run_date": day("2026-09-09"), "alerts": alerts}
    results_df = batch_health_report(spark, clean_inbox, **options)
    fired_alerts = collect_sorted(
        results_df.filter("fired").select("test_name", "alert_name")
    )
    assert fired_alerts == [("assert_revenue_not_negative", "revenue_negative")]
    (report_path,) = Path(lake.root, "reports").rglob("*.txt")
    assert {
        "- ERROR: 2",
        "- max_ano_mes: 2026-09",
        "- test.sources.freshness_clientes_cadastro: parado",
        "- test.sources.freshness_pedidos_vendas: n/a",
    } < set(report_path.read_text().splitlines())


def test_batch_accepts_input_without_extraction_timestamps(
    spark, clean_inbox, lake, tmp_path
):
    for name in ("pedidos_vendas", "clientes_cadastro", "dim_produto"):
        undated_df = read_table(spark, clean_inbox, name).drop(
            "extraido_em", "data_extracao"
        )
        undated_df.write.parquet(str(tmp_path / name))
    result_df = daily_batch_build(spark, str(tmp_path), output_dir=lake.root)
    assert_matches_sql(
        result_df, clean_inbox, render_definition_sql("daily_batch_build")
    )
