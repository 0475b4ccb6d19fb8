"""Integration tests for jobs that share a lakehouse across runs. All test data is synthetic."""

import os
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jazida.clock import NOW
from jazida.definitions import render_definition_sql
from jazida.governance.access import register_views, list_readable_tables
from jazida.governance.correction import CORRECTION_LOG, REJECTED_CORRECTIONS
from jazida.governance.coverage import CUSTOMER_TABLES
from jazida.jobs import JOBS
from jazida.learning.churn import CHURN_SCORES
from jazida.marts.audience import SUPPRESSED_CUSTOMERS
from jazida.plans.bronze import BRONZE_ORDERS
from jazida.plans.data_vault import VAULT
from jazida.plans.gold import GOLD_REVENUE
from jazida.plans.silver import SILVER_ORDERS, load_silver
from tests.builders import (
    write_privacy_requests,
    make_customer,
    day,
    make_event,
    make_df,
    make_message,
    make_order,
    write_table,
)
from tests.compare import assert_matches_sql, collect_sorted, read_data_file_contents
from tests.workload import workload

CPF = "52998224725"


@pytest.fixture
def run(spark, inbox, lake):
    def run_job(name: str, **options):
        return JOBS[name](spark, inbox, output_dir=lake.root, **options)

    return run_job


@pytest.fixture
def two_ids_of_one_person(inbox):
    duplicate_fields = {"nome": "Nome Apagado", "email": "apagado@example.com"}
    extracts = [
        row
        for extract_date in ("2026-01-01", "2026-09-03")
        for row in (
            make_customer("C1", extract_date),
            make_customer(
                "C2", extract_date, **duplicate_fields, data_cadastro=day("2025-06-01")
            ),
            make_customer("C3", extract_date, cpf="11144477735"),
        )
    ]
    write_table(inbox, "clientes_cadastro", extracts)
    write_table(
        inbox, "pedidos_vendas", [make_order("A", "2026-09-03", cliente_id="C2")]
    )


def dump_tables_as_text(lake) -> str:
    return str(
        [lake.table(spec).read().collect() for spec in lake.stored_tables()]
    ).lower()


@pytest.mark.usefixtures("two_ids_of_one_person")
def test_rebuild_does_not_restore_erased_customer(run, inbox, lake):
    def build_tables():
        for name in (
            *(
                "bronze_retention_archive",
                "customer_history_snapshot",
                "customer_golden_records",
            ),
            *("customer_360", "order_fact_customer_asof", "load_data_vault"),
        ):
            run(name)

    write_privacy_requests(inbox)
    build_tables()
    assert "apagado" in dump_tables_as_text(lake)
    write_privacy_requests(inbox, ("C2", "ELIMINACAO"))
    run("subject_erasure")
    assert "apagado" not in dump_tables_as_text(lake)
    write_table(
        inbox,
        "clientes_cadastro",
        [make_customer("C2", nome="Nome Apagado"), make_customer("C1")],
    )
    build_tables()
    assert "apagado" not in dump_tables_as_text(
        lake
    ) and "pessoa c1" in dump_tables_as_text(lake)


@pytest.mark.usefixtures("two_ids_of_one_person")
def test_corrections_persist_across_new_extracts_until_erasure(run, inbox, lake):
    def collect_names(df):
        return collect_sorted(df.select("cliente_id", "nome").distinct())

    write_privacy_requests(inbox, ("C1", "CORRECAO"), ("C2", "CORRECAO"))
    corrections = [
        (0, 0, "nome", "Errado"),
        (1, 0, "nome", "Certo"),
        (2, 1, "nome", "Outro Apagado"),
    ]
    columns = ("correcao_id", "solicitacao_id", "campo", "valor_novo")
    write_table(
        inbox, "correcoes_titular", (dict(zip(columns, row)) for row in corrections)
    )
    run("subject_correction")
    assert collect_sorted(lake.table(CORRECTION_LOG).read().drop("logged_at")) == [
        (0, 2),
        (1, 2),
    ]
    assert collect_sorted(
        lake.table(REJECTED_CORRECTIONS).read().drop("logged_at")
    ) == [(0, 0, "superseded")]

    write_table(inbox, "clientes_cadastro", [make_customer("C1"), make_customer("C2")])
    write_privacy_requests(inbox, ("C2", "ANONIMIZACAO"), first_number=2)
    expected = [("C1", "Certo"), ("C2", None), ("C3", "Pessoa C3")]
    assert (
        collect_names(run("subject_erasure"))
        == collect_names(run("subject_correction"))
        == expected
    )
    assert "apagado" not in dump_tables_as_text(lake)


@pytest.mark.usefixtures("two_ids_of_one_person")
def test_views_expose_cpf_only_to_auditor(spark, run, inbox, lake):
    created_event = make_event(
        "e1", "CLIENTE_CRIADO", "2026-09-05T12:00:00Z", cliente_id=1, cpf=CPF
    )
    write_table(inbox, "fila_mensagens", [make_message(0, created_event, "clientes")])
    write_table(inbox, "commits_consumidor", [])
    for name in (
        "pii_policy_coverage",
        "topic_retention_cleanup",
        "stream_customer_upsert",
    ):
        run(name)

    def find_views_exposing_cpf(role):
        register_views(lake, role)
        views = [spec.name for spec in list_readable_tables(lake, role)]
        return [name for name in views if CPF in str(spark.table(name).collect())]

    assert len(find_views_exposing_cpf("AUDITOR")) == 3
    assert find_views_exposing_cpf("INGEST") == find_views_exposing_cpf("ADMIN") == []
    for spec in CUSTOMER_TABLES:
        pii_tags = [
            field.metadata.get("pii") for field in lake.table(spec).read().schema
        ]
        assert list(filter(None, pii_tags)) == ["nome", "cpf", "email"]


def test_intermediate_files_are_deleted_on_application_exit(tmp_path):
    script = (
        "from jazida.session import build_session\n"
        "from jazida.sources.workspace import materialize\n"
        f"spark = build_session(settings={{'spark.checkpoint.dir': '{tmp_path}'}})\n"
        "materialize(spark.range(3))\n"
        "java = spark.sparkContext._gateway.proc\n"
        "java.stdin.close()\n"
        "java.wait()\n"
    )
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    subprocess.run(
        [sys.executable, "-c", script], env=environment, check=True, capture_output=True
    )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_row_counts_reconcile_across_daily_loads_and_archiving(run, inbox, lake):
    write_table(inbox, "clientes_cadastro", [])
    for cycle in range(3):
        now = NOW + timedelta(days=cycle)
        load_dates = [
            "2026-01-01",
            "2026-06-08",
            "2026-06-09",
            f"{now - timedelta(days=1):%F}",
        ]
        write_table(
            inbox,
            "pedidos_vendas",
            [make_order(f"P{cycle}", load_date) for load_date in load_dates] * 2,
        )
        run("bronze_orders_load")
        summary_df = run("bronze_retention_archive", now=now)
        retained_count, archived_count = summary_df.agg(
            F.sum("kept_rows"), F.sum("archived_rows")
        ).first()
        assert (retained_count + archived_count, archived_count) == (
            8 * (cycle + 1),
            2 * (cycle + 1) ** 2,
        )
    for spec in (BRONZE_ORDERS, BRONZE_ORDERS.archive):
        assert not any(
            path.endswith(".parquet") for path in lake.table(spec).latest().paths
        )


@pytest.mark.usefixtures("two_ids_of_one_person")
def test_daily_operations_is_idempotent_after_crash(
    run, inbox, lake, crash_before_publishing
):
    write_privacy_requests(inbox, ("C2", "ELIMINACAO"), ("C3", "ANONIMIZACAO"))
    crash_before_publishing(lake.folder(BRONZE_ORDERS), 2)
    with pytest.raises(OSError, match="simulated"):
        run("daily_operations")
    last_day_sql = f"FROM ({render_definition_sql('daily_operations_cycle')}) WHERE run_date = '2026-09-05'"
    for _ in range(2):
        assert_matches_sql(run("daily_operations"), inbox, last_day_sql)


@pytest.mark.usefixtures("two_ids_of_one_person")
def test_backfill_leaves_no_erased_values_on_disk(run, inbox, lake):
    write_privacy_requests(inbox, ("C2", "ANONIMIZACAO"))
    run("daily_operations_cycle", days=2)
    assert "pagado" not in " ".join(read_data_file_contents(lake).values())


@pytest.mark.usefixtures("two_ids_of_one_person")
def test_rows_expired_at_ingestion_are_written_only_to_archive(run, inbox, lake):
    write_table(inbox, "pedidos_vendas", [make_order("expired", "2026-01-01")] * 2)
    write_privacy_requests(inbox)
    counts = dict(
        collect_sorted(run("daily_operations").select("table_name", "row_count"))
    )
    assert (counts["orders_bronze"], counts["orders_archive"]) == (1, 2)
    files = Path(lake.folder(BRONZE_ORDERS)).rglob("*.parquet")
    assert [file.parent.name for file in files] == ["load_date=2026-09-03"]


def test_silver_load_sorts_rows_without_shuffling_surrogate_keys(spark, lake):
    literal_columns = {
        name: lit(value) for name, value in make_order("", "2026-09-03").items()
    }
    id_columns = dict.fromkeys(["pedido_id", "cliente_id"], col("id").cast("string"))
    silver = lake.table(SILVER_ORDERS)
    with workload(spark) as metrics:
        load_silver(
            silver, spark.range(20_000).withColumns(literal_columns | id_columns)
        )
    assert 0 < metrics["shuffled_bytes"] < 20_000 * 2 * 32
    assert silver.read().filter("pedido_sk = md5(pedido_id)").count() == 20_000
    stored_ids = pq.read_table(silver.read().inputFiles()[0])["pedido_id"].to_pylist()
    assert stored_ids == sorted(stored_ids)


def test_expired_rows_are_archived_once_and_gold_is_retained_longer_than_silver(
    spark, run, inbox, lake
):
    orders = [
        make_order("old", "2020-01-31"),
        make_order("mid", "2024-09-04"),
        make_order("new", "2024-09-05"),
    ]
    write_table(
        inbox, "pedidos_vendas", [*orders, make_order("undated", None, "2020-01-01")]
    )
    for refresh_jobs in (
        ["silver_orders_full_refresh"],
        [],
        ["silver_orders_full_refresh"],
    ):
        for name in (*refresh_jobs, "gold_monthly_revenue"):
            run(name)
        summary_df = JOBS["long_term_retention"](spark, output_dir=lake.root)
        assert collect_sorted(summary_df.drop("run_date")) == [
            *(
                ("gold", None, 1, 0),
                ("gold", "2020-01", 0, 1),
                ("gold", "2024-09", 1, 0),
            ),
            *(
                ("silver", None, 1, 0),
                ("silver", "2020-01", 0, 1),
                ("silver", "2024-09", 1, 1),
            ),
        ]
        assert (
            lake.table(GOLD_REVENUE)
            .read()
            .filter("ano_mes = '2024-09'")
            .first()
            .qtd_pedidos
            == 2
        )
    assert collect_sorted(lake.table(SILVER_ORDERS).read().select("pedido_id")) == [
        ("new",),
        ("undated",),
    ]


@pytest.mark.usefixtures("two_ids_of_one_person")
def test_audience_and_scores_exclude_all_ids_of_opted_out_customer(
    spark, run, inbox, lake
):
    write_privacy_requests(inbox, ("C2", "REVOGACAO"))
    assert collect_sorted(run("marketing_audience")) == [
        ("C3", "c3@example.com", 0, 0, None)
    ]
    assert collect_sorted(lake.table(SUPPRESSED_CUSTOMERS).read()) == [("C1",), ("C2",)]
    lake.store(
        CHURN_SCORES, make_df(spark, "cliente_id string", [("C1",), ("C2",), ("C3",)])
    )
    register_views(lake, "BI_READER")
    assert collect_sorted(spark.table(CHURN_SCORES.name)) == [("C3",)]


def test_data_vault_load_is_append_only_and_idempotent(spark, odd_dir, lake):
    def load_vault(**options):
        return JOBS["load_data_vault"](spark, odd_dir, output_dir=lake.root, **options)

    load_vault(extracted_before=day("2026-08-01"))
    initial_paths = {spec: lake.table(spec).latest().paths for spec in VAULT}
    for _ in range(2):
        assert_matches_sql(
            load_vault(), odd_dir, render_definition_sql("load_data_vault")
        )
    assert all(
        paths <= lake.table(spec).latest().paths
        for spec, paths in initial_paths.items()
    )
    assert CPF not in " ".join(read_data_file_contents(lake).values())
