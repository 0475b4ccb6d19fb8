"""Tests that governance jobs neither leak PII nor lose rows. All people and secrets are synthetic."""

import csv
import json
from hashlib import sha256
from pathlib import Path
from shutil import rmtree

import pytest

from jazida.definitions import render_definition_sql
from jazida.errors import GateFailed, JazidaError, TableVersionError
from jazida.governance.access import register_views, list_readable_tables
from jazida.governance.audit import access_log_integrity, bulk_read_alerts
from jazida.governance.coverage import audit_masking_coverage
from jazida.governance.erasure import ERASURE_LOG, PENDING_DELETIONS, subject_erasure
from jazida.governance.masking import (
    PSEUDONYMS,
    SECRET_VARIABLE,
    customer_pseudonymization,
    customer_role_masking,
    pseudonymize,
    apply_masking_policies,
)
from jazida.governance.retention import bronze_retention_archive
from jazida.governance.subject_requests import subject_access_export
from jazida.marts.star_schema import ORDER_FACTS, order_fact_customer_asof
from jazida.plans.bronze import BRONZE_CUSTOMERS, BRONZE_ORDERS, open_bronze
from jazida.plans.customer_history import CUSTOMER_HISTORY, customer_history_snapshot
from jazida.sources.lakehouse import TableSpec
from jazida.sources.raw import read_table
from tests.builders import (
    write_privacy_requests,
    utc_timestamp,
    make_customer,
    make_order,
    write_table,
)
from tests.compare import assert_matches_sql, collect_sorted, read_data_file_contents
from tests.workload import workload


@pytest.fixture
def people(inbox):
    extracts = [
        make_customer(
            "C1", "2026-01-01", cpf="529.982.247-25", email=" Ana@Example.com"
        ),
        make_customer("C1", email="ana@example.com"),
        make_customer("C2", "2026-01-01", cpf="11144477735"),
        make_customer("C3", cpf="sem cpf", email=" "),
    ]
    write_table(inbox, "clientes_cadastro", extracts)
    return inbox


@pytest.mark.parametrize("role", ["BI_READER", "auditor", "VISITANTE", None])
def test_cpf_is_masked_for_non_auditor_roles(spark, people, role):
    masked_df = apply_masking_policies(
        read_table(spark, people, "clientes_cadastro"), "clientes_cadastro", role
    )
    assert masked_df.first().cpf == "***.***.***-**"


def test_published_views_tag_pii_columns(spark, people):
    customer_role_masking(spark, people)
    for view in ("clientes_auditor", "clientes_bi_reader"):
        pii_columns = [
            field.name
            for field in spark.table(view).schema
            if field.metadata.get("pii")
        ]
        assert pii_columns == ["nome", "cpf", "email"]


def test_roles_see_only_authorized_tables_with_masking_applied(spark, people, lake):
    open_bronze(lake, BRONZE_CUSTOMERS, people)
    for spec in (TableSpec("silver", "vendas", "a"), TableSpec("gold", "vendas", "b")):
        lake.store(spec, spark.range(1))
    expected = {
        "ML": ["a", "b"],
        "BI_READER": ["b"],
        "DOMAIN_VENDAS_READER": ["a"],
        "PUBLIC": [],
    }
    assert {
        role: [t.name for t in list_readable_tables(lake, role)] for role in expected
    } == expected
    register_views(lake, "INGEST")
    assert spark.table("clientes_cadastro").filter("cpf RLIKE '[0-9]'").isEmpty()


def test_tokens_are_deterministic_per_value_and_secret(spark, people, monkeypatch):
    def collect_tokens(**options):
        return [
            row[2:]
            for row in collect_sorted(
                customer_pseudonymization(spark, people, **options)
            )
        ]

    earlier, later, other, blank = first_run = collect_tokens(secret="one")
    assert earlier == later and blank == (None, None)
    unkeyed_hash = sha256(b"52998224725").hexdigest()
    assert len({*earlier, *other, *collect_tokens(secret="two")[0], unkeyed_hash}) == 7
    monkeypatch.setenv(SECRET_VARIABLE, "one")
    assert collect_tokens() == first_run
    monkeypatch.delenv(SECRET_VARIABLE)
    with pytest.raises(JazidaError, match="need a secret"):
        collect_tokens()


def test_secret_is_not_exposed_in_query_plans(spark, people, capsys):
    tokens_df = pseudonymize(read_table(spark, people, "clientes_cadastro"), "segredo")
    tokens_df.collect()
    tokens_df.explain(extended=True)
    plans = capsys.readouterr().out.lower()
    key_variants = [
        bytes(byte ^ pad for byte in b"segredo") for pad in (0x00, 0x36, 0x5C)
    ]
    assert "segredo" not in plans and not any(
        key.hex() in plans for key in key_variants
    )


def test_each_export_contains_only_the_requesting_customer(spark, people, lake):
    undated_order = make_order("B", None, "2026-01-01", cliente_id="C2")
    orders = [
        make_order("A", "2026-01-01"),
        make_order("A", "2026-01-02"),
        undated_order,
    ]
    write_table(people, "pedidos_vendas", orders)
    write_privacy_requests(
        people, ("C1", "ACESSO"), ("C2", "PORTABILIDADE"), ("C3", "CORRECAO")
    )
    subject_access_export(spark, people, output_dir=lake.root)
    readers = {"json": lambda lines: map(json.loads, lines), "csv": csv.DictReader}
    for file_format, read in readers.items():
        exported = sorted(
            (file.parent.name, row["cliente_id"], row["record"])
            for file in Path(lake.root, "exports").rglob(f"*.{file_format}")
            for row in read(file.read_text().splitlines())
        )
        assert exported == [
            *(
                ("solicitacao_id=0", "C1", record)
                for record in ("order", "order", "profile")
            ),
            *(("solicitacao_id=1", "C2", record) for record in ("order", "profile")),
        ]


def test_erasure_purges_values_from_all_files_and_versions(spark, people, lake):
    c1_requests = [("C1", "ANONIMIZACAO"), ("C1", "ELIMINACAO")]
    write_privacy_requests(
        people, *c1_requests, ("C2", "ANONIMIZACAO"), (None, "ELIMINACAO")
    )
    remaining_rows = collect_sorted(
        subject_erasure(spark, people, output_dir=lake.root)
    )
    file_contents = " ".join(read_data_file_contents(lake).values())
    assert "Pessoa C3" in file_contents
    assert not any(
        value in file_contents
        for value in ("C1", "Pessoa C2", "11144477735", "example.com")
    )
    with pytest.raises(TableVersionError):
        lake.table(BRONZE_CUSTOMERS).read(1)
    log_df = lake.table(ERASURE_LOG).read().select("solicitacao_id", "rows_affected")
    assert collect_sorted(log_df) == [(0, 2), (1, 2), (2, 1), (3, 0)]
    assert (
        collect_sorted(subject_erasure(spark, people, output_dir=lake.root))
        == remaining_rows
    )


def test_erasure_covers_archive_and_lists_files_pending_deletion(spark, people, lake):
    write_table(people, "pedidos_vendas", [])
    write_privacy_requests(people, ("C2", "ELIMINACAO"))
    bronze_retention_archive(spark, people, output_dir=lake.root)
    subject_erasure(spark, people, output_dir=lake.root)
    bronze_retention_archive(spark, people, output_dir=lake.root)
    archive = lake.table(BRONZE_CUSTOMERS.archive)
    assert collect_sorted(archive.read().select("cliente_id")) == [("C1",)]
    subject_files = [
        file for file, text in read_data_file_contents(lake).items() if "C2" in text
    ]
    pending_paths = [
        path for (path,) in collect_sorted(lake.table(PENDING_DELETIONS).read())
    ]
    assert subject_files and all(
        any(map(file.is_relative_to, pending_paths)) for file in subject_files
    )

    with pytest.raises(GateFailed, match="erasure incomplete"):
        subject_erasure(spark, people, output_dir=lake.root, fail_on_error=True)
    for path in pending_paths:
        rmtree(path)
    remaining_df = subject_erasure(
        spark, people, output_dir=lake.root, fail_on_error=True
    )
    assert collect_sorted(remaining_df.select("cliente_id")) == [
        ("C1",),
        ("C1",),
        ("C3",),
    ]


def test_archiving_neither_loses_nor_duplicates_rows(
    spark, odd_dir, lake, crash_before_publishing
):
    crash_before_publishing(lake.folder(BRONZE_ORDERS), 2)
    with pytest.raises(OSError, match="simulated"):
        bronze_retention_archive(spark, odd_dir, output_dir=lake.root)
    assert not lake.table(BRONZE_ORDERS.archive).read().isEmpty()
    for _ in range(2):
        summary_df = bronze_retention_archive(spark, odd_dir, output_dir=lake.root)
        assert_matches_sql(
            summary_df, odd_dir, render_definition_sql("bronze_retention_archive")
        )


def test_erasure_propagates_to_derived_tables_but_retains_financial_records(
    spark, people, lake
):
    write_table(people, "pedidos_vendas", [make_order("A", "2026-01-05")])
    write_privacy_requests(people, ("C1", "ELIMINACAO"))
    customer_pseudonymization(spark, people, output_dir=lake.root, secret="one")
    for job in (customer_history_snapshot, order_fact_customer_asof, subject_erasure):
        job(spark, people, output_dir=lake.root)
    for spec in (CUSTOMER_HISTORY, PSEUDONYMS):
        assert collect_sorted(lake.table(spec).read().select("cliente_id")) == [
            ("C2",),
            ("C3",),
        ]
    facts_df = lake.table(ORDER_FACTS).read().select("valor_total", "nome", "email")
    assert collect_sorted(facts_df) == [(100, None, None)]


def test_masking_audit_shuffles_each_value_once_across_roles(spark, lake):
    column_exprs = (
        f"format_string('%04d', id) AS {name}" for name in ("nome", "cpf", "email")
    )
    lake.store(CUSTOMER_HISTORY, spark.range(2_000).selectExpr(*column_exprs))
    with workload(spark) as metrics:
        audit_rows = audit_masking_coverage(lake, CUSTOMER_HISTORY).collect()
    assert len(audit_rows) == 15
    for row in audit_rows:
        is_masked = row.column_name == "cpf" and row.role != "AUDITOR"
        assert row[4:] == ((2_000, 1, 0) if is_masked else (2_000, 2_000, 2_000))
    assert 6_000 <= metrics["shuffled_rows"] < 7_000


def make_access_log_row(query_id, timestamp, **overrides):
    return {
        "query_id": query_id,
        "executed_at": utc_timestamp(timestamp),
        "usuario": "ana",
    } | overrides


def test_read_volume_spike_triggers_alert(spark, inbox):
    volumes = [100, 100_000, *[100] * 7, 1_000, 1_001]
    log_rows = (
        make_access_log_row(n, f"2026-08-{n:02d}", bytes_lidos=size)
        for n, size in enumerate(volumes, 1)
    )
    write_table(inbox, "historico_acessos", log_rows)

    def collect_alert_volumes(**thresholds):
        alerts_df = bulk_read_alerts(spark, inbox, **thresholds).filter("is_alert")
        return collect_sorted(alerts_df.select("bytes_read"))

    assert collect_alert_volumes() == [(1_001,)]
    assert collect_alert_volumes(max_daily_bytes=99_999) == [(1_001,), (100_000,)]


@pytest.mark.usefixtures("far_from_utc")
def test_digest_is_merkle_root_of_distinct_rows(spark, inbox):
    def hash_node(*parts):
        return sha256("".join(sorted(parts)).encode()).hexdigest()

    def hash_leaf(query_id):
        return hash_node(
            f'{{"query_id":{query_id},"executed_at":60000000,"usuario":"ana"}}'
        )

    rows = [
        make_access_log_row(query_id, "1970-01-01T00:01")
        for query_id in (70_000, 2, 1, 2)
    ]
    write_table(inbox, "historico_acessos", rows)
    root = hash_node(
        hash_node(
            hash_node(
                hash_node(hash_leaf(1), hash_leaf(2)), hash_node(hash_leaf(70_000))
            )
        )
    )
    assert access_log_integrity(spark, inbox).first()[1:] == (3, root, "new")


def test_integrity_check_detects_altered_and_missing_log_days(
    spark, lake, tmp_path_factory
):
    def run_integrity_check(*rows, **options):
        data_dir = str(tmp_path_factory.mktemp("log"))
        write_table(data_dir, "historico_acessos", rows)
        daily_status_df = access_log_integrity(
            spark, data_dir, output_dir=lake.root, **options
        )
        return [row[-1] for row in collect_sorted(daily_status_df)]

    first, second, third, partial_day_row = (
        make_access_log_row(n, f"2026-09-0{n}") for n in (3, 4, 5, 6)
    )
    assert run_integrity_check(first, second, third, partial_day_row) == [
        "new",
        "new",
        "new",
    ]
    assert run_integrity_check(first, second | {"usuario": "rui"}) == [
        "intact",
        "altered",
        "missing",
    ]
    with pytest.raises(GateFailed):
        run_integrity_check(
            first, second | {"usuario": "rui"}, third, fail_on_error=True
        )
