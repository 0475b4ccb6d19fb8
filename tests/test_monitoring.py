"""Tests for quality gates, monitoring reports and latency quantiles."""

from math import ceil, floor
from pathlib import Path

import pytest

from jazida.definitions import render_definition_sql
from jazida.errors import GateFailed
from jazida.monitoring.alerts import alert_rule_coverage
from jazida.monitoring.freshness import bronze_freshness_gate
from jazida.monitoring.health import health_report
from jazida.monitoring.latency import ingest_latency_quantiles
from jazida.monitoring.storage import table_version_expiry
from tests.builders import utc_timestamp, write_table
from tests.compare import collect_sorted, run_sql


@pytest.fixture
def day_old_file(inbox):
    modified_at = utc_timestamp("2026-09-04T18:00")
    base_file = {
        "camada": "bronze",
        "tabela": "t",
        "size_bytes": 1,
        "modified_at": modified_at,
    }
    replaced_file = base_file | {
        "caminho": "old",
        "replaced_at": utc_timestamp("2026-09-04T20:00"),
    }
    write_table(inbox, "arquivos_lake", [base_file | {"caminho": "new"}, replaced_file])
    write_table(inbox, "regras_alerta", [])
    return inbox


def test_freshness_gate_fails_only_on_errors(spark, day_old_file):
    def get_status(**thresholds):
        freshness_df = bronze_freshness_gate(
            spark, day_old_file, fail_on_error=True, **thresholds
        )
        return freshness_df.first().status

    assert (get_status(warn_hours=30), get_status(), get_status(error_hours=30)) == (
        "OK",
        "WARN",
        "WARN",
    )
    with pytest.raises(GateFailed):
        get_status(error_hours=29.9)


def test_time_travel_window_is_configurable(spark, day_old_file):
    assert table_version_expiry(spark, day_old_file).first().caminho == "old"
    assert table_version_expiry(spark, day_old_file, bronze_days=2).isEmpty()


def test_alert_coverage_fails_when_rule_references_missing_test(spark, odd_dir):
    with pytest.raises(GateFailed, match="missing test: 2"):
        alert_rule_coverage(spark, odd_dir, fail_on_error=True)


def test_health_report_is_written_before_raising(spark, day_old_file, lake):
    run_at = utc_timestamp("2026-09-05")
    failed_result = {
        "run_id": 1,
        "unique_id": "test.p.saldo",
        "status": "fail",
        "run_at": run_at,
    }
    write_table(day_old_file, "resultados_testes", [failed_result])
    write_table(day_old_file, "pedidos_vendas", [])
    with pytest.raises(GateFailed):
        health_report(spark, day_old_file, output_dir=lake.root, fail_on_error=True)
    (report_path,) = Path(lake.root, "reports").rglob("*.txt")
    assert [
        line for line in report_path.read_text().splitlines() if line.startswith("- ")
    ] == [
        "- ERROR: 1",
        "- PASS: 0",
        "- SKIP: 0",
        "- WARN: 0",
        "- test.p.saldo: n/a",
        "- max_ano_mes: unknown",
        "- t: 2026-09-04 18:00:00",
    ]


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_latency_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference_sql = f"""
        WITH arrivals(feed, arrived, happened, target) AS (
            SELECT topic, msg_ts, event_ts, 3600
            FROM ({render_definition_sql("parsed_messages")}) WHERE event_ts IS NOT NULL
            UNION ALL
            SELECT 'cdc', received_at, committed_at, 900 FROM (SELECT DISTINCT * FROM pedidos_cdc)
        )
        SELECT
            feed, arrived::DATE, count(*), count(*) FILTER (seconds > target),
            list_sort(list(seconds))
        FROM (SELECT *, (epoch_us(arrived) - epoch_us(happened)) / 1e6 AS seconds FROM arrivals)
        GROUP BY ALL ORDER BY 1, 2
    """
    estimates = collect_sorted(ingest_latency_quantiles(spark, data_dir))
    for row, (*keys_and_counts, latencies) in zip(
        estimates, run_sql(data_dir, reference_sql), strict=True
    ):
        assert list(row[:4]) == keys_and_counts
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = max(floor((quantile - 0.005) * len(latencies)), 1)
            max_rank = min(
                ceil((quantile + 0.005) * len(latencies)) + 1, len(latencies)
            )
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]
