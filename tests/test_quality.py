"""Tests for data quality rules, quarantine, profiling and learned expectations."""

import logging
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, datediff, lit, when

from jazida.errors import GateFailed
from jazida.plans.gold import gold_monthly_revenue
from jazida.quality import rules
from jazida.quality.assertions import late_data_gap, negative_net_revenue
from jazida.quality.cpf_checks import cpf_check_digits
from jazida.quality.expectations import learned_quality_expectations
from jazida.quality.profile import approx_order_profile, profile_columns
from jazida.quality.quarantine import (
    ACCEPTED_ORDERS,
    QUARANTINED_ORDERS,
    orders_quarantine,
)
from jazida.quality.reconciliation import source_reconciliation
from jazida.quality.results import TEST_RESULTS
from jazida.quality.suites import gold_test_suite, silver_test_suite
from jazida.sources.raw import read_table
from tests.builders import make_customer, day, make_df, make_order, write_table
from tests.compare import collect_sorted


def test_rules_count_failures_and_apply_severity(spark):
    df = make_df(spark, "a int, b string", [*[(1, "x"), (None, None)] * 2, (9, "")])
    quality_rules = [
        *rules.not_null("b"),
        rules.unique("a"),
        rules.unique("a", "b"),
        rules.between("a", 1, 9),
        rules.minimum("a", 2).as_warning(),
        rules.accepted_values("b", ["y"]),
        rules.matches("b", "x|y"),
        rules.relationships("a", make_df(spark, "a int", [(9,), (None,)])),
    ]
    assert collect_sorted(rules.run_rules(df, quality_rules)) == [
        ("accepted_values", "b", 2, "ERROR"),
        ("between", "a", 0, "PASS"),
        ("matches", "b", 1, "ERROR"),
        ("minimum", "a", 2, "WARN"),
        ("not_null", "b", 2, "ERROR"),
        ("relationships", "a", 2, "ERROR"),
        ("unique", "a", 1, "ERROR"),
        ("unique", "a,b", 2, "ERROR"),
    ]


def test_each_suite_appends_run_to_results_history(spark, odd_dir, lake):
    for suite in (silver_test_suite, gold_test_suite):
        suite(spark, odd_dir, output_dir=lake.root)
    runs_df = lake.table(TEST_RESULTS).read().groupBy("run_id").count()
    assert [result_count for _, result_count in collect_sorted(runs_df)] == [9, 11]


def test_negative_revenue_warns_and_late_data_gap_fails(spark, inbox, lake, caplog):
    write_table(
        inbox, "pedidos_vendas", [make_order("A", "2026-08-01", status="DEVOLVIDO")]
    )
    gold_monthly_revenue(spark, inbox, output_dir=lake.root)
    write_table(inbox, "pedidos_vendas", [make_order("B", "2026-07-01")])
    negative_net_revenue(spark, inbox, output_dir=lake.root)
    with pytest.raises(GateFailed):
        late_data_gap(spark, inbox, output_dir=lake.root, fail_on_error=True)
    assert [record.levelname for record in caplog.records] == ["WARNING", "ERROR"]


def test_every_distinct_row_is_either_accepted_or_quarantined(spark, odd_dir, lake):
    orders_quarantine(spark, odd_dir, output_dir=lake.root)
    raw_df = read_table(spark, odd_dir, "pedidos_vendas").distinct()
    accepted_df = lake.table(ACCEPTED_ORDERS).read()
    quarantined_df = lake.table(QUARANTINED_ORDERS).read()
    keys = ["pedido_id", "extraido_em"]
    assert collect_sorted(
        accepted_df.select(keys).union(quarantined_df.select(keys))
    ) == collect_sorted(raw_df.select(keys))
    assert set(collect_sorted(quarantined_df.select(raw_df.columns))) < set(
        collect_sorted(raw_df)
    )


def test_cpf_validation_logs_counts_without_cpf_numbers(spark, inbox, caplog):
    caplog.set_level(logging.INFO, "jazida")
    write_table(inbox, "clientes_cadastro", [make_customer("C1"), make_customer("C2")])
    cpf_check_digits(spark, inbox)
    assert caplog.messages == ["CPF verdicts: {'valid': 2}"]


def test_reconciliation_logs_source_and_bronze_totals(spark, inbox, caplog):
    caplog.set_level(logging.INFO, "jazida")
    write_table(
        inbox,
        "pedidos_vendas",
        [make_order("A", "2026-06-30"), make_order("B", "2026-07-01")],
    )
    write_table(inbox, "pedidos_cdc", [])
    assert source_reconciliation(spark, inbox).first()[:2] == ("B", "missing_in_source")
    assert caplog.messages == [
        "source holds 0 orders worth 0.00",
        "bronze holds 1 orders worth 100.00",
    ]


def test_profile_stays_within_error_bounds_on_high_cardinality_column(spark):
    bucket = col("id") % 1_000
    value = (
        when(bucket < 50, "five percent")
        .when(bucket < 89, "under four")
        .when(bucket < 200, "")
        .when(bucket >= 300, col("id").cast("string"))
    )
    profile = profile_columns(
        spark.range(200_000).select(value.alias("x")), ["x"]
    ).first()
    assert profile[:3] == ("x", 200_000, 20_000)
    assert profile.distinct_values == pytest.approx(140_003, rel=0.05)
    assert profile.frequent_values == ["", "five percent"]


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_order_profile_matches_exact_counts_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_table(spark, data_dir, "pedidos_vendas").collect()
    profiles = approx_order_profile(spark, data_dir).collect()
    assert len(profiles) == 5
    for column, row_count, null_count, distinct_count, frequent_values in profiles:
        counts = Counter(row[column] for row in rows)
        assert (row_count, null_count) == (len(rows), counts.pop(None, 0))
        assert distinct_count == pytest.approx(len(counts), rel=0.05, abs=2)
        assert {value for value, n in counts.items() if n >= 0.05 * len(rows)} <= set(
            frequent_values
        )
        assert all(counts[value] >= 0.04 * len(rows) for value in frequent_values)


def make_daily_loads(anomalies: dict[int, dict | None]):
    """Yield twelve weeks of daily orders, with lower volume on Sundays.

    ``anomalies`` maps a day index to column overrides, or to ``None`` to skip that day's load.
    """
    rng = Random(5)
    for day_index in range(84):
        load_date = day("2026-03-02") + timedelta(days=day_index)
        overrides = anomalies.get(day_index, {})
        row_count = rng.randint(190, 210) // (4 if load_date.isoweekday() == 7 else 1)
        for row_index in range(0 if overrides is None else row_count):
            defaults = {
                "valor_total": rng.uniform(50, 150),
                "vendedor_id": rng.choice(["V1"] * 9 + [None]),
            }
            yield make_order(
                f"P{day_index}-{row_index}",
                load_date.isoformat(),
                **defaults | overrides,
            )


def test_learned_expectations_flag_only_anomalous_and_missing_loads(spark, inbox):
    null_seller = {"vendedor_id": None}
    anomalies = {70: null_seller, 71: null_seller, 74: None, 78: {"valor_total": 9e4}}
    write_table(inbox, "pedidos_vendas", make_daily_loads(anomalies))
    results_df = learned_quality_expectations(spark, inbox, run_date=day("2026-05-26"))
    day_index = datediff("load_date", lit(day("2026-03-02")))
    assert collect_sorted(
        results_df.filter("status = 'WARN'").select(day_index, "metric")
    ) == [
        (70, "null_rate_vendedor_id"),
        (71, "null_rate_vendedor_id"),
        (74, "row_count"),
        (78, "amount_p05"),
        (78, "amount_p50"),
        (78, "amount_p95"),
        (84, "row_count"),
        (85, "row_count"),
    ]
    assert collect_sorted(
        results_df.filter(day_index < 7).select("status").distinct()
    ) == [("LEARNING",)]


def test_learned_expectations_handle_edge_case_and_empty_loads(
    spark, odd_dir, empty_dir
):
    assert (
        learned_quality_expectations(spark, odd_dir)
        .filter("lower_bound > upper_bound")
        .isEmpty()
    )
    assert learned_quality_expectations(spark, empty_dir).isEmpty()
