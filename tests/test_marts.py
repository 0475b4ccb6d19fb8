"""Tests for data mart outputs and the accuracy of their approximate aggregates."""

from pathlib import Path

import pytest

from jazida.marts.customers import approx_active_customers, churn_features
from jazida.marts.products import PRODUCT_FEATURES, product_feature_table
from tests.builders import day, make_order, write_table
from tests.compare import collect_sorted, run_sql


@pytest.fixture
def catalogue(inbox):
    categories = ["Som-Video", "som video", "a.b", "", None, None, None]
    rows = (
        {"sku_produto": f"S{index}", "categoria": category, "preco_unitario": 0.1}
        for index, category in enumerate(categories)
    )
    write_table(inbox, "stg_dim_produto", rows)
    return inbox


def test_feature_table_one_hot_encodes_categories(spark, catalogue, lake):
    for _ in range(2):
        product_feature_table(spark, catalogue, output_dir=lake.root)
    features_df = lake.table(PRODUCT_FEATURES).read()
    assert features_df.columns[-3:] == ["category_flag", "is_a.b", "is_som_video"]
    assert [row[-2:] for row in collect_sorted(features_df)] == [
        (0, 1),
        (0, 1),
        (1, 0),
        *[(0, 0)] * 4,
    ]


def test_equal_prices_are_not_above_mean_and_dry_run_writes_nothing(
    spark, catalogue, lake
):
    features_df = product_feature_table(
        spark, catalogue, output_dir=lake.root, dry_run=True
    )
    assert collect_sorted(
        features_df.select("above_avg_price", "price_normalized").distinct()
    ) == [(0, None)]
    assert not Path(lake.root).exists()


def test_one_hot_encoding_handles_high_cardinality(spark, inbox, lake, caplog):
    rows = (
        {"sku_produto": f"S{index}", "categoria": f"c{index}"} for index in range(2_001)
    )
    write_table(inbox, "stg_dim_produto", rows)
    with caplog.at_level("INFO", "jazida"):
        product_feature_table(spark, inbox, output_dir=lake.root)
    schema = lake.table(PRODUCT_FEATURES).latest().schema
    assert sum(name.startswith("is_") for name in schema.names) == 2_001
    assert (
        "read 2001 products and wrote 2001" in caplog.text
        and "Row(sku_produto=" in caplog.text
    )


def test_churn_features_ignore_rows_extracted_after_cutoff(spark, inbox):
    late_cancellation = make_order("A", "2026-03-01", "2026-04-01", status="CANCELADO")
    write_table(
        inbox, "pedidos_vendas", [make_order("A", "2026-03-01"), late_cancellation]
    )
    assert (
        churn_features(spark, inbox, cutoff=day("2026-04-01")).first().recency_days
        == 31
    )
    assert churn_features(spark, inbox, cutoff=day("2026-04-02")).isEmpty()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_active_customers_are_within_five_percent_of_exact_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    reference_sql = """
        WITH active AS (
            SELECT DISTINCT
                date_trunc('month', data_pedido) AS began,
                coalesce(canal_venda, 'DESCONHECIDO') AS channel,
                cliente_id
            FROM pedidos_vendas WHERE cliente_id IS NOT NULL AND data_pedido IS NOT NULL
        )
        SELECT
            strftime(m.began, '%Y-%m'), m.channel,
            count(DISTINCT a.cliente_id) FILTER (a.began = m.began), count(DISTINCT a.cliente_id)
        FROM (SELECT DISTINCT began, channel FROM active) AS m
        JOIN active AS a
            ON a.channel = m.channel AND date_diff('month', a.began, m.began) IN (0, 1, 2)
        GROUP BY ALL ORDER BY 1, 2
    """
    estimates = collect_sorted(approx_active_customers(spark, data_dir))
    for estimate, expected in zip(
        estimates, run_sql(data_dir, reference_sql), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
