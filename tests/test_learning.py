"""Tests for the ML models, including their accuracy on held-out data."""

from collections import Counter
from itertools import combinations, product
from random import Random
from string import ascii_lowercase

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, lit

from jazida.definitions import render_definition_sql
from jazida.learning.churn import churn_model, churn_scores
from jazida.learning.metrics import MODEL_METRICS
from jazida.learning.segments import SEGMENT_CENTRES, customer_segments
from jazida.learning.snapshots import SCORING_DAY, build_training_and_scoring_sets
from jazida.learning.value import customer_value_model, spend_forecasts
from jazida.marts.customers import read_purchases
from jazida.matching import learned
from jazida.matching.agreement import MAX_EDITS, Agreement, Comparison
from jazida.plans.staging import read_register
from tests.builders import make_customer, make_order, write_table
from tests.compare import assert_matches_sql, collect_sorted, run_sql

OUTCOMES = f"""
    SELECT
        cliente_id,
        count(*) FILTER (ahead BETWEEN 0 AND 89) = 0 AS churned,
        sum(if(ahead BETWEEN -90 AND -1, valor_total, 0))::DECIMAL(18, 2) AS previous_spend,
        sum(if(ahead BETWEEN 0 AND 89, valor_total, 0))::DECIMAL(18, 2) AS actual_spend,
        min(-ahead) FILTER (ahead < 0) AS recency
    FROM (SELECT *, data_pedido - DATE '2026-06-01' AS ahead FROM ({render_definition_sql("purchases")}))
    GROUP BY cliente_id
    HAVING min(ahead) < 0
"""


def collect_column_arrays(df):
    return [
        np.array(column, dtype=float) for column in list(zip(*collect_sorted(df)))[1:]
    ]


def area_under_curve(scores, labels):
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2


def log_scale(values):
    return np.log1p(np.maximum(values, 0))


def test_churn_scores_meet_recency_baseline_auc_and_are_calibrated(
    spark, medium_dir, lake
):
    churned, probability = collect_column_arrays(
        churn_model(spark, medium_dir, output_dir=lake.root)
    )
    recency = np.ravel(
        run_sql(medium_dir, f"SELECT recency FROM ({OUTCOMES}) ORDER BY cliente_id")
    )
    model_auc = area_under_curve(probability, churned)
    baseline_auc = area_under_curve(recency, churned)
    assert model_auc >= baseline_auc - 0.02
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.1)
    metrics = dict(lake.table(MODEL_METRICS).read().select("metric", "value").collect())
    assert metrics == pytest.approx(
        {"auc": model_auc, "recency_baseline_auc": baseline_auc}, abs=0.005
    )


def test_spend_forecasts_beat_both_baselines(spark, medium_dir, lake):
    forecasts_df = customer_value_model(spark, medium_dir, output_dir=lake.root)
    previous, actual, predicted = map(log_scale, collect_column_arrays(forecasts_df))
    mean_baseline = actual.mean()
    predictions = {
        "rmse": predicted,
        "previous_spend_rmse": previous,
        "best_constant_rmse": mean_baseline,
    }
    errors = {
        name: np.sqrt(np.mean((pred - actual) ** 2))
        for name, pred in predictions.items()
    }
    assert min(errors, key=errors.get) == "rmse"
    metrics = dict(lake.table(MODEL_METRICS).read().select("metric", "value").collect())
    assert metrics == pytest.approx(errors)


@pytest.mark.parametrize(
    ("job", "exact", "valid"),
    [
        (churn_model, "churned", "churn_probability BETWEEN 0 AND 1"),
        (
            customer_value_model,
            "previous_spend, actual_spend",
            "predicted_spend BETWEEN 0 AND 1e18",
        ),
    ],
)
def test_outcomes_match_reference_sql_on_edge_cases(spark, odd_dir, job, exact, valid):
    result_df = (
        job(spark, odd_dir).filter(valid).select("cliente_id", *exact.split(", "))
    )
    assert_matches_sql(
        result_df, odd_dir, f"SELECT cliente_id, {exact} FROM ({OUTCOMES})"
    )


@pytest.mark.parametrize(
    ("predict", "column"),
    [(churn_scores, "churn_probability"), (spend_forecasts, "predicted_spend")],
)
def test_predictions_have_no_future_data_leakage(spark, small_dir, predict, column):
    def collect_predictions(df):
        return dict(predict(df, SCORING_DAY).select("cliente_id", column).collect())

    purchases_df = read_purchases(spark, small_dir)
    history_df = purchases_df.filter(col("data_pedido") < SCORING_DAY)
    assert collect_predictions(purchases_df) == pytest.approx(
        collect_predictions(history_df)
    )


def test_training_set_includes_every_complete_period(spark, inbox):
    write_table(inbox, "pedidos_vendas", [make_order("A", "2025-01-01")])
    training_df, _ = build_training_and_scoring_sets(
        read_purchases(spark, inbox), SCORING_DAY
    )
    day_offsets_df = training_df.select(datediff(lit(SCORING_DAY), "as_of"))
    assert collect_sorted(day_offsets_df) == [(90,), (180,), (270,), (360,), (450,)]


def test_segments_are_compact_and_centroids_are_stored(spark, medium_dir, lake):
    segments_df = customer_segments(spark, medium_dir, output_dir=lake.root)
    *features, labels = collect_column_arrays(segments_df)
    points = log_scale(np.column_stack(features))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), labels.astype(int)].sum()
        <= 0.35 * (points**2).sum()
    )
    sizes_df = lake.table(SEGMENT_CENTRES).read().select("segment", "customers")
    assert collect_sorted(sizes_df) == [
        (label, (labels == label).sum()) for label in range(5)
    ]


def test_segment_features_match_reference_sql_on_edge_cases(spark, odd_dir):
    rfm_sql = f"""
        SELECT
            cliente_id, (DATE '2026-09-05' - max(data_pedido))::INT AS recency_days,
            count(*) AS purchases, sum(valor_total)::DECIMAL(18, 2) AS spend
        FROM ({render_definition_sql("purchases")}) WHERE data_pedido <= DATE '2026-09-05' GROUP BY ALL
    """
    assert_matches_sql(
        customer_segments(spark, odd_dir).drop("segment"), odd_dir, rfm_sql
    )


@pytest.mark.parametrize("job", [churn_model, customer_value_model, customer_segments])
def test_models_handle_insufficient_training_data(spark, inbox, job):
    repeat_orders = [
        make_order(month, f"2026-{month}-05", cliente_id="C2") for month in ("01", "04")
    ]
    batches = [[], [make_order("A", "2026-01-05")], repeat_orders]
    for customer_count, rows in enumerate(batches):
        write_table(inbox, "pedidos_vendas", rows)
        assert job(spark, inbox).dropna().count() == customer_count


def make_synthetic_customers():
    """Yield records for 600 distinct customers; 60 have a second ID and many share a store email."""
    rng = Random(6)

    def make_word():
        return "".join(rng.choices(ascii_lowercase, k=7))

    def make_person():
        email = (
            "balcao@example.com" if rng.random() < 0.1 else f"{make_word()}@example.com"
        )
        cpf = f"{rng.randrange(10**11):011d}"
        return {
            "nome": f"{make_word()} {make_word()} {make_word()}",
            "cpf": cpf,
            "email": email,
        }

    for index in range(600):
        person = make_person() | (
            {"email": f"{make_word()}@example.com"} if index < 60 else {}
        )
        yield make_customer(f"A{index:03d}", **person)
        if index < 60:
            shared_fields = [["cpf"], ["email"], ["cpf", "email"], []][index // 15]
            mistyped_name = person["nome"].upper()[:-1]
            duplicate = (
                make_person()
                | {"nome": mistyped_name}
                | {field: person[field] for field in shared_fields}
            )
            yield make_customer(f"B{index:03d}", **duplicate)


def test_matching_merges_confident_matches_and_queues_ambiguous_pairs(
    spark, inbox, lake, caplog
):
    write_table(inbox, "clientes_cadastro", make_synthetic_customers())
    with caplog.at_level("INFO", "jazida"):
        links_df = learned.learned_customer_matching(spark, inbox, output_dir=lake.root)
    assert "match rate of slv_cliente__unificados: 13.6%" in caplog.text
    assert collect_sorted(
        links_df.select("cliente_id_a", "cliente_id_b", "decision")
    ) == [
        (f"A{n:03d}", f"B{n:03d}", "merge" if n < 45 else "review") for n in range(60)
    ]
    merged_df = (
        lake.table(learned.MERGED_CUSTOMERS).read().filter("cliente_id != entity_id")
    )
    assert collect_sorted(merged_df) == [
        (f"B{n:03d}", f"A{n:03d}", 2) for n in range(45)
    ]
    assert lake.table(learned.REVIEW_QUEUE).read().count() == 15


def test_matching_compares_full_field_values_per_pair(spark, inbox):
    records = {
        "S1": ("Joao Pereira", "joao.pereira@example.com", None),
        "S2": ("Joao Pereora", "joao.peraira@example.com", None),
        "T1": ("Rita Exemplo", None, "52998224725"),
        "T2": ("Rita Exemplo", None, "12998224725"),
        "M1": ("Maria Aparecida Sauza Lama", None, "11144477735"),
        "M2": ("Maria Aparecida Souza Lima", None, "11144477735"),
        "M3": ("Maria Aparecida Souza Limo", None, "11144477735"),
    }
    typo_rows = (
        make_customer(key, **dict(zip(learned.FIELDS, row)))
        for key, row in records.items()
    )
    write_table(inbox, "clientes_cadastro", [*make_synthetic_customers(), *typo_rows])
    links_df = learned.learned_customer_matching(spark, inbox).filter(
        "cliente_id_a > 'C'"
    )
    assert [row[:5] for row in collect_sorted(links_df)] == [
        ("M1", "M2", "similar", "different", "equal"),
        ("M2", "M3", "similar", "different", "equal"),
        ("S1", "S2", "similar", "similar", "different"),
        ("T1", "T2", "equal", "different", "similar"),
    ]


def test_all_ambiguous_pairs_in_a_group_are_queued_for_review(spark, inbox):
    names = {"C1": "Ana Exemplo", "C2": "Bruno Modelo", "C3": "Carla Amostra"}
    rows = (make_customer(key, nome=name, email=None) for key, name in names.items())
    write_table(inbox, "clientes_cadastro", rows)
    review_df = learned.learned_customer_matching(spark, inbox).filter(
        "decision = 'review'"
    )
    assert [row[:2] for row in collect_sorted(review_df)] == list(
        combinations(names, 2)
    )


def test_one_person_with_fifty_ids_is_merged(spark, inbox, lake):
    # A synthetic customer with one CPF and 50 emails; one record has a typo in the name.
    names = [*["Rita Exemplo Modelo"] * 49, "Rita Exemplo Modela"]
    duplicate_rows = (
        make_customer(f"P{n:02d}", nome=name, email=f"{n:02d}.{n:02d}@example.com")
        for n, name in enumerate(names)
    )
    write_table(
        inbox, "clientes_cadastro", [*make_synthetic_customers(), *duplicate_rows]
    )
    links_df = learned.learned_customer_matching(spark, inbox, output_dir=lake.root)
    merged_df = (
        lake.table(learned.MERGED_CUSTOMERS).read().filter("cliente_id != entity_id")
    )
    assert collect_sorted(merged_df) == [
        *((f"B{n:03d}", f"A{n:03d}", 2) for n in range(45)),
        *((f"P{n:02d}", "P00", 50) for n in range(1, 50)),
    ]
    # Two blocks: links among the identical names, and links from those to the mistyped name.
    assert links_df.filter("cliente_id_a >= 'P'").count() == 48 + 49
    assert lake.table(learned.REVIEW_QUEUE).read().count() == 15


def test_shared_cpf_is_queued_for_review_regardless_of_frequency(spark, inbox):
    # Unrelated synthetic customers that share only a CPF.
    names = {f"C{letter}": letter * 9 for letter in ascii_lowercase}
    rows = (make_customer(key, nome=name, email=None) for key, name in names.items())
    write_table(inbox, "clientes_cadastro", rows)
    links_df = learned.learned_customer_matching(spark, inbox)
    expected = [(*pair, "review") for pair in combinations(names, 2)]
    assert (
        collect_sorted(links_df.select("cliente_id_a", "cliente_id_b", "decision"))
        == expected
    )


def test_pattern_counts_match_brute_force_comparison(spark, inbox, as_if_large):
    rng, max_frequency = Random(2), 6
    pools = {
        "nome": [
            "ana lu",
            "ana li",
            *["maria souza"] * 3,
            "maria sousa",
            "mario sousa",
            None,
        ],
        "email": [
            *["loja@example.com"] * 4,
            *(f"conta{n}@example.com" for n in (1, 2, 34)),
            None,
        ],
        "cpf": [*(f"{n:02d}998224725" for n in (52, 53, 63, 77, 88, 99)), None, None],
    }
    records = {tuple(map(rng.choice, pools.values())) for _ in range(40)}
    rows = (
        make_customer(f"C{n}", **dict(zip(pools, record)))
        for n, record in enumerate(records)
    )
    write_table(inbox, "clientes_cadastro", rows)
    value_counts = Counter(value for record in records for value in record)
    distances = {
        pair: duckdb.execute("SELECT levenshtein(?, ?)", pair).fetchone()[0]
        for pool in pools.values()
        for pair in product(set(pool) - {None}, repeat=2)
    }

    def get_agreement_level(field, *pair):
        if distances.get(pair, 9) > MAX_EDITS[field]:
            return Agreement.DIFFERENT
        if max(map(value_counts.get, pair)) > max_frequency:
            return Agreement.WIDESPREAD
        if 8 * distances[pair] > min(map(len, pair)):
            return Agreement.LOOSE
        return Agreement.SIMILAR if distances[pair] else Agreement.EQUAL

    expected = Counter(
        tuple(map(get_agreement_level, pools, *pair))
        for pair in combinations(records, 2)
    )
    comparison = Comparison(read_register(spark, inbox), max_frequency)
    counts = comparison.pattern_counts()
    assert {pattern: n for pattern, n in np.ndenumerate(counts) if n} == expected

    pair_dfs = [
        comparison.identified,
        *comparison.unidentified(counts > 0, sure=counts < 0),
    ]
    actual = Counter(
        row for df in pair_dfs for row in collect_sorted(df.select(*pools))
    )
    assert actual == {pattern: n for pattern, n in expected.items() if any(pattern)}


def test_matching_returns_no_links_for_empty_input(spark, empty_dir):
    assert learned.learned_customer_matching(spark, empty_dir).isEmpty()
