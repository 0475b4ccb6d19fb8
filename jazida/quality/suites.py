"""Data test suites for each model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jazida.clock import RUN_DATE
from jazida.domain import AMOUNT_RANGE, ORDER_STATUSES
from jazida.functions.cpf import is_masked
from jazida.plans.gold import GOLD_KEY, read_gold
from jazida.plans.seeds import PRICE_LIST_KEYS
from jazida.plans.silver import read_silver
from jazida.plans.staging import mask_customers, read_orders, read_register
from jazida.quality.assertions import check_gold_recency, find_keys_missing_in_gold
from jazida.quality.results import record_run
from jazida.quality.rules import (
    ERROR,
    Rule,
    accepted_values,
    between,
    matches,
    minimum,
    forbid_rows,
    not_null,
    relationships,
    expect_empty_result,
    run_rules,
    unique,
    unique_and_composite_unique,
)
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.workspace import materialize

_RESULT_COLUMNS = ("rule", "column_name", "failures", "status")


def staged_order_rules(staged_customers: DataFrame) -> list[Rule]:
    """Return the rules for staged orders."""
    return [
        *not_null("pedido_id", "cliente_id", "data_pedido", "valor_total", "status"),
        *unique_and_composite_unique("pedido_id", "data_pedido"),
        relationships("cliente_id", staged_customers),
        between("valor_total", *AMOUNT_RANGE),
        accepted_values("status", ORDER_STATUSES),
    ]


def staged_customer_rules() -> list[Rule]:
    """Return the rules for staged customers."""
    return [*not_null("cliente_id", "cpf", "data_cadastro"), unique("cliente_id")]


def cpf_masked_rule() -> Rule:
    """Require every CPF to be masked before it leaves staging."""
    return forbid_rows("cpf_masked", "cpf", ~is_masked(col("cpf"))).titled(
        "assert_cpf_masked"
    )


def price_list_rules() -> list[Rule]:
    """Return the rules for the price list."""
    not_null_rules = not_null(*PRICE_LIST_KEYS, "descricao", "categoria", "preco_atual")
    return [*not_null_rules, *map(unique, PRICE_LIST_KEYS)]


def silver_rules(run_date: date, with_load_time: bool = False) -> list[Rule]:
    """Return the rules for silver orders, including ``_valid_from`` if ``with_load_time`` is set."""
    load_time_rules = [
        *unique_and_composite_unique("pedido_sk", "_valid_from"),
        *not_null("_valid_from"),
    ]
    not_future = forbid_rows("not_future", "data_pedido", col("data_pedido") > run_date)
    return [
        *not_null(
            "pedido_sk",
            "pedido_id",
            "cliente_sk",
            "data_pedido",
            "valor_total",
            "status",
        ),
        *(load_time_rules if with_load_time else [unique("pedido_sk")]),
        accepted_values("status", ORDER_STATUSES),
        not_future.titled("assert_no_future_orders"),
    ]


def gold_rules() -> list[Rule]:
    """Return the rules for gold revenue. Negative net revenue can be valid, so it only warns."""
    return [
        *not_null(*GOLD_KEY, "receita_bruta", "receita_liquida", "qtd_pedidos"),
        matches("ano_mes", r"\d{4}-\d{2}"),
        minimum("receita_bruta", 0),
        minimum("receita_liquida", 0)
        .as_warning()
        .titled("assert_revenue_not_negative"),
        minimum("qtd_pedidos", 1),
        unique(*GOLD_KEY),
    ]


def gold_coverage_rules(silver: DataFrame) -> list[Rule]:
    """Return the rules that check gold's recency and key coverage against silver."""

    def find_recency_failures(gold: DataFrame) -> DataFrame:
        return check_gold_recency(silver, gold).filter(col("status") == ERROR)

    def find_missing_keys(gold: DataFrame) -> DataFrame:
        return find_keys_missing_in_gold(silver, gold)

    recency_rule = expect_empty_result("gold_recency", "ano_mes", find_recency_failures)
    coverage_rule = expect_empty_result(
        "late_data_covered", ",".join(GOLD_KEY), find_missing_keys
    )
    return [
        recency_rule.titled("assert_gold_recency"),
        coverage_rule.titled("assert_late_data_covered"),
    ]


def staging_test_suite(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the tests for staged orders and customers and record the results."""
    customers = mask_customers(read_register(spark, data_dir))
    results = (
        run_rules(
            read_orders(spark, data_dir), staged_order_rules(customers), "orders"
        ),
        run_rules(customers, staged_customer_rules(), "customers"),
    )
    return record_run(Lakehouse(spark, output_dir), *results).select(
        "model", *_RESULT_COLUMNS
    )


def silver_test_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Run the tests for silver orders and record the results."""
    lake = Lakehouse(spark, output_dir)
    results = run_rules(read_silver(lake, data_dir), silver_rules(run_date), "silver")
    return record_run(lake, results).select(*_RESULT_COLUMNS)


def gold_test_suite(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the tests for gold monthly revenue and record the results."""
    lake = Lakehouse(spark, output_dir)
    results = run_rules(materialize(read_gold(lake, data_dir)), gold_rules(), "gold")
    return record_run(lake, results).select(*_RESULT_COLUMNS)
