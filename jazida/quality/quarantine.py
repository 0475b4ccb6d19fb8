"""Quarantine for order rows that fail a critical test and must not be promoted."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, size

from jazida.clock import RUN_DATE
from jazida.domain import AMOUNT_RANGE, ORDER_STATUSES, REQUIRED_ORDER_COLUMNS
from jazida.functions.labels import matching_labels
from jazida.functions.money import round_to_cents
from jazida.functions.text import normalize_code
from jazida.operators.lookup import Lookup
from jazida.plans.staging import read_register, typed_orders
from jazida.session import run_in_parallel
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

ACCEPTED_ORDERS = TableSpec("bronze", "vendas", "pedidos_aceitos")
QUARANTINED_ORDERS = TableSpec("bronze", "vendas", "pedidos_quarentena")


def with_rejection_reasons(
    raw_orders: DataFrame, customers: DataFrame, run_date: date
) -> DataFrame:
    """Add a ``reasons`` array of failed rules to each row; a null fails only its null check."""
    # Look up the unknown customer ids, since there are far fewer of them than known ones.
    customer_ids = raw_orders.select("cliente_id").distinct()
    unknown_ids = materialize(customer_ids.join(customers, "cliente_id", "anti"))
    orders = Lookup(unknown_ids.withColumn("unknown", lit(True)), ["cliente_id"]).join(
        raw_orders
    )
    violations = {
        **{f"null_{name}": isnull(name) for name in REQUIRED_ORDER_COLUMNS},
        "amount_out_of_range": ~round_to_cents(col("valor_total")).between(
            *AMOUNT_RANGE
        ),
        "future_date": col("data_pedido") > run_date,
        "unknown_customer": col("unknown"),
        "unknown_status": ~normalize_code("status").isin(*ORDER_STATUSES),
    }
    return orders.select(
        *raw_orders.columns, matching_labels(violations).alias("reasons")
    )


def orders_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Store valid order rows as accepted; quarantine the rest as is, with rejection reasons."""
    lake = Lakehouse(spark, output_dir)
    raw_orders = read_table(spark, data_dir, "pedidos_vendas")
    checked = with_rejection_reasons(
        raw_orders, read_register(spark, data_dir), run_date
    )
    is_valid = size("reasons") == 0
    outputs = {
        ACCEPTED_ORDERS: typed_orders(
            checked.filter(is_valid).drop("reasons").distinct()
        ),
        QUARANTINED_ORDERS: checked.filter(~is_valid).distinct(),
    }
    _, quarantined = run_in_parallel(
        spark, [partial(lake.store, *output) for output in outputs.items()]
    )
    return quarantined.select("pedido_id", "extraido_em", "reasons")
