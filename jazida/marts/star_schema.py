"""The order fact table and its conformed date dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    isnull,
    last_day,
    lead,
    quarter,
    row_number,
    sequence,
    unix_date,
    weekofyear,
    when,
    year,
)

from jazida.functions.dates import date_key, month_key
from jazida.operators.lookup import Lookup
from jazida.plans.silver import latest_versions
from jazida.plans.staging import read_extracts, read_orders
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

DATE_DIMENSION = TableSpec("gold", "vendas", "dim_data")
ORDER_FACTS = TableSpec("gold", "vendas", "fct_pedidos")

_SATURDAY = 6


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row of calendar attributes per day, from the first order date to the last."""
    bounds = orders.agg(
        F.min("data_pedido").alias("first"), F.max("data_pedido").alias("last")
    )
    epoch_days = bounds.select(explode(sequence(unix_date("first"), unix_date("last"))))
    day = date_from_unix_date("col")
    weekday = F.weekday(day) + 1
    return epoch_days.select(
        day.alias("dia"),
        date_key(day).alias("date_key"),
        month_key(day).alias("ano_mes"),
        year(day).alias("ano"),
        quarter(day).alias("trimestre"),
        weekofyear(day).alias("iso_week"),
        weekday.alias("dia_semana"),
        (weekday >= _SATURDAY).alias("is_weekend"),
        (day == last_day(day)).alias("is_month_end"),
    )


def build_customer_validity_periods(extracts: DataFrame) -> DataFrame:
    """Add a validity period to each customer record; null bounds are open-ended.

    A record is valid until the customer's next one. The first also covers all earlier dates.
    """
    window = Window.partitionBy("cliente_id").orderBy("data_extracao")
    is_first = row_number().over(window) == 1
    records = extracts.select("cliente_id", "data_extracao", "nome", "email").distinct()
    return records.withColumns(
        {
            "known_from": when(~is_first, col("data_extracao")),
            "known_until": lead("data_extracao").over(window),
        }
    )


def build_order_facts(versions: DataFrame, extracts: DataFrame) -> DataFrame:
    """Join each current order to the customer record valid as of its order date."""
    order_date = col("data_pedido")
    has_started = order_date >= coalesce("known_from", order_date)
    not_expired = isnull("known_until") | (order_date < col("known_until"))
    periods = Lookup(
        materialize(build_customer_validity_periods(extracts)), ["cliente_id"]
    )
    facts = latest_versions(versions.drop("vendedor_id", "canal_venda")).drop(
        "extraido_em"
    )
    return periods.join(
        facts, where=has_started & not_expired, skewed_like=versions
    ).select(
        "pedido_id",
        date_key(order_date).alias("date_key"),
        "cliente_id",
        "status",
        "valor_total",
        "data_extracao",
        "nome",
        "email",
    )


def date_dimension(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension that covers all order dates."""
    dates = build_date_dimension(read_table(spark, data_dir, "pedidos_vendas"))
    return Lakehouse(spark, output_dir).store(DATE_DIMENSION, dates)


def order_fact_customer_asof(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the order fact table with customer attributes as of the order date."""
    lake = Lakehouse(spark, output_dir)
    facts = build_order_facts(
        read_orders(spark, data_dir), read_extracts(lake, data_dir)
    )
    return lake.store(ORDER_FACTS, facts)
