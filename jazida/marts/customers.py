"""Customer purchase marts: profiles, churn features, cohorts and activity.

Orders are always aggregated per customer before any join or window, so the walk-in
customer, who accounts for a large share of orders, does not cause data skew.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from jazida.clock import RUN_DATE
from jazida.domain import CONSENT_WITHDRAWN, RETURNED, SALE_STATUSES, UNKNOWN
from jazida.functions.dates import month_key, month_number
from jazida.functions.money import round_to_cents, sum_money
from jazida.functions.sketches import distinct_sketch
from jazida.plans.silver import read_current_orders
from jazida.plans.staging import read_register
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table

CUSTOMER_PROFILES = TableSpec("gold", "cliente", "gld_cliente__perfil")
CHURN_FEATURES = TableSpec("gold", "cliente", "ftr_cliente__churn")

RECENT_DAYS = 90
TRAILING_MONTHS = 3


def is_purchase() -> Column:
    """Return a predicate matching paid or invoiced orders that have a customer and a date."""
    is_sale = col("status").isin(*SALE_STATUSES)
    return is_sale & isnotnull("cliente_id") & isnotnull("data_pedido")


def read_purchases(
    spark: SparkSession, data_dir: str, extracted_before: date | None = None
) -> DataFrame:
    """Read the current orders, filtered to purchases."""
    return read_current_orders(spark, data_dir, extracted_before).filter(is_purchase())


def build_customer_profiles(
    customers: DataFrame, orders: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build each registered customer's purchase history, main channel and consent status."""
    purchase_date = when(is_purchase(), col("data_pedido"))
    per_channel = orders.groupBy("cliente_id", "canal_venda").agg(
        count(purchase_date).alias("purchases"),
        sum_money("valor_total", is_purchase()).alias("spend"),
        F.min(purchase_date).alias("first"),
        F.max(purchase_date).alias("last"),
        count_if(col("status") == RETURNED).alias("returned"),
    )
    channel_sort_key = when(
        col("purchases") > 0, struct(-col("purchases"), "canal_venda")
    )
    history = per_channel.groupBy("cliente_id").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("spend").alias("spend"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        F.min(channel_sort_key)["canal_venda"].alias("main_channel"),
        F.sum("returned").alias("returned"),
    )
    withdrawals = (
        requests.filter(col("tipo") == CONSENT_WITHDRAWN).groupBy("cliente_id").count()
    )
    return (
        customers.select("cliente_id", "nome", "data_cadastro")
        .distinct()
        .join(history, "cliente_id", "left")
        .join(withdrawals, "cliente_id", "left")
        .select(
            "cliente_id",
            "nome",
            "data_cadastro",
            zeroifnull("purchases").alias("purchases"),
            round_to_cents(zeroifnull("spend")).alias("receita_bruta"),
            "first_purchase",
            "last_purchase",
            "main_channel",
            zeroifnull("returned").alias("returned_orders"),
            isnotnull("count").alias("consent_revoked"),
        )
    )


def compute_rfm_features(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Compute each customer's recency, frequency and monetary features before ``cutoff``."""
    order_date = col("data_pedido")
    is_recent = order_date >= cutoff - timedelta(days=RECENT_DAYS)
    features = (
        purchases.filter(order_date < cutoff)
        .groupBy("cliente_id")
        .agg(
            datediff(lit(cutoff), F.max(order_date)).alias("recency_days"),
            datediff(lit(cutoff), F.min(order_date)).alias("tenure_days"),
            count("*").alias("purchases"),
            sum_money("valor_total").alias("spend"),
            count_if(is_recent).alias("purchases_90d"),
            sum_money("valor_total", is_recent).alias("spend_90d"),
            count_distinct("canal_venda").alias("channels"),
            # The set size is bounded by the number of calendar days, regardless of order volume.
            sort_array(collect_set(order_date)).alias("days"),
        )
    )
    gaps = transform("days", lambda day, i: datediff(day, get("days", i - 1)))
    return features.withColumn("max_gap_days", array_max(gaps)).drop("days")


def compute_cohort_metrics(purchases: DataFrame) -> DataFrame:
    """Compute activity and cumulative revenue per customer for each monthly cohort, by month."""
    month = trunc("data_pedido", "month").alias("month")
    first_month = F.min("month").over(Window.partitionBy("cliente_id"))
    cohort_age = (month_number("month") - month_number("first_month")).alias(
        "months_since"
    )
    activity = (
        purchases.groupBy("cliente_id", month)
        .agg(sum_money("valor_total").alias("spend"))
        .withColumn("first_month", first_month)
        .groupBy("first_month", cohort_age)
        .agg(
            count("*").alias("active_customers"),
            sum_money("spend").alias("receita_bruta"),
        )
    )
    cohort_window = Window.partitionBy("first_month").orderBy("months_since")
    # Every customer is active in their cohort's first month, so that count is the cohort size.
    size = first("active_customers").over(cohort_window)
    return activity.select(
        month_key("first_month").alias("cohort"),
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
        "receita_bruta",
        (F.sum("receita_bruta").over(cohort_window).cast("double") / size).alias(
            "value_per_customer"
        ),
    )


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate monthly and trailing three-month customers per channel using HLL sketches."""
    sketches = (
        orders.dropna(subset=["cliente_id", "data_pedido"])
        .fillna({"canal_venda": UNKNOWN})
        .groupBy(trunc("data_pedido", "month").alias("month"), "canal_venda")
        .agg(distinct_sketch("cliente_id").alias("sketch"))
    )
    window = Window.partitionBy("canal_venda").orderBy(month_number("month"))
    trailing_sketch = hll_union_agg("sketch").over(
        window.rangeBetween(1 - TRAILING_MONTHS, 0)
    )
    return sketches.select(
        month_key("month").alias("ano_mes"),
        "canal_venda",
        hll_sketch_estimate("sketch").alias("customers"),
        hll_sketch_estimate(trailing_sketch).alias("customers_3m"),
    )


def customer_360(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the gold customer table: one profile per registered customer, without the CPF."""
    profiles = build_customer_profiles(
        read_register(spark, data_dir, output_dir),
        read_current_orders(spark, data_dir),
        read_table(spark, data_dir, "solicitacoes_titular"),
    )
    return Lakehouse(spark, output_dir).store(CUSTOMER_PROFILES, profiles)


def churn_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = RUN_DATE.replace(day=1),
) -> DataFrame:
    """Build the churn feature table from orders placed and extracted before ``cutoff``."""
    features = compute_rfm_features(read_purchases(spark, data_dir, cutoff), cutoff)
    return Lakehouse(spark, output_dir).store(CHURN_FEATURES, features)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each monthly customer cohort's activity and cumulative revenue per customer."""
    return compute_cohort_metrics(read_purchases(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per month and channel, and over the trailing three months."""
    return estimate_active_customers(read_table(spark, data_dir, "pedidos_vendas"))
