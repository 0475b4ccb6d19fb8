"""Revenue reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    grouping_id,
    isnotnull,
    row_number,
    stddev,
    try_divide,
    unix_date,
    when,
)

from jazida.domain import SALE_STATUSES
from jazida.functions.money import finite_or_zero, sum_money
from jazida.functions.text import recode
from jazida.plans.gold import GOLD_KEY, read_gold, revenue_by
from jazida.plans.silver import read_current_orders
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.raw import read_table

TOP_ROWS = 10

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
OUTLIER_Z_SCORE = 3.0

# Dashboard aggregation levels, keyed by the grouping id of a cube over month and channel.
_GROUPING_LEVELS = {0: "month_channel", 1: "month", 2: "channel", 3: "total"}

_RETURN_FLAG = "R"


def get_top_revenue(gold: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the top gold rows by latest month, then highest net revenue, numbered from 1."""
    sort_cols = [
        desc_nulls_last("ano_mes"),
        desc_nulls_last("receita_liquida"),
        asc_nulls_last("canal_venda"),
        asc_nulls_last("cliente_sk"),
    ]
    # Limit first: each task keeps only its top rows, so the unpartitioned window stays small.
    top_rows = gold.orderBy(*sort_cols).limit(limit)
    position = row_number().over(Window.orderBy(*sort_cols)).alias("position")
    return top_rows.select(position, *GOLD_KEY, "receita_liquida", "qtd_pedidos")


def compute_dashboard_totals(orders: DataFrame) -> DataFrame:
    """Compute revenue and exact customer counts by month and channel, with subtotals and total."""
    per_customer = revenue_by(orders, "ano_mes", "canal_venda", "cliente_id")
    measures = {
        "receita_bruta": sum_money("receita_bruta"),
        "receita_liquida": sum_money("receita_liquida"),
        "qtd_pedidos": F.sum("qtd_pedidos"),
        "customers": count_distinct("cliente_id"),
    }
    totals = per_customer.cube("ano_mes", "canal_venda").agg(
        recode(grouping_id(), _GROUPING_LEVELS).alias("level"),
        *(value.alias(name) for name, value in measures.items()),
    )
    return totals.select("level", "ano_mes", "canal_venda", *measures)


def detect_revenue_outliers(
    orders: DataFrame, z_limit: float = OUTLIER_Z_SCORE
) -> DataFrame:
    """Flag outliers in each channel's daily gross revenue by z-score against the prior four weeks.

    The window runs over daily totals, so it holds at most one row per calendar day.
    """
    daily = (
        orders.filter(col("status").isin(*SALE_STATUSES) & isnotnull("data_pedido"))
        .groupBy("canal_venda", "data_pedido")
        .agg(sum_money("valor_total").alias("receita_bruta"))
    )
    window = Window.partitionBy("canal_venda").orderBy(unix_date("data_pedido"))
    baseline = window.rangeBetween(-BASELINE_DAYS, -1)
    revenue = col("receita_bruta")
    days = count("*").over(baseline)
    has_variance = F.min(revenue).over(baseline) < F.max(revenue).over(baseline)
    amount = revenue.cast("double")
    z_score = try_divide(
        amount - avg(amount).over(baseline), stddev(amount).over(baseline)
    )
    scored = daily.withColumns(
        {
            "baseline_days": days,
            "z_score": when((days >= MIN_BASELINE_DAYS) & has_variance, z_score),
        }
    )
    return scored.withColumn(
        "is_outlier", (F.abs("z_score") > z_limit).eqNullSafe(True)
    )


def compute_glossary_net_revenue(invoice_lines: DataFrame) -> DataFrame:
    """Compute net revenue per ship date: invoiced amount minus returns, discounts and taxes."""
    price, discount, tax = map(
        finite_or_zero, ("l_extendedprice", "l_discount", "l_tax")
    )
    is_returned = col("l_returnflag") == _RETURN_FLAG
    net_of_returns = when(is_returned, 0.0).otherwise(price)
    daily = invoice_lines.groupBy(col("l_shipdate").cast("date").alias("dia")).agg(
        F.sum(price).alias("faturamento"),
        F.sum(when(is_returned, price).otherwise(0.0)).alias("devolucoes"),
        F.sum(net_of_returns * discount).alias("descontos"),
        F.sum(net_of_returns * (1 - discount) * tax).alias("impostos"),
    )
    net_revenue = expr("faturamento - devolucoes - descontos - impostos")
    return daily.withColumn("receita_liquida", net_revenue)


def gold_top_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    limit: int = TOP_ROWS
) -> DataFrame:
    """Return the gold rows with the highest net revenue, latest month first."""
    return get_top_revenue(read_gold(Lakehouse(spark, output_dir), data_dir), limit)


def revenue_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the revenue dashboard at every grouping level of month and channel."""
    return compute_dashboard_totals(read_current_orders(spark, data_dir))


def daily_revenue_outliers(
    spark: SparkSession, data_dir: str, *, z_limit: float = OUTLIER_Z_SCORE
) -> DataFrame:
    """Flag the days on which a channel's gross revenue deviates sharply from its baseline."""
    return detect_revenue_outliers(read_current_orders(spark, data_dir), z_limit)


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net revenue from invoice lines, as defined in the finance glossary."""
    return compute_glossary_net_revenue(read_table(spark, data_dir, "lineitem"))
