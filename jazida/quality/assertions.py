"""Business rules that span columns or tables. Each is a query that returns the failing rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from jazida.clock import RUN_DATE
from jazida.operators.frames import union_all
from jazida.plans.gold import (
    GOLD_KEY,
    GOLD_REVENUE,
    WATERMARK_MONTHS,
    read_gold,
    filter_revenue_orders,
    get_watermark,
)
from jazida.plans.silver import read_silver
from jazida.plans.staging import read_orders
from jazida.quality.gates import report_failures
from jazida.quality.rules import ERROR, PASS, WARN
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.workspace import materialize


def find_future_orders(orders: DataFrame, today: date) -> DataFrame:
    """Find orders whose current version is dated after ``today``.

    The current version has the latest order date, so the filter can be pushed down to the scan.
    """
    future_dated = orders.filter(col("data_pedido") > today)
    latest = future_dated.groupBy("pedido_id").agg(
        F.max("data_pedido").alias("data_pedido")
    )
    return latest.withColumns(
        {"today": lit(today), "days_ahead": datediff("data_pedido", lit(today))}
    )


def find_negative_revenue(gold: DataFrame) -> DataFrame:
    """Find gold rows where cancellations and returns exceed sales."""
    return gold.filter("receita_liquida < 0").select(*GOLD_KEY, "receita_liquida")


def check_gold_recency(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return one row with each table's latest revenue month; status is ``ERROR`` if gold lags."""
    silver_month = filter_revenue_orders(silver).agg(
        F.max("ano_mes").alias("silver_ano_mes")
    )
    months = union_all([silver_month, gold.agg(F.max("ano_mes").alias("gold_ano_mes"))])
    latest = months.agg(*(F.max(name).alias(name) for name in months.columns))
    is_lagging = col("gold_ano_mes") < col("silver_ano_mes")
    return latest.withColumn("status", when(is_lagging, ERROR).otherwise(PASS))


def find_keys_missing_in_gold(
    silver: DataFrame, gold: DataFrame, months: int = WATERMARK_MONTHS
) -> DataFrame:
    """Find silver keys missing in gold from its watermark onwards. Null customers never match."""
    recent = filter_revenue_orders(silver).filter(
        col("ano_mes") >= get_watermark(gold, months).scalar()
    )
    return recent.select(*GOLD_KEY).distinct().join(gold, list(GOLD_KEY), "anti")


def check_late_data(
    silver: DataFrame,
    gold: DataFrame,
    months: int = WATERMARK_MONTHS,
    fail_on_error: bool = False,
) -> DataFrame:
    """Report the keys missing in gold as errors, and return them."""
    gold_keys = materialize(gold.select(*GOLD_KEY))
    missing = materialize(find_keys_missing_in_gold(silver, gold_keys, months))
    report_failures(
        "recent silver keys missing in gold", missing.count(), ERROR, fail_on_error
    )
    return missing


def future_orders(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """List the silver orders dated after the run date."""
    return find_future_orders(read_orders(spark, data_dir), run_date)


def negative_net_revenue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List the gold rows with negative net revenue. They trigger a warning but never fail a run."""
    negative = materialize(
        find_negative_revenue(read_gold(Lakehouse(spark, output_dir), data_dir))
    )
    report_failures("gold rows with negative net revenue", negative.count(), WARN)
    return negative


def gold_recency_check(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Check that the gold table is up to date with the latest month in silver."""
    lake = Lakehouse(spark, output_dir)
    return check_gold_recency(
        read_silver(lake, data_dir), lake.table(GOLD_REVENUE).read()
    )


def late_data_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    months: int = WATERMARK_MONTHS,
    fail_on_error: bool = False,
) -> DataFrame:
    """List the recent silver keys missing from the gold table and report them as errors."""
    lake = Lakehouse(spark, output_dir)
    gold = lake.table(GOLD_REVENUE).read()
    return check_late_data(read_silver(lake, data_dir), gold, months, fail_on_error)
