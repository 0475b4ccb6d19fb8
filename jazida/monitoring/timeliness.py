"""Measure the fraction of time each table met its layer's freshness SLO."""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    try_divide,
    unix_micros,
    unix_seconds,
)

from jazida.clock import NOW
from jazida.functions.dates import (
    HOUR_SECONDS,
    add_hours,
    day_start,
    month_key,
    utc_date,
)
from jazida.functions.text import recode
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table

TIMELINESS = TableSpec("gold", "qualidade", "pontualidade_mensal")

_TABLE_KEY = ("camada", "tabela")
_HOUR_MICROS = HOUR_SECONDS * 1_000_000


def build_freshness_periods(
    files: DataFrame, slo_hours: Mapping[str, int], now: datetime
) -> DataFrame:
    """Split each table's history since its first load into periods, fresh until ``stale_from``.

    A table cannot go stale between two loads in the same clock hour, so loads are pre-aggregated
    by hour. This limits each table to one row per hour, regardless of its file count.
    """
    max_age_hours = recode(col("camada"), slo_hours)
    hourly_loads = (
        files.filter(max_age_hours.isNotNull() & (col("modified_at") < now))
        .groupBy(*_TABLE_KEY, floor(unix_seconds("modified_at") / HOUR_SECONDS))
        .agg(
            F.min("modified_at").alias("start"), F.max("modified_at").alias("last_load")
        )
    )
    next_start = lead("start").over(Window.partitionBy(*_TABLE_KEY).orderBy("start"))
    end = coalesce(next_start, lit(now)).alias("end")
    stale_from = add_hours("last_load", max_age_hours).alias("stale_from")
    return hourly_loads.select(*_TABLE_KEY, "start", stale_from, end)


def compute_monthly_slo_attainment(periods: DataFrame, target: float) -> DataFrame:
    """Compare each table's monthly stale time with the error budget implied by ``target``."""
    first_month, last_month = (
        trunc(utc_date(name), "month") for name in ("start", "end")
    )
    month_offset = explode(
        sequence(lit(0), months_between(last_month, first_month).cast("int"))
    )
    month = add_months(first_month, "later")

    def overlap_micros(start_col: str) -> Column:
        month_start = day_start(month)
        month_end = day_start(add_months(month, 1))
        duration = unix_micros(least("end", month_end)) - unix_micros(
            greatest(start_col, month_start)
        )
        return greatest(duration, lit(0))

    observed = F.sum(overlap_micros("start"))
    stale = F.sum(overlap_micros("stale_from"))
    error_budget = observed * (1 - Decimal(str(target)))
    return (
        periods.withColumn("later", month_offset)
        .filter(overlap_micros("start") > 0)
        .groupBy(*_TABLE_KEY, month_key(month).alias("ano_mes"))
        .agg(
            (observed / _HOUR_MICROS).alias("observed_hours"),
            (stale / _HOUR_MICROS).alias("stale_hours"),
            (F.max(overlap_micros("stale_from")) / _HOUR_MICROS).alias(
                "longest_stale_hours"
            ),
            ((observed - stale) / observed).alias("attainment"),
            try_divide(stale, error_budget.cast("double")).alias("budget_used"),
            (stale <= error_budget).alias("met"),
        )
    )


def sla_error_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = NOW,
    bronze_hours: int = 1,
    silver_hours: int = 4,
    gold_hours: int = 24,
    target: float = 0.995,
) -> DataFrame:
    """Store each table's monthly freshness SLO attainment and error budget usage."""
    slo_hours = {"bronze": bronze_hours, "silver": silver_hours, "gold": gold_hours}
    periods = build_freshness_periods(
        read_table(spark, data_dir, "arquivos_lake"), slo_hours, now
    )
    return Lakehouse(spark, output_dir).store(
        TIMELINESS, compute_monthly_slo_attainment(periods, target)
    )
