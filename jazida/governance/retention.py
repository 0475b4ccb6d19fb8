"""Archive rows that are past their layer's retention period.

Rows are always written to the archive before being deleted from the source table, and archive
writes are idempotent. An interrupted or repeated job therefore never loses or duplicates rows.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from jazida.clock import NOW, RUN_DATE
from jazida.operators.frames import union_all
from jazida.plans.bronze import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    ARCHIVE_CUTOFF_PROPERTY,
    get_archive_cutoff,
    is_loaded_since,
    open_bronze,
)
from jazida.plans.gold import GOLD_KEY, GOLD_REVENUE
from jazida.plans.silver import ORDER_KEY, SILVER_ORDERS
from jazida.session import run_in_parallel
from jazida.sources.lakehouse import Lakehouse, TableSpec

BRONZE_RETENTION_DAYS = 90
SILVER_RETENTION_DAYS = 730
GOLD_RETENTION_DAYS = 1_825


def archive_bronze(lake: Lakehouse, spec: TableSpec, cutoff: date) -> None:
    """Move a bronze table's partitions with a load date before ``cutoff`` to its archive."""
    table = lake.table(spec)
    archive = lake.table(spec.archive)
    previous_cutoff = get_archive_cutoff(table)
    if previous_cutoff and cutoff <= previous_cutoff:
        return
    is_expired = col("load_date") < cutoff
    # Archived rows on or after the previous cutoff come from an interrupted run, so overwrite them.
    overwrite_condition = (
        is_loaded_since(previous_cutoff) if previous_cutoff else lit(True)
    )
    archive.replace_where(overwrite_condition, table.read().filter(is_expired))
    table.delete_where(
        is_expired, {ARCHIVE_CUTOFF_PROPERTY: cutoff.isoformat()}, by_folder=True
    )


def archive_by_key(
    lake: Lakehouse, spec: TableSpec, keys: Sequence[str], is_expired: Column
) -> None:
    """Upsert expired rows into the archive by key, then delete them from the source table."""
    table = lake.table(spec)
    lake.table(spec.archive).merge(table.read().filter(is_expired), keys)
    table.delete_where(is_expired, by_folder=True)


def count_rows_by_partition(lake: Lakehouse, spec: TableSpec) -> DataFrame:
    """Count a table's retained and archived rows per month partition."""
    retained = lake.table(spec).read().withColumn("is_kept", lit(True))
    by_month = union_all([retained, lake.table(spec.archive).read()]).groupBy(
        spec.partition_by[0]
    )
    return by_month.agg(
        count("is_kept").alias("kept_rows"),
        count_if(isnull("is_kept")).alias("archived_rows"),
    )


def bronze_retention_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = NOW,
    retention_days: int = BRONZE_RETENTION_DAYS,
) -> DataFrame:
    """Archive fully expired bronze load dates and return retained and archived row counts."""
    lake = Lakehouse(spark, output_dir)
    cutoff = now.astimezone(UTC).date() - timedelta(days=retention_days)

    def apply_retention(spec: TableSpec) -> DataFrame:
        open_bronze(lake, spec, data_dir)
        archive_bronze(lake, spec, cutoff)
        return count_rows_by_partition(lake, spec).select(
            lit(spec.name).alias("table_name"), "*"
        )

    specs = (BRONZE_ORDERS, BRONZE_CUSTOMERS)
    return union_all(
        run_in_parallel(spark, [partial(apply_retention, spec) for spec in specs])
    )


def long_term_retention(
    spark: SparkSession,
    *,
    output_dir: str,
    run_date: date = RUN_DATE,
    silver_days: int = SILVER_RETENTION_DAYS,
    gold_days: int = GOLD_RETENTION_DAYS,
) -> DataFrame:
    """Archive expired silver orders and gold months and return retained and archived row counts.

    Expiry is based on the order date in silver and month end in gold. Undated rows are retained.
    """
    lake = Lakehouse(spark, output_dir)
    month = col("ano_mes")
    silver_cutoff, gold_cutoff = (
        run_date - timedelta(days=days) for days in (silver_days, gold_days)
    )
    is_expired_order = (month <= f"{silver_cutoff:%Y-%m}") & (
        col("data_pedido") < silver_cutoff
    )
    retention_rules = {
        SILVER_ORDERS: (ORDER_KEY, is_expired_order),
        GOLD_REVENUE: (GOLD_KEY, month < f"{gold_cutoff:%Y-%m}"),
    }

    def apply_retention(spec: TableSpec) -> DataFrame:
        archive_by_key(lake, spec, *retention_rules[spec])
        labels = lit(run_date).alias("run_date"), lit(spec.layer).alias("layer")
        return count_rows_by_partition(lake, spec).select(*labels, "*")

    return union_all(
        run_in_parallel(
            spark, [partial(apply_retention, spec) for spec in retention_rules]
        )
    )
