"""Daily lakehouse operations: load, merge, erase and archive.

Every step resumes from the stored tables and is idempotent, so an interrupted run can safely be
restarted.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from jazida.clock import RUN_DATE, utc_midnight
from jazida.governance.erasure import apply_erasure_requests
from jazida.governance.personal_data import get_personal_columns
from jazida.governance.retention import BRONZE_RETENTION_DAYS, archive_bronze
from jazida.governance.subject_requests import REQUESTS
from jazida.operators.frames import union_all
from jazida.operators.ranges import any_of
from jazida.plans.bronze import BRONZE_CUSTOMERS, BRONZE_ORDERS, load_bronze
from jazida.plans.gold import GOLD_REVENUE, load_gold
from jazida.plans.silver import SILVER_ORDERS, load_silver, with_archived_orders
from jazida.plans.staging import typed_orders
from jazida.session import run_in_parallel
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

_REPORTED_TABLES = {
    "orders_bronze": BRONZE_ORDERS,
    "orders_archive": BRONZE_ORDERS.archive,
    "customers_bronze": BRONZE_CUSTOMERS,
    "customers_archive": BRONZE_CUSTOMERS.archive,
    "orders_silver": SILVER_ORDERS,
    "revenue_gold": GOLD_REVENUE,
}


def run_daily_pipeline(
    lake: Lakehouse, data_dir: str, run_date: date, fail_on_error: bool
) -> DataFrame:
    """Process all data received by the end of ``run_date`` and return row counts per table."""
    read_raw = partial(read_table, lake.spark, data_dir)
    next_day = run_date + timedelta(days=1)
    orders = read_raw(BRONZE_ORDERS.name).filter(
        col("extraido_em") < utc_midnight(next_day)
    )
    customers = read_raw(BRONZE_CUSTOMERS.name).filter(col("data_extracao") <= run_date)

    def update_bronze(spec: TableSpec, df: DataFrame) -> None:
        if not lake.table(spec).exists():
            load_bronze(lake, spec, df.filter(lit(False)))
        # Apply retention first so that incoming expired rows go straight to the archive.
        archive_bronze(lake, spec, run_date - timedelta(days=BRONZE_RETENTION_DAYS))
        load_bronze(lake, spec, df)

    def merge_models() -> None:
        silver = lake.table(SILVER_ORDERS)
        load_silver(silver, typed_orders(orders), run_date)
        load_gold(lake.table(GOLD_REVENUE), with_archived_orders(lake, silver.read()))

    loads = {BRONZE_ORDERS: orders, BRONZE_CUSTOMERS: customers}
    run_in_parallel(
        lake.spark,
        [merge_models, *(partial(update_bronze, *args) for args in loads.items())],
    )
    requests = read_raw(REQUESTS).filter(col("recebida_em") <= run_date)
    apply_erasure_requests(lake, data_dir, requests, fail_on_error)
    return materialize(
        count_table_rows(lake).select(lit(run_date).alias("run_date"), "*")
    )


def count_table_rows(lake: Lakehouse) -> DataFrame:
    """Count total rows and rows with personal data (name, CPF or email) in each main table."""
    tables = {name: lake.table(spec).read() for name, spec in _REPORTED_TABLES.items()}
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(any_of(map(isnotnull, get_personal_columns(df)))).alias(
                "personal_rows"
            ),
        )
        for name, df in tables.items()
    )


def daily_operations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    run_date: date = RUN_DATE,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the pipeline for one day: load bronze, merge silver and gold, erase and archive."""
    return run_daily_pipeline(
        Lakehouse(spark, output_dir), data_dir, run_date, fail_on_error
    )


def daily_operations_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    days: int = 3,
) -> DataFrame:
    """Run the pipeline for the last ``days`` days in order and return row counts after each run."""
    lake = Lakehouse(spark, output_dir)
    dates = (run_date - timedelta(days=offset) for offset in reversed(range(days)))
    return union_all(
        run_daily_pipeline(lake, data_dir, day, fail_on_error=False) for day in dates
    )
