"""The daily batch: build every model, test it, and check that bronze is fresh.

Every step commits atomically and is idempotent, so an interrupted run can safely be restarted.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
)

from jazida.clock import RUN_DATE, utc_midnight
from jazida.monitoring.freshness import FRESH, MONITORED_SOURCES, check_freshness
from jazida.operators.frames import create_literal_df, make_struct, union_all
from jazida.plans.customer_history import CUSTOMER_HISTORY, apply_extracts
from jazida.plans.gold import GOLD_REVENUE, load_gold
from jazida.plans.seeds import PRICE_LIST, read_price_list
from jazida.plans.silver import SILVER_ORDERS, load_silver, with_archived_orders
from jazida.plans.staging import (
    STAGED_CUSTOMERS,
    STAGED_ORDERS,
    mask_customers,
    publish_staging,
    read_orders,
    read_register,
)
from jazida.quality import suites
from jazida.quality.gates import report_failures
from jazida.quality.results import record_run
from jazida.quality.rules import ERROR, PASS, WARN, not_null, run_rules
from jazida.session import run_in_parallel
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import list_raw_files

BATCH_RUNS = TableSpec("gold", "qualidade", "execucoes")

# Placeholder model name for source freshness results.
SOURCES = "sources"

_STORED_MODELS = (PRICE_LIST, SILVER_ORDERS, CUSTOMER_HISTORY, GOLD_REVENUE)
_LAYERS = {
    STAGED_ORDERS.name: "bronze",
    STAGED_CUSTOMERS.name: "bronze",
    PRICE_LIST.name: "seed",
    SILVER_ORDERS.name: "silver",
    CUSTOMER_HISTORY.name: "silver",
    GOLD_REVENUE.name: "gold",
}

Models = dict[str, DataFrame]


def build_models(
    lake: Lakehouse, data_dir: str, run_date: date, full_refresh: bool
) -> Models:
    """Build the models in dependency order and return them by name.

    A full refresh rebuilds silver and gold. It preserves the customer history, since past versions
    cannot be restored from the latest extract.
    """
    spark = lake.spark
    orders = read_orders(spark, data_dir)
    # Default a missing extract date to the run date.
    customers = mask_customers(read_register(spark, data_dir, lake.root)).withColumn(
        "data_extracao", coalesce("data_extracao", lit(run_date))
    )
    tables = [lake.table(spec) for spec in _STORED_MODELS]
    price_list, silver, history, gold = tables

    def load_orders() -> None:
        load_silver(silver, orders, run_date, full_refresh=full_refresh)
        load_gold(
            gold, with_archived_orders(lake, silver.read()), full_refresh=full_refresh
        )

    load_prices = partial(
        price_list.replace, read_price_list(spark, data_dir).replace("", None)
    )
    run_in_parallel(
        spark, [load_orders, partial(apply_extracts, history, customers), load_prices]
    )
    return {
        STAGED_ORDERS.name: publish_staging(STAGED_ORDERS, orders),
        STAGED_CUSTOMERS.name: publish_staging(STAGED_CUSTOMERS, customers),
        **{spec.name: table.read() for spec, table in zip(_STORED_MODELS, tables)},
    }


def check_models(
    models: Models, raw_customers: DataFrame, run_date: date
) -> list[DataFrame]:
    """Run all declared tests plus the load timestamp checks, and return the results.

    Customer tests run on the raw records so that erasures do not cause failures.
    """
    orders = models[STAGED_ORDERS.name]
    silver = models[SILVER_ORDERS.name]
    coverage_rules = suites.gold_coverage_rules(silver)
    return [
        run_rules(
            orders,
            [*suites.staged_order_rules(raw_customers), *not_null("_ingested_at")],
            "orders",
        ),
        run_rules(raw_customers, suites.staged_customer_rules(), "customers"),
        run_rules(
            models[STAGED_CUSTOMERS.name],
            [suites.cpf_masked_rule(), *not_null("_ingested_at")],
            "customers",
        ),
        run_rules(models[PRICE_LIST.name], suites.price_list_rules(), "seed"),
        run_rules(silver, suites.silver_rules(run_date, with_load_time=True), "silver"),
        run_rules(
            models[GOLD_REVENUE.name], [*suites.gold_rules(), *coverage_rules], "gold"
        ),
    ]


def check_sources(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Check raw file freshness as of the end of the run date and return it as test results."""
    freshness = check_freshness(
        list_raw_files(spark, data_dir, MONITORED_SOURCES),
        create_literal_df(
            spark, (make_struct(tabela=name) for name in MONITORED_SOURCES)
        ),
        now=utc_midnight(run_date + timedelta(days=1)),
    )
    is_fresh = col("status") == FRESH
    return freshness.select(
        lit(SOURCES).alias("model"),
        format_string("freshness_%s", "tabela").alias("test_name"),
        lit("freshness").alias("rule"),
        col("tabela").alias("column_name"),
        (~is_fresh).cast("bigint").alias("failures"),
        when(is_fresh, PASS).otherwise(col("status")).alias("status"),
    )


def finalize_run(
    lake: Lakehouse, results: DataFrame, run_date: date, fail_on_error: bool
) -> None:
    """Record the run, marking it failed if any result is an error. Warnings are only reported."""
    error_count = count_if(col("status") == ERROR)
    summary = results.agg(
        F.max("run_id").alias("run_id"),
        lit(run_date).alias("run_date"),
        count_if(col("status") == WARN).alias("warnings"),
        error_count.alias("errors"),
        (error_count > 0).alias("failed"),
    )
    lake.table(BATCH_RUNS).append(summary)
    counts = summary.first()
    report_failures("tests that warn", counts.warnings, WARN)
    report_failures("tests that fail", counts.errors, ERROR, fail_on_error)


def run_batch(
    lake: Lakehouse,
    data_dir: str,
    run_date: date,
    full_refresh: bool = False,
    fail_on_error: bool = False,
) -> tuple[Models, DataFrame]:
    """Build and test the models, and return them with the stored test results."""
    models = build_models(lake, data_dir, run_date, full_refresh)
    model_results = check_models(models, read_register(lake.spark, data_dir), run_date)
    results = record_run(
        lake, *model_results, check_sources(lake.spark, data_dir, run_date)
    )
    finalize_run(lake, results, run_date, fail_on_error)
    return models, results


def daily_batch_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    full_refresh: bool = False,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the daily batch from raw files to gold, test it, and count the rows of each table.

    All test and freshness results are recorded before any failure is raised.
    """
    lake = Lakehouse(spark, output_dir)
    models, _ = run_batch(lake, data_dir, run_date, full_refresh, fail_on_error)
    return union_all(
        models[name].agg(
            lit(name).alias("table_name"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
        )
        for name, layer in _LAYERS.items()
    )
