"""Health report for the latest pipeline run."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, format_string, lit, struct

from jazida.clock import RUN_DATE
from jazida.functions.dates import format_utc_timestamp
from jazida.functions.text import recode
from jazida.monitoring.alerts import NO_ALERT, get_triggered_alerts
from jazida.monitoring.freshness import MONITORED_SOURCES, get_live_bronze_files
from jazida.operators.frames import (
    explode_structs,
    create_literal_df,
    make_struct,
    union_all,
)
from jazida.plans.daily_batch import SOURCES, run_batch
from jazida.plans.gold import GOLD_REVENUE, filter_revenue_orders
from jazida.plans.silver import read_current_orders
from jazida.quality.gates import report_failures
from jazida.quality.results import OUTCOMES, status_to_outcome
from jazida.quality.rules import ERROR, PASS
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.raw import list_raw_files, read_table
from jazida.sources.workspace import materialize

log = logging.getLogger(__name__)

# Alert rules for the daily batch's tests, formatted as ``test=alert``.
BATCH_ALERTS = (
    "assert_gold_recency=gold_recency_lag",
    "assert_late_data_covered=late_data_gap",
    "assert_revenue_not_negative=revenue_negative",
)

_HEADINGS = {
    "counts": "Results of the latest run",
    "failing": "Tests that warn or fail, with their alerts",
    "gold": "Latest month in gold",
    "bronze": "Newest bronze files (UTC)",
}


def get_latest_run(results: DataFrame) -> DataFrame:
    """Return the results of the most recently started run."""
    run_id = results.select(F.max(struct("run_at", "run_id"))["run_id"]).scalar()
    return results.filter(col("run_id") == run_id)


def build_health_report(
    results: DataFrame, rules: DataFrame, gold: DataFrame, files: DataFrame
) -> DataFrame:
    """Build the report as ``(section, item, value)`` rows. ``gold`` only needs ``ano_mes``."""
    latest_run = get_latest_run(results)

    def count_outcome(name: str) -> Column:
        return make_struct(
            item=name, value=count_if(status_to_outcome() == name).cast("string")
        )

    latest_month = coalesce(F.max("ano_mes"), lit("unknown"))
    sections = {
        "counts": latest_run.agg(explode_structs(map(count_outcome, OUTCOMES))),
        "failing": get_triggered_alerts(latest_run, rules).select(
            "unique_id", "alert_name"
        ),
        "gold": gold.agg(lit("max_ano_mes"), latest_month),
        "bronze": get_live_bronze_files(files)
        .groupBy("tabela")
        .agg(format_utc_timestamp(F.max("modified_at"))),
    }
    return union_all(
        section_df.toDF("item", "value").select(lit(section).alias("section"), "*")
        for section, section_df in sections.items()
    )


def write_report(report: DataFrame, folder: str) -> None:
    """Write the report as Markdown text into a new folder."""
    headings = create_literal_df(
        report.sparkSession,
        (
            make_struct(section=section, line=f"\n## {title}\n")
            for section, title in _HEADINGS.items()
        ),
    )
    entries = report.withColumn("line", format_string("- %s: %s", "item", "value"))
    section_order = recode(
        col("section"), {section: i for i, section in enumerate(_HEADINGS)}
    )
    union_all([headings, entries]).orderBy(section_order, "item").select(
        "line"
    ).write.text(folder)


def publish_report(
    lake: Lakehouse, report: DataFrame, fail_on_error: bool = False
) -> DataFrame:
    """Write the report under ``<root>/reports`` and pass its error count to the quality gate."""
    report = materialize(report)
    folder = lake.delivery_folder("reports", "health")
    write_report(report, folder)
    log.info("health report written to %s", folder)
    errors = (
        report.filter((col("section") == "counts") & (col("item") == ERROR))
        .first()
        .value
    )
    report_failures("errors in the latest run", int(errors), ERROR, fail_on_error)
    return report


def health_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Report on the latest run: result counts, failing tests, gold recency and bronze freshness."""
    report = build_health_report(
        results=read_table(spark, data_dir, "resultados_testes"),
        rules=read_table(spark, data_dir, "regras_alerta"),
        gold=filter_revenue_orders(read_current_orders(spark, data_dir)),
        files=read_table(spark, data_dir, "arquivos_lake"),
    )
    return publish_report(Lakehouse(spark, output_dir), report, fail_on_error)


def batch_health_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    alerts: tuple[str, ...] = BATCH_ALERTS,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the daily batch and return its data test results with the alerts they trigger.

    The written report also includes the load timestamp and freshness checks.
    """
    lake = Lakehouse(spark, output_dir)
    models, results = run_batch(lake, data_dir, run_date)
    alert = recode(col("test_name"), dict(pair.split("=") for pair in alerts)).cast(
        "string"
    )
    rules = results.select(
        "test_name", alert.alias("alert_name"), lit(0).alias("posicao")
    )
    files = list_raw_files(spark, data_dir, MONITORED_SOURCES)
    report = build_health_report(results, rules, models[GOLD_REVENUE.name], files)
    publish_report(lake, report, fail_on_error)
    is_data_test = (col("model") != SOURCES) & ~col("column_name").rlike("(^|,)_")
    return results.filter(is_data_test).select(
        "test_name",
        "failures",
        "status",
        coalesce(alert, lit(NO_ALERT)).alias("alert_name"),
        (alert.isNotNull() & (col("status") != PASS)).alias("fired"),
    )
