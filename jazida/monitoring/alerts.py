"""Match test results to alert rules and group consecutive failures into incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    upper,
    when,
    zeroifnull,
)

from jazida.functions.dates import hours_between
from jazida.functions.text import strip
from jazida.operators.ordered import find_consecutive_runs
from jazida.quality.gates import report_failures
from jazida.quality.results import SKIP, status_to_outcome, extract_test_name
from jazida.quality.rules import ERROR, WARN
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

NO_ALERT = "n/a"


def get_triggered_alerts(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each warning or failing result to its alert, using the last rule defined for the test.

    The rules are a hand-written manifest, well below Spark's auto-broadcast threshold.
    """
    alerts = rules.groupBy("test_name").agg(
        max_by("alert_name", "posicao").alias("alert_name")
    )
    failing = results.filter(status_to_outcome().isin(WARN, ERROR)).withColumn(
        "test_name", extract_test_name()
    )
    return failing.join(alerts, "test_name", "left").select(
        "run_id",
        "unique_id",
        "test_name",
        upper("status").alias("status"),
        coalesce(strip("message"), lit("")).alias("message"),
        coalesce("alert_name", lit(NO_ALERT)).alias("alert_name"),
        (status_to_outcome() == ERROR).alias("blocking"),
    )


def compute_rule_coverage(rules: DataFrame, results: DataFrame) -> DataFrame:
    """For each rule that names a test, report whether the test ever ran and how often it fired."""
    has_fired = status_to_outcome().isin(WARN, ERROR)
    test_stats = (
        results.filter(col("unique_id").startswith("test."))
        .groupBy(extract_test_name().alias("test_name"))
        .agg(
            count("*").alias("results"),
            count_if(has_fired).alias("fired"),
            F.max(when(has_fired, col("run_at"))).alias("last_fired_at"),
        )
    )
    test_rules = rules.filter(col("test_name") != "")
    return test_rules.join(test_stats, "test_name", "left").select(
        "posicao",
        "alert_name",
        "test_name",
        isnotnull("results").alias("test_exists"),
        zeroifnull("results").alias("results"),
        zeroifnull("fired").alias("fired"),
        "last_fired_at",
    )


def find_incidents(results: DataFrame) -> DataFrame:
    """Return each test's error streaks, resolved by the next non-error result. Ignores skips."""
    executed = results.filter(status_to_outcome() != SKIP).select(
        "unique_id", "run_at", "run_id", "status"
    )
    streaks = find_consecutive_runs(
        executed, ["unique_id"], ["run_at", "run_id"], status_to_outcome() == ERROR
    )
    return streaks.select(
        "unique_id",
        col("first.run_id").alias("first_run_id"),
        col("first.run_at").alias("opened_at"),
        col("length").alias("failed_runs"),
        col("after.run_at").alias("resolved_at"),
        hours_between("first.run_at", "after.run_at").alias("hours_open"),
    )


def failing_tests_with_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warning or failing results across all runs with the alerts they trigger."""
    results = read_table(spark, data_dir, "resultados_testes")
    return get_triggered_alerts(results, read_table(spark, data_dir, "regras_alerta"))


def alert_rule_coverage(
    spark: SparkSession, data_dir: str, *, fail_on_error: bool = False
) -> DataFrame:
    """Check that every alert rule references an existing test, and report how often it fired."""
    rules = read_table(spark, data_dir, "regras_alerta")
    coverage = materialize(
        compute_rule_coverage(rules, read_table(spark, data_dir, "resultados_testes"))
    )
    orphaned_count = coverage.filter("NOT test_exists").count()
    report_failures(
        "alert rules that name a missing test", orphaned_count, ERROR, fail_on_error
    )
    return coverage


def quality_incident_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive incidents from the test history to track time to resolution."""
    return find_incidents(read_table(spark, data_dir, "resultados_testes"))
