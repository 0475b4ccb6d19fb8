"""Persisted test result history, used by alerts and the health report."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    lower,
    substring_index,
    unix_micros,
    when,
)

from jazida.functions.text import recode
from jazida.operators.frames import union_all
from jazida.quality.rules import ERROR, PASS, WARN
from jazida.sources.lakehouse import Lakehouse, TableSpec

TEST_RESULTS = TableSpec("gold", "qualidade", "resultados_testes")

SKIP = "SKIP"
OUTCOMES = (PASS, WARN, ERROR, SKIP)

# Maps build tool statuses to outcomes; any other status counts as skipped.
_STATUS_OUTCOMES = {
    "pass": PASS,
    "success": PASS,
    "warn": WARN,
    "error": ERROR,
    "fail": ERROR,
}


def status_to_outcome(status: Column | str = "status") -> Column:
    """Map a result's status to one of ``OUTCOMES``, ignoring case."""
    return coalesce(recode(lower(status), _STATUS_OUTCOMES), lit(SKIP))


def extract_test_name(unique_id: Column | str = "unique_id") -> Column:
    """Return the last segment of a dot-separated id, which alert rules use as the test name."""
    return substring_index(unique_id, ".", -1)


def record_run(lake: Lakehouse, *model_results: DataFrame) -> DataFrame:
    """Append the results of ``run_rules`` to the history as one run and return the stored rows."""
    run_at = lit(datetime.now(UTC))
    results = union_all(model_results)
    failures = col("failures")
    history = lake.table(TEST_RESULTS)
    history.append(
        results.hint("rebalance").select(
            unix_micros(run_at).alias("run_id"),
            concat_ws(".", lit("test"), "model", "test_name").alias("unique_id"),
            "status",
            when(failures > 0, format_string("%d failing", failures)).alias("message"),
            run_at.alias("run_at"),
            "model",
            "test_name",
            "rule",
            "column_name",
            "failures",
        )
    )
    return history.read().filter(col("run_id") == unix_micros(run_at))
