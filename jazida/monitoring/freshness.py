"""Freshness gate that checks whether bronze tables are still receiving data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit

from jazida.clock import NOW
from jazida.functions.dates import hours_between
from jazida.functions.labels import first_matching_label
from jazida.operators.frames import union_all
from jazida.quality.gates import report_failures
from jazida.quality.rules import ERROR, WARN
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

MONITORED_SOURCES = ("pedidos_vendas", "clientes_cadastro")
WARN_HOURS = 24.0
ERROR_HOURS = 48.0
FRESH = "OK"


def get_live_bronze_files(files: DataFrame) -> DataFrame:
    """Return the bronze files not superseded by a newer table version."""
    return files.filter((col("camada") == "bronze") & isnull("replaced_at"))


def check_freshness(
    files: DataFrame,
    expected_tables: DataFrame,
    now: datetime,
    warn_hours: float = WARN_HOURS,
    error_hours: float = ERROR_HOURS,
) -> DataFrame:
    """Assign each bronze table a freshness status based on the age of its newest file.

    The ``tabela`` column of ``expected_tables`` lists the tables that must have files.
    """
    table_stats = (
        union_all(
            [
                get_live_bronze_files(files).select("tabela", "modified_at"),
                expected_tables,
            ]
        )
        .groupBy("tabela")
        .agg(
            count("modified_at").alias("file_count"),
            F.max("modified_at").alias("newest_file_at"),
        )
    )
    age = hours_between("newest_file_at", lit(now))
    status = first_matching_label(
        {ERROR: age.isNull() | (age > error_hours), WARN: age > warn_hours}, FRESH
    )
    return table_stats.withColumns({"age_hours": age, "status": status})


def bronze_freshness_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    warn_hours: float = WARN_HOURS,
    error_hours: float = ERROR_HOURS,
    fail_on_error: bool = False,
) -> DataFrame:
    """Check the freshness of every bronze table that has files or a freshness alert rule."""
    rules = read_table(spark, data_dir, "regras_alerta")
    expected_tables = rules.select(explode("sources").alias("tabela")).dropna()
    files = read_table(spark, data_dir, "arquivos_lake")
    freshness = materialize(
        check_freshness(files, expected_tables, now, warn_hours, error_hours)
    )
    status = col("status")
    warn_count, error_count = freshness.agg(
        count_if(status == WARN), count_if(status == ERROR)
    ).first()
    report_failures("bronze tables that are getting old", warn_count, WARN)
    report_failures(
        "bronze tables that are stale or empty", error_count, ERROR, fail_on_error
    )
    return freshness
