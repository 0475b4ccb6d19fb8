"""Read-only compaction, expiry and storage tiering plans based on the file inventory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    regexp_extract,
    when,
)

from jazida.clock import NOW
from jazida.domain import TIME_TRAVEL_DAYS
from jazida.functions.dates import add_hours
from jazida.functions.text import recode
from jazida.sources.raw import read_table

TARGET_FILE_BYTES = 128 * 1024 * 1024

# (layer, minimum file age in days, tier). The first match applies, so list each layer oldest first.
STORAGE_TIERS = (
    ("bronze", 90, "GLACIER_IR"),
    ("bronze", 30, "STANDARD_IA"),
    ("silver", 730, "PAST_RETENTION"),
    ("gold", 1825, "PAST_RETENTION"),
)
DEFAULT_TIER = "STANDARD"


def find_compaction_candidates(
    files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the folders whose live files would fit into fewer files of the target size."""
    folder = regexp_extract("caminho", r"(?s)\A(.*)/", 1)
    total_bytes = F.sum("size_bytes")
    files_needed = call_function(
        "div", total_bytes + (target_bytes - 1), lit(target_bytes)
    )
    return (
        files.filter(isnull("replaced_at"))
        .groupBy(folder.alias("folder"))
        .agg(
            count("*").alias("file_count"),
            total_bytes.alias("total_bytes"),
            count_if(col("size_bytes") < target_bytes).alias("small_files"),
            greatest(files_needed, lit(1)).alias("target_files"),
        )
        .filter("target_files < file_count")
    )


def find_expired_versions(
    files: DataFrame, now: datetime, retention_days: Mapping[str, int]
) -> DataFrame:
    """Return the superseded files past their layer's time-travel retention period."""
    expired_at = add_hours(
        "replaced_at", recode(col("camada"), retention_days) * 24
    ).alias("expired_at")
    with_expiry = files.select("caminho", "camada", "tabela", "size_bytes", expired_at)
    return with_expiry.filter(col("expired_at") < now)


def summarize_storage_tiers(files: DataFrame, now: datetime) -> DataFrame:
    """Aggregate live file counts and bytes by table and age-based storage tier."""
    tier_cases = [
        when(
            (col("camada") == layer) & (add_hours("modified_at", days * 24) <= now),
            tier,
        )
        for layer, days, tier in STORAGE_TIERS
    ]
    return (
        files.filter(isnull("replaced_at"))
        .groupBy(
            "camada", "tabela", coalesce(*tier_cases, lit(DEFAULT_TIER)).alias("tier")
        )
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("modified_at").alias("oldest_at"),
        )
    )


def compaction_plan(
    spark: SparkSession, data_dir: str, *, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find the folders whose small files should be compacted."""
    return find_compaction_candidates(
        read_table(spark, data_dir, "arquivos_lake"), target_bytes
    )


def table_version_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    bronze_days: int = TIME_TRAVEL_DAYS["bronze"],
    silver_days: int = TIME_TRAVEL_DAYS["silver"],
    gold_days: int = TIME_TRAVEL_DAYS["gold"],
) -> DataFrame:
    """List the superseded files that are past time-travel retention and can be deleted."""
    retention_days = {"bronze": bronze_days, "silver": silver_days, "gold": gold_days}
    return find_expired_versions(
        read_table(spark, data_dir, "arquivos_lake"), now, retention_days
    )


def storage_tier_report(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Report the data that is due for a colder storage class or is past long-term retention."""
    return summarize_storage_tiers(read_table(spark, data_dir, "arquivos_lake"), now)
