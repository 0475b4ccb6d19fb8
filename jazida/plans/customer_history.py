"""SCD Type 2 customer history, maintained from full extracts of the customer master data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from jazida.governance.personal_data import tag_personal_data
from jazida.operators.history import build_scd2_versions
from jazida.plans.staging import mask_customers, read_extracts
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.table import VersionedTable

CUSTOMER_HISTORY = TableSpec("silver", "cliente", "slv_clientes_snapshot")
TRACKED_COLUMNS = ("nome", "cpf", "email")

_LAST_EXTRACT_PROPERTY = "last_extract"


def apply_extracts(history: VersionedTable, staged_extracts: DataFrame) -> None:
    """Apply the extracts newer than the history table's watermark, in date order.

    Changed customers get a new version, and missing customers have their current version closed.
    Only those versions are merged. Reapplying an extract is a no-op.
    """
    stored_watermark = history.get_property(_LAST_EXTRACT_PROPERTY)
    watermark = stored_watermark and date.fromisoformat(stored_watermark)
    if watermark:
        staged_extracts = staged_extracts.filter(col("data_extracao") > watermark)
    snapshots = staged_extracts.select(
        "cliente_id",
        *TRACKED_COLUMNS,
        col("data_extracao").alias("valid_from"),
        col("data_extracao").alias("seen_on"),
    )
    # Safe to collect: one value per extract, so at most one per calendar day.
    extract_dates = [day for (day,) in snapshots.select("seen_on").distinct().collect()]
    properties = (
        {_LAST_EXTRACT_PROPERTY: max(extract_dates).isoformat()}
        if extract_dates
        else {}
    )

    if not watermark:
        history.replace(_build_versions(snapshots, extract_dates), properties)
    elif extract_dates:
        current_versions = history.read().filter(isnull("valid_to")).drop("valid_to")
        snapshots = snapshots.unionByName(
            current_versions.withColumn("seen_on", lit(watermark))
        )
        versions = _build_versions(snapshots, [watermark, *extract_dates])
        changed_versions = versions.filter(
            isnotnull("valid_to") | (col("valid_from") > watermark)
        )
        history.merge(
            changed_versions, ["cliente_id", "valid_from"], properties=properties
        )


def _build_versions(snapshots: DataFrame, extract_dates: list[date]) -> DataFrame:
    versions = build_scd2_versions(
        snapshots, "cliente_id", TRACKED_COLUMNS, extract_dates
    )
    return tag_personal_data(versions)


def customer_history_snapshot(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply all new extracts and return the customer history. Only masked CPFs are stored."""
    lake = Lakehouse(spark, output_dir)
    history = lake.table(CUSTOMER_HISTORY)
    apply_extracts(history, mask_customers(read_extracts(lake, data_dir)))
    return history.read()
