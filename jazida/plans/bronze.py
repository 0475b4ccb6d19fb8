"""Bronze layer: raw rows stored exactly as delivered, partitioned by load date."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from jazida.functions.dates import month_key, utc_date
from jazida.functions.money import sum_money
from jazida.governance.personal_data import tag_personal_data, apply_privacy_directives
from jazida.plans.staging import typed_orders
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.table import DENSE_CODEC, VersionedTable

BRONZE_FILE_ROWS = 50_000
LOAD_PARTITION_COLUMNS = ("load_month", "load_date")
BRONZE_ORDERS = TableSpec(
    "bronze",
    "vendas",
    "pedidos_vendas",
    LOAD_PARTITION_COLUMNS,
    BRONZE_FILE_ROWS,
    compression=DENSE_CODEC,
)
BRONZE_CUSTOMERS = replace(BRONZE_ORDERS, domain="cliente", name="clientes_cadastro")

# Bronze table property holding the first load date that has not been archived.
ARCHIVE_CUTOFF_PROPERTY = "kept_from"


def get_archive_cutoff(bronze: VersionedTable) -> date | None:
    """Return the date before which rows are archived, or None if the table was never archived."""
    cutoff = bronze.get_property(ARCHIVE_CUTOFF_PROPERTY)
    return cutoff and date.fromisoformat(cutoff)


def is_loaded_since(start_date: date) -> Column:
    """Match rows loaded on or after ``start_date``; the month filter prunes archive partitions."""
    return (col("load_month") >= f"{start_date:%Y-%m}") & (
        col("load_date") >= start_date
    )


def load_bronze(
    lake: Lakehouse, spec: TableSpec, raw: DataFrame, *, anew: bool = False
) -> None:
    """Load the dates for which the append-only raw files have more rows than the table.

    Archived dates are backfilled in the archive and never written back to bronze. Customer erasure
    and correction requests are applied before loading. With ``anew``, all unarchived dates are
    rewritten. Empty input writes no data file.
    """
    if spec.name == BRONZE_CUSTOMERS.name:
        raw = tag_personal_data(apply_privacy_directives(lake, raw))
        load_date = col("data_extracao")
    else:
        load_date = utc_date("extraido_em")
    bronze = lake.table(spec)
    df = raw.withColumns({"load_month": month_key(load_date), "load_date": load_date})
    if archive_cutoff := get_archive_cutoff(bronze):
        is_archived = (col("load_date") < archive_cutoff).eqNullSafe(True)
        _reload_incomplete_days(lake.table(spec.archive), df.filter(is_archived))
        df = df.filter(~is_archived)
    if bronze.exists() and not anew:
        _reload_incomplete_days(bronze, df)
    elif df.isEmpty():
        bronze.truncate(df.schema)
    else:
        bronze.replace(df)


def _reload_incomplete_days(table: VersionedTable, source: DataFrame) -> None:
    # Safe to collect: one count per calendar day.
    target_counts, source_counts = (
        dict(df.groupBy("load_date").count().collect()) for df in (table.read(), source)
    )
    if incomplete_days := [
        day for day, count in source_counts.items() if count > target_counts.get(day, 0)
    ]:
        needs_reload = col("load_date").isin(incomplete_days)
        table.replace_where(needs_reload, source.filter(needs_reload))


def open_bronze(lake: Lakehouse, spec: TableSpec, data_dir: str) -> VersionedTable:
    """Incrementally load a bronze table from the raw files and return it."""
    load_bronze(lake, spec, read_table(lake.spark, data_dir, spec.name))
    return lake.table(spec)


def compute_control_totals(bronze_orders: DataFrame) -> DataFrame:
    """Compute the row count, order count, amount and maximum rows per file for each load date."""
    totals = (
        typed_orders(bronze_orders)
        .groupBy("load_date")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("pedido_id").alias("order_count"),
            sum_money("valor_total").alias("valor_total"),
        )
    )
    rows_per_file = bronze_orders.groupBy("load_date", "_metadata.file_path").count()
    max_rows_per_file = rows_per_file.groupBy("load_date").agg(
        F.max("count").alias("max_file_rows")
    )
    return totals.join(max_rows_per_file, "load_date")


def bronze_orders_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_file_rows: int = BRONZE_FILE_ROWS,
) -> DataFrame:
    """Load the raw orders unchanged into bronze and return control totals for the written table."""
    lake = Lakehouse(spark, output_dir)
    spec = replace(BRONZE_ORDERS, max_file_rows=max_file_rows)
    load_bronze(lake, spec, read_table(spark, data_dir, spec.name), anew=True)
    return compute_control_totals(lake.table(spec).read())
