"""Silver orders: one conformed row per order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    md5,
    when,
)

from jazida.clock import RUN_DATE
from jazida.domain import NO_SELLER, UNKNOWN
from jazida.functions.dates import month_key
from jazida.operators.frames import union_all
from jazida.operators.keyed import diff_by_key, latest_per_key
from jazida.plans.staging import read_orders
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.table import DENSE_CODEC, VersionedTable

# Most changes affect recent orders, so partitioning by month limits the files a merge rewrites.
SILVER_ORDERS = TableSpec(
    "silver",
    "vendas",
    "slv_vendas__pedidos",
    partition_by=("ano_mes",),
    sort_key="pedido_id",
    compression=DENSE_CODEC,
)
SILVER_COLUMNS = (
    "pedido_sk",
    "pedido_id",
    "cliente_sk",
    "data_pedido",
    "valor_total",
    "status",
    "vendedor_id",
    "canal_venda",
)
ORDER_KEY = ("pedido_id",)
LOOKBACK_DAYS = 3


def latest_versions(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the latest order date and breaking ties by latest extract."""
    return latest_per_key(orders, ORDER_KEY, ["data_pedido", "extraido_em"])


def get_current_orders(orders: DataFrame) -> DataFrame:
    """Return each order's latest version, with its month and defaults for seller and channel."""
    defaults = {"vendedor_id": NO_SELLER, "canal_venda": UNKNOWN}
    return (
        latest_versions(orders)
        .fillna(defaults)
        .withColumn("ano_mes", month_key("data_pedido"))
    )


def read_current_orders(
    spark: SparkSession, data_dir: str, extracted_before: date | None = None
) -> DataFrame:
    """Apply :func:`get_current_orders` to all raw rows, or to those extracted before a date."""
    return get_current_orders(read_orders(spark, data_dir, extracted_before))


def conform_orders(orders: DataFrame) -> DataFrame:
    """Build the silver model: current orders with surrogate keys and a load timestamp.

    The extract timestamp is kept so that versions arriving later can be ranked against it.
    """
    return _to_silver_schema(get_current_orders(orders))


def _to_silver_schema(orders: DataFrame) -> DataFrame:
    keyed = orders.withColumns(
        {"pedido_sk": md5("pedido_id"), "cliente_sk": md5("cliente_id")}
    )
    return keyed.select(
        *SILVER_COLUMNS,
        "extraido_em",
        current_timestamp().alias("_valid_from"),
        lit(None).cast("timestamp").alias("_valid_to"),
        "ano_mes",
    )


def read_silver(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Read the silver orders table, or compute it from raw orders if it does not exist yet."""
    silver = lake.table(SILVER_ORDERS)
    return (
        silver.read()
        if silver.exists()
        else conform_orders(read_orders(lake.spark, data_dir))
    )


def with_archived_orders(lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Union silver with its archived orders. Gold has longer retention and is built from both."""
    archive = lake.table(SILVER_ORDERS.archive)
    if not archive.exists():
        return silver
    return union_all([silver, archive.read().join(silver, list(ORDER_KEY), "anti")])


def load_silver(
    silver: VersionedTable,
    orders: DataFrame,
    run_date: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    *,
    full_refresh: bool = False,
) -> None:
    """Upsert orders dated within the lookback window into silver, or run a full refresh.

    A full refresh runs on request or when the table is missing. Late-arriving rows dated before
    the window are skipped until the next full refresh. New model columns are added to the stored
    table (schema evolution) and are null in rows that are not merged.
    """
    if full_refresh or not silver.exists():
        silver.replace(get_current_orders(orders), derive=_to_silver_schema)
    else:
        recent = orders.filter(
            col("data_pedido") >= run_date - timedelta(days=lookback_days)
        )
        silver.merge(conform_orders(recent), ORDER_KEY)


def find_changed_orders(old_silver: DataFrame, new_silver: DataFrame) -> DataFrame:
    """Find orders in ``new_silver`` that were inserted or whose date, amount or status changed."""
    short_names = {"data_pedido": "date", "valor_total": "valor", "status": "status"}
    changed = diff_by_key(old_silver, new_silver, ORDER_KEY, list(short_names))
    return changed.filter(isnotnull("new")).select(
        "pedido_id",
        when(isnull("old"), "inserted").otherwise("updated").alias("change"),
        *(
            col(side)[column].alias(f"{side}_{short_name}")
            for side in ("old", "new")
            for column, short_name in short_names.items()
        ),
    )


def silver_orders_full_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild silver from all raw rows, overwriting any existing data."""
    silver = Lakehouse(spark, output_dir).table(SILVER_ORDERS)
    load_silver(silver, read_orders(spark, data_dir), full_refresh=True)
    return silver.read().select(*SILVER_COLUMNS)


def silver_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert recent orders into silver by order id, or build the table if it is missing."""
    silver = Lakehouse(spark, output_dir).table(SILVER_ORDERS)
    load_silver(silver, read_orders(spark, data_dir), run_date, lookback_days)
    return silver.read().select(*SILVER_COLUMNS)


def silver_time_travel(
    spark: SparkSession, *, output_dir: str, version: int | None = None
) -> DataFrame:
    """List what has changed in silver since an earlier version, by default the previous one."""
    silver = Lakehouse(spark, output_dir).table(SILVER_ORDERS)
    current = silver.read()
    return find_changed_orders(
        silver.read(version or silver.latest().number - 1), current
    )
