"""Gold: certified revenue per month, sales channel and customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    current_timestamp,
    isnull,
    lit,
)

from jazida.domain import CANCELLED, RETURNED, REVENUE_STATUSES, SALE_STATUSES
from jazida.functions.dates import month_key
from jazida.functions.labels import first_matching_label
from jazida.functions.money import round_to_cents, sum_money
from jazida.operators.keyed import diff_by_key
from jazida.plans.silver import conform_orders, read_silver, with_archived_orders
from jazida.plans.staging import read_orders
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.table import DENSE_CODEC, VersionedTable
from jazida.sources.workspace import materialize

GOLD_REVENUE = TableSpec(
    "gold",
    "vendas",
    "gld_vendas__receita_mensal",
    ("ano_mes",),
    compression=DENSE_CODEC,
)
GOLD_KEY = ("ano_mes", "canal_venda", "cliente_sk")
AMOUNT_COLUMNS = ("receita_bruta", "receita_liquida", "cancelamentos", "devolucoes")
GOLD_COLUMNS = (*GOLD_KEY, *AMOUNT_COLUMNS, "qtd_pedidos")

# An incremental run recomputes gold's latest month and this many before it.
WATERMARK_MONTHS = 3


def filter_revenue_orders(orders: DataFrame) -> DataFrame:
    """Keep the orders that count towards revenue. Open orders are excluded."""
    return orders.filter(col("status").isin(*REVENUE_STATUSES))


def revenue_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate revenue, cancellations, returns and order count by ``keys``.

    Net revenue subtracts cancelled and returned orders although they were never part of gross
    revenue. That is the certified definition, and it can be negative.
    """
    status = col("status")
    gross = sum_money("valor_total", status.isin(*SALE_STATUSES))
    cancelled = sum_money("valor_total", status == CANCELLED)
    returned = sum_money("valor_total", status == RETURNED)
    measures = (
        gross.alias("receita_bruta"),
        round_to_cents(gross - cancelled - returned).alias("receita_liquida"),
        cancelled.alias("cancelamentos"),
        returned.alias("devolucoes"),
        count("*").alias("qtd_pedidos"),
    )
    return filter_revenue_orders(orders).groupBy(*keys).agg(*measures)


def compute_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Build the gold model: revenue per month, channel and customer, with a load timestamp."""
    return revenue_by(silver, *GOLD_KEY).withColumn(
        "_gold_loaded_at", current_timestamp()
    )


def _read_all_orders(lake: Lakehouse, data_dir: str) -> DataFrame:
    return with_archived_orders(lake, read_silver(lake, data_dir))


def read_gold(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Read the gold table, or compute it from silver if it does not exist yet."""
    gold = lake.table(GOLD_REVENUE)
    return (
        gold.read()
        if gold.exists()
        else compute_monthly_revenue(_read_all_orders(lake, data_dir))
    )


def get_watermark(gold: DataFrame, months: int = WATERMARK_MONTHS) -> DataFrame:
    """Return one row with the first month to recompute, which is null if gold has no months."""
    latest_month = concat(F.max("ano_mes"), lit("-01")).cast("date")
    return gold.select(month_key(add_months(latest_month, -months)))


def load_gold(
    gold: VersionedTable,
    silver: DataFrame,
    months: int = WATERMARK_MONTHS,
    *,
    full_refresh: bool = False,
) -> None:
    """Recompute recent months from silver and upsert them into gold, or run a full refresh.

    The merge never deletes rows, so a key that no longer has any orders remains stale until
    :func:`backfill_months` or a full refresh removes it.
    """
    if full_refresh or not gold.exists():
        gold.replace(compute_monthly_revenue(silver))
        return
    # Collect the watermark as a literal to enable static partition pruning on both tables.
    watermark = get_watermark(gold.read(), months).first()[0]
    in_window = col("ano_mes") >= watermark if watermark else lit(True)
    gold.merge(
        compute_monthly_revenue(silver.filter(in_window)), GOLD_KEY, within=in_window
    )


def backfill_months(
    gold: VersionedTable, silver: DataFrame, first_month: str, last_month: str
) -> None:
    """Recompute and overwrite a range of ``YYYY-MM`` partitions, leaving the others untouched."""
    in_range = col("ano_mes").between(first_month, last_month)
    gold.replace_where(in_range, compute_monthly_revenue(silver.filter(in_range)))


def find_residual_differences(
    stored: DataFrame, refreshed: DataFrame, months: int = WATERMARK_MONTHS
) -> DataFrame:
    """Find keys where stored gold would still differ from a full refresh after an incremental run.

    An incremental run fixes everything from the watermark onwards except stale keys, and leaves
    earlier months unchanged.
    """
    stored = materialize(stored.select(*GOLD_KEY, "receita_liquida"))
    kind = first_matching_label(
        {"missing": isnull("old"), "stale": isnull("new")}, "changed"
    )
    differences = diff_by_key(stored, refreshed, GOLD_KEY, ["receita_liquida"]).select(
        *GOLD_KEY,
        kind.alias("kind"),
        col("old.receita_liquida").alias("incremental_net"),
        col("new.receita_liquida").alias("full_net"),
    )
    watermark = get_watermark(stored, months).scalar()
    is_recomputed = watermark.isNull() | (col("ano_mes") >= watermark).eqNullSafe(True)
    return differences.filter((col("kind") == "stale") | ~is_recomputed)


def gold_monthly_revenue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the certified table of gross and net revenue per month, channel and customer."""
    lake = Lakehouse(spark, output_dir)
    gold = lake.table(GOLD_REVENUE)
    load_gold(gold, _read_all_orders(lake, data_dir), full_refresh=True)
    return gold.read().select(*GOLD_COLUMNS)


def gold_revenue_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    months: int = WATERMARK_MONTHS,
) -> DataFrame:
    """Recompute and upsert gold's recent months to pick up late-arriving orders."""
    lake = Lakehouse(spark, output_dir)
    gold = lake.table(GOLD_REVENUE)
    load_gold(gold, _read_all_orders(lake, data_dir), months)
    return gold.read().select(*GOLD_COLUMNS)


def gold_month_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    first_month: str,
    last_month: str,
) -> DataFrame:
    """Backfill a range of closed ``YYYY-MM`` months in gold, dropping keys that no longer exist."""
    lake = Lakehouse(spark, output_dir)
    gold = lake.table(GOLD_REVENUE)
    backfill_months(gold, _read_all_orders(lake, data_dir), first_month, last_month)
    return gold.read().select(*GOLD_COLUMNS)


def gold_refresh_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    months: int = WATERMARK_MONTHS,
) -> DataFrame:
    """Show where the incrementally maintained gold table differs from a full refresh."""
    stored = Lakehouse(spark, output_dir).table(GOLD_REVENUE).read()
    refreshed = compute_monthly_revenue(conform_orders(read_orders(spark, data_dir)))
    return find_residual_differences(stored, refreshed, months)
