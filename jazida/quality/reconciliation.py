"""Reconciliation of bronze orders against the state of the source database."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, struct, when

from jazida.functions.labels import first_matching_label, matching_labels
from jazida.functions.money import sum_money
from jazida.functions.text import normalize_code
from jazida.operators.frames import explode_structs, make_struct
from jazida.operators.keyed import latest_per_key
from jazida.plans.change_log import DELETE, last_changes
from jazida.plans.staging import read_orders
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

log = logging.getLogger(__name__)

# The CDC log covers orders placed on or after this date.
LOG_START = date(2026, 7, 1)

_COMPARED_COLUMNS = (
    "canal_venda",
    "cliente_id",
    "data_pedido",
    "status",
    "valor_total",
    "vendedor_id",
)


def join_source_and_bronze(
    orders: DataFrame, changes: DataFrame, log_start: date = LOG_START
) -> DataFrame:
    """Return ``source`` and ``bronze`` structs (null if absent) per order the CDC log covers."""
    values = struct(*_COMPARED_COLUMNS)
    source = (
        last_changes(changes.select("pedido_id", "lsn", "op", "depois.*"))
        .withColumn("status", normalize_code("status"))
        .select("pedido_id", "op", when(col("op") != DELETE, values).alias("source"))
    )
    bronze = latest_per_key(orders, ["pedido_id"], ["extraido_em"])
    joined = source.join(
        bronze.select("pedido_id", values.alias("bronze")), "pedido_id", "full"
    )
    return joined.filter(
        isnotnull("op") | (col("bronze.data_pedido") >= log_start)
    ).drop("op")


def find_mismatches(joined: DataFrame) -> DataFrame:
    """Return orders that are missing from source or bronze, or that differ between them."""
    source, bronze = col("source"), col("bronze")
    missing = {
        "missing_in_bronze": bronze.isNull(),
        "missing_in_source": source.isNull(),
    }
    in_both = source.isNotNull() & bronze.isNotNull()
    column_diffs = {
        name: in_both & ~source[name].eqNullSafe(bronze[name])
        for name in _COMPARED_COLUMNS
    }
    return joined.filter(~source.eqNullSafe(bronze)).select(
        "pedido_id",
        first_matching_label(missing, "different").alias("kind"),
        matching_labels(column_diffs).alias("differing_columns"),
        source["valor_total"].alias("source_valor"),
        bronze["valor_total"].alias("bronze_valor"),
    )


def compute_reconciliation_totals(joined: DataFrame) -> DataFrame:
    """Return the order count and total amount, with one row for source and one for bronze."""
    totals = [
        make_struct(
            side=side, orders=count(side), valor_total=sum_money(f"{side}.valor_total")
        )
        for side in ("source", "bronze")
    ]
    return joined.agg(explode_structs(totals))


def source_reconciliation(
    spark: SparkSession, data_dir: str, *, log_start: date = LOG_START
) -> DataFrame:
    """List order mismatches between bronze and the source database, and log both totals."""
    changes = read_table(spark, data_dir, "pedidos_cdc")
    joined = materialize(
        join_source_and_bronze(read_orders(spark, data_dir), changes, log_start)
    )
    for totals in compute_reconciliation_totals(joined).collect():
        log.info("%s holds %d orders worth %s", *totals)
    return find_mismatches(joined)
