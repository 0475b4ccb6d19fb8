"""An insert-only Data Vault that keeps the full change history of orders and customers."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    greatest,
    isnull,
    lit,
    md5,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from jazida.clock import utc_midnight
from jazida.functions.dates import day_start
from jazida.governance.personal_data import tag_personal_data
from jazida.operators.frames import union_all
from jazida.operators.keyed import latest_per_key
from jazida.operators.ordered import OrderedGroups
from jazida.plans.staging import mask_customers, read_extracts, read_orders
from jazida.session import run_in_parallel
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.table import DENSE_CODEC, Properties, VersionedTable
from jazida.sources.workspace import spill

ORDER_HUB, CUSTOMER_HUB, LINK, ORDER_SATELLITE, CUSTOMER_SATELLITE = VAULT = tuple(
    TableSpec("silver", domain, name, sort_key="business_key", compression=DENSE_CODEC)
    for domain, name in (
        ("vendas", "hub_pedido"),
        ("cliente", "hub_cliente"),
        ("vendas", "link_pedido_cliente"),
        ("vendas", "sat_pedido"),
        ("cliente", "sat_cliente"),
    )
)

ORDER_ATTRIBUTES = (
    "data_pedido",
    "valor_total",
    "status",
    "vendedor_id",
    "canal_venda",
)

# Includes cliente_id so that erasure recognizes the satellite as a customer table.
CUSTOMER_ATTRIBUTES = ("cliente_id", "nome", "email", "data_cadastro", "cpf")

_ENTRY_COLUMNS = ("business_key", "hash_key", "loaded_at", "record_source")
_LOAD_METADATA_COLUMNS = ("loaded_at", "record_source")

# Table properties: the high watermark across all loads, in microseconds, and the checksum of
# the last load's source records.
_WATERMARK_PROPERTY = "loaded_until"
_CHECKSUM_PROPERTY = "loaded_checksum"


def with_business_key(df: DataFrame, business_key: Column | str) -> DataFrame:
    """Add the ``business_key`` column and drop rows where it is null."""
    return df.withColumn("business_key", concat(business_key)).dropna(
        subset="business_key"
    )


def _to_vault_entries(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Project to the vault schema. Hashes are added last, as they would dominate shuffle size."""
    return df.withColumn("hash_key", md5("business_key")).select(
        *_ENTRY_COLUMNS, *columns
    )


def _plan_incremental_load(
    table: VersionedTable, sightings: DataFrame
) -> tuple[Column, Properties]:
    """Return a ``loaded_at`` filter for pending records and the table properties to commit.

    If the source records up to the watermark still match the last load's checksum, only later
    records are pending. Any late, updated or deleted record causes all records to be reprocessed.
    """
    load_time = unix_micros("loaded_at")
    watermark = table.get_property(_WATERMARK_PROPERTY)
    if watermark is None and table.exists():
        watermark = table.read().agg(F.max(load_time)).first()[0]
    cutoff = lit(watermark).cast("bigint")
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = xxhash64(*sightings.columns, *map(isnull, sightings.columns))
    hashed = sightings.select("loaded_at", row_hash.cast("decimal(28)").alias("hash"))

    def checksum(condition: Column) -> Column:
        return concat_ws(":", count_if(condition), F.sum(when(condition, col("hash"))))

    prefix_checksum, full_checksum, new_watermark = hashed.agg(
        checksum(load_time.isNull() | (load_time <= cutoff)),
        checksum(lit(True)),
        greatest(F.max(load_time), cutoff),
    ).first()
    can_resume = watermark is not None and prefix_checksum == table.get_property(
        _CHECKSUM_PROPERTY
    )
    is_pending = (
        col("loaded_at") > timestamp_micros(cutoff) if can_resume else lit(True)
    )
    return is_pending, {
        _WATERMARK_PROPERTY: new_watermark,
        _CHECKSUM_PROPERTY: full_checksum,
    }


def load_keys(
    table: VersionedTable,
    sightings: DataFrame,
    hub_keys: Mapping[str, str] | None = None,
) -> None:
    """Append the earliest source record for each new business key to a hub or link.

    ``hub_keys`` maps each additional hash key of a link to its source column.
    """
    hub_keys = hub_keys or {}
    columns = [*_LOAD_METADATA_COLUMNS, *hub_keys.values()]
    is_pending, properties = _plan_incremental_load(
        table, sightings.select("business_key", *columns)
    )
    first_record = F.min(struct(*columns)).alias("first")
    keys = sightings.filter(is_pending).groupBy("business_key").agg(first_record)
    new_keys = (
        keys.join(table.read(), "business_key", "anti") if table.exists() else keys
    )
    hashes = (md5(column).alias(name) for name, column in hub_keys.items())
    table.append(
        _to_vault_entries(new_keys.select("business_key", "first.*"), *hashes),
        properties,
    )


def load_changes(
    table: VersionedTable, sightings: DataFrame, attributes: Sequence[str]
) -> None:
    """Append to a satellite each record whose attributes differ from the key's previous record.

    The comparison includes each key's latest stored row, so the input can be either the full
    history or only the new records.
    """
    key, order_by = ["business_key"], ["loaded_at"]
    sightings = sightings.select(*key, *_LOAD_METADATA_COLUMNS, *attributes)
    is_pending, properties = _plan_incremental_load(table, sightings)
    df = sightings.filter(is_pending)
    if table.exists():
        latest_stored = latest_per_key(table.read().select(*df.columns), key, order_by)
        df = union_all(
            [df, spill(latest_stored.join(df.select(*key).distinct(), key, "semi"))]
        )
    ordered_groups = OrderedGroups(df, key, order_by, drop_repeats=True)
    lagged = ordered_groups.with_neighbours(previous=attributes)
    changes = lagged.filter(
        is_pending & ~col("previous").eqNullSafe(struct(*attributes))
    )
    if table.exists():
        changes = changes.join(table.read().filter(is_pending), key + order_by, "anti")
    table.append(tag_personal_data(_to_vault_entries(changes, *attributes)), properties)


def load_data_vault(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    extracted_before: date | None = None,
) -> DataFrame:
    """Incrementally load orders and customers into the vault, and list all of its entries.

    The CPF is stored masked. The load is idempotent.
    """
    lake = Lakehouse(spark, output_dir)

    def prepare_source(df: DataFrame, source: str, load_time: Column) -> DataFrame:
        filtered = (
            df.filter(load_time < utc_midnight(extracted_before))
            if extracted_before
            else df
        )
        return filtered.withColumns(
            {"loaded_at": load_time, "record_source": lit(source)}
        )

    orders = prepare_source(
        read_orders(spark, data_dir), "pedidos_vendas", col("extraido_em")
    )
    extracts = mask_customers(read_extracts(lake, data_dir))
    customers = prepare_source(
        extracts, "clientes_cadastro", day_start("data_extracao")
    )
    hub_keys = {"pedido_hash_key": "pedido_id", "cliente_hash_key": "cliente_id"}
    link_records = with_business_key(
        orders, concat("pedido_id", lit("|"), "cliente_id")
    )
    loads = {
        ORDER_HUB: (load_keys, with_business_key(orders, "pedido_id")),
        CUSTOMER_HUB: (
            load_keys,
            with_business_key(union_all([orders, customers]), "cliente_id"),
        ),
        LINK: (load_keys, link_records, hub_keys),
        ORDER_SATELLITE: (
            load_changes,
            with_business_key(orders, "pedido_id"),
            ORDER_ATTRIBUTES,
        ),
        CUSTOMER_SATELLITE: (
            load_changes,
            with_business_key(customers, "cliente_id"),
            CUSTOMER_ATTRIBUTES,
        ),
    }
    steps = [
        partial(load, lake.table(spec), *args) for spec, (load, *args) in loads.items()
    ]
    run_in_parallel(spark, steps)
    return union_all(
        lake.table(spec)
        .read()
        .select(lit(spec.name).alias("vault_table"), *_ENTRY_COLUMNS[:3])
        for spec in VAULT
    )
