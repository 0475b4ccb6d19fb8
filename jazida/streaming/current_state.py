"""Current-state tables for orders, customers and products.

Each table has a reducer that is order-independent and unaffected by duplicates. A micro-batch can
therefore be reduced on its own and appended, regardless of table size, and replays are idempotent.
The reducer must be applied again on read, which :func:`read_state` handles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    sort_array,
    struct,
    when,
)

from jazida.domain import PRODUCT_CREATED, PRODUCT_DEACTIVATED, STOCK_UPDATED
from jazida.functions.cpf import mask_cpf
from jazida.plans.change_log import DELETE, last_changes
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import stream_table
from jazida.streaming.consumer import DEFAULT_CONSUMER, Consumer
from jazida.streaming.events import stream_messages, typed_events
from jazida.streaming.incremental import append_and_compact

ORDER_REPLICA = TableSpec("silver", "vendas", "pedidos_replica")
CUSTOMER_STATE = TableSpec("silver", "cliente", "clientes_atuais")
PRODUCT_STATE = TableSpec("silver", "produto", "produtos_atuais")

Transform = Callable[[DataFrame], DataFrame]


def _with_event_order(value: Column) -> Column:
    """Wrap a value with its event time and ID so ``max`` picks the latest. Nulls stay null."""
    return when(value.isNotNull(), struct("event_ts", "event_id", value.alias("value")))


def customer_facts(messages: DataFrame) -> DataFrame:
    """Extract profile updates from customer events, masking the CPF before it is stored."""
    fields = ["cliente_id", "nome", "email", "cpf", "ativo", "campos_alterados"]
    events_df = typed_events(messages, "clientes", fields).dropna(subset="cliente_id")
    profile = struct("nome", "email", mask_cpf("cpf").alias("cpf"), "ativo")
    return events_df.select(
        "cliente_id",
        _with_event_order(profile).alias("profile"),
        col("campos_alterados").alias("changed_fields"),
    )


def fold_customers(facts: DataFrame) -> DataFrame:
    """Return each customer's latest profile and the names of all fields that ever changed."""
    exploded_df = facts.withColumn("field", explode_outer("changed_fields"))
    return exploded_df.groupBy("cliente_id").agg(
        F.max("profile").alias("profile"),
        sort_array(collect_set("field")).alias("changed_fields"),
    )


def product_facts(messages: DataFrame) -> DataFrame:
    """Extract attribute updates from product events; attributes an event does not set are null."""
    fields = ["produto_id", "sku_produto", "preco_unitario", "quantidade_nova"]
    events_df = typed_events(messages, "produtos", fields).dropna(subset="produto_id")
    event_type = col("event_type")
    is_active = when(event_type == PRODUCT_CREATED, True).when(
        event_type == PRODUCT_DEACTIVATED, False
    )
    return events_df.select(
        "produto_id",
        _with_event_order(col("sku_produto")).alias("sku_produto"),
        _with_event_order(col("preco_unitario")).alias("preco_unitario"),
        _with_event_order(
            when(event_type == STOCK_UPDATED, col("quantidade_nova"))
        ).alias("estoque"),
        _with_event_order(is_active).alias("ativo"),
        col("event_ts").alias("updated_at"),
    )


def fold_products(facts: DataFrame) -> DataFrame:
    """Return the latest non-null value of each attribute per product."""
    attributes = facts.drop("produto_id").columns
    return facts.groupBy("produto_id").agg(
        *(F.max(name).alias(name) for name in attributes)
    )


_STATE_REDUCERS = {
    ORDER_REPLICA.full_name: last_changes,
    CUSTOMER_STATE.full_name: fold_customers,
    PRODUCT_STATE.full_name: fold_products,
}


def read_state(lake: Lakehouse, spec: TableSpec) -> DataFrame:
    """Read a table, reducing it to one row per key if it is a current-state table."""
    df = lake.table(spec).read()
    return (
        _STATE_REDUCERS[spec.full_name](df) if spec.full_name in _STATE_REDUCERS else df
    )


def _maintain_state(
    lake: Lakehouse,
    spec: TableSpec,
    stream_df: DataFrame,
    facts: Transform,
    consumer: Consumer,
) -> DataFrame:
    def process_batch(batch_df: DataFrame, _: str) -> None:
        append_and_compact(
            lake.table(spec), facts(batch_df), _STATE_REDUCERS[spec.full_name]
        )

    consumer.feed(lake, spec, stream_df, process_batch)
    return read_state(lake, spec)


def stream_cdc_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    consumer: Consumer = DEFAULT_CONSUMER,
) -> DataFrame:
    """Maintain a replica of the order table from its CDC log.

    Deletes are stored as tombstones so that late-arriving older changes cannot undo them.
    """

    def select_after_images(changes_df: DataFrame) -> DataFrame:
        return changes_df.select("pedido_id", "lsn", "op", "depois.*")

    cdc_df = stream_table(spark, data_dir, "pedidos_cdc", consumer.batch_size)
    state_df = _maintain_state(
        Lakehouse(spark, output_dir),
        ORDER_REPLICA,
        cdc_df,
        select_after_images,
        consumer,
    )
    return state_df.filter(col("op") != DELETE).drop("op")


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    consumer: Consumer = DEFAULT_CONSUMER,
) -> DataFrame:
    """Upsert streamed customer events into the customer state table, with the CPF masked."""
    messages_df = stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    state_df = _maintain_state(
        Lakehouse(spark, output_dir),
        CUSTOMER_STATE,
        messages_df,
        customer_facts,
        consumer,
    )
    updated_at = col("profile.event_ts").alias("updated_at")
    return state_df.select(
        "cliente_id", "profile.value.*", updated_at, "changed_fields"
    )


def stream_product_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    consumer: Consumer = DEFAULT_CONSUMER,
) -> DataFrame:
    """Maintain each product's current price, stock and active flag from streamed product events."""
    messages_df = stream_messages(spark, data_dir, consumer.batch_size, output_dir)
    state_df = _maintain_state(
        Lakehouse(spark, output_dir),
        PRODUCT_STATE,
        messages_df,
        product_facts,
        consumer,
    )
    values = {
        name: col(f"{name}.value")
        for name in ("sku_produto", "preco_unitario", "estoque")
    }
    return state_df.withColumns({**values, "ativo": coalesce("ativo.value", lit(True))})
