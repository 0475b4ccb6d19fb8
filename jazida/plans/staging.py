"""Staging: typed views over the raw files. Nothing is dropped, and the CPF is masked here."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from jazida.clock import utc_midnight
from jazida.functions.cpf import mask_cpf
from jazida.functions.money import MONEY, round_to_cents
from jazida.functions.text import normalize_code
from jazida.governance.personal_data import apply_privacy_directives
from jazida.sources.contracts import ColumnSpec, SchemaContract
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.raw import read_table

_INGESTED_AT = ColumnSpec(
    "_ingested_at", "timestamp", "When the row was read from bronze."
)

STAGED_ORDERS = SchemaContract(
    "stg_vendas__pedidos",
    (
        ColumnSpec("pedido_id", "string", "The order's id in the source system."),
        ColumnSpec("cliente_id", "string", "The customer who placed the order."),
        ColumnSpec("data_pedido", "date", "The day on which the order was placed."),
        ColumnSpec("valor_total", MONEY, "The order's amount in BRL."),
        ColumnSpec(
            "status", "string", "Where the order stands, trimmed and in upper case."
        ),
        ColumnSpec("vendedor_id", "string", "The seller, if one is known."),
        ColumnSpec("canal_venda", "string", "The sales channel, if one is known."),
        _INGESTED_AT,
    ),
)

STAGED_CUSTOMERS = SchemaContract(
    "stg_cliente__cadastro",
    (
        ColumnSpec("cliente_id", "string", "The customer's id in the register."),
        ColumnSpec("nome", "string", "Full name."),
        ColumnSpec(
            "cpf", "string", "Tax number, masked except for its last two characters."
        ),
        ColumnSpec("email", "string", "Email address as entered."),
        ColumnSpec("data_cadastro", "date", "The day on which the customer signed up."),
        _INGESTED_AT,
    ),
)


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Round order amounts to cents and normalize status codes."""
    return raw_orders.withColumns(
        {
            "valor_total": round_to_cents(col("valor_total")),
            "status": normalize_code("status"),
        }
    )


def read_orders(
    spark: SparkSession, data_dir: str, extracted_before: date | None = None
) -> DataFrame:
    """Read and normalize raw orders, optionally only those extracted before a date (UTC)."""
    raw = read_table(spark, data_dir, "pedidos_vendas")
    if extracted_before:
        raw = raw.filter(col("extraido_em") < utc_midnight(extracted_before))
    return typed_orders(raw)


def get_latest_extract(customers: DataFrame) -> DataFrame:
    """Return the rows of the latest customer extract, including duplicates."""
    latest_date = customers.select(F.max("data_extracao")).scalar()
    return customers.filter(col("data_extracao").eqNullSafe(latest_date))


def read_extracts(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Read all customer extracts, unmasked, and apply the lakehouse's erasures and corrections."""
    return apply_privacy_directives(
        lake, read_table(lake.spark, data_dir, "clientes_cadastro")
    )


def read_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the current customer register (the latest extract), unmasked.

    Applies the erasures and corrections recorded in the lakehouse at ``output_dir``, if given.
    """
    register = get_latest_extract(read_table(spark, data_dir, "clientes_cadastro"))
    return (
        apply_privacy_directives(Lakehouse(spark, output_dir), register)
        if output_dir
        else register
    )


def mask_customers(raw_customers: DataFrame, unmask: bool = False) -> DataFrame:
    """Mask the ``cpf`` column unless ``unmask`` is set."""
    return raw_customers if unmask else raw_customers.withColumn("cpf", mask_cpf("cpf"))


def publish_staging(contract: SchemaContract, df: DataFrame) -> DataFrame:
    """Publish a staging view, replacing the extract time with an ingestion timestamp."""
    staged = df.withColumn(_INGESTED_AT.name, current_timestamp())
    return contract.publish(staged.drop("extraido_em", "data_extracao"))


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view ``stg_vendas__pedidos``: every raw order row, typed and normalized."""
    return publish_staging(STAGED_ORDERS, read_orders(spark, data_dir)).drop(
        _INGESTED_AT.name
    )


def stage_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    unmask: bool = False
) -> DataFrame:
    """Publish the view ``stg_cliente__cadastro``: the latest extract with the CPF masked."""
    customers = mask_customers(read_register(spark, data_dir, output_dir), unmask)
    return publish_staging(STAGED_CUSTOMERS, customers).drop(_INGESTED_AT.name)
