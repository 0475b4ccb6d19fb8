"""Entity resolution: group customer ids transitively linked by shared CPFs or email addresses."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from jazida.functions.cpf import normalize_cpf, mask_cpf
from jazida.functions.labels import non_empty_labels
from jazida.functions.text import normalize_email, null_if_empty
from jazida.operators.graph import connected_components
from jazida.operators.lookup import Lookup
from jazida.plans.staging import read_register
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.workspace import materialize

log = logging.getLogger(__name__)

CUSTOMER_ENTITIES = TableSpec("silver", "cliente", "slv_cliente__entidades")
CUSTOMER_DIMENSION = TableSpec("gold", "cliente", "dim_cliente")


def usable_email(email: Column | str) -> Column:
    """Normalize an email address, returning null for placeholders without an at sign."""
    address = normalize_email(email)
    return when(address.contains("@"), address)


def find_shared_keys(customer_keys: DataFrame) -> DataFrame:
    """Return each shared ``key`` with its customer count and minimum customer id (``anchor``)."""
    key_stats = customer_keys.groupBy("key").agg(
        count("*").alias("holders"), F.min("cliente_id").alias("anchor")
    )
    return materialize(key_stats.filter("holders > 1"))


def build_anchor_links(customer_keys: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """Link the customers sharing a key to its anchor, so n customers need only n - 1 edges."""
    with_anchor = Lookup(shared_keys.select("key", "anchor"), ["key"]).join(
        customer_keys, "inner"
    )
    return with_anchor.filter("cliente_id != anchor").select("anchor", "cliente_id")


def assign_entity_ids(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Map a single column of ids to the minimum id and size of each id's connected component."""
    (id_col,) = ids.columns
    components = materialize(connected_components(links).toDF(id_col, "entity_id"))
    with_size = Lookup(components.groupBy("entity_id").count(), ["entity_id"]).join(
        components
    )
    return ids.join(with_size, id_col, "left").select(
        id_col,
        coalesce("entity_id", id_col).alias("entity_id"),
        coalesce("count", lit(1)).alias("entity_size"),
    )


def resolve_entities(register: DataFrame) -> DataFrame:
    """Group customers that are transitively linked by a valid CPF or email address."""
    match_keys = non_empty_labels([normalize_cpf("cpf"), usable_email("email")])
    customers = materialize(
        register.select("cliente_id", match_keys.alias("keys")).distinct()
    )
    customer_keys = customers.select("cliente_id", explode("keys").alias("key"))
    links = build_anchor_links(customer_keys, find_shared_keys(customer_keys))
    return assign_entity_ids(customers.select("cliente_id"), links)


def build_golden_records(register: DataFrame, entities: DataFrame) -> DataFrame:
    """Build one record per entity from each attribute's latest valid value by sign-up date."""
    cleaned_cols = {
        "nome": null_if_empty(trim("nome")),
        "cpf": mask_cpf(normalize_cpf("cpf")),
        "email": usable_email("email"),
    }

    def latest_non_null(name: str) -> Column:
        candidate = when(isnotnull(name), struct("data_cadastro", "cliente_id", name))
        return F.max(candidate)[name].alias(name)

    members = register.withColumns(cleaned_cols).distinct().join(entities, "cliente_id")
    return members.groupBy(col("entity_id").alias("cliente_id"), "entity_size").agg(
        *map(latest_non_null, cleaned_cols),
        F.min("data_cadastro").alias("data_cadastro")
    )


def build_customer_dimension(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Overwrite the customer dimension with golden records built from the current register."""
    register = read_register(lake.spark, data_dir, lake.root)
    return lake.store(
        CUSTOMER_DIMENSION, build_golden_records(register, resolve_entities(register))
    )


def store_entities(lake: Lakehouse, spec: TableSpec, entities: DataFrame) -> DataFrame:
    """Store an id-to-entity mapping and log the match rate (the fraction of ids with a match)."""
    stored = lake.store(spec, entities)
    (match_rate,) = stored.agg(avg((col("entity_size") > 1).cast("int"))).first()
    log.info("match rate of %s: %.1f%%", spec.name, 100 * (match_rate or 0))
    return stored


def customer_entity_resolution(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Resolve customer ids to entities, store the mapping and log the match rate."""
    entities = resolve_entities(read_register(spark, data_dir, output_dir))
    return store_entities(Lakehouse(spark, output_dir), CUSTOMER_ENTITIES, entities)


def customer_golden_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension: one record per person, keyed by their minimum customer id."""
    return build_customer_dimension(Lakehouse(spark, output_dir), data_dir)
