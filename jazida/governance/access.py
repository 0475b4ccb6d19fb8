"""Role-based access control and access log reports. Objects are named ``layer.domain.table``."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    split,
    substring_index,
    upper,
    when,
    zeroifnull,
)

from jazida.clock import NOW
from jazida.functions.dates import month_key, utc_date
from jazida.functions.labels import non_empty_labels
from jazida.governance.masking import apply_masking_policies
from jazida.marts.audience import apply_marketing_suppression
from jazida.operators.frames import create_literal_df, make_struct
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.streaming.current_state import read_state

ACCESS_LOG = "historico_acessos"

# Roles with unrestricted read access, and roles with layer-wide read access. Each domain also has
# a reader role for its own silver tables.
UNRESTRICTED_ROLES = ("ADMIN", "AUDITOR", "TRANSFORM")
READABLE_LAYERS = {
    "INGEST": ("bronze",),
    "ML": ("silver", "gold"),
    "BI_READER": ("gold",),
}

REVIEW_DAYS = 90


def extract_layer(object_name: Column | str) -> Column:
    """Extract the layer from a qualified object name."""
    return substring_index(object_name, ".", 1)


def extract_domain(object_name: Column | str) -> Column:
    """Extract the domain from a qualified object name, or null if it has none."""
    return get(split(object_name, r"\."), 1)


def allowed_roles(object_name: Column | str) -> Column:
    """Return an array of the roles with read access to an object."""
    layer = extract_layer(object_name)
    layer_roles = (
        when(layer.isin(*layers), role) for role, layers in READABLE_LAYERS.items()
    )
    domain_role = concat(
        lit("DOMAIN_"), upper(extract_domain(object_name)), lit("_READER")
    )
    global_roles = map(lit, UNRESTRICTED_ROLES)
    return non_empty_labels(
        [*global_roles, *layer_roles, when(layer == "silver", domain_role)]
    )


def can_read(role: Column, object_name: Column | str) -> Column:
    """Check whether a role has read access to an object. A null role is always denied."""
    return array_contains(allowed_roles(object_name), role).eqNullSafe(True)


def list_readable_tables(lake: Lakehouse, role: str) -> list[TableSpec]:
    """List the stored tables that a role can read."""
    specs = {spec.full_name: spec for spec in lake.stored_tables()}
    if not specs:
        return []
    names_df = create_literal_df(lake.spark, (make_struct(name=name) for name in specs))
    return [
        specs[name]
        for (name,) in names_df.filter(can_read(lit(role), "name")).collect()
    ]


def register_views(lake: Lakehouse, role: str) -> None:
    """Register each table a role can read as a temp view of the same name, with masking applied."""
    for spec in list_readable_tables(lake, role):
        df = apply_marketing_suppression(lake, spec, read_state(lake, spec))
        apply_masking_policies(df, spec.name, role).createOrReplaceTempView(
            f"`{spec.name}`"
        )


def find_unauthorized_reads(access_log: DataFrame) -> DataFrame:
    """Return one row per query and object that the query's role was not authorized to read."""
    reads = access_log.select(
        "query_id",
        explode("objetos_lidos").alias("objeto"),
        "usuario",
        "papel",
        "executed_at",
    )
    return reads.filter(
        isnotnull("objeto") & ~can_read(col("papel"), "objeto")
    ).distinct()


def summarize_permission_usage(access_log: DataFrame, since: datetime) -> DataFrame:
    """Count, per role and schema, the logged tables it can read and those it read in the period."""
    object_refs = access_log.select(
        "papel",
        "executed_at",
        posexplode(concat(array("objeto_escrito"), coalesce("objetos_lidos", array()))),
    ).toDF("papel", "executed_at", "place", "objeto")
    is_recent_read = (col("place") > 0) & (col("executed_at") >= since)
    reader_role = when(is_recent_read & can_read(col("papel"), "objeto"), col("papel"))
    # The collected set is bounded: an object has at most six authorized roles.
    objects = (
        object_refs.groupBy("objeto")
        .agg(collect_set(reader_role).alias("readers"))
        .dropna()
    )
    tables_read = count_if(array_contains("readers", col("papel")))
    return (
        objects.withColumn("papel", explode(allowed_roles("objeto")))
        .groupBy(
            "papel",
            extract_layer("objeto").alias("layer"),
            extract_domain("objeto").alias("domain"),
        )
        .agg(
            count("*").alias("tables_allowed"),
            tables_read.alias("tables_read"),
            (tables_read == 0).alias("is_unused"),
        )
    )


def summarize_usage_by_schema(access_log: DataFrame) -> DataFrame:
    """Aggregate table reads and bytes read by month, role and schema.

    A query's bytes are split evenly across its tables in whole bytes; the first get the remainder.
    """
    tables = sort_array(array_distinct(array_compact("objetos_lidos"))).alias("tables")
    queries = access_log.select(
        "query_id", "executed_at", "papel", "bytes_lidos", tables
    ).distinct()
    table_bytes = expr("(bytes_lidos + size(tables) - 1 - place) div size(tables)")
    return (
        queries.select("*", posexplode("tables").alias("place", "objeto"))
        .groupBy(
            month_key(utc_date("executed_at")).alias("ano_mes"),
            "papel",
            extract_layer("objeto").alias("layer"),
            extract_domain("objeto").alias("domain"),
        )
        .agg(
            count("*").alias("table_reads"),
            zeroifnull(F.sum(table_bytes)).alias("bytes_read"),
        )
    )


def access_rights_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the access log against role permissions and list unauthorized reads."""
    return find_unauthorized_reads(read_table(spark, data_dir, ACCESS_LOG))


def access_rights_review(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW, days: int = REVIEW_DAYS
) -> DataFrame:
    """Report recent use of each role's read permissions so data stewards can revoke unused ones."""
    return summarize_permission_usage(
        read_table(spark, data_dir, ACCESS_LOG), now - timedelta(days=days)
    )


def warehouse_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes read by month, role and schema for cost chargeback."""
    return summarize_usage_by_schema(read_table(spark, data_dir, ACCESS_LOG))
