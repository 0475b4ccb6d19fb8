"""Derive table lineage from the reads and writes recorded in the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, isnotnull, when

from jazida.governance.access import ACCESS_LOG, extract_domain, extract_layer
from jazida.operators.graph import shortest_paths
from jazida.sources.raw import read_table

BRONZE = "bronze."
CUSTOMER_SOURCES = "bronze.cliente."

# Minimum fraction of a schema's tables that must be traceable to bronze.
COVERAGE_TARGET = 0.9


def build_lineage_edges(access_log: DataFrame) -> DataFrame:
    """Build an edge from each table a query read (``node``) to the table it wrote (``next``)."""
    writes = access_log.filter(isnotnull("objeto_escrito"))
    return writes.select(explode("objetos_lidos"), "objeto_escrito").toDF(
        "node", "next"
    )


def trace_gold_sources(access_log: DataFrame) -> DataFrame:
    """Return each gold table's upstream bronze tables and the minimum hop count to each."""
    node = col("node")
    paths = shortest_paths(
        build_lineage_edges(access_log), when(node.startswith(BRONZE), node)
    )
    return paths.filter(node.startswith("gold.")).select(
        node.alias("gold_object"),
        col("origin").alias("bronze_object"),
        "hops",
        col("origin").startswith(CUSTOMER_SOURCES).alias("from_customer_data"),
    )


def find_downstream_tables(access_log: DataFrame, prefix: str) -> DataFrame:
    """Return each ``objeto`` downstream of tables matching ``prefix``, and its minimum ``hops``."""
    origin = when(col("node").startswith(prefix), True)
    paths = shortest_paths(build_lineage_edges(access_log), origin)
    return paths.select(col("node").alias("objeto"), "hops")


def compute_lineage_coverage(
    access_log: DataFrame, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Compute the fraction of logged tables traceable to bronze per silver and gold schema."""
    tables = access_log.select(explode("objetos_lidos")).union(
        access_log.select("objeto_escrito")
    )
    layer = extract_layer("objeto")
    coverage = count("hops") / count("*")
    return (
        tables.toDF("objeto")
        .filter(layer.isin("silver", "gold"))
        .distinct()
        .join(find_downstream_tables(access_log, BRONZE), "objeto", "left")
        .groupBy(layer.alias("layer"), extract_domain("objeto").alias("domain"))
        .agg(
            count("*").alias("table_count"),
            count("hops").alias("traced"),
            coverage.alias("coverage"),
            (coverage >= target).alias("met"),
        )
    )


def lineage_gold_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every gold table back to its bronze sources and flag customer data sources."""
    return trace_gold_sources(read_table(spark, data_dir, ACCESS_LOG))


def lineage_coverage(
    spark: SparkSession, data_dir: str, *, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Measure per schema how many silver and gold tables can be traced back to bronze."""
    return compute_lineage_coverage(read_table(spark, data_dir, ACCESS_LOG), target)
