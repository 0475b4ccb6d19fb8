"""Current state and history of orders, derived from the change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from jazida.operators.keyed import latest_per_key
from jazida.operators.ordered import OrderedGroups
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

INSERT = "c"
DELETE = "d"


def last_changes(changes: DataFrame) -> DataFrame:
    """Return each order's latest change by log sequence number, regardless of arrival time."""
    return latest_per_key(changes, ["pedido_id"], ["lsn"])


def build_order_history(changes: DataFrame) -> DataFrame:
    """Build one version per insert or update, valid until the order's next change.

    ``follows_previous`` is false when a change's before image differs from the previous change's
    after image, which indicates a missing CDC event between them.
    """
    deduplicated = materialize(changes.drop("received_at").distinct())
    windowed = OrderedGroups(deduplicated, ["pedido_id"], ["lsn"]).with_neighbours(
        previous=["depois"], following=["op", "committed_at"]
    )
    follows_previous = when(isnull("previous"), col("op") == INSERT).otherwise(
        col("antes").eqNullSafe(col("previous.depois"))
    )
    return windowed.filter(col("op") != DELETE).select(
        "pedido_id",
        "lsn",
        "depois.status",
        "depois.valor_total",
        col("committed_at").alias("valid_from"),
        col("following.committed_at").alias("valid_to"),
        col("following.op").eqNullSafe(DELETE).alias("ended_by_delete"),
        follows_previous.alias("follows_previous"),
    )


def cdc_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 order history from the CDC log and flag missing events."""
    return build_order_history(read_table(spark, data_dir, "pedidos_cdc"))
