"""Data quality scorecard for orders across six dimensions."""

from functools import reduce
from itertools import product, starmap
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, expr, isnotnull, lit

from jazida.domain import AMOUNT_RANGE, ORDER_STATUSES, REQUIRED_ORDER_COLUMNS
from jazida.functions.dates import utc_date
from jazida.functions.money import round_to_cents
from jazida.functions.text import normalize_code
from jazida.operators.frames import explode_structs, make_struct, union_all
from jazida.operators.lookup import Lookup
from jazida.plans.change_log import last_changes
from jazida.plans.silver import latest_versions
from jazida.plans.staging import read_register
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

# Minimum pass rates by layer. Timeliness is reported without a threshold.
THRESHOLDS = {
    "bronze": {
        "accuracy": 0.90,
        "completeness": 0.99,
        "consistency": 0.85,
        "validity": 0.99,
        "uniqueness": 0.95,
    },
    "silver": {
        "accuracy": 0.95,
        "completeness": 0.95,
        "consistency": 0.95,
        "validity": 0.99,
        "uniqueness": 0.99,
    },
}

# Numerator (passing rows) and denominator (eligible rows) of each dimension's score.
_DIMENSION_RATIOS = {
    "accuracy": ("accurate", "in_source"),
    "completeness": ("complete", "rows"),
    "consistency": ("zeroifnull(registered) * rows", "rows"),
    "timeliness": ("timely", "rows"),
    "validity": ("valid", "rows"),
    "uniqueness": ("rows", "rows"),
}
_CHECKS = ("complete", "valid", "timely", "in_source", "accurate")


def _add_row_checks(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a boolean column for each row-level check."""
    is_complete = reduce(and_, map(isnotnull, REQUIRED_ORDER_COLUMNS))
    amount = col("valor_total")
    has_known_status = normalize_code("status").isin(*ORDER_STATUSES)
    checks = {
        "complete": is_complete,
        "valid": has_known_status & amount.between(*AMOUNT_RANGE),
        "timely": datediff(utc_date("extraido_em"), "data_pedido") <= 1,
        "in_source": isnotnull("lsn"),
        "accurate": round_to_cents(amount) == col("source_amount"),
    }
    source_amount = col("depois.valor_total").alias("source_amount")
    source = materialize(
        last_changes(changes.select("pedido_id", "lsn", source_amount))
    )
    return Lookup(source, ["pedido_id"]).join(orders).withColumns(checks)


def score_layers(
    orders: DataFrame, customers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute the bronze and silver pass rates for each dimension. Nulls count as failures."""
    bronze = _add_row_checks(orders, changes)
    layers = {"bronze": bronze, "silver": latest_versions(bronze)}
    # Pre-aggregate by customer so that the walk-in customer, a hot key, cannot skew the join.
    per_customer = (
        union_all(df.withColumn("layer", lit(layer)) for layer, df in layers.items())
        .groupBy("layer", "cliente_id")
        .agg(
            count("*").alias("rows"), *(count_if(name).alias(name) for name in _CHECKS)
        )
    )
    registered_ids = customers.select(
        "cliente_id", lit(1).alias("registered")
    ).distinct()
    counts = per_customer.join(registered_ids, "cliente_id", "left")

    def score_dimension(layer: str, dimension: str) -> Column:
        numerator, denominator = _DIMENSION_RATIOS[dimension]
        # Silver has one row per order, so its row count is the distinct id count for both layers.
        numerator_layer = "silver" if dimension == "uniqueness" else layer
        pass_rate = expr(
            f"try_divide(sum(IF(layer = '{numerator_layer}', {numerator}, 0)),"
            f" sum(IF(layer = '{layer}', {denominator}, 0)))"
        )
        threshold = THRESHOLDS[layer].get(dimension)
        return make_struct(
            layer=layer, dimension=dimension, score=pass_rate, threshold=threshold
        )

    scores = counts.agg(
        explode_structs(starmap(score_dimension, product(layers, _DIMENSION_RATIOS)))
    )
    return scores.withColumn("met", col("score") >= col("threshold"))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bronze and silver orders on six dimensions against each layer's thresholds."""
    return score_layers(
        read_table(spark, data_dir, "pedidos_vendas"),
        read_register(spark, data_dir),
        read_table(spark, data_dir, "pedidos_cdc"),
    )
