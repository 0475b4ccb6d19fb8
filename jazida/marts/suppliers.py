"""Supplier scorecard: performance and supply concentration metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, try_divide, when

from jazida.functions.money import finite_or_zero
from jazida.operators.lookup import Lookup
from jazida.operators.ordered import OrderedGroups
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

SUPPLIER_SCORES = TableSpec("gold", "suprimentos", "gld_suprimentos__fornecedores")


def aggregate_supplier_parts(
    invoice_lines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate the invoice lines of known suppliers by supplier and part.

    ``quantity`` and ``priced_value`` include only lines with a part key and a positive quantity
    and value, so that a unit price can be derived.
    """
    quantity = finite_or_zero("l_quantity")
    value = finite_or_zero("l_extendedprice") * (1 - finite_or_zero("l_discount"))
    is_priced = isnotnull("l_partkey") & (quantity > 0) & (value > 0)
    totals = invoice_lines.groupBy(
        col("l_suppkey").alias("s_suppkey"), "l_partkey"
    ).agg(
        count("*").alias("lines"),
        count_if(col("l_returnflag") == "R").alias("returns"),
        F.sum(value).alias("value"),
        F.sum(when(is_priced, value)).alias("priced_value"),
        F.sum(when(is_priced, quantity)).alias("quantity"),
    )
    return Lookup(suppliers.select("s_suppkey"), ["s_suppkey"]).join(totals, "semi")


def compute_supplier_metrics(supplier_parts: DataFrame) -> DataFrame:
    """Compute each supplier's volume, return rate, price vs. part averages and max part share."""
    part_totals = (
        supplier_parts.dropna(subset="quantity")
        .groupBy("l_partkey")
        .agg(
            F.sum("quantity").alias("all_quantity"),
            F.sum("priced_value").alias("all_value"),
        )
    )
    share = col("quantity") / col("all_quantity")
    return (
        Lookup(materialize(part_totals), ["l_partkey"])
        .join(supplier_parts)
        .groupBy("s_suppkey")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("value").alias("total_value"),
            (F.sum("returns") / F.sum("lines")).alias("return_rate"),
            try_divide(F.sum("priced_value"), F.sum(share * col("all_value"))).alias(
                "price_index"
            ),
            count("quantity").alias("parts"),
            F.max(share).alias("max_part_share"),
        )
    )


def with_return_rank(metrics: DataFrame) -> DataFrame:
    """Rank suppliers by descending return rate. Ties share a rank."""
    rate_counts = metrics.groupBy("return_rate").count()
    with_sort_key = rate_counts.withColumns(
        {"all": lit(0), "falling": -col("return_rate")}
    )
    ordered_rates = OrderedGroups(materialize(with_sort_key), ["all"], ["falling"])
    ranks = ordered_rates.with_running({"worse": col("count")}).select(
        "return_rate", (col("worse_before") + 1).alias("return_rank")
    )
    return Lookup(materialize(ranks), ["return_rate"]).join(metrics)


def supplier_scorecard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the gold scorecard of every supplier's volume, returns, prices and max part share."""
    suppliers = read_table(spark, data_dir, "supplier")
    supplier_parts = materialize(
        aggregate_supplier_parts(read_table(spark, data_dir, "lineitem"), suppliers)
    )
    ranked = with_return_rank(materialize(compute_supplier_metrics(supplier_parts)))
    scores = suppliers.join(ranked, "s_suppkey", "left").select(
        *suppliers.columns,
        *("line_count", "total_value", "return_rate", "return_rank"),
        *("price_index", "parts", "max_part_share"),
    )
    filled_scores = scores.fillna(0, ["line_count", "total_value", "parts"])
    return Lakehouse(spark, output_dir).store(SUPPLIER_SCORES, filled_scores)
