"""Product features for models and for SQL users."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, length, lit, trim, try_divide, when

from jazida.functions.products import (
    category_flag_name,
    price_bucket,
    register_sql_functions,
    sku_numeric_suffix,
)
from jazida.operators.ordered import with_percent_rank
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table

log = logging.getLogger(__name__)

CATALOGUE = "stg_dim_produto"
PRODUCT_FEATURES = TableSpec("gold", "produto", "ftr_dim_produto")

PREVIEW_ROWS = 5

_FEATURE_FUNCTIONS_QUERY = """
SELECT
    sku_produto,
    PRICE_BUCKET(preco_unitario) AS price_bucket,
    NORMALIZE_PRICE(preco_unitario, 10, 1000) AS price_norm,
    CATEGORY_FLAG(categoria, 'ELETRONICOS') AS is_electronics,
    SKU_NUMERIC_SUFFIX(sku_produto) AS sku_suffix,
    NAME_COMPLEXITY(nome_produto) AS name_len
FROM {products}
"""


class CatalogueSummary(NamedTuple):
    """Catalogue-wide statistics needed to compute per-product features."""

    rows: int
    lowest_price: float | None
    highest_price: float | None
    mean_price: float | None
    category_flags: Sequence[str]


def summarize_catalogue(products: DataFrame) -> CatalogueSummary:
    """Collect the price statistics and the one-hot column names."""
    price = col("preco_unitario")
    # Average as decimal so the mean is independent of row order. With doubles, rounding error
    # could put identical prices above their own mean.
    mean = avg(price.cast("decimal(27,15)")).cast("double")
    statistics = products.agg(count("*"), F.min(price), F.max(price), mean).first()
    flag_names = products.select(category_flag_name("categoria")).dropna().distinct()
    # Safe to collect: there is only one row per one-hot column of the feature table.
    return CatalogueSummary(
        *statistics, sorted(name for (name,) in flag_names.collect())
    )


def build_product_features(products: DataFrame, summary: CatalogueSummary) -> DataFrame:
    """Add price, manufacturer, name, SKU and one-hot category features to each product."""
    price = col("preco_unitario")
    flag = col("category_flag")
    min_price = lit(summary.lowest_price)
    max_price = lit(summary.highest_price)
    features = {
        "price_bucket": price_bucket(price),
        "price_normalized": F.round(
            try_divide(price - min_price, max_price - min_price), 4
        ),
        "above_avg_price": when(price > lit(summary.mean_price), 1).otherwise(0),
        "has_fabricante": when(trim("fabricante") != "", 1).otherwise(0),
        "nome_length": length("nome_produto"),
        "sku_numeric_suffix": sku_numeric_suffix("sku_produto"),
        "category_flag": category_flag_name("categoria"),
    }
    one_hot = {
        name: when(flag == name, 1).otherwise(0) for name in summary.category_flags
    }
    return products.withColumns(features).withColumns(one_hot)


def compute_price_percentiles(products: DataFrame) -> DataFrame:
    """Compute each product's percent rank by price, overall and within its category."""
    scopes = {"price_percentile": [], "category_percentile": ["categoria"]}
    prices = products.select("sku_produto", "categoria", "preco_unitario")
    return with_percent_rank(prices, "preco_unitario", scopes).select(
        "sku_produto", *scopes
    )


def product_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    source: str = CATALOGUE,
    target: str = PRODUCT_FEATURES.name,
    dry_run: bool = False,
) -> DataFrame:
    """Compute the features of every product and overwrite the gold feature table.

    A dry run writes nothing. The returned DataFrame omits the one-hot columns; ``category_flag``
    holds the name of the one that is set for each product.
    """
    products = read_table(spark, data_dir, source, like=CATALOGUE)
    summary = summarize_catalogue(products)
    features, rows_written = build_product_features(products, summary), 0
    if not dry_run:
        spec = TableSpec(PRODUCT_FEATURES.layer, PRODUCT_FEATURES.domain, target)
        features = Lakehouse(spark, output_dir).store(spec, features)
        rows_written = features.count()
    result = features.select(
        [name for name in features.columns if not name.startswith("is_")]
    )
    if log.isEnabledFor(logging.INFO):
        preview = "".join(f"\n  {row}" for row in result.take(PREVIEW_ROWS))
        log.info(
            "read %d products and wrote %d to %s:%s",
            summary.rows,
            rows_written,
            target,
            preview,
        )
    return result


def product_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the product feature functions for SQL users and apply them to the catalogue."""
    register_sql_functions(spark)
    return spark.sql(
        _FEATURE_FUNCTIONS_QUERY, products=read_table(spark, data_dir, CATALOGUE)
    )


def product_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's exact price percentile in the catalogue and in its category."""
    return compute_price_percentiles(read_table(spark, data_dir, CATALOGUE))
