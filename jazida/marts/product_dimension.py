"""The conformed product dimension, built from events, the catalogue and the price list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    md5,
    sort_array,
    struct,
    trim,
    when,
)

from jazida.functions.money import round_to_cents
from jazida.functions.text import normalize_code, null_if_empty
from jazida.marts.products import CATALOGUE
from jazida.operators.frames import union_all
from jazida.plans.seeds import read_price_list
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.streaming.events import read_messages, typed_events

PRODUCT_DIMENSION = TableSpec("gold", "produto", "dim_produto_conformada")

_PRICE_LIST_COLUMN_MAP = {
    "produto_id": "sku_produto",
    "descricao": "nome_produto",
    "preco_atual": "preco_unitario",
}


def conform_products(
    messages: DataFrame, catalogue: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Return one row per SKU, using the highest-priority non-null value of each attribute.

    The latest event takes precedence, then the catalogue, then the maximum value in the price list.
    """
    cleaned_cols = {
        "nome_produto": null_if_empty(trim("nome_produto")),
        "categoria": null_if_empty(normalize_code("categoria")),
        "fabricante": null_if_empty(trim("fabricante")),
        "preco_unitario": col("preco_unitario"),
    }
    sources_by_priority_asc = {
        "price_list": price_list.withColumnsRenamed(_PRICE_LIST_COLUMN_MAP),
        "catalogue": catalogue.withColumn(
            "preco_unitario", round_to_cents(col("preco_unitario"))
        ),
        "events": typed_events(messages, "produtos", ["sku_produto", *cleaned_cols]),
    }
    candidates = union_all(
        df.withColumns({"source": lit(name), "trust": lit(priority)})
        for priority, (name, df) in enumerate(sources_by_priority_asc.items())
    ).withColumns(cleaned_cols)
    best_candidates = {
        name: F.max(
            when(isnotnull(name), struct("trust", "event_ts", "event_id", name))
        )
        for name in cleaned_cols
    }
    products = (
        candidates.dropna(subset="sku_produto")
        .groupBy("sku_produto")
        .agg(
            *(
                candidate[name].alias(name)
                for name, candidate in best_candidates.items()
            ),
            sort_array(collect_set("source")).alias("sources"),
        )
    )
    return products.select(md5("sku_produto").alias("produto_sk"), "*")


def product_dimension(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the product dimension from product events, the catalogue and the price list."""
    products = conform_products(
        read_messages(spark, data_dir),
        read_table(spark, data_dir, CATALOGUE),
        read_price_list(spark, data_dir),
    )
    return Lakehouse(spark, output_dir).store(PRODUCT_DIMENSION, products)
