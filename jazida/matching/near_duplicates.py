"""Near-duplicate detection for customers and products by fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, length, md5, size, unhex

from jazida.functions.text import distinct_words, normalize_name
from jazida.matching.entities import store_entities, assign_entity_ids
from jazida.operators.lookup import Lookup
from jazida.operators.similarity import (
    edit_distance_pairs,
    jaccard_pairs,
    expand_to_member_pairs,
)
from jazida.plans.staging import read_register
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

PRODUCT_ENTITIES = TableSpec("silver", "produto", "slv_produto__entidades")

MAX_EDITS = 2

# Shorter names often fall within MAX_EDITS of each other by chance.
MIN_NAME_LENGTH = 15

MIN_JACCARD_SIMILARITY = 0.8


def find_similar_names(register: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return customer pairs whose normalized names are within edit distance ``max_edits``."""
    names = register.select("cliente_id", normalize_name("nome")).toDF("id", "item")
    members = materialize(names.filter(length("item") >= MIN_NAME_LENGTH).distinct())
    pairs = expand_to_member_pairs(
        members, edit_distance_pairs(members.select("item"), max_edits), 0
    )
    return pairs.toDF("cliente_id_a", "cliente_id_b", "distance")


def _find_similar_word_sets(
    products: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return each product ``id`` with its word-set hash (``item``), and pairs of similar sets."""
    tokenized = products.select("sku_produto", distinct_words("nome_produto")).toDF(
        "id", "elements"
    )
    digest = unhex(md5(array_join("elements", " ")))
    members = materialize(tokenized.withColumn("item", digest)).filter(
        size("elements") > 0
    )
    word_sets = members.select("item", "elements").distinct()
    return members.select("id", "item"), jaccard_pairs(word_sets, threshold)


def find_similar_products(
    products: DataFrame, threshold: float = MIN_JACCARD_SIMILARITY
) -> DataFrame:
    """Return product pairs whose name tokens have a Jaccard similarity of ``threshold`` or more."""
    members, similar_pairs = _find_similar_word_sets(products, threshold)
    return expand_to_member_pairs(members, similar_pairs, 1.0).toDF(
        "sku_a", "sku_b", "similarity"
    )


def resolve_products(
    products: DataFrame, threshold: float = MIN_JACCARD_SIMILARITY
) -> DataFrame:
    """Group products transitively by name similarity, without building all pairs of equal names."""
    members, similar_pairs = _find_similar_word_sets(products, threshold)
    anchors = members.groupBy("item").agg(F.min("id").alias("first"))
    exact_links = Lookup(anchors, ["item"]).join(members).select("first", "id")
    fuzzy_links = (
        similar_pairs.join(anchors.toDF("item_a", "first_a"), "item_a")
        .join(anchors.toDF("item_b", "first_b"), "item_b")
        .select("first_a", "first_b")
    )
    return assign_entity_ids(
        products.select("sku_produto"), exact_links.union(fuzzy_links)
    )


def customer_name_matches(
    spark: SparkSession, data_dir: str, *, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Find candidate pairs of customers whose names differ only by a typo."""
    return find_similar_names(read_register(spark, data_dir), max_edits)


def product_near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = MIN_JACCARD_SIMILARITY
) -> DataFrame:
    """Find the products listed more than once under nearly the same name."""
    return find_similar_products(
        read_table(spark, data_dir, "stg_dim_produto"), threshold
    )


def product_entity_resolution(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = MIN_JACCARD_SIMILARITY,
) -> DataFrame:
    """Store one canonical SKU for each group of duplicate product listings."""
    entities = resolve_products(
        read_table(spark, data_dir, "stg_dim_produto"), threshold
    )
    return store_entities(Lakehouse(spark, output_dir), PRODUCT_ENTITIES, entities)
