"""Document table schema and reader, and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from jazida.sources.raw import table_location

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ["doc_order", "text_hash"]

_MAX_DOC_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan ``documents.parquet`` or ``documents/`` in a data folder."""
    return spark.read.schema(DOCUMENTS).parquet(
        str(table_location(spark, data_dir, "documents"))
    )


def words(text: Column | str) -> Column:
    """Split text into an array of words. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def doc_order() -> Column:
    """Return a sort key that orders by ``doc_id`` with nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which distinguish documents with null or duplicate ids."""
    return [doc_order().alias("doc_order"), xxhash64("text").alias("text_hash")]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack ``row`` with a new ``text``. If the text changed, update ``n_chars`` when present."""
    updated_row = col("row").withField("text", col("text"))
    for field in packed_df.schema["row"].dataType:
        if field.name == "n_chars":
            updated_row = updated_row.withField(
                "n_chars", length("text").cast(field.dataType)
            )
    is_unchanged = col("text").eqNullSafe(col("row.text"))
    output_row = when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    return (
        packed_df.select("row", text.alias("text")).select(output_row).select("row.*")
    )


def sample_texts(docs: DataFrame, max_documents: int, seed: int) -> DataFrame:
    """Sample at most ``max_documents`` distinct texts, using a hash for reproducibility."""
    fraction = 2 * max_documents / max(docs.count(), 1)
    hashed_df = docs.select(
        "text", uniform(lit(seed), "doc_id", "text").alias("draw")
    ).dropna()
    sampled_df = (
        hashed_df.filter(col("draw") < fraction)
        .groupBy("text")
        .agg(F.min("draw").alias("draw"))
    )
    return sampled_df.orderBy("draw").limit(max_documents).select("text")


def uniform(*values: Column | str) -> Column:
    """Hash the given values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, even if ``body`` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]
