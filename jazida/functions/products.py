"""Product features, available as column expressions and SQL UDFs."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, lower, regexp_extract, translate

from jazida.functions.labels import first_matching_label
from jazida.functions.text import null_if_empty, strip_sql

# Price buckets with their exclusive upper bounds in BRL; higher prices are premium.
PRICE_BUCKETS = {"LOW": 50, "MEDIUM": 200, "HIGH": 500}
TOP_BUCKET = "PREMIUM"

_TRAILING_DIGITS = r"(?<![0-9])([0-9]++)\z"
_BUCKET_CASES = " ".join(
    f"WHEN price < {limit} THEN '{name}'" for name, limit in PRICE_BUCKETS.items()
)

SQL_FUNCTIONS = {
    "PRICE_BUCKET(price DOUBLE) RETURNS STRING": (
        f"CASE WHEN price IS NULL THEN 'UNKNOWN' {_BUCKET_CASES} ELSE '{TOP_BUCKET}' END"
    ),
    "NORMALIZE_PRICE(price DOUBLE, low DOUBLE, high DOUBLE) RETURNS DOUBLE": (
        "IF(low = high AND price IS NOT NULL, 0.5D, round(try_divide(price - low, high - low), 4))"
    ),
    "CATEGORY_FLAG(category STRING, target STRING) RETURNS INT": (
        f"IF(lower({strip_sql('category')}) = lower({strip_sql('target')}), 1, 0)"
    ),
    "SKU_NUMERIC_SUFFIX(sku STRING) RETURNS BIGINT": (
        f"try_cast(regexp_extract(sku, r'{_TRAILING_DIGITS}', 1) AS BIGINT)"
    ),
    "NAME_COMPLEXITY(name STRING) RETURNS INT": f"coalesce(length({strip_sql('name')}), 0)",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Create or replace the feature functions for this session.

    Catalyst inlines SQL UDFs, so calling them has no Python overhead.
    """
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def price_bucket(price: Column) -> Column:
    """Bucket a price for the feature table. Unlike ``PRICE_BUCKET``, this maps null to premium."""
    return first_matching_label(
        {name: price < limit for name, limit in PRICE_BUCKETS.items()}, TOP_BUCKET
    )


def sku_numeric_suffix(sku: Column | str) -> Column:
    """Extract a SKU's trailing digits as a bigint, or null if there are none or they overflow."""
    return null_if_empty(regexp_extract(sku, _TRAILING_DIGITS, 1)).try_cast("bigint")


def category_flag_name(category: Column | str) -> Column:
    """Return a category's one-hot column name, such as ``is_som_e_video``."""
    return concat(lit("is_"), translate(lower(null_if_empty(category)), " -", "__"))
