"""Detect columns that contain PII. The scan outputs only counts, never the values themselves."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    trim,
    try_divide,
    zeroifnull,
)

from jazida.functions.labels import first_matching_label
from jazida.functions.text import matches_fully
from jazida.operators.frames import explode_structs, make_struct, union_all
from jazida.sources.raw import read_table

# Full-match patterns for individual and company tax IDs, email addresses and payment card numbers.
PATTERNS = {
    "cpf": r"\d{3}\.?\d{3}\.?\d{3}-?\d{2}",
    "cnpj": r"\d{2}\.?\d{3}\.?\d{3}/?\d{4}-?\d{2}",
    "email": r"[^@ ]+@[^@ ]+\.[^@ ]+",
    "card": r"\d{4}( ?\d{4}){3}",
}

# Minimum match rate for tagging a column without a data steward's review.
TAG_CONFIDENCE = 0.85

SCANNED_TABLES = ("clientes_cadastro", "pedidos_vendas", "stg_dim_produto")


def _match_counts(name: str) -> Column:
    """Aggregate a column into its non-empty value count and a map of match counts per pattern."""
    value = col(name)
    # Cheap prefilters skip regex evaluation for most values.
    has_at_sign = value.contains("@")
    starts_with_digit = F.ascii(value).between(ord("0"), ord("9"))
    counts = [
        count_if(
            (has_at_sign if "@" in pattern else starts_with_digit)
            & matches_fully(value, pattern)
        )
        for pattern in PATTERNS.values()
    ]
    counts_by_kind = map_from_arrays(lit(list(PATTERNS)), array(*counts))
    return make_struct(
        column_name=name, checked=count_if(value != ""), by_kind=counts_by_kind
    )


def classify_columns(
    df: DataFrame, tag_confidence: float = TAG_CONFIDENCE
) -> DataFrame:
    """Compute the match rate for each string column and PII type in a single scan."""
    string_cols = [name for name, sql_type in df.dtypes if sql_type == "string"]
    confidence = zeroifnull(try_divide("matched", "checked"))
    action = first_matching_label(
        {"tag": confidence >= tag_confidence, "review": confidence > 0}, "none"
    )
    return (
        df.withColumns({name: trim(name) for name in string_cols})
        .agg(explode_structs(map(_match_counts, string_cols)))
        .select("*", explode("by_kind").alias("kind", "matched"))
        .select("column_name", "kind", "checked", "matched")
        .withColumns({"confidence": confidence, "action": action})
    )


def pii_column_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: tuple[str, ...] = SCANNED_TABLES,
    tag_confidence: float = TAG_CONFIDENCE,
) -> DataFrame:
    """Classify string columns by the fraction of values matching a tax ID, email or card pattern."""

    def scan_table(name: str) -> DataFrame:
        findings = classify_columns(read_table(spark, data_dir, name), tag_confidence)
        return findings.select(lit(name).alias("table_name"), "*")

    return union_all(map(scan_table, tables))
