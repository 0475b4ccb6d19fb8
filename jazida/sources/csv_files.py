"""Spreadsheet-style CSV: a header row, quotes escaped by doubling, and preserved whitespace."""

from pyspark.sql import DataFrame, SparkSession

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with an explicit schema. Empty fields are null; a bad header or value fails fast."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(path, enforceSchema=False, mode="FAILFAST")
