"""Seeds: small reference tables maintained manually as CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, isnull

from jazida.functions.labels import matching_labels
from jazida.sources.csv_files import read_csv
from jazida.sources.filesystem import StoragePath
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.schemas import RAW_SCHEMAS

PRICE_LIST = TableSpec("silver", "produto", "dim_produto")
PRICE_LIST_KEYS = ("id", "produto_id")


def read_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price list in a data folder: ``dim_produto.csv`` if it is there, else the raw table."""
    csv_path = f"{data_dir}/{PRICE_LIST.name}.csv"
    if StoragePath(spark, csv_path).exists():
        return read_csv(spark, csv_path, RAW_SCHEMAS[PRICE_LIST.name])
    return read_table(spark, data_dir, PRICE_LIST.name)


def with_failed_tests(price_list: DataFrame) -> DataFrame:
    """Add a column listing each row's failed tests, so the maintainer knows which rows to fix.

    The list is maintained manually and stays small, so plain window functions are sufficient.
    """
    failures = {f"not_null_{name}": isnull(name) for name in price_list.columns}
    for key in PRICE_LIST_KEYS:
        failures[f"unique_{key}"] = count(key).over(Window.partitionBy(key)) > 1
    return price_list.withColumn("failed_tests", matching_labels(failures))


def load_price_list(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored price list with the seed data and show the tests each row fails."""
    stored = Lakehouse(spark, output_dir).store(
        PRICE_LIST, read_price_list(spark, data_dir)
    )
    return with_failed_tests(stored)
