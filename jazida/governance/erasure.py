"""Permanently erase or anonymize customer data across all stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    md5,
    split,
    zeroifnull,
)

from jazida.domain import ANONYMIZATION, ERASURE
from jazida.governance.personal_data import (
    REMOVED_SUBJECTS,
    get_personal_columns,
    load_removed_subjects,
    with_erase_flag,
    remove_subject_data,
)
from jazida.governance.subject_requests import REQUESTS
from jazida.matching.entities import CUSTOMER_DIMENSION, build_customer_dimension
from jazida.operators.frames import union_all
from jazida.operators.lookup import Lookup
from jazida.plans.bronze import BRONZE_CUSTOMERS, LOAD_PARTITION_COLUMNS, open_bronze
from jazida.quality.gates import report_failures
from jazida.quality.rules import ERROR
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.table import VersionedTable

ERASURE_LOG = TableSpec("gold", "privacidade", "registro_eliminacoes")
PENDING_DELETIONS = TableSpec("gold", "privacidade", "eliminacoes_pendentes")


def filter_removal_requests(requests: DataFrame) -> DataFrame:
    """Return erasure and anonymization requests, which apply whether open or completed."""
    return requests.filter(col("tipo").isin(ERASURE, ANONYMIZATION))


def count_affected_rows(removal_requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the stored rows affected by each request, omitting customer identifiers."""
    row_counts = customers.groupBy("cliente_id").count()
    return removal_requests.join(row_counts, "cliente_id", "left").select(
        "solicitacao_id", "tipo", zeroifnull("count").alias("rows_affected")
    )


def upsert_removed_subjects(lake: Lakehouse, removal_requests: DataFrame) -> None:
    """Upsert into ``REMOVED_SUBJECTS``, never dropping a key. Erasure overrides anonymization."""
    table = lake.table(REMOVED_SUBJECTS)
    key = md5("cliente_id")
    is_erasure = col("tipo") == ERASURE
    updates = removal_requests.select(
        key.alias("subject_key"), is_erasure.alias("erase")
    ).dropna()
    combined = updates.union(table.read()) if table.exists() else updates
    table.replace(combined.groupBy("subject_key").agg(bool_or("erase").alias("erase")))


def erase_subjects(
    table: VersionedTable, subjects: Lookup, keep_rows: bool
) -> list[str]:
    """Erase or anonymize customers in a table and purge its version history.

    With ``keep_rows`` (e.g. for financial records), erasure only nulls out the PII columns. Only
    files that still contain data to remove are rewritten. Returns the paths written by other runs
    that are still pending deletion.
    """

    def find_rows_to_erase(df: DataFrame) -> DataFrame:
        has_pii = coalesce(*get_personal_columns(df)).isNotNull()
        subject_rows = with_erase_flag(df, subjects).filter(isnotnull("erase"))
        return subject_rows.filter(has_pii | (col("erase") & (not keep_rows)))

    if files := table.files_holding(find_rows_to_erase):
        table.rewrite(files, lambda df: remove_subject_data(df, subjects, keep_rows))
    return table.purge_history()


def apply_erasure_requests(
    lake: Lakehouse, data_dir: str, requests: DataFrame, fail_on_error: bool = False
) -> None:
    """Apply removal requests to all stored tables and persist them for future loads.

    Superseded files written by other runs are no longer readable through any table, but the library
    does not delete them. Their paths are recorded in ``PENDING_DELETIONS`` and reported as errors
    on every run until a storage administrator deletes them.
    """
    removal_requests = filter_removal_requests(requests)
    upsert_removed_subjects(lake, removal_requests)
    table_dfs = {spec: lake.table(spec).read() for spec in lake.stored_tables()}
    pii_specs = [spec for spec, df in table_dfs.items() if get_personal_columns(df)]
    log_df = union_all(
        count_affected_rows(removal_requests, table_dfs[spec]).withColumn(
            "table_name", lit(spec.full_name)
        )
        for spec in pii_specs
    )
    lake.table(ERASURE_LOG).append(log_df.withColumn("logged_at", current_timestamp()))
    # Rebuild the dimension: a golden record holds its members' values under just one of their IDs.
    if CUSTOMER_DIMENSION in pii_specs:
        build_customer_dimension(lake, data_dir)
    subjects = load_removed_subjects(lake)
    pending_paths = []
    for spec in pii_specs:
        keep_rows = spec.domain != BRONZE_CUSTOMERS.domain
        pending_paths += erase_subjects(lake.table(spec), subjects, keep_rows)
    path_col = explode(
        array_remove(split(lit("\n".join(pending_paths)), "\n"), "")
    ).alias("path")
    lake.table(PENDING_DELETIONS).replace(
        lake.spark.range(1, numPartitions=1).select(path_col)
    )
    message = f"erasure incomplete, paths to delete in {PENDING_DELETIONS.full_name}"
    report_failures(message, len(pending_paths), ERROR, fail_on_error)


def read_customer_extracts(lake: Lakehouse) -> DataFrame:
    """Read the customer extracts from the bronze table and its archive."""
    tables = map(lake.table, (BRONZE_CUSTOMERS, BRONZE_CUSTOMERS.archive))
    return union_all(table.read() for table in tables if table.exists()).drop(
        *LOAD_PARTITION_COLUMNS
    )


def subject_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Apply erasure and anonymization requests and return the updated customer extracts.

    Covers every stored table containing a customer's name, CPF or email, including archives.
    """
    lake = Lakehouse(spark, output_dir)
    open_bronze(lake, BRONZE_CUSTOMERS, data_dir)
    apply_erasure_requests(
        lake, data_dir, read_table(spark, data_dir, REQUESTS), fail_on_error
    )
    return read_customer_extracts(lake)
