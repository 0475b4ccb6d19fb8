"""Apply data subject correction requests to stored customer data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    exists,
    isnull,
    lit,
    md5,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from jazida.domain import CORRECTION
from jazida.functions.labels import first_matching_label
from jazida.governance.erasure import filter_removal_requests, read_customer_extracts
from jazida.governance.personal_data import (
    CORRECTIONS,
    PERSONAL_DATA,
    REMOVED_SUBJECTS,
    apply_corrections,
)
from jazida.governance.subject_requests import REQUESTS
from jazida.operators.frames import union_all
from jazida.operators.keyed import latest_per_key
from jazida.operators.lookup import Lookup
from jazida.operators.ranges import any_of
from jazida.plans.bronze import BRONZE_CUSTOMERS, open_bronze
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

CORRECTION_LOG = TableSpec("gold", "privacidade", "registro_correcoes")
REJECTED_CORRECTIONS = TableSpec("gold", "privacidade", "correcoes_recusadas")

APPLIED = "applied"


def validate_corrections(
    corrections: DataFrame, requests: DataFrame, removed_subjects: DataFrame
) -> DataFrame:
    """Return each correction with its customer and ``outcome``: applied, or a rejection reason.

    Valid corrections are deduplicated per customer and field, keeping the latest request's and
    breaking ties by the highest correction ID. Corrections for customers whose ``subject_key`` is
    in ``removed_subjects`` are rejected.
    """
    removed_lookup = Lookup(
        removed_subjects.distinct().withColumn("is_removed", lit(True)), ["subject_key"]
    )
    with_requests = Lookup(requests, ["solicitacao_id"]).join(corrections)
    rejection_rules = {
        "no_correction_request": ~col("tipo").eqNullSafe(CORRECTION),
        "no_customer": isnull("cliente_id"),
        "unknown_field": ~col("campo").isin(*PERSONAL_DATA).eqNullSafe(True),
        "customer_removed": col("is_removed"),
    }
    validated = removed_lookup.join(
        with_requests.withColumn("subject_key", md5("cliente_id"))
    )
    validated = materialize(
        validated.withColumn(
            "outcome", first_matching_label(rejection_rules, "superseded")
        )
    )
    latest = latest_per_key(
        validated.filter("outcome = 'superseded'"),
        ["cliente_id", "campo"],
        ["recebida_em", "correcao_id"],
    )
    rejected = validated.join(latest.select("correcao_id"), "correcao_id", "anti")
    return union_all([latest.withColumn("outcome", lit(APPLIED)), rejected])


def pivot_corrections(corrections: DataFrame) -> DataFrame:
    """Pivot applied corrections into one ``CORRECTIONS`` row per customer."""
    field, value = col("campo"), col("valor_novo")
    return corrections.groupBy("cliente_id").agg(
        *(F.max(when(field == name, value)).alias(name) for name in PERSONAL_DATA),
        sort_array(collect_list(field)).alias("corrected"),
    )


def find_rows_to_correct(extracts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each customer row once per request (``solicitacao_id``) that changes it."""
    correction_list = collect_list(struct("campo", "valor_novo")).alias("lines")
    per_request = Lookup(
        corrections.groupBy("cliente_id", "solicitacao_id").agg(correction_list),
        ["cliente_id"],
    )
    has_changes = exists(
        "lines",
        lambda correction: any_of(
            (correction["campo"] == name)
            & ~correction["valor_novo"].eqNullSafe(col(name))
            for name in PERSONAL_DATA
        ),
    )
    return per_request.join(extracts, "inner").filter(has_changes)


def subject_correction(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply correction requests and return the updated customer extracts.

    Corrections are persisted and applied to all future extracts. The logs record the number of rows
    changed per request and the rejected corrections, but no personal data values.
    """
    lake = Lakehouse(spark, output_dir)
    requests = read_table(spark, data_dir, REQUESTS)
    open_bronze(lake, BRONZE_CUSTOMERS, data_dir)
    removed_subjects = filter_removal_requests(requests).select(
        md5("cliente_id").alias("subject_key")
    )
    if lake.table(REMOVED_SUBJECTS).exists():
        removed_subjects = removed_subjects.union(
            lake.table(REMOVED_SUBJECTS).read().select("subject_key")
        )
    raw_corrections = read_table(spark, data_dir, "correcoes_titular")
    validated = materialize(
        validate_corrections(raw_corrections, requests, removed_subjects)
    )
    applied, rejected = (
        validated.filter(f"outcome {op} '{APPLIED}'") for op in ("=", "!=")
    )

    change_counts = (
        find_rows_to_correct(read_customer_extracts(lake), applied)
        .groupBy("solicitacao_id")
        .count()
    )
    logs = {
        CORRECTION_LOG: requests.filter(col("tipo") == CORRECTION)
        .join(change_counts, "solicitacao_id", "left")
        .select("solicitacao_id", zeroifnull("count").alias("rows_changed")),
        REJECTED_CORRECTIONS: rejected.select(
            "correcao_id", "solicitacao_id", "outcome"
        ),
    }
    for spec, log_df in logs.items():
        lake.table(spec).append(log_df.withColumn("logged_at", current_timestamp()))

    corrections_table = lake.table(CORRECTIONS)
    corrections_table.merge(pivot_corrections(applied), ["cliente_id"])
    for table in map(lake.table, (BRONZE_CUSTOMERS, BRONZE_CUSTOMERS.archive)):
        if table.exists():
            files = table.files_holding(lambda df: find_rows_to_correct(df, applied))
            table.rewrite(
                files, lambda df: apply_corrections(df, corrections_table.read())
            )
    return read_customer_extracts(lake)
