"""Data subject access and portability exports, and deadline tracking for all privacy requests."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from jazida.clock import RUN_DATE
from jazida.domain import EXPORT_REQUESTS
from jazida.functions.dates import month_key
from jazida.operators.frames import get_shuffle_partitions, union_all
from jazida.operators.keyed import latest_per_key
from jazida.operators.lookup import Lookup
from jazida.plans.staging import read_extracts
from jazida.session import run_in_parallel
from jazida.sources.csv_files import CSV_DIALECT
from jazida.sources.lakehouse import Lakehouse
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

log = logging.getLogger(__name__)

REQUESTS = "solicitacoes_titular"
DEADLINE_DAYS = 15

_REQUEST_KEY = ("solicitacao_id", "cliente_id")
_PROFILE_COLUMNS = ("nome", "cpf", "email", "data_cadastro")


def build_export_records(
    requests: DataFrame, extracts: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build one ``profile`` record and the customer's ``order`` records per open export request."""
    is_open_export = col("tipo").isin(*EXPORT_REQUESTS) & isnull("concluida_em")
    open_requests = requests.filter(is_open_export).select(*_REQUEST_KEY)
    subjects = Lookup(open_requests, ["cliente_id"])
    subject_extracts = subjects.join(extracts, "inner")
    profiles = latest_per_key(
        union_all([open_requests, subject_extracts]),
        ["solicitacao_id"],
        ["data_extracao"],
    )
    return union_all(
        [
            profiles.select(
                lit("profile").alias("record"), *_REQUEST_KEY, *_PROFILE_COLUMNS
            ),
            subjects.join(orders, "inner")
            .distinct()
            .withColumn("record", lit("order")),
        ]
    )


def write_exports(records: DataFrame, export_dir: str) -> None:
    """Write export records as both JSON and CSV, partitioned by request."""
    # Range partitioning keeps a small export in one file and spreads a large one across tasks.
    by_request = records.repartitionByRange(
        get_shuffle_partitions(records), "solicitacao_id", "pedido_id", "extraido_em"
    )

    def write(file_format: str, **options) -> None:
        writer = by_request.write.format(file_format).options(timeZone="UTC", **options)
        writer.partitionBy("solicitacao_id").save(f"{export_dir}/{file_format}")

    write_tasks = [partial(write, "json"), partial(write, "csv", **CSV_DIALECT)]
    run_in_parallel(records.sparkSession, write_tasks)


def summarize_exports(records: DataFrame) -> DataFrame:
    """Return the exported profile and order IDs for each request.

    Only distinct IDs are collected into a list, so the full order rows stay distributed.
    """
    order_ids = records.filter(col("record") == "order").select(
        "solicitacao_id", "pedido_id"
    )
    ids_by_request = (
        order_ids.distinct().groupBy("solicitacao_id").agg(collect_list("pedido_id"))
    )
    sorted_ids = coalesce(sort_array("ids"), array())
    return (
        records.filter(col("record") == "profile")
        .join(ids_by_request.toDF("solicitacao_id", "ids"), "solicitacao_id", "left")
        .select(
            *_REQUEST_KEY,
            *_PROFILE_COLUMNS,
            zeroifnull(array_size("ids")).cast("bigint").alias("order_count"),
            sorted_ids.alias("pedido_ids"),
        )
    )


def summarize_deadline_compliance(
    requests: DataFrame, run_date: date, deadline_days: int = DEADLINE_DAYS
) -> DataFrame:
    """Count completed and open requests within and past the deadline, by month and type."""
    days_to_complete = datediff("concluida_em", "recebida_em")
    days_open = when(isnull("concluida_em"), datediff(lit(run_date), "recebida_em"))
    return requests.groupBy(month_key("recebida_em").alias("ano_mes"), "tipo").agg(
        count("*").alias("requests"),
        count_if(days_to_complete <= deadline_days).alias("done_in_time"),
        count_if(days_to_complete > deadline_days).alias("done_late"),
        count_if(days_open <= deadline_days).alias("open_in_time"),
        count_if(days_open > deadline_days).alias("open_overdue"),
        avg(days_to_complete).alias("mean_days"),
    )


def subject_access_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export customer data as JSON and CSV for each open access or portability request."""
    lake = Lakehouse(spark, output_dir)
    requests, orders = (
        read_table(spark, data_dir, name) for name in (REQUESTS, "pedidos_vendas")
    )
    records = materialize(
        build_export_records(requests, read_extracts(lake, data_dir), orders)
    )
    export_dir = lake.delivery_folder("exports", "subjects")
    write_exports(records, export_dir)
    log.info("subject exports written to %s", export_dir)
    return summarize_exports(records)


def subject_request_deadlines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = DEADLINE_DAYS,
) -> DataFrame:
    """Track privacy requests against the legal deadline, by month and type."""
    return summarize_deadline_compliance(
        read_table(spark, data_dir, REQUESTS), run_date, days
    )
