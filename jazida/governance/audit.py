"""Access log audits: personal data reads, bulk reads and tamper detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from jazida.clock import NOW
from jazida.functions.dates import utc_date
from jazida.functions.labels import first_matching_label
from jazida.governance.access import ACCESS_LOG, can_read
from jazida.governance.lineage import CUSTOMER_SOURCES, find_downstream_tables
from jazida.operators.lookup import Lookup
from jazida.quality.gates import report_failures
from jazida.quality.rules import ERROR
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.table import VersionedTable
from jazida.sources.workspace import materialize

LOG_SEALS = TableSpec("gold", "auditoria", "selos_acessos")

# Alert when a user's daily reads exceed this many bytes, or this multiple of their recent median.
MAX_DAILY_BYTES = 1024**4
MAX_BASELINE_RATIO = 10.0
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7

_ID_BITS = 64
_BRANCH_BITS = 16


def summarize_personal_data_reads(access_log: DataFrame) -> DataFrame:
    """Summarize reads of customer sources and their downstream tables by user and role."""
    reads = access_log.select(
        "query_id",
        "executed_at",
        "usuario",
        "papel",
        explode("objetos_lidos").alias("objeto"),
    )
    downstream_lookup = Lookup(
        find_downstream_tables(access_log, CUSTOMER_SOURCES), ["objeto"]
    )
    return (
        downstream_lookup.join(reads)
        .filter(isnotnull("hops") | col("objeto").startswith(CUSTOMER_SOURCES))
        .distinct()
        .groupBy("usuario", "papel")
        .agg(
            count("*").alias("table_reads"),
            count_if(~can_read(col("papel"), "objeto")).alias("forbidden_reads"),
            F.max("executed_at").alias("last_read_at"),
        )
    )


def compute_daily_read_volumes(
    access_log: DataFrame, max_bytes: int, max_times_usual: float
) -> DataFrame:
    """Compute each user's daily bytes read and compare with the median of their recent active days."""
    daily_volumes = (
        access_log.select(
            "query_id", "usuario", utc_date("executed_at").alias("dia"), "bytes_lidos"
        )
        .distinct()
        .groupBy("usuario", "dia")
        .agg(zeroifnull(F.sum("bytes_lidos")).alias("bytes_read"))
    )
    user_window = Window.partitionBy("usuario").orderBy(unix_date("dia"))
    baseline_window = user_window.rangeBetween(-BASELINE_DAYS, -1)
    volume = col("bytes_read")
    has_baseline = count("*").over(baseline_window) >= MIN_BASELINE_DAYS
    baseline = when(has_baseline, percentile(volume, 0.5).over(baseline_window))
    threshold = least(lit(max_bytes), col("usual_bytes") * max_times_usual)
    return daily_volumes.withColumn("usual_bytes", baseline).withColumn(
        "is_alert", volume > threshold
    )


def compute_daily_digests(access_log: DataFrame) -> DataFrame:
    """Compute a SHA-256 ``digest`` of each day's distinct rows, ignoring row order and file layout.

    The digest is the root of a Merkle tree over query ID ranges, with at most 2**16 children per node.
    """
    dated_log = access_log.withColumn("dia", utc_date("executed_at"))
    record = struct(*access_log.columns).withField(
        "executed_at", unix_micros("executed_at")
    )
    nodes = dated_log.select(
        "dia", "query_id", sha2(to_json(record), 256), lit(1)
    ).distinct()
    nodes = nodes.toDF("dia", "place", "digest", "queries")
    child_digests = array_join(sort_array(collect_list("digest")), "")
    for _ in range(_ID_BITS // _BRANCH_BITS):
        parent_id = shiftrightunsigned("place", _BRANCH_BITS).alias("place")
        nodes = nodes.groupBy("dia", parent_id).agg(
            F.sum("queries").alias("queries"), sha2(child_digests, 256).alias("digest")
        )
    return nodes.drop("place")


def verify_and_seal(digest_table: VersionedTable, digests: DataFrame) -> DataFrame:
    """Verify daily digests against stored ones and append new days. Stored digests are immutable."""
    stored = (
        digest_table.read() if digest_table.exists() else digests.limit(0)
    ).select("dia", "digest")
    conditions = {
        "new": isnull("seal"),
        "missing": isnull("digest"),
        "altered": col("digest") != col("seal"),
    }
    joined = digests.join(stored.toDF("dia", "seal"), "dia", "full")
    results = materialize(
        joined.withColumn("status", first_matching_label(conditions, "intact")).drop(
            "seal"
        )
    )
    digest_table.append(results.filter("status = 'new'").drop("status"))
    return results


def personal_data_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who reads customer data, directly or downstream, and whether they are authorized."""
    return summarize_personal_data_reads(read_table(spark, data_dir, ACCESS_LOG))


def bulk_read_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_daily_bytes: int = MAX_DAILY_BYTES,
    max_times_usual: float = MAX_BASELINE_RATIO,
) -> DataFrame:
    """Flag days when a user's read volume is unusually high, a sign of possible data exfiltration."""
    access_log = read_table(spark, data_dir, ACCESS_LOG)
    return compute_daily_read_volumes(access_log, max_daily_bytes, max_times_usual)


def access_log_integrity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = NOW,
    fail_on_error: bool = False,
) -> DataFrame:
    """Store a digest for each completed day of the access log and check stored days for tampering."""
    access_log = read_table(spark, data_dir, ACCESS_LOG)
    digests = compute_daily_digests(
        access_log.filter(utc_date("executed_at") < utc_date(lit(now)))
    )
    results = verify_and_seal(Lakehouse(spark, output_dir).table(LOG_SEALS), digests)
    failure_count = results.filter(col("status").isin("altered", "missing")).count()
    report_failures(
        "logged days that differ from their seal", failure_count, ERROR, fail_on_error
    )
    return results
