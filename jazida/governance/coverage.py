"""Audit PII masking coverage by role across the stored customer tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from jazida.clock import NOW
from jazida.governance.access import allowed_roles
from jazida.governance.masking import apply_masking_policies
from jazida.governance.personal_data import PERSONAL_DATA
from jazida.governance.retention import BRONZE_RETENTION_DAYS, archive_bronze
from jazida.operators.frames import (
    explode_structs,
    create_literal_df,
    make_struct,
    union_all,
)
from jazida.plans.bronze import BRONZE_CUSTOMERS, open_bronze
from jazida.plans.customer_history import CUSTOMER_HISTORY, apply_extracts
from jazida.plans.staging import mask_customers, read_register
from jazida.sources.lakehouse import Lakehouse, TableSpec

CUSTOMER_TABLES = (BRONZE_CUSTOMERS, BRONZE_CUSTOMERS.archive, CUSTOMER_HISTORY)


def audit_masking_coverage(lake: Lakehouse, spec: TableSpec) -> DataFrame:
    """Return each PII column's tag and post-masking statistics for every role with read access."""
    roles_struct = make_struct(roles=allowed_roles(lit(spec.full_name)))
    roles = create_literal_df(lake.spark, [roles_struct]).first().roles
    per_role = lake.table(spec).read().withColumn("role", explode(lit(roles)))
    masked_df = apply_masking_policies(per_role, spec.name, col("role"))
    audits = union_all(_audit_column(masked_df, name, roles) for name in PERSONAL_DATA)
    return audits.select(lit(spec.name).alias("table_name"), "*")


def _audit_column(masked_df: DataFrame, column: str, roles: list[str]) -> DataFrame:
    """Profile a column per role, grouping only by value since most roles see the same values."""
    role_counts = (count_if(col("role") == role).alias(role) for role in roles)
    value_counts = masked_df.filter(isnotnull(column)).groupBy(column).agg(*role_counts)
    flagged = value_counts.withColumn("has_digit", col(column).rlike("[0-9]"))

    def build_role_stats(role: str) -> Column:
        return make_struct(
            role=role,
            column_name=column,
            pii_tag=masked_df.schema[column].metadata["pii"],
            filled=zeroifnull(F.sum(role)),
            distinct_values=count_if(col(role) > 0),
            with_digits=zeroifnull(F.sum(when(col("has_digit"), col(role)))),
        )

    return flagged.agg(explode_structs(map(build_role_stats, roles)))


def pii_policy_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = NOW
) -> DataFrame:
    """Build the tagged bronze, archive and history customer tables and audit masking by role."""
    lake = Lakehouse(spark, output_dir)
    open_bronze(lake, BRONZE_CUSTOMERS, data_dir)
    today = now.astimezone(UTC).date()
    archive_bronze(
        lake, BRONZE_CUSTOMERS, today - timedelta(days=BRONZE_RETENTION_DAYS)
    )
    customers = read_register(spark, data_dir, output_dir)
    apply_extracts(lake.table(CUSTOMER_HISTORY), mask_customers(customers))
    return union_all(audit_masking_coverage(lake, spec) for spec in CUSTOMER_TABLES)
