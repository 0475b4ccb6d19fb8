"""The marketing audience, excluding anyone who opted out under any of their customer IDs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from jazida.clock import RUN_DATE
from jazida.domain import ANONYMIZATION, CONSENT_WITHDRAWN, ERASURE
from jazida.functions.money import round_to_cents, sum_money
from jazida.governance.personal_data import (
    REMOVED_SUBJECTS,
    load_removed_subjects,
    with_erase_flag,
)
from jazida.governance.subject_requests import REQUESTS
from jazida.learning.churn import CHURN_SCORES
from jazida.learning.segments import SEGMENT_MEMBERS
from jazida.learning.value import SPEND_FORECASTS
from jazida.marts.customers import read_purchases
from jazida.matching.entities import resolve_entities, usable_email
from jazida.operators.frames import union_all
from jazida.operators.keyed import latest_per_key
from jazida.operators.lookup import Lookup
from jazida.plans.staging import read_register
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

AUDIENCE = TableSpec("gold", "cliente", "gld_cliente__audiencia")
SUPPRESSED_CUSTOMERS = TableSpec("silver", "privacidade", "clientes_suprimidos")

# Tables from which suppressed customers are filtered out on read.
MARKETING_TABLES = (AUDIENCE, CHURN_SCORES, SPEND_FORECASTS, SEGMENT_MEMBERS)

_OPT_OUT_REQUEST_TYPES = (CONSENT_WITHDRAWN, ERASURE, ANONYMIZATION)


def find_suppressed_customers(
    extracts: DataFrame, opted_out_ids: DataFrame
) -> DataFrame:
    """Return the opted-out IDs and all other IDs of the same people, including former customers."""
    latest_records = latest_per_key(extracts, ["cliente_id"], ["data_extracao"])
    entities = materialize(resolve_entities(latest_records))
    opted_out_entities = (
        entities.join(opted_out_ids, "cliente_id", "semi")
        .select("entity_id")
        .distinct()
    )
    linked_customers = Lookup(materialize(opted_out_entities), ["entity_id"]).join(
        entities, "semi"
    )
    return (
        linked_customers.select("cliente_id").union(opted_out_ids).dropna().distinct()
    )


def apply_marketing_suppression(
    lake: Lakehouse, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Filter out suppressed customers if the table is one of ``MARKETING_TABLES``.

    Suppression is applied on read, so rebuilding scores cannot reintroduce these customers.
    """
    suppressed = lake.table(SUPPRESSED_CUSTOMERS)
    if (
        spec.full_name in {table.full_name for table in MARKETING_TABLES}
        and suppressed.exists()
    ):
        return df.join(suppressed.read(), "cliente_id", "anti")
    return df


def marketing_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the contactable customers with their email address and purchase summary.

    Customers who withdrew consent or requested erasure or anonymization are suppressed, and remain
    suppressed in later runs.
    """
    lake = Lakehouse(spark, output_dir)
    extracts = read_table(spark, data_dir, "clientes_cadastro")
    opt_out_dfs = [
        read_table(spark, data_dir, REQUESTS).filter(
            col("tipo").isin(*_OPT_OUT_REQUEST_TYPES)
        )
    ]
    if lake.table(SUPPRESSED_CUSTOMERS).exists():
        opt_out_dfs.append(lake.table(SUPPRESSED_CUSTOMERS).read())
    if lake.table(REMOVED_SUBJECTS).exists():
        opt_out_dfs.append(
            with_erase_flag(extracts, load_removed_subjects(lake)).dropna(
                subset="erase"
            )
        )
    opted_out_ids = union_all(df.select("cliente_id") for df in opt_out_dfs).distinct()
    suppressed = lake.store(
        SUPPRESSED_CUSTOMERS, find_suppressed_customers(extracts, opted_out_ids)
    )

    customers = read_register(spark, data_dir, output_dir)
    customer_emails = customers.select(
        "cliente_id", usable_email("email").alias("email")
    ).dropna()
    purchases = read_purchases(spark, data_dir).filter(col("data_pedido") <= run_date)
    purchase_summary = purchases.groupBy("cliente_id").agg(
        count("*").alias("purchases"),
        sum_money("valor_total").alias("spend"),
        F.max("data_pedido").alias("last_purchase"),
    )
    audience = customer_emails.distinct().join(suppressed, "cliente_id", "anti")
    zero_filled = {
        "purchases": zeroifnull("purchases"),
        "spend": round_to_cents(zeroifnull("spend")),
    }
    return lake.store(
        AUDIENCE,
        audience.join(purchase_summary, "cliente_id", "left").withColumns(zero_filled),
    )
