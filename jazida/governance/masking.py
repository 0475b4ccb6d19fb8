"""Role-based masking and tokenization of personal data."""

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_replace, when

from jazida.errors import JazidaError
from jazida.functions.text import (
    ascii_digits,
    hide_digits,
    normalize_email,
    null_if_empty,
)
from jazida.functions.tokens import hmac_token, build_hmac_key
from jazida.governance.personal_data import TOKEN_COLUMNS, tag_personal_data
from jazida.plans.staging import read_extracts, read_register
from jazida.sources.lakehouse import ARCHIVE_SUFFIX, Lakehouse, TableSpec

CUSTOMERS = "clientes_cadastro"
PSEUDONYMS = TableSpec("silver", "cliente", "slv_cliente__pseudonimos")
SECRET_VARIABLE = "JAZIDA_TOKEN_SECRET"


@dataclass(frozen=True)
class MaskingPolicy:
    """A column masking function and the roles exempt from it."""

    mask: Callable[[Column], Column]
    exempt_roles: tuple[str, ...]

    def apply(self, value: Column, role: Column) -> Column:
        """Mask the value unless the role is exempt. Unknown or null roles get the masked value."""
        return when(role.isin(*self.exempt_roles), value).otherwise(self.mask(value))


def _mask_cpf_field(event: Column) -> Column:
    return regexp_replace(event, r'("cpf"\s*:\s*)("[^"]*"?|[0-9]+)', '$1"***"')


ANY_TABLE = "*"

# Masking policies by table and column. Wildcard policies apply unless a table overrides them, so
# an archive or a new table cannot accidentally expose a CPF.
POLICIES = {
    ANY_TABLE: {
        "cpf": MaskingPolicy(hide_digits, exempt_roles=("AUDITOR",)),
        "msg_value": MaskingPolicy(_mask_cpf_field, exempt_roles=("AUDITOR",)),
    }
}


def apply_masking_policies(
    df: DataFrame,
    table_name: str,
    role: Column | str | None,
    policies: Mapping[str, Mapping[str, MaskingPolicy]] = POLICIES,
) -> DataFrame:
    """Mask a table for a role and tag its PII columns. Archives inherit their source's policies."""
    source_table = table_name.removesuffix(ARCHIVE_SUFFIX)
    effective_policies = {
        **policies.get(ANY_TABLE, {}),
        **policies.get(source_table, {}),
    }
    masked_cols = {
        name: policy.apply(col(name), lit(role))
        for name, policy in effective_policies.items()
        if name in df.columns
    }
    return tag_personal_data(df.withColumns(masked_cols))


def pseudonymize(extracts: DataFrame, secret: str) -> DataFrame:
    """Return customer records with HMAC tokens for the CPF digits and normalized email address."""
    key = build_hmac_key(extracts.sparkSession, secret)
    normalized_values = ascii_digits("cpf"), normalize_email("email")
    tokens = [hmac_token(null_if_empty(value), key) for value in normalized_values]
    token_cols = (token.alias(name) for name, token in zip(TOKEN_COLUMNS, tokens))
    return extracts.select("cliente_id", "data_extracao", *token_cols).distinct()


def customer_role_masking(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    roles: tuple[str, ...] = ("AUDITOR", "BI_READER"),
) -> DataFrame:
    """Create a ``clientes_<role>`` temp view per role, masking the CPF for all but auditors.

    Returns the rows visible to each role.
    """
    customer_records = read_register(spark, data_dir, output_dir)
    customers = customer_records.select("cliente_id", "nome", "cpf", "email").distinct()
    for role in roles:
        apply_masking_policies(customers, CUSTOMERS, role).createOrReplaceTempView(
            f"`clientes_{role.lower()}`"
        )
    per_role = customers.select(explode(lit(list(roles))).alias("role"), "*")
    return apply_masking_policies(per_role, CUSTOMERS, col("role"))


def customer_pseudonymization(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Store customers with CPF and email tokens that analysts can use for joins and counts.

    ``secret`` defaults to the ``JAZIDA_TOKEN_SECRET`` environment variable.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE)
    if not secret:
        raise JazidaError(f"tokens need a secret: pass one or set {SECRET_VARIABLE}")
    lake = Lakehouse(spark, output_dir)
    return lake.store(PSEUDONYMS, pseudonymize(read_extracts(lake, data_dir), secret))
