"""CPF column checks. The output contains validation results and counts, never CPF values."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from jazida.functions.cpf import classify_cpf, is_formatted, is_masked, mask_cpf
from jazida.operators.frames import explode_structs, make_struct
from jazida.plans.staging import read_register
from jazida.quality.rules import ERROR, PASS
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

log = logging.getLogger(__name__)


def audit_cpf_masking(raw_extracts: DataFrame) -> DataFrame:
    """Count the CPFs that staging exposes per extract, with masking enabled and disabled."""

    def audit_variant(variant: str, staged_cpf: Column) -> Column:
        failures = count_if(~is_masked(staged_cpf))
        return make_struct(
            variant=variant,
            checked=count(staged_cpf),
            failures=failures,
            raw_formatted=count_if(is_formatted(staged_cpf)),
            status=when(failures == 0, PASS).otherwise(ERROR),
        )

    variants = [
        audit_variant("masked", mask_cpf("cpf")),
        audit_variant("unmasked", col("cpf")),
    ]
    return raw_extracts.groupBy("data_extracao").agg(explode_structs(variants))


def validate_cpfs(customers: DataFrame) -> DataFrame:
    """Classify each customer's CPF as valid or give the reason it is invalid."""
    return customers.select(
        "cliente_id", classify_cpf("cpf").alias("verdict")
    ).distinct()


def cpf_mask_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per extract that staging masks every CPF, and what the unmask flag would expose."""
    return audit_cpf_masking(read_table(spark, data_dir, "clientes_cadastro"))


def cpf_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CPF check digits of every registered customer and log the count per result."""
    results = materialize(validate_cpfs(read_register(spark, data_dir)))
    log.info("CPF verdicts: %s", dict(results.groupBy("verdict").count().collect()))
    return results
