"""PII column classification and enforcement of customer privacy directives.

Raw extracts still contain values that customers have had erased or corrected. The lakehouse
therefore persists those requests as directives, and every job applies them when reading extracts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, md5, struct, when

from jazida.operators.lookup import Lookup
from jazida.sources.lakehouse import Lakehouse, TableSpec

# Classification of each PII column, regardless of the table it appears in.
PERSONAL_DATA = {"nome": "confidencial", "cpf": "restrito", "email": "confidencial"}
TOKEN_COLUMNS = ("cpf_token", "email_token")

# Schema: ``subject_key`` (MD5 of the customer ID), ``erase`` (true to erase, false to anonymize).
REMOVED_SUBJECTS = TableSpec("silver", "privacidade", "titulares_removidos")

# Schema: ``cliente_id``, the PII columns, and ``corrected`` (names of the corrected columns).
CORRECTIONS = TableSpec("bronze", "cliente", "correcoes_vigentes")


def tag_personal_data(df: DataFrame) -> DataFrame:
    """Tag PII columns in their metadata, which is preserved in views, tables and archives."""
    for name, classification in PERSONAL_DATA.items():
        if name in df.columns:
            tags = {"pii": name, "classification": classification}
            df = df.withMetadata(name, df.schema[name].metadata | tags)
    return df


def get_personal_columns(df: DataFrame) -> list[str]:
    """Return the customer PII and token columns, or ``[]`` if there is no string ``cliente_id``."""
    if ("cliente_id", "string") not in df.dtypes:
        return []
    return [name for name in (*PERSONAL_DATA, *TOKEN_COLUMNS) if name in df.columns]


def apply_privacy_directives(lake: Lakehouse, extracts: DataFrame) -> DataFrame:
    """Apply stored corrections, anonymizations and erasures to raw customer extracts."""
    if lake.table(CORRECTIONS).exists():
        extracts = apply_corrections(extracts, lake.table(CORRECTIONS).read())
    if lake.table(REMOVED_SUBJECTS).exists():
        extracts = remove_subject_data(extracts, load_removed_subjects(lake))
    return extracts


def load_removed_subjects(lake: Lakehouse) -> Lookup:
    """Load ``REMOVED_SUBJECTS`` as a lookup keyed by ``subject_key``."""
    return Lookup(lake.table(REMOVED_SUBJECTS).read(), ["subject_key"])


def with_erase_flag(df: DataFrame, subjects: Lookup) -> DataFrame:
    """Add the ``erase`` flag, which is null for customers without a removal request."""
    return subjects.join(df.withColumn("subject_key", md5("cliente_id"))).drop(
        "subject_key"
    )


def remove_subject_data(
    df: DataFrame, subjects: Lookup, keep_rows: bool = False
) -> DataFrame:
    """Null out the subjects' PII, and drop erased subjects' rows unless ``keep_rows`` is set."""
    redacted_cols = {
        name: when(isnull("erase"), col(name)) for name in get_personal_columns(df)
    }
    retained = with_erase_flag(df, subjects).filter(
        ~col("erase").eqNullSafe(True) | keep_rows
    )
    return retained.withColumns(redacted_cols).select(*df.columns)


def apply_corrections(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite corrected customer fields with their values from ``CORRECTIONS``."""
    updates = corrections.select("cliente_id", struct("*").alias("asked"))
    corrected_cols = {
        name: expr(
            f"IF(array_contains(asked.corrected, '{name}'), asked.{name}, {name})"
        )
        for name in PERSONAL_DATA
    }
    return (
        Lookup(updates, ["cliente_id"])
        .join(df)
        .withColumns(corrected_cols)
        .select(*df.columns)
    )
