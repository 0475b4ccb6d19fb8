"""Schema contract validation and schema drift detection for stored files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    inline_outer,
    isnull,
    map_from_entries,
    map_values,
    map_zip_with,
    when,
)

from jazida.functions.labels import first_matching_label
from jazida.functions.text import recode
from jazida.operators.frames import make_struct
from jazida.operators.ordered import OrderedGroups
from jazida.sources.raw import read_table

# The schemas agreed with the producers of bronze files.
DECLARED_FILE_COLUMNS = {
    "pedidos_vendas": {
        "pedido_id": "string",
        "cliente_id": "string",
        "data_pedido": "date",
        "valor_total": "double",
        "status": "string",
        "vendedor_id": "string",
        "canal_venda": "string",
    },
    "clientes_cadastro": {
        "cliente_id": "string",
        "nome": "string",
        "cpf": "string",
        "email": "string",
        "data_cadastro": "date",
    },
}

_VIOLATION_TYPES = {
    "added": "unexpected",
    "removed": "missing",
    "retyped": "wrong_type",
}


def diff_schemas(old: Column, new: Column) -> Column:
    """Compare two schemas given as arrays of ``(nome, tipo)``, ignoring column order.

    Returns an array of ``(column_name, change, old_type, new_type)``, or null if either is null.
    """

    def diff_column(name: Column, old_type: Column, new_type: Column) -> Column:
        change = first_matching_label(
            {"added": old_type.isNull(), "removed": new_type.isNull()}, "retyped"
        )
        diff = make_struct(
            column_name=name, change=change, old_type=old_type, new_type=new_type
        )
        return when(~old_type.eqNullSafe(new_type), diff)

    diffs_by_name = map_zip_with(
        map_from_entries(old), map_from_entries(new), diff_column
    )
    return array_compact(map_values(diffs_by_name))


def find_contract_violations(
    files: DataFrame,
    declared_schemas: Mapping[str, Mapping[str, str]] = DECLARED_FILE_COLUMNS,
) -> DataFrame:
    """Return one row per column violation or unreadable file among the active bronze files."""
    schema_arrays = {
        table: array(
            *(make_struct(nome=name, tipo=dtype) for name, dtype in columns.items())
        )
        for table, columns in declared_schemas.items()
    }
    table = col("tabela")
    changes = diff_schemas(recode(table, schema_arrays), col("colunas"))
    unreadable = when(col("unreadable"), "unreadable")
    return (
        files.filter(
            (col("camada") == "bronze")
            & isnull("replaced_at")
            & table.isin(*declared_schemas)
        )
        .select(
            "caminho",
            table,
            isnull("colunas").alias("unreadable"),
            inline_outer(changes),
        )
        .select(
            "caminho",
            "tabela",
            "column_name",
            coalesce(unreadable, recode(col("change"), _VIOLATION_TYPES)).alias(
                "problem"
            ),
            col("old_type").alias("declared_type"),
            col("new_type").alias("actual_type"),
        )
        .dropna(subset="problem")
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the column changes between consecutive readable files of each table."""
    table_key = ["camada", "tabela"]
    readable = files.dropna(subset="colunas").select(
        *table_key, "modified_at", "caminho", "colunas"
    )
    ordered_files = OrderedGroups(readable, table_key, ["modified_at", "caminho"])
    old_schema = col("previous.colunas")
    new_schema = col("colunas")
    return (
        ordered_files.with_neighbours(previous=["colunas"])
        .filter(old_schema != new_schema)
        .select(
            *table_key,
            "caminho",
            "modified_at",
            inline(diff_schemas(old_schema, new_schema))
        )
        .withColumn("breaking", col("change") != "added")
    )


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze files that violate their table's declared schema."""
    return find_contract_violations(read_table(spark, data_dir, "arquivos_lake"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect every added, removed or retyped column between successive files of each table."""
    return detect_schema_drift(read_table(spark, data_dir, "arquivos_lake"))
