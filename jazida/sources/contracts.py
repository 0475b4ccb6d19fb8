"""Schema contracts: the columns that a published table guarantees to its consumers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jazida.errors import SchemaContractError


@dataclass(frozen=True)
class ColumnSpec:
    """The name, Spark SQL type and description of a column in a contract."""

    name: str
    sql_type: str
    description: str


@dataclass(frozen=True)
class SchemaContract:
    """The full schema of the view called ``name``."""

    name: str
    columns: tuple[ColumnSpec, ...]

    def enforce(self, df: DataFrame) -> DataFrame:
        """Raise if names or types differ from the contract; add descriptions as column comments."""
        declared = {column.name: column.sql_type for column in self.columns}
        actual = dict(df.dtypes)
        violations = [
            f"{name} is {actual.get(name, 'missing')}, declared {declared.get(name, 'nowhere')}"
            for name in declared | actual
            if declared.get(name) != actual.get(name)
        ]
        if violations:
            raise SchemaContractError(f"{self.name}: {'; '.join(violations)}")
        annotated_columns = [
            col(column.name).alias(
                column.name, metadata={"comment": column.description}
            )
            for column in self.columns
        ]
        return df.select(annotated_columns)

    def publish(self, df: DataFrame) -> DataFrame:
        """Enforce the contract and register the DataFrame as a temporary view."""
        view = self.enforce(df)
        view.createOrReplaceTempView(self.name)
        return view
