"""Lakehouse storage layout: ``<root>/<layer>/<domain>/<table>``."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from jazida.domain import TIME_TRAVEL_DAYS
from jazida.sources.filesystem import StoragePath
from jazida.sources.table import LAYOUT_PROPERTY, MAX_FILE_ROWS, VersionedTable
from jazida.sources.workspace import scratch_folder

ARCHIVE_SUFFIX = "_arquivo"


@dataclass(frozen=True)
class TableSpec:
    """A table's identifier, partitioning and file layout."""

    layer: str
    domain: str
    name: str
    partition_by: tuple[str, ...] = ()
    max_file_rows: int = MAX_FILE_ROWS
    sort_key: str | None = None
    compression: str | None = None

    @property
    def full_name(self) -> str:
        """The fully qualified table name, as used in access grants."""
        return f"{self.layer}.{self.domain}.{self.name}"

    @property
    def archive(self) -> "TableSpec":
        """The archive table for rows past retention: same schema, fewer partitions and files."""
        name = self.name + ARCHIVE_SUFFIX
        partition_by = self.partition_by[:1]
        return TableSpec(
            self.layer, self.domain, name, partition_by, compression=self.compression
        )


class Lakehouse:
    """A collection of tables under one root folder.

    If no root is given, a temporary lakehouse is created in the cluster's shared folder and
    removed when the Spark application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark)
        self._tables: dict[str, VersionedTable] = {}

    def folder(self, spec: TableSpec) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{spec.layer}/{spec.domain}/{spec.name}"

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return a cached handle to a table, which need not exist yet."""
        if spec.full_name not in self._tables:
            self._tables[spec.full_name] = VersionedTable(
                self.spark,
                self.folder(spec),
                spec.partition_by,
                TIME_TRAVEL_DAYS[spec.layer],
                spec.max_file_rows,
                spec.sort_key,
                spec.compression,
            )
        return self._tables[spec.full_name]

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def checkpoint(self, group_id: str, spec: TableSpec) -> str:
        """Return the streaming checkpoint location for a consumer group and target table."""
        return f"{self.root}/checkpoints/{group_id}/{spec.name}"

    def delivery_folder(self, area: str, name: str) -> str:
        """Return a new timestamped path for exported files, such as reports."""
        return f"{self.root}/{area}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"

    def stored_tables(self) -> list[TableSpec]:
        """List the versioned tables under the root, each with the layout it was written with."""
        root = StoragePath(self.spark, self.root)
        specs = [
            TableSpec(layer, domain, name)
            for layer in TIME_TRAVEL_DAYS
            for domain in (root / layer).names()
            for name in (root / layer / domain).names()
        ]
        versions = {
            spec: VersionedTable(self.spark, self.folder(spec)).latest()
            for spec in specs
        }
        return [
            replace(
                spec,
                partition_by=version.partition_by,
                **version.properties.get(LAYOUT_PROPERTY, {}),
            )
            for spec, version in versions.items()
            if version
        ]
