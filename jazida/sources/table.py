"""Copy-on-write Parquet tables with atomic commits, since plain Parquet has no ``MERGE``.

Data files are immutable. Each commit writes new files alongside the old ones and then publishes a
manifest, so readers never see a partial write and a failed job leaves the previous version intact.
Only files that contain affected rows are rewritten. Each table supports a single writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence, Set
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, lit, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from jazida.errors import TableVersionError
from jazida.operators.frames import union_all
from jazida.operators.keyed import join_null_safe, assert_unique_keys
from jazida.operators.lookup import fits_broadcast
from jazida.operators.ranges import build_range_filter
from jazida.sources.filesystem import OwnFolder, StoragePath
from jazida.sources.versions import (
    Version,
    VersionLog,
    enclosing_paths,
    is_covered_by_paths,
)
from jazida.sources.workspace import materialize

# Limits how much data a merge must rewrite to update one row.
MAX_FILE_ROWS = 4_000_000

# Halves the size of hexadecimal hash keys, which Spark's default codec fails to compress.
DENSE_CODEC = "zstd"

SIGN_COLUMN = "_sign"
LAYOUT_PROPERTY = "layout"

_WRITE_ID_COLUMN = "_write"
_FILE_PATH = "_metadata.file_path"
_FILE_SIZE = "_metadata.file_size"
_OLDEST_READABLE = "oldest_readable_version"

Properties = Mapping[str, object]


class VersionedTable:
    """A Parquet table with atomic overwrite, append and merge, plus time travel.

    ``properties`` are small JSON values committed with a write, such as the ID of the last applied
    micro-batch. Later versions inherit them. If ``sort_key`` is set, files are sorted by it so that
    selective lookups can skip Parquet pages. ``compression`` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        time_travel_days: int = 7,
        max_file_rows: int = MAX_FILE_ROWS,
        sort_key: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.partition_by = tuple(partition_by)
        self.time_travel_days = time_travel_days
        self.max_file_rows = max_file_rows
        self.sort_key = sort_key
        self.compression = compression
        self._data = StoragePath(spark, f"{location}/data")
        self._log = VersionLog(StoragePath(spark, f"{location}/versions"))
        self._own_writes: dict[str, OwnFolder] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._log.newest_number() > 0

    def latest(self) -> Version | None:
        """Return the current version, or None if the table does not exist."""
        version_number = self._log.newest_number()
        return self._log.load(version_number) if version_number else None

    def get_property(self, name: str, default=None):
        """Return a property of the current version, or ``default`` if it is not set."""
        latest = self.latest()
        return latest.properties.get(name, default) if latest else default

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        if version is None:
            version = self._log.newest_number()
        elif version < self.get_property(_OLDEST_READABLE, 0):
            raise TableVersionError(
                f"version {version} of {self.location} has been purged"
            )
        snapshot = self._log.load(version)
        return self._scan(snapshot.schema, snapshot.paths)

    def files_holding(self, filter_rows: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Return the current data files that contain rows selected by ``filter_rows``."""
        matched_df = filter_rows(self.read().withColumn("_file", col(_FILE_PATH)))
        return _collect_files(matched_df.select("_file").distinct(), "_file")

    def folders_holding(
        self, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Like :meth:`files_holding`, but return one folder per write and partition."""
        files_df = (
            filter_rows(self.read().withColumn("_file", col(_FILE_PATH)))
            .select("_file")
            .distinct()
        )
        folder = regexp_replace("_file", "/[^/]*$", "").alias("_folder")
        return _collect_files(files_df.select(folder).distinct(), "_folder")

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, using a null-safe semi join on all its columns."""
        return self._search(keys_df, fits_broadcast(keys_df))(self.read())

    def changes(self, start_version: int, end_version: int) -> DataFrame:
        """Return the diff between two versions, with ``_sign`` 1 (added) or -1 (removed).

        Only files added or removed between the versions are read. An unchanged row that was
        rewritten to a new file appears with both signs. Version 0 is the empty table.
        """
        end_df = self.read(end_version)
        if not start_version:
            return end_df.withColumn(SIGN_COLUMN, lit(1))
        schema = end_df.schema
        end_files = _input_files(end_df)
        start_files = _input_files(self.read(start_version))
        added_df = self._scan(schema, end_files - start_files).withColumn(
            SIGN_COLUMN, lit(1)
        )
        return added_df.union(
            self._scan(schema, start_files - end_files).withColumn(SIGN_COLUMN, lit(-1))
        )

    def truncate(self, schema: StructType) -> Version:
        """Commit an empty version with no data files, creating the table if needed."""
        self._data.make_folder()
        return self._publish(self.latest(), schema, set(), None)

    def replace(
        self,
        rows: DataFrame,
        properties: Properties | None = None,
        *,
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Version:
        """Overwrite the table with ``rows``, creating it if needed.

        ``derive`` computes the output columns row by row after rebalancing and sorting, so large
        columns are neither shuffled nor sorted. It must keep the partition columns and sort key.
        """
        prepared_df = self._sorted(self._balanced(rows) if self.partition_by else rows)
        output_df = derive(prepared_df) if derive else prepared_df
        written_path = self._write(output_df)
        return self._publish(
            self.latest(), output_df.schema, {written_path}, properties
        )

    def append(self, rows: DataFrame, properties: Properties | None = None) -> Version:
        """Append ``rows``, creating the table if needed."""
        if not self.exists():
            return self.replace(rows, properties)
        return self.rewrite(set(), lambda _: self._balanced(rows), properties)

    def replace_where(self, condition: Column, rows: DataFrame) -> Version:
        """Replace the existing rows that match ``condition`` with ``rows``.

        Intended for partition-level predicates: affected folders are rewritten in full.
        """
        if not self.exists():
            return self.replace(rows)
        affected_paths = self.folders_holding(lambda df: df.filter(condition))
        added_df = self._balanced(rows)
        return self.rewrite(
            affected_paths,
            lambda df: union_all([_exclude_rows(df, condition), added_df]),
        )

    def delete_where(
        self,
        condition: Column,
        properties: Properties | None = None,
        by_folder: bool = False,
    ) -> Version:
        """Delete rows that match ``condition``. Set ``by_folder`` if it covers whole partitions."""
        find_paths = self.folders_holding if by_folder else self.files_holding
        affected_paths = find_paths(lambda df: df.filter(condition))
        return self.rewrite(
            affected_paths, lambda df: _exclude_rows(df, condition), properties
        )

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        keep: Column | bool = True,
        within: Column | bool = True,
        properties: Properties | None = None,
    ) -> Version:
        """Upsert ``rows`` into the table, matching on ``keys`` with null-safe equality.

        ``rows`` must be unique on ``keys``. Source rows overwrite matching target rows unless
        ``resolve`` is given; it receives the union of both and must return one row per key.
        If the resolved row fails ``keep``, its key is deleted. ``within`` is a pruning predicate
        for the target scan; the caller must guarantee that all matching rows satisfy it.

        Upserted rows are written to separate files. As long as the source keys can be broadcast,
        existing rows are never shuffled, so they stay clustered by update time and cold files stop
        being rewritten.
        """
        if not self.exists():
            return self.replace(rows.filter(lit(keep)), properties)
        rows = materialize(rows)
        can_broadcast = fits_broadcast(assert_unique_keys(rows, keys))
        source_keys_df = (
            broadcast(rows.select(*keys)) if can_broadcast else rows.select(*keys)
        )
        filter_by_keys = self._search(rows.select(*keys), can_broadcast)

        def find_matches(target_df: DataFrame) -> DataFrame:
            return filter_by_keys(target_df.filter(lit(within)))

        def apply_upserts(target_df: DataFrame) -> DataFrame:
            resolved_df = (
                resolve(union_all([find_matches(target_df), rows])) if resolve else rows
            )
            upserts_df = self._balanced(resolved_df.filter(lit(keep)))
            unmatched_df = join_null_safe(target_df, source_keys_df, keys, "anti")
            return union_all(
                [
                    unmatched_df if can_broadcast else self._balanced(unmatched_df),
                    upserts_df,
                ]
            )

        return self.rewrite(self.files_holding(find_matches), apply_upserts, properties)

    def rewrite(
        self,
        files: set[str],
        transform: Callable[[DataFrame], DataFrame],
        properties: Properties | None = None,
    ) -> Version:
        """Replace data files or folders with the result of applying ``transform`` to their rows.

        New columns are appended to the table's schema and read as null in untouched files.
        """
        base = self.latest()
        if not all(is_covered_by_paths(file, base.paths) for file in files):
            raise TableVersionError(
                f"another writer has rewritten files of {self.location}"
            )
        output_df = transform(self._scan(base.schema, files))
        paths = {*self._except(base.paths, files), self._write(self._sorted(output_df))}
        new_columns = [
            field for field in output_df.schema if field.name not in base.schema.names
        ]
        return self._publish(
            base, StructType(base.schema.fields + new_columns), paths, properties
        )

    def compact(self, small_bytes: int) -> int:
        """Compact small files within each partition and return the number of files replaced."""
        small_files = self.files_holding(
            lambda rows: rows.filter(col(_FILE_SIZE) < small_bytes)
        )
        files_per_partition = Counter(map(_parse_partition, small_files))
        files_to_compact = {
            file
            for file in small_files
            if files_per_partition[_parse_partition(file)] > 1
        }
        if files_to_compact:
            self.rewrite(files_to_compact, self._balanced)
        return len(files_to_compact)

    def expired_files(self, now: datetime) -> list[str]:
        """List files that are safe to delete: no version in the time-travel window uses them."""
        cutoff, referenced_paths = now - timedelta(days=self.time_travel_days), set()
        for version_number in range(self._log.newest_number(), 0, -1):
            version = self._log.load(version_number)
            referenced_paths |= version.paths
            if version.published_at < cutoff:
                break
        # Skip newer files, which may belong to a write that has not been committed yet.
        old_files = self._files_on_storage(col("modificationTime") < cutoff)
        return [
            f"{self._data}/{file}"
            for file in old_files
            if not is_covered_by_paths(file, referenced_paths)
        ]

    def purge_history(self) -> list[str]:
        """Make all earlier versions unreadable and delete the obsolete files this run wrote.

        The library only deletes data written in the same run. Obsolete folders and files from
        other runs are returned for a storage administrator to delete.
        """
        base = self.latest()
        self._publish(base, base.schema, base.paths, {_OLDEST_READABLE: base.number})
        undeleted_paths = []
        for path in self._except(self._data.names(), base.paths):
            folder, _, name = path.partition("/")
            if folder in self._own_writes:
                self._own_writes[folder].remove(name)
            elif path.endswith(".parquet") or self._children(path):
                undeleted_paths.append(f"{self._data}/{path}")
        return undeleted_paths

    def _search(
        self, keys_df: DataFrame, can_broadcast: bool
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a semi-join filter on ``keys_df``, with data skipping for small key sets."""
        keys, range_filter = keys_df.columns, lit(True)
        if can_broadcast and self.sort_key in keys:
            bounds = {self.sort_key: (self.sort_key, self.sort_key)}
            range_filter = build_range_filter(keys_df, bounds) | isnull(self.sort_key)
        lookup_df = broadcast(keys_df) if can_broadcast else keys_df
        return lambda df: join_null_safe(
            df.filter(range_filter), lookup_df, keys, "semi"
        )

    def _except(self, paths: Collection[str], excluded: Set[str]) -> Iterator[str]:
        """Yield the minimal set of paths that covers ``paths`` minus ``excluded``.

        Only ancestor folders of excluded paths are listed.
        """
        ancestors = {
            folder for path in excluded for folder in enclosing_paths(path)[:-1]
        }
        pending = list(paths)
        while pending:
            path = pending.pop()
            if path in ancestors:
                pending += self._children(path)
            elif path not in excluded:
                yield path

    def _children(self, folder: str) -> list[str]:
        names = (self._data / folder).names()
        return [
            f"{folder}/{name}"
            for name in names
            if "=" in name or name.endswith(".parquet")
        ]

    def _files_on_storage(self, condition: Column) -> list[str]:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return sorted(_collect_files(reader.load(str(self._data)).filter(condition)))

    def _scan(self, schema: StructType, paths: Collection[str]) -> DataFrame:
        storage_schema = StructType(
            [*schema.fields, StructField(_WRITE_ID_COLUMN, StringType())]
        )
        reader = self.spark.read.schema(storage_schema).option(
            "basePath", str(self._data)
        )
        df = reader.parquet(*(f"{self._data}/{path}" for path in sorted(paths)))
        return df.select(
            *("`" + name.replace("`", "``") + "`" for name in schema.names)
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        return rows.hint("rebalance", *self.partition_by)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        if not self.sort_key:
            return rows
        return rows.sortWithinPartitions(*self.partition_by, self.sort_key)

    def _write(self, rows: DataFrame) -> str:
        folder = self._data.new_folder(f"{_WRITE_ID_COLUMN}=")
        writer = rows.write.option("maxRecordsPerFile", self.max_file_rows)
        writer.partitionBy(*self.partition_by).parquet(
            str(folder), compression=self.compression
        )
        relative_path = _to_relative_path(str(folder))
        self._own_writes[relative_path] = folder
        return relative_path

    def _publish(
        self,
        base: Version | None,
        schema: StructType,
        paths: Collection[str],
        properties: Properties | None,
    ) -> Version:
        base_number, base_properties = (
            (base.number, base.properties) if base else (0, {})
        )
        layout = {
            "max_file_rows": self.max_file_rows,
            "sort_key": self.sort_key,
            "compression": self.compression,
        }
        properties = {**base_properties, LAYOUT_PROPERTY: layout, **(properties or {})}
        version = Version(
            base_number + 1,
            datetime.now(UTC),
            schema,
            self.partition_by,
            frozenset(paths),
            properties,
        )
        self._log.publish(version)
        return version


def _to_relative_path(uri: str) -> str:
    return unquote(uri[uri.rindex(f"/{_WRITE_ID_COLUMN}=") + 1 :])


def _parse_partition(file: str) -> tuple[str, ...]:
    return tuple(file.split("/")[1:-1])


def _input_files(rows: DataFrame) -> set[str]:
    return {_to_relative_path(uri) for uri in rows.inputFiles()}


def _collect_files(rows: DataFrame, column: str = _FILE_PATH) -> set[str]:
    """Collect relative paths to the driver; the result is no larger than Spark's file index."""
    return {_to_relative_path(uri) for (uri,) in rows.select(column).collect()}


def _exclude_rows(rows: DataFrame, condition: Column) -> DataFrame:
    return rows.filter(~condition.eqNullSafe(True))
