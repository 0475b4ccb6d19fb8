"""Numbered manifests that track the Parquet files in each table version."""

import json
from collections.abc import Set
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql.types import StructType

from jazida.errors import TableVersionError
from jazida.sources.filesystem import StoragePath


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    ``paths`` are relative to the table's data folder. A folder is listed if all its files belong
    to the version; otherwise the files that still do are listed individually.
    """

    number: int
    published_at: datetime
    schema: StructType
    partition_by: tuple[str, ...]
    paths: frozenset[str]
    properties: dict


def enclosing_paths(path: str) -> list[str]:
    """Return the ancestor folders of ``path``, outermost first, followed by ``path`` itself."""
    return list(accumulate(path.split("/"), lambda parent, name: f"{parent}/{name}"))


def is_covered_by_paths(path: str, paths: Set[str]) -> bool:
    """Return whether ``path`` or one of its ancestor folders is in ``paths``."""
    return not paths.isdisjoint(enclosing_paths(path))


class VersionLog:
    """A transaction log stored as a folder of manifests. Creating one commits atomically."""

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self._newest_seen = 0

    def newest_number(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed.

        Version numbers are contiguous, so an exponential search avoids listing the full history.
        """
        step = 1
        while step:
            if self._manifest(self._newest_seen + step).exists():
                self._newest_seen += step
                step *= 2
            else:
                step //= 2
        return self._newest_seen

    def load(self, version_number: int) -> Version:
        """Load a version from its manifest."""
        manifest_path = self._manifest(version_number)
        if not manifest_path.exists():
            raise TableVersionError(
                f"there is no version {version_number} in {self.folder}"
            )
        manifest = json.loads(manifest_path.read_text())
        return Version(
            version_number,
            datetime.fromisoformat(manifest["published_at"]),
            StructType.fromJson(manifest["schema"]),
            tuple(manifest["partition_by"]),
            frozenset(manifest["paths"]),
            manifest["properties"],
        )

    def publish(self, version: Version) -> None:
        """Make a version the current one, unless another writer has taken its number."""
        manifest = {
            "published_at": version.published_at.isoformat(),
            "schema": version.schema.jsonValue(),
            "partition_by": version.partition_by,
            "paths": sorted(version.paths),
            "properties": version.properties,
        }
        try:
            self._manifest(version.number).create_text(json.dumps(manifest, indent=1))
        except FileExistsError as exc:
            raise TableVersionError(f"another writer has published {exc}") from exc

    def _manifest(self, version_number: int) -> StoragePath:
        return self.folder / f"{version_number:010d}.json"
