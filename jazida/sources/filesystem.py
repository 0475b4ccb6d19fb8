"""File operations missing from the DataFrame API, for any storage that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create the folder and its parents."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as :meth:`create_bytes`."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file; raise ``FileExistsError`` rather than overwrite."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            raise FileExistsError(self._location)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a unique subfolder path without creating it."""
        return OwnFolder(self._spark, f"{self._location}/{prefix}{uuid4().hex}")


class OwnFolder(StoragePath):
    """A uniquely named folder owned by this run. Deletion is allowed only in these folders."""

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole folder if no name is given."""
        target = self / name
        if target.exists() and not self._system.delete(target._path, True):
            raise OSError(f"could not remove {target}")

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._path)
