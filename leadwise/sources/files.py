"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on the cluster's storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, for APIs that resolve relative paths unlike readers."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None for a folder."""
        status = self._system.getFileStatus(self._handle)
        return status.getLen() if status.isFile() else None

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob such as `*/*.csv`."""
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)
        matches = self._system.globStatus(
            Location(self.spark, f"{escaped_path}/{pattern}")._handle
        )
        return sorted(entry.getPath().toString() for entry in matches or ())

    def largest_file_size(self) -> int:
        """Return the size in bytes of this file, or of the largest file in this folder."""
        return max(
            (entry.getLen() for entry in self._system.listStatus(self._handle)),
            default=0,
        )

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self, limit: int | None = None) -> bytes:
        stream = self._system.open(self._handle)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new file. Fails without overwriting if the file already exists."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedFolder(Location):
    """A newly created folder with a random name. The library only ever deletes these folders."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._handle)

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._handle)
