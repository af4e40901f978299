"""Versioned output storage for sharing tables and models between jobs."""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadwise.errors import MissingInput
from leadwise.session import counted, run_concurrently
from leadwise.sources.csv_files import SLASH_DATE_FORMAT, write_csv
from leadwise.sources.files import Location
from leadwise.sources.scratch import new_scratch_path

COMPLETE_MARKER = "_COMPLETE"
SCHEMA_FILE = "_schema.json"
_ROW_COUNT_FILE = "_row_count.txt"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")
# Document numbers and item codes differ in only a few digits, and Snappy compresses them poorly.
_CODEC = "zstd"


def write_table(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet to a new folder, with a sidecar schema file to avoid inference on read."""
    df.write.partitionBy(*partition_by).parquet(folder.path, compression=_CODEC)
    (folder / SCHEMA_FILE).write_text(df.schema.json())


def read_table(folder: Location, *other_folders: Location) -> DataFrame:
    """Read one or more folders written by `write_table`. All must have the same schema."""
    schema = StructType.fromJson(json.loads((folder / SCHEMA_FILE).read_text()))
    return folder.spark.read.schema(schema).parquet(*map(str, (folder, *other_folders)))


class Store:
    """Named, versioned outputs under one root folder, laid out as `<root>/<name>/v00000001/`.

    Each write adds a version, which becomes visible to readers atomically once it is marked
    complete. Readers therefore never see partial output, a failed job leaves the previous version
    in place, and a job can read and rewrite the same table. Versions are never deleted.
    Concurrent writes to the same name are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch space that lasts until Spark exits."""
        return cls(spark, new_scratch_path(spark, "store"))

    def section(self, name: str) -> "Store":
        """Return a nested store rooted at the subfolder `name`."""
        return Store(self.spark, f"{self.root}/{name}")

    def versions(self, name: str) -> Iterator[Location]:
        """Yield the complete versions of an output, newest first."""
        for version in reversed(self._version_names(name)):
            folder = self.root / f"{name}/{version}"
            if (folder / COMPLETE_MARKER).exists():
                yield folder

    def has(self, name: str) -> bool:
        return next(self.versions(name), None) is not None

    def require(self, *names: str) -> None:
        """Raise `MissingInput` listing any of the given outputs that are missing."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingInput(f"{', '.join(missing)} not found in {self.root}")

    def current(self, name: str) -> Location:
        """Return the folder of an output's latest complete version."""
        for folder in self.versions(name):
            return folder
        raise MissingInput(f"{name} not found in {self.root}")

    @contextmanager
    def new_version(self, name: str) -> Iterator[Location]:
        """Yield a new version's folder and commit it if the block exits without an error."""
        max_version = max(
            (int(version[1:]) for version in self._version_names(name)), default=0
        )
        folder = self.root / f"{name}/v{max_version + 1:08d}"
        yield folder
        (folder / COMPLETE_MARKER).write_text("")

    def read(self, name: str) -> DataFrame:
        return read_table(self.current(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        count: bool = False,
    ) -> DataFrame:
        """Write a table and read it back. If `count` is set, also record its `row_count`."""
        df, get_row_count = counted(df) if count else (df, None)
        with self.new_version(name) as folder:
            write_table(df, folder, partition_by)
            if count:
                (folder / _ROW_COUNT_FILE).write_text(str(get_row_count()))
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def write_all(
        self, tables: Mapping[str, DataFrame], count: bool = False
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        write_tasks = [
            partial(self.write, name, df, count=count) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks), strict=True))

    def row_count(self, name: str) -> int:
        """Return a table's row count, running a Spark job only if it wasn't recorded on write."""
        count_file = self.current(name) / _ROW_COUNT_FILE
        return (
            int(count_file.read_text())
            if count_file.exists()
            else self.read(name).count()
        )

    def write_csv(
        self, name: str, df: DataFrame, date_format: str = SLASH_DATE_FORMAT
    ) -> Location:
        """Write a report as CSV files for spreadsheets, and return their folder."""
        with self.new_version(name) as folder:
            write_csv(df, folder.path, date_format)
        return folder

    def read_json(self, name: str) -> dict:
        return json.loads((self.current(name) / "value.json").read_text())

    def write_json(self, name: str, value: Mapping) -> None:
        with self.new_version(name) as folder:
            (folder / "value.json").write_text(json.dumps(value, indent=2))

    def _version_names(self, name: str) -> list[str]:
        return [
            entry
            for entry in (self.root / name).names()
            if _VERSION_PATTERN.fullmatch(entry)
        ]
