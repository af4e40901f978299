"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A result used by several downstream steps is written here once. Unlike cached blocks, these files
survive executor loss, and Parquet preserves column pruning and gives the optimizer accurate size
statistics.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from leadwise.errors import MissingInput
from leadwise.sources.files import Location, OwnedFolder

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise MissingInput(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="leadwise-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder, which is deleted when Spark exits."""
    with _run_folders_lock:
        checkpoint_folder = get_checkpoint_folder(spark)
        run_key = (checkpoint_folder, spark.sparkContext.applicationId)
        if run_key not in _run_folders:
            folder = OwnedFolder(Location(spark, checkpoint_folder), "leadwise")
            folder.remove_on_exit()
            _run_folders[run_key] = folder.path
        return _run_folders[run_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for temporary data that need not outlive the application."""
    return f"{_step_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, as long-running streams require."""
    folder = OwnedFolder(Location(spark, _get_run_folder(spark)), "step")
    token = _step_folder.set(folder.path)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Exempt scratch tables created in the block from cleanup by an outer `short_lived_scratch`."""
    token = _step_folder.set(None)
    try:
        yield
    finally:
        _step_folder.reset(token)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to Parquet and read it back, truncating its lineage."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label))


def materialize_steps(
    spark: SparkSession, steps: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `steps` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with short_lived_scratch(spark):
        return _write_and_reload(steps(), path)
