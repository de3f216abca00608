"""Utilities for small files and scratch folders, using Spark's Hadoop FileSystem API."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_OPTION = "spark.checkpoint.dir"
_RUN_FOLDER = f"tallyfit-{uuid.uuid4().hex}"
_cleanup_scopes: list[ExitStack] = []


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the recursive size of a folder. ``path`` may be a glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file on the driver, without starting a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class ManagedFolder:
    """A folder with a unique random name. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error) -> None:
        self.remove()


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyfit-", ignore_cleanup_errors=True)


def _get_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_OPTION, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_OPTION} to a folder shared by the cluster"
            )
        shared_dir = f"file://{_get_local_scratch_dir().name}"
    return f"{shared_dir.rstrip('/')}/{_RUN_FOLDER}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch folder that all executors can access and that survives executor loss.

    It is located under the session's ``spark.checkpoint.dir``. Only a local session may leave that
    unset; it then falls back to a temporary folder that is deleted when the process exits.
    """
    folder = ManagedFolder(spark, _get_run_folder(spark), prefix)
    if _cleanup_scopes:
        _cleanup_scopes[-1].callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created by any thread during the ``with`` block.

    DataFrames are lazily evaluated, so an operator cannot know when its scratch table is no longer
    needed. Applications should therefore compute and write their results inside this block.
    """
    with ExitStack() as scope:
        _cleanup_scopes.append(scope)
        try:
            yield
        finally:
            _cleanup_scopes.remove(scope)
