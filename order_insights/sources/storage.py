"""Path utilities for Hadoop-compatible file systems, and scratch space shared by all executors."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from fnmatch import fnmatchcase
from functools import wraps
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Path = str | os.PathLike
Job = TypeVar("Job", bound=Callable)

_SCRATCH_PREFIX = "order-insights"

# Entries that Spark writers leave in an output directory, whether or not the write completed.
_WRITER_FILE_PATTERNS = (
    "part-*",
    "_SUCCESS",
    "_temporary",
    ".*.crc",
    ".spark-staging-*",
)

# Track the directory backing each scratch table, and the directories created by the current job.
_table_folders: WeakKeyDictionary[DataFrame, ManagedDirectory] = WeakKeyDictionary()
_job_folders: ContextVar[list[ManagedDirectory]] = ContextVar("job_folders")


def child(folder: Path, *parts: str) -> str:
    """Join path components, preserving any URI scheme."""
    return "/".join([os.fspath(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: Path) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: Path) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_entries(spark: SparkSession, folder: Path) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, path: Path, count: int) -> bytes:
    """Read the first ``count`` bytes of the file at ``path``, or of one data file under it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")):
            with closing(fs.open(file)) as stream:
                return bytes(stream.readNBytes(count))
    return b""


def rename(spark: SparkSession, path: Path, new_path: Path) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}")


def require_input(spark: SparkSession, path: Path) -> str:
    """Return ``path`` as a string, raising ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return os.fspath(path)


def require_parent(spark: SparkSession, path: Path) -> None:
    """Raise if the parent directory of ``path`` is missing, which usually indicates a typo."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isDirectory(fs.makeQualified(hadoop_path).getParent()):
        raise FileNotFoundError(f"The parent folder of {path} does not exist")


def require_replaceable(spark: SparkSession, path: Path, *also_expected: str) -> None:
    """Raise unless ``path`` is safe to overwrite: absent, or a directory with only previous output.

    ``also_expected`` lists glob patterns to allow in addition to Spark's own output files.
    """
    patterns = (*_WRITER_FILE_PATTERNS, *also_expected)
    unexpected_entries = [
        name
        for name in list_entries(spark, path)
        if not any(fnmatchcase(name, pattern) for pattern in patterns)
    ]
    if unexpected_entries or is_file(spark, path):
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced"
        )


class ManagedDirectory:
    """A uniquely named directory that this object creates under ``parent`` and can safely delete."""

    def __init__(self, spark: SparkSession, parent: Path, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = child(parent, self.name)
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.deleteOnExit(self._location)


def resolve_output_dir(spark: SparkSession, folder: Path | None) -> str:
    """Return ``folder``, or a new scratch directory if it is ``None``."""
    return create_scratch_dir(spark) if folder is None else os.fspath(folder)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    return _create_managed_scratch_dir(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once, write it to a scratch table in shared storage and read it back.

    The table survives executor loss and pins non-deterministic values. Unlike caching, it also
    allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    scratch_dir = _create_managed_scratch_dir(rows.sparkSession)
    _job_folders.get([]).append(scratch_dir)
    materialized_df = _stored_copy(rows.sparkSession, rows, scratch_dir.path)
    _table_folders[materialized_df] = scratch_dir
    return materialized_df


def union_materialized(tables: Sequence[DataFrame]) -> DataFrame:
    """Union same-schema tables returned by ``materialize`` in a single file scan.

    A regular union would scan each table separately and could not pack their small files into the
    same tasks.
    """
    paths = [_table_folders[table].path for table in tables]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)


def delete_materialized(table: DataFrame) -> None:
    """Delete a table returned by ``materialize``. This is a no-op for any other DataFrame."""
    if table in _table_folders:
        _table_folders.pop(table).remove()


def releases_scratch(job: Job) -> Job:
    """Decorate ``job`` to delete the tables it materialized, except those its result reads."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        created_dirs: list[ManagedDirectory] = []
        token = _job_folders.set(created_dirs)
        try:
            result = job(*args, **kwargs)
        finally:
            _job_folders.reset(token)
        referenced_dirs = _get_input_dirs(result) if created_dirs else set()
        for scratch_dir in created_dirs:
            if scratch_dir.name in referenced_dirs:
                _job_folders.get([]).append(scratch_dir)
            else:
                scratch_dir.remove()
        return result

    return wrapper


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but scoped to a ``with`` block and read in the given session."""
    scratch_dir = ManagedDirectory(spark, _get_shared_dir(spark), _SCRATCH_PREFIX)
    try:
        yield _stored_copy(spark, rows, scratch_dir.path)
    finally:
        scratch_dir.remove()


def _create_managed_scratch_dir(spark: SparkSession) -> ManagedDirectory:
    scratch_dir = ManagedDirectory(spark, _get_shared_dir(spark), _SCRATCH_PREFIX)
    scratch_dir.remove_at_exit()
    return scratch_dir


def _get_input_dirs(result: object) -> set[str]:
    if isinstance(result, DataFrame):
        return {file.rsplit("/", 2)[-2] for file in result.inputFiles()}
    if isinstance(result, Mapping):
        result = list(result.values())
    return (
        set().union(*map(_get_input_dirs, result))
        if isinstance(result, (list, tuple))
        else set()
    )


def _stored_copy(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=_SCRATCH_PREFIX))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: Path):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
