"""File and directory helpers that use Hadoop's FileSystem API to work wherever Spark can read."""

import tempfile
import threading
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def create(spark: SparkSession, file: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, file)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def as_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way outside Spark."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, which is deleted on exit."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not context.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    cache_key = (context.applicationId, checkpoint_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            root = f"{(checkpoint_dir or tempfile.gettempdir()).rstrip('/')}/strongroom-{uuid4().hex}"
            file_system, path = _resolve_hadoop_path(spark, root)
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _scratch_roots[cache_key] = root
    return _scratch_roots[cache_key]


class ScratchFolder:
    """A new, uniquely named place for intermediate data, under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._path = f"{_get_scratch_root(spark)}/{purpose}-{uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory path. The directory is not created until the first write."""
        return self._path

    def discard(self) -> None:
        """Delete the directory now rather than when the application exits."""
        file_system, path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(path, True)


def local_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new local scratch path, for programs that cannot open Hadoop URIs.

    Falls back to the system temp directory if the shared directory is not on the local file system.
    """
    file_system, path = _resolve_hadoop_path(spark, ScratchFolder(spark, purpose).path)
    if file_system.getUri().getScheme() == "file":
        return file_system.makeQualified(path).toUri().getPath()
    root = tempfile.mkdtemp(prefix="strongroom-")
    file_system, path = _resolve_hadoop_path(spark, f"file:{root}")
    file_system.deleteOnExit(path)
    return f"{root}/{purpose}"
