"""File and directory utilities for any file system that Spark can access."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from posixpath import join
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ludolake.session import bind_to_session, clone_session

# Disable artifact isolation so executors do not create a class loader for each extra session.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
}

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_WORKING_TABLES: ContextVar[set[DataFrame]] = ContextVar("working_tables")


def _get_fs_and_path(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
):
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for name, value in (options or {}).items():
        hadoop_conf.set(name, value)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path, options)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the size in bytes of each data file in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return [
        entry.getLen() for entry in entries if entry.getPath().getName()[0] not in "._"
    ]


def _delete(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


class OwnedDirectories:
    """Tracks the paths a writer has created since startup, the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def add(self, *paths: str) -> None:
        """Register paths that the writer has just created."""
        self._made.update(paths)

    def remove(self, *paths: str) -> None:
        """Delete the given paths, skipping any that the writer did not create."""
        for path in self._made.intersection(paths):
            _delete(self._spark, path)
            self._made.remove(path)


def make_dir(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path, options)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It cannot be partially written, so it is safe as a commit marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, raising FileExistsError if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(make_unique_name(".draft"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def staging(spark: SparkSession, parent: str, stem: str) -> Iterator[str]:
    """Yield a unique directory name under `parent`, deleting the directory if the block raises."""
    name = make_unique_name(stem)
    try:
        yield name
    except Exception:
        _delete(spark, join(parent, name))
        raise


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in spark.checkpoint.dir.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ludolake-"))
    return sc.getCheckpointDir()


def make_unique_name(stem: str) -> str:
    """Generate a directory, table or view name that is unique across jobs."""
    return f"{stem}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, stem: str) -> str:
    """Generate a unique path in the shared directory."""
    return join(get_shared_dir(spark), make_unique_name(stem))


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of a named output under `output_dir`, or a scratch path if it is unset.

    A rerun overwrites only that output, leaving the rest of `output_dir` intact.
    """
    return join(output_dir, name) if output_dir else make_scratch_path(spark, name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def contains_path(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether `path` is `directory` itself or is nested under it."""
    dir_uri, path_uri = (
        qualify_path(spark, p).rstrip("/") + "/" for p in (directory, path)
    )
    return path_uri.startswith(dir_uri)


def write_parquet(
    frame: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. Overwrites the entire path by default."""
    writer = frame.write.mode(mode).option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.to(frame.schema.toNullable()) if partition_by else stored_df


def materialize(
    frame: DataFrame,
    stem: str,
    partition_by: Sequence[str] = (),
    drop_shuffles: bool = False,
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The stored result survives executor loss.

    With `drop_shuffles`, shuffle files are deleted as soon as the write finishes. This requires a
    separate session, which would start its own Python workers, so use it for large steps that run
    no Python.
    """
    spark = frame.sparkSession
    path = make_scratch_path(spark, stem)
    if drop_shuffles:
        rebound_df = bind_to_session(frame, clone_session(spark, _SHUFFLE_CLEANUP_CONF))
        stored_df = bind_to_session(
            write_parquet(rebound_df, path, "errorifexists", partition_by), spark
        )
    else:
        stored_df = write_parquet(frame, path, "errorifexists", partition_by)
    _MATERIALIZED_PATHS[stored_df] = path
    _WORKING_TABLES.get(set()).add(stored_df)
    return stored_df


def release_materialized(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`, ignoring any others.

    Call this only once nothing will read them again.
    """
    for frame in frames:
        if path := _MATERIALIZED_PATHS.pop(frame, None):
            _delete(frame.sparkSession, path)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release every DataFrame materialized in the block, including in nested calls.

    Yields a `keep` function that exempts a DataFrame from this cleanup, transfers it to the
    enclosing scope if there is one, and returns it.
    """
    parent_scope = _WORKING_TABLES.get(set())
    current_scope = set()

    def keep(frame: DataFrame) -> DataFrame:
        if frame in current_scope:
            current_scope.remove(frame)
            parent_scope.add(frame)
        return frame

    token = _WORKING_TABLES.set(current_scope)
    try:
        yield keep
    finally:
        _WORKING_TABLES.reset(token)
        release_materialized(*current_scope)
