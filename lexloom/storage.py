"""Utilities for any Spark-accessible file system, and the shared directory for intermediate results."""

import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to an Arrow file system and path for use inside a task."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", re.sub("^/", "file:/", uri)), safe="/:@")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _matches(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``, in sorted order."""
    return [status.getPath().toString() for status in _matches(spark, pattern)]


def glob_with_hidden_folders(spark: SparkSession, root: str) -> str:
    """Build a glob for ``root`` and its hidden subdirectories (prefixed _ or .), which Spark's file listing skips."""
    hidden_globs, depth_glob = [""], ""
    while len(_matches(spark, f"{escape_glob(root)}{depth_glob}/*")):
        if len(_matches(spark, f"{escape_glob(root)}{depth_glob}/[_.]*/*")):
            hidden_globs.append(f"{depth_glob}/[_.]*")
        depth_glob += "/*"
    return escape_glob(root.rstrip("/")) + (
        f"{{{','.join(hidden_globs)}}}" if hidden_globs[1:] else ""
    )


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files under ``path`` recursively. Return 0 if it is missing or a concurrent change fails the count."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        return file_system.getContentSummary(hadoop_path).getFileCount()
    except Py4JJavaError:
        return 0


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Stream a copy of a file or directory to ``target``, which may be on another file system."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a manifest or a catalog."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not overwrite and file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    with closing(file_system.create(hadoop_path, overwrite)) as stream:
        stream.write(content)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lexloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for results that must survive executor loss."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it when the context exits."""
    temp_dir = new_scratch_path(spark, label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def _delete_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(hadoop_path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory. The files are deleted when the application exits."""
    scratch_dir = new_scratch_path(df.sparkSession, "table")
    materialized_df = _write_and_reload(df, scratch_dir)
    _delete_on_exit(df.sparkSession, scratch_dir)
    return materialized_df


@contextmanager
def steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` for intermediate results that are deleted when the context exits.

    Within the context, Spark also cleans up each step's shuffle files as soon as the step finishes.
    """
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    step_ids = itertools.count()
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with temporary_folder(spark, "steps") as temp_dir:
            yield lambda df: _write_and_reload(df, f"{temp_dir}/{next(step_ids)}")
    finally:
        if original_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_setting)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage. The files are deleted on application exit."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _delete_on_exit(
        df.sparkSession,
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


@contextmanager
def persisted(*tables: DataFrame) -> Iterator[None]:
    """Persist DataFrames for reuse until the context exits. Lost partitions are recomputed from lineage."""
    try:
        for df in tables:
            df.persist()
        yield
    finally:
        for df in tables:
            df.unpersist()
