"""Small file-system helpers over Hadoop's FileSystem API.

They work on any file system Spark can reach (HDFS, object stores, local
disk) and only touch metadata: listing, existence, renames and markers. Data
always moves through Spark jobs.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING = threading.Lock()  # held while a session setting is changed
_WRITING: dict[str, list] = {}  # by session: writes under way, and the setting before them
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path``; empty when it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    s, fs = _path(spark, src)
    d, _ = _path(spark, dst)
    return bool(fs.rename(s, d))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing one that exists."""
    p, fs = _path(spark, path)
    fs.create(p, True).close()


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small metadata file, replacing one that exists."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    out.write("\n".join(lines).encode())
    out.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small metadata file; none when it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text.split("\n") if text else []


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging output)."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch root: the session's ``spark.checkpoint.dir``.

    Jobs that need scratch space (staging output, a run's stores) put it under
    this folder, which every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared scratch root."""
    return f"{shared_dir(spark)}/covisit-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove the shuffle files of each query that runs within, as soon as the query ends.

    For writes, whose result is read from the written files from then on. Without it the files stay until
    the driver happens to collect garbage, so the disk fills with those of all earlier steps.
    """
    session = spark._jsparkSession.sessionUUID()
    with _SETTING:
        _WRITING.setdefault(session, [0, spark.conf.get(_CLEANUP, "false")])[0] += 1
        spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        with _SETTING:
            _WRITING[session][0] -= 1
            if not _WRITING[session][0]:
                spark.conf.set(_CLEANUP, _WRITING.pop(session)[1])


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Removes at its end what :func:`materialize` wrote within, for steps whose result is stored elsewhere."""
    paths: list[str] = []
    outer = _TEMPORARY.set(paths)
    try:
        yield
    finally:
        _TEMPORARY.reset(outer)
        for path in paths:
            delete_own(spark, path)


def materialize(df, name: str):
    """Write ``df`` as Parquet under the shared scratch root and return it read back.

    For a result that several later steps read (a model that feeds both the
    neighbour ranking and the fallback list): it is computed once, and the
    later plans start from files on shared storage, so a lost executor costs a
    re-read rather than a recomputation of the whole lineage.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    if (paths := _TEMPORARY.get()) is not None:
        paths.append(path)
    with shuffles_removed(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
