"""Session-level helpers: where jobs keep their working files.

Jobs that write (exports, stream outputs and checkpoints, lineage cuts) put
their files below the shared folder the cluster names in
``spark.checkpoint.dir``. Each call takes a fresh sub-folder, so a job run twice
in one session never collides with its earlier output.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the session runs in one process (master ``local``), a
    private folder is created and registered, so that ``DataFrame.checkpoint``
    works. On a cluster a private folder would be a different disk on every
    machine, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = _private_folder(sc.master)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def _private_folder(master: str) -> str:
    if not (master == "local" or master.startswith("local[")):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
    folder = tempfile.mkdtemp(prefix="fieldwork-checkpoints-")
    _log.warning("spark.checkpoint.dir is unset; using %s", folder)
    return folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path below the checkpoint folder, named for its purpose."""
    return f"{checkpoint_root(spark)}/work/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "round") -> DataFrame:
    """Write ``df`` as a table below the checkpoint folder and return a DataFrame reading it.

    Used by iterative jobs so that each round starts from stored data rather
    than from an ever-growing plan: the next round's plan is a plain file scan,
    and a lost executor recomputes at most the current round.
    """
    return _write_and_read(df, work_dir(df.sparkSession, purpose))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` for the jobs that run inside the block, and as before after it."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class RoundTables:
    """Stored tables of an iterative job, of which only the current ones take space.

    ``store(name, df)`` writes ``df`` like :func:`cut_lineage`; once it is
    complete, the table stored under the same name before is deleted. ``drop``
    deletes tables that the final result no longer reads.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = work_dir(spark, purpose)
        self._paths: dict[str, str] = {}
        self._written = 0

    def store(self, name: str, df: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self._root}/{name}-{self._written}"
        stored = _write_and_read(df, path)
        self.drop(name)
        self._paths[name] = path
        return stored

    def drop(self, *names: str) -> None:
        for path in [self._paths.pop(n) for n in names if n in self._paths]:
            delete_folder(self._spark, path)
