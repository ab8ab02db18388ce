"""Writers for reports and tables, and where jobs keep intermediate state.

Reports are written as ``key<TAB>value`` text part files.  A report DataFrame
that is globally sorted is written without ``coalesce(1)``: Spark range
partitions the sort, and part files read in name order are in key order.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_MODES = ("errorifexists", "error", "overwrite")
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a sorted ``(key, value)`` report as ``key<TAB>value`` lines.

    ``errorifexists`` (the default) refuses an existing output folder;
    ``overwrite`` replaces it.
    """
    if mode not in _WRITE_MODES:
        raise ValueError(f"mode must be one of {_WRITE_MODES}, not {mode!r}")
    lines = report.select(F.concat_ws("\t", "key", "value").alias("value"))
    lines.write.mode(mode).text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as ``(key, value)`` in file order."""
    raw = spark.read.text(path, lineSep="\n").orderBy(
        "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    parts = F.split(F.col("value"), "\t", 2)
    return raw.select(parts[0].alias("key"), parts[1].alias("value"))


def shared_state_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and streaming state.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  Only
    when none is configured and Spark runs in local mode is a private folder
    created and registered; on a cluster an unset directory is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="flowstats-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def new_state_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared state directory for one run."""
    root = shared_state_dir(spark).rstrip("/")
    path = f"{root}/flowstats/{purpose}/{uuid.uuid4().hex}"
    if (made := _temporary.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_state(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that jobs write within the block when it ends.

    Results are lazy and may still read those tables, so write a result to its
    own place before the block ends.  Tables of other threads, of earlier jobs and
    of blocks within this one that have ended are left alone.
    """
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            located, fs = _located(spark, path)
            fs.delete(located, True)


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path, for checks that run on the driver in local mode."""
    return path[len("file:"):] if path.startswith("file:") else path


def _located(spark: SparkSession, path: str):
    """A path and its file system, through Hadoop's file system API."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    located, fs = _located(spark, path)
    return bool(fs.exists(located))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    located, fs = _located(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(located)]
