"""Scratch tables stored in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Codec for tables of full raw rows. These are mostly hex digits, which Spark's default codec cannot compress.
RAW_COMPRESSION = "zstd"

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use when the caller specifies no output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table, kept until application exit by default, and read it back.

    Besides truncating the lineage, Parquet enables column pruning and gives Spark accurate
    size statistics, so the table is broadcast only when it is actually small.
    """
    spark = frame.sparkSession
    path = (_scoped_folder.get() or get_application_folder(spark)).path(uuid4().hex)
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete scratch tables created in the `with` block when it exits, rather than on application exit.

    To keep a result, write it elsewhere or pass it to the yielded function, which materializes a
    DataFrame in the enclosing scope. Tables used by plans created before the block are unaffected.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    outer_context = copy_context()
    reset_token = _scoped_folder.set(folder)
    try:
        yield lambda frame: outer_context.copy().run(materialize, frame)
    finally:
        _scoped_folder.reset(reset_token)
        folder.remove()


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the size of a DataFrame's input files without running a job. Unknown sizes yield a very large value."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def get_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return this application's subfolder of the shared folder. The subfolder is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders[shared_folder] = TemporaryFolder(spark, shared_folder)
    return _application_folders[shared_folder]
