"""Spark helpers for the operators: materializing intermediate results and running Python tasks on bounded blocks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import iter_block_slices, byte_lengths
from tallyhouse.sources.scratch import get_application_folder, materialize

# Treat null text as empty, and substitute the replacement character for invalid UTF-8 bytes.
VALID_UTF8_TEXT = "make_valid_utf8(ifnull(text, ''))"
BLOCK_BYTES = 4 << 20
# Keep batches small: each batch sent to a Python worker is held in several copies outside the executor heap.
BATCH_BYTES = 8 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[object]

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file, in TOKENIZER_DIR by default. The file must exist there on every node."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files immediately instead of at the next garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        if previous_value != "true":
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It yields columns matching `schema`, with any number of rows."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks. Sharing NumPy's allocator lets them release all freed memory after each one.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to blocks of rows with about `block_bytes` of `text` each. The `text` column must be non-null."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in iter_block_slices(byte_lengths(batch["text"]), block_bytes):
                yield func(batch[block])

    return map_batches(df, process_blocks, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Prepare a session for Python tasks: ship the package, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = BytesIO()
        zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
        folder = get_application_folder(spark)
        with ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folder.write_bytes(zip_name, buffer.getvalue())
        sc.addPyFile(folder.uri(zip_name))
        _shipped_app_ids.add(sc.applicationId)
