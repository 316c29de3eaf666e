"""Versioned Parquet tables with atomic, idempotent batch commits."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from itertools import pairwise
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import exprs
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize

COMMITS_FOLDER = "commits"
BATCHES_FOLDER = "batches"
# When a compaction level exceeds this many appends, they are merged into one at the next level.
MAX_APPENDS = 8
# Maximum number of block or bucket ranges in a lookup predicate.
LOOKUP_RANGES = 32
# Size of the block ranges used to group lookups.
BLOCKS_PER_RANGE = 4096
# Number of hash buckets for keys. Bounds how many rows a lookup collects to the driver.
NUM_KEY_BUCKETS = 1 << 14

_PARTITION_COLUMN = "period"
_UNPARTITIONED = "all"
_BLOCK_COLUMN = "block_number"
_BUCKET_COLUMN = "key_slot"


class VersionedTable:
    """A single-writer table whose state is defined by its latest commit record.

    Each batch writes new data files, then a commit record listing all active files. A failure before
    the record is written leaves the previous version intact, and replayed batches are skipped.

    A batch writes only its own rows. Updates are merged on read by `combine`, which reduces existing
    and new rows to their current state and must be associative. Small appends are compacted in levels,
    so write amplification and commit record size grow only logarithmically with the number of batches.

    `partition_by` is a low-cardinality expression, such as the month of a timestamp. An unpartitioned
    table may specify a lookup column, `key`, instead. Its files are then sorted by a hash of that
    column, so lookups can skip Parquet pages that hold other keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: str | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        key: str | None = None,
    ) -> None:
        if partition_by and key:
            raise ValueError("a table is either partitioned or sorted by a key")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._combine = combine
        self._slot = key and f"pmod(hash({key}), {NUM_KEY_BUCKETS}) AS {_BUCKET_COLUMN}"
        commits = self._folder.children(COMMITS_FOLDER)
        initial_state = {
            "partition_by": partition_by,
            "key": key,
            "version": 0,
            "batch": None,
            "partitions": {},
            "added": [],
        }
        self._state = (
            self._folder.read_json(f"{COMMITS_FOLDER}/{commits[-1]}")
            if commits
            else initial_state
        )
        if self._state["partition_by"] != partition_by:
            raise ValueError(
                f"{folder} is partitioned by {self._state['partition_by']}, not by {partition_by}"
            )
        if self._state.get("key") != key:
            raise ValueError(
                f"{folder} has the key {self._state.get('key')}, not {key}"
            )

    @property
    def latest_batch(self) -> str | None:
        """The ID of the most recently committed batch."""
        return self._state["batch"]

    def has_applied(self, batch: str) -> bool:
        """Return whether a batch with this ID has been committed."""
        return batch == self.latest_batch or self._folder.exists(
            _batch_marker_path(batch)
        )

    def read(
        self, keys_df: DataFrame | None = None, as_of: str | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one committed by batch `as_of`. Later commits do not affect the result.

        If `keys_df` is given, the table is semi-joined to it on all of its columns before rows are merged.
        Those columns must include the table's key, if it has one.
        """
        state = self._state
        if as_of not in (None, self.latest_batch):
            state = self._folder.read_json(
                _commit_path(self._folder.read_json(_batch_marker_path(as_of)))
            )
        df = self._open(
            [path for appends in state["partitions"].values() for path, _ in appends]
        )
        if keys_df is None:
            return self._combined(df)
        if self._slot and state["partitions"]:
            buckets = keys_df.selectExpr(self._slot).distinct().collect()
            df = df.filter(
                _range_predicate(
                    _BUCKET_COLUMN, [(bucket, bucket) for (bucket,) in buckets]
                )
            )
        return self._combined(df.join(keys_df, keys_df.columns, "left_semi"))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the rows in the same blocks as `df`, possibly including rows from nearby blocks.

        Files are sorted by block number, so most data can be skipped.
        """
        block_ranges = (
            df.groupBy(
                *exprs(
                    f"{self._partition_value} AS value",
                    f"{_BLOCK_COLUMN} div {BLOCKS_PER_RANGE}",
                )
            )
            .agg(
                *exprs(
                    f"min({_BLOCK_COLUMN}) AS first", f"max({_BLOCK_COLUMN}) AS last"
                )
            )
            .collect()
        )
        predicate = _range_predicate(
            _BLOCK_COLUMN, [(row.first, row.last) for row in block_ranges]
        )
        partitions = self._state["partitions"]
        values = {row.value for row in block_ranges}
        return self._combined(
            self._open(
                [path for value in values for path, _ in partitions.get(value, [])]
            )
        ).filter(predicate)

    def commit(self, batch: str, df: DataFrame, overwrite: bool = False) -> None:
        """Append `df` or overwrite the table with it. Do nothing if the batch is already committed."""
        if self.has_applied(batch):
            return
        new_paths = self._write(df.selectExpr(*self._schema.names))
        partitions = {} if overwrite else dict(self._state["partitions"])
        for value, path in new_paths.items():
            partitions[value] = self._compacted([*partitions.get(value, []), [path, 0]])
        # A commit record holds only its own batch ID, so mark the previous batch as applied before superseding it.
        if self.latest_batch is not None and not self._folder.exists(
            marker := _batch_marker_path(self.latest_batch)
        ):
            self._folder.write_json(marker, self._state["version"])
        version = self._state["version"] + 1
        state = self._state | {
            "version": version,
            "batch": batch,
            "partitions": partitions,
            "added": [*new_paths.values()],
        }
        self._folder.write_json(_commit_path(version), state)
        self._state = state

    def insert_new(self, batch: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert and return the distinct rows whose key is not yet in the table. Rows may come from any block.

        Replaying the latest batch returns the rows it originally inserted.
        """
        if not self.has_applied(batch):
            new_df = df.selectExpr(*self._schema.names).distinct()
            if self._state["partitions"]:
                new_df = materialize(new_df)
                # Keep the batch on the right side of the semi join so a small batch can be broadcast.
                existing_df = self.read_around(new_df).join(
                    new_df, list(key), "left_semi"
                )
                new_df = new_df.join(existing_df, list(key), "left_anti")
            self.commit(batch, new_df)
        return self._open(
            self._state["added"] if self.latest_batch == batch else []
        ).drop(_BUCKET_COLUMN)

    @property
    def _partition_value(self) -> str:
        return (
            f"CAST({self._partition_by} AS STRING)"
            if self._partition_by
            else f"'{_UNPARTITIONED}'"
        )

    def _compacted(self, appends: list[list]) -> list[list]:
        """Compact levels exceeding `MAX_APPENDS` and return the partition's [path, level] pairs, oldest first."""
        while (
            len(appends) > MAX_APPENDS
            and (level := appends[-1][1]) == appends[-1 - MAX_APPENDS][1]
        ):
            appends, to_compact = (
                appends[: -1 - MAX_APPENDS],
                appends[-1 - MAX_APPENDS :],
            )
            compacted_paths = self._write(self._open([path for path, _ in to_compact]))
            appends += [[path, level + 1] for path in compacted_paths.values()]
        return appends

    def _combined(self, df: DataFrame) -> DataFrame:
        df = df.drop(_BUCKET_COLUMN)
        return (self._combine(df) if self._combine else df).selectExpr(
            *self._schema.names
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        path = f"data/{uuid4().hex}"
        df = self._combined(df)
        if self._slot:
            df = df.selectExpr("*", self._slot).sortWithinPartitions(_BUCKET_COLUMN)
        if self._partition_by is None:
            df.write.parquet(self._folder.path(path))
            return {_UNPARTITIONED: path}
        rebalanced_df = df.selectExpr(
            "*", f"{self._partition_by} AS {_PARTITION_COLUMN}"
        ).hint("rebalance", _PARTITION_COLUMN)
        sorted_df = rebalanced_df.sortWithinPartitions(
            _PARTITION_COLUMN, *{_BLOCK_COLUMN} & {*df.columns}
        )
        sorted_df.write.parquet(self._folder.path(path), partitionBy=_PARTITION_COLUMN)
        partition_dirs = [
            child
            for child in self._folder.children(path)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            child.removeprefix(f"{_PARTITION_COLUMN}="): f"{path}/{child}"
            for child in partition_dirs
        }

    def _open(self, paths: Sequence[str]) -> DataFrame:
        schema = (
            StructType([*self._schema]).add(_BUCKET_COLUMN, "integer")
            if self._slot
            else self._schema
        )
        return self._spark.read.schema(schema).parquet(*map(self._folder.path, paths))


def _commit_path(version: int) -> str:
    return f"{COMMITS_FOLDER}/{version:012d}.json"


def _batch_marker_path(batch: str) -> str:
    return f"{BATCHES_FOLDER}/{quote(batch, safe='')}.json"


def _range_predicate(column: str, ranges: list[tuple[int, int]]) -> str:
    """Build a compact predicate that covers all ranges and supports Parquet predicate pushdown."""
    merged_ranges = _coalesce_ranges(sorted(ranges), LOOKUP_RANGES)
    return (
        " OR ".join(
            f"({column} >= {lower} AND {column} <= {upper})"
            for lower, upper in merged_ranges
        )
        or "false"
    )


def _coalesce_ranges(
    ranges: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `max_ranges` covering ranges, preserving only the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = (
        [0, *sorted(indices_by_gap[: max_ranges - 1]), len(ranges)] if ranges else []
    )
    return [
        (ranges[start][0], max(upper for _, upper in ranges[start:end]))
        for start, end in pairwise(boundaries)
    ]
