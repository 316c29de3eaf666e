"""Write-once stage tables with atomic commits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder

STAGE_METADATA_FILE = "_stage.json"
STAGING_FOLDER = "_unfinished"


class StageExistsError(FileExistsError):
    """Raised when a stage table already exists. Stage tables are never overwritten."""


class ParameterMismatchError(ValueError):
    """Raised when a stage table's recorded parameters differ from the current ones."""


class StageStore:
    """A folder with one Parquet table per stage.

    A table is written under `_unfinished`, renamed to its final path, and then committed by writing
    a metadata file with its schema and parameters. The store never deletes anything.
    `parameters` apply to all stages, and `stage_parameters` holds per-stage overrides.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parameters: Mapping[str, object] | None = None,
        stage_parameters: Mapping[str, Mapping[str, object]] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._parameters = parameters or {}
        self._stage_parameters = stage_parameters or {}

    def is_complete(self, stage: str) -> bool:
        """Return whether the stage table has been committed."""
        return self._folder.exists(f"{stage}/{STAGE_METADATA_FILE}")

    def require_absent(self, stage: str) -> None:
        """Raise `StageExistsError` if the stage's path already exists."""
        if self._folder.exists(stage):
            raise StageExistsError(f"{self._folder.path(stage)} exists already")

    def recorded_parameters(self, stage: str) -> dict[str, Any]:
        """Return the parameters recorded for a committed stage table."""
        return self._folder.read_json(f"{stage}/{STAGE_METADATA_FILE}")["parameters"]

    def read(self, stage: str) -> DataFrame:
        """Read a committed stage table after checking that its recorded parameters match this store's."""
        metadata = self._folder.read_json(f"{stage}/{STAGE_METADATA_FILE}")
        if metadata["parameters"] != (expected := self._parameters_of(stage)):
            raise ParameterMismatchError(
                f"{stage} was made with {metadata['parameters']}, not {expected}"
            )
        return self._open(stage, StructType.fromJson(metadata["schema"]))

    def write(
        self, stage: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write and commit a new stage table, then read it back."""
        self.require_absent(stage)
        staging_path = self._new_attempt(stage)
        df.write.parquet(
            self._folder.path(staging_path), partitionBy=list(partition_by) or None
        )
        self._publish(stage, staging_path, df.schema)
        return self._open(stage, df.schema)

    def set_aside_if_unfinished(self, stage: str) -> None:
        """Move an uncommitted table back to staging. An interrupted rename on an object store can leave one behind."""
        if self._folder.exists(stage) and not self.is_complete(stage):
            self._folder.rename(stage, self._new_attempt(stage))

    def _publish(self, stage: str, staging_path: str, schema: StructType) -> None:
        self._folder.rename(staging_path, stage)
        metadata = {
            "parameters": self._parameters_of(stage),
            "schema": schema.jsonValue(),
        }
        self._folder.write_json(f"{stage}/{STAGE_METADATA_FILE}", metadata)

    def _parameters_of(self, stage: str) -> dict[str, object]:
        return {**self._parameters, **self._stage_parameters.get(stage, {})}

    def _open(self, stage: str, schema: StructType) -> DataFrame:
        return (
            self._spark.read.schema(schema)
            .parquet(self._folder.path(stage))
            .selectExpr(*schema.names)
        )

    @staticmethod
    def _new_attempt(stage: str) -> str:
        return f"{STAGING_FOLDER}/{stage}-{uuid4().hex}"
