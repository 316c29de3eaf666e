"""Catalog-backed storage for stage tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import quote
from tallyhouse.sources.stages import StageExistsError, StageStore


class CatalogStore(StageStore):
    """A `StageStore` that writes to an existing namespace's location and exposes tables as `namespace.stage`.

    A table is registered in the catalog only after it is fully written.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        parameters: Mapping[str, object] | None = None,
        stage_parameters: Mapping[str, Mapping[str, object]] | None = None,
    ) -> None:
        super().__init__(
            spark,
            spark.catalog.getDatabase(namespace).locationUri,
            parameters,
            stage_parameters,
        )
        self._namespace = namespace

    def require_absent(self, stage: str) -> None:
        if self._spark.catalog.tableExists(f"{self._namespace}.{stage}"):
            raise StageExistsError(f"{self._namespace}.{stage} exists already")
        super().require_absent(stage)

    def _open(self, stage: str, schema: StructType) -> DataFrame:
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._namespace}.{stage} ({schema.toNullable().toDDL()})
            USING parquet LOCATION {quote(self._folder.path(stage))}"""
        )
        return self._spark.table(f"{self._namespace}.{stage}")
