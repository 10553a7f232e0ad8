"""Persist fitted models as single-row Parquet tables for consistent scoring across corpora."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession


@dataclass(frozen=True)
class ModelFormat:
    """The storage schema (`columns`) and feature definition (`features`) of a model type.

    `features` is validated on read, because a model fitted on different features would silently
    produce meaningless scores.
    """

    features: str
    columns: str

    def write(self, spark: SparkSession, path: str, values: Sequence[object]) -> None:
        """Write a model to a new directory. An existing directory is never overwritten."""
        model_df = spark.createDataFrame(
            [(self.features, *values)], f"features string, {self.columns}"
        )
        model_df.repartition(1).write.parquet(path)

    def read(self, spark: SparkSession, path: str) -> Row:
        """Read the model row. Raises ValueError unless `path` contains one model in this format."""
        rows = spark.read.parquet(path).take(2)
        if [row.asDict().get("features") for row in rows] != [self.features]:
            raise ValueError(f"{path} does not hold one model on {self.features}")
        return rows[0]
