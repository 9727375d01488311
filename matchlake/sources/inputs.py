"""Access to the input tables delivered by the crawler and by analysts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Inputs:
    """``Inputs(spark, folder)["players"]`` scans ``<folder>/players.parquet``, a file or a folder.

    Columns and nested fields are matched to the declared schema by name, not by position.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table_name}.parquet"

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[table_name]).parquet(
            self.path(table_name)
        )


# Input tables keyed by name, backed by a directory or any mapping of DataFrames.
Tables = Inputs | Mapping[str, DataFrame]
