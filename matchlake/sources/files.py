"""Readers and writers for CSV and JSON exports that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, append: bool = False) -> None:
    """Overwrite or append to a directory of CSV files. Appended batches read back as one table."""
    df.write.csv(path, mode="append" if append else "overwrite", **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a header. Empty fields are null; without a schema, types are inferred."""
    return spark.read.csv(
        path, schema, multiLine=True, inferSchema=schema is None, **_CSV_OPTIONS
    )


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite a directory of JSON Lines files, preserving null fields."""
    df.write.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, arrays: bool = False
) -> DataFrame:
    """Read JSON Lines or, if ``arrays`` is set, files that each contain one array of documents."""
    return spark.read.json(path, schema, multiLine=arrays, mode="FAILFAST")
