"""The Parquet data lake, with bronze, silver, gold and quarantine layers."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from matchlake.runtime import output_folder
from matchlake.schemas import LAKE_TABLES, SEASON_KEY, WEEK, WEEK_KEY_DDL
from matchlake.sources.table import ParquetTable, WriteReport

# Competitions share each week's shards: partitioning by competition would create millions of small files.
WEEK_PARTITION_COLUMNS = ("season", "week")
PLAYER_CLUSTER_COLUMNS = ("competition_id", "club", "player_id")
WEEK_SHARDS_SETTING = "spark.matchlake.weekShards"
CORES_PER_WEEK_SHARD = 32

# A (competition, season, week) key, or a week number that selects that week in every season.
Week = int | tuple[int, int, int]


def distinct_week_keys(df: DataFrame) -> DataFrame:
    """Return the distinct week keys in ``df``, for use with ``ParquetTable.replace_groups``."""
    return df.select(*WEEK).distinct()


def resolve_week_keys(df: DataFrame, weeks: Iterable[Week] | None) -> DataFrame:
    """Resolve ``weeks`` to a DataFrame of week keys, defaulting to all weeks in ``df``.

    Requested weeks with no rows are included so that an overwrite clears them.
    """
    if weeks is None:
        return distinct_week_keys(df)
    weeks = list(weeks)
    week_numbers = lit([week for week in weeks if isinstance(week, int)]).cast(
        "array<int>"
    )
    week_keys_df = (
        df.select(*SEASON_KEY).distinct().withColumn("week", explode(week_numbers))
    )
    if explicit_keys := [week for week in weeks if not isinstance(week, int)]:
        week_keys_df = week_keys_df.union(
            df.sparkSession.createDataFrame(explicit_keys, WEEK_KEY_DDL)
        )
    return week_keys_df.distinct()


def collect_week_numbers(df: DataFrame) -> list[int]:
    """Collect the distinct week numbers in ``df`` to the driver. The result is small."""
    return [week for (week,) in df.select("week").distinct().collect()]


def get_partition_columns(schema: StructType) -> tuple[str, ...]:
    """Return the partition columns for a table with a week key. Other tables are unpartitioned snapshots."""
    return WEEK_PARTITION_COLUMNS if set(WEEK) <= set(schema.names) else ()


def get_cluster_columns(schema: StructType) -> tuple[str, ...]:
    """Return the clustering columns. Only weekly tables with denormalized player details are clustered."""
    return (
        PLAYER_CLUSTER_COLUMNS
        if {*WEEK, *PLAYER_CLUSTER_COLUMNS} <= set(schema.names)
        else ()
    )


@dataclass(frozen=True)
class Lake:
    """Tables stored at ``<root>/<layer>/<schema>/<table>`` on any storage Spark supports."""

    spark: SparkSession
    root: str
    schema: str = "football"

    @classmethod
    def within(cls, spark: SparkSession, out_dir: str | None) -> "Lake":
        """Return the lake under a job's output directory."""
        return cls(spark, f"{output_folder(spark, out_dir)}/lake")

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{layer}/{self.schema}/{name}"

    def table(self, layer: str, name: str) -> ParquetTable:
        """Return a table declared in ``schemas.LAKE_TABLES``."""
        table_schema = StructType.fromDDL(LAKE_TABLES[layer][name])
        if get_partition_columns(table_schema):
            return self.weekly_table(layer, name, table_schema)
        return ParquetTable(self.spark, self.path(layer, name), table_schema)

    def weekly_table(
        self, layer: str, name: str, schema: StructType | str
    ) -> ParquetTable:
        """Return a table partitioned by season and week and sharded by competition.

        Sharding lets an update to one league skip most other leagues' files. A new table takes its
        shard count from ``spark.matchlake.weekShards``, defaulting to one shard per 32 cores.
        """
        default_shards = max(
            self.spark.sparkContext.defaultParallelism // CORES_PER_WEEK_SHARD, 1
        )
        num_shards = int(self.spark.conf.get(WEEK_SHARDS_SETTING, str(default_shards)))
        path = self.path(layer, name)
        cluster_by = get_cluster_columns(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return ParquetTable(
            self.spark,
            path,
            schema,
            WEEK_PARTITION_COLUMNS,
            "competition_id",
            num_shards,
            cluster_by,
        )

    def seasonal_table(
        self, layer: str, name: str, schema: StructType | str
    ) -> ParquetTable:
        """Return a table partitioned by season and sharded by competition."""
        return ParquetTable(
            self.spark, self.path(layer, name), schema, ["season"], "competition_id"
        )

    def store(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        week_keys_df: DataFrame | None = None,
        copied: bool = False,
        by_season: bool = False,
    ) -> WriteReport:
        """Overwrite the weeks in ``week_keys_df`` with ``df``, or the whole table if it is omitted.

        To avoid an extra shuffle, set ``copied`` if ``df`` comes directly from another table partitioned
        by week, or ``by_season`` if it is already partitioned by season.
        """
        table = (
            self.table(layer, name).for_seasons()
            if by_season
            else self.table(layer, name)
        )
        table = table.for_copies() if copied else table
        return (
            table.replace(df)
            if week_keys_df is None
            else table.replace_groups(df, week_keys_df)
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.table(layer, name).read()

    def read_week(self, layer: str, name: str, season: int, week: int) -> DataFrame:
        """Read one week across all competitions, scanning only that week's partition."""
        return self.table(layer, name).read_partition(season=season, week=week)

    def quarantine(
        self, name: str, rejected_df: DataFrame, append: bool = False
    ) -> WriteReport:
        """Write the records rejected while loading ``name``. Append-mode loads should set ``append``."""
        table = ParquetTable(
            self.spark, self.path("quarantine", name), rejected_df.schema
        )
        return (table.append if append else table.replace)(
            rejected_df.hint("rebalance")
        )

    def quarantined(self, name: str) -> DataFrame:
        """Read the quarantined records for ``name``."""
        if name in LAKE_TABLES["quarantine"]:
            return self.read("quarantine", name)
        return self.spark.read.parquet(self.path("quarantine", name))
