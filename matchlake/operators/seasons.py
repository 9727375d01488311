"""Squad joins that co-locate each league's season in partitions of bounded size."""

from itertools import accumulate, chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from matchlake.operators.joins import Lookup, as_lookup
from matchlake.runtime import materialize
from matchlake.schemas import SEASON_KEY

TASK_COLUMN = "_task"
# Sorting this many rows, including player details, takes about 300 MB.
MOST_ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 50_000
_BUCKETS_PER_TASK = 8


class SeasonPartitioner:
    """Allocates partitions to each season by row count, regardless of the session's shuffle partition count.

    Each league stays in one partition, so its rows are shuffled together and compress well. A league larger
    than an eighth of ``MOST_ROWS_PER_TASK`` is instead distributed across all of its season's partitions.
    ``weight`` is the number of rows that each input row explodes into within its partition.
    """

    def __init__(self, df: DataFrame, weight: Column | int = 1):
        self.rows = df
        self._piece = MOST_ROWS_PER_TASK // _BUCKETS_PER_TASK
        large_leagues = collect_list(
            when(col("count") > self._piece, xxhash64(*SEASON_KEY))
        ).alias("large")
        league_sizes = df.groupBy(*SEASON_KEY).agg(F.sum(lit(weight)).alias("count"))
        season_stats = (
            league_sizes.groupBy("season")
            .agg(F.sum("count").alias("size"), large_leagues)
            .collect()
        )
        rows_per_core = (
            sum(row.size for row in season_stats)
            / df.sparkSession.sparkContext.defaultParallelism
        )
        rows_per_task = min(max(rows_per_core, MIN_ROWS_PER_TASK), MOST_ROWS_PER_TASK)
        self._counts = {
            row.season: ceil(row.size / rows_per_task) for row in season_stats
        }
        # Use at least two partitions, since Spark may reshuffle a single partition for a join.
        self._total = max(sum(self._counts.values()), 2)
        self._large = [league_hash for row in season_stats for league_hash in row.large]

    def deal(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Add ``TASK_COLUMN`` to ``df`` and repartition by it, distributing large leagues by ``key``.

        Joins and aggregations whose keys include ``TASK_COLUMN`` need no further shuffle.
        """
        return self.send(df.withColumn(TASK_COLUMN, self._task(key)))

    def dealt_once(self, key: Column | str) -> DataFrame:
        """Repartition ``self.rows`` like ``deal``, with one shuffle reused by every branch of a query."""
        # Packing blocks column pruning and predicate pushdown, which would give each branch its own shuffle.
        packed = self.rows.select(
            array(struct("*")).alias("packed"), self._task(key).alias(TASK_COLUMN)
        )
        return self.send(packed).select(inline("packed"), TASK_COLUMN)

    def send(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the partition ids already in ``TASK_COLUMN``."""
        return df.repartitionById(self._total, col(TASK_COLUMN))

    def attach(self, squads: DataFrame, key: str) -> DataFrame:
        """Left join ``squads`` on ``SEASON_KEY`` and ``key`` like ``Lookup.attach``, partitioning by season.

        Hot keys on either side would skew their partition, so they are delegated to ``Lookup``.
        """
        join_keys = [*SEASON_KEY, key]
        lookup = Lookup(squads, join_keys)
        hot_keys = self._frequent_keys(lookup)
        if hot_keys is None:
            return self._joined(self.rows, lookup.table, key)

        def filter_by_hot_keys(how: str) -> list[DataFrame]:
            return [
                side.join(as_lookup(hot_keys), join_keys, how)
                for side in (self.rows, lookup.table)
            ]

        hot_rows, hot_squads = filter_by_hot_keys("left_semi")
        hot_joined = Lookup(hot_squads, join_keys).attach(hot_rows)
        hot_joined = hot_joined.repartitionByRange(
            "season", "competition_id", key, F.hash(*hot_joined.columns)
        )
        return self._joined(*filter_by_hot_keys("left_anti"), key).unionByName(
            hot_joined
        )

    def _task(self, key: Column | str) -> Column:
        first_partition = _lookup_by_season(
            dict(zip(self._counts, accumulate(self._counts.values(), initial=0))), 0
        )
        partition_hash = when(self._is_large(), F.hash(key)).otherwise(
            F.hash("competition_id")
        )
        return zeroifnull(
            first_partition
            + pmod(partition_hash, _lookup_by_season(self._counts, self._total))
        )

    def _joined(self, df: DataFrame, squads: DataFrame, key: str) -> DataFrame:
        # Null join keys never match, so those rows can go to any partition.
        distribution_key = when(isnull(key), F.hash(*df.columns)).otherwise(F.hash(key))
        squads = self.deal(squads, F.hash(key)).hint("merge")
        return (
            self.deal(df, distribution_key)
            .join(squads, [*SEASON_KEY, key, TASK_COLUMN], "left")
            .drop(TASK_COLUMN)
        )

    def _frequent_keys(self, lookup: Lookup) -> DataFrame | None:
        if not self._large:
            return (
                None if lookup.crowded is None else lookup.crowded.select(*lookup.keys)
            )
        key_counts = self.rows.where(self._is_large()).groupBy(*lookup.keys).count()
        hot_keys = key_counts.where(col("count") > self._piece).drop("count").dropna()
        if lookup.crowded is not None:
            hot_keys = hot_keys.union(lookup.crowded.select(*lookup.keys))
        hot_keys = materialize(hot_keys)
        return None if hot_keys.isEmpty() else hot_keys

    def _is_large(self) -> Column:
        return xxhash64(*SEASON_KEY).isin(self._large)


def _lookup_by_season(values_by_season: dict[int | None, int], default: int) -> Column:
    map_args = chain.from_iterable(
        pair for pair in values_by_season.items() if pair[0] is not None
    )
    season_map = create_map(*map(lit, map_args)).cast("map<bigint, int>")
    return coalesce(
        try_element_at(season_map, col("season").cast("bigint")), lit(default)
    )
