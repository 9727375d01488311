"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from matchlake.runtime import estimate_size_bytes, materialize
from matchlake.schemas import SEASON_KEY, WEEK

MAX_CHUNKS_PER_KEY = 4096
BLOOM_FILTER_WORDS = 2**20
SMALL_WEEK_KEYS_BYTES = 64 * 2**10
_PARTITION_COUNT_UPPER_BOUND = 10_000_000


def skew_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split the keys that are skewed in ``rows``.

    AQE skips skew handling if ``other`` is still partitioned by the join keys from an aggregation, or
    if a downstream step would reuse the join's partitioning. No-op coalesces hide both from the planner.
    """
    other = other.coalesce(_PARTITION_COUNT_UPPER_BOUND)
    return rows.join(other, list(keys), how).coalesce(_PARTITION_COUNT_UPPER_BOUND)


def semi_join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``groups`` on all of its columns."""
    return _join_groups(rows, groups, "left_semi")


def anti_join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows with no match in ``groups``, the complement of ``semi_join_groups``."""
    return _join_groups(rows, groups, "left_anti")


def as_lookup(table: DataFrame) -> DataFrame:
    """Add a join hint so only ``table`` can be broadcast, as Spark underestimates the size of exploded rows."""
    return table.hint("broadcast" if _fits_broadcast_threshold(table) else "merge")


def bloom_prefilter(
    rows: DataFrame,
    key: Column,
    filter_keys: DataFrame,
    how: str = "left_semi",
    size: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep the rows whose ``key`` may be in the single-column ``filter_keys``, without shuffling ``rows``.

    Builds and broadcasts a Bloom filter of at most ``size`` longs. False positives increase with the
    number of keys, so an exact filter must follow. ``left_anti`` returns the rejected rows instead.
    """

    def word_index(value: Column) -> Column:
        return pmod(xxhash64(value), lit(size))

    def bitmask(value: Column) -> Column:
        one = lit(1).cast("bigint")
        first_bit, second_bit = (
            call_function("shiftleft", one, F.hash(value, lit(n))) for n in range(2)
        )
        return first_bit.bitwiseOR(second_bit)

    keys_by_word = filter_keys.toDF("key").groupBy(
        word_index(col("key")).alias("_word")
    )
    bloom_filter = keys_by_word.agg(bit_or(bitmask(col("key"))).alias("_bits"))
    might_contain = (word_index(key) == col("_word")) & (
        col("_bits").bitwiseAND(bitmask(key)) == bitmask(key)
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


class Lookup:
    """Left join against a lookup ``table``, salting its skewed keys.

    AQE already splits keys that are skewed on the left side. It cannot split a key that is skewed in
    the lookup table, such as a common surname or the placeholder id, and it does not account for that
    key's output size. Keys with more than ``max_fan_out`` lookup rows are therefore salted into chunks
    that are joined separately. Falls back to a plain join if there are no such keys or the table is
    small enough to broadcast.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], max_fan_out: int = 256):
        self.keys = list(keys)
        self.table = table.dropna(subset=self.keys)
        skewed_keys = (
            self.table.groupBy(*keys).count().where(col("count") > max_fan_out)
        )
        num_chunks = least(ceil(col("count") / max_fan_out), lit(MAX_CHUNKS_PER_KEY))
        skewed_keys = skewed_keys.select(*keys, num_chunks.alias("_chunks"))
        skip_salting = _fits_broadcast_threshold(self.table) or skewed_keys.isEmpty()
        self.crowded = None if skip_salting else materialize(skewed_keys)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` to the lookup table, adding its non-key columns."""
        if self.crowded is None:
            return rows.join(self.table, self.keys, "left")
        num_chunks = coalesce("_chunks", lit(1))
        num_copies = coalesce("_copies", lit(1))
        # Duplicate rows share a hash, so count them and distribute them round-robin across chunks.
        salt_offset = col("_turn")
        salted_table = (
            self.table.groupBy(*self.table.columns)
            .agg(count("*").alias("_copies"))
            .join(self.crowded, self.keys, "left")
            .withColumn(
                "_turn", explode(sequence(lit(0), least(num_copies, num_chunks) - 1))
            )
            .select(
                *self.table.columns,
                pmod(F.hash(*self.table.columns) + salt_offset, num_chunks).alias(
                    "_chunk"
                ),
                ceil((num_copies - salt_offset) / num_chunks)
                .cast("int")
                .alias("_copies"),
            )
        )
        return (
            rows.join(self.crowded, self.keys, "left")
            .withColumn("_chunk", explode(sequence(lit(0), num_chunks - 1)))
            .join(salted_table, [*self.keys, "_chunk"], "left")
            .where(col("_chunks").isNull() | col("_copies").isNotNull())
            .withColumn("_copy", explode(array_repeat(lit(True), num_copies)))
            .drop("_chunks", "_chunk", "_copies", "_copy")
        )


def _join_groups(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Join to ``groups``, collapsing large week sets to one broadcastable row per season to avoid a shuffle."""
    if (
        set(groups.columns) != set(WEEK)
        or estimate_size_bytes(groups) <= SMALL_WEEK_KEYS_BYTES
    ):
        return skew_safe_join(rows, groups, groups.columns, how)
    seasons = groups.groupBy(*(col(name).alias(f"_{name}") for name in SEASON_KEY))
    seasons = materialize(seasons.agg(collect_set("week").alias("_weeks")))
    conditions = [
        *(col(name) == col(f"_{name}") for name in SEASON_KEY),
        expr("array_contains(_weeks, week)"),
    ]
    joined = rows.join(seasons, conditions, how).coalesce(_PARTITION_COUNT_UPPER_BOUND)
    return joined.select(*groups.columns, expr(f"* EXCEPT ({', '.join(WEEK)})"))


def _fits_broadcast_threshold(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
