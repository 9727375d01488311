"""Skew-safe ordered window operations for groups of any size.

A plain window sends a whole group to one task, and one league or one badge id can hold a large share
of all rows. Instead, rows are range-partitioned into slices and windows run within each slice. At most
one group spans each slice boundary, and its state is carried over in a single summary row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from matchlake.runtime import materialize

SortOrder = Sequence[Column | str]


def with_running_totals(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, **measures: Column
) -> DataFrame:
    """Add a per-group cumulative sum for each named measure, including the current row."""
    rows = _range_partition(rows.withColumns(measures), group_cols, order)
    preceding_slices = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_slices = preceding_slices.rowsBetween(Window.unboundedPreceding, -1)
    offsets = struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in measures)
    )
    carryover = (
        rows.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(
            {"_brought": offsets, "_continues": count("*").over(preceding_slices) > 0}
        )
        .where("_continues")
    )
    running_window = _slice_window(group_cols, order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        name: F.sum(name).over(running_window) + zeroifnull(f"_brought.{name}")
        for name in measures
    }
    return (
        _join_slice_carryover(rows, carryover, group_cols)
        .withColumns(totals)
        .drop("_slice", "_brought")
    )


def with_row_number(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, name: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = with_running_totals(rows, group_cols, order, **{name: lit(1)})
    return numbered.withColumn(name, col(name).cast("int"))


def with_previous_row(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``, or null for a group's first row."""
    rows = _range_partition(rows, group_cols, order)
    last_row = max_by(
        struct(*group_cols, struct(*columns).alias("_brought")),
        struct(*group_cols, *order),
    )
    carryover = (
        rows.groupBy("_slice")
        .agg(last_row.alias("last"))
        .select((col("_slice") + 1).alias("_slice"), "last.*")
    )
    previous = coalesce(
        lag(struct(*columns)).over(_slice_window(group_cols, order)), "_brought"
    )
    return (
        _join_slice_carryover(rows, carryover, group_cols)
        .withColumn("previous", previous)
        .drop("_slice", "_brought")
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with their ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= k)


def head_and_tail(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` rows in ascending order, nulls last, without a full sort."""
    ascending = [asc_nulls_last(name) for name in order]
    head = rows.orderBy(*ascending).limit(n)
    tail = rows.orderBy(*map(desc_nulls_first, order)).limit(n)
    combined = head.withColumn("slice", lit("head")).union(
        tail.withColumn("slice", lit("tail"))
    )
    row_number = F.row_number().over(Window.partitionBy("slice").orderBy(*ascending))
    return combined.select("slice", row_number.alias("row_no"), *rows.columns)


def _range_partition(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows into slices. Bounds are sampled, so materialize to keep slice ids stable."""
    partitioned = rows.repartitionByRange(*group_cols, *order)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _slice_window(group_cols: Sequence[str], order: SortOrder) -> WindowSpec:
    return Window.partitionBy(*group_cols, "_slice").orderBy(*order)


def _join_slice_carryover(
    rows: DataFrame, carryover: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join the carryover column ``_brought``. At most one carryover row per slice bounds the broadcast size."""
    group_key = struct(*group_cols).alias("_group")
    carryover = broadcast(carryover.select("_slice", group_key, "_brought"))
    return (
        rows.select("*", group_key)
        .join(carryover, ["_slice", "_group"], "left")
        .drop("_group")
    )
