"""Exact k-nearest neighbours for low-dimensional data, using equi-joins instead of a cross join.

1. Queries are deduplicated by position, and only ``k + 1`` points per position are kept as
   candidates, so duplicate points add no search cost.
2. A point's neighbours along a Z-order curve give a radius guaranteed to contain ``k`` other points.
3. Each query is joined to the grid cells that overlap its radius, with a cell width close to that radius.
   This keeps candidate counts low in both dense and sparse regions, and unqueried cells are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from matchlake.operators.joins import bloom_prefilter, skew_safe_join
from matchlake.operators.ordering import top_k_per_group
from matchlake.runtime import materialize, spread

# Standardised coordinates are clamped to this range for Z-ordering. It affects performance, not results.
_Z_ORDER_RANGE = 8.0
_MIN_GRID_LEVEL = -20
_UNBOUNDED_RADIUS = 1e100


def nearest_neighbours(
    points: DataFrame, coordinate_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest other points for each ``id``, as ``place``, ``neighbour`` and ``distance``."""
    points = points.select("id", array(*coordinate_cols).alias("position"))
    dimensions = range(len(coordinate_cols))
    representatives = top_k_per_group(points, ["position"], ["id"], k + 1)
    representatives = materialize(_with_search_radius(representatives, dimensions, k))
    queries = representatives.where(col("place") == 1).select(
        "position", "radius", "level"
    )
    levels = [level for (level,) in queries.select("level").distinct().collect()]

    cell = xxhash64(
        "level", *(floor(col("other")[axis] / _cell_width()) for axis in dimensions)
    )
    candidates = (
        representatives.select(
            col("id").alias("neighbour"), col("position").alias("other")
        )
        .withColumn("level", explode(lit(levels).cast("array<bigint>")))
        .select("neighbour", "other", cell.alias("cell"))
    )
    query_cells = materialize(_explode_overlapping_cells(spread(queries), dimensions))
    candidates = bloom_prefilter(candidates, col("cell"), query_cells.select("cell"))
    # Spark underestimates the size of the exploded candidates; the merge hint prevents a broadcast join.
    within_radius = (
        skew_safe_join(query_cells, candidates.hint("merge"), ["cell"])
        .withColumn("distance", _distance(col("position"), col("other"), dimensions))
        .where(col("distance") <= col("radius"))
    )
    closest = (
        top_k_per_group(within_radius, ["position"], ["distance", "neighbour"], k + 1)
        .groupBy("position")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("closest"))
    )
    neighbours = F.slice(
        F.filter("closest", lambda candidate: candidate.neighbour != col("id")), 1, k
    )
    return (
        skew_safe_join(points, closest, ["position"])
        .select("id", posexplode(neighbours).alias("at", "found"))
        .select(
            "id", (col("at") + 1).alias("place"), "found.neighbour", "found.distance"
        )
    )


def _with_search_radius(points: DataFrame, dimensions: range, k: int) -> DataFrame:
    """Add a ``radius`` covering at least ``k`` other points (or all points) and the matching grid ``level``."""
    position = col("position")
    curve_window = Window.partitionBy("stretch").orderBy("curve", position)
    offsets = enumerate(range(-3 * k, 3 * k + 1))
    nearby_cols = {
        f"nearby_{i}": lag(position, offset).over(curve_window) for i, offset in offsets
    }
    distances = (_distance(position, col(name), dimensions) for name in nearby_cols)
    radius = sort_array(
        array(*(coalesce(distance, lit(_UNBOUNDED_RADIUS)) for distance in distances))
    )[k]
    return (
        points.withColumn("curve", _z_order(position, dimensions))
        .repartitionByRange("curve", position)
        .withColumn("stretch", spark_partition_id())
        .withColumns(nearby_cols)
        .select(*points.columns, radius.alias("radius"))
        .withColumn("level", greatest(ceil(log2("radius")), lit(_MIN_GRID_LEVEL)))
    )


def _explode_overlapping_cells(queries: DataFrame, dimensions: range) -> DataFrame:
    """Explode each query into one row per ``cell`` at its grid level that overlaps its search radius."""
    padded_radius = col("radius") * (1 + 1e-9)
    cells = queries.withColumns({"width": _cell_width(), "gap": lit(0.0)})
    width = col("width")
    for axis in dimensions:
        x = col("position")[axis]
        index = col(f"index_{axis}")
        index_range = sequence(
            floor((x - padded_radius) / width), floor((x + padded_radius) / width)
        )
        axis_distance = greatest(index * width - x, x - (index + 1) * width, lit(0.0))
        cells = cells.withColumn(f"index_{axis}", explode(index_range))
        cells = cells.withColumn("gap", col("gap") + axis_distance * axis_distance)
        cells = cells.where(col("gap") <= padded_radius * padded_radius)
    cell = xxhash64("level", *(f"index_{axis}" for axis in dimensions))
    return cells.select("position", "radius", cell.alias("cell"))


def _z_order(position: Column, dimensions: range) -> Column:
    """Interleave coordinate bits into a Z-order key. Parsing binary digits in base 2 ** n spaces them n bits apart."""
    bits = 60 // len(dimensions)

    def spread_bits(axis: int) -> Column:
        scaled = least(
            greatest(position[axis] / (2 * _Z_ORDER_RANGE) + 0.5, lit(0)), lit(1)
        )
        digits = F.bin(floor(scaled * (2**bits - 1)))
        return shiftleft(conv(digits, 2 ** len(dimensions), 10).cast("bigint"), axis)

    return sum(map(spread_bits, dimensions))


def _cell_width() -> Column:
    return F.pow(lit(2.0), "level")


def _distance(left: Column, right: Column, dimensions: range) -> Column:
    deltas = [left[axis] - right[axis] for axis in dimensions]
    return sqrt(sum(delta * delta for delta in deltas))
