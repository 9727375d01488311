"""DataFrame reshaping: union, explode, unpivot, flatten and rollup."""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    grouping,
    inline,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    named_struct,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from matchlake.functions.lists import joined, deduplicate_by_key
from matchlake.schemas import SEASON_KEY

MAX_COLUMNS = 20_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_arrays(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    label_col: str,
    arrays: Mapping[str | int, Column | str],
) -> DataFrame:
    """Explode several arrays of the same type into one row per element, in a single scan.

    Each row has ``keep_cols``, its array's key in ``label_col``, the 1-based position ``seq`` and the
    element ``entry``. Null elements are kept; null and empty arrays produce no rows.
    """
    labelled_arrays = (
        named_struct(lit(label_col), lit(key), lit("_entries"), array_col)
        for key, array_col in arrays.items()
    )
    stacked = df.select(*keep_cols, inline(array(*labelled_arrays)))
    exploded = stacked.select("*", posexplode("_entries").alias("seq", "entry"))
    return exploded.withColumn("seq", col("seq") + 1).drop("_entries")


def unpivot_sides(
    matches: DataFrame,
    keep_cols: Sequence[str],
    **pairs: tuple[Column | str, Column | str],
) -> DataFrame:
    """Unpivot each match into two rows, home first. ``pairs`` maps output columns to (home, away) values."""
    sides = (
        named_struct(
            *(part for name, pair in pairs.items() for part in (lit(name), pair[side]))
        )
        for side in (0, 1)
    )
    return matches.select(*keep_cols, inline(array(*sides)))


def roll_up_scopes(
    df: DataFrame, group_cols: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate per season, per competition and overall. ``level`` identifies each row's grouping set."""
    grouping_sets = [
        [*SEASON_KEY, *group_cols],
        ["competition_id", *group_cols],
        list(group_cols),
    ]
    level = when(grouping("competition_id") == 1, "all")
    level = level.when(grouping("season") == 1, "competition").otherwise("season")
    totals = df.groupingSets(grouping_sets, *SEASON_KEY, *group_cols).agg(
        level.alias("level"), *measures
    )
    return totals.select("level", *totals.drop("level").columns)


def flatten_to_paths(documents: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Flatten to one row per non-null leaf field: dotted ``path``, string ``value`` and array ``item_count``."""

    def build_leaf(path: Column, value: Column, item_count: Column) -> Column:
        return struct(
            path.alias("path"), value.alias("value"), item_count.alias("item_count")
        )

    def flatten_field(path: str, value: Column, data_type: DataType) -> Column:
        null_int = lit(None).cast("int")
        if isinstance(data_type, MapType):
            return transform(
                deduplicate_by_key(map_entries(coalesce(value, create_map()))),
                lambda entry: build_leaf(
                    concat(lit(f"{path}."), entry.key), entry.value, null_int
                ),
            )
        item_count = array_size(value) if isinstance(data_type, ArrayType) else null_int
        return array(build_leaf(lit(path), _as_text(value, data_type), item_count))

    leaf_fields = _iter_leaf_fields(documents.drop(*keep_cols).schema)
    flattened = documents.select(
        *keep_cols, inline(concat(*(flatten_field(*field) for field in leaf_fields)))
    )
    return flattened.where(col("value").isNotNull())


def flatten_to_columns(
    documents: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Flatten to one string column per leaf field, named by its dotted path. Reads ``documents`` twice.

    Each map key also becomes a column. Column names are case-insensitive, so keys that differ only in case
    are suffixed with ``~`` and a checksum of the key. Raises ``ValueError`` if there are more than
    ``max_columns`` distinct map keys.
    """
    leaf_fields = list(_iter_leaf_fields(documents.schema))

    def prefix_map_keys(path: str, value: Column) -> Column:
        return transform(
            map_entries(coalesce(value, create_map())),
            lambda entry: entry.withField("key", concat(lit(f"{path}."), entry.key)),
        )

    entries = [
        prefix_map_keys(path, value)
        for path, value, data_type in leaf_fields
        if isinstance(data_type, MapType)
    ]
    static_cols = [
        _as_text(value, data_type).alias(path)
        for path, value, data_type in leaf_fields
        if not isinstance(data_type, MapType)
    ]
    if not entries:
        return documents.select(*static_cols)
    flattened = documents.select(
        *static_cols,
        map_from_entries(deduplicate_by_key(concat(*entries))).alias("_open"),
    )
    distinct_keys = flattened.select(explode(map_keys("_open"))).distinct()
    keys = sorted(key for (key,) in distinct_keys.take(max_columns + 1))
    if len(keys) > max_columns:
        raise ValueError(
            f"more than {max_columns} keys cannot be columns; flatten_to_paths takes any number"
        )
    case_variant_counts = Counter(key.upper().lower() for key in keys)

    def key_to_column(key: str) -> Column:
        suffix = (
            f"~{zlib.crc32(key.encode()):08x}"
            if case_variant_counts[key.upper().lower()] > 1
            else ""
        )
        return try_element_at("_open", lit(key)).alias(key + suffix)

    return flattened.select("*", *map(key_to_column, keys)).drop("_open")


def _iter_leaf_fields(
    schema: StructType, prefix: str = "", parent: Column | None = None
) -> Iterator[tuple[str, Column, DataType]]:
    for field in schema:
        value = col(f"`{field.name}`") if parent is None else parent[field.name]
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(
                field.dataType, f"{prefix}{field.name}.", value
            )
        else:
            yield prefix + field.name, value, field.dataType


def _as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string. Array elements are concatenated, using the first field of any struct."""
    if not isinstance(data_type, ArrayType):
        return value.cast("string")
    if isinstance(data_type.elementType, StructType):
        value = value[data_type.elementType.names[0]]
    return when(value.isNotNull(), joined(value))
