"""Helpers for array and map columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    concat_ws,
    get,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
)


def empty_if_null(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def size_or_zero(items: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def joined(items: Column | str) -> Column:
    """Join an array of strings with ``|`` for flat reports, skipping null elements."""
    return concat_ws("|", items)


def deduplicate_by_key(entries: Column, key: str = "key") -> Column:
    """Deduplicate an array of structs by field ``key``, keeping the last occurrence and preserving order."""

    def with_sort_key(entry: Column, index: Column) -> Column:
        indexed_entry = struct(index.alias("at"), entry.alias("entry"))
        return struct(entry[key].alias("key"), indexed_entry.alias("placed"))

    def keep_last_per_key(by_key: Column) -> Column:
        return F.filter(
            by_key, lambda item, i: ~item.key.eqNullSafe(get(by_key, i + 1).key)
        )

    # Passing the sorted array through a lambda evaluates it once instead of once per element.
    deduplicated = transform(
        array(sort_array(transform(entries, with_sort_key))), keep_last_per_key
    )[0]
    return sort_array(deduplicated.placed).entry


def zip_shortest(**arrays: Column) -> Column:
    """Zip arrays into structs with the given field names, truncating to the shortest array."""
    zipped = arrays_zip(*(items.alias(name) for name, items in arrays.items()))
    return F.slice(zipped, 1, least(*map(array_size, arrays.values())))


def zip_to_map(keys: Column, values: Column) -> Column:
    """Build a map from parallel arrays, truncating to the shorter. Duplicate keys keep their last value."""
    return map_from_entries(deduplicate_by_key(zip_shortest(key=keys, value=values)))
