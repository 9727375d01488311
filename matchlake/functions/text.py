"""General-purpose helpers for string columns."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    pandas_udf,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    trim,
    when,
)

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace(text: Column) -> Column:
    """Trim all Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def words(text: Column) -> Column:
    """Split ``text`` on ASCII spaces and drop empty strings."""
    return array_remove(split(text, " "), "")


def listed_items(text: Column) -> Column:
    """Split a comma-separated string into trimmed, non-empty items."""
    return array_remove(transform(split(text, ","), lambda item: trim(item)), "")


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint. Return null for other input or on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def leading_number(text: Column) -> Column:
    """Extract the leading decimal number from a value such as ``54.2%`` or ``412 (83%)``."""
    return regexp_substr(text, lit(r"\A[0-9]+(\.[0-9]+)?")).cast("double")


def strip_accents(text: Column) -> Column:
    """Normalize ``text`` to NFD and drop combining marks. Uses a UDF because Spark has no built-in NFD."""

    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return regexp_replace(decompose(text), r"\p{Mn}", "")
