"""Column expressions for parsing the site's score, minute and event labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    left,
    length,
    lit,
    regexp_substr,
    replace,
    split,
    substring_index,
    when,
)

from matchlake.functions.text import strip_whitespace

# Literal parts of the site's labels: "2 - 1" and "Name 12' (Assist)".
SCORE_SEPARATOR = " - "
ASSIST_MARKER = "(Assist)"


def score_parts(score: Column) -> tuple[Column, Column]:
    """Split a score label into home and away goals. A part that is not an integer becomes null."""
    parts = split(score, SCORE_SEPARATOR)
    return get(parts, 0).try_cast("int"), get(parts, 1).try_cast("int")


def is_final_score(score: Column) -> Column:
    """Check whether a label is exactly two goal counts, as opposed to a kick-off time or ``P - P``."""
    return coalesce(
        score.rlike(rf"\A[0-9]{{1,3}}{SCORE_SEPARATOR}[0-9]{{1,3}}\z"), lit(False)
    )


def base_minute(minute: Column) -> Column:
    """Extract the minute without stoppage time, e.g. 45 from ``45+2'``."""
    return regexp_substr(minute, lit(r"\A[0-9]{1,3}(?![0-9])")).cast("int")


def event_label_parts(label: Column) -> tuple[Column, Column]:
    """Split a label such as ``van Berg 45+2'`` into name and minute. Both are null if it has no space."""
    label = strip_whitespace(label)
    minute = when(label.contains(" "), substring_index(label, " ", -1))
    return left(label, length(label) - length(minute) - 1), minute


def assist_label_parts(label: Column) -> tuple[Column, Column]:
    """Split an assist label into name and minute."""
    return event_label_parts(replace(label, lit(ASSIST_MARKER)))
