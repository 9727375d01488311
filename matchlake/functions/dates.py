"""Column expressions for match date parsing and the season calendar."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    datediff,
    floor,
    lit,
    make_date,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    when,
)

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# Dates from July onward fall in the season's start year. The season opens on 16 August.
FIRST_MONTH_OF_SEASON = 7
OPENING_MONTH, OPENING_DAY = 8, 16

_NUMERIC_DATE = r"\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\z"
_DAY_HEADING = rf"\A[A-Za-z]{{3}} ([0-9]{{1,2}}) ({'|'.join(MONTHS)})\z"


def match_date(label: Column, season: Column) -> Column:
    """Parse dates like ``14-08-2021`` or ``Sat 14 Aug`` (year inferred from ``season``), else return null."""
    month = array_position(lit(list(MONTHS)), right(label, lit(3)))
    year = when(month >= FIRST_MONTH_OF_SEASON, season).otherwise(season + 1)
    iso_date = when(
        label.rlike(_NUMERIC_DATE), regexp_replace(label, _NUMERIC_DATE, "$3-$2-$1")
    )
    iso_date = iso_date.when(
        label.rlike(_DAY_HEADING),
        concat_ws("-", year, month, regexp_extract(label, _DAY_HEADING, 1)),
    )
    return iso_date.try_cast("date")


def season_start_date(
    season: Column, month: int = OPENING_MONTH, day: int = OPENING_DAY
) -> Column:
    """Return the date from which a season's calendar weeks are counted."""
    return make_date(season, lit(month), lit(day))


def week_and_day(date: Column, start_date: Column) -> tuple[Column, Column]:
    """Return the 1-based week and 0-based day relative to ``start_date``. The day before it is (0, 6)."""
    days_since_start = datediff(date, start_date)
    return (floor(days_since_start / 7) + 1).cast("int"), pmod(days_since_start, lit(7))
