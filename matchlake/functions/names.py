"""Column expressions for person names and player ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    lower,
    regexp_replace,
    substr,
    substring_index,
    trim,
    try_element_at,
    when,
)

from matchlake.functions.text import strip_accents, words
from matchlake.schemas import PLACEHOLDER_PLAYER


def first_name(name: Column) -> Column:
    """Return the text before the first space, or an empty string for a single-word or missing name."""
    return when(name.contains(" "), substring_index(name, " ", 1)).otherwise("")


def last_name(name: Column) -> Column:
    """Return the surname as shown in match events: at most the last two words after the first name."""
    after_first_name = substr(name, instr(name, " ") + 1)
    return substring_index(after_first_name, " ", -2)


def full_name(first: Column, last: Column) -> Column:
    """Join the first and last name with a space. Return null if either is null."""
    return concat(first, lit(" "), last)


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name and collapse repeated spaces, preserving accents."""
    return trim(regexp_replace(lower(name), "[ \N{NO-BREAK SPACE}]+", " "))


def name_core(name: Column) -> Column:
    """Return the last word, lowercased and without accents, which is stable across most display variants."""
    return try_element_at(words(lower(strip_accents(name))), lit(-1))


def identifies_player(player_id: Column) -> Column:
    """Check whether an id identifies one player, i.e. is neither null nor the shared placeholder."""
    return player_id.isNotNull() & (player_id != PLACEHOLDER_PLAYER)
