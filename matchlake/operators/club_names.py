"""Entity resolution from the short club names in fixture lists to team ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    get,
    left,
    lit,
    lower,
    struct,
    transform,
    when,
    zeroifnull,
)

from matchlake.functions.text import words
from matchlake.runtime import materialize
from matchlake.schemas import SEASON_KEY

# Maximum length of the first-word prefix used as the blocking key between clubs and abbreviation patterns.
_PREFIX_LENGTH = 8


def resolve_short_names(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each short name with its number of candidate clubs, and the team id if the match is unique.

    Clubs with identical words are ``exact`` matches. If there are none, a club is a ``prefix`` match
    when each word of the short name is a prefix of the club's word at the same position.

    Pairwise comparison would be quadratic when many names share a prefix. Instead, each club name is
    truncated to the word lengths seen in the short names, and the result is used as a join key.
    """
    short_words = words(lower("short_name"))
    short_names = materialize(
        fixtures.select(*SEASON_KEY, explode(array("home", "away")).alias("short_name"))
        .dropna(subset="short_name")
        .distinct()
        .withColumn("short_words", short_words)
    )
    patterns = short_names.select(
        *SEASON_KEY,
        left(get("short_words", 0), lit(_PREFIX_LENGTH)).alias("opening"),
        transform("short_words", lambda word: F.length(word)).alias("lengths"),
    ).distinct()

    clubs = teams.dropna(subset=["team_id", "name"])
    clubs = clubs.select(
        *SEASON_KEY, "team_id", words(lower("name")).alias("words")
    ).distinct()
    prefixes = (left(get("words", 0), lit(n)) for n in range(1, _PREFIX_LENGTH + 1))
    abbreviated = transform("lengths", lambda length, i: left(get("words", i), length))
    method = when(col("short_words") == col("words"), "exact").otherwise("prefix")
    matches = (
        clubs.withColumn("opening", explode(array_distinct(array(*prefixes))))
        .join(patterns, [*SEASON_KEY, "opening"])
        .withColumn("short_words", abbreviated)
        .groupBy(*SEASON_KEY, "short_words", method.alias("method"))
        .agg(
            count_distinct("team_id").alias("candidates"),
            F.min("team_id").alias("team_id"),
        )
        .groupBy(*SEASON_KEY, "short_words")
        .agg(F.min(struct("method", "candidates", "team_id")).alias("best"))
    )
    best_match = col("best")
    return short_names.join(matches, [*SEASON_KEY, "short_words"], "left").select(
        *SEASON_KEY,
        "short_name",
        coalesce(best_match.method, lit("none")).alias("method"),
        zeroifnull(best_match.candidates).cast("int").alias("candidates"),
        when(best_match.candidates == 1, best_match.team_id).alias("team_id"),
    )
