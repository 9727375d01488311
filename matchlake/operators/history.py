"""Change history: field-level diffs between crawls, and players' club histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    every,
    inline,
    lit,
    max_by,
    row_number,
    stack,
    struct,
)

from matchlake.functions.names import identifies_player
from matchlake.operators.joins import semi_join_groups
from matchlake.operators.ordering import with_previous_row
from matchlake.operators.versions import mark_as_first_crawls, mark_as_recrawls, latest
from matchlake.runtime import materialize
from matchlake.schemas import EVENT_KINDS

_SCALAR_FIELDS = ("week", "date", "home", "away", "score", "motm")
_ARRAY_FIELDS = (*EVENT_KINDS, "startings", "subs")


def diff_crawls(documents: DataFrame, recrawls: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive crawls of a match.

    Arrays are compared element-wise and reported by their length. Most matches are crawled only once,
    so those are filtered out using two narrow columns before any full document is shuffled.
    """
    crawls = mark_as_first_crawls(documents).unionByName(mark_as_recrawls(recrawls))
    is_recrawled = (F.min("crawled_at") < F.max("crawled_at")).alias("again")
    recrawled_ids = materialize(
        crawls.groupBy("id").agg(is_recrawled).where("again").select("id")
    )
    versions = latest(
        semi_join_groups(crawls, recrawled_ids), ["id", "crawled_at"], ["recrawled"]
    )
    fields = (*_SCALAR_FIELDS, *_ARRAY_FIELDS)
    version_pairs = with_previous_row(
        versions, ["id"], ["crawled_at"], ["crawled_at", *fields]
    )

    def compare_field(field: str) -> Column:
        old, new = col("previous")[field], col(field)
        has_changed = ~old.eqNullSafe(new)
        if field in _ARRAY_FIELDS:
            old, new = array_size(old), array_size(new)
        return struct(
            lit(field).alias("field"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
            has_changed.alias("differs"),
        )

    comparisons = version_pairs.where(col("previous").isNotNull()).select(
        "id",
        "crawled_at",
        col("previous.crawled_at").alias("previous_at"),
        inline(array(*map(compare_field, fields))),
    )
    return comparisons.where("differs").drop("differs")


def club_spells(players: DataFrame) -> DataFrame:
    """Return one row per run of consecutive seasons that a player spent in a team's squad."""
    player_team_key = ("player_id", "team_id")
    seasons = (
        _filter_identified_players(players)
        .groupBy(*player_team_key, "season")
        .agg(F.min("club").alias("club"))
    )
    # Gaps and islands: season minus row number is constant across consecutive seasons.
    spell_id = col("season") - row_number().over(
        Window.partitionBy(*player_team_key).orderBy("season")
    )
    spells = (
        seasons.withColumn("spell", spell_id)
        .groupBy(*player_team_key, "spell")
        .agg(
            F.min("season").alias("from_season"),
            F.max("season").alias("to_season"),
            max_by("club", "season").alias("club"),
        )
    )
    is_current = col("to_season") == players.agg(F.max("season")).scalar()
    return spells.select(
        *player_team_key,
        "from_season",
        "to_season",
        is_current.alias("is_current"),
        "club"
    )


def squad_changes(players: DataFrame) -> DataFrame:
    """Return each player's departures (``left`` is true) and arrivals in the ``summer`` after a season."""
    season = col("season")
    listed_before = col("listed_before")
    summers = stack(lit(2), season, lit(True), season - 1, lit(False))
    return (
        _filter_identified_players(players)
        .select("player_id", "team_id", summers.alias("summer", "listed_before"))
        .groupBy("player_id", "summer", "team_id")
        .agg(every(listed_before).alias("left"), every(~listed_before).alias("joined"))
        .where(col("left") | col("joined"))
        .drop("joined")
    )


def _filter_identified_players(players: DataFrame) -> DataFrame:
    return players.where(identifies_player(col("player_id")))
