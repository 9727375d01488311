"""Lineup analytics: partnerships, squad rotation and distinct player counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    sort_array,
    xxhash64,
    zeroifnull,
)

from matchlake.functions.lists import empty_if_null
from matchlake.functions.names import identifies_player
from matchlake.operators.facts import team_results
from matchlake.operators.ordering import with_previous_row
from matchlake.operators.reshape import roll_up_scopes
from matchlake.operators.standings import TEAM_KEY
from matchlake.schemas import SEASON_KEY

STARTERS_PER_SIDE = 11
# HyperLogLog sketches with 2 ** 14 buckets take at most 16 KB, with a typical error below 1%.
HLL_PRECISION = 14


def starting_elevens(results: DataFrame) -> DataFrame:
    """Return each side's sorted, identifiable ``starters``. Only complete lineups can be split by side."""

    def get_starters(side: int) -> Column:
        player_ids = F.slice(
            "startings", side * STARTERS_PER_SIDE + 1, STARTERS_PER_SIDE
        )
        return sort_array(array_distinct(F.filter(player_ids, identifies_player)))

    complete_lineups = results.where(array_size("startings") == 2 * STARTERS_PER_SIDE)
    return team_results(complete_lineups, starters=(get_starters(0), get_starters(1)))


def partnership_records(results: DataFrame) -> DataFrame:
    """Aggregate starts, wins and goal difference for each pair of players who started for the same side.

    A lineup yields at most 55 pairs. Rebalancing by team first lets partial aggregation combine most
    repeated pairs before the shuffle.
    """
    margin = (col("scored") - col("conceded")).alias("margin")
    lineups = starting_elevens(results).select("team_id", "starters", margin)
    remaining_starters = F.slice("starters", col("at") + 2, STARTERS_PER_SIDE)
    return (
        lineups.hint("rebalance", "team_id")
        .select("starters", "margin", posexplode("starters").alias("at", "player_a"))
        .select("player_a", explode(remaining_starters).alias("player_b"), "margin")
        .groupBy("player_a", "player_b")
        .agg(
            count("*").alias("starts_together"),
            count_if(col("margin") > 0).alias("wins"),
            F.sum("margin").alias("goal_difference"),
        )
    )


def rotation(results: DataFrame) -> DataFrame:
    """Summarize how many starters each team changes between consecutive matches."""
    lineups = starting_elevens(results).select(*TEAM_KEY, "week", "id", "starters")
    lineups = with_previous_row(lineups, TEAM_KEY, ["week", "id"], ["starters"])
    num_changes = array_size(array_except("starters", "previous.starters"))
    rotation_stats = lineups.groupBy(*TEAM_KEY).agg(
        count("*").alias("lineups"),
        avg(num_changes).alias("mean_changes"),
        count_if(num_changes == 0).alias("unchanged"),
    )
    starter_counts = (
        lineups.select(*TEAM_KEY, explode("starters"))
        .distinct()
        .groupBy(*TEAM_KEY)
        .count()
    )
    return rotation_stats.join(starter_counts, list(TEAM_KEY), "left").select(
        *TEAM_KEY,
        "lineups",
        zeroifnull("count").alias("players_started"),
        "mean_changes",
        "unchanged"
    )


def estimate_distinct_players(documents: DataFrame) -> DataFrame:
    """Estimate the number of distinct players fielded per season, per competition and overall.

    Only one HyperLogLog sketch per season is shuffled, and the higher rollup levels merge those sketches.
    """
    player_ids = concat(empty_if_null("startings"), empty_if_null("subs"))
    entries = documents.select(*SEASON_KEY, explode(player_ids).alias("player_id"))
    season_sketches = (
        entries.where(identifies_player(col("player_id")))
        .groupBy(*SEASON_KEY)
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg(xxhash64("player_id"), HLL_PRECISION).alias("sketch"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("players_estimate")
    return roll_up_scopes(
        season_sketches, [], F.sum("entries").alias("entries"), estimate
    )
