"""League tables and other team records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    flatten,
    lead,
    lit,
    regexp_count,
    sort_array,
    struct,
    when,
)

from matchlake.operators.facts import team_results
from matchlake.operators.joins import Lookup, skew_safe_join
from matchlake.operators.ordering import with_row_number, with_running_totals
from matchlake.operators.reshape import unpivot_sides
from matchlake.runtime import materialize
from matchlake.schemas import SEASON_KEY, WEEK

RECORD_COLUMNS = ("played", "won", "drawn", "lost", "gs", "ga")
CLUB_DETAIL_COLUMNS = ("stadium", "capacity", "location", "link", "est")
TEAM_KEY = (*SEASON_KEY, "team_id")


@dataclass(frozen=True)
class ScoringRules:
    """The points that a league awards for a win and for a draw."""

    win: int = 3
    draw: int = 1

    def points(self, wins: Column, draws: Column) -> Column:
        """Compute the points for the given numbers of wins and draws."""
        return self.win * wins + self.draw * draws


def aggregate_records(
    team_scores: DataFrame, keys: Sequence[str], scoring: ScoringRules = ScoringRules()
) -> DataFrame:
    """Aggregate ``scored`` and ``conceded`` into team records. Null scores count only towards ``played``."""
    scored = col("scored")
    conceded = col("conceded")
    totals = team_scores.groupBy(*keys).agg(
        count("*").alias("played"),
        count_if(scored > conceded).alias("won"),
        count_if(scored == conceded).alias("drawn"),
        count_if(scored < conceded).alias("lost"),
        F.sum(scored).alias("gs"),
        F.sum(conceded).alias("ga"),
    )
    points = scoring.points(col("won"), col("drawn"))
    return totals.withColumns({"gd": col("gs") - col("ga"), "points": points})


def league_table(
    match_score: DataFrame,
    team_info: DataFrame,
    scoring: ScoringRules = ScoringRules(),
    completed_only: bool = False,
) -> DataFrame:
    """Build each season's league table by team name, with ``place`` and club details.

    Fixtures without a parsable score count as played unless ``completed_only`` is set. Teams with
    a null name are grouped into one row.
    """
    if completed_only:
        match_score = match_score.dropna(subset=["home_score", "away_score"])
    totals = aggregate_records(
        _unpivot_match_scores(match_score), [*SEASON_KEY, "team"], scoring
    )
    clubs = team_info.select(
        *SEASON_KEY, col("name").alias("team"), *CLUB_DETAIL_COLUMNS
    )
    table = Lookup(clubs, [*SEASON_KEY, "team"]).attach(
        with_row_number(totals, SEASON_KEY, _league_order("team"))
    )
    return table.select(
        *SEASON_KEY,
        "place",
        "team",
        *RECORD_COLUMNS,
        "gd",
        "points",
        *CLUB_DETAIL_COLUMNS,
    )


def venue_records(match_score: DataFrame) -> DataFrame:
    """Compute each team's home and away records, which sum to its row in the league table."""
    keys = [*SEASON_KEY, "team", "venue"]
    return aggregate_records(_unpivot_match_scores(match_score), keys).select(
        *keys, *RECORD_COLUMNS
    )


def standings(results: DataFrame, scoring: ScoringRules = ScoringRules()) -> DataFrame:
    """Compute each team's record and points from completed matches, keyed by team id."""
    return aggregate_records(team_results(results), TEAM_KEY, scoring).select(
        *TEAM_KEY, *RECORD_COLUMNS, "points"
    )


def weekly_standings(
    results: DataFrame, scoring: ScoringRules = ScoringRules()
) -> DataFrame:
    """Compute the standings after each week with a result, forward-filling teams that did not play.

    Results are pre-aggregated by team and week, so each window partition has at most one row per week.
    """
    measures = ("played", "gs", "gd", "points")
    weekly = aggregate_records(team_results(results), [*TEAM_KEY, "week"], scoring)
    weekly = materialize(weekly.select(*TEAM_KEY, "week", *measures))
    calendars = weekly.groupBy(*SEASON_KEY).agg(collect_set("week").alias("calendar"))

    team_window = Window.partitionBy(*TEAM_KEY).orderBy("week")
    running_totals = weekly.select(
        *TEAM_KEY,
        col("week").alias("since"),
        lead("week").over(team_window).alias("until"),
        *(F.sum(name).over(team_window).alias(name) for name in measures),
    )
    valid_from = col("since")
    valid_to = col("until")
    valid_weeks = F.filter(
        "calendar",
        lambda week: (week >= valid_from) & (valid_to.isNull() | (week < valid_to)),
    )
    snapshots = skew_safe_join(running_totals, calendars, SEASON_KEY).select(
        *SEASON_KEY, explode(valid_weeks).alias("week"), "team_id", *measures
    )
    return with_row_number(snapshots, WEEK, _league_order("team_id"))


def form_and_streaks(
    results: DataFrame, form_length: int = 5, scoring: ScoringRules = ScoringRules()
) -> DataFrame:
    """Compute each team's recent form (W/D/L, oldest first) and longest streaks of the season.

    Streaks are found with gaps-and-islands grouping: ordered from the latest match, all matches in a
    streak share the same running count of streak-ending results.
    """
    won = col("scored") > col("conceded")
    lost = col("scored") < col("conceded")
    history = with_running_totals(
        team_results(results),
        TEAM_KEY,
        [desc("week"), desc("id")],
        age=lit(1),
        winning_run=(~won).cast("int"),
        unbeaten_run=lost.cast("int"),
    )
    result_code = when(won, "W").when(lost, "L").otherwise("D").alias("letter")
    recent_results = when(col("age") <= form_length, struct("age", result_code))
    winning_streaks = history.groupBy(*TEAM_KEY, "unbeaten_run", "winning_run").agg(
        count_if(won).alias("wins"),
        count_if(~lost).alias("unbeaten"),
        collect_list(recent_results).alias("recent"),
    )
    recent_results = flatten(collect_list("recent"))
    unbeaten_streaks = winning_streaks.groupBy(*TEAM_KEY, "unbeaten_run").agg(
        F.max("wins").alias("wins"),
        F.sum("unbeaten").alias("unbeaten"),
        recent_results.alias("recent"),
    )
    team_summaries = unbeaten_streaks.groupBy(*TEAM_KEY).agg(
        array_join(sort_array(recent_results, asc=False).letter, "").alias("form"),
        F.max("wins").cast("int").alias("longest_wins"),
        F.max("unbeaten").cast("int").alias("longest_unbeaten"),
    )
    points = scoring.points(
        regexp_count("form", lit("W")), regexp_count("form", lit("D"))
    )
    return team_summaries.select(
        *TEAM_KEY,
        "form",
        points.alias("form_points"),
        "longest_wins",
        "longest_unbeaten",
    )


def head_to_head_records(results: DataFrame) -> DataFrame:
    """Compute the all-time record of each pair of opponents, with the smaller id as ``team_a``."""
    team_scores = team_results(results, opponent=("away", "home"))
    scored = col("scored")
    conceded = col("conceded")
    return (
        team_scores.where(col("team_id") < col("opponent"))
        .groupBy(col("team_id").alias("team_a"), col("opponent").alias("team_b"))
        .agg(
            count("*").alias("meetings"),
            count_if(scored > conceded).alias("a_wins"),
            count_if(scored == conceded).alias("draws"),
            count_if(scored < conceded).alias("b_wins"),
            F.sum(scored).alias("a_goals"),
            F.sum(conceded).alias("b_goals"),
            F.max(struct("season", "week", "id")).id.alias("last_match_id"),
        )
    )


def _unpivot_match_scores(match_score: DataFrame) -> DataFrame:
    return unpivot_sides(
        match_score,
        SEASON_KEY,
        venue=(lit("home"), lit("away")),
        team=("home_name", "away_name"),
        scored=("home_score", "away_score"),
        conceded=("away_score", "home_score"),
    )


def _league_order(team_col: str) -> list[Column]:
    return [*map(desc_nulls_last, ("points", "gd", "gs")), asc_nulls_last(team_col)]
