"""Match event analytics: event timing, assist-scorer pairs and comebacks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    count_if,
    explode,
    forall,
    format_string,
    greatest,
    lit,
    transform,
    when,
)

from matchlake.functions.labels import base_minute
from matchlake.functions.lists import empty_if_null
from matchlake.operators.facts import team_results
from matchlake.operators.reshape import roll_up_scopes, explode_arrays
from matchlake.operators.standings import TEAM_KEY, ScoringRules
from matchlake.runtime import materialize
from matchlake.schemas import EVENT_KINDS, SEASON_KEY

HALF_TIME, FULL_TIME, BAND_MINUTES = 45, 90, 15


def goal_timing(matches: DataFrame) -> DataFrame:
    """Compute goal counts and shares by 15-minute band, per season, per competition and overall."""
    goals = matches.select(*SEASON_KEY, explode("goals.minute").alias("label"))
    minute_counts = goals.groupBy(
        *SEASON_KEY, base_minute(col("label")).alias("minute")
    ).count()
    minute = col("minute")
    band_end = greatest(ceil(minute / BAND_MINUTES), lit(1)) * BAND_MINUTES
    band = (
        when(minute.isNull(), "unknown")
        .when(minute > FULL_TIME, f"{FULL_TIME + 1}+")
        .otherwise(format_string("%02d-%02d", band_end - BAND_MINUTES + 1, band_end))
    )
    band_counts = roll_up_scopes(
        minute_counts.withColumn("band", band), ["band"], F.sum("count").alias("goals")
    )
    scope_window = Window.partitionBy("level", *SEASON_KEY)
    return band_counts.withColumn(
        "share", col("goals") / F.sum("goals").over(scope_window)
    )


def minute_quantiles(
    documents: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute percentiles of the event minute per competition and event kind.

    Minutes have at most three digits, so an exact histogram is as compact as an approximate sketch.
    """
    group_cols = ("competition_id", "kind")
    minute_cols = {kind: f"{kind}.minute" for kind in EVENT_KINDS}
    histogram = (
        explode_arrays(documents, ["competition_id"], "kind", minute_cols)
        .groupBy(*group_cols, base_minute(col("entry")).alias("minute"))
        .count()
        .dropna(subset="minute")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_pct = (
        F.sum("count").over(group_window.orderBy("minute"))
        * 100
        / F.sum("count").over(group_window)
    )
    quantiles = (
        F.min(when(col("reached") >= percentile, col("minute"))).alias(f"p{percentile}")
        for percentile in percentiles
    )
    return (
        histogram.withColumn("reached", cumulative_pct)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("event_count"), *quantiles)
    )


def find_frequent_names(
    documents: DataFrame, support_denominator: int = 2000
) -> DataFrame:
    """Return the names in at least ``1 / support_denominator`` of all named events, with exact counts."""
    names = explode_arrays(
        documents, [], "kind", {kind: f"{kind}.name" for kind in EVENT_KINDS}
    )
    counts = materialize(names.dropna().groupBy(col("entry").alias("name")).count())
    total = counts.agg(F.sum("count")).scalar()
    counts = counts.select(
        "name", col("count").alias("count_estimate"), total.alias("total")
    )
    return counts.where(col("count_estimate") * support_denominator >= col("total"))


def count_assist_pairs(matches: DataFrame) -> DataFrame:
    """Count goals per assist-scorer pair, using only minutes with exactly one goal and one assist."""
    entries = explode_arrays(
        matches, ["id", *SEASON_KEY], "is_goal", {True: "goals", False: "assists"}
    )
    is_goal = col("is_goal")
    name = col("entry.name")
    assisted_goals = (
        entries.groupBy("id", *SEASON_KEY, "entry.minute")
        .agg(
            ((count_if(is_goal) == 1) & (count_if(~is_goal) == 1)).alias("unambiguous"),
            F.max(when(~is_goal, name)).alias("assist_name"),
            F.max(when(is_goal, name)).alias("scorer_name"),
        )
        .where("unambiguous")
        .dropna()
    )
    pair_key = (*SEASON_KEY, "assist_name", "scorer_name")
    counts_per_match = assisted_goals.groupBy("id", *pair_key).count()
    return counts_per_match.groupBy(*pair_key).agg(
        F.sum("count").alias("goals"), count("*").alias("match_count")
    )


def summarize_comebacks(
    results: DataFrame, scoring: ScoringRules = ScoringRules()
) -> DataFrame:
    """Summarize each team's results after leading or trailing at half-time.

    The goals array lists home goals first, so the final score determines which side scored each goal.
    Matches are excluded if the array is inconsistent with the score or a goal has no valid minute.
    """
    home_score = col("home_score")
    away_score = col("away_score")
    valid_matches = results.withColumn(
        "minutes", transform(empty_if_null("goals.minute"), base_minute)
    ).where(
        (array_size("minutes") == home_score + away_score)
        & forall("minutes", lambda minute: minute.isNotNull())
    )

    def count_first_half_goals(start: Column | int, num_goals: Column) -> Column:
        side_minutes = F.slice("minutes", start, num_goals)
        return array_size(F.filter(side_minutes, lambda minute: minute <= HALF_TIME))

    home_lead = count_first_half_goals(1, home_score) - count_first_half_goals(
        home_score + 1, away_score
    )
    valid_matches = valid_matches.withColumn("home_lead", home_lead)
    team_matches = team_results(valid_matches, lead=("home_lead", -col("home_lead")))
    led = col("lead") > 0
    trailed = col("lead") < 0
    won = col("scored") > col("conceded")
    drawn = col("scored") == col("conceded")
    comeback_points = scoring.points(count_if(trailed & won), count_if(trailed & drawn))
    return team_matches.groupBy(*TEAM_KEY).agg(
        count("*").alias("match_count"),
        count_if(led).alias("led"),
        count_if(trailed).alias("trailed"),
        count_if(trailed & won).alias("comeback_wins"),
        count_if(led & ~won).alias("leads_lost"),
        comeback_points.alias("points_from_behind"),
    )
