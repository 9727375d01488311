"""Reports on matches and match events."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import facts, match_events, resolution
from matchlake.operators.versions import latest_matches, materialize_latest_matches
from matchlake.sources.inputs import Inputs


def season_calendar_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse match date labels and compute the weeks and days since the season's opening day."""
    return facts.calendar_weeks(Inputs(spark, data_dir)["match_docs"])


def events_resolved_by_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each goal, assist and card to at most one player who appeared in the match."""
    inputs = Inputs(spark, data_dir)
    matches = materialize_latest_matches(inputs["match_docs"])
    return resolution.attribute_events_by_lineup(matches, inputs["players"])


def unmatched_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely player for each event name that the surname lookup fails to match."""
    inputs = Inputs(spark, data_dir)
    return resolution.suggest_name_corrections(inputs["match_docs"], inputs["players"])


def assist_scorer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assister-scorer pairs by matching each assist to the goal in the same minute."""
    return match_events.count_assist_pairs(
        latest_matches(Inputs(spark, data_dir)["match_docs"])
    )


def goal_timing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up goals in 15-minute buckets per season, per competition and overall."""
    return match_events.goal_timing(
        latest_matches(Inputs(spark, data_dir)["match_docs"])
    )


def approx_event_minute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of goal, assist and card minutes per competition."""
    return match_events.minute_quantiles(Inputs(spark, data_dir)["match_docs"])


def frequent_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent event surnames across all leagues, for which lookups are least reliable."""
    return match_events.find_frequent_names(Inputs(spark, data_dir)["match_docs"])
