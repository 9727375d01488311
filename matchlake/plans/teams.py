"""Team reports, ratings and predictions, using only the latest crawl of each match."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.models import forecasts, networks, ratings
from matchlake.operators import facts, lineups, match_events, standings
from matchlake.sources.inputs import Inputs


def standings_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league standings after each week from completed matches."""
    return standings.weekly_standings(_results(spark, data_dir))


def team_form_and_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results and longest winning and unbeaten streaks per season."""
    return standings.form_and_streaks(_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of clubs that have played each other."""
    return standings.head_to_head_records(_results(spark, data_dir))


def comeback_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's comebacks and lost leads relative to the half-time score."""
    return match_events.summarize_comebacks(_results(spark, data_dir))


def lineup_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure changes to each club's starting line-up between consecutive matches."""
    return lineups.rotation(_results(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's Elo rating, updated weekly across all seasons."""
    return ratings.elo_ratings(_results(spark, data_dir))


def team_schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute club ratings per season, adjusted for strength of schedule."""
    return ratings.schedule_adjusted_ratings(_results(spark, data_dir))


def transfer_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs by centrality in the graph of player transfers between seasons."""
    return networks.rank_clubs_by_transfers(Inputs(spark, data_dir)["players"])


def match_outcome_model(
    spark: SparkSession, data_dir: str, lookback_weeks: int = forecasts.LOOKBACK_WEEKS
) -> DataFrame:
    """Predict home/draw/away probabilities for the latest season's matches, training on earlier seasons."""
    return forecasts.predict_outcomes(_results(spark, data_dir), lookback_weeks)


def team_goals_model(
    spark: SparkSession, data_dir: str, lookback_weeks: int = forecasts.LOOKBACK_WEEKS
) -> DataFrame:
    """Predict each team's expected goals in the latest season's matches, training on earlier seasons."""
    return forecasts.predict_goals(_results(spark, data_dir), lookback_weeks)


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.results(Inputs(spark, data_dir)["match_docs"])
