"""Player reports and models across seasons and leagues."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.models import networks, player_profiles
from matchlake.operators import facts, history, lineups
from matchlake.operators.player_totals import career_totals, season_totals
from matchlake.operators.versions import materialize_latest_matches
from matchlake.sources.inputs import Inputs


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's career appearances, events and awards, disambiguating shared surnames."""
    inputs = Inputs(spark, data_dir)
    return career_totals(
        materialize_latest_matches(inputs["match_docs"]), inputs["players"]
    )


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player mart's counts with shared surnames disambiguated, plus appearances and awards."""
    inputs = Inputs(spark, data_dir)
    return season_totals(
        materialize_latest_matches(inputs["match_docs"]), inputs["players"]
    )


def player_club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's club spells from per-season squad snapshots."""
    return history.club_spells(Inputs(spark, data_dir)["players"])


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the IDs that refer to the same player across seasons into a single identity."""
    return networks.resolve_player_identities(Inputs(spark, data_dir)["players"])


def teammate_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared starts for each pair of teammates and summarize their team's results."""
    return lineups.partnership_records(
        facts.results(Inputs(spark, data_dir)["match_docs"])
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players who appeared per season, per competition and overall."""
    return lineups.estimate_distinct_players(Inputs(spark, data_dir)["match_docs"])


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar players across all leagues for each established player."""
    return player_profiles.find_similar_players(_profiles(spark, data_dir))


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established players into six playing roles."""
    return player_profiles.cluster_by_role(_profiles(spark, data_dir))


def player_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict positions from player usage to impute those missing from squad listings."""
    inputs = Inputs(spark, data_dir)
    matches = materialize_latest_matches(inputs["match_docs"])
    players = inputs["players"]
    return player_profiles.predict_positions(
        career_totals(matches, players), matches, players
    )


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_profiles.build_standardized_profiles(
        player_career_totals(spark, data_dir)
    )
