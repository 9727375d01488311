"""Season-level aggregates of data available only in the match tabs: team statistics and referees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, lower

from matchlake.functions.text import leading_number
from matchlake.operators.reshape import unpivot_sides
from matchlake.schemas import SEASON_KEY


def stat_averages(fixtures: DataFrame, statistics: DataFrame) -> DataFrame:
    """Compute the mean and maximum of each statistic per team and season.

    Values that do not start with a number are ignored. ``statistics`` must have one row per match
    ``link``, containing that match's array of statistics.
    """
    matches = fixtures.select(*SEASON_KEY, "link", "home", "away").distinct()
    match_stats = matches.join(statistics, "link").select(
        *SEASON_KEY, "home", "away", inline("statistics")
    )
    team_stats = unpivot_sides(
        match_stats,
        [*SEASON_KEY, "stat"],
        team_id=("home", "away"),
        value=(leading_number(col("home_value")), leading_number(col("away_value"))),
    )
    return (
        team_stats.dropna()
        .groupBy(*SEASON_KEY, "team_id", lower("stat").alias("stat"))
        .agg(
            count("*").alias("samples"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def referee_records(appointments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate cards per referee and season. Both inputs must have one row per match ``link``."""
    totals = (
        appointments.join(bookings, "link")
        .groupBy(*SEASON_KEY, "referee")
        .agg(
            count("*").alias("match_count"),
            F.sum("yellow_cards").alias("yellow_cards"),
            F.sum("red_cards").alias("red_cards"),
        )
    )
    total_cards = col("yellow_cards") + col("red_cards")
    return totals.withColumn("cards_per_match", total_cards / col("match_count"))
