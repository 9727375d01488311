"""The league table and player statistics marts, and the queries built on them."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import player_totals, standings
from matchlake.operators.chat import build_prompts
from matchlake.plans.layers import make_bronze_reader, build_gold_table, silver_table
from matchlake.runtime import output_folder, run_concurrently
from matchlake.schemas import SEASON_KEY
from matchlake.sources.inputs import Inputs
from matchlake.sources.warehouse import Warehouse
from matchlake.statements import render_statement

log = logging.getLogger(__name__)

# The gold source tables for each mart.
MART_SOURCES = {
    "league_table": ("match_score", "team_info"),
    "player_statistics": ("goals_assists", "cards"),
}

# Views reference these gold tables instead of the SQL statements that compute them.
_TABLE_ALIASES = {
    "silver_match_score": "match_score",
    "silver_team_info": "team_info",
    "gold_goals_assists": "goals_assists",
    "gold_cards": "cards",
}

LEADER_SCORERS_SQL = """
    SELECT leader.competition_id, leader.season, leader.team, leader.points,
           player.player_id, player.player_last_name, player.goals, player.assists
    FROM analytics.league_table AS leader
    JOIN analytics.player_statistics AS player
      ON player.competition_id = leader.competition_id
     AND player.season = leader.season
     AND player.club = leader.team
    WHERE leader.place = 1 AND player.goals >= :min_goals
"""


def publish_mart(warehouse: Warehouse, mart: str, as_view: bool = False) -> DataFrame:
    """Rebuild a mart in the analytics schema from the warehouse's gold tables.

    A view is always up to date but is recomputed on every query.
    """
    sources = MART_SOURCES[mart]
    if as_view:
        tables = {
            name: warehouse.gold.sql_name(table)
            for name, table in _TABLE_ALIASES.items()
        }
        warehouse.analytics.define(mart, render_statement(f"{mart}_view", **tables))
    elif mart == "league_table":
        warehouse.analytics.store(
            mart, standings.league_table(*map(warehouse.gold.read, sources))
        )
    else:
        totals = player_totals.totals_from_gold(*map(warehouse.gold.read, sources))
        warehouse.analytics.store(mart, player_totals.player_statistics(totals))
    return warehouse.analytics.read(mart)


def league_table_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_view: bool = False,
) -> DataFrame:
    """Publish every season's league table, with club details, as ``analytics.league_table``."""
    warehouse = Warehouse.within(spark, out_dir)
    if as_view:
        _publish_view(warehouse, spark, data_dir, "league_table")
    else:
        warehouse.analytics.store("league_table", _league_table(spark, data_dir))
    return warehouse.analytics.read("league_table").orderBy(*SEASON_KEY, "place")


def player_statistics_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_view: bool = False,
) -> DataFrame:
    """Publish goals, assists and cards per player and season as ``analytics.player_statistics``."""
    warehouse = Warehouse.within(spark, out_dir)
    if as_view:
        _publish_view(warehouse, spark, data_dir, "player_statistics")
    else:
        warehouse.analytics.store(
            "player_statistics", _player_statistics(spark, data_dir)
        )
    return warehouse.analytics.read("player_statistics")


def completed_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league tables from completed matches only, excluding unplayed fixtures."""
    return _league_table(spark, data_dir, completed_only=True)


def home_away_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away records."""
    return standings.venue_records(
        silver_table("match_score", make_bronze_reader(spark, data_dir))
    )


def player_leaderboards(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return each season's top players by goals, assists, yellow cards and red cards."""
    return player_totals.leaderboards(_player_statistics(spark, data_dir), length=top_n)


def mart_sql_question(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sql: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Publish both marts and query them. The default query lists each first-placed team's scorers."""
    out_dir = output_folder(spark, out_dir)
    warehouse = Warehouse.within(spark, out_dir)
    mart_jobs = (league_table_mart, player_statistics_mart)
    run_concurrently(
        spark, (partial(job, spark, data_dir, out_dir) for job in mart_jobs)
    )
    log.info("tables available to SQL: %s", warehouse.analytics.describe())
    if sql is None:
        sql = LEADER_SCORERS_SQL
        parameters = {"min_goals": 5, **(parameters or {})}
    return warehouse.ask(sql, parameters)


def chat_prompt_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt for each stored conversation from its history and current question."""
    return build_prompts(Inputs(spark, data_dir)["conversations"])


def _league_table(
    spark: SparkSession, data_dir: str, completed_only: bool = False
) -> DataFrame:
    bronze = make_bronze_reader(spark, data_dir)
    sources = (silver_table(name, bronze) for name in MART_SOURCES["league_table"])
    return standings.league_table(*sources, completed_only=completed_only)


def _player_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = make_bronze_reader(spark, data_dir)
    player_info = silver_table("player_info", bronze)
    totals = player_totals.totals_from_documents(bronze("matches"), player_info)
    return player_totals.player_statistics(totals)


def _publish_view(
    warehouse: Warehouse, spark: SparkSession, data_dir: str, mart: str
) -> None:
    silver = partial(silver_table, bronze=make_bronze_reader(spark, data_dir))
    for name in MART_SOURCES[mart]:
        warehouse.gold.store(name, build_gold_table(name, silver))
    publish_mart(warehouse, mart, as_view=True)
