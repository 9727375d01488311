"""End-to-end tests on a four-team league with hand-calculated expected results."""

from decimal import Decimal
from functools import partial

import pytest

from matchlake.operators import player_totals, standings
from matchlake.plans import checks, layers, marts
from tests.helpers import (
    assert_same_rows,
    events,
    match,
    player,
    collect_rows,
    team,
    write_tables,
)

PLAYER_NAMES = [
    "Ana Silva",
    "Rui Silva",
    "Kato",
    "Jan van Berg",
    "Luis de la Rosa",
    "Ivo Núñez",
]
MATCHES = [
    match(
        "m1",
        "1",
        "2",
        "2 - 1",
        goals=events("Kato@10'", "Silva@45+2'", "van Berg@80'"),
        assists=events("Kato@45+2'"),
        yellow_cards=events("van Berg@30'"),
        startings=["p1", "p3", "p4"],
        subs=["p2"],
        motm="p3",
    ),
    match(
        "m2",
        "3",
        "4",
        "1 - 1",
        goals=events("de la Rosa@5'", "Nunez@60'"),
        red_cards=events("Núñez@88'"),
        startings=["p5", "p6"],
        subs=["p99"],
    ),
    match("m3", "2", "3", "15:00", week=2),
    match(
        "m4",
        "4",
        "1",
        "0 - 1",
        week=2,
        goals=events("Kato@70'"),
        startings=["p6", "p3"],
        motm="p3",
    ),
]
TABLE = [
    (1, "Alder", 2, 2, 0, 0, 3, 1, 2, 6, "Ground 1"),
    (2, "Cedar", 2, 0, 1, 0, 1, 1, 0, 1, "Ground 3"),
    (3, "Dune", 2, 0, 1, 1, 1, 2, -1, 1, None),
    (4, "Birch", 2, 0, 0, 1, 1, 2, -1, 0, "Ground 2"),
]
EXPECTED_PLAYER_STATS = [
    ("p1", 1, 0, 0, 0),
    ("p2", 1, 0, 0, 0),
    ("p3", 2, 1, 0, 0),
    ("p4", 1, 0, 1, 0),
    ("p6", 0, 0, 0, 1),
]


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("league"),
        match_docs=MATCHES,
        teams=[
            team(str(n), name)
            for n, name in enumerate(["Alder", "Birch", "Cedar", "Dune"], 1)
        ],
        players=[
            player(f"p{n}", *entry)
            for n, entry in enumerate(zip(PLAYER_NAMES, "121234"), 1)
        ],
        stadiums=[
            {"team_id": n, "stadium": f"Ground {n}", "capacity": Decimal("28.8")}
            for n in (1, 2, 3, 9)
        ],
    )


@pytest.fixture
def silver(spark, league):
    return partial(layers.silver_table, bronze=layers.make_bronze_reader(spark, league))


def test_row_counts(silver):
    expected_counts = {
        "goals_assists": 7,
        "cards": 2,
        "appearance": 9,
        "match_score": 4,
        "team_info": 3,
    }
    assert {name: silver(name).count() for name in expected_counts} == expected_counts
    assert layers.build_gold_table("goals_assists", silver).count() == 8


@pytest.mark.parametrize("as_view", [False, True])
def test_league_table(spark, league, as_view):
    standings_df = marts.league_table_mart(spark, league, as_view=as_view)
    assert (
        collect_rows(
            standings_df,
            "place",
            "team",
            *standings.RECORD_COLUMNS,
            "gd",
            "points",
            "stadium",
        )
        == TABLE
    )
    assert (
        spark.catalog.getTable("analytics.league_table").tableType == "VIEW"
    ) == as_view


@pytest.mark.parametrize("as_view", [False, True])
def test_player_statistics(spark, league, as_view):
    mart_df = marts.player_statistics_mart(spark, league, as_view=as_view)
    assert_same_rows(
        mart_df.select("player_id", *mart_df.columns[-4:]), EXPECTED_PLAYER_STATS
    )


def test_player_totals_from_gold_match_totals_from_documents(spark, league, silver):
    gold_dfs = (
        layers.build_gold_table(name, silver) for name in ("goals_assists", "cards")
    )
    match_docs_df = layers.make_bronze_reader(spark, league)("matches")
    document_totals_df = player_totals.totals_from_documents(
        match_docs_df, silver("player_info")
    )
    assert_same_rows(player_totals.totals_from_gold(*gold_dfs), document_totals_df)


def test_completed_league_table_excludes_unplayed_fixtures(spark, league):
    played_by_team = dict(
        collect_rows(marts.completed_league_table(spark, league), "team", "played")
    )
    assert played_by_team == {"Alder": 2, "Cedar": 1, "Dune": 2, "Birch": 1}


def test_custom_scoring_rules(silver):
    standings_df = standings.league_table(
        silver("match_score"), silver("team_info"), standings.ScoringRules(2)
    )
    assert sorted(collect_rows(standings_df, "points")) == [(0,), (1,), (1,), (4,)]


def test_parameterized_query_prevents_sql_injection(spark, league):
    sql = "SELECT points FROM analytics.league_table WHERE team IN (:team, :other)"
    parameters = {"team": "Alder", "other": "') OR ('1' = '1"}
    assert collect_rows(
        marts.mart_sql_question(spark, league, None, sql, parameters)
    ) == [(6,)]


def test_gold_publish_is_idempotent(spark, league, tmp_path):
    lake = layers.Lake.within(spark, str(tmp_path))
    for _ in range(2):
        metrics_df = layers.gold_publish_metrics(spark, league, str(tmp_path))
        assert_same_rows(
            metrics_df.drop("column_names"),
            [
                ("appearance", 9, 12, True),
                ("match_score", 4, 12, True),
                ("player_info", 6, 11, False),
                ("team_info", 3, 10, False),
            ],
        )
        for row in metrics_df.collect():
            published_df = lake.read("gold", row.table_name)
            assert (published_df.count(), ",".join(published_df.columns)) == (
                row.row_count,
                row.column_names,
            )


def test_null_counts(spark, league):
    report = {
        row[:2]: row[2:] for row in collect_rows(checks.not_null_check(spark, league))
    }
    assert len(report) == 36
    assert report["match_docs", "motm"] == (4, 2, False)
    assert report["stadiums", "stadium"] == (4, 0, True)
