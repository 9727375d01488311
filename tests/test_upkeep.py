"""Tests for weekly page loads, warehouse appends, rejected records and database loads."""

import pytest
from matchlake.extraction.documents import build_match_documents
from matchlake.plans import loads
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake, resolve_week_keys
from tests.helpers import (
    assert_same_rows,
    events,
    match,
    page,
    player,
    collect_rows,
    team,
    write_tables,
)

COLUMNS = "competition_id BIGINT, season INT, team STRING"


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def data(spark, tmp_path):
    """Write two weeks of input, each with a card whose minute exceeds the warehouse column length."""
    cards = events("Kato@\U0001f7e8 90+10'!!", "Kato@80'(Touchline)")
    documents = [
        match("a", yellow_cards=cards, startings=["p1"]),
        match(
            "b", week=20, yellow_cards=cards, startings=["p1", "unknown"], subs=["p1"]
        ),
    ]
    return write_tables(
        spark,
        tmp_path / "input",
        match_docs=documents,
        players=[player("p1", "Kato", club="é\n ")],
        teams=[team("1", "Alder")],
        stadiums=[{"team_id": 1, "stadium": "Ground"}],
    )


def build_fixture_list_html(*ids_and_scores: tuple[str, str]) -> str:
    card_template = '<a data-testid="matchCard" href="/m/{}/x"><span class="match-card__score-label">{}</span></a>'
    return '<div class="match-list__day-matches">' + "".join(
        card_template.format(*pair) for pair in ids_and_scores
    )


def test_incremental_load_overwrites_only_selected_weeks_and_their_rejects(
    spark, tmp_path, out
):
    fixture_pages = [
        page(1, "week1", build_fixture_list_html(("a", "1 - 0")), week=1),
        page(2, "week1", build_fixture_list_html(("a", "9 - 9")), hours=9, week=1),
        page(
            3,
            "week2",
            build_fixture_list_html(("b", "15:00"), ("dropped", "15:00")),
            week=2,
        ),
        page(
            4,
            "week2",
            build_fixture_list_html(("b", "2 - 2"), ("b", "2 - 2")),
            hours=9,
            week=2,
        ),
    ]
    match_ids = ("a", "b", "dropped")
    match_pages = [
        page(n, f"https://league.example/m/{match_id}/x?tab=stats", "")
        for n, match_id in enumerate(match_ids)
    ]
    empty_tables = dict.fromkeys(("squad_pages", "club_pages", "stadiums"), [])
    input_dir = write_tables(
        spark,
        tmp_path / "input",
        fixture_pages=fixture_pages,
        match_pages=match_pages,
        **empty_tables,
    )

    result_df = loads.weekly_pages_load(
        spark, input_dir, out, first_run_at="2024-08-20 05:00:00", from_week=2
    )
    assert_same_rows(
        result_df,
        [
            (7, 2025, 1, "a", 1, 0, 0, 0, 1, 1, 0),
            (7, 2025, 2, "b", 2, 0, 0, 0, 2, 2, 2),
        ],
    )
    rejects_df = Lake.within(spark, out).quarantined("matches")
    assert_same_rows(
        rejects_df.select("week", "page_id", "reason"),
        [(1, 0, "blank"), (2, 1, "blank")],
    )

    inputs = Inputs(spark, input_dir)
    week_2_keys = resolve_week_keys(inputs["fixture_pages"], [2])
    assert build_match_documents(
        inputs["fixture_pages"], inputs["match_pages"], week_2_keys
    ).unlisted_rejects.isEmpty()


def test_second_append_preserves_existing_rejects(spark, data, out):
    loads.warehouse_append_load(spark, data, out)
    cards_report_df = loads.warehouse_append_load(spark, data, out).where(
        "table_name = 'cards'"
    )
    assert collect_rows(cards_report_df, "loaded_rows", "rejected_rows") == [(4, 4)]


def test_database_warehouse_reports_table_metrics_after_two_loads(spark, data, out):
    report_df = loads.database_warehouse_load(spark, data, out).drop(
        "competition_id", "season"
    )
    expected = [
        ("cards", 2, 2, 6, 40),
        ("appearance", 4, 0, 15, 41),
        ("match_score", 2, 0, 10, 12),
        ("player_info", 1, 0, 3, 14),
        ("team_info", 1, 0, 5, 11),
    ]
    assert_same_rows(report_df, expected)
