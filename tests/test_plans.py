"""Test the query plan properties that affect job scalability."""

import re

import pytest

from matchlake.extraction.match_tabs import EVENTS, read_sections
from matchlake.operators import facts
from matchlake.plans import checks, layers, matches, pages, players, teams
from matchlake.session import settings
from matchlake.sources.inputs import Inputs
from tests.helpers import page, get_physical_plan, table


def get_scanned_columns(df) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return set(re.findall(r"(\w+)#", ",".join(scans)))


def test_scans_prune_unused_columns(spark, small_dir):
    required_columns = {"id", "season", "week", "home", "away", "score", "crawled_at"}
    assert get_scanned_columns(teams.head_to_head(spark, small_dir)) == required_columns
    assert "html" not in get_scanned_columns(pages.crawl_url_backlog(spark, small_dir))


def test_event_facts_use_single_scan_with_pushdown_and_no_shuffle(spark, small_dir):
    plan = get_physical_plan(
        facts.goals_and_assists(Inputs(spark, small_dir)["match_docs"]).where(
            "week = 5"
        )
    )
    assert (
        plan.count("FileScan") == 1
        and "Exchange" not in plan
        and "EqualTo(week,5)" in plan
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    assert "partial_max_by" in get_physical_plan(
        facts.results(Inputs(spark, small_dir)["match_docs"])
    )


def test_pages_are_parsed_once(spark, small_dir):
    plan = get_physical_plan(pages.match_page_lineups(spark, small_dir))
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_html_is_parsed_before_selecting_latest_fetch(spark):
    plan = get_physical_plan(
        read_sections(
            table(spark, "match_pages", [page(1, "u", "")]), EVENTS, latest_only=True
        )
    )
    after_parsing, before_parsing = plan.split("MapInArrow")
    assert "Exchange" not in before_parsing and "html#" not in after_parsing


def test_career_totals_do_not_rescan_match_docs(spark, small_dir):
    input_files = players.player_career_totals(spark, small_dir).inputFiles()
    assert not any("match_docs" in path for path in input_files)


@pytest.mark.parametrize("name", [*layers.WEEKLY_TABLES, *layers.DIMENSIONS])
def test_silver_tables_use_no_python_udfs_or_forced_broadcasts(
    spark, small_dir, many_partitions, name
):
    plan = get_physical_plan(
        layers.silver_table(name, layers.make_bronze_reader(spark, small_dir))
    )
    assert not re.search("Python|Arrow|Broadcast", plan)


def test_head_and_tail_avoid_global_sort(spark, small_dir):
    plan = get_physical_plan(checks.table_head_tail(spark, small_dir))
    assert plan.count("TakeOrderedAndProject") == 2 and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job", [matches.events_resolved_by_lineup, players.player_career_totals]
)
def test_exploded_lineups_are_never_broadcast(spark, medium_dir, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        assert "BuildLeft" not in get_physical_plan(job(spark, medium_dir))
