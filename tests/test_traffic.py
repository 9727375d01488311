"""Tests for job shuffle volume, write behavior and peak memory usage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StringType

from matchlake.extraction import selectors
from matchlake.models import graph, player_profiles
from matchlake.operators import player_totals, resolution, seasons, versions
from matchlake.plans import layers, loads, matches
from matchlake.schemas import APPEARANCE
from matchlake.session import defaults, settings
from matchlake.sources.lake import Lake
from tests.helpers import (
    at,
    events,
    match,
    get_physical_plan,
    player,
    collect_rows,
    table,
    team,
    write_tables,
)


@pytest.fixture
def appearances(spark):
    base_row = {"competition_id": 7, "season": 2024, "club": "Alder"}
    rows = [
        base_row | {"week": n % 2, "player_id": f"p{n * 7 % 20:02}"} for n in range(20)
    ]
    return spark.createDataFrame(rows, APPEARANCE)


def assert_clustered(df: DataFrame, expected_count: int) -> None:
    files = [
        pq.ParquetFile(Path(uri.removeprefix("file://"))) for uri in df.inputFiles()
    ]
    ids_per_file = [file.read()["player_id"].to_pylist() for file in files]
    assert sum(map(len, ids_per_file)) == expected_count and all(
        ids == sorted(ids) for ids in ids_per_file
    )
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }


def test_appearances_are_clustered_by_player_id(spark, tmp_path, appearances):
    lake = Lake(spark, str(tmp_path))
    assert lake.store("silver", "appearance", appearances).row_count == 20
    assert_clustered(lake.read("silver", "appearance"), 20)


def test_defaults_respect_user_config_and_persist_until_last_context_exits(spark):
    with settings(spark, {"test.chosen": "theirs"}):
        first_context = defaults(spark, {"test.open": "ours"})
        first_context.__enter__()
        with defaults(spark, {"test.chosen": "ours", "test.open": "ours"}):
            first_context.__exit__(None, None, None)
            assert (spark.conf.get("test.chosen"), spark.conf.get("test.open")) == (
                "theirs",
                "ours",
            )
        assert spark.conf.get("test.open", None) is None


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when ``df`` was collected."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture
def league(spark, tmp_path):
    return write_tables(
        spark,
        tmp_path / "input",
        match_docs=[match("m", startings=["p1"], goals=events("Kato@10'"))],
        players=[player("p1", "Ken Kato", club="Alder")],
        teams=[team("1", "Alder")],
        stadiums=[{"team_id": 1, "stadium": "Ground"}],
    )


@pytest.fixture
def gathers(monkeypatch):
    """Record whether each table was shuffled for writing, keyed by its last three path segments."""
    original_parquet = DataFrameWriter.parquet
    shuffled_by_path = {}

    def parquet_spy(writer, path):
        plan = get_physical_plan(writer._df)
        shuffled_by_path["/".join(path.split("/")[-3:])] = (
            "REBALANCE" in plan or "rangepartitioning" in plan
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffled_by_path


def test_backfill_writes_gold_to_warehouse_without_shuffle(
    spark, tmp_path, league, gathers
):
    loads.backfill(spark, league, str(tmp_path / "out"))
    assert (
        gathers["silver/football/match_score"]
        and not gathers["silver/football/appearance"]
    )
    assert not any(gathers[f"warehouse/gold/{name}"] for name in layers.WEEKLY_TABLES)


def test_name_corrections_do_not_shuffle_lineups_for_known_names(
    spark, many_partitions
):
    documents = [
        match(f"m{n}", startings=["p1"], goals=events("Kato@10'")) for n in range(300)
    ]
    documents = table(
        spark,
        "match_docs",
        [*documents, match("x", subs=["p1"], goals=events("Katto@1'"))],
    )
    corrections_df = resolution.suggest_name_corrections(
        documents, table(spark, "players", [player("p1", "Ken Kato")])
    )
    assert collect_rows(corrections_df) == [(7, 2024, "Katto", "p1", 1)]
    assert count_shuffled_rows(corrections_df) < 30


def test_unchanged_silver_is_published_to_gold_without_shuffle(
    spark, tmp_path, league, gathers
):
    report_df = layers.gold_publish_metrics(spark, league, str(tmp_path / "out"))
    assert collect_rows(report_df, "row_count") == [(1,)] * 4
    assert (
        not gathers["gold/football/appearance"]
        and not gathers["gold/football/match_score"]
    )


@pytest.fixture
def versions_compared(monkeypatch):
    """Record the input row count of each call to ``versions.latest``."""
    original_latest, row_counts = versions.latest, []

    def latest_spy(df, *args):
        row_counts.append(df.count())
        return original_latest(df, *args)

    monkeypatch.setattr(versions, "latest", latest_spy)
    return row_counts


def test_only_matches_with_multiple_crawls_are_deduplicated(spark, versions_compared):
    extra_crawls = [
        match("m0", score="2 - 0", crawled_at=at(1)),
        match("m1"),
        match("undated", crawled_at=None),
    ]
    documents_df = table(
        spark,
        "match_docs",
        [*(match(f"m{n}") for n in range(50)), *extra_crawls, match(None)],
    )
    latest_df = versions.materialize_latest_matches(documents_df)
    assert versions_compared == [5]
    assert collect_rows(latest_df.orderBy("id")) == collect_rows(
        versions.latest_matches(documents_df).orderBy("id")
    )


def test_extract_bounds_worker_memory_for_large_pages(spark, monkeypatch):
    class TrackedStr(str):
        alive = 0

        def __del__(self):
            TrackedStr.alive -= 1

    def make_tracked_value(*_) -> str:
        TrackedStr.alive += 1
        return TrackedStr(TrackedStr.alive)

    monkeypatch.setattr(selectors, "spread", lambda df: df)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pages_df = spark.range(0, 150, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS html"
    )
    rows = selectors.extract(
        pages_df, held=selectors.Field(StringType(), make_tracked_value)
    ).collect()
    assert len(rows) == 150 and max(int(row.held) for row in rows) < 75


def test_propagate_step_does_not_broadcast(spark):
    nodes_df = spark.range(3).selectExpr(
        "id AS source", "1L AS chunks", "0D AS value", "1D AS step_0"
    )
    edges_df = spark.range(3).selectExpr(
        "id AS source", "0L chunk", "0L target", "0.5D share", "id = 0 AS own"
    )
    propagated_df = graph._propagate_step(nodes_df, edges_df, 0).select(
        "source", "step_1"
    )
    assert collect_rows(propagated_df) == [
        (0, 1.5)
    ] and "Broadcast" not in get_physical_plan(propagated_df)


def test_event_attribution_skips_deduplication_for_single_crawls(
    spark, league, versions_compared
):
    assert collect_rows(
        matches.events_resolved_by_lineup(spark, league), "name", "player_id"
    ) == [("Kato", "p1")]
    assert versions_compared == [0]


def test_rows_joined_with_squads_are_appended_without_another_shuffle(
    spark, tmp_path, league, monkeypatch
):
    original_insert = DataFrameWriter.insertInto
    plans = {}

    def insert_spy(writer, table_name):
        plans[table_name] = get_physical_plan(writer._df)
        original_insert(writer, table_name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_spy)
    report_df = loads.warehouse_append_load(spark, league, str(tmp_path / "out"))
    assert {("appearance", 1), ("goals_assists", 1)} <= set(
        collect_rows(report_df, "table_name", "loaded_rows")
    )
    assert len(plans) == 6 and not any(
        "rangepartitioning" in plan for plan in plans.values()
    )


def test_events_attributed_to_same_player_share_a_partition(spark, many_partitions):
    documents = [
        match(f"m{n}", startings=["p1", "unlisted"], goals=events("Kato@10'"))
        for n in range(50)
    ]
    squads_df = table(spark, "players", [player("p1", "Ken Kato")] * 2)
    attributed_df = resolution.attribute_events_by_lineup(
        table(spark, "match_docs", documents), squads_df
    )
    rows = collect_rows(
        attributed_df.select("player_id", "candidates", spark_partition_id())
    )
    assert rows == [("p1", 1, rows[0][2])] * 50


def test_extract_flushes_results_early_with_large_arrow_batches(spark, monkeypatch):
    class TrackedStr(str):
        alive = 0

        def __del__(self):
            TrackedStr.alive -= 1

    def make_tracked_value(*_) -> str:
        TrackedStr.alive += 1
        return TrackedStr(TrackedStr.alive)

    monkeypatch.setattr(selectors, "spread", lambda df: df)
    pages_df = spark.range(0, 150, 1, 1).selectExpr(
        "id", "repeat(string(nullif(id % 10, 0)), 100000) AS html"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        rows = selectors.extract(
            pages_df, held=selectors.Field(StringType(), make_tracked_value)
        ).collect()
    assert [row.id for row in rows] == list(range(150)) and max(
        int(row.held) for row in rows
    ) < 30


@pytest.mark.parametrize(
    "rows_per_task", [1500, 1_000_000], ids=["spread league", "whole league"]
)
def test_season_totals_shuffle_each_match_once(
    spark, many_partitions, monkeypatch, rows_per_task
):
    monkeypatch.setattr(seasons, "MOST_ROWS_PER_TASK", rows_per_task)
    fields = {
        "startings": [f"p{n}" for n in range(22)],
        "goals": events("Kato@1'", "Lund@2'"),
        "motm": "p2",
    }
    documents_df = table(
        spark, "match_docs", [match(f"m{n}", **fields) for n in range(200)]
    )
    squads = list(
        map(
            player,
            ("p1", "p2", "p3", "absent"),
            ("Ken Kato", "Al Lund", "Bo Lund", "Jo Kato"),
        )
    )
    totals_df = player_totals.season_totals(
        documents_df, table(spark, "players", squads * 2)
    )
    expected = [
        (7, 2024, f"p{n}", 200, 200, 200 * (n == 1), 0, 0, 0, 200 * (n == 2))
        for n in range(22)
    ]
    assert sorted(collect_rows(totals_df)) == sorted(expected)
    assert count_shuffled_rows(totals_df) < 3 * 200


def test_lineup_slots_are_preaggregated_by_league_before_shuffle(
    spark, many_partitions
):
    key_exprs = ("id % 100 AS competition_id", "2024 AS season", "string(id) AS id")
    starters_expr = (
        "transform(sequence(0, 21), slot -> string(id % 100 * 22 + slot)) AS startings"
    )
    slots_df = player_profiles._mean_lineup_slots(
        spark.range(0, 800, 1, 8).selectExpr(*key_exprs, starters_expr)
    )
    assert dict(collect_rows(slots_df)) == {str(n): n % 11 for n in range(2200)}
    assert count_shuffled_rows(slots_df) == 800 + 2200
