"""Tests for table, warehouse, database and text file storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, lit, struct

from matchlake import runtime
from matchlake.operators.reshape import flatten_to_columns, union_by_name
from matchlake.operators.versions import latest
from matchlake.session import settings
from matchlake.sources import files
from matchlake.sources.lake import WEEK_SHARDS_SETTING, Lake, distinct_week_keys
from matchlake.sources.table import ParquetTable
from tests.helpers import assert_same_rows, events, match, collect_rows, table

COLUMNS = "competition_id BIGINT, season INT, week INT, name STRING"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, COLUMNS)


@pytest.fixture
def weekly(spark, tmp_path, frame):
    parquet_table = ParquetTable(
        spark, str(tmp_path / "table"), COLUMNS, ["season", "week"]
    )
    parquet_table.replace(
        frame(
            (1, 2024, 1, "a"), (2, 2024, 1, "b"), (1, 2024, 2, "c"), (1, 2024, 3, "d")
        )
    )
    return parquet_table


def names(parquet_table: ParquetTable) -> str:
    return "".join(sorted(row.name for row in parquet_table.read().collect()))


def test_replace_groups_preserves_other_weeks_and_competitions(weekly, frame):
    week_2_files = set(Path(weekly.path, "season=2024", "week=2").iterdir())
    updates_df = frame((1, 2024, 1, "x"), (1, 2024, 1, "y"), (1, 2024, -9, "z"))
    for _ in range(2):
        assert (
            weekly.replace_groups(updates_df, distinct_week_keys(updates_df)).row_count
            == 3
        )
        assert names(weekly) == "bcdxyz"
    assert set(Path(weekly.path, "season=2024", "week=2").iterdir()) == week_2_files


@pytest.mark.parametrize(
    "weeks, left", [([2, 7], "abd"), ([1, 2, 3], "b"), ([], "abcd")]
)
def test_replace_groups_clears_weeks_without_new_rows(weekly, frame, weeks, left):
    week_keys_df = distinct_week_keys(frame(*((1, 2024, week, "") for week in weeks)))
    assert weekly.replace_groups(frame(), week_keys_df).row_count == 0
    assert names(weekly) == left


def test_merge_moves_a_key_between_partitions(weekly, frame):
    updates_df = frame((1, 2025, 1, "c"), (1, 2020, 1, "a"), (1, 2024, 3, "e"))
    weekly.merge(updates_df, ["name"], lambda df: latest(df, ["name"], ["season"]))
    expected = [("a", 2024), ("b", 2024), ("c", 2025), ("d", 2024), ("e", 2024)]
    assert_same_rows(weekly.read().select("name", "season"), expected)


def test_interrupted_partition_overwrite_recovers_without_data_loss(
    weekly, frame, monkeypatch
):
    def clear_partition_and_interrupt(*_):
        weekly._write_empty(f"{weekly.path}/season=2024/week=1")
        raise InterruptedError

    updates_df = frame((1, 2024, 1, "x"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(weekly, "_overwrite_partitions", clear_partition_and_interrupt)
        weekly.replace_groups(updates_df, distinct_week_keys(updates_df))
    assert names(weekly) == "cd"
    weekly.replace_groups(updates_df, distinct_week_keys(updates_df))
    assert names(weekly) == "bcdx"


def test_recovery_uses_sibling_staging_dir_and_clears_emptied_partitions(
    weekly, frame, monkeypatch, tmp_path
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(weekly, "_overwrite_partitions", interrupt)
        weekly.merge(
            frame((1, 2024, 9, "c")),
            ["name"],
            lambda df: latest(df, ["name"], ["week"]),
        )
    assert list(tmp_path.glob("table.scratch-*/*.parquet"))
    assert_same_rows(
        weekly.current_rows().select("name", "week"),
        [("a", 1), ("b", 1), ("c", 9), ("d", 3)],
    )


def test_replacing_one_league_week_preserves_other_shards(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    documents = [match(f"m{n}", competition_id=n) for n in range(20)]
    with settings(spark, {WEEK_SHARDS_SETTING: "4"}):
        lake.store("bronze", "matches", table(spark, "match_docs", documents))
    original_files = set(tmp_path.glob("**/*.parquet"))
    updates_df = table(spark, "match_docs", [match("new", competition_id=3)])
    lake.store("bronze", "matches", updates_df, distinct_week_keys(updates_df))
    assert (
        len(original_files) == 4
        and len(original_files & set(tmp_path.glob("**/*.parquet"))) == 3
    )
    ids = {row.id for row in lake.read_week("bronze", "matches", 2024, 1).collect()}
    assert ids == {"new", *(f"m{n}" for n in range(20) if n != 3)}


def test_table_keeps_initial_shard_count(spark, tmp_path, frame):
    df = frame(*((competition_id, 2024, 1, "a") for competition_id in range(20)))
    for num_shards in (3, 5):
        parquet_table = ParquetTable(
            spark, f"{tmp_path}/t", COLUMNS, (), "competition_id", num_shards
        )
        parquet_table.replace_groups(df, df.select("competition_id"))
    assert len(list(tmp_path.glob("t/shard=*"))) == 3
    assert_same_rows(parquet_table.read(), df)


def test_read_week_prunes_other_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.store(
        "bronze",
        "matches",
        table(spark, "match_docs", [match("a"), match("b", week=2)]),
    )
    for file in tmp_path.glob("bronze/football/matches/season=2024/week=2/*.parquet"):
        file.write_text("deliberately corrupted for the test")
    assert collect_rows(lake.read_week("bronze", "matches", 2024, 1), "id") == [("a",)]


def test_nested_fields_are_stored_by_name(spark, tmp_path):
    goal = struct(lit("Kato").alias("name"), lit("3'").alias("minute"))
    lake = Lake(spark, str(tmp_path))
    documents_df = table(spark, "match_docs", [match("a")]).withColumn(
        "goals", array(goal)
    )
    lake.store("bronze", "matches", documents_df)
    assert lake.read("bronze", "matches").first().asDict(True)["goals"] == events(
        "Kato@3'"
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        ' "a", b ',
        "\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "#é",
        "null",
        "text",
        '"',
        '""',
    ]
    df = spark.createDataFrame(
        [(text, index) for index, text in enumerate(texts)], "text STRING, n INT"
    )
    files.write_csv(df, str(tmp_path))
    files.write_csv(df.coalesce(1), str(tmp_path), append=True)
    assert_same_rows(files.read_csv(spark, str(tmp_path)), df.union(df))


def test_json_arrays_are_read_from_files(spark, tmp_path):
    (tmp_path / "m.json").write_text(
        json.dumps([{"home": {"name": "Ä"}}, {}], indent=2)
    )
    df = files.read_json(spark, str(tmp_path), "home STRUCT<name: STRING>", arrays=True)
    assert_same_rows(df.select("home.name"), [("Ä",), (None,)])


def test_flatten_creates_unique_column_per_map_key(spark):
    stats = {"Shots": "11", "SHOTS": "21"} | {f"label {n}": str(n) for n in range(600)}
    documents_df = spark.createDataFrame([(stats,)], "m MAP<STRING, STRING>")
    [flat_row] = flatten_to_columns(documents_df).collect()
    assert {
        name[2:].partition("~")[0]: value for name, value in flat_row.asDict().items()
    } == stats
    assert len({name.lower() for name in flat_row.asDict()}) == len(stats)
    with pytest.raises(ValueError, match="more than 5 keys"):
        flatten_to_columns(documents_df, max_columns=5)


def test_union_by_name_fills_missing_columns(spark):
    dfs = [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS b")]
    assert_same_rows(union_by_name(dfs), [(1, 2), (None, 3)])


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with runtime.stored_meanwhile(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(checkpoint_dir) and file.exists()
    assert not file.parent.exists()


def test_shared_folder_falls_back_to_executor_accessible_warehouse_dir():
    def resolve_shared_folder(master: str, warehouse_dir: str) -> str:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        session = SimpleNamespace(
            sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse_dir}
        )
        return runtime.shared_folder(session)

    assert resolve_shared_folder("local[2]", "file:/w").startswith("file:/w/")
    assert resolve_shared_folder("yarn", "hdfs://name/w").startswith("hdfs://name/w/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_shared_folder("yarn", "file:/w")
