"""Test that joins partitioned by league and season match a regular join and keep partition sizes bounded."""

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from matchlake.operators import seasons
from tests.helpers import assert_same_rows, get_physical_plan

PLAYER_SEASON_KEY = ["competition_id", "season", "player_id"]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, many_partitions):
    monkeypatch.setattr(seasons, "MOST_ROWS_PER_TASK", 400)


def entries(spark, player_id_expr: str):
    """Build a skewed DataFrame with half of its rows in one league."""
    league_expr = "if(id % 2 = 0, 1, id % 200) AS competition_id"
    season_expr = "if(id = 7, NULL, int(2023 + id div 2000)) AS season"
    return spark.range(4000).selectExpr(
        league_expr, season_expr, f"string({player_id_expr}) AS player_id", "id"
    )


@pytest.mark.parametrize("player_id", ["id % 500", "if(id % 3 = 0, id, NULL)"])
def test_partitions_have_bounded_size_and_at_most_one_season(spark, player_id):
    entries_df = entries(spark, player_id)
    squads_df = entries(spark, "id").withColumnRenamed("id", "number")
    joined_df = seasons.SeasonPartitioner(entries_df).attach(squads_df, "player_id")
    assert get_physical_plan(joined_df).count("Exchange") == 2
    assert_same_rows(joined_df, entries_df.join(squads_df, PLAYER_SEASON_KEY, "left"))
    by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    partition_stats = by_partition.agg(count("*"), count_distinct("season")).collect()
    assert all(size < 600 and n_seasons <= 1 for _, size, n_seasons in partition_stats)


def test_skewed_join_keys_on_either_side_are_spread_across_partitions(spark):
    entries_df = entries(spark, "if(id % 2 = 0, 0, id)")
    hot_key_df = spark.range(900).selectExpr(
        "3L competition_id", "2023 season", "'3' player_id", "id"
    )
    squads_df = entries(spark, "id").union(hot_key_df).withColumnRenamed("id", "number")
    joined_df = seasons.SeasonPartitioner(entries_df).attach(squads_df, "player_id")
    assert_same_rows(joined_df, entries_df.join(squads_df, PLAYER_SEASON_KEY, "left"))
    partition_sizes_df = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 600
