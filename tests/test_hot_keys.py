"""Test that skew-handling operators return the same results as a standard window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lag,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from matchlake.operators import ordering
from matchlake.operators.joins import Lookup, skew_safe_join
from matchlake.plans import marts, recrawls, teams
from matchlake.session import settings
from matchlake.statements import render_statement
from tests.helpers import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half of the rows share one key and a quarter have a null key."""
    id_col = col("id")
    group_key = when(id_col % 2 == 0, "hot").when(
        id_col % 4 == 1, (id_col % 50).cast("string")
    )
    return spark.range(4000).select(
        "id", group_key.alias("group"), nullif(id_col % 7, lit(3)).alias("x")
    )


def test_running_totals_match_window_functions(rows):
    order_by = [desc_nulls_last("x"), "id"]
    window = Window.partitionBy("group").orderBy(*order_by)
    actual_df = ordering.with_running_totals(
        rows, ["group"], order_by, n=lit(1), total=col("id")
    )
    assert_same_rows(
        actual_df, rows.select("*", row_number().over(window), F.sum("id").over(window))
    )


def test_hot_key_is_spread_across_partitions(rows):
    numbered_df = ordering.with_row_number(rows, ["group"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in numbered_df.collect() if row.group == "hot"}) > 2


def test_with_previous_row_matches_lag(rows):
    previous_row = lag(struct("x")).over(Window.partitionBy("group").orderBy("id"))
    actual_df = ordering.with_previous_row(rows, ["group"], ["id"], ["x"])
    assert_same_rows(actual_df, rows.select("*", previous_row))


def test_top_k_applies_partial_limit_before_shuffle(rows):
    assert "Partial" in get_physical_plan(
        ordering.top_k_per_group(rows, ["group"], ["id"], 3)
    )


def test_head_and_tail_with_fewer_rows_than_limit(rows):
    actual_df = ordering.head_and_tail(rows.where("id IN (2, 3)").select("x"), ["x"], 5)
    assert_same_rows(
        actual_df,
        [("head", 1, 2), ("head", 2, None), ("tail", 1, 2), ("tail", 2, None)],
    )


@pytest.mark.parametrize("fan_out", [3, 500, 5000])
def test_lookup_join_handles_hot_keys_and_duplicates(spark, rows, fan_out):
    lookup_df = rows.drop("id")
    left_df = spark.createDataFrame(
        [("hot", 1), ("hot", 1), ("1", 2), ("?", 3), (None, 4)], ["group", "n"]
    )
    lookup = Lookup(lookup_df, ["group"], fan_out)
    assert (lookup.crowded is None) == (fan_out == 5000)
    assert_same_rows(lookup.attach(left_df), left_df.join(lookup_df, "group", "left"))


def test_skew_join_splits_hot_key_between_aggregations(spark, rows):
    counts_df = rows.groupBy("group").count()
    totals_df = (
        skew_safe_join(rows, counts_df, ["group"])
        .groupBy("group")
        .agg(F.sum("id"), F.max("count"))
    )
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_threshold_conf):
        assert ("hot", sum(range(0, 4000, 2)), 2000) in map(tuple, totals_df.collect())
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize(
    "job",
    [
        marts.league_table_mart,
        teams.standings_by_week,
        teams.team_form_and_streaks,
        teams.lineup_rotation,
        recrawls.recrawl_change_log,
    ],
)
def test_jobs_match_sql_when_groups_span_partitions(spark, duck, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), duck.sql(render_statement(job.__name__)).fetchall()
    )
