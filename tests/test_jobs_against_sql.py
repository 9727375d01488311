"""Test that jobs with a reference SQL statement return exactly its columns and rows."""

import pytest

from matchlake.plans import marts
from matchlake.statements import render_statement
from tests.helpers import assert_same_rows


def test_completed_league_table_includes_only_scored_matches(spark, duck, data_dir):
    scored_matches_sql = f"(SELECT * FROM ({render_statement('silver_match_score')}) WHERE home_score + away_score IS NOT NULL)"
    expected = duck.sql(
        render_statement("league_table_mart", silver_match_score=scored_matches_sql)
    )
    assert_same_rows(marts.completed_league_table(spark, data_dir), expected.fetchall())


@pytest.mark.parametrize("job", [marts.league_table_mart, marts.player_statistics_mart])
def test_mart_view_matches_sql(spark, duck, data_dir, job):
    assert_same_rows(
        job(spark, data_dir, as_view=True),
        duck.sql(render_statement(job.__name__)).fetchall(),
    )
