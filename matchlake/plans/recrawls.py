"""Incremental updates to stored match documents and standings from re-crawls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlake.functions.lists import size_or_zero
from matchlake.incremental import NewestMatches, NewestWeeks, live_standings
from matchlake.operators.history import diff_crawls
from matchlake.operators.standings import TEAM_KEY
from matchlake.operators.versions import mark_as_first_crawls, mark_as_recrawls
from matchlake.runtime import materialize
from matchlake.schemas import WEEK
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake


def match_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert re-crawls into the table of latest match documents and report the action per match."""
    inputs = Inputs(spark, data_dir)
    matches = NewestMatches(Lake.within(spark, out_dir))
    matches.load(inputs["match_docs"])
    matches.apply(inputs["match_recrawls"])
    return matches.read().select("id", *WEEK, *_match_summary_columns(), "action")


def week_replace_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fully overwrite each re-crawled week, even if that leaves the week empty."""
    inputs = Inputs(spark, data_dir)
    weeks = NewestWeeks(Lake.within(spark, out_dir))
    weeks.load(inputs["match_docs"])
    weeks.apply(inputs["match_recrawls"])
    is_replaced = col("recrawled").alias("replaced")
    return weeks.documents.read().select(
        *WEEK, "id", *_match_summary_columns(), is_replaced
    )


def standings_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh standings for seasons affected by re-crawls and return all standings with previous points."""
    inputs = Inputs(spark, data_dir)
    standings = live_standings(Lake.within(spark, out_dir))
    standings.apply(mark_as_first_crawls(inputs["match_docs"]))
    previous_points = materialize(
        standings.read().select(*TEAM_KEY, col("points").alias("points_before"))
    )
    standings.apply(mark_as_recrawls(inputs["match_recrawls"]))
    return standings.read().join(previous_points, list(TEAM_KEY), "left")


def recrawl_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive crawls of each match."""
    inputs = Inputs(spark, data_dir)
    return diff_crawls(inputs["match_docs"], inputs["match_recrawls"])


def _match_summary_columns() -> list[Column | str]:
    return ["crawled_at", "score", "motm", size_or_zero("goals").alias("goal_count")]
