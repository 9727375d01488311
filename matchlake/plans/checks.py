"""Data quality checks and inspection jobs for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from matchlake.operators import quality
from matchlake.operators.ordering import head_and_tail
from matchlake.operators.reshape import union_by_name
from matchlake.operators.resolution import audit_surname_credits
from matchlake.operators.versions import latest_matches
from matchlake.schemas import SEASON_KEY, WEEK
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake

BRONZE_INPUTS = ("match_docs", "players", "teams", "stadiums")

# Keys whose duplicates cause join fan-out in the marts, as (table, scope columns, key column).
UNIQUE_KEYS = (
    ("match_docs", (), "id"),
    ("stadiums", (), "team_id"),
    ("players", SEASON_KEY, "player_id"),
    ("teams", SEASON_KEY, "team_id"),
    ("teams", SEASON_KEY, "name"),
)


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate key values. A passing check produces no rows."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        quality.repeated_keys(inputs[table], [*scope_cols, column]).select(
            lit(f"{table}.{column}").alias("check_name"), "*"
        )
        for table, scope_cols, column in UNIQUE_KEYS
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the bronze tables and flag the columns that have none."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        quality.null_counts(inputs[table]).select(lit(table).alias("table_name"), "*")
        for table in BRONZE_INPUTS
    )


def orphan_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team and player ids referenced by match documents but missing from that season's tables."""
    inputs = Inputs(spark, data_dir)
    return quality.orphan_ids(inputs["match_docs"], inputs["teams"], inputs["players"])


def missing_week_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's missing weeks, which need to be crawled and backfilled."""
    return quality.week_gaps(Inputs(spark, data_dir)["match_docs"])


def score_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose score, events and line-ups are inconsistent, as candidates for a re-crawl."""
    return quality.contradictions(latest_matches(Inputs(spark, data_dir)["match_docs"]))


def surname_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that the surname lookup leaves unmatched or attributes more than once."""
    inputs = Inputs(spark, data_dir)
    return audit_surname_credits(inputs["match_docs"], inputs["players"])


def table_head_tail(
    spark: SparkSession, data_dir: str, table: str = "players", n: int = 5
) -> DataFrame:
    """Return the first and last ``n`` rows of a table, ordered by all of its columns."""
    df = Inputs(spark, data_dir)[table]
    return head_and_tail(df, df.columns, n)


def single_week_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int = 2024,
    week: int = 5,
) -> DataFrame:
    """Write all match documents to the lake, then read one week's partition without scanning the others."""
    lake = Lake.within(spark, out_dir)
    lake.store("bronze", "crawled_matches", Inputs(spark, data_dir)["match_docs"])
    return lake.read_week("bronze", "crawled_matches", season, week).select(
        *WEEK,
        *("id", "date", "home", "away", "score", "motm"),
        array_size("goals").alias("goal_count"),
        array_size("startings").alias("starter_count"),
    )
