"""End-to-end loads through the lake layers into the warehouse and marts."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    length,
    lit,
    zeroifnull,
)

from matchlake.operators.joins import anti_join_groups, semi_join_groups
from matchlake.operators.reshape import union_by_name
from matchlake.plans.bronze import extract_matches, extract_players, extract_teams
from matchlake.plans.layers import (
    SEASON_PARTITIONED_TABLES,
    DIMENSIONS,
    WEEKLY_TABLES,
    LakeLoad,
    make_bronze_reader,
    build_gold_table,
    silver_table,
)
from matchlake.plans.marts import MART_SOURCES, publish_mart
from matchlake.runtime import (
    materialize,
    output_folder,
    run_concurrently,
    stored_meanwhile,
)
from matchlake.schemas import SEASON_KEY, WEEK, WEEK_KEY_DDL
from matchlake.session import defaults
from matchlake.sources.database import Database, embedded_database
from matchlake.sources.inputs import Inputs, Tables
from matchlake.sources.lake import Lake, Week, resolve_week_keys, collect_week_numbers
from matchlake.sources.table import ParquetTable, WriteReport
from matchlake.sources.warehouse import Warehouse, split_by_text_limits

# Maximum string lengths, in characters, for the two warehouse tables that declare limits.
_PLAYER_LENGTH_LIMITS = {
    "first_name": 100,
    "player_last_name": 100,
    "club": 100,
    "position": 50,
    "nation": 100,
}
TEXT_LENGTH_LIMITS = {
    "goals_assists": {**_PLAYER_LENGTH_LIMITS, "goal_minute": 100},
    "cards": {**_PLAYER_LENGTH_LIMITS, "minute": 10},
}
GOLD_TABLES = (*DIMENSIONS, *WEEKLY_TABLES)
# Stored data expands about 20x when read, so keep partitions small enough to sort in memory.
_APPEND_SETTINGS = {"spark.sql.files.maxPartitionBytes": "24m"}


def backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    weeks: Iterable[Week] | None = None,
    resume: bool = False,
) -> list[WriteReport]:
    """Load weeks from bronze through silver and gold into the warehouse, returning a report per write.

    A week is a (competition, season, week) tuple, or a week number that applies to every season.
    All weeks are loaded by default. Each write overwrites its weeks or its whole dimension, so an
    interrupted run can safely be rerun. With ``resume``, weeks completed by an earlier run are
    skipped unless their document count or latest crawl timestamp has changed.
    """
    lake = Lake.within(spark, out_dir)
    bronze = make_bronze_reader(spark, data_dir)
    checkpoint = ParquetTable(
        spark, lake.path("gold", "loaded_weeks"), f"{WEEK_KEY_DDL}, delivery STRING"
    )
    matches = bronze("matches")
    pending_weeks = _with_crawl_stats(resolve_week_keys(matches, weeks), matches)
    pending_weeks = materialize(
        anti_join_groups(pending_weeks, checkpoint.current_rows())
        if resume
        else pending_weeks
    )
    week_keys = pending_weeks.select(*WEEK)
    # Remove these weeks from the checkpoint so they count as incomplete while being overwritten.
    with stored_meanwhile(
        anti_join_groups(checkpoint.current_rows(), week_keys)
    ) as unaffected_weeks:
        checkpoint.replace(unaffected_weeks)

    matches = _filter_to_weeks(matches, week_keys)
    load = LakeLoad(
        lake, lambda name: matches if name == "matches" else bronze(name), week_keys
    )
    reports = _promote(load, Warehouse.within(spark, out_dir), GOLD_TABLES)
    checkpoint.append(pending_weeks)
    return reports


def load_pages(
    inputs: Tables,
    out_dir: str,
    weeks: Iterable[Week] | None = None,
    tables: Sequence[str] = GOLD_TABLES,
) -> list[WriteReport]:
    """Load stored pages through the lake into the warehouse's ``tables``, returning a report per write.

    Only the selected weeks' fixture lists and tabs are parsed, and only those weeks and their rejects
    are overwritten. All weeks are loaded by default. Players and teams are always fully overwritten.
    """
    spark = inputs["fixture_pages"].sparkSession
    lake = Lake.within(spark, out_dir)
    week_keys = materialize(resolve_week_keys(inputs["fixture_pages"], weeks))
    extractions = [
        partial(extract_matches, inputs, lake, None if weeks is None else week_keys),
        partial(extract_players, inputs, lake),
    ]
    if {"match_score", "team_info"} & set(tables):
        extractions.append(partial(extract_teams, inputs, lake))
        extractions.append(
            partial(lake.store, "bronze", "stadiums", inputs["stadiums"])
        )
    reports = run_concurrently(spark, extractions)

    matches = lake.table("bronze", "matches").read_groups(week_keys)
    load = LakeLoad(
        lake,
        lambda name: matches if name == "matches" else lake.read("bronze", name),
        week_keys,
    )
    if "player_info" not in tables and set(MART_SOURCES["player_statistics"]) & set(
        tables
    ):
        reports.append(load.to_silver("player_info"))
    return reports + _promote(load, Warehouse.within(spark, out_dir), tables)


def publish_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    marts: Sequence[str] = tuple(MART_SOURCES),
) -> Warehouse:
    """Run the full pipeline from stored pages to ``marts``, building only their dependencies.

    Rejected pages and items are quarantined in the lake. The pipeline is idempotent.
    """
    source_tables = [name for mart in marts for name in MART_SOURCES[mart]]
    load_pages(Inputs(spark, data_dir), out_dir, tables=source_tables)
    warehouse = Warehouse.within(spark, out_dir)
    run_concurrently(spark, (partial(publish_mart, warehouse, mart) for mart in marts))
    return warehouse


def append_to_warehouse(
    warehouse: Warehouse,
    lake: Lake,
    name: str,
    batches: Sequence[DataFrame],
    by_season: bool = False,
) -> list[WriteReport]:
    """Append batches to a gold table without merging, quarantining rows that exceed length limits.

    Set ``by_season`` to skip the shuffle when the batches are already partitioned by season.
    """
    warehouse.gold.declare(name, batches[0].schema, TEXT_LENGTH_LIMITS.get(name))
    append = partial(warehouse.gold.append, name, by_season=by_season)
    with defaults(lake.spark, _APPEND_SETTINGS):
        return [
            _append_valid_rows(lake, f"warehouse_{name}", name, batch_df, append)
            for batch_df in batches
        ]


def append_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database,
    out_dir: str | None = None,
    tables: Sequence[str] = GOLD_TABLES,
    weeks: Iterable[Week] | None = None,
    schema: str = "gold",
) -> list[WriteReport]:
    """Append gold ``tables`` to typed tables in a SQL database, filtering weekly tables to ``weeks``.

    Missing tables are created. Rows that exceed length limits are quarantined in the lake at ``out_dir``.
    """
    lake = Lake.within(spark, out_dir)
    bronze = make_bronze_reader(spark, data_dir)
    matches = bronze("matches")
    if weeks is not None:
        matches = _filter_to_weeks(
            matches, materialize(resolve_week_keys(matches, weeks))
        )
    silver = partial(
        silver_table, bronze=lambda name: matches if name == "matches" else bronze(name)
    )

    def insert_rows(table: str, df: DataFrame) -> WriteReport:
        # Materialize first so that losing an executor never reruns completed inserts.
        with stored_meanwhile(df) as materialized_df:
            database.append(table, materialized_df)
            return WriteReport(
                table, materialized_df.count(), tuple(df.columns)
            ).logged()

    database.declare_schema(schema)
    reports = []
    for name in tables:
        table, gold_df = f"{schema}.{name}", build_gold_table(name, silver)
        database.declare_table(table, gold_df.schema, TEXT_LENGTH_LIMITS.get(name, {}))
        reports.append(
            _append_valid_rows(
                lake, f"database_{name}", name, gold_df, partial(insert_rows, table)
            )
        )
    return reports


def database_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    url: str | None = None,
    split_week: int = 19,
) -> DataFrame:
    """Append the gold tables to a SQL database in two batches and return metrics per table and season.

    Without a JDBC ``url``, an embedded database is used, which only works on a single machine.
    """
    out_dir = output_folder(spark, out_dir)
    lake = Lake.within(spark, out_dir)
    week_numbers = collect_week_numbers(Inputs(spark, data_dir)["match_docs"])

    def build_row_metrics(database: Database, name: str) -> DataFrame:
        loaded_df = database.query(
            f"SELECT * FROM gold.{name}", split_by="competition_id"
        )
        lengths = (
            zeroifnull(length(column))
            for column, dtype in loaded_df.dtypes
            if dtype == "string"
        )
        row_metrics = loaded_df.select(
            *SEASON_KEY,
            lit(1).alias("loaded_rows"),
            lit(0).alias("rejected_rows"),
            sum(isnull(column).cast("int") for column in loaded_df.columns).alias(
                "null_values"
            ),
            sum(lengths).alias("text_length"),
        )
        if name in TEXT_LENGTH_LIMITS:
            rejected_df = lake.quarantined(f"database_{name}")
            row_metrics = row_metrics.union(
                rejected_df.select(*SEASON_KEY, *map(lit, (0, 1, 0, 0)))
            )
        return row_metrics.withColumn("table_name", lit(name))

    with (
        nullcontext(Database(spark, url)) if url else embedded_database(spark)
    ) as database:
        load_tables = partial(append_to_database, spark, data_dir, database, out_dir)
        load_tables(GOLD_TABLES, [week for week in week_numbers if week <= split_week])
        load_tables(WEEKLY_TABLES, [week for week in week_numbers if week > split_week])
        row_metrics = union_by_name(
            build_row_metrics(database, name) for name in GOLD_TABLES
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in row_metrics.drop("table_name", *SEASON_KEY).columns
        )
        return materialize(
            row_metrics.groupBy("table_name", *SEASON_KEY).agg(*sum_exprs)
        )


def warehouse_append_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_season: int = 2024,
) -> DataFrame:
    """Append the six gold tables to the warehouse, past seasons first, and count loaded and rejected rows."""
    out_dir = output_folder(spark, out_dir)
    lake = Lake.within(spark, out_dir)
    warehouse = Warehouse.within(spark, out_dir)
    silver = partial(silver_table, bronze=make_bronze_reader(spark, data_dir))
    is_past_season = col("season") < current_season

    def load_table(name: str) -> DataFrame:
        gold_df = build_gold_table(name, silver)
        batches = [gold_df.where(is_past_season), gold_df.where(~is_past_season)]
        append_to_warehouse(
            warehouse,
            lake,
            name,
            batches,
            by_season=name in SEASON_PARTITIONED_TABLES["gold"],
        )
        status_df = warehouse.gold.read(name).select(
            *SEASON_KEY, lit(True).alias("loaded")
        )
        if name in TEXT_LENGTH_LIMITS:
            status_df = status_df.union(
                lake.quarantined(f"warehouse_{name}").select(*SEASON_KEY, lit(False))
            )
        return status_df.withColumn("table_name", lit(name))

    status_dfs = run_concurrently(
        spark, (partial(load_table, name) for name in (*WEEKLY_TABLES, *DIMENSIONS))
    )
    return materialize(
        union_by_name(status_dfs)
        .groupBy("table_name", *SEASON_KEY)
        .agg(
            count_if("loaded").alias("loaded_rows"),
            count_if(~col("loaded")).alias("rejected_rows"),
        )
    )


def weekly_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_after_week: int = 19,
) -> DataFrame:
    """Backfill the early weeks, resume for all weeks, and return warehouse row counts per table and week."""
    out_dir = output_folder(spark, out_dir)
    week_numbers = collect_week_numbers(Inputs(spark, data_dir)["match_docs"])
    backfill(
        spark,
        data_dir,
        out_dir,
        [week for week in week_numbers if week <= stop_after_week],
    )
    backfill(spark, data_dir, out_dir, resume=True)
    gold = Warehouse.within(spark, out_dir).gold
    loaded_dfs = (
        gold.read(name).select(lit(name).alias("table_name"), *WEEK)
        for name in WEEKLY_TABLES
    )
    counts = (
        union_by_name(loaded_dfs)
        .groupBy("table_name", *WEEK)
        .agg(count("*").alias("row_count"))
    )
    return materialize(counts)


def weekly_pages_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run_at: str = "2025-09-09 06:00:00",
    from_week: int = 4,
) -> DataFrame:
    """Load all weeks as of ``first_run_at``, reload ``from_week`` onward, and count rows per match."""
    out_dir = output_folder(spark, out_dir)
    inputs = Inputs(spark, data_dir)
    initial_inputs = {
        name: inputs[name] for name in ("squad_pages", "club_pages", "stadiums")
    }
    for name in ("fixture_pages", "match_pages"):
        initial_inputs[name] = inputs[name].where(
            col("fetched_at") < lit(first_run_at).cast("timestamp_ntz")
        )
    load_pages(initial_inputs, out_dir)
    load_pages(
        inputs,
        out_dir,
        [
            week
            for week in collect_week_numbers(inputs["fixture_pages"])
            if week >= from_week
        ],
    )

    gold = Warehouse.within(spark, out_dir).gold
    dfs_by_metric = {
        "documents": Lake.within(spark, out_dir)
        .read("bronze", "matches")
        .selectExpr("*", "id AS match_id"),
        "goal_assist_rows": gold.read("goals_assists"),
        "card_rows": gold.read("cards"),
        "appearance_rows": gold.read("appearance"),
        "score_rows": gold.read("match_score"),
    }
    combined_df = union_by_name(
        df.withColumn("counts_as", lit(name)) for name, df in dfs_by_metric.items()
    )
    return materialize(
        combined_df.groupBy(*WEEK, "match_id").agg(
            *(count_if(col("counts_as") == name).alias(name) for name in dfs_by_metric),
            *(F.max(name).alias(name) for name in ("home_score", "away_score")),
        )
    )


def pages_to_league_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the league tables from stored pages and the stadium table."""
    warehouse = publish_from_pages(
        spark, data_dir, output_folder(spark, out_dir), ["league_table"]
    )
    return warehouse.analytics.read("league_table").orderBy(*SEASON_KEY, "place")


def pages_to_player_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the player statistics from stored pages."""
    out_dir = output_folder(spark, out_dir)
    warehouse = publish_from_pages(spark, data_dir, out_dir, ["player_statistics"])
    return warehouse.analytics.read("player_statistics")


def _filter_to_weeks(matches: DataFrame, weeks: DataFrame) -> DataFrame:
    # Filtering on week numbers enables predicate pushdown, which the join alone would not.
    return semi_join_groups(
        matches.where(col("week").isin(collect_week_numbers(weeks))), weeks
    )


def _with_crawl_stats(weeks: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a ``delivery`` column with each week's document count and latest crawl timestamp."""
    stats_expr = concat_ws(" ", count("*"), F.max("crawled_at")).alias("delivery")
    crawl_stats = matches.groupBy(*WEEK).agg(stats_expr)
    return weeks.join(crawl_stats, list(WEEK), "left").fillna({"delivery": "0"})


def _append_valid_rows(
    lake: Lake,
    quarantine_name: str,
    name: str,
    df: DataFrame,
    append: Callable[[DataFrame], WriteReport],
) -> WriteReport:
    """Append rows within the table's text length limits, and append the rest to its quarantine table."""
    if name not in TEXT_LENGTH_LIMITS:
        return append(df)
    with stored_meanwhile(df) as materialized_df:
        valid_df, rejected_df = split_by_text_limits(
            materialized_df, TEXT_LENGTH_LIMITS[name]
        )
        report = append(valid_df)
        lake.quarantine(quarantine_name, rejected_df, append=True)
    return report


def _promote(
    load: LakeLoad, warehouse: Warehouse, tables: Sequence[str]
) -> list[WriteReport]:
    """Write the tables to silver, then to gold and the warehouse, concurrently within each layer."""

    def publish_table(name: str) -> list[WriteReport]:
        gold_report = load.to_gold(name)
        gold_df = load.stored("gold", name)
        return [
            gold_report,
            warehouse.gold.store(name, gold_df, load.weeks_for(name), copied=True),
        ]

    spark = load.lake.spark
    reports = run_concurrently(
        spark, (partial(load.to_silver, name) for name in tables)
    )
    return sum(
        run_concurrently(spark, (partial(publish_table, name) for name in tables)),
        reports,
    )
