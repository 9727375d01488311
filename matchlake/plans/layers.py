"""Silver and gold table transformations, and the jobs that write each table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import facts, resolution
from matchlake.runtime import run_concurrently
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake, distinct_week_keys
from matchlake.sources.table import WriteReport

WEEKLY_TABLES = ("goals_assists", "cards", "appearance", "match_score")
DIMENSIONS = ("player_info", "team_info")

# Maps each silver table to its transformation, followed by its bronze source tables.
_SILVER_TRANSFORMS = {
    "goals_assists": (facts.goals_and_assists, "matches"),
    "cards": (facts.cards, "matches"),
    "appearance": (facts.appearances, "matches", "players"),
    "match_score": (facts.match_scores, "matches", "teams", "players"),
    "player_info": (facts.player_info, "players"),
    "team_info": (facts.team_info, "teams", "stadiums"),
}
# The gold layer attributes these events to players. The other tables are published unchanged.
_ATTRIBUTION_TRANSFORMS = {
    "goals_assists": resolution.credit_goals_and_assists,
    "cards": resolution.credit_cards,
}
# Tables that are already partitioned by season after their join with the squads.
SEASON_PARTITIONED_TABLES = {
    "silver": ("appearance",),
    "gold": ("appearance", *_ATTRIBUTION_TRANSFORMS),
}


def make_bronze_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[str], DataFrame]:
    """Return a function that reads already extracted bronze tables from ``data_dir`` by name."""
    inputs = Inputs(spark, data_dir)
    return lambda name: inputs["match_docs" if name == "matches" else name]


def silver_table(name: str, bronze: Callable[[str], DataFrame]) -> DataFrame:
    """Build a silver table, using ``bronze`` to read its source tables by name."""
    transform, *sources = _SILVER_TRANSFORMS[name]
    return transform(*map(bronze, sources))


def build_gold_table(name: str, silver: Callable[[str], DataFrame]) -> DataFrame:
    """Build a gold table, using ``silver`` to read its source tables by name."""
    if name in _ATTRIBUTION_TRANSFORMS:
        return _ATTRIBUTION_TRANSFORMS[name](silver(name), silver("player_info"))
    return silver(name)


@dataclass(frozen=True)
class LakeLoad:
    """A single lake load that overwrites ``weeks`` in weekly tables and fully overwrites dimensions."""

    lake: Lake
    bronze: Callable[[str], DataFrame]
    weeks: DataFrame | None = None

    def store(self, layer: str, name: str, df: DataFrame) -> WriteReport:
        """Write this load's rows to a table. Expects ``silver_table`` or ``build_gold_table`` output."""
        return self.lake.store(
            layer,
            name,
            df,
            self.weeks_for(name),
            by_season=name in SEASON_PARTITIONED_TABLES[layer],
        )

    def stored(self, layer: str, name: str) -> DataFrame:
        """Read this load's weeks from a weekly table, or all rows from a dimension."""
        table = self.lake.table(layer, name)
        weeks = self.weeks_for(name)
        return table.read() if weeks is None else table.read_groups(weeks)

    def to_silver(self, name: str) -> WriteReport:
        """Build a silver table from bronze and write it."""
        return self.store("silver", name, silver_table(name, self.bronze))

    def to_gold(self, name: str) -> WriteReport:
        """Build a gold table from the stored silver tables and write it."""
        gold_df = build_gold_table(name, partial(self.stored, "silver"))
        if name in _ATTRIBUTION_TRANSFORMS:
            return self.store("gold", name, gold_df)
        return self.lake.store("gold", name, gold_df, self.weeks_for(name), copied=True)

    def weeks_for(self, name: str) -> DataFrame | None:
        """Return the week keys to overwrite (all bronze weeks by default), or None for a dimension."""
        if name in DIMENSIONS:
            return None
        return (
            distinct_week_keys(self.bronze("matches"))
            if self.weeks is None
            else self.weeks
        )


def silver_goals_assists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unnest goals and assists into the weekly silver event table."""
    return _load_silver(spark, data_dir, out_dir, "goals_assists")


def silver_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unnest yellow and red cards into the weekly silver card table."""
    return _load_silver(spark, data_dir, out_dir, "cards")


def silver_appearance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each match's starters and used substitutes, with their squad details, by week."""
    return _load_silver(spark, data_dir, out_dir, "appearance")


def silver_match_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each match's parsed score, team names and player of the match, by week."""
    return _load_silver(spark, data_dir, out_dir, "match_score")


def silver_player_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver player table, splitting names into first and last."""
    return _load_silver(spark, data_dir, out_dir, "player_info")


def silver_team_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver team table, joining clubs with their stadiums."""
    return _load_silver(spark, data_dir, out_dir, "team_info")


def gold_goals_assists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute goals and assists to players by surname and write them by week."""
    return _load_gold(spark, data_dir, out_dir, "goals_assists")


def gold_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute yellow and red cards to players by surname and write them by week."""
    return _load_gold(spark, data_dir, out_dir, "cards")


def gold_publish_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the four pass-through silver tables to gold and return metrics for each write."""
    load = LakeLoad(Lake.within(spark, out_dir), make_bronze_reader(spark, data_dir))

    def publish_table(name: str) -> tuple:
        load.to_silver(name)
        report = load.to_gold(name)
        columns = report.columns
        return (
            name,
            report.row_count,
            len(columns),
            ",".join(columns),
            name in WEEKLY_TABLES,
        )

    return spark.createDataFrame(
        run_concurrently(
            spark,
            (
                partial(publish_table, name)
                for name in _SILVER_TRANSFORMS
                if name not in _ATTRIBUTION_TRANSFORMS
            ),
        ),
        "table_name STRING, row_count BIGINT, column_count INT, column_names STRING, weekly BOOLEAN",
    )


def _load_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    load = LakeLoad(Lake.within(spark, out_dir), make_bronze_reader(spark, data_dir))
    load.to_silver(name)
    return load.lake.read("silver", name)


def _load_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    load = LakeLoad(Lake.within(spark, out_dir), make_bronze_reader(spark, data_dir))
    load.store(
        "gold", name, build_gold_table(name, partial(silver_table, bronze=load.bronze))
    )
    return load.lake.read("gold", name)
