"""Goals, assists and cards per player: season totals, leaderboards and career totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from matchlake.functions.names import identifies_player
from matchlake.operators.facts import events
from matchlake.operators.joins import anti_join_groups, skew_safe_join, semi_join_groups
from matchlake.operators.ordering import top_k_per_group
from matchlake.operators.reshape import union_by_name
from matchlake.operators.resolution import (
    attribute_events_by_lineup,
    explode_fielded_players,
    plan_match_tasks,
)
from matchlake.runtime import materialize
from matchlake.schemas import EVENT_KINDS, SEASON_KEY

# Columns that identify a player's squad listing in a season. A player with two clubs has two listings.
LISTING_COLUMNS = (
    *SEASON_KEY,
    "player_id",
    "first_name",
    "player_last_name",
    "club",
    "position",
    "nation",
    "link_img_player",
)
_SCORING = ("goals", "assists")
_DISCIPLINE = ("yellow_cards", "red_cards")


def totals_from_gold(goals_assists: DataFrame, cards: DataFrame) -> DataFrame:
    """Count goals, assists and cards per credited squad listing from the gold event tables."""

    def with_event_kind(df: DataFrame, kinds: Sequence[str]) -> DataFrame:
        category = col("category")
        kind = when(category == 1, kinds[0]).when(category == 0, kinds[1])
        return df.withColumn("kind", kind).withColumnRenamed(
            "img_url", "link_img_player"
        )

    all_events = union_by_name(
        [with_event_kind(goals_assists, _SCORING), with_event_kind(cards, _DISCIPLINE)]
    )
    attributed_events = all_events.dropna(
        "all", subset=["first_name", "player_last_name"]
    )
    return attributed_events.groupBy(*LISTING_COLUMNS).agg(*_kind_counts())


def totals_from_documents(documents: DataFrame, player_info: DataFrame) -> DataFrame:
    """Return the same rows as ``totals_from_gold``, pre-aggregating to avoid fan-out on shared surnames."""
    column_renames = {"last_name": "player_last_name", "img_url": "link_img_player"}
    listings = (
        player_info.withColumnsRenamed(column_renames).groupBy(*LISTING_COLUMNS).count()
    )
    event_counts = count_events_by_surname(documents).withColumnsRenamed(column_renames)
    return skew_safe_join(
        listings, event_counts, [*SEASON_KEY, "player_last_name"]
    ).select(
        *LISTING_COLUMNS,
        *((col(kind) * col("count")).alias(kind) for kind in EVENT_KINDS),
    )


def count_events_by_surname(documents: DataFrame) -> DataFrame:
    """Count events of each kind per season and ``last_name``."""
    named_events = events(documents).where(col("name").isNotNull())
    return named_events.groupBy(*SEASON_KEY, col("name").alias("last_name")).agg(
        *_kind_counts()
    )


def player_statistics(totals: DataFrame) -> DataFrame:
    """Build the player mart by joining each listing's goals and assists to the same player's card totals.

    Two listings belong to the same player if they share the id and either the first or last name. Most
    ids have a single listing, so their totals skip the join and pass through unchanged.
    """
    totals = materialize(totals)
    multi_listing_ids = (
        totals.groupBy(*SEASON_KEY, "player_id")
        .count()
        .where(col("count") > 1)
        .drop("count")
    )
    paired = _pair_listings(materialize(semi_join_groups(totals, multi_listing_ids)))
    return paired.unionByName(anti_join_groups(totals, multi_listing_ids))


def totals_by_player_id(matches: DataFrame, player_info: DataFrame) -> DataFrame:
    """Count events by kind per season and player id. An event counts once for each player with its surname."""
    surnames = player_info.select(*SEASON_KEY, "last_name", "player_id").distinct()
    player_counts = skew_safe_join(
        surnames, count_events_by_surname(matches), [*SEASON_KEY, "last_name"]
    )
    sum_exprs = (F.sum(kind).alias(kind) for kind in EVENT_KINDS)
    return player_counts.groupBy(*SEASON_KEY, "player_id").agg(*sum_exprs)


def leaderboards(
    statistics: DataFrame, measures: Sequence[str] = EVENT_KINDS, length: int = 20
) -> DataFrame:
    """Return the top ``length`` rows of the player mart per season and measure."""
    player_cols = ["player_id", "first_name", "player_last_name", "club"]
    unpivoted = statistics.unpivot(
        [*SEASON_KEY, *player_cols], list(measures), "measure", "value"
    )
    sort_order = [desc("value"), *map(asc_nulls_last, player_cols)]
    leaders = top_k_per_group(
        unpivoted.where(col("value") > 0), [*SEASON_KEY, "measure"], sort_order, length
    )
    return leaders.select(*SEASON_KEY, "measure", "place", *player_cols, "value")


def season_totals(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Count appearances, events and awards per player and season, excluding ambiguous events.

    ``matches`` is read twice, so prefer passing the output of ``versions.materialize_latest_matches``.
    """
    player_key = (*SEASON_KEY, "player_id")
    partitioner = plan_match_tasks(matches, "motm")
    partitioned = partitioner.dealt_once("id")
    started = array_contains("startings", col("player_id")).alias("started")
    lineups = explode_fielded_players(partitioned, "startings")
    lineups = lineups.select(*player_key, lit(True).alias("appeared"), started)
    attributed_events = attribute_events_by_lineup(
        matches, players, partitioner
    ).select(*player_key, "kind")
    awards = partitioned.select(
        *SEASON_KEY, col("motm").alias("player_id"), lit(True).alias("awarded")
    )
    return (
        union_by_name([lineups, attributed_events, awards])
        .where(identifies_player(col("player_id")))
        .groupBy(*player_key)
        .agg(
            count_if("appeared").alias("appearances"),
            count_if("started").alias("starts"),
            *_kind_counts(),
            count_if("awarded").alias("awards"),
        )
    )


def career_totals(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Sum ``season_totals`` across seasons for each player with at least one appearance."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("appearances", "starts", *EVENT_KINDS, "awards")
    ]
    per_season = (
        season_totals(matches, players).groupBy("player_id", "season").agg(*sum_exprs)
    )
    played = col("appearances") > 0
    careers = per_season.groupBy("player_id").agg(
        *sum_exprs[:2], count_if(played).alias("seasons"), *sum_exprs[2:]
    )
    return careers.where(played)


def _pair_listings(totals: DataFrame) -> DataFrame:
    """Join scoring totals to card totals across a player's listings, keeping unmatched listings.

    All players without a photo share one id, so a self-join on the id alone would be quadratic.
    To avoid this, the first and last names are exploded into separate join keys.
    """
    totals = totals.withColumn("listing", struct(*LISTING_COLUMNS))

    def explode_name_parts(kinds: Sequence[str], listing_alias: str) -> DataFrame:
        name_parts = posexplode(array("first_name", "player_last_name")).alias(
            "part", "name"
        )
        nonzero_totals = totals.where(greatest(*kinds) > 0)
        return nonzero_totals.select(
            *SEASON_KEY,
            "player_id",
            name_parts,
            col("listing").alias(listing_alias),
            *kinds,
        )

    scorer, booked = col("scorer"), col("booked")
    same_first_name = (scorer.first_name == booked.first_name).eqNullSafe(True)
    pairs = (
        explode_name_parts(_SCORING, "scorer")
        .join(
            explode_name_parts(_DISCIPLINE, "booked"),
            [*SEASON_KEY, "player_id", "part", "name"],
        )
        .where((col("part") == 0) | ~same_first_name)
    )
    matched_listings = pairs.select(
        explode(array(scorer, booked)).alias("listing")
    ).distinct()
    unmatched_totals = totals.join(matched_listings, "listing", "left_anti").drop(
        "listing"
    )
    coalesced_cols = (
        coalesce(scorer[name], booked[name]).alias(name) for name in LISTING_COLUMNS
    )
    return pairs.select(*coalesced_cols, *EVENT_KINDS).unionByName(unmatched_totals)


def _kind_counts() -> list[Column]:
    return [count_if(col("kind") == kind).alias(kind) for kind in EVENT_KINDS]
