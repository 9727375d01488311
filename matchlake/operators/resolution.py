"""Entity resolution for match events, which identify players only by a displayed surname."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    array_union,
    call_function,
    col,
    concat,
    count,
    explode,
    greatest,
    levenshtein,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matchlake.functions.lists import empty_if_null
from matchlake.functions.names import identifies_player, last_name, name_core
from matchlake.operators.facts import events
from matchlake.operators.joins import as_lookup, bloom_prefilter
from matchlake.operators.seasons import TASK_COLUMN, SeasonPartitioner
from matchlake.runtime import materialize
from matchlake.schemas import EVENT_KINDS, SEASON_KEY, WEEK


def credit_goals_and_assists(facts: DataFrame, player_info: DataFrame) -> DataFrame:
    """Build gold goals and assists, with one row per event and squad row matching on season and surname."""
    return _attribute_events_by_surname(facts, player_info, "goal_minute")


def credit_cards(facts: DataFrame, player_info: DataFrame) -> DataFrame:
    """Build gold cards, with one row per card and squad row matching on season and surname."""
    facts = facts.withColumnRenamed("card_minute", "minute")
    return _attribute_events_by_surname(facts, player_info, "minute")


def audit_surname_credits(documents: DataFrame, players: DataFrame) -> DataFrame:
    """Count the events that the surname lookup leaves unmatched or duplicates, pre-aggregating both sides."""
    event_counts = (
        events(documents)
        .groupBy(*SEASON_KEY, "name", "kind")
        .agg(count("*").alias("events"))
    )
    surname_counts = (
        _surnames(players).groupBy(*SEASON_KEY, "name").agg(count("*").alias("hits"))
    )
    hits = zeroifnull("hits")
    event_count = col("events")
    outcomes = {
        "unmatched": hits == 0,
        "matched_once": hits == 1,
        "ambiguous": hits > 1,
    }
    return (
        event_counts.join(surname_counts, [*SEASON_KEY, "name"], "left")
        .groupBy(*SEASON_KEY, "kind")
        .agg(
            F.sum(event_count).alias("event_count"),
            *(
                F.sum(event_count * condition.cast("int")).alias(name)
                for name, condition in outcomes.items()
            ),
            F.sum(event_count * greatest(hits - 1, lit(0))).alias("extra_credits"),
        )
    )


def plan_match_tasks(matches: DataFrame, *keep_cols: str) -> SeasonPartitioner:
    """Build a partitioner that weights each match by the size of its line-up and event arrays."""
    array_cols = ("startings", "subs", *EVENT_KINDS)
    element_count = sum(zeroifnull(array_size(name)) for name in array_cols)
    return SeasonPartitioner(
        matches.select(*WEEK, "id", *array_cols, *keep_cols), element_count + 1
    )


def attribute_events_by_lineup(
    matches: DataFrame, players: DataFrame, partitioner: SeasonPartitioner | None = None
) -> DataFrame:
    """Resolve each event to a player by looking up its surname in the match's line-ups.

    ``candidates`` counts the fielded players with that surname; ``player_id`` is null unless there is
    exactly one. ``matches`` must have one document per match.

    Squads are joined by player id and events by match, so the cost does not grow with the number of players
    sharing a surname in a league. Each match is shuffled once, before exploding, and its players' surnames are
    co-partitioned with it. A 64-bit Bloom filter of its event names then drops most uninvolved players.
    Callers that also read the matches can reuse that shuffle by passing their ``plan_match_tasks`` result.
    """

    def hash_to_bit(name: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("bigint"), F.hash(name))

    partitioner = partitioner or plan_match_tasks(matches)
    matches = partitioner.dealt_once("id")
    player_key = [*SEASON_KEY, "player_id"]
    join_keys = ["match_id", "name", TASK_COLUMN]
    surnames = (
        explode_fielded_players(matches, TASK_COLUMN)
        .distinct()
        .join(as_lookup(_surnames(players).distinct()), player_key)
    )
    surnames = partitioner.send(surnames.dropna(subset="name"))
    name_bitmask = aggregate(
        _event_names(),
        lit(0).cast("bigint"),
        lambda acc, name: acc.bitwiseOR(hash_to_bit(name)),
    )
    lineups = explode_fielded_players(
        matches,
        TASK_COLUMN,
        col("id").alias("match_id"),
        name_bitmask.alias("mentioned"),
    )
    candidates = (
        lineups.join(surnames.hint("shuffle_hash"), [*player_key, TASK_COLUMN])
        .where(col("mentioned").bitwiseAND(hash_to_bit(col("name"))) != 0)
        .groupBy(*join_keys)
        .agg(
            count("*").cast("int").alias("candidates"),
            F.min("player_id").alias("player_id"),
        )
    )
    # Spark underestimates the size of exploded rows, so force a sort-merge join to prevent a broadcast.
    return (
        events(matches, TASK_COLUMN)
        .join(candidates.hint("merge"), join_keys, "left")
        .select(
            *SEASON_KEY,
            "match_id",
            "kind",
            "seq",
            "name",
            "minute",
            zeroifnull("candidates").alias("candidates"),
            when(col("candidates") == 1, col("player_id")).alias("player_id"),
        )
    )


def suggest_name_corrections(
    documents: DataFrame, players: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest player by Levenshtein distance for each event name that matches no surname.

    Candidates are limited to players fielded in a match where the name appears.
    """
    name_key = [*SEASON_KEY, "name"]
    mentions = documents.withColumn("name", explode(_event_names()))
    names = mentions.select(*name_key).dropna().distinct()
    unmatched = names.join(
        _surnames(players).select(*name_key).distinct(), name_key, "left_anti"
    )
    unmatched = materialize(unmatched.withColumn("core", name_core(col("name"))))

    squads = players.select(
        *SEASON_KEY, "player_id", name_core(col("name")).alias("player_core")
    )
    distance = levenshtein("core", "player_core")
    fuzzy_match = when(
        distance <= max_distance, struct(distance.alias("distance"), "player_id")
    )
    # Each mention includes the full line-up and most have a known name, so filter those out before the shuffle.
    prefiltered = bloom_prefilter(
        mentions, xxhash64(*name_key), unmatched.select(xxhash64(*name_key))
    )
    candidates = explode_fielded_players(
        prefiltered.join(as_lookup(unmatched), name_key), "name", "core"
    )
    best_candidates = (
        candidates.join(squads.distinct(), [*SEASON_KEY, "player_id"], "left")
        .select(*name_key, fuzzy_match.alias("best"))
        .dropna()
        .groupBy(*name_key)
        .agg(F.min("best").alias("best"))
    )
    suggestions = unmatched.join(best_candidates, name_key, "left")
    return suggestions.select(*name_key, "best.player_id", "best.distance")


def explode_fielded_players(
    documents: DataFrame, *keep_cols: Column | str
) -> DataFrame:
    """Explode starters and used substitutes into one row per document and distinct, identifiable ``player_id``."""
    player_ids = array_union(empty_if_null("startings"), empty_if_null("subs"))
    lineups = documents.select(*SEASON_KEY, *keep_cols, player_ids.alias("_listed"))
    lineups = lineups.withColumn("player_id", explode("_listed")).drop("_listed")
    return lineups.where(identifies_player(col("player_id")))


def _event_names() -> Column:
    return array_distinct(
        concat(*(empty_if_null(f"{kind}.name") for kind in EVENT_KINDS))
    )


def _surnames(players: DataFrame) -> DataFrame:
    return players.select(
        *SEASON_KEY, "player_id", last_name(col("name")).alias("name")
    )


def _attribute_events_by_surname(
    facts: DataFrame, player_info: DataFrame, minute_col: str
) -> DataFrame:
    """Left join events to every squad row with the same season and surname.

    Unmatched events keep one row with null player columns. The output is partitioned by season.
    """
    join_keys = [*SEASON_KEY, "last_name"]
    player_cols = (
        "player_id",
        "first_name",
        "player_last_name",
        "club",
        "position",
        "nation",
        "img_url",
    )
    squads = player_info.withColumn("player_last_name", col("last_name")).select(
        *join_keys, *player_cols
    )
    attributed_events = SeasonPartitioner(facts).attach(squads, "last_name")
    return attributed_events.select(
        *WEEK, *player_cols, "match_id", minute_col, col("cate").alias("category")
    )
