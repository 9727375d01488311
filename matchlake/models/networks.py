"""Graph analysis of squad listings: club transfer rankings and player identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from matchlake.functions.names import identifies_player, normalize_name
from matchlake.models.graph import connected_components, page_rank
from matchlake.operators.history import squad_changes
from matchlake.operators.joins import skew_safe_join
from matchlake.runtime import materialize


def rank_clubs_by_transfers(players: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each club's incoming and outgoing transfer counts and its PageRank ``score`` in the transfer graph.

    A transfer pairs a team that a player left in a summer with one that they joined. To avoid
    enumerating all pairs, each player's summer is modelled as a star graph. Its hub is the only team on
    one side, or a relay node if both sides have several teams.
    """
    transfer_key = ["player_id", "summer"]
    is_departure = col("left")
    team = concat(lit("team/"), "team_id")
    hub = col("hub")
    departures = count_if(is_departure)
    arrivals = count_if(~is_departure)
    changes = materialize(squad_changes(players))
    hubs = changes.groupBy(*transfer_key).agg(
        departures.alias("departures"),
        arrivals.alias("arrivals"),
        when(departures == 1, F.max(when(is_departure, team)))
        .when(arrivals == 1, F.max(when(~is_departure, team)))
        .otherwise(concat_ws("/", lit("relay"), *transfer_key))
        .alias("hub"),
    )
    transfer_count = (
        when(is_departure, col("arrivals")).otherwise(col("departures")).alias("moves")
    )
    transfers = skew_safe_join(
        changes, hubs.where("departures > 0 AND arrivals > 0"), transfer_key
    )
    transfers = materialize(
        transfers.select("team_id", is_departure, hub, transfer_count)
    )

    source = when(is_departure, team).otherwise(hub)
    target = when(is_departure, hub).otherwise(team)
    edges = transfers.where(team != hub).groupBy(
        source.alias("source"), target.alias("target")
    )
    edges = edges.agg(F.sum("moves").alias("weight"))
    scores = page_rank(edges, damping, is_relay=lambda node: node.startswith("relay/"))
    transfer_totals = transfers.groupBy("team_id").agg(
        F.sum(when(is_departure, 0).otherwise(col("moves"))).alias("moves_in"),
        F.sum(when(is_departure, col("moves")).otherwise(0)).alias("moves_out"),
    )
    return transfer_totals.join(scores, team == col("node")).drop("node")


def resolve_player_identities(players: DataFrame) -> DataFrame:
    """Map each player id to a canonical ``person_id`` (the person's smallest id) and their ``id_count``.

    Ids match when they share a team, name and nation, and matches are transitive. Each id is linked
    only to the smallest id in its group, which avoids generating all pairs.
    """
    identity_key = ["team_id", "name", "nation"]
    listings = materialize(
        players.where(identifies_player(col("player_id")))
        .withColumn("name", normalize_name(col("name")))
        .select("player_id", *identity_key)
        .distinct()
    )
    complete_listings = listings.where((col("name") != "") & (col("nation") != ""))
    groups = complete_listings.groupBy(*identity_key).agg(
        F.min("player_id").alias("target"), count("*").alias("ids")
    )
    edges = skew_safe_join(
        complete_listings, groups.where(col("ids") > 1), identity_key
    )
    components = connected_components(
        edges.select(col("player_id").alias("source"), "target")
    )
    linked_ids = materialize(components.withColumnRenamed("node", "player_id"))
    identities = linked_ids.groupBy("component").agg(
        F.min("player_id").alias("person_id"), count("*").alias("id_count")
    )
    return (
        listings.select("player_id")
        .distinct()
        .join(
            skew_safe_join(linked_ids, identities, ["component"]), "player_id", "left"
        )
        .select(
            "player_id",
            coalesce("person_id", "player_id").alias("person_id"),
            coalesce("id_count", lit(1)).alias("id_count"),
        )
    )
