"""Player similarity, role clustering and position prediction from per-appearance statistics."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    right,
    sqrt,
    stddev_pop,
    when,
    zeroifnull,
)

from matchlake.models.neighbours import nearest_neighbours
from matchlake.operators.lineups import STARTERS_PER_SIDE
from matchlake.operators.seasons import SeasonPartitioner
from matchlake.runtime import materialize
from matchlake.schemas import SEASON_KEY

MIN_APPEARANCES = 20
PROFILE_FEATURES = ("starts", "goals", "assists", "yellow_cards")
POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward")
SEED = 7


def build_standardized_profiles(
    careers: DataFrame, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Return z-scores of the ``PROFILE_FEATURES`` rates for players with at least ``min_appearances``."""
    rates = materialize(_per_appearance_rates(careers, min_appearances))
    stats = rates.agg(
        *(array(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    return rates.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(PROFILE_FEATURES, stats)
        }
    )


def find_similar_players(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each player's ``k`` nearest neighbours by profile."""
    neighbours = nearest_neighbours(
        profiles.withColumnRenamed("player_id", "id"), PROFILE_FEATURES, k
    )
    return neighbours.withColumnsRenamed({"id": "player_id", "neighbour": "similar_id"})


def cluster_by_role(profiles: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Return each player's k-means ``cluster`` and ``distance`` to its centroid."""
    points = profiles.withColumn("features", array_to_vector(array(*PROFILE_FEATURES)))
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        model = KMeans(k=n_clusters, seed=SEED, predictionCol="cluster", tol=1e-3).fit(
            points
        )
        clustered = model.transform(points)
    centroids = clustered.groupBy("cluster").agg(
        *(avg(name).alias(f"mean_{name}") for name in PROFILE_FEATURES)
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in PROFILE_FEATURES)
    )
    # Safe to broadcast: there is only one centroid per cluster.
    with_centroids = clustered.join(broadcast(centroids), "cluster")
    return with_centroids.select(
        "player_id", "appearances", "cluster", distance.alias("distance")
    )


def predict_positions(
    careers: DataFrame,
    matches: DataFrame,
    players: DataFrame,
    min_appearances: int = MIN_APPEARANCES,
) -> DataFrame:
    """Predict a position for every player with at least ``min_appearances``.

    A random forest is trained on players whose listings agree on one position, using the profile rates
    and mean starting lineup slot as features. Labelled players whose id ends in 0 or 5 are held out as
    the ``test`` split.
    """
    positions = lit(list(POSITIONS))
    labels = (
        players.where(col("position").isin(*POSITIONS))
        .groupBy("player_id")
        .agg(
            when(F.min("position") == F.max("position"), F.min("position")).alias(
                "label"
            )
        )
    )
    split = when(col("label").isNull(), "unlabelled")
    split = split.when(right("player_id", lit(1)).isin("0", "5"), "test").otherwise(
        "train"
    )
    examples = materialize(
        _per_appearance_rates(careers, min_appearances)
        .join(_mean_lineup_slots(matches), "player_id", "left")
        .join(labels, "player_id", "left")
        .withColumn("split", split)
    ).withColumns(
        {
            "features": array_to_vector(
                array(*PROFILE_FEATURES, coalesce("slot", lit(-1.0)))
            ),
            "target": array_position(positions, col("label")) - 1,
        }
    )
    training_set = examples.where(col("split") == "train")
    if training_set.select("label").distinct().count() > 1:
        classifier = RandomForestClassifier(
            labelCol="target", numTrees=20, maxDepth=6, seed=SEED
        )
        examples = classifier.fit(training_set).transform(examples)
    else:
        examples = examples.withColumn(
            "prediction", training_set.agg(F.max("target")).scalar()
        )
    predicted = get(positions, zeroifnull("prediction").cast("int"))
    return examples.select("player_id", "label", "split", predicted.alias("predicted"))


def _mean_lineup_slots(matches: DataFrame) -> DataFrame:
    """Return each starter's mean lineup ``slot``.

    Matches are partitioned by league first, so each task aggregates few distinct players.
    """
    starters_per_match = 2 * STARTERS_PER_SIDE
    complete_lineups = matches.where(
        array_size("startings") == starters_per_match
    ).select(*SEASON_KEY, "id", "startings")
    return (
        SeasonPartitioner(complete_lineups, starters_per_match)
        .deal(complete_lineups, "id")
        .select(posexplode("startings").alias("slot", "player_id"))
        .groupBy("player_id")
        .agg(avg(col("slot") % STARTERS_PER_SIDE).alias("slot"))
    )


def _per_appearance_rates(careers: DataFrame, min_appearances: int) -> DataFrame:
    appearances = col("appearances")
    rates = ((col(name) / appearances).alias(name) for name in PROFILE_FEATURES)
    return careers.where(appearances >= min_appearances).select(
        "player_id", appearances, *rates
    )
