"""Team ratings.

Teams in different connected components of the match graph do not affect each other's rating. The
components are hashed into buckets and rated with numpy, after a single shuffle. A component too large
for one task falls back to distributed joins, which produce the same ratings.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    signum,
    xxhash64,
    zeroifnull,
)

from matchlake.models.graph import connected_components, solve_steady_state
from matchlake.operators.facts import team_results
from matchlake.operators.joins import anti_join_groups, skew_safe_join, semi_join_groups
from matchlake.operators.reshape import unpivot_sides
from matchlake.operators.standings import TEAM_KEY
from matchlake.runtime import ScratchTable, materialize
from matchlake.schemas import PLACEHOLDER_TEAM, SEASON_KEY, SEASON_KEY_DDL

ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class EloConfig:
    """Elo parameters: initial rating, K-factor (max change per match) and scale (gap for 10:1 odds)."""

    start: float = 1500.0
    k: float = 20.0
    scale: float = 400.0


def elo_ratings(
    results: DataFrame, elo: EloConfig = EloConfig(), rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute each team's final and peak Elo rating. All matches use start-of-week ratings."""
    home, away = col("home"), col("away")
    home_points = (signum(col("home_score") - col("away_score")) + 1) / 2
    games = materialize(
        results.where((home != PLACEHOLDER_TEAM) & (away != PLACEHOLDER_TEAM))
        .groupBy("season", "week", "home", "away")
        .agg(count("*").alias("games"), F.sum(home_points).alias("home_points"))
    )
    components = connected_components(
        games.select(home.alias("source"), away.alias("target"))
    )
    return _rate_groups(
        games.join(components.withColumnRenamed("node", "home"), "home"),
        ["component"],
        _make_local_elo(elo.start, elo.k, elo.scale),
        lambda large_group_games: _compute_distributed_elo(large_group_games, elo),
        "team_id STRING, played BIGINT, rating DOUBLE, peak DOUBLE",
        rows_per_task,
    )


def schedule_adjusted_ratings(
    results: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute per-season Colley ratings, which adjust a team's record for strength of schedule.

    They solve ``(2 + played) * rating = 1 + (won - lost) / 2 + sum of opponents' ratings``.
    """
    scored = col("scored")
    conceded = col("conceded")
    pairings = materialize(
        team_results(results, opponent=("away", "home"))
        .groupBy(*TEAM_KEY, "opponent")
        .agg(
            count("*").alias("played"),
            count_if(scored > conceded).alias("won"),
            count_if(scored < conceded).alias("lost"),
        )
    )
    # A hash collision between two teams is harmless: their components just share a task.
    team_hash = xxhash64(*TEAM_KEY)
    opponent_hash = xxhash64(*SEASON_KEY, "opponent")
    components = connected_components(
        pairings.select(team_hash.alias("source"), opponent_hash.alias("target"))
    )
    return _rate_groups(
        skew_safe_join(
            pairings.withColumn("node", team_hash), components, ["node"]
        ).drop("node"),
        ["component"],
        _make_local_colley(list(TEAM_KEY), [*SEASON_KEY, "opponent"]),
        _compute_distributed_colley,
        f"{SEASON_KEY_DDL}, team_id STRING, played BIGINT, won BIGINT, lost BIGINT, rating DOUBLE",
        rows_per_task,
    )


def _rate_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    local_fn: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
    schema: str,
    rows_per_task: int,
) -> DataFrame:
    rows = materialize(rows)
    group_sizes = rows.groupBy(*group_cols).count()
    total_rows, max_group_size = group_sizes.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    num_buckets = max(
        ceil(total_rows / rows_per_task),
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    def rate_in_buckets(small_group_rows: DataFrame) -> DataFrame:
        bucketed = small_group_rows.withColumn(
            "bundle", pmod(xxhash64(*group_cols), lit(num_buckets))
        )
        return bucketed.groupBy("bundle").applyInPandas(local_fn, schema)

    if max_group_size <= rows_per_task:
        return rate_in_buckets(rows)
    large_groups = materialize(
        group_sizes.where(col("count") > rows_per_task).select(*group_cols)
    )
    local_ratings = rate_in_buckets(anti_join_groups(rows, large_groups))
    return local_ratings.unionByName(
        distributed_fn(semi_join_groups(rows, large_groups))
    )


def _make_local_elo(
    initial_rating: float, k: float, scale: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compute_ratings(games: pd.DataFrame) -> pd.DataFrame:
        team_idx, teams = pd.factorize(pd.concat([games.home, games.away]))
        home_idx, away_idx = team_idx.reshape(2, -1)
        game_counts = games.games.to_numpy()
        home_points = games.home_points.to_numpy()
        rating, peak = np.full((2, len(teams)), float(initial_rating))
        for _, week_rows in sorted(games.groupby(["season", "week"]).indices.items()):
            expected = 1 / (
                1
                + 10
                ** ((rating[away_idx[week_rows]] - rating[home_idx[week_rows]]) / scale)
            )
            delta = k * (home_points[week_rows] - game_counts[week_rows] * expected)
            np.add.at(rating, home_idx[week_rows], delta)
            np.subtract.at(rating, away_idx[week_rows], delta)
            np.maximum(peak, rating, out=peak)
        played = np.bincount(team_idx, np.tile(game_counts, 2)).astype("int64")
        return pd.DataFrame(
            {"team_id": teams, "played": played, "rating": rating, "peak": peak}
        )

    return compute_ratings


def _compute_distributed_elo(games: DataFrame, elo: EloConfig) -> DataFrame:
    """Compute Elo in one pass per week. Games are materialized in time order, so a pass reads only its week."""
    games = materialize(games.orderBy("season", "week", "home", "away"))
    by_team = unpivot_sides(games, ["games"], team_id=("home", "away")).groupBy(
        "team_id"
    )
    initial_rating = lit(float(elo.start))
    ratings = ScratchTable(
        by_team.agg(
            F.sum("games").alias("played"),
            initial_rating.alias("rating"),
            initial_rating.alias("peak"),
        )
    )
    expected = 1 / (1 + 10 ** ((col("away_rating") - col("home_rating")) / elo.scale))
    delta = elo.k * (col("home_points") - col("games") * expected)
    new_rating = col("rating") + zeroifnull("gain")
    for season, week in sorted(games.select("season", "week").distinct().collect()):
        week_games = games.where((col("season") == season) & (col("week") == week))
        for side in ("home", "away"):
            side_ratings = ratings.rows.select("team_id", "rating").toDF(
                side, f"{side}_rating"
            )
            week_games = week_games.join(side_ratings, side)
        deltas = unpivot_sides(
            week_games, [], team_id=("home", "away"), gain=(delta, -delta)
        )
        deltas = deltas.groupBy("team_id").agg(F.sum("gain").alias("gain"))
        updated = ratings.rows.join(deltas, "team_id", "left")
        updated = updated.withColumns(
            {"rating": new_rating, "peak": greatest("peak", new_rating)}
        )
        previous_ratings = ratings
        ratings = ScratchTable(updated.drop("gain"))
        previous_ratings.discard()
    ratings.discard_at_exit()
    return ratings.rows


def _make_local_colley(
    team_key: list[str], opponent_key: list[str]
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compute_ratings(pairings: pd.DataFrame) -> pd.DataFrame:
        """Solve the sparse system for all seasons in the bucket by preconditioned conjugate gradient."""
        teams = pairings.groupby(team_key)[["played", "won", "lost"]].sum()
        team_idx, opponent_idx = (
            teams.index.get_indexer(pd.MultiIndex.from_frame(pairings[key]))
            for key in (team_key, opponent_key)
        )
        game_counts = pairings.played.to_numpy()
        diagonal = 2.0 + teams.played.to_numpy()
        rating = np.full(len(teams), 0.5)
        residual = (teams.won - teams.lost).to_numpy() / 2
        direction = residual / diagonal
        while np.abs(residual).max() > 1e-12:
            rho = residual @ (residual / diagonal)
            matvec = diagonal * direction - np.bincount(
                team_idx, game_counts * direction[opponent_idx]
            )
            step_size = rho / (direction @ matvec)
            rating += step_size * direction
            residual = residual - step_size * matvec
            direction = (
                residual / diagonal
                + direction * (residual @ (residual / diagonal)) / rho
            )
        return teams.assign(rating=rating).reset_index()

    return compute_ratings


def _compute_distributed_colley(pairings: DataFrame) -> DataFrame:
    """Compute Colley ratings by solving for ``(2 + played) * rating`` as the opponent graph's steady state."""
    totals = (F.sum(name).alias(name) for name in ("played", "won", "lost"))
    teams = materialize(pairings.groupBy(*TEAM_KEY).agg(*totals))
    node = concat_ws("/", *TEAM_KEY)
    weight = 2 + col("played")
    base = 1 + (col("won") - col("lost")) / 2
    edges = pairings.join(
        teams.select(*TEAM_KEY, weight.alias("weight")), list(TEAM_KEY)
    ).select(
        node.alias("source"),
        concat_ws("/", *SEASON_KEY, "opponent").alias("target"),
        (col("played") / col("weight")).alias("share"),
    )
    steady_state = solve_steady_state(
        teams.select(node.alias("node"), base.alias("base")), edges
    )
    team_values = teams.withColumn("node", node).join(steady_state, "node")
    return team_values.select(*teams.columns, (col("value") / weight).alias("rating"))
