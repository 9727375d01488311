"""Test ratings, graphs, neighbours and predictions against brute-force results or held-out accuracy."""

import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from matchlake.models import forecasts, graph, player_profiles, ratings
from matchlake.models.neighbours import nearest_neighbours
from matchlake.operators import facts
from matchlake.plans import matches, players, teams
from matchlake.runtime import materialize
from matchlake.sources.inputs import Inputs
from matchlake.statements import render_statement
from tests.helpers import assert_same_rows, match, collect_rows, table

MATCH_RESULT_COLUMNS = (
    "season",
    "week",
    "competition_id",
    "home",
    "away",
    "home_score",
    "away_score",
)


@pytest.fixture(scope="module")
def results(duck):
    return duck.sql(
        f"SELECT {', '.join(MATCH_RESULT_COLUMNS)} FROM ({render_statement('results')})"
    ).fetchall()


@pytest.fixture(scope="module")
def profiles(spark, medium_dir):
    careers = (
        players.player_career_totals(spark, medium_dir)
        .toPandas()
        .set_index("player_id")
    )
    careers = careers[careers.appearances >= 20]
    rates = careers[list(player_profiles.PROFILE_FEATURES)].div(
        careers.appearances, axis=0
    )
    return (rates - rates.mean()) / rates.std(ddof=0)


@pytest.fixture(scope="module")
def seasons(spark, medium_dir):
    return materialize(facts.results(Inputs(spark, medium_dir)["match_docs"]))


def plain_elo(results):
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    match_counts = Counter()
    valid_results = sorted(result for result in results if "default" not in result)
    for _, week_results in groupby(valid_results, key=lambda result: result[:2]):
        deltas = Counter()
        for *_, home, away, home_score, away_score in week_results:
            expected = 1 / (1 + 10 ** ((rating[away] - rating[home]) / 400))
            home_delta = 20 * (
                (home_score > away_score) + (home_score == away_score) / 2 - expected
            )
            deltas.update({home: home_delta, away: -home_delta})
            match_counts.update([home, away])
        for team, delta in deltas.items():
            rating[team] += delta
            peak[team] = max(peak[team], rating[team])
    return [
        (team, count, rating[team], peak[team]) for team, count in match_counts.items()
    ]


def plain_colley(results):
    sides = [
        ((competition, season, team), (competition, season, opponent), margin)
        for season, _, competition, home, away, home_score, away_score in results
        for team, opponent, margin in (
            (home, away, home_score - away_score),
            (away, home, away_score - home_score),
        )
    ]
    team_index = {team: i for i, team in enumerate({side[0] for side in sides})}
    colley_matrix = 2 * np.eye(len(team_index))
    records = np.zeros((len(team_index), 3), int)
    for team, opponent, margin in sides:
        colley_matrix[team_index[team], team_index[team]] += 1
        colley_matrix[team_index[team], team_index[opponent]] -= 1
        records[team_index[team]] += (1, margin > 0, margin < 0)
    solution = np.linalg.solve(
        colley_matrix, 1 + (records[:, 1] - records[:, 2]) / 2
    ).tolist()
    return [
        (*team, *records[i].tolist(), solution[i]) for team, i in team_index.items()
    ]


def test_elo_ratings_match_reference(spark, data_dir, results):
    assert_same_rows(teams.team_elo_ratings(spark, data_dir), plain_elo(results))


def test_schedule_adjusted_ratings_match_reference(spark, data_dir, results):
    assert_same_rows(
        teams.team_schedule_adjusted_ratings(spark, data_dir), plain_colley(results)
    )


@pytest.mark.parametrize(
    "rate, plain",
    [
        (ratings.elo_ratings, plain_elo),
        (ratings.schedule_adjusted_ratings, plain_colley),
    ],
)
def test_ratings_match_reference_when_group_exceeds_task_row_limit(spark, rate, plain):
    large_group = [
        match(f"m{n}", f"t{n % 7}", f"t{n * n % 11}", f"{n % 4} - {n % 3}", week=n % 3)
        for n in range(60)
    ]
    small_group = [
        match("s1", "a", "b", competition_id=8),
        match("s2", "a", "default", competition_id=8),
    ]
    results_df = facts.results(table(spark, "match_docs", large_group + small_group))
    assert_same_rows(
        rate(results_df, rows_per_task=5),
        plain(collect_rows(results_df, *MATCH_RESULT_COLUMNS)),
    )


def test_large_elo_groups_preserve_inactive_team_ratings_across_seasons(spark):
    match_docs = [
        match(
            f"m{n}",
            "hub",
            f"t{n % 9}",
            f"{n % 4} - {n % 3}",
            season=2023 + n // 10,
            week=n % 2,
        )
        for n in range(20)
    ]
    df = facts.results(table(spark, "match_docs", match_docs))
    assert_same_rows(
        ratings.elo_ratings(df, rows_per_task=5),
        plain_elo(collect_rows(df, *MATCH_RESULT_COLUMNS)),
    )


def compute_reference_page_rank(edge_weights):
    nodes = sorted({node for edge in edge_weights for node in edge})
    adjacency = np.array(
        [[edge_weights[source, target] for source in nodes] for target in nodes], float
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), 0.15 / len(nodes))
            ).tolist(),
        )
    )


def test_transfer_network_rank_matches_reference(spark, data_dir, duck):
    teams_by_player_season = defaultdict(set)
    squads = duck.sql(
        "SELECT player_id, season, team_id FROM players WHERE player_id <> 'placeholder'"
    )
    for player, season, team in squads.fetchall():
        teams_by_player_season[player, season].add(team)
    transfers = Counter()
    for (player, season), old_teams in teams_by_player_season.items():
        new_teams = teams_by_player_season.get((player, season + 1), set())
        transfers.update(
            (old, new) for old in old_teams - new_teams for new in new_teams - old_teams
        )
    out_degree, in_degree = map(Counter, zip(*transfers.elements()))
    expected = [
        (t, in_degree[t], out_degree[t], score)
        for t, score in compute_reference_page_rank(transfers).items()
    ]
    assert_same_rows(teams.transfer_network_rank(spark, data_dir), expected)


def test_page_rank_with_hub_chain_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_CHUNK", 4)
    weights = Counter({("hub", f"n{n}"): n + 1 for n in range(20)})
    weights.update((f"n{n}", f"n{n + 1}") for n in range(12))
    weights.update([("x", "y"), ("y", "x"), ("n3", "hub")])
    edges_df = spark.createDataFrame(
        [(*edge, w) for edge, w in weights.items()], ["source", "target", "weight"]
    )
    assert_same_rows(
        graph.page_rank(edges_df), compute_reference_page_rank(weights).items()
    )


def test_connected_components_with_long_chain_and_star(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(150)]
    star = [("s", f"s{n}") for n in range(50)]
    edges_df = spark.createDataFrame(
        chain + star + [("p", "p1"), ("p1", "p")], ["source", "target"]
    )
    actual = collect_rows(graph.connected_components(edges_df))
    assert sorted(Counter(component for _, component in actual).values()) == [
        2,
        51,
        151,
    ]
    assert all(node[0] == component[0] for node, component in actual)


def assert_nearest_neighbors(
    actual: pd.DataFrame, points: pd.DataFrame, k: int
) -> None:
    actual.columns = ["id", "place", "neighbour", "distance"]
    assert (
        set(actual.id) == set(points.index)
        and not actual.duplicated(["id", "neighbour"]).any()
    )
    for point_id, rows in actual.sort_values("place").groupby("id"):
        distances = pd.Series(
            np.linalg.norm(points - points.loc[point_id], axis=1), points.index
        )
        distances = distances.drop(point_id)
        assert list(rows.place) == list(range(1, min(k, len(distances)) + 1))
        assert list(rows.distance) == pytest.approx(
            list(distances.nsmallest(k)), abs=1e-9
        )
        assert list(rows.distance) == pytest.approx(
            list(distances[rows.neighbour]), abs=1e-9
        )


def test_similar_players_are_exact_nearest_neighbours(spark, medium_dir, profiles):
    assert_nearest_neighbors(
        players.similar_players(spark, medium_dir).toPandas(), profiles, 5
    )


@pytest.mark.parametrize("count", [3, 300])
def test_nearest_neighbours_with_duplicates_and_outliers(spark, many_partitions, count):
    points = pd.DataFrame(
        np.random.default_rng(1).standard_t(2, (count, 3)), columns=list("xyz")
    )
    points.iloc[: count // 3] = 0.0
    points.iloc[-1] = -500.0
    points_df = spark.createDataFrame(points.reset_index(names="id"))
    assert_nearest_neighbors(
        nearest_neighbours(points_df, "xyz", 4).toPandas(), points, 4
    )


def test_role_clusters(spark, medium_dir, profiles):
    actual = (
        players.player_role_clusters(spark, medium_dir)
        .toPandas()
        .set_index("player_id")
    )
    assert sorted(actual.index) == sorted(profiles.index) and set(
        actual.cluster
    ) == set(range(6))
    centroid_offsets = profiles - profiles.groupby(actual.cluster).transform("mean")
    assert list(actual.distance[profiles.index]) == pytest.approx(
        np.linalg.norm(centroid_offsets, axis=1)
    )
    assert (actual.distance**2).sum() <= 0.45 * (profiles**2).sum().sum()


def test_position_model_meets_holdout_accuracy_threshold(spark, medium_dir, profiles):
    predictions = players.player_position_model(spark, medium_dir).toPandas()
    assert sorted(predictions.player_id) == sorted(profiles.index)
    assert set(predictions.predicted) == set(player_profiles.POSITIONS)
    assert (predictions.label.isna() == (predictions.split == "unlabelled")).all()
    holdout = predictions[predictions.split == "test"]
    assert len(holdout) >= 200 and holdout.player_id.str.endswith(("0", "5")).all()
    assert (holdout.label == holdout.predicted).mean() >= 0.9


def test_outcome_model_beats_class_prior_baseline(spark, medium_dir, seasons):
    predictions = teams.match_outcome_model(spark, medium_dir).toPandas()
    history = seasons.where(col("season") < int(predictions.season.max())).toPandas()
    assert len(predictions) + len(history) == seasons.count()
    probabilities = predictions[["p_home", "p_draw", "p_away"]].to_numpy()
    assert (probabilities > 0).all() and probabilities.sum(axis=1) == pytest.approx(1)
    labels = predictions.outcome.map(forecasts.OUTCOMES.index)
    class_priors = np.bincount(
        1 - np.sign(history.home_score - history.away_score)
    ) / len(history)
    assert (
        -np.log(probabilities[predictions.index, labels]).mean()
        <= 0.98 * -np.log(class_priors[labels]).mean()
    )


def test_goals_model_beats_mean_score_baseline(spark, medium_dir, seasons):
    predictions = teams.team_goals_model(spark, medium_dir).toPandas()
    history = seasons.where(col("season") < int(predictions.season.max())).toPandas()
    scores = predictions[["home_score", "away_score"]]
    predicted_scores = predictions[["expected_home", "expected_away"]].to_numpy()
    baseline_mse = ((scores - history[scores.columns].mean()) ** 2).to_numpy().mean()
    assert (predicted_scores > 0).all() and (
        (scores.to_numpy() - predicted_scores) ** 2
    ).mean() <= 0.96 * baseline_mse


@pytest.mark.parametrize(
    "predict", [forecasts.predict_outcomes, forecasts.predict_goals]
)
def test_predictions_have_no_leakage_from_current_or_later_weeks(seasons, predict):
    latest_season = seasons.agg(F.max("season")).first()[0]
    on_or_after_cutoff = (col("season") == latest_season) & (col("week") >= 5)
    perturbed_df = seasons.withColumn(
        "away_score", when(on_or_after_cutoff, 9).otherwise(col("away_score"))
    )
    expected, actual = (
        predict(results_df)
        .where("week <= 5")
        .toPandas()
        .set_index("match_id")
        .sort_index()
        for results_df in (seasons, perturbed_df)
    )
    pd.testing.assert_frame_equal(
        expected.select_dtypes(float), actual.select_dtypes(float)
    )


def test_forecasts_favour_stronger_team_on_small_sample_without_draws(spark):
    fixtures = [("strong", "weak", "3 - 0"), ("weak", "strong", "0 - 3")]
    history = [match(f"m{n}", *fixtures[n % 2], season=2023, week=n) for n in range(20)]
    upcoming = [match(home, home, "new", week=1) for home in ("strong", "weak")]
    results_df = facts.results(table(spark, "match_docs", history + upcoming))
    probabilities = dict(
        collect_rows(forecasts.predict_outcomes(results_df), "match_id", "p_home")
    )
    goals = dict(
        collect_rows(forecasts.predict_goals(results_df), "match_id", "expected_home")
    )
    assert (
        probabilities["strong"] > probabilities["weak"] + 0.2
        and goals["strong"] > goals["weak"] + 0.2
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, previous_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def test_unmatched_name_repair(spark, data_dir, duck):
    def normalize_surname(text):
        decomposed = unicodedata.normalize("NFD", text or "")
        unaccented = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        return unaccented.lower().strip(" ").split(" ")[-1]

    candidates = duck.sql(f"""SELECT event.competition_id, event.season, event.name,
                   list(DISTINCT [players.player_id, players.name])
            FROM ({render_statement("match_events")}) AS event
            ANTI JOIN ({render_statement("silver_player_info")}) AS known
              ON known.competition_id = event.competition_id AND known.season = event.season
             AND known.last_name = event.name
            LEFT JOIN (SELECT id, crawled_at, unnest(list_concat(startings, subs)) AS fielded
                       FROM match_docs) AS doc
              ON doc.id = event.match_id AND doc.crawled_at = event.crawled_at
            LEFT JOIN players
              ON players.competition_id = event.competition_id AND players.season = event.season
             AND players.player_id = fielded AND players.player_id <> 'placeholder'
            WHERE event.name IS NOT NULL
            GROUP BY ALL""")
    expected = []
    for *key, name, lineup_players in candidates.fetchall():
        distances = [
            (edit_distance(normalize_surname(name), normalize_surname(n)), p)
            for p, n in lineup_players
            if normalize_surname(name) and normalize_surname(n)
        ]
        distance, player_id = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        expected.append((*key, name, player_id, distance))
    assert {(7, 2024, "NUNEZ", "a3", 0), (7, 2024, "K. Katto", "h0", 1)} <= set(
        expected
    )
    assert_same_rows(matches.unmatched_name_repair(spark, data_dir), expected)


def test_approx_distinct_players_within_tolerance(spark, data_dir, duck):
    exact_rollup = duck.sql(
        """SELECT competition_id, season, count(*), count(DISTINCT player)
           FROM (SELECT *, unnest(list_concat(startings, subs)) AS player FROM match_docs)
           WHERE player <> 'placeholder' GROUP BY ROLLUP (competition_id, season)"""
    )
    exact_counts = {row[:2]: row[2:] for row in exact_rollup.fetchall()}
    for level, *group_key, entries, estimate in collect_rows(
        players.approx_distinct_players(spark, data_dir)
    ):
        exact_entries, exact_distinct = exact_counts.pop(tuple(group_key))
        assert level == ("season", "competition", "all")[group_key.count(None)]
        assert entries == exact_entries and abs(estimate - exact_distinct) <= max(
            3, 0.05 * exact_distinct
        )
    assert not exact_counts
