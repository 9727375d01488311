"""Predict the latest season's matches with models trained on earlier seasons.

Features use only the two teams' results from earlier weeks, so no information leaks from after
kick-off. Each training set also includes a few pseudo-observations of matches between average teams,
so the models can be fitted even with very few results or missing outcome classes.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    signum,
    stack,
    zeroifnull,
)

from matchlake.operators.facts import team_results
from matchlake.operators.reshape import unpivot_sides
from matchlake.runtime import materialize
from matchlake.schemas import SIDES, WEEK

OUTCOMES = ("home", "draw", "away")

# Team strength uses a lookback window of about two seasons. It is smoothed with a prior of a few
# matches with a typical score, to avoid overfitting to a short history.
LOOKBACK_WEEKS = 76
PRIOR_MATCHES, TYPICAL_GOALS = 8, 1.4


def predict_outcomes(
    results: DataFrame, remembered_weeks: int = LOOKBACK_WEEKS
) -> DataFrame:
    """Predict home win, draw and away win probabilities with multinomial logistic regression."""
    margin = col("home_score") - col("away_score")
    feature_cols = [
        f"{side}_{metric}" for side in SIDES for metric in ("attack", "defence")
    ]
    past_seasons, latest_season = _split_by_latest_season(
        with_strengths(results, remembered_weeks).withColumns(
            {
                "label": 1 - signum(margin),
                "features": array_to_vector(array(*feature_cols)),
            }
        )
    )
    examples = _with_pseudo_observations(
        past_seasons,
        [(label, [0.0] * len(feature_cols)) for label in range(len(OUTCOMES))],
    )
    regression = LogisticRegression(
        family="multinomial", regParam=10 / examples.count(), tol=1e-5
    )
    latest_season = regression.fit(examples).transform(latest_season)
    probabilities = vector_to_array("probability")
    # Smooth towards a uniform distribution to keep every probability above zero.
    smoothed = (
        (0.997 * probabilities[i] + 0.001).alias(f"p_{name}")
        for i, name in enumerate(OUTCOMES)
    )
    outcome = get(lit(list(OUTCOMES)), col("label").cast("int"))
    return latest_season.select(
        *WEEK, col("id").alias("match_id"), outcome.alias("outcome"), *smoothed
    )


def predict_goals(
    results: DataFrame, remembered_weeks: int = LOOKBACK_WEEKS
) -> DataFrame:
    """Predict each side's expected goals with Poisson regression on attack, defence and home advantage."""
    past_seasons, latest_season = _split_by_latest_season(
        with_strengths(results, remembered_weeks)
    )
    features_by_side = {
        "home": [col("home_attack"), col("away_defence"), lit(1.0)],
        "away": [col("away_attack"), col("home_defence"), lit(0.0)],
    }
    features = tuple(array_to_vector(array(*features_by_side[side])) for side in SIDES)
    unpivoted = unpivot_sides(
        past_seasons, [], label=("home_score", "away_score"), features=features
    )
    examples = _with_pseudo_observations(
        unpivoted, [(TYPICAL_GOALS, [0.0, 0.0, is_home]) for is_home in (0.0, 1.0)]
    )
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=2 / examples.count(), tol=1e-4
    )
    model = regression.fit(examples)
    weights = model.coefficients.toArray().tolist()
    expected_goals = [
        _log_linear(model.intercept, weights, features_by_side[side]) for side in SIDES
    ]
    return latest_season.select(
        *WEEK,
        col("id").alias("match_id"),
        "home_score",
        "away_score",
        *(
            goals.alias(f"expected_{side}")
            for side, goals in zip(SIDES, expected_goals)
        ),
    )


def with_strengths(
    results: DataFrame, remembered_weeks: int = LOOKBACK_WEEKS
) -> DataFrame:
    """Add both teams' attack and defence strengths, computed as log goal rates over earlier weeks.

    Results are pre-aggregated by team and week, so a team's window has at most one row per week.
    """
    results = materialize(
        results.select(*WEEK, "id", *SIDES, "home_score", "away_score")
    )
    weekly = team_results(results).groupBy("team_id", "season", "week")
    weekly = weekly.agg(
        count("*").alias("played"),
        F.sum("scored").alias("gs"),
        F.sum("conceded").alias("ga"),
    )
    lookback_window = Window.partitionBy("team_id").orderBy("season", "week")
    lookback_window = lookback_window.rowsBetween(-remembered_weeks, -1)

    def compute_strength(goals_col: str) -> Column:
        relative_goals = (
            zeroifnull(F.sum(goals_col).over(lookback_window)) / TYPICAL_GOALS
        )
        played = zeroifnull(F.sum("played").over(lookback_window))
        return log((relative_goals + PRIOR_MATCHES) / (played + PRIOR_MATCHES))

    strengths = materialize(
        weekly.select(
            "team_id",
            "season",
            "week",
            compute_strength("gs").alias("attack"),
            compute_strength("ga").alias("defence"),
        )
    )
    for side in SIDES:
        side_strengths = strengths.toDF(
            side, "season", "week", f"{side}_attack", f"{side}_defence"
        )
        results = results.join(side_strengths, [side, "season", "week"])
    return materialize(results)


def _with_pseudo_observations(
    examples: DataFrame, observations: list[tuple[float, list[float]]]
) -> DataFrame:
    literals = (
        lit(value)
        for label, features in observations
        for value in (float(label), features)
    )
    rows = examples.sparkSession.range(1, numPartitions=1).select(
        stack(lit(len(observations)), *literals)
    )
    return examples.select("label", "features").union(
        rows.select("col0", array_to_vector("col1"))
    )


def _split_by_latest_season(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    (max_season,) = matches.agg(F.max("season")).first()
    return matches.where(col("season") < max_season), matches.where(
        col("season") == max_season
    )


def _log_linear(
    intercept: float, weights: list[float], features: list[Column]
) -> Column:
    exponent = intercept + sum(
        weight * value for weight, value in zip(weights, features)
    )
    # Clamp the exponent so that outliers in a team's history cannot push a prediction to zero or infinity.
    return exp(least(greatest(exponent, lit(-7.0)), lit(7.0)))
