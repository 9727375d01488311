"""Quality filtering that rejects documents whose statistics are outliers for their language and source.

Outliers inflate the sample covariance, which masks them. The minimum covariance determinant (MCD)
estimator instead fits the most concentrated 75% of each group. It is computed with concentration steps:
estimate a mean and a covariance, keep the rows nearest by Mahalanobis distance, and re-estimate (Rousseeuw
and Van Driessen, 1999). Each step processes all groups at once, using only built-in DataFrame functions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log2,
    percentile,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from matchlake.llm.frames import (
    WORD_PATTERN,
    CheckpointStore,
    join_lookup_table,
    stored,
    unpack_document_columns,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Each statistic's variance-stabilising SQL expression and minimum standard deviation.
# Without that floor, a statistic that is zero for nearly all texts would make any other value an outlier.
# Ratios use additive smoothing, since one address or heading is weak evidence about a short text.
STATISTICS = {
    "word_length": ("ln((word_chars + 100) / (n_words + 20))", 0.04),
    "word_variety": ("ln(n_distinct_words + 10) / ln(n_words + 10)", 0.025),
    "symbols": ("sqrt(n_symbols / (word_chars + 200))", 0.03),
    "capitals": ("sqrt(n_capitals / (word_chars + 200))", 0.04),
    "non_letters": ("sqrt(n_non_letters / (word_chars + 200))", 0.04),
    "repeats": ("sqrt(n_repeat_words / (n_words + 20))", 0.12),
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BASE_REJECT_CONDITION = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
)
_AXES = range(len(STATISTICS))
_FLOORS = [floor for _, floor in STATISTICS.values()]
_AXIS_PAIRS = list(combinations_with_replacement(_AXES, 2))
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class EstimatorConfig:
    """Settings for the per-group MCD estimator and the outlier distance threshold.

    ``support`` is the fraction of each group used for the estimate. ``prior_rows`` is the number of
    pseudo-observations at the corpus medians added to every group. They regularise small groups and have
    little effect on large ones.
    """

    support: float = 0.75
    max_distance: float = 7.0
    prior_rows: float = 4.0
    tolerance: float = 0.02
    max_steps: int = 25


def assess_quality(
    documents: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    config: EstimatorConfig = EstimatorConfig(),
) -> DataFrame:
    """Replace ``text`` with the ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or with over
    20% of their words in repeated n-grams. These are always rejected and excluded from fitting, and
    ``distance`` is null if a group contains only such texts. Nulls in ``group_cols`` are valid grouping
    values. Feature vectors are deduplicated before fitting so that duplicates cannot bias the estimates.
    """
    document_struct = struct("*").withField("text", lit("")).alias("document")
    group_key = xxhash64(
        lit(0), *group_cols, *(isnull(name) for name in group_cols)
    ).alias("group")
    features = stored(
        measure(documents.select(document_struct, group_key, "text")).selectExpr(
            "document",
            "group",
            *COUNT_COLUMNS,
            f"{_BASE_REJECT_CONDITION} AS base_failed",
            *(
                f"round({formula}, 4) AS x{axis}"
                for axis, (formula, _) in enumerate(STATISTICS.values())
            ),
        )
    )
    estimates = fit(features.where("NOT base_failed"), config)
    return join_lookup_table(features, estimates, ["group"], "left").select(
        *unpack_document_columns(
            documents, "text", *COUNT_COLUMNS, "base_failed", "distance", "kept"
        ),
        *COUNT_COLUMNS,
        "base_failed",
        _mahalanobis_distance().alias("distance"),
        (
            ~features["base_failed"] & (_mahalanobis_distance() <= config.max_distance)
        ).alias("kept"),
    )


def measure(documents: DataFrame) -> DataFrame:
    """Add count columns computed over the full ``text``, splitting words on ASCII whitespace.

    ``word_chars`` counts the characters in words, and ``n_symbols`` those in ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    repeated 5-gram.
    """
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)
    lines = F.filter(
        split(coalesce("text", lit("")), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def count_matches(pattern: str) -> Column:
        return zeroifnull(regexp_count("text", lit(pattern)))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(array_distinct(words)),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    passthrough = documents.drop(
        *COUNT_COLUMNS, "n_distinct_words", "n_capitals", "n_non_letters"
    )
    return passthrough.select(
        "*", inline(zip_with(array(words), array(lines), build_counts))
    )


def fit(vectors: DataFrame, config: EstimatorConfig) -> DataFrame:
    """Estimate ``mean``, ``precision`` and ``log_determinant`` per ``group`` from features ``x0``, ``x1``, etc.

    Each group is fitted from two initialisations, its own moments and the corpus medians, and the result
    with the smaller covariance determinant is returned.
    """
    feature_cols = [f"x{axis}" for axis in _AXES]
    with CheckpointStore() as checkpoints:
        vectors = checkpoints.store(vectors.select("group", *feature_cols).distinct())
        medians, scales = _estimate_location_and_scale(vectors, feature_cols)
        prior_rows = vectors.select(
            "group", *map(lit, [*medians, config.prior_rows, 1])
        ).distinct()
        vectors = checkpoints.store(
            vectors.selectExpr("*", "1D AS weight", "0 AS imagined").union(prior_rows)
        )

        sq_distance_to_medians = sum(
            (col(name) - median) ** 2 / (scale**2 + floor**2)
            for name, median, scale, floor in zip(
                feature_cols, medians, scales, _FLOORS
            )
        )
        initial_distances = posexplode(
            array(lit(0.0), sqrt(sq_distance_to_medians))
        ).alias("start", "distance")
        scored = vectors.select("*", initial_distances, lit(math.inf).alias("before"))
        for _ in range(config.max_steps):
            estimates = checkpoints.store(
                _concentration_step(scored, scales, config.support)
            )
            if estimates.where(
                col("before") - col("log_determinant") > config.tolerance
            ).isEmpty():
                break
            scored = join_lookup_table(vectors, estimates, ["group"])
            scored = scored.withColumns(
                {"distance": _mahalanobis_distance(), "before": col("log_determinant")}
            )
        best = F.min(struct("log_determinant", "mean", "precision")).alias("best")
        return stored(estimates.groupBy("group").agg(best).select("group", "best.*"))


def _estimate_location_and_scale(
    vectors: DataFrame, feature_cols: list[str]
) -> tuple[list[float], list[float]]:
    """Return each feature's median and a robust standard deviation estimated from the nearer quartile."""
    quartiles = vectors.agg(
        *(percentile(name, [0.25, 0.5, 0.75]) for name in feature_cols)
    ).first()
    q1s, medians, q3s = zip(*(values or [0.0] * 3 for values in quartiles))
    deviations = (
        min(median - q1, q3 - median) for q1, median, q3 in zip(q1s, medians, q3s)
    )
    return list(medians), [
        deviation / NormalDist().inv_cdf(0.75) for deviation in deviations
    ]


def _count_repeated_words(words: Column) -> Column:
    def hash_ngram(start: Column) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        entries = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        has_repeats = F.size(array_distinct(ngrams)) < F.size(ngrams)
        return when(
            has_repeats,
            _evaluate_once(
                _evaluate_once(sort_array(entries), find_duplicate_starts),
                count_covered_words,
            ),
        )

    ngrams = transform(sequence(lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram)
    return coalesce(
        when(F.size(words) > REPEAT_WINDOW, _evaluate_once(ngrams, count_repeats)),
        lit(0),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than in every lambda that references it."""
    return transform(array(value), func)[0]


def _mahalanobis_distance() -> Column:
    terms = (
        f"{1 + (i != j)} * precision[{i * len(_AXES) + j}] * (x{i} - mean[{i}]) * (x{j} - mean[{j}])"
        for i, j in _AXIS_PAIRS
    )
    return expr(f"sqrt(abs({' + '.join(terms)}))")


def _concentration_step(
    scored: DataFrame, scales: list[float], support: float
) -> DataFrame:
    """Update the estimates from the rows with the smallest ``distance`` in each ``group`` and ``start``.

    Moments are pre-aggregated into narrow distance bins before the shuffle, so a group's rows are never
    sorted or collected. Bins are then included in order of increasing distance until the support fraction
    is reached, with a fractional weight for the last one.
    """
    keys = ["group", "start", "before"]
    moments = {f"s{i}": f"x{i}" for i in _AXES}
    moments |= {
        f"s{i}_{j}": f"x{i} * x{j} + imagined * {(i == j) * scales[i] ** 2!r}D"
        for i, j in _AXIS_PAIRS
    }
    distance_bin = F.floor(log2(col("distance") + 0.1) * _BINS_PER_DOUBLING).alias(
        "ring"
    )
    sums = (expr(f"sum(weight * ({term})) AS {name}") for name, term in moments.items())
    bins = (
        scored.groupBy(*keys, distance_bin)
        .agg(F.sum("weight").alias("n"), *sums)
        .where("n > 0")
    )

    group_window = Window.partitionBy(*keys)
    remaining_weight = (
        F.sum("n").over(group_window) * support
        - F.sum("n").over(group_window.orderBy("ring"))
        + col("n")
    )
    bins = bins.withColumn(
        "taken", greatest(lit(0), least(lit(1), remaining_weight / col("n")))
    )
    averages = (
        expr(f"sum(taken * {name}) / sum(taken * n) AS {name}") for name in moments
    )
    mean = ", ".join(f"s{i}" for i in _AXES)
    covariance = ", ".join(
        f"s{min(i, j)}_{max(i, j)} - s{i} * s{j} + {(i == j) * _FLOORS[i] ** 2!r}D"
        for i, j in product(_AXES, _AXES)
    )
    inverse = _covariance_inverse_sql(f"array({covariance})", len(_AXES))
    estimates = bins.groupBy(*keys).agg(*averages)
    return estimates.selectExpr(
        *keys, f"array({mean}) AS mean", f"inline(array({inverse}))"
    )


def _covariance_inverse_sql(matrix: str, size: int) -> str:
    """Build SQL for a row-major covariance's ``precision`` and ``log_determinant``, using the sweep operator."""
    return f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', {matrix}, 'total', 0D),
            (m, k) -> named_struct(
                'cells', transform(m.cells, (cell, at) -> CASE
                    WHEN at = k * {size + 1} THEN -1 / cell
                    WHEN k IN (at DIV {size}, at % {size}) THEN cell / m.cells[k * {size + 1}]
                    ELSE cell - m.cells[at - at % {size} + k] * m.cells[k * {size} + at % {size}]
                        / m.cells[k * {size + 1}]
                END),
                'total', m.total + ln(m.cells[k * {size + 1}])),
            m -> named_struct('precision', transform(m.cells, cell -> -cell), 'log_determinant', m.total))
    """
