"""Test text statistics against naive counts, and the robust estimator against reference concentration steps."""

import re
from collections import Counter

import numpy as np
import pytest

from matchlake.llm import jobs, quality
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    split_words,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e f",
        "a b c d e A b c d e",
        "x\n \n \nx\nx \n<$>",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    stats_df = quality.measure(documents(spark, rows))
    expected = [(n, *reference_counts(text)) for n, text in rows]
    assert_same_rows(stats_df.select("doc_id", *quality.COUNT_COLUMNS), expected)
    assert (
        "Python" not in get_physical_plan(stats_df)
        and get_physical_plan(stats_df).count("regexp_extract_all(coalesce") == 1
    )


def test_estimator_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    num_features = len(quality.STATISTICS)
    points = rng.normal(size=(1000, num_features)) @ rng.normal(
        size=(num_features, num_features)
    )
    points[:200] += 40
    variance_floors = np.diag([floor**2 for _, floor in quality.STATISTICS.values()])
    support = points[200:]
    for _ in range(30):
        centered = points - support.mean(axis=0)
        covariance = np.cov(support.T, bias=True) + variance_floors
        support = points[
            (centered @ np.linalg.inv(covariance) * centered)
            .sum(axis=1)
            .argsort()[:750]
        ]

    df = spark.createDataFrame(
        points.tolist(), [f"x{axis}" for axis in range(num_features)]
    )
    df = df.selectExpr("*", "0 AS group")
    [estimate] = quality.fit(df, quality.EstimatorConfig(prior_rows=0)).collect()
    assert estimate.mean == pytest.approx(support.mean(axis=0), abs=0.25)
    assert estimate.log_determinant == pytest.approx(
        np.linalg.slogdet(covariance)[1], abs=0.05
    )
    precision = np.reshape(estimate.precision, (num_features, num_features))
    assert np.linalg.eigvals(precision @ covariance) == pytest.approx(1, abs=0.25)


def test_outliers_are_detected_per_group(spark, nothing_is_small):
    inliers = [(n, generate_text(n, 100 + n), "en", "blog") for n in range(60)]
    inliers += [
        (100 + n, generate_text(n, 100 + n).upper(), "en", None) for n in range(60)
    ]
    outliers = [
        (200, generate_text(0, 150).upper(), "en", "blog"),
        (201, generate_text(0, 150), "en", None),
    ]
    outliers += [
        (300 + n, generate_text(1, 150).replace(" ", "$$ "), "en", "blog")
        for n in range(100)
    ]
    edge_cases = [(*row, None, None) for row in EDGE_CASE_ROWS]
    rows = inliers + outliers + edge_cases
    df = documents(spark, rows, ", lang string, source string").selectExpr(
        "*", "0 AS kept"
    )
    assessed_rows = quality.assess_quality(df).collect()
    expected = [
        (n, n not in range(200, 400) and len(split_words(text)) >= 10)
        for n, text, *_ in rows
    ]
    assert_same_rows([(row.doc_id, row.kept) for row in assessed_rows], expected)
    assert_columns_preserved(assessed_rows)


def test_quality_verdicts_match_corpus_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts_pdf = (
        jobs.quality_verdicts(spark, medium_dir).join(labels_df, "doc_id").toPandas()
    )
    assert not verdicts_pdf.kept[verdicts_pdf.base_failed].any()
    pass_rate_by_label = (
        verdicts_pdf[~verdicts_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.1
