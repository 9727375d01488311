"""Tests for temperature-based source mixing: exponent search, token budgets and output order."""

import math
from collections import Counter

import pytest

from matchlake.llm.mixing import MixtureConfig, find_exponent, mix_sources
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    split_words,
)

SIZES = {100_000: 1, 5_000: 2, 100: 3}


def weights(exponent: float) -> list[float]:
    powers = [size**exponent for size in Counter(SIZES).elements()]
    return [power / sum(powers) for power in powers]


def test_exponent_achieves_target_entropy():
    source_weights = weights(
        find_exponent(SIZES, MixtureConfig(entropy=0.8, max_epochs=1e6))
    )
    assert -sum(
        weight * math.log(weight) for weight in source_weights
    ) == pytest.approx(0.8 * math.log(6))
    assert (
        find_exponent(SIZES, MixtureConfig(entropy=0.1))
        == find_exponent({7: 1}, MixtureConfig())
        == 1
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    source_weights = weights(
        find_exponent(SIZES, MixtureConfig(entropy=1, max_epochs=3, budget=50_000))
    )
    assert source_weights[-1] * 50_000 / 100 == pytest.approx(3)
    with pytest.raises(ValueError, match="epochs"):
        find_exponent(SIZES, MixtureConfig(max_epochs=2, budget=10**6))


def test_each_source_meets_its_token_budget(spark, nothing_is_small):
    sources = ["big"] * 600 + ["mid"] * 90 + [None] * 30
    rows = [
        (n, generate_text(n, 10 + n % 21), source) for n, source in enumerate(sources)
    ]
    df = documents(spark, rows, ", source string")
    config = MixtureConfig(entropy=0.9, budget=12_000)
    mixed_df = mix_sources(df, config)
    actual = mixed_df.collect()
    assert_columns_preserved(actual)
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)

    sizes = {
        name: sum(len(split_words(text)) for _, text, source in rows if source == name)
        for name in sources
    }
    exponent = find_exponent(Counter(sizes.values()), config)
    for source, size in sizes.items():
        budget = (
            12_000
            * size**exponent
            / sum(source_size**exponent for source_size in sizes.values())
        )
        sampled_rows = [row for row in actual if row.source == source]
        assert abs(sum(row.n_tokens for row in sampled_rows) - budget) <= 15
        sample_counts = Counter(row.doc_id for row in sampled_rows)
        assert {
            sample_counts[doc_id] - int(budget / size)
            for doc_id, _, name in rows
            if name == source
        } == {0, 1}
        assert all(
            0 <= row.position < 1 and row.epoch < sample_counts[row.doc_id]
            for row in sampled_rows
        )
        assert sum(
            row.n_tokens for row in sampled_rows if row.position < 0.5
        ) == pytest.approx(budget / 2, rel=0.25)
    assert_same_rows(mix_sources(df.repartition(5), config), actual)


def test_full_epochs_repeat_every_edge_case_row(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    df = documents(spark, [*rows, (1, "", "no words")], ", source string")
    df = df.selectExpr("*", "'old' AS epoch")
    mixed_df = mix_sources(
        df, MixtureConfig(budget=2 * sum(len(split_words(row[1])) for row in rows))
    )
    expected = [(*row, epoch) for row in rows for epoch in (0, 1)]
    assert_same_rows(mixed_df.select("doc_id", "text", "source", "epoch"), expected)
