"""Tests for the Bloom filter language model against exact n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from matchlake.llm import jobs, language_model
from matchlake.llm.arrays import RaggedArray
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    split_words,
)

TRAINING_ROWS = [
    (n, f"{generate_text(n, 60)} The cat sat on the mat") for n in range(150)
] + EDGE_CASE_ROWS[:-1]
EVAL_ROWS = [
    (1, "the cat sat on the mat"),
    (2, "mat the on sat cat the"),
    (3, generate_text(3, 60)),
    *EDGE_CASE_ROWS,
]


def reference_add_one_scores(
    training_texts: list[str], eval_texts: list[str]
) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
        )
        for tokens in ([*split_words(text), None] for text in eval_texts)
    ]


def reference_scores(order: int, smoothing: float) -> list[float]:
    def extract_ngrams(text):
        tokens = (0, *split_words(text), 1)
        return [
            [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
            for end in range(1, len(tokens) + 1)
        ]

    counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [
        count for ngram, count in counts.items() if len(ngram) == 1 and ngram != (0,)
    ]
    quantised_counts = Counter(
        {ngram: 0.75 * 2 ** count.bit_length() - 0.5 for ngram, count in counts.items()}
    )
    denominator = sum(unigram_counts) + len(unigram_counts) + 1

    def probability(unigram, *higher_order_ngrams):
        estimate = (quantised_counts[unigram] + 1) / denominator
        for ngram in higher_order_ngrams:
            estimate = (quantised_counts[ngram] + smoothing * estimate) / (
                quantised_counts[ngram[:-1]] + smoothing
            )
        return estimate

    return [
        sum(math.log10(probability(*ngrams)) for ngrams in extract_ngrams(text)[1:])
        for _, text in EVAL_ROWS
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train(
        documents(spark, TRAINING_ROWS), order=3, shard_bytes=30_000
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = np.append(rng.zipf(2, 20_000), np.zeros(20_000, int))
    bits = language_model.build_bloom_filter(keys, counts)
    levels = language_model.read_levels(
        RaggedArray(bits, np.array([0, len(bits)])), np.zeros(40_000, int), keys
    )
    errors = levels - np.array([count.bit_length() for count in counts.tolist()])
    assert errors.min() == 0 and (errors > 0).mean() < 0.015


def test_scores_match_quantised_reference_with_and_without_broadcast(spark, model):
    df = documents(spark, EVAL_ROWS).selectExpr("*", "'old' AS score")
    actual = language_model.score(df, model, 20).collect()
    assert model.shard_count > 3 and actual[0].score > actual[1].score + 10
    assert [row.score for row in actual] == pytest.approx(
        reference_scores(3, 20), rel=0.03
    )
    assert_columns_preserved(actual)
    no_broadcast_df = language_model.score(df, model, 20, max_broadcast_bytes=0)
    assert_same_rows(no_broadcast_df, actual)


@pytest.mark.parametrize("common_words", [100, 2**22])
def test_add_one_scores_are_exact(spark, model, common_words):
    scored_df = language_model.score_unigram_baseline(
        documents(spark, EVAL_ROWS), model, common_words
    )
    expected = reference_add_one_scores(
        [text for _, text in TRAINING_ROWS], [text for _, text in EVAL_ROWS]
    )
    assert_same_rows(scored_df.select("n_tokens", "n_known", "base_score"), expected)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = language_model.train(documents(spark, []))
    scored_df = language_model.score_unigram_baseline(
        language_model.score(documents(spark, EVAL_ROWS[:1]), model), model
    )
    assert_same_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "score"),
        [(7, 0, 0.0, 0.0)],
    )


def test_scoring_job_excludes_held_out_split_from_training(spark, medium_dir):
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    training_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    actual = jobs.language_model_scores(spark, medium_dir).collect()
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(
            texts, reference_add_one_scores(training_texts, list(texts.values()))
        )
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual],
        expected,
    )
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
