"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import jaccard, jobs
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    reference_components,
    documents,
    mutate_text,
    generate_text,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def reference_similarity_join(
    rows: list[tuple], threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    components = reference_components(range(len(rows)), edges)
    component_ids = {
        i: min({rows[j][0] for j in components[i]} - {None}, default=None)
        for i in components
    }
    return [
        (row[0], len(shingles[i]), component_ids[i], sum(i in edge for edge in edges))
        for i, row in enumerate(rows)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-duplicate clusters, a transitive chain, texts sharing a passage, and borderline pairs."""
    texts = [
        mutate_text(generate_text(n % 3, 40 + 60 * (n % 3)), n, n % 7)
        for n in range(150)
    ]
    chain_words = generate_text(10, 260).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)]
    texts += [f"{generate_text(11, 60)} {generate_text(100 + n, n)}" for n in range(30)]
    texts += [generate_text(12, length) for length in (24, 20)] + [
        generate_text(13, length) for length in (25, 20)
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_probed_and_derived_overlaps_are_exact(threshold, monkeypatch):
    shingles = jaccard.shingle_sets(
        pa.array(sorted(text for _, text in make_near_duplicate_rows())), 3
    )
    index = jaccard.SkipIndex(shingles.sizes, shingles)
    probe_calls = []
    original_probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: probe_calls.append(1) or original_probe(*args)
    )
    reference_sets = [set(shingles[i].tolist()) for i in range(len(shingles))]
    for query, (candidates, overlaps) in zip(
        reference_sets, index.overlaps(shingles.sizes, shingles, threshold), strict=True
    ):
        expected = np.array([len(query & other) for other in reference_sets])
        assert list(overlaps) == list(expected[candidates])
        assert set(
            np.flatnonzero(
                expected / (len(query) + shingles.sizes - expected) >= threshold
            )
        ) <= set(candidates)
    assert len(probe_calls) < len(shingles) - 15


@pytest.mark.parametrize(
    "threshold, width, block", [("0.8", 5, 900), ("0.55", 2, 100_000)]
)
def test_clusters_and_edge_counts_match_brute_force(
    spark, nothing_is_small, threshold, width, block
):
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    df = documents(spark, rows).selectExpr("*", "'old' AS component_id")
    actual = jaccard.cluster_near_duplicates(
        df, float(threshold), width, block
    ).collect()
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in actual],
        reference_similarity_join(rows, threshold, width),
    )
    assert_columns_preserved(actual)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (4, "other"),
        (5, None),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, [*rows, (6, ""), (7, "")])
    )
    assert sorted(collect_rows(deduplicated_df, "doc_id")) == [
        (2,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_near_duplicate_classes_job_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    assert_same_rows(
        jobs.near_duplicate_classes(spark, small_dir), reference_similarity_join(rows)
    )
