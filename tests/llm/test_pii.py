"""Tests for PII detection: regex patterns, semi-CRF inference and held-out accuracy.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import jobs, pii, pii_examples, semi_crf
from matchlake.llm.arrays import RaggedArray
from matchlake.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card_number(match):
        doubled = [
            2 * digit - 9 * (digit > 4) for digit in extract_digits(match)[-2::-2]
        ]
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(match)[::-2] + doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def segmentations(num_tokens: int, num_types: int, start: int = 0):
    if start == num_tokens:
        yield []
        return
    yield from segmentations(num_tokens, num_types, start + 1)
    for end in range(start + 1, num_tokens + 1):
        for rest in segmentations(num_tokens, num_types, end):
            yield from ([(start, end, kind), *rest] for kind in range(num_types))


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(n + 500, 2).title()}: {n} {generate_text(n + 900, 9)}",
        )
        for n in range(200)
    ]
    return pii.train(pii.make_examples(documents(spark, corpus + EDGE_CASE_ROWS)))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@.+- (a0é", *"a@b.c 1.2 256 .0001 +4915 4111 1111 0000".split()]
        )
    )
)
def test_pattern_spans_match_reference(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_patterns_handle_long_character_runs():
    assert not find_pattern_spans(
        f"{'a' * 300_000} {'7' * 300_000} {'9' * 5000}.1.1.1{'@' * 99_999}"
    )


@pytest.mark.parametrize("seed", range(5))
def test_expected_counts_and_viterbi_match_brute_force(seed):
    rng, num_tokens = np.random.default_rng(seed), 5
    scores = rng.normal(0, 1.5, (num_tokens, semi_crf.MAX_TOKENS, 2))
    transitions = rng.normal(size=(2, 2))
    scores[np.arange(semi_crf.MAX_TOKENS) >= np.arange(num_tokens, 0, -1)[:, None]] = (
        -np.inf
    )
    segment_counts = np.zeros_like(scores)
    transition_counts = np.zeros((2, 2))
    path_weights = {}
    for path in segmentations(num_tokens, 2):
        segment_indices = [(start, end - start - 1, kind) for start, end, kind in path]
        transition_indices = [
            (a[2], b[2]) for a, b in zip(path, path[1:]) if a[1] == b[0]
        ]
        path_score = sum(scores[index] for index in segment_indices) + sum(
            transitions[pair] for pair in transition_indices
        )
        weight = path_weights[tuple(path)] = np.exp(path_score)
        for counts, indices in (
            (segment_counts, segment_indices),
            (transition_counts, transition_indices),
        ):
            for count_index in indices:
                counts[count_index] += weight

    actual = semi_crf.expected_counts(
        scores,
        transitions,
        RaggedArray(np.arange(num_tokens), np.array([0, num_tokens])),
    )
    assert actual[0] == pytest.approx(segment_counts / sum(path_weights.values()))
    assert actual[1] == pytest.approx(transition_counts / sum(path_weights.values()))
    candidates = [
        (position, position + offset + 1, kind, scores[position, offset, kind])
        for position, offset, kind in np.argwhere(scores > -99)
    ]
    assert tuple(
        semi_crf.viterbi_decode(candidates, transitions, np.arange(num_tokens))
    ) == max(path_weights, key=path_weights.get)


def test_held_out_accuracy(model):
    passages, ground_truth = zip(
        *pii_examples.generate_synthetic_examples(
            [generate_text(n, 20) for n in range(3000, 3200)], 600, seed=1
        )
    )
    predictions = pii.find_spans(pa.array(passages), model).to_pylist()
    is_correct = [
        [tuple(span.values())[:3] for span in spans] == expected
        for spans, expected in zip(predictions, ground_truth)
    ]
    assert np.mean(is_correct) >= 0.93


@pytest.mark.parametrize(
    "text, kind, value",
    [
        ("we asked Dr. Okonkwo about it", "name", "Okonkwo"),
        ("a letter from Julia Brandvold arrived", "name", "Julia Brandvold"),
        ("they moved to 48 Larkspur Road last week", "address", "48 Larkspur Road"),
        ("ring (212) 555-0147 after nine", "phone", "(212) 555-0147"),
        (
            "write to kestrel [at] example [dot] com today",
            "email",
            "kestrel [at] example [dot] com",
        ),
        ("was born on 14 March 1982 in town", "birth_date", "14 March 1982"),
        ("then set password=f3a9c1d27be04455 there", "secret", "f3a9c1d27be04455"),
    ],
)
def test_model_detects_pii_missed_by_patterns(model, text, kind, value):
    [spans] = pii.find_spans(pa.array([text]), model).to_pylist()
    assert [(span["kind"], text[span["start"] : span["end"]]) for span in spans] == [
        (kind, value)
    ]


def test_find_handles_edge_cases_and_uses_code_point_offsets(spark, model):
    text = f"\U0001f600 é\n{generate_text(5, 50_000)}\n\nmail 10.0.0.1@example.org or +1 (555) 010-9999"
    result_rows = pii.find(
        documents(spark, [(1, text), *EDGE_CASE_ROWS]).selectExpr("*", "0 AS spans"),
        model,
    ).collect()
    assert [span[:3] for span in result_rows[0].spans] == reference_spans(text) and len(
        result_rows[0].spans
    ) == 3
    assert [row.spans for row in result_rows[1:]] == [[]] * len(EDGE_CASE_ROWS)
    assert_columns_preserved(result_rows)


def test_job_preserves_pattern_spans_and_finds_none_in_clean_text(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in jobs.personal_data_spans(spark, small_dir).collect():
        expected = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in pii.PATTERN_KINDS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]|AKIA", texts[row.doc_id])
