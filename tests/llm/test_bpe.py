"""Tests for BPE encoding with chunk caching, using the tokenizers library as the reference."""

import os
from hashlib import sha256
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import bpe, jobs
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'sa7.\xa0\x85\x1c 一é\U0001f600",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=30).map(
            "".join
        ),
        max_size=6,
    )
)
def test_cached_encoding_matches_tokenizer_for_any_chunk_boundaries(
    vocabulary, tokenizer, chunk_texts
):
    chunks = [text.encode() for text in chunk_texts]
    cached_ids = [
        vocabulary.encode(chunk).astype(vocabulary.id_type).tobytes()
        for chunk in chunks
    ]
    offsets = accumulate(map(len, chunks), initial=0)
    ids, reused_bytes = bpe.encode_with_cache(
        vocabulary, b"".join(chunks), zip(offsets, cached_ids)
    )
    assert (
        ids.tolist()
        == tokenizer.encode("".join(chunk_texts), add_special_tokens=False).ids
    )
    assert reused_bytes == sum(map(len, chunks))


def test_ignores_mismatched_cache_entry(vocabulary):
    mismatched_ids = vocabulary.encode(b"other").astype(vocabulary.id_type).tobytes()
    ids, reused_bytes = bpe.encode_with_cache(
        vocabulary, b"some text", [(0, mismatched_ids)]
    )
    assert (vocabulary.bytes_of(ids), reused_bytes) == (b"some text", 0)


@pytest.mark.parametrize("ending", ["", "x", "\nx y", "<|endoftext|> z"])
def test_encodes_long_whitespace_runs(vocabulary, tokenizer, ending):
    text = "a" + " \n" * 550_000 + ending
    assert (
        vocabulary.encode(text.encode()).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_chunk_boundaries_are_shift_invariant():
    passage = generate_text(0, 2000).encode()
    prefix = generate_text(1, 77).encode()
    boundaries = bpe.find_chunk_boundaries([passage, b"", prefix + passage], 128)
    standalone = set(boundaries[0])
    embedded = set(boundaries[2] - len(prefix))
    assert len(standalone) > 20 and not len(boundaries[1])
    assert {offset for offset in standalone if offset > 64} == {
        offset for offset in embedded if offset > 64
    }


def test_encoding_is_exact_and_reuses_shared_passages(
    spark, vocabulary, tokenizer, nothing_is_small
):
    passage = generate_text(0, 500) + "一二三" * 200
    rows = [
        (n, generate_text(n + 10, n * 7) + passage + generate_text(n + 20, 9))
        for n in range(4)
    ] + EDGE_CASE_ROWS
    encoded_df = bpe.encode(
        documents(spark, rows).selectExpr("*", "0 AS ids"), vocabulary, chunk_bytes=64
    )
    actual = bpe.decode(encoded_df, vocabulary).collect()
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids, row.text) for row in actual], expected)
    assert_columns_preserved(actual)
    assert all(row.reused_bytes > 2000 for row in actual if row.doc_id in range(4))


def test_decode_handles_invalid_and_null_ids(spark, vocabulary, tokenizer):
    id_lists = [[127], [64, 158, 222, 50256, 99_999], [], None, [None, -1, 64]]
    decoded_df = bpe.decode(
        spark.createDataFrame(zip(id_lists), "ids array<int>"), vocabulary
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists[:3]
    ] + ["", "a"]
    assert [row.text for row in decoded_df.collect()] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_digests_job_matches_reference(spark, small_dir, tokenizer):
    expected = []
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(
        jobs.token_digests(spark, small_dir).drop("reused_bytes"), expected
    )
