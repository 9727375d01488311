"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import re
from itertools import combinations, permutations

import duckdb
import pytest
import xxhash
from pyspark.sql.functions import levenshtein

from matchlake.llm import frames, line_dedup
from matchlake.llm.line_dedup import SimilarityConfig, deduplicate_lines
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    reference_components,
    documents,
    mutate_text,
    generate_text,
)


def reference_blocking_keys(line: str, config: SimilarityConfig) -> set[tuple]:
    blocking_keys = set()
    for length in (len(line), int(len(line) / config.similarity + 0.5)):
        ngram_size = max(1, min(length.bit_length() - 1, config.longest_gram))
        padded = "^" * (ngram_size - 1) + line + "^" * (ngram_size - 1)
        ngrams = (
            padded[i : i + ngram_size].encode("utf-16-be")
            for i in range(len(line) + ngram_size - 1)
        )
        hashes = [xxhash.xxh64_intdigest(ngram, 42) >> 33 for ngram in ngrams]
        for block in range(config.blocks):
            multipliers = (
                xxhash.xxh32_intdigest(b"", (block + offset) % 72) | 1
                for offset in (0, 1, 3)
            )
            minhashes = (
                min(value * multiplier % 2**32 for value in hashes) % 1024
                for multiplier in multipliers
            )
            bits = sum(minhash << 10 * i for i, minhash in enumerate(minhashes))
            blocking_keys.add((ngram_size, block, bits % 2**config.block_bits))
    return blocking_keys


def reference_dedup(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    """Deduplicate lines, comparing all pairs for the default config and pairs sharing a blocking key otherwise."""

    def normalise(line: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", line.lower()))

    def is_similar(left: str, right: str) -> bool:
        max_distance = (1 - config.similarity) * max(len(left), len(right)) + 1e-9
        if abs(len(left) - len(right)) > max_distance:
            return False
        # DuckDB's levenshtein counts bytes, so replace the only non-ASCII letter in the generated text.
        pair = [line.replace("é", "E") for line in (left, right)]
        [distance] = duckdb.execute("SELECT levenshtein(?, ?)", pair).fetchone()
        return distance <= max_distance

    lines = {
        normalise(line) for _, text in rows for line in (text or "").split("\n")
    } - {""}
    candidates = combinations(lines, 2)
    if config != SimilarityConfig():
        blocking_keys = {line: reference_blocking_keys(line, config) for line in lines}
        candidates = (
            pair
            for pair in candidates
            if blocking_keys[pair[0]] & blocking_keys[pair[1]]
        )
    components = reference_components(
        lines, (pair for pair in candidates if is_similar(*pair))
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        retained_lines = []
        for line in (text or "").split("\n"):
            if normalise(line) not in seen:
                retained_lines.append(line)
                seen |= components.get(normalise(line), set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            (text or "").count("\n") + 1 - len(retained_lines),
        )
    return [results[row] for row in rows]


def test_keeps_first_occurrence_verbatim(spark):
    rows = [
        (2, "Accept all cookies!\nSecond\n\n---\nsecond"),
        (1, "First\n accept  ALL cookies.\n\n---"),
        (3, "FIRST"),
    ]
    actual = collect_rows(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text", "n_removed_lines"
    )
    assert sorted(actual) == [(1, rows[1][1], 0), (2, "Second\n\n---", 2), (3, "", 1)]


@pytest.mark.parametrize(
    "likeness, odd_rows",
    [
        (SimilarityConfig(), EDGE_CASE_ROWS),
        (SimilarityConfig(similarity=0.93, blocks=2, block_bits=4), []),
    ],
    ids=["usual", "crowded buckets"],
)
def test_deduplication_matches_brute_force(spark, nothing_is_small, likeness, odd_rows):
    lines = [mutate_text(generate_text(100 + n % 4, 50), n, n % 5) for n in range(80)]
    rows = [
        (n, "\n".join([lines[n], generate_text(200 + n, 8), lines[-n]]))
        for n in range(40)
    ] + odd_rows
    actual = deduplicate_lines(documents(spark, rows), likeness).collect()
    expected = reference_dedup(rows, likeness)
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines) for row in actual], expected
    )
    assert sum(row.n_removed_lines for row in actual) > len(lines) - len(set(lines)) + 5
    assert_columns_preserved(actual)


def test_detects_near_duplicates_across_line_lengths(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_ENTRIES_PER_PASS", 5000)
    lines = [
        "house",
        "mouse",
        "read more",
        "read mare",
        "contact our team",
        "contact our te",
    ]
    for n, (num_words, num_edits) in enumerate(
        [(5, 1), (10, 1), (20, 1), (20, 4), (50, 10), (100, 20)] * 6
    ):
        lines += [
            generate_text(300 + n, num_words),
            mutate_text(generate_text(300 + n, num_words), n, num_edits),
        ]
    lines += [mutate_text(generate_text(400, 15), n, 1) for n in range(40)]
    rows = list(enumerate(lines))
    actual = collect_rows(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text", "n_removed_lines"
    )
    assert_same_rows(actual, reference_dedup(rows, SimilarityConfig()))
    assert sum(num_removed for *_, num_removed in actual) > 60


def test_lines_without_candidates_are_not_checkpointed_or_joined(
    spark, nothing_is_small, monkeypatch
):
    original_join = frames.skew_safe_join
    original_store = frames.CheckpointStore.store
    joined_counts = []
    stored_counts = []

    def spy_join(df, lookup_df, keys, how):
        if "bucket" in keys:
            joined_counts.append(df.count())
        return original_join(df, lookup_df, keys, how)

    def spy_store(checkpoints, df):
        stored_df = original_store(checkpoints, df)
        if "words" in stored_df.columns:
            stored_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(frames, "skew_safe_join", spy_join)
    monkeypatch.setattr(frames.CheckpointStore, "store", spy_store)
    lines = [xxhash.xxh128_hexdigest(str(n).encode()) for n in range(300)]
    rows = list(enumerate([*lines, f"{lines[0]}s"]))
    changed_df = deduplicate_lines(documents(spark, rows)).where("n_removed_lines > 0")
    assert collect_rows(changed_df, "doc_id", "text") == [(300, "")]
    assert sum(joined_counts) < 5 * len(lines) and sum(stored_counts) < len(lines) / 10


def test_batched_ngram_signatures_match_reference(spark):
    texts = [generate_text(500, 20)[:length] for length in range(1, 25)]
    config = SimilarityConfig()
    lines_df = spark.createDataFrame(enumerate(texts), "line LONG, words STRING")
    signatures_df = line_dedup.compute_signatures(lines_df, config)
    assert "min(least(" in get_physical_plan(signatures_df)
    expected = [
        (line_id, (ngram_size * config.blocks + block) << 32 | bits)
        for line_id, text in enumerate(texts)
        for ngram_size, block, bits in reference_blocking_keys(text, config)
    ]
    entries_df = line_dedup._entries(signatures_df, range(config.blocks), config)
    assert_same_rows(entries_df.select("line", "bucket"), expected)


def test_buckets_are_not_recomputed_for_each_join_side(spark, monkeypatch):
    original_across_groups = line_dedup._across_groups
    plans = []

    def spy_across_groups(members_df):
        plans.append(get_physical_plan(original_across_groups(members_df)))
        return original_across_groups(members_df)

    monkeypatch.setattr(line_dedup, "_across_groups", spy_across_groups)
    rows = [(1, generate_text(600, 30)), (2, mutate_text(generate_text(600, 30), 1, 1))]
    assert sorted(
        collect_rows(deduplicate_lines(documents(spark, rows)), "doc_id", "text")
    ) == [rows[0], (2, "")]
    assert plans and not any("Generate" in plan for plan in plans)


def test_few_large_buckets_are_linked_in_one_pass_despite_multi_pass_counting(
    spark, monkeypatch
):
    original_spokes = line_dedup._spokes
    edge_counts = []

    def spy_spokes(*args):
        edges_df = original_spokes(*args)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(line_dedup, "_spokes", spy_spokes)
    monkeypatch.setattr(line_dedup, "_ENTRIES_PER_PASS", 1500)
    rows = [(n, mutate_text(generate_text(700, 60), n, 1)) for n in range(40)]
    unchanged_df = deduplicate_lines(documents(spark, rows)).where(
        "n_removed_lines = 0"
    )
    assert collect_rows(unchanged_df, "doc_id", "text") == rows[:1]
    assert (
        len(edge_counts) == 1 and edge_counts[0] >= len({text for _, text in rows}) - 1
    )


def test_character_histograms_give_nontrivial_edit_distance_lower_bound(spark):
    lines = ["aaaa", "bbbbbb", "ab ba", "é1 一二", "一二三 \U00020000", "12 34"]
    lines += [mutate_text(generate_text(1000 + n % 2, 12), n, n % 5) for n in range(20)]
    texts_df = spark.createDataFrame(
        permutations(lines, 2), "words STRING, other_words STRING"
    )
    pairs_df = texts_df.withColumns(
        dict(
            zip(
                ("tally", "other_tally"), map(line_dedup._character_histogram, texts_df)
            )
        )
    )
    actual = pairs_df.select(
        *texts_df.columns,
        line_dedup._edit_distance_lower_bound(),
        levenshtein(*texts_df.columns),
    ).collect()
    assert all(0 <= lower_bound <= distance for *_, lower_bound, distance in actual)
    assert {
        lower_bound
        for left, right, lower_bound, _ in actual
        if {left, right} == {"aaaa", "bbbbbb"}
    } == {6}


def test_clusters_lines_sharing_a_passage_without_enumerating_all_pairs(
    spark, monkeypatch
):
    original_verified = line_dedup._verified
    pair_counts = []

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    monkeypatch.setattr(line_dedup, "_CHARACTERS_PER_STRIPE", 6000, raising=False)
    rows = [
        (
            n,
            f"{generate_text(800 + n, 4 + n % 12)} {generate_text(799, 50)} {generate_text(900 + n, 9)}",
        )
        for n in range(90)
    ]
    actual = collect_rows(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text", "n_removed_lines"
    )
    assert_same_rows(actual, reference_dedup(rows, SimilarityConfig()))
    assert 0 < sum(num_removed for *_, num_removed in actual) < len(rows) - 1
    assert sum(pair_counts) < 10 * len(rows)
