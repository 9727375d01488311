"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

A count c is quantised to the level 1 + floor(log2 c), and the n-gram is inserted once for every level up
to that one. A lookup probes successive levels until the first miss, so it may overestimate the level but
never underestimates it (Talbot and Osborne, 2007). The n-grams themselves are not stored, and none are
pruned: the filter grows with the corpus by about two bytes per distinct n-gram.

Tokens are ASCII-lowercased words plus one end-of-text token per text, and are identified by their hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    length,
    lit,
    log10,
    octet_length,
    pmod,
    struct,
)

from matchlake.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    find_sorted_indices,
    mix64,
    hash_words,
)
from matchlake.llm.frames import (
    CheckpointStore,
    join_lookup_table,
    map_text_batches,
    stored,
    batched_text_udf,
    text_key,
    unpack_document_columns,
    cogroup_blocks,
    sanitize_text,
)
from matchlake.operators.joins import skew_safe_join

MAX_ORDER = 8
BITS_PER_ENTRY = 12
BITS_PER_PROBE = 5
MAX_BROADCAST_BYTES = 256 * 2**20
SHARD_TEXT_BYTES = 8 * 2**20
COMMON_WORDS = 2**22
_START, _END = mix64(np.array([1, 2], np.uint64))


@dataclass(frozen=True)
class BloomModel:
    """A trained Bloom filter language model.

    ``shards`` has one row per key range, with that range's filter in ``bits`` and its exact unigram counts
    in ``words``. ``tokens`` and ``vocabulary`` are the total and distinct training token counts.
    """

    shards: DataFrame
    shard_count: int
    filter_bytes: int
    order: int
    tokens: int
    vocabulary: int


def train(
    documents: DataFrame, order: int = 2, shard_bytes: int = SHARD_TEXT_BYTES
) -> BloomModel:
    """Count all n-grams of up to ``order`` tokens in ``text`` and build a sharded Bloom filter.

    A null or empty text counts as a single end-of-text token. A model trained on no documents scores every text 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    texts = documents.select(sanitize_text().alias("text"))
    shard_count = _total_text_bytes(texts) * order // shard_bytes + 1

    def count_batch_ngrams(batch: pa.RecordBatch) -> list:
        keys, counts = _count_ngrams(batch["text"], order)
        shard_ids, offsets = _shard_boundaries(keys, shard_count)
        return [
            shard_ids,
            _to_bytes(keys, offsets),
            _to_bytes(counts.astype(np.uint32), offsets),
        ]

    partial_counts = map_text_batches(
        texts, count_batch_ngrams, "shard int, keys binary, counts binary"
    )
    schema = "shard int, bits binary, words array<struct<word: long, count: long>>"
    shards = stored(partial_counts.groupBy("shard").applyInArrow(_build_shard, schema))
    size_exprs = (
        "length(bits)",
        "aggregate(words.count, 0L, (total, more) -> total + more)",
        "size(words)",
    )
    totals = shards.selectExpr(*(f"zeroifnull(sum({expr}))" for expr in size_exprs))
    filter_bytes, token_count, vocab_size = totals.first()
    return BloomModel(shards, shard_count, filter_bytes, order, token_count, vocab_size)


def score(
    documents: DataFrame,
    model: BloomModel,
    smoothing: float = 300.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, the log10 probability of the whole ``text`` including its end-of-text token.

    Each n-gram estimate uses Dirichlet smoothing, with the next lower order as the prior and ``smoothing``
    as the pseudo-count. Unigrams use add-one smoothing. The filter is broadcast if it fits in
    ``max_broadcast_bytes``. Otherwise the lookup keys are shuffled to the shards, giving the same scores.
    """
    order = model.order
    shard_count = model.shard_count
    unigram_denominator = model.tokens + model.vocabulary + 1

    def score_texts(
        texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        return pa.array(
            _log_probabilities(
                texts, order, unigram_denominator, smoothing, lookup_levels
            )
        )

    if model.filter_bytes > max_broadcast_bytes:
        return _join_results(
            documents, _score_by_shuffle(documents, model, score_texts)
        )

    shard_sizes = dict(model.shards.select("shard", length("bits")).collect())
    offsets = sizes_to_offsets(
        [shard_sizes.get(shard_id, 8) // 8 for shard_id in range(shard_count)]
    )
    bits = np.zeros(offsets[-1], np.uint64)
    for shard_id, packed in model.shards.select("shard", "bits").toLocalIterator():
        bits[offsets[shard_id] : offsets[shard_id + 1]] = np.frombuffer(
            packed, np.uint64
        )
    broadcast_bits = documents.sparkSession.sparkContext.broadcast(bits)

    def lookup_broadcast_levels(keys: np.ndarray) -> np.ndarray:
        return read_levels(
            RaggedArray(broadcast_bits.value, offsets),
            _assign_shards(keys, shard_count),
            keys,
        )

    score_udf = batched_text_udf(
        lambda texts: score_texts(texts, lookup_broadcast_levels), "double"
    )
    return documents.withColumn("score", score_udf(sanitize_text()))


def score_unigram_baseline(
    documents: DataFrame, model: BloomModel, max_broadcast_words: int = COMMON_WORDS
) -> DataFrame:
    """Add a baseline for ``score`` from exact unigram counts: ``n_tokens``, ``n_known`` and ``base_score``.

    ``base_score`` is the log10 probability under add-one smoothing, and ``n_known`` counts the tokens seen in
    training. Words with a relative frequency of at least ``1 / max_broadcast_words`` are broadcast, which
    caps the broadcast at ``max_broadcast_words`` entries. Rarer words are looked up with a join.
    """
    word_counts = model.shards.select(inline("words"))
    common_words = word_counts.where(
        col("count") >= model.tokens / max_broadcast_words
    ).toArrow()
    word_hashes = np.asarray(common_words["word"]).view(np.uint64)
    sorted_lookup = (
        np.sort(word_hashes),
        np.asarray(common_words["count"])[word_hashes.argsort()],
    )
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(sorted_lookup)

    def score_common_words(batch: pa.RecordBatch) -> list:
        tokens, [(keys, _)] = _hash_ngrams(batch["text"], 1)
        tokens = RaggedArray(keys, tokens.offsets).where(tokens.values != _START)
        unique_keys, inverse = np.unique(tokens.values, return_inverse=True)
        counts = np.append(broadcast_lookup.value[1], 0)[
            find_sorted_indices(broadcast_lookup.value[0], unique_keys)
        ][inverse]
        n_known = tokens.sums(counts > 0)
        log_count_sums = tokens.sums(np.log10(counts + 1))
        return [
            batch["text_key"],
            tokens.sizes,
            n_known,
            log_count_sums,
            tokens.where(counts == 0).to_arrow(),
        ]

    with CheckpointStore() as checkpoints:
        schema = "text_key long, n_tokens long, known long, evidence double, rare array<long>"
        common_scores = checkpoints.store(
            map_text_batches(
                _select_keyed_texts(documents), score_common_words, schema
            ).dropDuplicates(["text_key"])
        )
        rare_scores = (
            skew_safe_join(
                common_scores.select("text_key", explode("rare").alias("word")),
                word_counts,
                ["word"],
            )
            .groupBy("text_key")
            .agg(
                count("*").alias("more_known"),
                F.sum(log10(col("count") + 1)).alias("more_evidence"),
            )
        )
        log_denominator = math.log10(model.tokens + model.vocabulary + 1)
        results = common_scores.join(rare_scores, "text_key", "left").selectExpr(
            "text_key",
            "n_tokens",
            "known + zeroifnull(more_known) AS n_known",
            f"evidence + zeroifnull(more_evidence) - n_tokens * {log_denominator!r}D AS base_score",
        )
        return _join_results(documents, stored(results))


def build_bloom_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, inserting each key at every level up to its quantised count."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        word_indices, masks = _compute_probes(keys[levels >= level], level, len(bits))
        np.bitwise_or.at(bits, word_indices, masks)
    return bits


def read_levels(
    filters: RaggedArray, shard_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the number of consecutive levels at which each key is present in its shard's filter."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    starts = filters.offsets[shard_ids]
    sizes = filters.sizes[shard_ids]
    for level in range(1, 64):
        word_indices, masks = _compute_probes(
            keys[active_indices], level, sizes[active_indices]
        )
        active_indices = active_indices[
            filters.values[starts[active_indices] + word_indices] & masks == masks
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _compute_probes(
    keys: np.ndarray, level: int, filter_sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask at ``level``. One 64-bit word per probe means one cache miss."""
    hashes = mix64(keys * GOLDEN_RATIO_64 + level)
    masks = np.zeros_like(hashes)
    for bit in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return (hashes >> 32).view(np.int64) * filter_sizes >> 32, masks


def _hash_ngrams(
    texts: pa.Array, order: int
) -> tuple[RaggedArray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each text's tokens with a start token prepended, and the n-gram keys and end indices for each length.

    The lowest three bits of a key encode the n-gram length.
    """
    words = hash_words(texts)
    boundaries = np.column_stack([words.offsets[:-1], words.offsets[1:]]).ravel()
    padded = np.insert(words.values, boundaries, np.tile([_START, _END], len(words)))
    tokens = RaggedArray(padded, sizes_to_offsets(words.sizes + 2))
    hashes = tokens.values
    positions = tokens.positions
    ngrams = []
    for context_length in range(order):
        ends = np.flatnonzero(positions >= context_length)
        ngrams.append((hashes[ends] >> 3 << 3 | context_length, ends))
        hashes = np.roll(hashes, 1) * GOLDEN_RATIO_64 + tokens.values
    return tokens, ngrams


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        np.concatenate([keys for keys, _ in _hash_ngrams(texts, order)[1]]),
        return_counts=True,
    )


def _log_probabilities(
    texts: pa.Array,
    order: int,
    unigram_denominator: int,
    smoothing: float,
    lookup_levels: Callable,
) -> np.ndarray:
    tokens, ngrams = _hash_ngrams(texts, order)
    unique_keys, inverse = np.unique(
        np.concatenate([keys for keys, _ in ngrams]), return_inverse=True
    )
    # Dequantise each level to the midpoint of its count range.
    midpoints = np.maximum(0, 0.75 * 2.0 ** np.arange(64) - 0.5) * (np.arange(64) > 0)
    estimates = RaggedArray(
        midpoints[lookup_levels(unique_keys)][inverse],
        sizes_to_offsets([len(keys) for keys, _ in ngrams]),
    )
    suffix_counts = estimates[0]
    probabilities = np.minimum(1, (suffix_counts + 1) / unigram_denominator)
    for context_length, (_, ends) in enumerate(ngrams[1:], 1):
        counts = np.zeros(len(suffix_counts))
        context_counts = np.roll(suffix_counts, 1)
        # An n-gram cannot be more frequent than its context or suffix, so capping corrects many false positives.
        counts[ends] = np.minimum(
            estimates[context_length], np.minimum(suffix_counts, context_counts)[ends]
        )
        probabilities = (counts + smoothing * probabilities) / (
            context_counts + smoothing
        )
        suffix_counts = counts
    return tokens.sums(np.log10(probabilities) * (tokens.values != _START))


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        keys, inverse = np.unique(
            np.append(keys, _from_bytes(batch["keys"], np.uint64)), return_inverse=True
        )
        counts = np.append(counts, _from_bytes(batch["counts"], np.uint32))
        counts = np.bincount(inverse, counts).astype(np.int64)
    is_unigram = (keys & 7 == 0) & (keys != _START >> 3 << 3)
    word_counts = pa.StructArray.from_arrays(
        [keys[is_unigram].view(np.int64), counts[is_unigram]], ["word", "count"]
    )
    bits = build_bloom_filter(keys, counts).tobytes()
    columns = (
        pa.array([key[0]]),
        pa.array([bits]),
        pa.ListArray.from_arrays([0, len(word_counts)], word_counts),
    )
    yield pa.record_batch(list(columns), ["shard", "bits", "words"])


def _score_by_shuffle(
    documents: DataFrame, model: BloomModel, score_texts: Callable
) -> DataFrame:
    """Compute the ``score`` of each ``text_key`` without broadcasting the filter.

    Texts are hashed into buckets. Each bucket's n-gram keys are shuffled to the shards, which return their levels.
    """
    order = model.order
    shard_count = model.shard_count

    def build_requests(bucket: pa.Table) -> pa.Table:
        keys, _ = _count_ngrams(bucket["text"].combine_chunks(), order)
        shard_ids, offsets = _shard_boundaries(keys, shard_count)
        bucket_ids = pa.repeat(bucket["bundle"][0], len(shard_ids))
        return pa.table(
            {"bundle": bucket_ids, "block": shard_ids, "keys": _to_bytes(keys, offsets)}
        )

    def probe_shard(shard: pa.Table, requests: pa.Table) -> list:
        bits = (
            _from_bytes(shard["bits"], np.uint64)
            if len(shard)
            else np.zeros(1, np.uint64)
        )
        keys = _from_bytes(requests["keys"], np.uint64)
        levels = read_levels(
            RaggedArray(bits, np.array([0, len(bits)])), np.zeros(len(keys), int), keys
        )
        offsets = sizes_to_offsets(
            [len(packed) // 8 for packed in requests["keys"].to_pylist()]
        )
        return [requests["bundle"], requests["block"], _to_bytes(levels, offsets)]

    def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        levels = _from_bytes(responses.sort_by("shard")["levels"], np.uint8)
        scores = score_texts(bucket["text"].combine_chunks(), lambda _: levels)
        return pa.table({"text_key": bucket["text_key"], "score": scores})

    with CheckpointStore() as checkpoints:
        texts = _select_keyed_texts(documents)
        bucket_count = _total_text_bytes(texts) * order * 2 // SHARD_TEXT_BYTES + 1
        texts = checkpoints.store(
            texts.distinct().withColumn("bundle", pmod("text_key", lit(bucket_count)))
        )
        requests = texts.groupBy("bundle").applyInArrow(
            build_requests, "bundle long, block int, keys binary"
        )
        filters = model.shards.selectExpr("shard AS block", "bits")
        load = length("keys") / (2 * SHARD_TEXT_BYTES)
        schema = "bundle long, shard int, levels binary"
        responses = checkpoints.store(
            cogroup_blocks(
                checkpoints,
                filters,
                checkpoints.store(requests),
                load,
                probe_shard,
                schema,
            )
        )
        cogrouped = texts.groupBy("bundle").cogroup(responses.groupBy("bundle"))
        return stored(
            cogrouped.applyInArrow(score_bucket, "text_key long, score double")
        )


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(sanitize_text().alias("text"), text_key())


def _join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    result_columns = results.drop("text_key").columns
    keyed_docs = documents.select(struct("*").alias("document"), text_key())
    return join_lookup_table(keyed_docs, results, ["text_key"], "left").select(
        *unpack_document_columns(documents, *result_columns), *result_columns
    )


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0


def _assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return ((keys >> 32) * shard_count >> 32).astype(np.int32)


def _shard_boundaries(
    sorted_keys: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = _assign_shards(sorted_keys, shard_count)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], np.append(starts, len(shard_ids))


def _to_bytes(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in pairwise(offsets)]


def _from_bytes(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
