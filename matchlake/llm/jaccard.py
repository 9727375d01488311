"""Exact Jaccard similarity join on word shingles that uses relations between sets to avoid redundant work.

1. Deduplicate identical sets, and prune sets with too many shingles that occur in no other set.
2. Sort each remaining set's shared shingles rarest first, and pack similar sets together into blocks.
3. Use prefix, position and length filters to find the candidate blocks for each set.
4. Probe each block's inverted index. Posting lists are grouped by set size and sorted by position, so a
   probe can skip whole runs. A set that is very similar to the last one probed needs no probe: its overlaps
   are computed incrementally from the few shingles in which the two differ (Wang et al., VLDB 2017).

Tasks emit link counts and a spanning forest, not every pair. Shingles and sets are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from matchlake.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    find_sorted_indices,
    concat_ranges,
    mix64,
    hash_words,
)
from matchlake.llm.frames import (
    WORD_PATTERN,
    CheckpointStore,
    join_lookup_table,
    map_text_batches,
    stored,
    text_key,
    unpack_document_columns,
    cogroup_blocks,
    sanitize_text,
)
from matchlake.models.graph import connected_components
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.ordering import with_running_totals, top_k_per_group

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SHINGLES_PER_BLOCK = 500_000
_EPSILON = 1e-6


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. A shingle
    is ``shingle_size`` consecutive ASCII-lowercased words. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and ``n_links`` counts directly linked rows, including duplicate texts and rows.

    A text shorter than ``shingle_size`` words forms a single shingle, and a text without words has no links.
    A row with a null id is linked as usual, but its id is ignored when choosing the ``component_id``.
    ``block_size`` is the number of shingles indexed per task and does not affect the result.
    """
    components = _compute_components(
        documents, Fraction(str(threshold)), shingle_size, block_size
    )
    keyed_docs = documents.select(struct("*").alias("document"), text_key())
    return join_lookup_table(keyed_docs, components, ["text_key"], "left").select(
        *unpack_document_columns(documents, "n_shingles", "component_id", "n_links"),
        zeroifnull("size").alias("n_shingles"),
        coalesce("component_id", "document.doc_id").alias("component_id"),
        zeroifnull("links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` component: the one with the smallest ``doc_id``."""
    components = _compute_components(
        documents, Fraction(str(threshold)), shingle_size, SHINGLES_PER_BLOCK
    )
    keyed_docs = documents.select(struct("*").alias("document"), "doc_id", text_key())
    keyed_docs = keyed_docs.withColumn(
        "wordless_id",
        when(~sanitize_text("document.text").rlike(WORD_PATTERN), col("doc_id")),
    )
    keyed_docs = top_k_per_group(
        keyed_docs, ["text_key", "wordless_id"], [asc_nulls_last("doc_id")], 1
    )
    return join_lookup_table(
        keyed_docs, components.where("NOT leads"), ["text_key"], "left_anti"
    ).select("document.*")


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    tokens = hash_words(texts)
    # Zero-pad each text so that a short text yields one shingle and no shingle spans two texts.
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], shingle_size), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * GOLDEN_RATIO_64 + padded[offset : offset + len(shingles)]
    starts = tokens.offsets[:-1] + shingle_size * np.arange(len(tokens))
    counts = np.maximum(tokens.sizes - shingle_size + 1, tokens.sizes > 0)
    return RaggedArray(
        mix64(shingles[concat_ranges(starts, starts + counts)]),
        sizes_to_offsets(counts),
    ).distinct()


class SkipIndex:
    """Inverted index over a block of sets. Posting lists are split into runs by set size, each sorted by position.

    ``shared_shingles`` holds each set's shingles in the global order, excluding those unique to that set.
    Unique shingles come first in that order and are still counted in ``sizes``.
    """

    def __init__(self, sizes: np.ndarray, shared_shingles: RaggedArray):
        self.shingles, terms = np.unique(shared_shingles.values, return_inverse=True)
        self.sizes = sizes
        self.sets = RaggedArray(terms, shared_shingles.offsets)
        set_indices = shared_shingles.owners
        run_keys = terms << 32 | sizes[set_indices]
        positions = (sizes - shared_shingles.sizes)[
            set_indices
        ] + shared_shingles.positions
        order = np.lexsort((positions, run_keys))
        is_run_start = np.diff(run_keys[order], prepend=-1) != 0
        self.entries = set_indices[order]
        self.runs = run_keys[order][is_run_start]
        self.run_starts = np.append(np.flatnonzero(is_run_start), len(order))
        self.entry_keys = (np.cumsum(is_run_start) - 1) << 32 | positions[order]
        self._marks = np.zeros(len(self.shingles), bool)

    def overlaps(
        self, sizes: np.ndarray, shared_shingles: RaggedArray, threshold: float
    ) -> Iterator[tuple]:
        """Yield (candidates, exact overlaps) for each query set. The candidates include every similar indexed set."""
        term_ids = find_sorted_indices(self.shingles, shared_shingles.values)
        queries = RaggedArray(term_ids, shared_shingles.offsets).where(term_ids >= 0)
        anchor_idx = 0
        while anchor_idx < len(queries):
            terms = queries[anchor_idx]
            deltas = []
            max_distance = 0.0
            for query_idx in range(anchor_idx + 1, len(queries)):
                added = self._without(queries[query_idx], terms)
                n_common = len(queries[query_idx]) - len(added)
                distance = 1 - n_common / (
                    sizes[anchor_idx] + sizes[query_idx] - n_common
                )
                if distance > threshold / 4:
                    break
                deltas.append((added, self._without(terms, queries[query_idx])))
                max_distance = max(max_distance, distance)
            # Jaccard distance obeys the triangle inequality, so probing the anchor with a relaxed threshold
            # also finds every match of the queries grouped with it.
            candidates = self._probe(terms, sizes[anchor_idx], threshold - max_distance)
            candidate_sets = self.sets.take(candidates)
            overlaps = candidate_sets.sums(self._among(candidate_sets.values, terms))
            yield candidates, overlaps
            for added, removed in deltas:
                yield candidates, overlaps + self._holding(
                    added, candidates
                ) - self._holding(removed, candidates)
            anchor_idx += 1 + len(deltas)

    def _probe(self, terms: np.ndarray, size: int, threshold: float) -> np.ndarray:
        min_size = math.ceil(size * threshold - _EPSILON)
        max_size = math.floor(size / threshold + _EPSILON)
        prefix = terms[: max(0, len(terms) - min_size + 1)] << 32
        starts = self.runs.searchsorted(prefix | min_size)
        ends = self.runs.searchsorted(prefix | max_size, "right")
        runs = concat_ranges(starts, ends)
        n_remaining = np.repeat(len(terms) - np.arange(len(prefix)), ends - starts)
        set_sizes = self.runs[runs] & 0xFFFFFFFF
        min_overlap = np.ceil(
            (size + set_sizes) * threshold / (1 + threshold) - _EPSILON
        ).astype(np.int64)
        can_match = np.minimum(n_remaining, set_sizes) >= min_overlap
        runs = runs[can_match]
        max_positions = (set_sizes - min_overlap)[can_match]
        scan_ends = self.entry_keys.searchsorted(runs << 32 | max_positions, "right")
        return np.unique(self.entries[concat_ranges(self.run_starts[runs], scan_ends)])

    def _holding(self, terms: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        starts, ends = (
            self.run_starts[self.runs.searchsorted(bound << 32)]
            for bound in (terms, terms + 1)
        )
        return np.bincount(
            self.entries[concat_ranges(starts, ends)], minlength=len(self.sizes)
        )[set_indices]

    def _among(self, terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
        self._marks[other_terms] = True
        is_member = self._marks[terms]
        self._marks[other_terms] = False
        return is_member

    def _without(self, terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
        return terms[~self._among(terms, other_terms)]


def _compute_components(
    documents: DataFrame, threshold: Fraction, shingle_size: int, block_size: int
) -> DataFrame:
    """Return ``size``, ``component_id``, ``links`` and ``leads`` for each ``text_key`` whose text has words.

    ``leads`` flags the representative text of each component.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    texts = documents.select("doc_id", sanitize_text().alias("text"), text_key())
    with CheckpointStore() as checkpoints:
        text_stats, candidate_sets = _prefilter_sets(
            checkpoints, texts, threshold, shingle_size
        )
        sets = _assign_blocks(
            checkpoints, texts, candidate_sets, threshold, shingle_size, block_size
        )
        queries = checkpoints.store(
            join_lookup_table(
                sets.drop("block"),
                checkpoints.store(_find_candidate_blocks(sets, threshold)),
                ["set_id"],
            )
        )
        edges = cogroup_blocks(
            checkpoints,
            sets,
            queries,
            F.size("shared") / (2 * block_size),
            lambda indexed_sets, query_sets: _join_block(
                indexed_sets, query_sets, threshold
            ),
            "source long, target long, links long",
        )
        edges = checkpoints.store(edges)
        degrees = edges.groupBy(col("source").alias("set_id")).agg(
            F.sum("links").alias("links")
        )
        linked_sets = checkpoints.store(
            connected_components(edges)
            .toDF("set_id", "component")
            .join(degrees, "set_id")
        )
        copy_counts = text_stats.groupBy("set_id").agg(F.sum("rows").alias("copies"))
        members = join_lookup_table(
            skew_safe_join(text_stats, copy_counts, ["set_id"]),
            linked_sets,
            ["set_id"],
            "left",
        )
        members = checkpoints.store(
            members.withColumn("component", coalesce("component", "set_id"))
        )
        sort_key = struct(col("doc_id").isNull(), "doc_id", "text_key")
        representatives = members.groupBy("component").agg(
            F.min(sort_key).alias("leader")
        )
        return stored(
            skew_safe_join(members, representatives, ["component"]).selectExpr(
                "text_key",
                "size",
                "leader.doc_id AS component_id",
                "copies - 1 + zeroifnull(links) AS links",
                "text_key = leader.text_key AS leads",
            )
        )


def _prefilter_sets(
    checkpoints: CheckpointStore,
    texts: DataFrame,
    threshold: Fraction,
    shingle_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return set statistics for each distinct text, and one representative text per set that may match another.

    A set cannot match if more than ``1 - threshold`` of its shingles are unique to it. Sampling a fixed, slightly
    larger fraction of the hash range proves this for most sets, so their other shingles are never shuffled.
    """
    max_hash = min(2**64 - 1, int(2**64 * (1 - threshold) * Fraction(7, 5)))

    def sample_shingles(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], shingle_size)
        sample = sets.where(sets.values <= max_hash).to_arrow()
        return [
            batch["doc_id"],
            batch["text_key"],
            sets.sums(sets.values.view(np.int64)),
            sets.sizes,
            sample,
        ]

    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, text_key long, set_id long, size long, part array<long>"
    with CheckpointStore() as temp_checkpoints:
        samples = temp_checkpoints.store(
            map_text_batches(texts, sample_shingles, schema).where("size > 0")
        )
        by_text = samples.groupBy("text_key", "set_id", "size")
        text_stats = checkpoints.store(
            by_text.agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
        )
        unshared_counts = (
            samples.select("set_id", explode("part").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
            .where("set_id = last")
            .groupBy("set_id")
            .agg(count("*").alias("private"))
        )
        min_text_key = F.min("text_key").alias("text_key")
        copy_count = F.sum("rows").alias("copies")
        sets = text_stats.groupBy("set_id", "size").agg(min_text_key, copy_count)
        can_match = f"(size - zeroifnull(private)) * {threshold.denominator} >= size * {threshold.numerator}"
        return text_stats, checkpoints.store(
            sets.join(unshared_counts, "set_id", "left")
            .where(can_match)
            .drop("private")
        )


def _assign_blocks(
    checkpoints: CheckpointStore,
    texts: DataFrame,
    candidate_sets: DataFrame,
    threshold: Fraction,
    shingle_size: int,
    block_size: int,
) -> DataFrame:
    """Return sets with their ``shared`` shingles, rarest first, and a ``block`` that tends to co-locate similar sets."""

    def explode_shingles(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], shingle_size)
        return [batch["set_id"].take(sets.owners), sets.values.view(np.int64)]

    with CheckpointStore() as temp_checkpoints:
        candidate_texts = (
            join_lookup_table(texts, candidate_sets, ["text_key"])
            .select("set_id", "text")
            .distinct()
        )
        postings = temp_checkpoints.store(
            map_text_batches(
                candidate_texts, explode_shingles, "set_id long, shingle long"
            )
        )
        frequencies = temp_checkpoints.store(
            postings.groupBy("shingle").count().where("count > 1")
        )
        sets = temp_checkpoints.store(
            skew_safe_join(postings, frequencies, ["shingle"])
            .groupBy("set_id")
            .agg(
                sort_array(collect_list(struct("count", "shingle"))).shingle.alias(
                    "shared"
                )
            )
            .join(candidate_sets.drop("text_key"), "set_id")
            .where(
                f"size(shared) * {threshold.denominator}L >= size * {threshold.numerator}"
            )
            .withColumn("family", array_min("shared"))
        )
        sets_with_totals = with_running_totals(
            sets, [], ["family", "set_id"], block=F.size("shared")
        )
        return checkpoints.store(
            sets_with_totals.withColumn("block", floor(col("block") / block_size))
        )


def _find_candidate_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each ``set_id``, return the blocks that may contain a matching set of equal or smaller size."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix_length = f"size(shared) - (size * {numerator} - 1) DIV {denominator}"
    # Position filter: from their first common shingle on, two matching sets must each have at least
    # numerator / (numerator + denominator) of their combined size remaining. So ``room / numerator`` is the
    # maximum size of a match whose first common shingle is at this position.
    prefixes = sets.selectExpr(
        "*", f"posexplode(slice(shared, 1, {prefix_length})) AS (position, shingle)"
    ).withColumn(
        "room",
        expr(
            f"(size(shared) - position) * {numerator + denominator}L - size * {numerator}"
        ),
    )
    block_stats = (
        prefixes.where(f"room >= size * {numerator}")
        .groupBy("shingle", "block")
        .agg(
            *map(
                expr,
                [
                    "min(size) AS smallest",
                    "max(size) AS largest",
                    "max(room) AS most_room",
                ],
            )
        )
    )
    return (
        skew_safe_join(
            prefixes.select("set_id", "size", "shingle", "room"),
            block_stats,
            ["shingle"],
        )
        .where(f"smallest <= size AND largest * {denominator} >= size * {numerator}")
        .where(f"room >= smallest * {numerator} AND most_room >= size * {numerator}")
        .select("set_id", "block")
        .distinct()
    )


def _join_block(
    indexed_sets: pa.Table, query_sets: pa.Table, threshold: Fraction
) -> list:
    """Return spanning edges for the block's matches, plus self-loops carrying each matched set's link count."""
    query_sets = query_sets.sort_by([("family", "ascending"), ("size", "ascending")])
    ids, sizes, copy_counts = (
        np.asarray(indexed_sets[name]) for name in ("set_id", "size", "copies")
    )
    probe_results = SkipIndex(
        sizes, RaggedArray.from_arrow(indexed_sets["shared"])
    ).overlaps(
        np.asarray(query_sets["size"]),
        RaggedArray.from_arrow(query_sets["shared"]),
        float(threshold),
    )
    component_ids = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    edges = []
    for (candidates, overlaps), query in zip(
        probe_results, query_sets.select(["set_id", "size", "copies"]).to_pylist()
    ):
        set_id, size, copy_count = query.values()
        is_similar = (
            overlaps * threshold.denominator
            >= (size + sizes[candidates] - overlaps) * threshold.numerator
        )
        matches = candidates[
            is_similar
            & np.where(
                sizes[candidates] == size,
                ids[candidates] < set_id,
                sizes[candidates] < size,
            )
        ]
        if len(matches):
            link_counts[matches] += copy_count
            roots = np.unique(component_ids[matches]).tolist()
            edges += [
                (set_id, set_id, copy_counts[matches].sum()),
                *((set_id, root, 0) for root in roots),
            ]
            if len(roots) > 1:
                component_ids[np.isin(component_ids, roots)] = roots[0]
    edges += zip(
        ids[link_counts > 0], ids[link_counts > 0], link_counts[link_counts > 0]
    )
    return list(np.array(edges, np.int64).reshape(-1, 3).T)
