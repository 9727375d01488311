"""Exact and near-duplicate line removal across a corpus, using only DataFrame functions.

Lines are normalised, and each distinct line gets a MinHash signature of its character n-grams. Similar
lines share many MinHash values, so they very likely match on a whole block of three (an LSH band). Lines
with a matching block share a bucket and become candidate pairs. Pairs that meet the edit similarity
threshold become edges, and only the first occurrence in each connected component is kept.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from math import isqrt
from string import ascii_lowercase

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    arrays_overlap,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    encode,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    max_by,
    min_by,
    nvl2,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from matchlake.llm.frames import CheckpointStore, join_lookup_table, stored
from matchlake.models.graph import connected_components
from matchlake.operators.joins import (
    BLOOM_FILTER_WORDS,
    bloom_prefilter,
    skew_safe_join,
)
from matchlake.operators.ordering import top_k_per_group
from matchlake.session import settings

_NUM_MINHASHES = 72
_MINHASH_BITS = 10
_MINHASHES_PER_LONG = 64 // _MINHASH_BITS
_HASH_MULTIPLIERS = [
    int.from_bytes(xxhash.xxh32_digest(b"", n), signed=True) | 1
    for n in range(_NUM_MINHASHES)
]
# With these offsets, no two blocks share more than one MinHash value.
_BLOCK_MINHASH_OFFSETS = (0, 1, 3)
# A sketch keeps half the bits of each MinHash value and is included in each of the line's bucket entries.
_SKETCH_BITS = _MINHASH_BITS // 2
_SKETCH_COLUMNS = [
    f"sketch_{part}" for part in range(_NUM_MINHASHES // _MINHASHES_PER_LONG // 2)
]
_OTHER_SIDE_ALIASES = [
    "line AS other",
    *(f"{name} AS other_{name}" for name in ("length", *_SKETCH_COLUMNS)),
]
_CROSS_GROUP_CONDITION = "group = largest OR group < other_group"
_HOT_BUCKET_THRESHOLD = 16
_NEIGHBOURHOOD_RADIUS = 3
_CHARACTERS_PER_STRIPE = 2**16
_TILES_PER_TASK = 4
_ENTRIES_PER_PASS = 20_000_000
_MIN_BLOCKS_PER_PASS = 8
_MEMBERS_PER_PASS = 1_000_000
_KEYS_PER_BLOOM_WORD = 4
_NGRAMS_PER_ROW = 16
_LOOKAHEAD_WORDS = 12
_HISTOGRAM_CHARACTERS = f" {ascii_lowercase}"
_LONG_LINE_THRESHOLD = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two lines must have matching signatures and meet the edit ``similarity``.

    Edit similarity is 1 - edit distance / longer length. Signatures match if they are equal in one of
    ``blocks`` blocks (up to 72, of up to 30 bits) and in at least the fraction ``agreement`` of all MinHash
    values. Changing words that make up a fifth of a line gives an n-gram Jaccard index of about 0.45,
    which the defaults are tuned for. Character edits scattered over a long line change more n-grams, so
    such lines may be missed. A smaller ``longest_gram`` improves recall but yields more false candidates.
    """

    similarity: float = 0.8
    blocks: int = _NUM_MINHASHES
    block_bits: int = 30
    longest_gram: int = 8
    agreement: float = 0.25


@dataclass(frozen=True)
class _SearchPass:
    """A batch of blocks processed together, and the ``buckets`` to search within them."""

    blocks: Sequence[int]
    buckets: DataFrame
    n_buckets: int


def deduplicate_lines(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_removed_lines``.

    In each duplicate group, the first line by ``doc_id`` (nulls last) and position is kept verbatim.
    Lines without letters or digits are always kept. Null text stays null, and text that loses every line
    becomes empty. Rows with the same id and text count as one document and get the same result.
    """
    rows = documents.select(
        struct("*").alias("document"), xxhash64("doc_id", "text").alias("row_key")
    )
    with CheckpointStore() as steps:
        line_positions = steps.store(_explode_lines(rows).drop("words"))
        groups = _cluster_lines(
            steps, _explode_lines(rows), partial(_texts, rows, line_positions), likeness
        )
        occurrences = join_lookup_table(line_positions, groups, ["line"], "left")
        removals = stored(
            _find_duplicate_positions(
                steps, occurrences.withColumn("group", coalesce("group", "line"))
            )
        )

    raw_lines = split("document.text", "\n")
    text = nvl2("removed", _without(raw_lines, col("removed")), "document.text")
    columns = documents.drop("n_removed_lines").columns
    return join_lookup_table(rows, removals, ["row_key"], "left").select(
        *(
            (text if name == "text" else col("document")[name]).alias(name)
            for name in columns
        ),
        zeroifnull(array_size("removed")).cast("long").alias("n_removed_lines"),
    )


def normalize_line(line: Column) -> Column:
    """Lowercase a line, collapse each run of non-alphanumeric characters to one space, and trim it."""
    # A single space is by far the most common separator, so skip it rather than replace it with itself.
    separator_pattern = (
        r"[^\p{L}\p{M}\p{N}](?:(?<! )|(?=[^\p{L}\p{M}\p{N}]))[^\p{L}\p{M}\p{N}]*+"
    )
    return trim(regexp_replace(lower(line), separator_pattern, " "))


def compute_signatures(lines: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each distinct ``line`` with its ``length`` and the packed MinHash ``samples`` of its ``words``.

    Longer lines share more short n-grams by chance, so the n-gram size (``gram``) grows with the length.
    A line gets one row for every size that a similar line of equal or greater length could use.
    """

    def ngram_size(length: Column) -> Column:
        return least(floor(log2(length + 0.5)), lit(likeness.longest_gram)).cast("int")

    length = F.length("words")
    padding = lit("^" * likeness.longest_gram)
    texts = top_k_per_group(
        lines.select("line", "words"), ["line"], ["line"], 1
    ).select(
        "line",
        length.alias("length"),
        # Unlike a string, fixed-width code units can be sliced at any offset without scanning from the start.
        encode(concat(padding, "words", padding), "UTF-16BE").alias("units"),
        explode(
            sequence(
                ngram_size(length),
                ngram_size(try_divide(length, lit(likeness.similarity))),
            )
        ),
    )
    texts = texts.withColumn("gram", greatest("col", lit(1)))
    text_start = likeness.longest_gram + 1
    last_start = f"int(length(units) / 2) - {text_start}"
    starts = f"sequence({text_start} - gram, {last_start}, {_NGRAMS_PER_ROW})"
    # Updating the minima costs more than hashing, so batch several n-grams per row. The last may repeat.
    ngrams = (
        f"substring(units, 2 * least(start + {n}, last) + 1, 2 * gram)"
        for n in range(_NGRAMS_PER_ROW)
    )
    # Setting the sign bit flips it in every odd multiple, so signed products sort like unsigned ones.
    hash_columns = {
        f"hash_{n}": expr(f"int(xxhash64({ngram}) >>> 33) | {-(2**31)}")
        for n, ngram in enumerate(ngrams)
    }
    texts = texts.withColumn("last", expr(last_start))
    hashes = texts.withColumn("start", explode(expr(starts))).withColumns(hash_columns)
    permuted = (
        ", ".join(f"{name} * {multiplier}" for name in hash_columns)
        for multiplier in _HASH_MULTIPLIERS
    )
    minhashes_sql = ", ".join(f"min(least({values}))" for values in permuted)
    packed = " | ".join(
        f"shiftleft(lowest[at + {slot}] & {2**_MINHASH_BITS - 1}L, {slot * _MINHASH_BITS})"
        for slot in range(_MINHASHES_PER_LONG)
    )
    signature_sql = f"transform(sequence(0, {_NUM_MINHASHES - 1}, {_MINHASHES_PER_LONG}), at -> {packed}) AS samples"
    # Disable ANSI mode because the products intentionally overflow and wrap at 32 bits.
    with settings(lines.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        minhashes = hashes.groupBy("line", "length", "gram").agg(
            expr(f"array({minhashes_sql}) AS lowest")
        )
    return minhashes.selectExpr("line", "length", "gram", signature_sql)


def _explode_lines(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty normalised line, with its position, ``words`` and hash (``line``)."""
    return (
        rows.select(
            "row_key", "document.doc_id", posexplode(split("document.text", "\n"))
        )
        .select(
            "row_key",
            "doc_id",
            "pos",
            explode(array(normalize_line(col("col")))).alias("words"),
        )
        .where("words != ''")
        .withColumn("line", xxhash64("words"))
    )


def _texts(
    rows: DataFrame, places: DataFrame, steps: CheckpointStore, wanted: DataFrame
) -> DataFrame:
    """Fetch the ``words`` and histogram (``tally``) of each line in ``wanted``, without copying the corpus."""
    row_keys = (
        join_lookup_table(places, wanted, ["line"], "left_semi")
        .groupBy("line")
        .agg(F.min("row_key"))
    )
    n_keys = wanted.count()
    lines = _bloom_prefilter(
        _explode_lines(
            _bloom_prefilter(rows, "row_key", row_keys.drop("line"), n_keys)
        ),
        "line",
        wanted,
        n_keys,
    )
    return steps.store(
        lines.select("line", "words")
        .distinct()
        .withColumn("tally", _character_histogram(col("words")))
    )


def _character_histogram(words: Column) -> Column:
    """Count the occurrences of the space character and of each letter from a to z."""
    return array(
        *(
            octet_length(words) - octet_length(replace(words, lit(c)))
            for c in _HISTOGRAM_CHARACTERS
        )
    )


def _bloom_prefilter(
    rows: DataFrame, key: str, wanted: DataFrame, n_keys: int
) -> DataFrame:
    """Filter rows to the keys in ``wanted`` before any shuffle, allowing a few false positives."""
    return bloom_prefilter(
        rows,
        col(key),
        wanted,
        size=min(n_keys // _KEYS_PER_BLOOM_WORD + 1, BLOOM_FILTER_WORDS),
    )


def _cluster_lines(
    steps: CheckpointStore,
    lines: DataFrame,
    texts: Callable[[CheckpointStore, DataFrame], DataFrame],
    likeness: SimilarityConfig,
) -> DataFrame:
    """Assign a ``group`` to each ``line`` that has a near-duplicate.

    A bucket may hold any number of variants of one line, or of lines that share a passage, so enumerating
    its pairs would be quadratic. Instead, lines similar to the same pivots are grouped into neighbourhoods
    (``circle``) and compared there. Buckets only generate pairs that span different neighbourhoods.
    """
    with CheckpointStore() as search_store:
        with CheckpointStore() as signature_store:
            signatures = signature_store.store(compute_signatures(lines, likeness))
            passes, hot_passes = _plan_passes(search_store, signatures, likeness)
            pivot_edges = reduce(
                DataFrame.union,
                [_spokes(signature_store, signatures, p, likeness) for p in hot_passes],
            )
            pivot_edges = search_store.store(pivot_edges.distinct())
            neighbourhoods = search_store.store(_assign_neighbourhoods(pivot_edges))
            assigned_lines = search_store.store(
                join_lookup_table(signatures, neighbourhoods, ["line"], "left")
            )
        with CheckpointStore() as verify_store:
            line_texts = texts(verify_store, neighbourhoods.select("line"))
            verified_pivot_edges = steps.store(
                _verified(pivot_edges, line_texts, likeness)
            )
            members = verify_store.store(
                _get_neighbourhood_members(
                    assigned_lines, line_texts, verified_pivot_edges
                )
            )
            local_edges = steps.store(
                _find_neighbourhood_edges(verify_store, members, likeness)
            )
        assigned_lines = assigned_lines.withColumnRenamed("circle", "group")
        largest_groups = reduce(
            DataFrame.union,
            [
                search_store.store(
                    _largest_group_per_bucket(assigned_lines, p, likeness)
                )
                for p in hot_passes
            ],
        )
        candidates = [
            _find_cross_group_candidates(
                steps, assigned_lines, largest_groups, p, likeness
            )
            for p in passes
        ]

    with CheckpointStore() as verify_store:
        pairs = verify_store.store(reduce(DataFrame.union, candidates).distinct())
        candidate_lines = pairs.select(
            explode(array("source", "target")).alias("line")
        ).distinct()
        cross_edges = steps.store(
            _verified(
                pairs,
                texts(verify_store, verify_store.store(candidate_lines)),
                likeness,
            )
        )
    return steps.store(
        connected_components(
            verified_pivot_edges.union(local_edges).union(cross_edges)
        ).toDF("line", "group")
    )


def _plan_passes(
    steps: CheckpointStore, signed: DataFrame, likeness: SimilarityConfig
) -> tuple[list[_SearchPass], list[_SearchPass]]:
    """Plan the passes over all shared buckets and over the hot buckets, which are usually far fewer.

    A large corpus is processed a few blocks at a time to limit the shuffle data on disk. Bucket sizes are
    counted from the bucket keys alone.
    """
    n_lines = max(signed.count(), 1)
    blocks_per_batch = max(_MIN_BLOCKS_PER_PASS, _ENTRIES_PER_PASS // n_lines)
    entry_batches = (
        _entries(signed, blocks, likeness)
        for blocks in batched(range(likeness.blocks), blocks_per_batch)
    )
    shared_buckets = reduce(
        DataFrame.union,
        [steps.store(_find_shared_buckets(batch, likeness)) for batch in entry_batches],
    )
    max_members = max(n_lines, _MEMBERS_PER_PASS)
    bucket_sets = shared_buckets, shared_buckets.where(
        col("count") > _HOT_BUCKET_THRESHOLD
    )
    return tuple(
        list(_split_into_passes(buckets, max_members, likeness))
        for buckets in bucket_sets
    )


def _split_into_passes(
    buckets: DataFrame, max_members: int, likeness: SimilarityConfig
) -> Iterator[_SearchPass]:
    """Batch blocks into passes, limited by ``max_members`` and by the Bloom filter's bucket capacity."""
    max_buckets = 2 * _KEYS_PER_BLOOM_WORD * BLOOM_FILTER_WORDS
    block_counts = buckets.groupBy("block").agg(F.sum("count"), count("*"))
    sizes = {block: counts for block, *counts in block_counts.collect()}
    blocks, n_members, n_buckets = [], 0, 0
    for block in range(likeness.blocks):
        block_members, block_buckets = sizes.get(block, (0, 0))
        if blocks and (
            n_members + block_members > max_members
            or n_buckets + block_buckets > max_buckets
        ):
            yield _SearchPass(blocks, _filter_by_blocks(buckets, blocks), n_buckets)
            blocks, n_members, n_buckets = [], 0, 0
        blocks.append(block)
        n_members = n_members + block_members
        n_buckets = n_buckets + block_buckets
    yield _SearchPass(blocks, _filter_by_blocks(buckets, blocks), n_buckets)


def _filter_by_blocks(buckets: DataFrame, blocks: Sequence[int]) -> DataFrame:
    return buckets.where(col("block").between(blocks[0], blocks[-1])).drop("block")


def _spokes(
    steps: CheckpointStore,
    signed: DataFrame,
    crowded: _SearchPass,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Checkpoint the edges from each hot bucket's pivot (minimum line hash) to lines with a similar sketch."""
    pivot_columns = (
        min_by(name, "line").alias(name)
        for name in ("line", "length", *_SKETCH_COLUMNS)
    )
    with CheckpointStore() as temp_store:
        members = temp_store.store(_get_bucket_members(signed, crowded, likeness))
        buckets = members.groupBy("bucket").agg(
            count("*").alias("count"), *pivot_columns
        )
        pivots = buckets.where(col("count") > _HOT_BUCKET_THRESHOLD).selectExpr(
            "bucket", *_OTHER_SIDE_ALIASES
        )
        pairs = join_lookup_table(members, temp_store.store(pivots), ["bucket"])
        return steps.store(
            _pairs_to_edges(pairs.where(_has_similar_sketch(likeness))).distinct()
        )


def _assign_neighbourhoods(pivot_edges: DataFrame) -> DataFrame:
    """Assign each ``line`` a neighbourhood (``circle``) by propagating the minimum line hash a few hops."""
    adjacency = pivot_edges.toDF("line", "other").unionByName(
        pivot_edges.toDF("other", "line")
    )
    labels = adjacency.groupBy("line").agg(
        F.min(least("line", "other")).alias("circle")
    )
    for _ in range(_NEIGHBOURHOOD_RADIUS - 1):
        neighbour_labels = skew_safe_join(
            adjacency, labels.toDF("other", "circle"), ["other"]
        )
        labels = neighbour_labels.groupBy("line").agg(F.min("circle").alias("circle"))
    return labels


def _get_neighbourhood_members(
    assigned_lines: DataFrame, words: DataFrame, verified_pivot_edges: DataFrame
) -> DataFrame:
    """Return all neighbourhood lines with their text and component (``group``) in the verified pivot graph."""
    groups = connected_components(verified_pivot_edges).toDF("line", "group")
    members = (
        assigned_lines.dropna(subset="circle")
        .join(words, "line")
        .join(groups, "line", "left")
    )
    return members.withColumn("group", coalesce("group", "line"))


def _find_neighbourhood_edges(
    steps: CheckpointStore, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find edges between the groups in each neighbourhood, without materialising or shuffling any pairs.

    A neighbourhood's lines are partitioned into row stripes, and those outside its ``largest`` group into
    column stripes. Each pair of stripes is joined in one tile. The task count caps the number of stripes,
    and therefore how many times a line is replicated.
    """
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    neighbourhood_keys = ["circle", "gram"]
    tile_keys = [*neighbourhood_keys, "row", "column"]
    payload_columns = ["group", "buckets", "words", "tally"]

    def count_stripes(n_characters: Column) -> Column:
        return least(
            ceil(n_characters / _CHARACTERS_PER_STRIPE),
            lit(isqrt(_TILES_PER_TASK * n_tasks)),
        )

    def replicate_to_tiles(
        lines: DataFrame, one: str, replicated_axis: str
    ) -> DataFrame:
        lines = lines.withColumn(one, pmod("line", f"n_{one}s"))
        lines = lines.withColumn(
            replicated_axis, explode(sequence(lit(0), col(f"n_{replicated_axis}s") - 1))
        )
        buckets = expr(
            f"transform(sequence(0, {likeness.blocks - 1}), block -> {_bucket_key_sql(likeness)})"
        )
        return _with_sketches(
            lines.repartition(n_tasks, *tile_keys).withColumn("buckets", buckets)
        )

    group_sizes = members.groupBy(*neighbourhood_keys, "group").agg(
        F.sum("length").alias("size")
    )
    grids = group_sizes.groupBy(*neighbourhood_keys).agg(
        max_by("group", "size").alias("largest"),
        count_stripes(F.sum("size")).alias("n_rows"),
        count_stripes(F.sum("size") - F.max("size")).alias("n_columns"),
    )
    members = join_lookup_table(
        members, steps.store(grids.where("n_columns > 0")), neighbourhood_keys
    )
    non_largest = replicate_to_tiles(members.where("group != largest"), "column", "row")
    non_largest = non_largest.selectExpr(
        *tile_keys,
        *_OTHER_SIDE_ALIASES,
        *(f"{name} AS other_{name}" for name in payload_columns),
    )
    pairs = replicate_to_tiles(members, "row", "column").join(
        non_largest.hint("merge"), tile_keys
    )
    is_candidate = (
        _has_similar_length(likeness)
        & _has_similar_sketch(likeness)
        & arrays_overlap("buckets", "other_buckets")
    )
    return _pairs_to_edges(
        pairs.where(expr(_CROSS_GROUP_CONDITION) & is_candidate & _close(likeness))
    )


def _largest_group_per_bucket(
    assigned_lines: DataFrame, crowded: _SearchPass, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``largest`` group in each hot bucket."""
    members = _get_bucket_members(
        assigned_lines.dropna(subset="group"), crowded, likeness
    )
    group_sizes = members.groupBy("block", "bucket", "group").count()
    return group_sizes.groupBy("block", "bucket").agg(
        max_by("group", "count").alias("largest")
    )


def _find_cross_group_candidates(
    steps: CheckpointStore,
    assigned_lines: DataFrame,
    largest_groups: DataFrame,
    one: _SearchPass,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Checkpoint the candidate edges between lines that share a bucket but not a ``group``."""
    members = _get_bucket_members(
        assigned_lines.withColumn("group", coalesce("group", "line")), one, likeness
    )
    with CheckpointStore() as temp_store:
        # Checkpoint the members: both sides of the self-join read them, and they are a small subset of the entries.
        members = temp_store.store(
            join_lookup_table(
                members,
                _filter_by_blocks(largest_groups, one.blocks),
                ["bucket"],
                "left",
            )
        )
        pairs = _across_groups(members).where(
            _has_similar_length(likeness) & _has_similar_sketch(likeness)
        )
        return steps.store(_pairs_to_edges(pairs).distinct())


def _get_bucket_members(
    signed: DataFrame, one: _SearchPass, likeness: SimilarityConfig
) -> DataFrame:
    """Return all entries in a pass's buckets, plus all entries in a few false-positive buckets."""
    entries = _entries(signed, one.blocks, likeness)
    return _bloom_prefilter(
        entries, "bucket", one.buckets.select("bucket"), one.n_buckets
    )


def _entries(
    signed: DataFrame, blocks: Sequence[int], likeness: SimilarityConfig
) -> DataFrame:
    """Explode each signature into one row per block, with its ``bucket`` key and sketch."""
    entries = signed.withColumn("block", explode(lit(list(blocks))))
    return _with_sketches(entries.withColumn("bucket", expr(_bucket_key_sql(likeness))))


def _bucket_key_sql(likeness: SimilarityConfig) -> str:
    """Build the SQL expression for the bucket key of one ``block`` of a line's ``samples``."""

    def minhash_sql(offset: int) -> str:
        index = f"((block + {offset}) % {_NUM_MINHASHES})"
        bits = f"shiftright(samples[int({index} div {_MINHASHES_PER_LONG})], {index} % {_MINHASHES_PER_LONG} * {_MINHASH_BITS})"
        return f"{bits} & {2**_MINHASH_BITS - 1}"

    parts = (
        f"shiftleft({minhash_sql(offset)}, {n * _MINHASH_BITS})"
        for n, offset in enumerate(_BLOCK_MINHASH_OFFSETS)
    )
    value = f"({' | '.join(parts)}) & {2 ** min(likeness.block_bits, 32) - 1}L"
    return f"shiftleft(gram * {likeness.blocks}L + block, 32) | ({value})"


def _with_sketches(signed: DataFrame) -> DataFrame:
    low_bits_mask = sum(
        2**_SKETCH_BITS - 1 << slot * _MINHASH_BITS
        for slot in range(_MINHASHES_PER_LONG)
    )
    masked = [
        col("samples")[i].bitwiseAND(low_bits_mask)
        for i in range(_NUM_MINHASHES // _MINHASHES_PER_LONG)
    ]
    parts = (
        low.bitwiseOR(shiftleft(high, _SKETCH_BITS)) for low, high in batched(masked, 2)
    )
    return signed.withColumns(dict(zip(_SKETCH_COLUMNS, parts))).drop("samples")


def _find_shared_buckets(entries: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each ``bucket`` that holds more than one line, with its ``count`` and ``block``."""
    buckets = entries.groupBy("bucket").count().where("count > 1")
    return buckets.withColumn(
        "block", expr(f"int(shiftright(bucket, 32) % {likeness.blocks})")
    )


def _across_groups(members: DataFrame) -> DataFrame:
    """Return the cross-group pairs in each bucket, without ever joining the ``largest`` group to itself."""
    non_largest = members.where("NOT group <=> largest")
    non_largest = non_largest.selectExpr(
        "bucket", "group AS other_group", *_OTHER_SIDE_ALIASES
    )
    pairs = skew_safe_join(members.hint("merge"), non_largest, ["bucket"])
    return pairs.where(_CROSS_GROUP_CONDITION)


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    endpoints = "least(line, other) AS source", "greatest(line, other) AS target"
    return pairs.where("line != other").selectExpr(*endpoints)


def _has_similar_length(likeness: SimilarityConfig) -> Column:
    max_distance = _max_edit_distance(greatest("length", "other_length"), likeness)
    return expr("abs(length - other_length)") <= max_distance


def _has_similar_sketch(likeness: SimilarityConfig) -> Column:
    lsb_mask = sum(1 << slot * _SKETCH_BITS for slot in range(2 * _MINHASHES_PER_LONG))

    def mismatch_count_sql(name: str) -> str:
        mismatch_bits = " | ".join(
            f"shiftright({name} ^ other_{name}, {bit})" for bit in range(_SKETCH_BITS)
        )
        return f"bit_count(({mismatch_bits}) & {lsb_mask}L)"

    return expr(" + ".join(map(mismatch_count_sql, _SKETCH_COLUMNS))) <= int(
        _NUM_MINHASHES * (1 - likeness.agreement)
    )


def _max_edit_distance(max_length: Column, likeness: SimilarityConfig) -> Column:
    return floor(max_length * (1 - likeness.similarity) + 1e-9).cast("int")


def _verified(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the candidate edges whose lines meet the edit similarity threshold."""
    texts = texts.hint("merge")
    pairs = skew_safe_join(pairs, texts.toDF("source", "words", "tally"), ["source"])
    pairs = skew_safe_join(
        pairs, texts.toDF("target", "other_words", "other_tally"), ["target"]
    )
    return pairs.where(_close(likeness)).select("source", "target")


def _close(likeness: SimilarityConfig) -> Column:
    """Check whether ``words`` and ``other_words`` meet the edit similarity threshold."""
    left, right = col("words"), col("other_words")
    max_length = greatest(F.length(left), F.length(right))
    # Levenshtein is quadratic in the length. Deleting and inserting all but the common words gives an
    # upper bound, which is worth trying first for long lines and for lines with similar histograms.
    word_arrays = (array(split(line, " ")) for line in (left, right))
    upper_bound = (
        F.length(left)
        + F.length(right)
        + 2
        - 2 * zip_with(*word_arrays, _common_subsequence_length)[0]
    )
    lower_bound = _edit_distance_lower_bound()
    max_distance = _max_edit_distance(max_length, likeness)
    try_upper_bound = (max_length > _LONG_LINE_THRESHOLD) | (
        4 * lower_bound <= max_distance
    )
    is_similar = when(lower_bound > max_distance, False).when(
        try_upper_bound & (upper_bound <= max_distance), True
    )
    return is_similar.otherwise(
        call_function("levenshtein", left, right, max_distance) >= 0
    )


def _edit_distance_lower_bound() -> Column:
    """Compute a lower bound on the edit distance from the histograms: each excess character costs an edit.

    Excess characters in ``words`` must be deleted or substituted. Neither adds length, so a longer
    ``other_words`` needs insertions as well.
    """
    excess_counts = zip_with(
        "tally", "other_tally", lambda one, two: greatest(one - two, lit(0))
    )
    total_excess = aggregate(excess_counts, lit(0), lambda acc, x: acc + x)
    return total_excess + greatest(F.length("other_words") - F.length("words"), lit(0))


def _common_subsequence_length(one: Column, two: Column) -> Column:
    """Count the characters in a greedy common subsequence of two word arrays, plus one space per word."""

    def match_word(acc: Column, word: Column) -> Column:
        offset = array_position(F.slice(two, acc["next"], _LOOKAHEAD_WORDS), word).cast(
            "int"
        )
        matched_length = acc["letters"] + when(
            offset > 0, F.length(word) + 1
        ).otherwise(0)
        return struct(
            (acc["next"] + offset).alias("next"), matched_length.alias("letters")
        )

    return aggregate(
        one, struct(lit(1).alias("next"), lit(0).alias("letters")), match_word
    )["letters"]


def _find_duplicate_positions(
    steps: CheckpointStore, occurrences: DataFrame
) -> DataFrame:
    """Collect, per ``row_key``, the positions of lines that are not the first in their ``group``."""
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "pos"
    )
    duplicate_groups = steps.store(
        occurrences.groupBy("group").count().where("count > 1").select("group")
    )
    occurrences = steps.store(
        join_lookup_table(occurrences, duplicate_groups, ["group"], "left_semi")
    )
    first_occurrences = occurrences.groupBy("group").agg(F.min(sort_key).alias("first"))
    duplicates = skew_safe_join(occurrences, first_occurrences, ["group"]).where(
        sort_key != col("first")
    )
    return duplicates.groupBy("row_key").agg(collect_set("pos").alias("removed"))


def _without(lines: Column, positions: Column) -> Column:
    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda pos: all_lines[pos]), "\n"
        )

    # Passing the array as a lambda argument splits the text once, rather than once per line.
    return transform(array(lines), join_remaining_lines)[0]
