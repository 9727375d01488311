"""Temperature-based source mixing, using only DataFrame functions.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the original distribution, and
0 weights all sources equally. The exponent is found by bisection. Each source is then sampled, in permuted
blocks of documents, for as many epochs as its share of the token budget requires.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matchlake.llm.frames import (
    WORD_PATTERN,
    CheckpointStore,
    join_lookup_table,
    stored,
    unpack_document_columns,
)


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for the source mixture.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    ``max_epochs`` caps the epochs per source and takes precedence if the two conflict. ``budget`` is the
    number of tokens to sample, and defaults to the corpus's token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sampled copy of a document, with ``n_tokens``, ``epoch`` (from 0) and ``position``.

    Sorting by ``position``, from 0 to 1, interleaves the sources' blocks evenly. ``token_count`` is a
    document's size and defaults to its word count. Every ``source`` meets its budget to within half a
    document, where rows with the same ``doc_id`` and ``text`` are sampled as a unit. A null source is
    treated like any other. Sources with no tokens get no weight and are dropped.
    """
    token_count = zeroifnull(
        regexp_count("text", lit(WORD_PATTERN)) if token_count is None else token_count
    ).cast("long")
    keyed = documents.select(
        struct("*").alias("document"),
        xxhash64("source").alias("source_key"),
        xxhash64("doc_id", "text", lit(config.seed)).alias("draw"),
        token_count.alias("n_tokens"),
    )
    with CheckpointStore() as checkpoints:
        doc_sizes = checkpoints.store(keyed.drop("document"))
        source_totals = checkpoints.store(
            doc_sizes.groupBy("source_key")
            .agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents"))
            .where("tokens > 0")
        )
        plan = stored(
            _with_cutoffs(
                checkpoints,
                doc_sizes,
                checkpoints.store(_with_epochs(source_totals, config)),
                config.seed,
            )
        )

    last_epoch = floor("epochs")
    in_last_epoch = struct(_turn(last_epoch, config.seed).alias("turn"), "draw") <= col(
        "cut"
    )
    n_copies = (last_epoch + when(in_last_epoch, 1).otherwise(0)).cast("int")
    sampled = join_lookup_table(keyed, plan, ["source_key"]).select(
        "*", posexplode(array_repeat(lit(0), n_copies))
    )
    epoch = col("pos").cast("long")
    blocks_read = last_epoch * col("blocks") + zeroifnull(col("cut.turn") + 1)
    position = (epoch * col("blocks") + _turn(epoch, config.seed) + 0.5) / blocks_read
    passthrough_columns = unpack_document_columns(
        documents, "n_tokens", "epoch", "position"
    )
    return sampled.select(
        *passthrough_columns,
        "n_tokens",
        col("pos").alias("epoch"),
        position.alias("position"),
    )


def find_exponent(sources_by_size: dict[int, int], config: MixtureConfig) -> float:
    """Find the largest exponent that meets the entropy target, raised if needed to respect ``max_epochs``."""
    total_tokens = _power_sum(sources_by_size, 1)
    budget = total_tokens if config.budget is None else config.budget
    if budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens take more than {config.max_epochs} epochs of the corpus"
        )

    def is_below_min_entropy(exponent: float) -> bool:
        total_weight = _power_sum(sources_by_size, exponent)
        weights = (
            (size**exponent / total_weight, count)
            for size, count in sources_by_size.items()
        )
        entropy = -sum(count * weight * math.log(weight) for weight, count in weights)
        return entropy < config.entropy * math.log(sum(sources_by_size.values()))

    def is_within_max_epochs(exponent: float) -> bool:
        smallest_source_epochs = (
            budget
            * min(sources_by_size) ** (exponent - 1)
            / _power_sum(sources_by_size, exponent)
        )
        return smallest_source_epochs <= config.max_epochs

    return max(
        _binary_search(is_below_min_entropy), _binary_search(is_within_max_epochs)
    )


def _binary_search(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _power_sum(sources_by_size: dict[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sources_by_size.items())


def _with_epochs(source_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``epochs`` and ``blocks``, a power of two near the square root of its row count."""
    # Safe to collect: regardless of the source count, T tokens allow fewer than sqrt(2 T) distinct sizes.
    sources_by_size = dict(source_totals.groupBy("tokens").count().collect())
    epochs = lit(0.0)
    if sources_by_size:
        exponent = find_exponent(sources_by_size, config)
        budget = (
            _power_sum(sources_by_size, 1) if config.budget is None else config.budget
        )
        epochs = F.round(
            budget
            / _power_sum(sources_by_size, exponent)
            * F.pow("tokens", exponent - 1),
            12,
        )
    n_blocks = F.pow(2, ceil(log2("documents") / 2)).cast("long")
    return source_totals.withColumns({"epochs": epochs, "blocks": n_blocks})


def _with_cutoffs(
    checkpoints: CheckpointStore, doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add ``cut``: the block position and hash of the last document in each source's partial epoch.

    One window runs over a source's blocks and another within a single block, so neither window partition
    exceeds roughly the square root of the source's row count.
    """

    def sum_preceding_tokens(order_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source_key").orderBy(order_by)
        ) - col("size")

    remainder = (col("epochs") % 1 * col("tokens")).alias("remainder")
    scheduled_docs = join_lookup_table(doc_sizes, sources, ["source_key"]).select(
        "source_key",
        "draw",
        "n_tokens",
        remainder,
        _turn(floor("epochs"), seed).alias("turn"),
    )
    last_blocks = checkpoints.store(
        scheduled_docs.groupBy("source_key", "remainder", "turn")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("room", col("remainder") - sum_preceding_tokens("turn"))
        .where("room > 0 AND room <= size")
        .select("source_key", "turn", "room")
    )
    fits_budget = sum_preceding_tokens("draw") + col("size") / 2 <= col("room")
    cutoff_hash = coalesce(
        F.max(when(col("fits"), col("draw"))), lit(-(2**63))
    ).alias("draw")
    cutoffs = (
        join_lookup_table(scheduled_docs, last_blocks, ["source_key", "turn"])
        .groupBy("source_key", "turn", "room", "draw")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("fits", fits_budget)
        .groupBy("source_key", "turn")
        .agg(cutoff_hash)
    )
    cutoffs = cutoffs.select("source_key", struct("turn", "draw").alias("cut"))
    return sources.join(cutoffs, "source_key", "left")


def _turn(epoch: Column, seed: int) -> Column:
    """Return the position of a document's block in an epoch. Any odd stride permutes 2^n blocks."""
    hashes = (xxhash64("source_key", epoch, lit(seed), lit(salt)) for salt in range(2))
    stride, offset = (pmod(hash_value, "blocks") for hash_value in hashes)
    return pmod(pmod("draw", "blocks") * stride.bitwiseOR(1) + offset, "blocks")
