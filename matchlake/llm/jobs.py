"""Jobs that run each operator with its default settings on the tables in a corpus directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_remove, col, crc32, lit, sha2, size

from matchlake.llm import (
    bpe,
    html_text,
    jaccard,
    language_model,
    line_dedup,
    mixing,
    neighbours,
    pii,
    quality,
    toxicity,
)
from matchlake.runtime import spread

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, partitioned across all cores even if it is a single small file."""
    return spread(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(vocab_dir, TOKENIZER_FILE))


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the fold excluded from training. Folds are assigned by the CRC32 of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def train_toxicity_model(
    documents: DataFrame, data_dir: str
) -> toxicity.FactorizationMachine:
    """Train a toxicity model on the corpus labels, excluding the held-out fold."""
    labels = documents.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.train(documents, labels.where(~is_held_out(TOXICITY_FOLDS)))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return checksums for comparing tokenizations."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(
        documents, read_vocabulary(tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. ``held_out`` flags the fold reserved for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score(documents, train_toxicity_model(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours, excluding itself, of each embedding whose id is divisible by ``query_stride``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    top_k = neighbours.nearest_neighbours(
        vectors, vectors.where(col("vec_id") % query_stride == 0), k
    )
    return top_k.orderBy("query_id", "rank")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a checksum covering only the pattern-matched spans."""
    documents = read_table(spark, data_dir, "documents")
    detections = pii.find(documents, pii.train(pii.make_examples(documents)))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    counts = (
        size(pattern_spans) - size(array_remove(pattern_spans.kind, kind))
        for kind in pii.PATTERN_KINDS
    )
    return detections.select(
        "doc_id",
        *(
            count.cast("long").alias(f"n_{kind}")
            for kind, count in zip(pii.PATTERN_KINDS, counts)
        ),
        sha2(pii.listed(pattern_spans), 256).alias("base_sha256"),
        pii.listed(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training order after rebalancing the corpus by source, with one row per document occurrence."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "n_tokens", "epoch", "position")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and whether it passes the outlier filter for its language and source."""
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return assessed.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences, and return each document's remaining text."""
    deduplicated = line_dedup.deduplicate_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "n_removed_lines", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model and a unigram baseline, both trained without the ``held_out`` fold."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.withColumn("held_out", is_held_out(LANGUAGE_MODEL_FOLDS))
    model = language_model.train(documents.where("NOT held_out"))
    scored = language_model.score_unigram_baseline(
        language_model.score(documents, model), model
    )
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page, preserving its layout."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    clustered = jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")
