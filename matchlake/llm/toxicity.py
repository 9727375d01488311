"""Toxicity scores from a factorization machine over hashed terms.

Each term has a linear weight and a latent factor vector, and each pair of terms in a text adds the dot
product of their vectors to the score. This lets the model learn interactions that a linear model cannot,
such as an insult being more toxic when it occurs with the name of a group. A term is selected as a feature
if it predicts the label on its own, or if it is frequent and predictive together with another term.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    ln,
    xxhash64,
    zeroifnull,
)

from matchlake.llm.arrays import (
    RaggedArray,
    list_offsets,
    sizes_to_offsets,
    find_sorted_indices,
    split_words,
    hash_strings,
)
from matchlake.llm.frames import CheckpointStore, batched_text_udf, sanitize_text

STEM_LENGTH = 4
THRESHOLD = 0.3
_TERM_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` and ``max_terms`` bound the size of the training data.

    Up to ``max_terms`` individually significant terms are selected, and up to ``max_terms`` other frequent
    terms are tested for pairwise interactions.
    """

    max_examples: int = 50_000
    max_terms: int = 4096
    # Critical value of the likelihood-ratio statistic at p = 0.001.
    min_evidence: float = 10.83
    rank: int = 8
    weight_penalty: float = 0.3
    factor_penalty: float = 2.0
    updates: int = 1500
    batch_size: int = 256
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: term hashes in ascending order, with a weight and a factor vector for each."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        term_hashes = hashed_terms(texts, only=self.terms)
        return pa.array(
            self.predict(
                RaggedArray(
                    find_sorted_indices(self.terms, term_hashes.values),
                    term_hashes.offsets,
                )
            )[0]
        )

    def predict(self, term_ids: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability and the sum of factor vectors for each list of term ids."""
        factors = self.factors[term_ids.values]
        factor_sums = term_ids.sums(factors)
        unary_sums = term_ids.sums(
            self.weights[term_ids.values] - np.square(factors).sum(axis=1) / 2
        )
        logits = self.bias + unary_sums + np.square(factor_sums).sum(axis=1) / 2
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on the documents that appear in ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    At most ``config.max_examples`` documents are sampled by hash, then deduplicated by text.
    Null ids and labels are ignored, and conflicting labels resolve to 1. Without labels, every text scores
    just under the threshold.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id").limit(
        config.max_examples
    )
    texts = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    hash_terms_udf = batched_text_udf(
        lambda batch: hashed_terms(batch).to_arrow(), "array<long>"
    )

    with CheckpointStore() as checkpoints:
        examples = checkpoints.store(
            texts.select(hash_terms_udf("text").alias("terms"), "toxic")
        )
        significant_terms, frequent_terms = _select_candidate_terms(
            checkpoints, examples, config
        )
        terms = np.union1d(significant_terms, frequent_terms)

        def encode_terms(hash_lists: pa.Array) -> pa.Array:
            term_hashes = RaggedArray.from_arrow(hash_lists)
            term_ids = find_sorted_indices(
                terms, term_hashes.values.view(np.uint64)
            ).astype(np.int32)
            return (
                RaggedArray(term_ids, term_hashes.offsets)
                .where(term_ids >= 0)
                .to_arrow()
            )

        term_ids_col = arrow_udf(encode_terms, "array<int>")("terms").alias("present")
        encoded = checkpoints.store(
            examples.select(term_ids_col, "toxic", xxhash64("terms").alias("draw"))
        )
        sample = encoded.orderBy("draw", "toxic").limit(config.max_examples)
        return _fit_on_executor(sample, terms, significant_terms, config)


def score(
    documents: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Only the full ``text`` is scored. Null or empty text gets the same score as text with no known terms.
    """
    scored = documents.withColumn("score", _toxicity_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_toxic_documents(
    documents: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``."""
    return documents.where(_toxicity_score(model) < threshold)


def hashed_terms(texts: pa.Array, only: np.ndarray | None = None) -> RaggedArray:
    """Return the distinct hashes of each text's lowercase alphanumeric tokens and their prefixes.

    Prefixes act as stems, so they also match word forms that were not seen in training.
    """
    vocabulary, words = split_words(texts)
    token_lists = pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+")
    tokens = token_lists.flatten()
    stems = pc.utf8_slice_codeunits(tokens, 0, STEM_LENGTH)
    terms = np.column_stack([hash_strings(tokens), ~hash_strings(stems)]).ravel()
    mask = np.repeat(np.asarray(pc.binary_length(tokens)) > 0, 2)
    if only is not None:
        mask &= find_sorted_indices(only, terms) >= 0
    terms_by_word = RaggedArray(terms, 2 * list_offsets(token_lists)).where(mask)
    words = words.where(terms_by_word.sizes[words.values] > 0)
    term_hashes = terms_by_word.take(words.values)
    return RaggedArray(
        term_hashes.values, term_hashes.offsets[words.offsets]
    ).distinct()


def _toxicity_score(model: FactorizationMachine) -> Column:
    return batched_text_udf(model.probabilities, "double")(sanitize_text())


def _select_candidate_terms(
    checkpoints: CheckpointStore, examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant terms by G-test against the label, and the most frequent non-significant terms."""
    label_counts = count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias(
        "in_clean"
    )
    total_toxic, total_clean = map(lit, examples.agg(*label_counts).first())
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        pos_xlogx, neg_xlogx, total_xlogx = (
            zeroifnull(count * ln(count))
            for count in (positives, negatives, positives + negatives)
        )
        return pos_xlogx + neg_xlogx - total_xlogx

    split_log_likelihood = log_likelihood(in_toxic, in_clean) + log_likelihood(
        total_toxic - in_toxic, total_clean - in_clean
    )
    counts = (
        examples.select(explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(*label_counts)
    )
    counts = checkpoints.store(
        counts.withColumn(
            "evidence",
            2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean)),
        )
    )

    def collect_top_terms(condition: Column, sort_key: Column) -> np.ndarray:
        rows = (
            counts.where(condition)
            .orderBy(sort_key.desc(), "term")
            .limit(config.max_terms)
            .collect()
        )
        return np.array([row.term for row in rows], np.int64).view(np.uint64)

    is_significant = col("evidence") >= config.min_evidence
    return collect_top_terms(is_significant, col("evidence")), collect_top_terms(
        ~is_significant, in_toxic + in_clean
    )


def _fit_on_executor(
    sample: DataFrame,
    terms: np.ndarray,
    significant_terms: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Train on the bounded, ordered ``sample`` in a single task. Only the model is collected to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_ids, labels = [], []
        for batch in batches:
            term_ids.append(batch["present"].cast(_TERM_IDS_TYPE))
            labels += batch["toxic"].to_pylist()
        term_ids = RaggedArray.from_arrow(pa.chunked_array(term_ids, _TERM_IDS_TYPE))
        model = _fit_model(
            term_ids, np.array(labels, float), terms, significant_terms, config
        )
        fields = (
            model.terms.view(np.int64),
            model.bias,
            model.weights,
            model.factors.ravel(),
        )
        yield pa.record_batch(
            [pa.array([field]) for field in fields],
            ["terms", "bias", "weights", "factors"],
        )

    schema = "terms array<long>, bias array<double>, weights array<double>, factors array<double>"
    [(selected_terms, bias, weights, factors)] = (
        sample.coalesce(1).mapInArrow(fit_partition, schema).collect()
    )
    selected_terms, factors = np.array(selected_terms, np.int64).view(
        np.uint64
    ), np.reshape(factors, (len(selected_terms), config.rank))
    return FactorizationMachine(
        selected_terms, np.array(bias), np.array(weights), factors
    )


def _fit_model(
    examples: RaggedArray,
    labels: np.ndarray,
    terms: np.ndarray,
    significant_terms: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model on ``significant_terms``, then refit if the interaction test selects additional terms."""

    def fit_predict(term_mask: np.ndarray) -> tuple[FactorizationMachine, np.ndarray]:
        features = examples.where(term_mask[examples.values])
        features = RaggedArray(
            (np.cumsum(term_mask) - 1)[features.values], features.offsets
        )
        model = _fit(terms[term_mask], features, labels, config)
        predicted = np.zeros(len(features))
        for rows in map(np.array, batched(range(len(features)), config.batch_size)):
            predicted[rows] = model.predict(features.take(rows))[0]
        return model, predicted

    significant_mask = np.isin(terms, significant_terms)
    model, predicted = fit_predict(significant_mask)
    selected_mask = _add_interaction_terms(
        significant_mask, examples, labels, predicted, config
    )
    return (
        model
        if np.array_equal(selected_mask, significant_mask)
        else fit_predict(selected_mask)[0]
    )


def _build_inverted_index(texts: list[np.ndarray], n_terms: int) -> RaggedArray:
    """Map each term to the indices of the ``texts`` that contain it, using the smallest integer dtype.

    Term ids must be unique within each text.
    """
    counts = np.zeros(n_terms, np.int64)
    for term_ids in texts:
        counts[term_ids] += 1
    offsets = sizes_to_offsets(counts)
    postings = np.empty(offsets[-1], np.min_scalar_type(len(texts)))
    write_offsets = offsets[:-1].copy()
    for row, term_ids in enumerate(texts):
        postings[write_offsets[term_ids]] = row
        write_offsets[term_ids] += 1
    return RaggedArray(postings, offsets)


def _add_interaction_terms(
    significant_mask: np.ndarray,
    examples: RaggedArray,
    labels: np.ndarray,
    predicted: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Return ``significant_mask`` plus both terms of each pair with significant residuals in a score test.

    Each term is tested against all others, so the threshold grows with the number of terms to correct for
    multiple comparisons. Unselected terms would only add noise to long texts.
    """
    residuals = labels - predicted
    # Floor the variance at the squared residual so that a single outlier cannot appear significant.
    variances = np.maximum(predicted * (1 - predicted), np.square(residuals))
    texts = [examples[row] for row in range(len(examples))]
    inverted_index = _build_inverted_index(texts, len(significant_mask))

    selected_mask = significant_mask.copy()
    sizes = examples.sizes
    for term in range(len(inverted_index)):
        residual_sums, variance_sums = np.zeros((2, len(selected_mask)))
        for batch in batched(inverted_index[term].tolist(), config.batch_size):
            rows = np.array(batch)
            cooccurring_terms = np.concatenate(
                [texts[row] for row in batch], dtype=np.intp
            )
            residual_sums += np.bincount(
                cooccurring_terms,
                np.repeat(residuals[rows], sizes[rows]),
                len(selected_mask),
            )
            variance_sums += np.bincount(
                cooccurring_terms,
                np.repeat(variances[rows], sizes[rows]),
                len(selected_mask),
            )
        selected_mask |= np.square(residual_sums) > variance_sums * (
            config.min_evidence + 2 * np.log(len(selected_mask))
        )
    return selected_mask


def _fit(
    terms: np.ndarray, examples: RaggedArray, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Minimise log loss with Adam, using an L1 penalty on weights and an L2 penalty on factors."""
    rng = np.random.default_rng(config.seed)
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 3)
    parameters = (
        np.log([prior_odds]),
        np.zeros(len(terms)),
        rng.normal(0, 0.01, (len(terms), config.rank)),
    )
    model = FactorizationMachine(terms, *parameters)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, config.updates + 1 if len(terms) else 0):
        rows = rng.integers(len(examples), size=config.batch_size)
        batch = examples.take(rows)
        predicted, factor_sums = model.predict(batch)
        errors = (predicted - labels[rows]) / len(rows)
        example_indices = batch.owners
        weight_grad = config.weight_penalty * np.sign(model.weights) / len(examples)
        factor_grad = config.factor_penalty * model.factors / len(examples)
        np.add.at(weight_grad, batch.values, errors[example_indices])
        other_factor_sums = factor_sums[example_indices] - model.factors[batch.values]
        np.add.at(
            factor_grad, batch.values, errors[example_indices, None] * other_factor_sums
        )

        learning_rate = config.learning_rate * (1 - step / config.updates)
        gradients = errors.sum(), weight_grad, factor_grad
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (np.square(gradient) - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return model
