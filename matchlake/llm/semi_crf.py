"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over passages of text.

A segmentation splits a passage into outside (O) tokens, which score zero, and labelled segments of up to
``MAX_TOKENS`` tokens. A segment is scored using hashed features of the whole span and its context, and
adjacent segments add a transition score for their pair of labels.
"""

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from matchlake.llm.arrays import GOLDEN_RATIO_64, RaggedArray, sizes_to_offsets

MAX_TOKENS = 15
FEATURE_BITS = 18
_CONTEXT_WINDOW = 3
_TOKENS_PER_BATCH = 2048
_TOKEN = re.compile(r"\w+|\S")

Segment = tuple[int, int, int, int]


class TokenizedPassages:
    """Flattened tokens of a batch of passages, with feature extraction for candidate segments."""

    def __init__(self, passages: Sequence[str], word_classes: Mapping[str, str]):
        tokens_by_passage = [list(_TOKEN.finditer(passage)) for passage in passages]
        tokens = [
            token for passage_tokens in tokens_by_passage for token in passage_tokens
        ]
        self.layout = RaggedArray(
            np.arange(len(tokens)), sizes_to_offsets(list(map(len, tokens_by_passage)))
        )
        self.owners, self.positions = self.layout.owners, self.layout.positions
        self.room = self.layout.sizes[self.owners] - self.positions
        self.starts, self.ends = (
            np.array([token.span() for token in tokens], int).reshape(-1, 2).T
        )
        vocab: dict[str, int] = {}
        token_ids = [vocab.setdefault(token[0], len(vocab)) for token in tokens]
        vocab_features = np.array(
            [_token_features(token, word_classes) for token in vocab], np.uint64
        ).reshape(-1, 5)
        self._words, self._openings, self._kinds, self._shapes, self._digits = (
            vocab_features[token_ids].T.copy()
        )
        self._attached = (
            (self.starts == np.roll(self.ends, 1)) & (self.positions > 0)
        ).astype(np.uint64)

    def features(self, start_tokens: np.ndarray) -> np.ndarray:
        """Return row indices into the weight matrix, indexed by (feature, start token, length - 1)."""
        lengths = np.arange(1, MAX_TOKENS + 1)
        max_lengths = self.room[start_tokens, None]
        first = start_tokens[:, None]
        last = first + np.minimum(lengths, max_lengths) - 1
        next_token = np.minimum(last + 1, len(self.room) - 1)

        def hash_span(values: np.ndarray) -> np.ndarray:
            tokens = values[last] + self._attached[last] * (lengths > 1)
            return (tokens * GOLDEN_RATIO_64 ** lengths.astype(np.uint64)).cumsum(1)

        def lag(values: np.ndarray, offset: int) -> np.ndarray:
            return values[np.maximum(first - offset, 0)] * (
                self.positions[first] >= offset
            )

        kinds_hash = hash_span(self._kinds)
        num_tokens = lengths.astype(np.uint64)
        left = lag(self._kinds, 1) + self._attached[first]
        right = (self._kinds[next_token] + self._attached[next_token]) * (
            lengths < max_lengths
        )
        features = [
            (num_tokens,),
            (kinds_hash,),
            (hash_span(self._shapes),),
            (self._digits[last].cumsum(1), num_tokens),
            (self._kinds[first], self._kinds[last]),
            (self._openings[first], num_tokens),
            (left, self._kinds[first]),
            (self._kinds[last], right),
            (kinds_hash, left),
            (kinds_hash, right),
            (num_tokens, left, lag(self._kinds, 2)),
            (num_tokens, left, lag(self._kinds, 2), lag(self._kinds, 3)),
            *(
                (kinds_hash, lag(self._words, offset))
                for offset in range(1, _CONTEXT_WINDOW + 1)
            ),
        ]
        weight_indices = np.empty((len(features), *last.shape), np.int32)
        for feature_idx, parts in enumerate(features):
            hashes = np.full((1, 1), feature_idx, np.uint64)
            for part in parts:
                hashes = (hashes ^ hashes >> 31 ^ part) * GOLDEN_RATIO_64
            weight_indices[feature_idx] = hashes >> 64 - FEATURE_BITS
        return weight_indices


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with a weight per hashed feature and label, and a transition score per label pair."""

    weights: np.ndarray
    transitions: np.ndarray
    # Negative so that an untrained model prefers outside tokens to any segment.
    bias: float = -6.0

    def scores(self, features: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return segment scores indexed by (start token, length - 1, label), or -inf past the passage end."""
        total = np.full(
            (*features.shape[1:], len(self.transitions)), self.bias, np.float32
        )
        for weight_indices in features:
            total += self.weights.take(weight_indices, axis=0)
        total[np.arange(MAX_TOKENS) >= max_lengths[:, None]] = -np.inf
        return total

    def best_segments(self, passages: TokenizedPassages) -> list[Segment]:
        """Decode each passage's best segmentation into (passage, label, start, end), with character offsets."""
        # Prune segments that cannot beat outside tokens even with the best transition on both sides.
        max_transition_gain = self.transitions.max(
            axis=0, initial=0
        ) + self.transitions.max(axis=1, initial=0)
        candidates = []
        for batch_start in range(0, len(passages.room), _TOKENS_PER_BATCH):
            start_tokens = passages.layout.values[
                batch_start : batch_start + _TOKENS_PER_BATCH
            ]
            scores = self.scores(
                passages.features(start_tokens), passages.room[start_tokens]
            )
            rows, length_idx, labels = np.nonzero(scores > -max_transition_gain)
            columns = (
                start_tokens[rows],
                start_tokens[rows] + length_idx + 1,
                labels,
                scores[rows, length_idx, labels],
            )
            candidates += zip(*(column.tolist() for column in columns))
        return [
            (
                int(passages.owners[start]),
                label,
                int(passages.starts[start]),
                int(passages.ends[end - 1]),
            )
            for start, end, label in viterbi_decode(
                candidates, self.transitions.tolist(), passages.positions
            )
        ]


def viterbi_decode(
    segments: list[tuple], transitions: list[list[float]], positions: np.ndarray
) -> list[tuple]:
    """Run Viterbi decoding over (start token, end, label, score) segments sorted by start token.

    Return (start token, end, label) for the non-overlapping segments with the highest total score.
    """
    paths_by_end: dict[int, dict[int, tuple]] = {}
    best_outside = (0.0, None)
    for start, end, label, score in [*segments, (len(positions) + 1, 0, None, 0.0)]:
        for prev_end in [
            pos
            for pos in paths_by_end
            if pos < start or pos == start and not positions[start]
        ]:
            best_outside = max(
                best_outside,
                *paths_by_end.pop(prev_end).values(),
                key=lambda path: path[0],
            )
        if label is not None:
            predecessors = paths_by_end.get(start, {}).items()
            adjacent_paths = (
                (total + transitions[prev][label], backpointer)
                for prev, (total, backpointer) in predecessors
            )
            total, backpointer = max(
                [best_outside, *adjacent_paths], key=lambda path: path[0]
            )
            if (
                total + score
                > paths_by_end.setdefault(end, {}).get(label, (-np.inf,))[0]
            ):
                paths_by_end[end][label] = total + score, (
                    backpointer,
                    (start, end, label),
                )
    best_path, backpointer = [], best_outside[1]
    while backpointer:
        backpointer, segment = backpointer
        best_path.append(segment)
    return best_path[::-1]


def fit(
    passages: TokenizedPassages,
    gold_segments: Sequence[Segment],
    num_labels: int,
    epochs: int,
    batch_size: int = 32,
) -> SemiCrf:
    """Fit the model by maximising the likelihood of the gold segmentations with AdaGrad.

    Gold segments are ignored if they do not align with token boundaries, exceed ``MAX_TOKENS``, or
    overlap an earlier one.
    """
    model = SemiCrf(
        np.zeros((2**FEATURE_BITS, num_labels), np.float32),
        np.zeros((num_labels, num_labels)),
    )
    lengths, labels = _labels_by_token(passages, gold_segments)
    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.full_like(model.transitions, 100)
    rng = np.random.default_rng(0)
    by_size = np.flatnonzero(passages.layout.sizes)
    by_size = by_size[
        np.argsort(passages.layout.sizes[by_size] + rng.normal(0, 5, len(by_size)))
    ]
    batches = [
        passages.layout.take(by_size[i : i + batch_size])
        for i in range(0, len(by_size), batch_size)
    ]
    for batch_idx in rng.permuted(
        np.tile(np.arange(len(batches)), (epochs, 1)), axis=1
    ).ravel():
        tokens = batches[batch_idx].values
        features = passages.features(tokens)
        scores = model.scores(features, passages.room[tokens])
        score_grad, transition_grad = expected_counts(
            scores, model.transitions, batches[batch_idx]
        )
        gold_rows = np.flatnonzero(lengths[tokens])
        gold_starts = tokens[gold_rows]
        score_grad[gold_rows, lengths[gold_starts] - 1, labels[gold_starts]] -= 1
        gold_starts = gold_starts[lengths[gold_starts] < passages.room[gold_starts]]
        next_tokens = gold_starts + lengths[gold_starts]
        np.subtract.at(
            transition_grad,
            (labels[gold_starts], labels[next_tokens]),
            lengths[next_tokens] > 0,
        )

        start, length_idx, label = np.nonzero(np.abs(score_grad) > 1e-3)
        flat_indices, inverse = np.unique(
            (features[:, start, length_idx] * num_labels + label).ravel(),
            return_inverse=True,
        )
        weight_grad = np.bincount(
            inverse, np.tile(score_grad[start, length_idx, label], len(features))
        )
        weight_sq_grads.ravel()[flat_indices] += np.square(weight_grad)
        model.weights.ravel()[flat_indices] -= (
            0.7 * weight_grad / np.sqrt(weight_sq_grads.ravel()[flat_indices])
        )
        transition_sq_grads += np.square(transition_grad)
        model.transitions[:] -= 0.7 * transition_grad / np.sqrt(transition_sq_grads)
    return model


def expected_counts(
    scores: np.ndarray, transitions: np.ndarray, batch: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm."""
    seq_len = batch.sizes.max()
    num_labels = len(transitions)
    exp_transitions = np.exp(transitions)
    potentials = np.zeros((seq_len, len(batch), MAX_TOKENS, num_labels))
    potentials[batch.positions, batch.owners] = np.exp(scores.clip(max=30))
    # Forward pass: sum over segmentations up to each token boundary that end outside, end a label or start one.
    alpha_outside = np.ones((seq_len + 1, len(batch), 1))
    alpha_end = np.zeros((len(batch), seq_len + MAX_TOKENS + 1, num_labels))
    alpha_start, beta_start = np.zeros((2, seq_len, len(batch), num_labels))
    for t in range(seq_len):
        alpha_start[t] = alpha_outside[t] + alpha_end[:, t] @ exp_transitions
        alpha_outside[t + 1] = alpha_outside[t] + alpha_end[:, t].sum(
            axis=1, keepdims=True
        )
        alpha_end[:, t + 1 : t + 1 + MAX_TOKENS] += (
            alpha_start[t, :, None] * potentials[t]
        )
    # Backward pass: the same sums from each boundary onwards, normalised by the partition function.
    beta_outside = 1 / (
        alpha_outside[seq_len] + alpha_end[:, seq_len].sum(axis=1, keepdims=True)
    )
    beta_end = np.zeros_like(alpha_end)
    beta_end[:, seq_len] = beta_outside
    for t in reversed(range(seq_len)):
        potentials[t] *= beta_end[:, t + 1 : t + 1 + MAX_TOKENS]
        beta_start[t] = potentials[t].sum(axis=1)
        beta_end[:, t] = beta_outside + beta_start[t] @ exp_transitions.T
        beta_outside = beta_outside + beta_start[t].sum(axis=1, keepdims=True)
    marginals = (
        potentials[batch.positions, batch.owners]
        * alpha_start[batch.positions, batch.owners, None]
    )
    return (
        marginals,
        np.einsum("bta,tbk->ak", alpha_end[:, :seq_len], beta_start) * exp_transitions,
    )


def _labels_by_token(
    passages: TokenizedPassages, gold_segments: Sequence[Segment]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and label of the gold segment starting at each token, or zeros if there is none."""
    lengths, labels = np.zeros((2, len(passages.room)), int)
    prev_end = 0
    for passage_idx, label, start, end in sorted(
        gold_segments, key=lambda segment: (segment[0], segment[2])
    ):
        tokens = passages.layout[passage_idx]
        span_tokens = tokens[
            (passages.starts[tokens] >= start) & (passages.ends[tokens] <= end)
        ]
        is_valid = 0 < len(span_tokens) <= MAX_TOKENS and span_tokens[0] >= prev_end
        if is_valid and (
            passages.starts[span_tokens[0]],
            passages.ends[span_tokens[-1]],
        ) == (start, end):
            lengths[span_tokens[0]], labels[span_tokens[0]], prev_end = (
                len(span_tokens),
                label,
                span_tokens[-1] + 1,
            )
    return lengths, labels


def _token_features(token: str, word_classes: Mapping[str, str]) -> tuple[int, ...]:
    """Return hashes of a token's lowercase form, prefix, kind and shape (kind and size), plus its digit count."""
    if token.isdigit():
        kind = "digits"
    elif token.isalpha():
        kind = "Title" if token.istitle() else "UPPER" if token.isupper() else "lower"
    else:
        kind = "mixed" if len(token) > 1 else token
    kind = word_classes.get(token, kind)
    size = len(token) if kind == "digits" else (len(token) // 3).bit_length()
    features = token.lower(), token[:4], kind, f"{kind} {size}"
    return *(zlib.crc32(feature.encode()) for feature in features), sum(
        map(str.isdigit, token)
    )
