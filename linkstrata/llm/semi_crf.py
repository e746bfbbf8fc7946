"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over `Segments`.

A labelling segments a text into outside (non-entity) tokens, which score 0, and entities of up to
`MAX_TOKENS` tokens, which are scored on span-level features. Adjacent labels add a transition
score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from linkstrata.llm.pii_rules import Span
from linkstrata.llm.pii_segments import FEATURE_BITS, MAX_TOKENS, Segments

Example = tuple[str, Sequence[Span]]

BATCH_EXAMPLES = 64
_OUTSIDE_LABEL = 0
_LOG_ZERO = -1e4


@dataclass(frozen=True)
class SemiCrf:
    """A model with ``weights[feature, kind]`` and ``transitions[label, next]``.

    Label 0 is the outside label.
    """

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def _promising(self, segments: Segments) -> list[tuple[int, int, int, float]]:
        """Return sorted ``(start, end, label, score)`` candidates that could be on a best path.

        An entity whose score is too low for its two transitions to offset always scores worse than
        labelling its tokens as outside, so pruning it does not affect the result.
        """
        min_score = -2 * np.ptp(self.transitions)
        candidates = []
        for length, starts, features in segments.candidates():
            scores = sum(self.weights[column] for column in features.T)
            row, kind = np.nonzero(scores >= min_score)
            columns = (starts[row], starts[row] + length, kind + 1, scores[row, kind])
            candidates += zip(*(column.tolist() for column in columns))
        return sorted(candidates)

    def _best_path(
        self, entities: list[tuple[int, int, int, float]]
    ) -> list[tuple[int, int, int]]:
        """Run Viterbi over one text's entities, assuming an outside token at each end."""
        trans = self.transitions.tolist()
        paths: list[tuple[float, int]] = []
        ending_at: dict[int, list[int]] = {}
        # Best (score, last entity index) among the paths that end in an outside token.
        outside = (0.0, -1)

        def extend_path(entity: int, label: int) -> tuple[float, int]:
            return paths[entity][0] + trans[entities[entity][2]][label], entity

        def advance_to(position: float) -> tuple[float, int]:
            ended = [
                e
                for end in list(ending_at)
                if end < position
                for e in ending_at.pop(end)
            ]
            return max(
                [outside, *(extend_path(entity, _OUTSIDE_LABEL) for entity in ended)]
            )

        for index, (start, end, label, score) in enumerate(entities):
            outside = advance_to(start)
            adjacent = (
                extend_path(entity, label) for entity in ending_at.get(start, ())
            )
            total, prev = max(
                [(outside[0] + trans[_OUTSIDE_LABEL][label], outside[1]), *adjacent]
            )
            paths.append((total + score, prev))
            ending_at.setdefault(end, []).append(index)
        path, index = [], advance_to(np.inf)[1]
        while index >= 0:
            path.append(entities[index][:3])
            index = paths[index][1]
        return path[::-1]

    def predict(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the entity spans of each text, decoding boundaries and kinds jointly."""
        segments = Segments(texts)
        text_idx = segments.tokens.owners()
        starts = segments.tokens.values
        ends = segments.ends
        entities_by_text = [[] for _ in texts]
        for entity in self._promising(segments):
            entities_by_text[text_idx[entity[0]]].append(entity)
        return [
            [
                Span(int(starts[start]), int(ends[end - 1]), self.kinds[label - 1])
                for start, end, label in self._best_path(entities)
            ]
            for entities in entities_by_text
        ]


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis)
    return max_values + np.log(
        np.exp(values - np.expand_dims(max_values, axis)).sum(axis)
    )


class TrainingBatch:
    """A batch of short examples and their gold labels, padded to equal length with outside tokens.

    A gold span that is not a candidate, or that overlaps an earlier one, is labelled as outside.
    """

    def __init__(self, examples: Sequence[Example], kinds: Sequence[str]):
        segments = Segments([text for text, _ in examples])
        tokens = segments.tokens
        lengths, start_groups, features = zip(*segments.candidates())
        starts = np.concatenate(start_groups)
        rows = tokens.owners_of(starts)
        self._features = np.concatenate(features)
        # The score tensor is indexed by (start token, length - 1, text, label).
        self._cells = (
            starts - tokens.offsets[rows],
            np.repeat(lengths, list(map(len, start_groups))) - 1,
            rows,
        )
        self._shape = (
            tokens.lengths.max() + 1,
            MAX_TOKENS,
            len(examples),
            len(kinds) + 1,
        )
        bounds = (rows, tokens.values[starts], segments.ends[starts + self._cells[1]])
        candidate_ids = {
            key: i for i, key in enumerate(zip(*(array.tolist() for array in bounds)))
        }
        self._true_entities = np.zeros((len(starts), len(kinds)), bool)
        self._true_moves = np.zeros((len(kinds) + 1,) * 2)
        for row, (_, spans) in enumerate(examples):
            labels, prev_end = [_OUTSIDE_LABEL], 0
            for start, end, kind in sorted(spans):
                candidate = candidate_ids.get((row, start, end))
                if (
                    candidate is not None
                    and (pos := self._cells[0][candidate]) >= prev_end
                ):
                    self._true_entities[candidate, kinds.index(kind)] = True
                    labels += [_OUTSIDE_LABEL] * int(pos > prev_end) + [
                        kinds.index(kind) + 1
                    ]
                    prev_end = pos + self._cells[1][candidate] + 1
            np.add.at(self._true_moves, (labels, [*labels[1:], _OUTSIDE_LABEL]), 1)

    def loss_and_gradient(
        self, model: SemiCrf
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Run forward-backward and return the negative log-likelihood, the active feature ids,
        the gradient of their weights, and the gradient of the transitions.
        """
        n_steps, _, n_texts, n_labels = self._shape
        entity_scores = sum(model.weights[column] for column in self._features.T)
        scores = np.full(self._shape, _LOG_ZERO)
        scores[:, 0, :, _OUTSIDE_LABEL] = 0
        scores[(*self._cells, slice(1, None))] = entity_scores

        # Log-space forward (alpha) and backward (beta) scores at each token boundary, indexed by
        # the label of the segment that ends there or, for the *_start arrays, starts there.
        alpha, beta = np.full((2, n_steps + MAX_TOKENS, n_texts, n_labels), _LOG_ZERO)
        alpha_start, beta_start = np.zeros((2, n_steps, n_texts, n_labels))
        alpha[0, :, _OUTSIDE_LABEL] = beta[n_steps, :, _OUTSIDE_LABEL] = 0
        for pos in range(n_steps):
            alpha_start[pos] = _logsumexp(alpha[pos, :, :, None] + model.transitions, 1)
            lags = np.arange(min(pos + 1, MAX_TOKENS))
            alpha[pos + 1] = _logsumexp(
                alpha_start[pos - lags] + scores[pos - lags, lags], 0
            )
        for pos in reversed(range(n_steps)):
            beta_start[pos] = _logsumexp(
                scores[pos] + beta[pos + 1 : pos + 1 + MAX_TOKENS], 0
            )
            beta[pos] = _logsumexp(model.transitions + beta_start[pos, :, None, :], 2)

        log_z = alpha[n_steps, :, _OUTSIDE_LABEL]
        starts, length_idx, rows = self._cells
        context_scores = (
            alpha_start[starts, rows] + beta[starts + length_idx + 1, rows]
        )[:, 1:]
        span_grad = (
            np.exp(context_scores + entity_scores - log_z[rows, None])
            - self._true_entities
        )
        trans_scores = (
            alpha[:n_steps, :, :, None] + model.transitions + beta_start[:, :, None, :]
        )
        trans_grad = (
            np.exp(trans_scores - log_z[:, None, None]).sum(axis=(0, 1))
            - self._true_moves
        )
        trans_grad[_OUTSIDE_LABEL, _OUTSIDE_LABEL] = 0
        is_active = np.abs(span_grad).max(axis=1, initial=0) > 1e-7
        feature_ids, inverse = np.unique(self._features[is_active], return_inverse=True)
        grads = np.repeat(span_grad[is_active], self._features.shape[1], axis=0)
        weight_grad = np.stack(
            [np.bincount(inverse.ravel(), grad, len(feature_ids)) for grad in grads.T],
            axis=1,
        )
        gold_score = (
            entity_scores[self._true_entities].sum()
            + (self._true_moves * model.transitions).sum()
        )
        return log_z.sum() - gold_score, feature_ids, weight_grad, trans_grad


def fit_semi_crf(
    examples: Sequence[Example], kinds: Sequence[str], epochs: int = 4, lr: float = 0.5
) -> SemiCrf:
    """Maximise the conditional likelihood of short labelled texts with AdaGrad."""
    order = np.random.default_rng(0).permutation(len(examples))
    batches = [
        TrainingBatch([examples[i] for i in indices], kinds)
        for indices in batched(order, BATCH_EXAMPLES)
    ]
    weights = np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32)
    transitions = np.zeros((len(kinds) + 1,) * 2)
    model = SemiCrf(tuple(kinds), weights, transitions)
    weight_accum = np.ones_like(weights)
    trans_accum = np.ones_like(transitions)
    for batch in batches * epochs:
        _, feature_ids, weight_grad, trans_grad = batch.loss_and_gradient(model)
        weight_accum[feature_ids] += weight_grad**2
        weights[feature_ids] -= lr * weight_grad / np.sqrt(weight_accum[feature_ids])
        trans_accum += trans_grad**2
        transitions -= lr / 4 * trans_grad / np.sqrt(trans_accum)
    return model
