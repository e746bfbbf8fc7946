"""Candidate segment generation and segment-level feature extraction for the PII model."""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from linkstrata.llm.pii_rules import is_octet, luhn_sum
from linkstrata.llm.ragged import Ragged
from linkstrata.llm.words import combine_hashes

MAX_TOKENS = 16
FEATURE_BITS = 17

# Every entity type contains a digit, an at sign (possibly spelled out in brackets) or an
# honorific. A candidate segment must contain one of these triggers.
TRIGGER = r"[0-9@]+|[\[(](?:at|AT)[\])]|\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra)\b"

_TRIGGER = re.compile(TRIGGER, re.ASCII)
_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_CONTEXT_TOKENS = 3


def _hash(text: str) -> int:
    return zlib.crc32(text.encode()) + 1


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return word, shape and sized-shape hashes, digit count, two Luhn sums and an over-255 flag."""
    digits = token if token.isascii() and token.isdigit() else ""
    if digits:
        shape, length_bucket = "9", min(len(token), 20)
    elif token.isalpha():
        shape = "Aa" if token.istitle() else "a"
        length_bucket = int(len(token) >= 30)
    elif token.isalnum():
        shape = "f9" if re.fullmatch("[0-9a-fA-F]+", token) else "a9"
        length_bucket = min(len(token) // 5, 4)
    else:
        shape, length_bucket = token, 0
    return (
        _hash(token.lower() if token.isalpha() else shape),
        _hash(shape),
        _hash(f"{shape}{length_bucket}"),
        len(digits),
        luhn_sum(digits),
        luhn_sum(digits + "0"),
        not is_octet(digits),
    )


class Segments:
    """The concatenated tokens of a batch of texts, and their candidate segments.

    ``tokens`` holds each text's token start offsets. Tokens too far from a trigger to be part of a
    candidate or its context are pruned, since they are labelled the same in every segmentation.
    """

    def __init__(self, texts: Sequence[str]):
        starts, words, trigger_masks, token_counts = [], [], [], []
        for text in texts:
            matches = list(_TOKEN.finditer(text))
            token_starts = np.array([match.start() for match in matches], np.int64)
            trigger_indices = (
                np.searchsorted(
                    token_starts,
                    [match.start() for match in _TRIGGER.finditer(text)],
                    "right",
                )
                - 1
            )
            radius, indices = MAX_TOKENS + _CONTEXT_TOKENS, np.arange(len(token_starts))
            near_trigger = np.searchsorted(
                trigger_indices, indices + radius
            ) > np.searchsorted(trigger_indices, indices - radius)
            starts.append(token_starts[near_trigger])
            trigger_masks.append(np.isin(indices[near_trigger], trigger_indices))
            words += [matches[index][0] for index in indices[near_trigger].tolist()]
            token_counts.append(near_trigger.sum())
        self.tokens = Ragged(
            np.concatenate([np.zeros(0, np.int64), *starts]), token_counts
        )
        self.ends = self.tokens.values + np.array(list(map(len, words)), np.int64)
        self._is_trigger = np.concatenate([np.zeros(0, bool), *trigger_masks])
        word_features = {word: _extract_token_features(word) for word in set(words)}
        self._traits = (
            np.array([word_features[word] for word in words], np.int64).reshape(-1, 7).T
        )

    def _context(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens away from each token, or 0 if outside its text."""
        text_indices = self.tokens.owners()
        neighbours = np.arange(len(text_indices)) + offset
        in_bounds = (neighbours >= self.tokens.offsets[text_indices]) & (
            neighbours < self.tokens.offsets[text_indices + 1]
        )
        return np.where(in_bounds, values.take(neighbours, mode="clip"), 0)

    def candidates(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each segment length with its candidates' first-token indices and feature ids."""
        word, shape, sized_shape, token_digits, luhn_even, luhn_odd, exceeds_octet = (
            self._traits
        )
        starts = self.tokens.values
        is_adjacent = (starts == self._context(self.ends, -1)) & (starts > 0)
        left_words = [
            self._context(word, -distance) for distance in range(1, _CONTEXT_TOKENS + 1)
        ]
        left_context = combine_hashes(self._context(shape, -1), is_adjacent)
        right_context = combine_hashes(
            self._context(shape, 1), self._context(is_adjacent, 1)
        )
        left_bigram = combine_hashes(
            left_context, self._context(shape, -2), self._context(is_adjacent, -1)
        )
        right_bigram = combine_hashes(
            right_context, self._context(shape, 2), self._context(is_adjacent, 2)
        )

        # Extend segments leftwards from their last token, so that Luhn digit positions stay fixed.
        last = np.arange(len(starts))
        n_preceding = last - self.tokens.offsets[self.tokens.owners()]
        segment_shape, sized_segment_shape = np.zeros((2, len(last)), np.uint64)
        n_digits, checksum, n_over_255, n_gaps, n_triggers, n_at_signs = np.zeros(
            (6, len(last)), np.int64
        )
        for length in range(1, MAX_TOKENS + 1):
            first = np.maximum(last - length + 1, 0)
            has_gap = ~is_adjacent.take(first + 1, mode="clip") & (length > 1)
            segment_shape = combine_hashes(segment_shape, shape[first], has_gap)
            sized_segment_shape = combine_hashes(
                sized_segment_shape, sized_shape[first], has_gap
            )
            checksum += np.where(n_digits % 2, luhn_odd[first], luhn_even[first])
            n_digits += token_digits[first]
            n_over_255 += exceeds_octet[first]
            n_gaps += has_gap
            n_triggers += self._is_trigger[first]
            n_at_signs += shape[first] == _hash("@")
            valid_ends = np.flatnonzero((n_triggers > 0) & (n_preceding >= length - 1))
            first, digit_count = first[valid_ends], np.minimum(n_digits[valid_ends], 24)
            passes_luhn = (checksum[valid_ends] % 10 == 0) & (digit_count >= 12)
            coarse_shape = (
                np.minimum(n_at_signs[valid_ends], 2),
                n_gaps[valid_ends] > 0,
                shape[first],
                shape[valid_ends],
            )
            features = [
                (np.zeros_like(valid_ends),),
                (segment_shape[valid_ends],),
                (segment_shape[valid_ends], n_over_255[valid_ends] > 0),
                (sized_segment_shape[valid_ends], passes_luhn),
                (digit_count, passes_luhn),
                coarse_shape,
                (word[first],),
                (left_context[first], shape[first]),
                (right_context[valid_ends], shape[valid_ends]),
                (left_bigram[first],),
                (right_bigram[valid_ends],),
                *((left_word[first], coarse_shape[-1]) for left_word in left_words),
            ]
            hashes = [
                combine_hashes(np.full(len(valid_ends), i), *parts)
                for i, parts in enumerate(features)
            ]
            yield length, first, (np.stack(hashes, axis=1) >> 64 - FEATURE_BITS).astype(
                np.int32
            )
