"""Tokenize batches of texts into 64-bit hashes of words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkstrata.llm.batches import iter_slices
from linkstrata.llm.ragged import Ragged, concat_ranges, run_start_mask

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = first.astype(np.uint64)
    for other in others:
        combined *= _GOLDEN_RATIO
        combined += other.astype(np.uint64, copy=False)
    return mix64(combined)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash per sliding window of ``size`` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    return combine_hashes(*(hashes[shift : shift + count] for shift in range(size)))


class TokenizedTexts:
    """A batch of texts split into words on ``separators``, with ASCII case folding.

    ``source`` holds the bytes of each text followed by a space. ``starts`` holds each text's word
    offsets into ``source``, and ``sizes`` the length of each word in bytes.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        self.source = Ragged.of_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalized = (
            self.source.values.tobytes().translate(translation_table) + b" " * 8
        )
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        self.starts = Ragged(
            starts, np.diff(np.searchsorted(starts, self.source.offsets))
        )
        self.sizes = boundaries[1::2] - starts
        self._eight_bytes_from = np.ndarray(
            len(normalized) - 7, "<u8", normalized, strides=1
        )

    def leading_bytes(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        return (
            self._eight_bytes_from[self.starts.values]
            & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)]
        )

    def hashes(self) -> Ragged:
        """Hash each full word in eight-byte chunks."""
        hashes = mix64(self.leading_bytes())
        long_words = np.flatnonzero(self.sizes > 8)
        counts = (self.sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, counts)
        offsets = 8 * concat_ranges(1, counts)
        chunks = self._eight_bytes_from[self.starts.values[word_idx] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(self.sizes[word_idx] - offsets, 8)]
        hashes[long_words] += np.add.reduceat(
            combine_hashes(offsets, chunks), np.cumsum(counts) - counts
        )
        return Ragged(combine_hashes(self.sizes, hashes), self.starts.lengths)


def _shingle_sets_of_slice(texts: pa.Array, size: int) -> Ragged:
    words = TokenizedTexts(texts, WHITE_SPACE).hashes()
    # Zero-pad each text so that one with fewer than `size` words still yields a full shingle.
    starts = words.offsets[:-1] + (size - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (size - 1) * len(words), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    counts = np.maximum(words.lengths - size + 1, np.minimum(words.lengths, 1))
    shingles = Ragged(ngram_hashes(padded, size)[concat_ranges(starts, counts)], counts)
    for row in np.flatnonzero(counts > 1):
        shingles[row].sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.offsets[:-1][counts > 0]] = True
    return shingles.keep(distinct_mask)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    Words are split on ASCII whitespace. A text with fewer than ``size`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return Ragged.stack(
        [_shingle_sets_of_slice(batch, size) for batch in iter_slices(texts)]
    )
