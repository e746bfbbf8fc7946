"""Word-by-word comparison of two texts, which no built-in function offers."""

import sys
from collections.abc import Iterable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import udf

STRIP_WORDS = 16_384
WORD_CHANGES_SCHEMA = "words_kept int, words_added int, words_removed int"

# This module travels with each job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _common_prefix_length(old: Iterable[str], new: Iterable[str]) -> int:
    length = 0
    for old_word, new_word in zip(old, new):
        if old_word != new_word:
            break
        length += 1
    return length


def _bit_parallel_lcs_length(
    old: Sequence[str], new: Sequence[str], strip_words: int
) -> int:
    """The bit-vector method of Crochemore et al. (2001), one addition per row of the usual table.

    The columns are taken in strips that hand on their carries, which bounds the masks' memory.
    """
    length, carries = 0, bytearray(len(new))
    for start in range(0, len(old), strip_words):
        strip = old[start : start + strip_words]
        places = {}
        for place, word in enumerate(strip):
            places[word] = places.get(word, 0) | 1 << place
        width = len(strip)
        row = ones = (1 << width) - 1
        for index, word in enumerate(new):
            matched = row & places.get(word, 0)
            if matched or carries[index]:
                total = row + matched + carries[index]
                carries[index] = total >> width
                row = (total | (row - matched)) & ones
        length += width - row.bit_count()
    return length


def common_subsequence_length(
    old: Sequence[str], new: Sequence[str], strip_words: int = STRIP_WORDS
) -> int:
    """The exact length of the longest common subsequence. Equal ends cost only linear time."""
    head = _common_prefix_length(old, new)
    old, new = old[head:], new[head:]
    tail = _common_prefix_length(reversed(old), reversed(new))
    old = old[: len(old) - tail]
    new = new[: len(new) - tail]
    return head + tail + (_bit_parallel_lcs_length(old, new, strip_words) if new else 0)


def count_word_changes(before: Column, after: Column) -> Column:
    """A struct of `CHANGES` between two texts, split at white space. Null has no words."""

    @udf(WORD_CHANGES_SCHEMA, useArrow=True)
    def compare(old_text: str | None, new_text: str | None) -> tuple[int, int, int]:
        old = (old_text or "").split()
        new = (new_text or "").split()
        kept = common_subsequence_length(old, new)
        return kept, len(new) - kept, len(old) - kept

    return compare(before, after)
