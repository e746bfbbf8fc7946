"""Count BPE tokens without materialising them.

The merges are applied to every vocabulary string up front to find those that encode to a single
token, so a matching pre-token is counted with one set lookup. Vocabulary membership alone is not
enough, because a higher-priority merge can split the string differently. Only the remaining
pre-tokens go through BPE merging, and their counts are cached per task.
"""

import json
import re
import unicodedata
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from linkstrata.llm.batches import map_texts
from linkstrata.llm.frames import text_or_empty

MAX_CACHED_CHARS = 6 << 20

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_SYMBOL = {
    byte: 256 + n
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}

# Normalisers and word pattern of the lower-casing tokenizers that use the `PreTokenizer` fast path.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _to_symbols(text: str) -> str:
    return text.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)


def _from_symbols(symbols: str) -> str:
    return (
        symbols.translate(_SYMBOL_TO_BYTE)
        .encode("latin-1", "replace")
        .decode(errors="replace")
    )


class PreTokenizer:
    """Normalises a text and splits it into pre-tokens, exactly as the given tokenizer does.

    The tokenizer's own implementation tracks offsets and is slow. Lower-casing tokenizers use a
    single-regex fast path, but the two paths may use different Unicode versions. Each character is
    therefore checked against both when first seen, and any text containing a mismatched character
    falls back to the slow path.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        lowercases = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _LOWERCASE_NORMALIZERS
        splits_words = (
            config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
        )
        self._has_quick_way = lowercases and splits_words
        self._pattern = regex.compile(_WORD_PATTERN)
        self._tried: set[str] = set()
        self._disputed: set[str] = set()

    def _slowly(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            _from_symbols(piece) for piece, _ in self._splitter.pre_tokenize_str(text)
        ]

    def _quickly(self, text: str) -> list[str]:
        # The tokenizer lower-cases per character, so bypass Python's final-sigma rule.
        return self._pattern.findall(text.replace("Σ", "σ").lower())

    def __call__(self, text: str) -> list[str]:
        if not self._has_quick_way or not unicodedata.is_normalized("NFC", text):
            return self._slowly(text)
        characters = set(text)
        for character in characters - self._tried:
            probe = character.join("q0!q")
            is_unassigned = unicodedata.category(character) == "Cn"
            if is_unassigned or self._quickly(probe) != self._slowly(probe):
                self._disputed.add(character)
            self._tried.add(character)
        return (
            self._quickly(text)
            if self._disputed.isdisjoint(characters)
            else self._slowly(text)
        )


class BpeMerges:
    """The ranked merges of a byte-level BPE model."""

    def __init__(self, pairs: Iterable[list[str]], end_of_word_suffix: str):
        self._ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self._word_end = end_of_word_suffix

    def count(self, pre_token: str) -> int:
        """Return the token count after applying merges, lowest rank first, in O(n log n)."""
        parts: list[str | None] = list(_to_symbols(pre_token))
        parts[-1] += self._word_end
        n_tokens, get_rank = len(parts), self._ranks.get
        heap = [
            (rank, i)
            for i, rank in enumerate(map(get_rank, pairwise(parts)))
            if rank is not None
        ]
        heapify(heap)
        # Sentinel for both ends of the doubly linked list; it never matches a merge.
        parts.append(None)
        next_idx = list(range(1, n_tokens + 2))
        prev_idx = list(range(-1, n_tokens))
        while heap:
            rank, left = heappop(heap)
            right = next_idx[left]
            if get_rank((parts[left], parts[right])) != rank:
                continue
            merged = parts[left] + parts[right]
            before = prev_idx[left]
            after = next_idx[right]
            parts[left], parts[right], next_idx[left], prev_idx[after] = (
                merged,
                None,
                after,
                left,
            )
            n_tokens -= 1
            if (rank := get_rank((parts[before], merged))) is not None:
                heappush(heap, (rank, before))
            if (rank := get_rank((merged, parts[after]))) is not None:
                heappush(heap, (rank, left))
        return n_tokens


class TokenCounter:
    """Counts tokens using a byte-level BPE ``tokenizers`` file.

    No special tokens or padding are added, and texts are not truncated. A special token that
    appears in a text counts as one token. Only the calling process reads the file.
    """

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added = config["added_tokens"]
        unsupported = any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        unsupported |= any(
            tok[key] for tok in added for key in ("single_word", "lstrip", "rstrip")
        )
        unsupported |= bool(config["normalizer"]) and any(
            tok["normalized"] for tok in added
        )
        if (
            unsupported
            or model["type"] != "BPE"
            or "ByteLevel" not in str(config["pre_tokenizer"])
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        special_tokens = sorted(
            (tok["content"] for tok in added), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._pre_tokenize = PreTokenizer(tokenizer, config)
        self._merges = BpeMerges(model["merges"], end_of_word_suffix)
        vocab_strings = {
            _from_symbols(entry.removesuffix(end_of_word_suffix))
            for entry in model["vocab"]
            if entry.endswith(end_of_word_suffix)
        }
        self.whole = frozenset(
            string
            for string in vocab_strings
            if string and self._merges.count(string) == 1
        )
        self._merged: dict[str, int] = {}
        self._remembered_chars = 0

    def _count_by_merging(self, pre_tokens: list[str]) -> int:
        if self._remembered_chars > MAX_CACHED_CHARS:
            self._merged, self._remembered_chars = {}, 0
        for pre_token in set(pre_tokens).difference(self._merged):
            self._merged[pre_token] = self._merges.count(pre_token)
            self._remembered_chars += len(pre_token)
        return sum(map(self._merged.__getitem__, pre_tokens))

    def count(self, text: str) -> int:
        segments = self._specials.split(text)
        total = len(segments) - 1
        single_tokens = self.whole
        for pre_tokens in map(self._pre_tokenize, segments):
            to_merge = [
                pre_token for pre_token in pre_tokens if pre_token not in single_tokens
            ]
            total += len(pre_tokens) - len(to_merge) + self._count_by_merging(to_merge)
        return total

    def _count_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.count, texts.to_pylist()), pa.int64())

    def __call__(self, text: Column | str) -> Column:
        return map_texts(text, self._count_batch, "long")


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every input row.

    Rows with a null or duplicate ``doc_id`` are included. Both counts are 0 for a null text.
    """
    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), counter("text").alias("n_tokens")
    )
