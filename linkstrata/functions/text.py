"""Column expressions for text cleaning, tokenization and term counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    get,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    regexp_replace,
    rtrim,
    sequence,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

# Cleaning keeps ASCII word characters and these six ASCII whitespace characters.
UNWANTED_CHARACTERS = r"[^\w\s]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so nested lambdas do not recompute it per element."""
    return transform(array(value), func)[0]


def clean_text(text: Column | str) -> Column:
    """Lowercase the text and keep only ASCII word characters and whitespace. Null becomes ""."""
    return regexp_replace(lower(coalesce(text, lit(""))), UNWANTED_CHARACTERS, "")


def tokenize(cleaned_text: Column) -> Column:
    """Split on each whitespace character, keeping empty tokens unless they are trailing.

    An empty string yields one empty token. A whitespace-only string yields no tokens.
    """

    def split_on_whitespace(text: Column) -> Column:
        trimmed = rtrim(text, lit(WHITE_SPACE))
        is_blank = (trimmed == "") & (text != "")
        return when(is_blank, array().cast("array<string>")).otherwise(
            split(trimmed, r"\s")
        )

    return evaluate_once(cleaned_text, split_on_whitespace)


def remove_stop_words(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def content_words(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Clean and tokenize raw text, dropping empty tokens and stop words."""
    return remove_stop_words(split(clean_text(text), r"\s+"), ["", *stop_words])


def count_terms(tokens: Column | str) -> Column:
    """Build a map of token to count by run-length encoding the sorted array."""

    def run_length_encode(terms: Column) -> Column:
        run_ends = array_compact(
            transform(
                terms,
                lambda token, i: when(~token.eqNullSafe(get(terms, i + 1)), i + 1),
            )
        )
        return evaluate_once(
            run_ends,
            lambda ends: map_from_arrays(
                transform(ends, lambda end: element_at(terms, end)),
                transform(
                    ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
                ),
            ),
        )

    return evaluate_once(sort_array(tokens), run_length_encode)


def number_occurrences(tokens: Column | str) -> Column:
    """Encode a multiset as a set, emitting ``"<token> <k>"`` for each token's k-th occurrence."""

    def expand_occurrences(entry: Column) -> Column:
        numbers = sequence(lit(1), entry["value"])
        return transform(numbers, lambda number: concat_ws(" ", entry["key"], number))

    return flatten(transform(map_entries(count_terms(tokens)), expand_occurrences))


def distinct_lowercase(strings: Column | str) -> Column:
    """Lowercase and deduplicate an array of strings."""
    return array_distinct(transform(strings, lambda string: lower(string)))


def digest(value: Column | str) -> Column:
    """Return a string's SHA-256 digest, which is cheaper to compare and shuffle than long text."""
    return unhex(sha2(value, 256))
