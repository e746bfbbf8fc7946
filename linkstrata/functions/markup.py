"""Column expressions for parsing links and redirects in wiki markup."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    flatten,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    substring_index,
    transform,
    trim,
    when,
)

# Patterns for an extractable link, any bracketed markup, and a page's leading redirect directive.
LINK_PATTERN = r"\[\[([\w|\s]+)\]\]"
BRACKETED_PATTERN = r"\[\[([^\[\]]+)\]\]"
REDIRECT_PATTERN = r"(?i)\A#redirect *\[\[([^\[\]]*)\]\]"


def wiki_links(text: Column | str) -> Column:
    """Extract the sorted, distinct link strings from a text. Null yields an empty array.

    Every pipe-delimited segment of a link, including labels, is returned untrimmed. Only trailing
    empty segments are dropped.
    """
    matches = regexp_extract_all(coalesce(text, lit("")), lit(LINK_PATTERN))
    trimmed = array_remove(
        transform(matches, lambda inside: rtrim(inside, lit("|"))), ""
    )
    segments = flatten(transform(trimmed, lambda inside: split(inside, r"\|")))
    return sort_array(array_distinct(segments))


def extract_bracketed_texts(text: Column | str) -> Column:
    """Extract the contents of every innermost ``[[...]]``, whether or not it counts as a link."""
    return regexp_extract_all(text, lit(BRACKETED_PATTERN))


def markup_kind(inside: Column) -> Column:
    """Return ``extracted`` if the bracketed text is a link, otherwise the reason it is excluded."""
    return (
        when(~inside.rlike(r"[^\w|\s]"), "extracted")
        .when(inside.contains(":"), "namespace")
        .when(inside.contains("#"), "section")
        .when(inside.rlike(r"[^\x00-\x7F]"), "non_ascii")
        .otherwise("punctuation")
    )


def parse_link_target(inside: Column) -> Column:
    """Return the trimmed, lowercased target title of bracketed text, without section or label."""
    return lower(trim(regexp_extract(inside, r"\A[^#|]*", 0)))


def parse_link_label(inside: Column) -> Column:
    """Return the lowercased label after the last pipe, or the target if it is missing or empty."""
    label = when(inside.contains("|"), lower(trim(substring_index(inside, "|", -1))))
    return coalesce(nullif(label, lit("")), parse_link_target(inside))


def parse_redirect_target(text: Column) -> Column:
    """Return the lowercased target title of a redirect, or null if the page is not a redirect."""
    return when(
        text.rlike(REDIRECT_PATTERN),
        parse_link_target(regexp_extract(text, REDIRECT_PATTERN, 1)),
    )
