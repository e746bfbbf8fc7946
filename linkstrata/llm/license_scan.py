"""Licence detection with a positional inverted index, using only built-in Spark functions.

1. Index the positions of each file's words that are in the template vocabulary.
2. Compute the IDF of these words over all files, and use each phrase's rarest words as anchors.
3. Join the postings to the anchors. A phrase is a candidate where all its anchors imply the same
   start position, and is then verified word by word.
4. Match a template where all its key phrases occur near their expected offsets.

Every occurrence of a phrase contains its anchors, so the index causes no false negatives.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from linkstrata.llm.frames import lower_ascii, store, text_or_empty
from linkstrata.llm.license_templates import DEFAULT_TEMPLATES, Template
from linkstrata.runtime.literals import literal_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANCHORS_PER_PHRASE = 2
# A word found in over 10% of files is used as an anchor only if the phrase has no rarer word.
RARE_IDF = 1 + math.log(10)


class _PhraseSlot(NamedTuple):
    """A template phrase and its word offset from the first key phrase."""

    phrase: tuple[str, ...]
    offset: int
    mandatory: bool


def _parse_template_slots(template: Template) -> list[_PhraseSlot]:
    slots, offset = [], 0
    for key_phrase, optional_phrase in re.findall(
        r"\{([^}]*)\}|([^{,;()]+)", template.text
    ):
        words = tuple(
            re.findall(
                WORD_PATTERN, (key_phrase or optional_phrase).encode().lower().decode()
            )
        )
        if words:
            slots.append(_PhraseSlot(words, offset, bool(key_phrase)))
        offset += len(words)
    base_offset = next((slot.offset for slot in slots if slot.mandatory), None)
    if base_offset is None:
        raise ValueError(f"template {template.name} has no key phrase")
    return [slot._replace(offset=slot.offset - base_offset) for slot in slots]


def _index_files(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each file's word count, in-vocabulary ``words`` and their ``positions``."""

    def to_posting(word: Column, position: Column) -> Column:
        return when(
            word.isin(vocabulary),
            struct(word.alias("word"), position.alias("position")),
        )

    words = regexp_extract_all(lower_ascii(text_or_empty()), lit(WORD_PATTERN), 0)
    return (
        docs.select("doc_id", words.alias("words"))
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            array_compact(transform("words", to_posting)).alias("postings"),
        )
        .selectExpr(
            "monotonically_increasing_id() AS file",
            "doc_id",
            "n_words",
            "postings.word AS words",
            "postings.position AS positions",
        )
    )


def _compute_idf(index: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    doc_freqs = dict(
        index.select(explode(array_distinct("words"))).groupBy("col").count().collect()
    )
    n_files = index.count()
    return {
        word: 1 + math.log((n_files + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_anchor_postings(
    phrases: list[tuple[str, ...]], idf: dict[str, float]
) -> Iterator[dict]:
    for phrase in phrases:
        rarest, *others = sorted(enumerate(phrase), key=lambda entry: -idf[entry[1]])
        anchors = [rarest, *(entry for entry in others if idf[entry[1]] >= RARE_IDF)]
        anchors = anchors[:ANCHORS_PER_PHRASE]
        for offset, word in anchors:
            yield {
                "word": word,
                "phrase": phrase,
                "offset": offset,
                "anchors": len(anchors),
            }


def _find_phrase_positions(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return ``(file, phrase, start)`` for every exact occurrence of a phrase."""
    candidates = (
        index.select(
            "file",
            posexplode(arrays_zip("words", "positions")).alias("entry", "posting"),
        )
        .selectExpr(
            "file", "entry", "posting.words AS word", "posting.positions AS position"
        )
        .join(anchors, "word")
        .groupBy(
            "file",
            "phrase",
            "anchors",
            (col("position") - col("offset")).alias("start"),
            (col("entry") - col("offset")).alias("first_entry"),
        )
        .count()
        .filter("count = anchors AND first_entry >= 0")
        .groupBy("file")
        .agg(collect_list(struct("phrase", "start", "first_entry")).alias("candidates"))
    )

    def is_exact_match(candidate: Column) -> Column:
        first = candidate["first_entry"]
        length = size(candidate["phrase"])
        same_words = F.slice("words", first + 1, length) == candidate["phrase"]
        no_gaps = (
            get("positions", first + length - 1) - get("positions", first) == length - 1
        )
        return same_words & no_gaps

    verified = inline(F.filter("candidates", is_exact_match))
    return index.join(candidates, "file").select("file", verified).drop("first_entry")


def _build_slot_rows(
    templates: Sequence[Template], idf: dict[str, float]
) -> Iterator[dict]:
    for template in templates:
        slots = _parse_template_slots(template)
        weights = [sum(idf[word] for word in slot.phrase) for slot in slots]
        for slot, weight in zip(slots, weights):
            yield {
                "phrase": slot.phrase,
                "template": template.name,
                "label": template.label,
                "key_phrases": sum(slot.mandatory for slot in slots),
                "slot": {
                    "offset": slot.offset,
                    "mandatory": slot.mandatory,
                    "share": weight / sum(weights),
                },
            }


def _match_templates(
    phrase_positions: DataFrame, slots: DataFrame, slop: int
) -> DataFrame:
    """Return ``(file, matches)``, locating each match at its template's first key phrase."""
    implied_start = col("start") - col("slot.offset")
    proximity_window = (
        Window.partitionBy("file", "template")
        .orderBy(implied_start)
        .rangeBetween(-slop, slop)
    )
    key_phrases_found = size(F.filter("found", lambda slot: slot["mandatory"]))
    score = F.round(
        aggregate("found.share", lit(0.0), lambda acc, weight: acc + weight), 6
    )
    match = struct(
        col("start").cast("long").alias("start"),
        "template",
        "label",
        score.alias("score"),
    )
    return (
        phrase_positions.join(slots, "phrase")
        .withColumn("found", collect_set("slot").over(proximity_window))
        .filter((col("slot.offset") == 0) & (key_phrases_found == col("key_phrases")))
        .groupBy("file")
        .agg(array_sort(collect_list(match)).alias("matches"))
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES, slop: int = 3
) -> DataFrame:
    """Scan for licence notices and return ``(doc_id, n_words, matches)`` for every row.

    A match is ``(start, template, label, score)``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased. ``start`` is the zero-based word offset of the first
    key phrase. Other phrases may be up to ``slop`` words from their expected position, and
    ``score`` is the IDF-weighted fraction of the template that matched.

    A null or empty text has no words and no matches. Rows are scanned independently, even if their
    ids are null or duplicated. Texts are read once and never shuffled.
    """
    spark = docs.sparkSession
    phrases = sorted(
        {
            slot.phrase
            for template in templates
            for slot in _parse_template_slots(template)
        }
    )
    vocabulary = sorted({word for phrase in phrases for word in phrase})
    index = store(_index_files(docs, vocabulary))
    idf = _compute_idf(index, vocabulary)
    anchors = literal_table(
        spark,
        _build_anchor_postings(phrases, idf),
        "word: string, phrase: array<string>, offset: int, anchors: int",
    )
    slots = literal_table(
        spark,
        _build_slot_rows(templates, idf),
        "phrase: array<string>, template: string, label: string, key_phrases: int, "
        "slot: struct<offset: int, mandatory: boolean, share: double>",
    )
    matches = _match_templates(_find_phrase_positions(index, anchors), slots, slop)
    files = index.select("file", "doc_id", "n_words").join(matches, "file", "left")
    return files.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )
