"""PII detection and redaction, combining rule-based matches with model-predicted spans."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, lit, pmod, when, xxhash64

from linkstrata.llm.batches import map_texts
from linkstrata.llm.pii_examples import KINDS, generate_synthetic_examples
from linkstrata.llm.pii_rules import RULE_KINDS, Span, rule_spans
from linkstrata.llm.pii_segments import TRIGGER
from linkstrata.llm.semi_crf import Example, SemiCrf, fit_semi_crf

SLICE_BYTES = 1 << 19
SNIPPET_MARGIN = 30
DOCUMENTS_PER_SNIPPET = 20

_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)


def _extract_snippets(text: str) -> Iterable[str]:
    """Yield each short rule match with its context, if the rules can label the whole snippet."""
    for start, end, _ in rule_spans(text):
        before = text[max(start - SNIPPET_MARGIN, 0) : start]
        after = text[end : end + SNIPPET_MARGIN]
        if end - start <= 2 * SNIPPET_MARGIN and not re.search(
            TRIGGER, f"{before} {after}"
        ):
            yield before + text[start:end] + after


def _sample_corpus_snippets(docs: DataFrame, max_snippets: int) -> list[str]:
    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_extract_snippets(text)) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    n_buckets = max(1, docs.count() // max(max_snippets * DOCUMENTS_PER_SNIPPET, 1))
    snippets = (
        docs.filter(pmod(xxhash64("text"), lit(n_buckets)) == 0)
        .select(
            explode_outer(map_texts("text", extract_batch, "array<string>")).alias(
                "snippet"
            )
        )
        .distinct()
        .dropna()
    )
    return [
        row.snippet for row in snippets.orderBy(xxhash64("snippet")).take(max_snippets)
    ]


def fit_pii_model(
    docs: DataFrame,
    annotated: Sequence[Example] = (),
    max_snippets: int = 500,
    invented: int = 4000,
) -> SemiCrf:
    """Train the span model with weak supervision; short ``annotated`` texts are optional but help.

    Up to ``max_snippets`` rule-labelled snippets of ``docs`` capture the contexts in which PII
    appears in the corpus. ``invented`` is the number of synthetic examples, which add the formats
    and entity types that the rules miss, plus non-PII numbers as hard negatives.
    """
    snippets = _sample_corpus_snippets(docs, max_snippets)
    words = sorted(
        {word for snippet in snippets for word in re.findall(r"\b[a-z]{2,}\b", snippet)}
    )
    weakly_labelled = [(snippet, rule_spans(snippet)) for snippet in snippets]
    kinds = dict.fromkeys(
        [*KINDS, *(kind for _, spans in annotated for *_, kind in spans)]
    )
    return fit_semi_crf(
        [*annotated, *weakly_labelled, *generate_synthetic_examples(invented, words)],
        list(kinds),
    )


def _combine_spans(text: str, predicted: list[Span]) -> tuple[list[Span], list[Span]]:
    """Return the rule spans, and their union with the predicted spans they do not fully cover."""

    def sort_key(span: Span) -> tuple:
        return span.start, [*RULE_KINDS, span.kind].index(span.kind), span.end

    rule_matches = sorted(rule_spans(text), key=sort_key)
    covered = bytearray(len(text))
    for start, end, _ in rule_matches:
        covered[start:end] = b"\x01" * (end - start)
    extra_spans = [
        span for span in predicted if not all(covered[span.start : span.end])
    ]
    return rule_matches, sorted(rule_matches + extra_spans, key=sort_key)


def _find_spans_in_batch(
    texts: pa.Array, model: SemiCrf
) -> list[tuple[list[Span], list[Span]]]:
    results = [([], [])] * len(texts)
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER))
    candidates = texts.take(indices).to_pylist()
    for index, text, predicted in zip(
        indices.to_pylist(), candidates, model.predict(candidates)
    ):
        results[index] = _combine_spans(text, predicted)
    return results


def find_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Detect PII and return ``(doc_id, rule_spans, spans)`` for every row, regardless of its id.

    A span is ``(start, end, kind)``. ``spans`` contains all ``rule_spans`` plus the model's
    additional spans, sorted by start and then kind. Spans of different kinds may overlap. Null and
    empty texts have no spans. No shuffle is required.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"rule_spans": _SPANS_ARROW_TYPE, "spans": _SPANS_ARROW_TYPE}
        )
        return pa.array(_find_spans_in_batch(texts, model), result_type)

    detections = map_texts(
        "text",
        detect_batch,
        f"struct<rule_spans: {_SPANS_SCHEMA}, spans: {_SPANS_SCHEMA}>",
        SLICE_BYTES,
    )
    return docs.select("doc_id", detections.alias("found")).select("doc_id", "found.*")


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``.

    All rows and columns are preserved. Overlapping spans are merged under the first span's tag. A
    null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        detections = zip(texts.to_pylist(), _find_spans_in_batch(texts, model))
        return pa.array(
            [_mask_spans(text, spans) for text, (_, spans) in detections], pa.string()
        )

    redacted = map_texts("text", redact_batch, "string", SLICE_BYTES)
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
