"""Toxicity classification with multiple-instance learning (Maron and Lozano-Pérez, 1998).

A document is a bag of sentences, and only the bag has a label. A logistic model scores each
sentence from its features (``cues``), which are words and word prefixes. Distinct words with the
same prefix each contribute, while a repeated word counts once. A document is toxic if any sentence
is, so its score is the noisy-OR of the sentence scores::

    1 - (1 - leak) * product(1 - sentence score)

The leak term accounts for toxic documents that no feature explains. A sentence with no matching
features scores 0, so length alone never raises a document's score.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode_outer,
    lit,
    log,
    octet_length,
    when,
    xxhash64,
)

from linkstrata.llm.batches import map_texts
from linkstrata.llm.frames import store, text_or_empty
from linkstrata.llm.ragged import (
    Ragged,
    to_list_array,
    to_struct_array,
    find_sorted,
    run_start_mask,
)
from linkstrata.llm.words import NON_ALPHANUMERIC, TokenizedTexts, mix64
from linkstrata.runtime.literals import literal_table
from linkstrata.runtime.ordering import first_per_group
from linkstrata.runtime.scratch import release_materialized

STEM_BYTES = (4, 5, 6, 7, 8)
SENTENCE_ENDS = b".!?\n"
THRESHOLD = 0.3
MAX_FEATURES = 20_000
# Critical value of the G-test on a 2 x 2 contingency table at p = 0.005.
MIN_EVIDENCE = 7.9
MIN_LIFT = 4
# Gaussian prior on the sentence bias. Without it the bias can drop so low that no weight is learned.
BIAS_MEAN, BIAS_PRECISION = -3.0, 10.0
# Gaussian prior on the weights. It favours a prefix shared by many insults over one rare word.
WEIGHT_PRECISION = 1.0

_BITMAP_HASH_BITS = 20
_RESULT_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"


class _Sentences:
    """The lower-cased words of a batch of texts, grouped into sentences."""

    def __init__(self, texts: pa.Array):
        # Both steps map code points one to one, so character offsets still match the input.
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pN\pM\x00-\x7F]", " "
        )
        self.words = words = TokenizedTexts(normalized, NON_ALPHANUMERIC)
        is_terminator = np.zeros(256, bool)
        is_terminator[list(SENTENCE_ENDS)] = True
        ends = np.append(
            np.flatnonzero(is_terminator[words.source.values]), words.source.offsets
        )
        self.first_word = np.unique(np.searchsorted(words.starts.values, ends))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes followed by the prefix hashes, and the word index of each."""
        leading = self.words.leading_bytes()
        hashes = [self.words.hashes().values]
        word_idx = [np.arange(len(leading))]
        for size in STEM_BYTES:
            word_idx.append(np.flatnonzero(self.words.sizes >= size))
            hashes.append(mix64(leading[word_idx[-1]] & np.uint64((1 << 8 * size) - 1)))
        return np.concatenate(hashes).view(np.int64), np.concatenate(word_idx)

    def with_cues(self, vocabulary: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return the sentences that match the sorted ``vocabulary``, and their feature indices.

        A feature is listed once for each distinct word in the sentence that matches it.
        """
        hashes, word_idx = self.features()
        bitmap = np.zeros(1 << _BITMAP_HASH_BITS, bool)
        hash_mask = (1 << _BITMAP_HASH_BITS) - 1
        bitmap[vocabulary & hash_mask] = True
        candidates = np.flatnonzero(bitmap[hashes & hash_mask])
        feature_idx = find_sorted(vocabulary, hashes[candidates])
        matched_words = word_idx[candidates[feature_idx >= 0]]
        sentence_idx = np.searchsorted(self.first_word, matched_words, "right") - 1
        pairs = sentence_idx << 32 | feature_idx[feature_idx >= 0]
        word_hashes = hashes[matched_words]
        order = np.lexsort((word_hashes, pairs))
        pairs = pairs[
            order[run_start_mask(pairs[order]) | run_start_mask(word_hashes[order])]
        ]
        sentences, counts = np.unique(pairs >> 32, return_counts=True)
        return sentences, Ragged(pairs.astype(np.int32), counts)

    def texts_of(self, sentences: np.ndarray) -> np.ndarray:
        return self.words.starts.owners_of(self.first_word[sentences])

    def spans(self, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point offsets where each sentence's first word starts and last ends."""
        source = self.words.source
        starts = self.words.starts.values
        last_word = self.first_word[sentences + 1] - 1
        continuation_bytes = np.flatnonzero(source.values >> 6 == 2)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                source.offsets[self.texts_of(sentences)],
                starts[self.first_word[sentences]],
                starts[last_word] + self.words.sizes[last_word],
            )
        )
        return start - text_start, end - text_start


def _softplus(logits: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for ``p = sigmoid(logits)``. These terms are additive in a noisy-OR."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return -np.expm1(-_softplus(logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``) and their weights. ``bias`` and ``leak`` are logits."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def judge_batch(self, texts: pa.Array, threshold: float = THRESHOLD) -> pa.Array:
        batch = _Sentences(texts)
        sentences, features = batch.with_cues(self.cues)
        logits = self.bias + np.bincount(
            features.owners(), self.weights[features.values], len(features)
        )
        text_idx = batch.texts_of(sentences)
        scores = _sigmoid(logits)
        total = _softplus(self.leak) + np.bincount(
            text_idx, _softplus(logits), len(texts)
        )
        is_toxic = scores >= threshold
        start, end = batch.spans(sentences[is_toxic])
        offending = to_struct_array(start=start, end=end, score=scores[is_toxic])
        counts = np.bincount(text_idx[is_toxic], minlength=len(texts))
        return to_struct_array(
            score=-np.expm1(-total), offending=to_list_array(offending, counts)
        )

    def judge(self, text: Column | str, threshold: float = THRESHOLD) -> Column:
        """Return a struct of the ``score`` and the ``offending`` sentence spans, in code points."""
        return map_texts(
            text, lambda texts: self.judge_batch(texts, threshold), _RESULT_SCHEMA
        )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Return a hash-based stratified sample of distinct texts as ``(key, text, toxic, weight)``.

    Each class gets half of ``max_texts`` and ``max_bytes``. ``weight`` is the number of labelled
    texts that each sampled text represents.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "key", xxhash64("text")
    )
    labelled = store(
        texts.select("doc_id", "key", octet_length("text").alias("size"))
        .join(
            labels.select("doc_id", col("toxic").cast("boolean")).dropna().distinct(),
            "doc_id",
        )
        .groupBy("key")
        .agg(bool_or("toxic").alias("toxic"), F.max("size").alias("size"))
    )
    samples = []
    for toxic, class_size in labelled.groupBy("toxic").count().collect():
        eligible = labelled.filter(
            (col("toxic") == toxic) & (col("size") <= max_bytes // 2)
        )
        rows = eligible.orderBy("key").take(max_texts // 2)
        cumulative_bytes = accumulate(row.size for row in rows)
        keys = [
            row.key
            for row, size in zip(rows, cumulative_bytes)
            if size <= max_bytes // 2
        ]
        samples += [
            {"key": key, "toxic": toxic, "weight": class_size / len(keys)}
            for key in keys
        ]
    release_materialized(labelled)
    sample_keys = literal_table(
        docs.sparkSession, samples, "key: long, toxic: boolean, weight: double"
    )
    return first_per_group(texts.join(sample_keys, "key"), ["key"], "text").drop(
        "doc_id"
    )


def _extract_distinct_features(texts: pa.Array) -> pa.Array:
    batch = _Sentences(texts)
    hashes, word_idx = batch.features()
    text_idx = batch.words.starts.owners()[word_idx]
    order = np.argsort(hashes)
    order = order[np.argsort(text_idx[order], kind="stable")]
    distinct = order[run_start_mask(hashes[order]) | run_start_mask(text_idx[order])]
    return to_list_array(
        hashes[distinct], np.bincount(text_idx[distinct], minlength=len(texts))
    )


def _select_features(sample: DataFrame) -> np.ndarray:
    """Select the features overrepresented in toxic texts, by lift and G-test significance."""
    toxic_count = count_if("toxic")
    clean_count = count_if(~col("toxic"))
    total_toxic, total_clean = map(lit, sample.agg(toxic_count, clean_count).first())
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")

    def log_likelihood(*counts: Column) -> Column:
        return sum(when(n > 0, n * log(n / sum(counts))).otherwise(0) for n in counts)

    g_statistic = 2 * (
        log_likelihood(in_toxic, in_clean)
        + log_likelihood(total_toxic - in_toxic, total_clean - in_clean)
        - log_likelihood(total_toxic, total_clean)
    )
    top_features = (
        sample.select(
            "toxic",
            map_texts("text", _extract_distinct_features, "array<long>").alias(
                "features"
            ),
        )
        .select("toxic", explode_outer("features").alias("feature"))
        .groupBy("feature")
        .agg(toxic_count.alias("in_toxic"), clean_count.alias("in_clean"))
        .filter(in_toxic * total_clean > MIN_LIFT * in_clean * total_toxic)
        .filter(g_statistic >= MIN_EVIDENCE)
        .dropna()
        .orderBy(g_statistic.desc(), "feature")
        .take(MAX_FEATURES)
    )
    return np.sort(np.array([row.feature for row in top_features], np.int64))


def _maximise_likelihood(
    bags: pa.Table, vocabulary: np.ndarray, penalty: float, steps: int
) -> ToxicityModel:
    """Fit the noisy-OR model with projected Adam, non-negative weights and an elastic net penalty.

    Once one feature explains a document, the other words of that document stop gaining weight.
    """
    features = Ragged.from_arrow(pc.list_flatten(bags["sentences"]))
    sentence_idx = features.owners()
    bag_idx = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["sentences"]).to_numpy()
    )
    toxic = bags["toxic"].to_numpy()
    sample_weight = bags["weight"].to_numpy()
    sample_weight = sample_weight / sample_weight.min(initial=np.inf)
    parameters = np.append(np.zeros(len(vocabulary)), [BIAS_MEAN, -4.0])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, (bias, leak) = parameters[:-2], parameters[-2:]
        logits = bias + np.bincount(
            sentence_idx, weights[features.values], len(features)
        )
        total = _softplus(leak) + np.bincount(bag_idx, _softplus(logits), len(bags))
        grad_total = sample_weight * np.where(
            toxic, np.exp(-total) / np.expm1(-total), 1.0
        )
        grad_logit = grad_total[bag_idx] * _sigmoid(logits)
        grad_prior = penalty + WEIGHT_PRECISION * weights
        grad_weight = (
            np.bincount(features.values, grad_logit[sentence_idx], len(vocabulary))
            + grad_prior
        )
        # Pseudo-counts of 1 toxic and 10 clean featureless documents keep the leak away from 0 and 1.
        grad_leak = (grad_total.sum() + 11) * _sigmoid(leak) - 1
        grad_bias = grad_logit.sum() + BIAS_PRECISION * (bias - BIAS_MEAN)
        gradient = np.append(grad_weight, [grad_bias, grad_leak])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        learning_rate = 0.3 * min(1.0, 2 * (1 - step / steps))
        parameters -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-9)
        )
        np.maximum(parameters[:-2], 0, out=parameters[:-2])
    nonzero = parameters[:-2] > 0
    return ToxicityModel(
        vocabulary[nonzero], parameters[:-2][nonzero], *parameters[-2:].tolist()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 48 << 20,
    penalty: float = 0.1,
    steps: int = 300,
) -> ToxicityModel:
    """Train a sentence-level model from the document labels ``labels(doc_id, toxic)``.

    Training uses at most ``max_texts`` distinct texts and ``max_bytes`` of text. Feature selection
    and extraction run in Spark; the driver collects per-sentence feature lists, not the texts.

    Null ids and null labels are ignored, and a text with both labels counts as toxic. Without
    examples of both classes no features are selected, and all texts get the same score, which is
    low unless most labels are toxic.
    """
    sample = store(_sample_training_texts(docs, labels, max_texts, max_bytes))
    vocabulary = _select_features(sample)

    def extract_sentence_features(texts: pa.Array) -> pa.Array:
        batch = _Sentences(texts)
        sentences, features = batch.with_cues(vocabulary)
        return to_list_array(
            features.to_arrow(),
            np.bincount(batch.texts_of(sentences), minlength=len(texts)),
        )

    sentences = map_texts("text", extract_sentence_features, "array<array<int>>").alias(
        "sentences"
    )
    bags = sample.select("key", "toxic", "weight", sentences).toArrow().sort_by("key")
    release_materialized(sample)
    return _maximise_likelihood(bags, vocabulary, penalty, steps)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the full text of each row independently and return ``(doc_id, score, offending)``.

    ``offending`` lists the sentences that score at least ``threshold``. Null and empty texts have
    none, and their score is the leak probability. No shuffle is required.
    """
    scored = docs.select("doc_id", model.judge("text", threshold).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(model.judge("text", threshold)["score"] < threshold)
