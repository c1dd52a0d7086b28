"""Language identification for mixed-language text.

A word's candidate languages are those seen in its script during training. Naive Bayes over hashed character n-grams
scores the word for each candidate. Viterbi decoding then assigns a language to every word, maximising the text's
total score minus a penalty per language switch. Consecutive words in the same language form a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from leadledger.llm.arrays import (
    concatenated_ranges,
    list_array,
    sizes_to_offsets,
    run_offsets,
    slice_by_budget,
)
from leadledger.llm.columns import clean_text, with_struct_fields
from leadledger.llm.scripts import SCRIPT_COUNT, Vocabulary, Words, find_words
from leadledger.operators.arrow_tasks import Batches, arrow_udf, map_arrow

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_BITS = 17
NGRAM_BUCKETS = 1 << NGRAM_BITS
# Caps the broadcast size: a model takes half a megabyte per language.
MAX_LANGUAGES = 256
# A language is a candidate for a script if at least this fraction of its training words use that script.
MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the cross-language mean in n-gram probabilities, so unseen n-grams favour no language.
SMOOTHING = 0.02
# Divided by the number of languages to get the text bytes per batch, since every word is scored for each language.
SCORING_BUDGET = 6 << 20
TRAINING_BATCH_BYTES = 2 << 20

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and scripts for each language, ordered by descending training frequency."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    def score(self, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return a (language, word) score matrix and a mask of the words whose script is known.

        Scores are shifted so each word's best language scores 0. A word in an unknown script scores the same for all
        languages, so it does not affect its neighbours' labels.
        """
        scores = np.zeros((len(self.languages), len(vocab.offsets) - 1), np.float32)
        starts = vocab.offsets[:-1] + np.arange(scores.shape[1])
        ngrams = list(_ngram_buckets(vocab))
        for row, weights in zip(scores, self.log_probabilities):
            row += (
                np.add.reduceat(
                    sum(weights.take(buckets) for buckets in ngrams), starts
                )
                / MAX_NGRAM_LENGTH
            )
        is_candidate = self.written_in[:, vocab.scripts]
        is_known_script = is_candidate.any(axis=0)
        scores[~is_candidate] = -np.inf
        scores[:, ~is_known_script] = 0
        return scores - scores.max(axis=0), is_known_script


def _ngram_buckets(vocab: Vocabulary) -> Iterator[np.ndarray]:
    """For each n, yield the hash buckets of the n-grams ending at each letter and end-of-word marker."""
    symbols = np.insert(vocab.letters, vocab.offsets[1:], ord(" "))
    word_starts = vocab.offsets[:-1] + np.arange(len(vocab.offsets) - 1)
    prefix_hashes = np.zeros_like(symbols)
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (prefix_hashes + symbols) * np.uint32(0x9E3779B1)
        yield (hashes >> (32 - NGRAM_BITS)).astype(np.intp)
        prefix_hashes = np.roll(hashes ^ (hashes >> 15), 1)
        prefix_hashes[word_starts] = n


def _count_features(batches: Batches) -> Batches:
    """Count features per language: n-gram bucket occurrences, followed by word counts per script."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(NGRAM_BUCKETS + SCRIPT_COUNT)
            for chunk in slice_by_budget(
                pc.binary_length(texts).to_numpy(), TRAINING_BATCH_BYTES
            ):
                words = find_words(texts[chunk].to_pylist())
                word_counts = np.bincount(words.spelling)
                symbol_weights = np.repeat(
                    word_counts, np.diff(words.spellings.offsets) + 1
                )
                for buckets in _ngram_buckets(words.spellings):
                    counts[:NGRAM_BUCKETS] += np.bincount(
                        buckets, symbol_weights, NGRAM_BUCKETS
                    )
                counts[NGRAM_BUCKETS:] += np.bincount(
                    words.spellings.scripts, word_counts, SCRIPT_COUNT
                )
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(feature_ids)),
                    "feature": feature_ids,
                    "uses": counts[feature_ids],
                }
            )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 5_000,
) -> LanguageModel:
    """Train a language identification model on labelled documents.

    Args:
        texts_per_language: Target sample size per language. Languages with more documents are downsampled by text
            hash to approximately this many.

    Rows with a null text, a null label or the label `und` are ignored, and texts are deduplicated. A model trained on
    no rows predicts `und` for every text. Raises ValueError if there are more than `MAX_LANGUAGES` distinct labels.
    """
    labelled = docs.filter(col(text_column).isNotNull())
    labelled = labelled.select(
        col(language_column).alias("lang"), clean_text(text_column).alias("text")
    )
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} holds more than {MAX_LANGUAGES} different labels"
        )

    languages = tuple(doc_counts) or (UNDETERMINED,)
    counts = np.zeros((len(languages), NGRAM_BUCKETS + SCRIPT_COUNT), np.float32)
    if doc_counts:
        doc_count = map_from_arrays(
            lit(list(doc_counts)), lit(list(doc_counts.values()))
        )[col("lang")]
        sample = labelled.filter(
            pmod(xxhash64("text"), doc_count) < texts_per_language
        ).distinct()
        features = map_arrow(
            sample, _count_features, "lang string, feature long, uses double"
        )
        totals = (
            features.groupBy("lang", "feature")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        language_idx = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
        counts[language_idx, totals["feature"].to_numpy()] = totals["uses"].to_numpy()

    ngram_freqs = _normalize_counts(counts[:, :NGRAM_BUCKETS])
    probabilities = (1 - SMOOTHING) * ngram_freqs + SMOOTHING * (
        ngram_freqs.mean(axis=0) + 1 / NGRAM_BUCKETS
    ) / 2
    return LanguageModel(
        languages,
        np.log(probabilities),
        _normalize_counts(counts[:, NGRAM_BUCKETS:]) >= MIN_SCRIPT_SHARE,
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi paths for concatenated sequences, given their lengths and a (label, item) score matrix.

    To decode all sequences together, items are rearranged in time-major order, longest sequence first in each step.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = step_offsets[
        concatenated_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(ranks, lengths)
    path_scores = np.empty_like(scores)
    path_scores[:, packed_idx] = scores

    transitions = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            batch_sizes[1:].tolist(),
        )
    )
    for prev_start, start, batch_size in transitions:
        prev_scores = path_scores[:, prev_start : prev_start + batch_size]
        path_scores[:, start : start + batch_size] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -switch_penalty
        )

    labels = path_scores.argmax(axis=0)
    item_idx = np.arange(len(packed_idx))
    keeps_label = path_scores >= path_scores.max(axis=0) - switch_penalty
    for prev_start, start, batch_size in reversed(transitions):
        step_labels = labels[start : start + batch_size]
        prev_slice = slice(prev_start, prev_start + batch_size)
        np.copyto(
            labels[prev_slice],
            step_labels,
            where=keeps_label[step_labels, item_idx[prev_slice]],
        )
    return labels[packed_idx]


def _build_spans(
    words: Words, labels: np.ndarray, label_names: pa.Array, texts: int
) -> pa.ListArray:
    span_offsets = run_offsets(words.text, labels)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    bounds = [
        pa.array(bound, pa.int32())
        for bound in (words.start[first], words.start[last] + words.length[last])
    ]
    spans = pa.StructArray.from_arrays(
        [*bounds, label_names.take(labels[first])], ["start", "end", "lang"]
    )
    return list_array(spans, np.searchsorted(words.text[first], np.arange(texts + 1)))


def _label_batch(
    texts: list[str], model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    words = find_words(texts)
    num_languages = len(model.languages)
    word_counts = np.bincount(words.text, minlength=len(texts))
    scores, is_known_script = model.score(words.spellings)
    labels = viterbi_decode(
        scores.take(words.spelling, axis=1), word_counts, switch_penalty
    )

    def sum_by_text_and_language(weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            words.text * num_languages + labels, weights, len(texts) * num_languages
        ).reshape(-1, num_languages)

    is_known_script = is_known_script[words.spelling]
    odds = np.exp(scores)
    confidence = (odds / odds.sum(axis=0))[labels, words.spelling]
    dominant_labels = sum_by_text_and_language(words.length * is_known_script).argmax(
        axis=1
    )
    support = sum_by_text_and_language(words.length * is_known_script * confidence)[
        np.arange(len(texts)), dominant_labels
    ]
    score = support / np.maximum(np.bincount(words.text, words.length, len(texts)), 1)

    label_names = pa.array([*model.languages, UNDETERMINED])
    spans = _build_spans(
        words, np.where(is_known_script, labels, num_languages), label_names, len(texts)
    )
    columns = [
        label_names.take(np.where(word_counts > 0, dominant_labels, num_languages)),
        pa.array(score.round(6)),
        spans,
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def _label_texts(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    """Label texts in batches of similar length to reduce the number of Viterbi steps."""
    sizes = pc.binary_length(texts).to_numpy()
    order = np.argsort(sizes, kind="stable")
    chunks = slice_by_budget(
        sizes[order], SCORING_BUDGET // max(len(model.languages), 4)
    )
    labelled = [
        _label_batch(texts.take(order[chunk]).to_pylist(), model, switch_penalty)
        for chunk in chunks
    ]
    return pa.concat_arrays(labelled).take(np.argsort(order))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    switch_penalty: float = 20.0,
) -> DataFrame:
    """Add language predictions for each row's full text, without a shuffle.

    Adds these columns, replacing any with the same names:
        lang_pred: The language whose spans contain the most letters. Ties go to the more frequent training language.
        score: The fraction of the text's letters in those spans, each weighted by its word's standalone probability
            for that language. It is near 1 for plain prose, and low for mixed text and gibberish.
        spans: `start`, `end` and `lang` of each single-language span, as zero-based character offsets with an
            exclusive end. Words in an unknown script form `und` spans.

    Text that is null, empty or has no letters gets `und`, score 0 and no spans. Text entirely in unknown scripts gets
    the most frequent language with score 0. Duplicate rows get identical results.

    Args:
        switch_penalty: The log-odds gain required to switch language. At the default, a switch needs a few words.
    """
    broadcast_labeller = docs.sparkSession.sparkContext.broadcast(
        partial(_label_texts, model=model, switch_penalty=switch_penalty)
    )
    label_udf = arrow_udf(
        docs.sparkSession, lambda texts: broadcast_labeller.value(texts), _RESULT_SCHEMA
    )
    return with_struct_fields(docs, label_udf(clean_text(text_column)))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows with a language score of at least `min_score`, unchanged. `und` rows are always dropped.

    The default also drops text where no language accounts for half of it, such as gibberish or an even mixture.
    """
    packed_docs = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    predictions = identify_languages(packed_docs, model)
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")
