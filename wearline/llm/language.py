"""Word-based language identification with backoff to character n-grams.

The model has several *levels*: one for whole words and one per n-gram length. For each feature and
language it stores a *gain*: the log ratio of the feature's frequency to the smoothing floor used
for unseen features. A word seen in any language is scored at the word level. An out-of-vocabulary
word is scored by the mean gain of its known n-grams, at the longest length that has any matches
(after Jauhiainen, Lindén and Jauhiainen, 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    make_valid_utf8,
    octet_length,
    sqrt,
    xxhash64,
)

from wearline.llm import batches as arrays
from wearline.llm.expressions import uniform
from wearline.llm.subwords import hash_character_ngrams
from wearline.llm.tables import sanitize_text, checkpoint_table
from wearline.operators.skew import lookup_join

UNDETERMINED = "und"

_WORD_LEVEL = 0

# Unseen features are assigned the frequency of this many occurrences in the largest language.
_FLOOR = 0.25

# (sorted feature hashes, entry offsets per feature, language per entry, gain per entry)
_Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training word count, and feature levels: words, then 1-grams up."""

    languages: list[str]
    levels: list[_Level]


def train_language_model(
    labelled_docs: DataFrame,
    longest_ngram: int = 4,
    max_examples: int = 200_000,
    max_bytes: int = 32 << 20,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of ``text`` in rows with a non-null ``lang``.

    The model keeps every observed word and n-gram, so its size is bounded by the training sample:
    at most ``max_examples`` distinct, untruncated texts totalling at most ``max_bytes``. Larger
    inputs are sampled in proportion to the square root of each language's size. Duplicate rows are
    each counted, and empty input produces a model with no languages.
    """
    word_counts = (
        _sample(labelled_docs, max_examples, max_bytes)
        .mapInArrow(_count_words, "lang string, text string, count long")
        .groupBy("lang", "text")
        .agg(F.sum("count").alias("count"))
    )
    feature_counts = (
        word_counts.mapInArrow(
            lambda batches: _count_features(batches, longest_ngram),
            "lang string, level long, feature long, count long",
        )
        .groupBy("lang", "level", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    levels = [
        feature_counts.filter(pc.field("level") == level)
        for level in range(longest_ngram + 1)
    ]
    word_totals = levels[_WORD_LEVEL].group_by("lang").aggregate([("count", "sum")])
    languages = word_totals.sort_by(
        [("count_sum", "descending"), ("lang", "ascending")]
    )["lang"]
    return LanguageModel(
        languages.to_pylist(), [_level(level, languages) for level in levels]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's normalized likelihood, from 0 to 1. Ties, such as for text
    with no known features, go to the language with the most training words. Null text or text with
    no letters is labelled ``und`` with score 0, as is all text if the model has no languages.
    Duplicate rows get identical predictions, and empty input produces an empty result.
    """
    languages = model.languages
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(model.levels)
    slice_bytes = arrays.SLICE_BYTES * 8 // max(8, len(languages))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array(languages or [UNDETERMINED], object)
        for batch in arrays.slice_text_batches(batches, slice_bytes):
            words = arrays.extract_letter_words(batch["text"])
            doc_indices = words.owners()
            gains = _word_gains(words.vocabulary, broadcast_levels.value, len(labels))
            logits = np.column_stack(
                [
                    np.bincount(doc_indices, lang_gains[words.codes], len(batch))
                    for lang_gains in gains.T
                ]
            )
            scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
            has_prediction = (np.diff(words.offsets) > 0) & bool(languages)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": np.where(
                        has_prediction, labels[logits.argmax(axis=1)], UNDETERMINED
                    ),
                    "score": np.where(has_prediction, scores, 0.0),
                }
            )

    return docs.select(col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _sample(labelled_docs: DataFrame, max_examples: int, max_bytes: int) -> DataFrame:
    """Sample the training rows. Only fingerprints and sizes are shuffled, not the text."""
    examples = (
        labelled_docs.filter(isnotnull("lang"))
        .select(
            make_valid_utf8(col("lang").cast("string")).alias("lang"), sanitize_text()
        )
        .withColumn("fingerprint", xxhash64("lang", "text"))
    )
    sizes = checkpoint_table(
        examples.withColumn("size", octet_length("text")).drop("text").distinct()
    )
    bytes_per_lang = sizes.groupBy("lang").agg(F.sum("size").alias("total"))
    sort_keys = [uniform("fingerprint") * sqrt("total"), "fingerprint"]
    sampled = (
        lookup_join(sizes.filter(col("size") <= max_bytes), bytes_per_lang, ["lang"])
        .orderBy(*sort_keys)
        .limit(max_examples)
        .withColumn("bytes", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(col("bytes") <= max_bytes)
    )
    return examples.join(
        broadcast(sampled.select("fingerprint")), "fingerprint", "left_semi"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        words = arrays.extract_letter_words(batch["text"])
        languages = batch["lang"].dictionary_encode()
        pairs = pa.table(
            [languages.indices.take(words.owners()), words.codes], ["lang", "word"]
        )
        counts = pairs.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from pa.table(
            {
                "lang": languages.dictionary.take(counts["lang"]),
                "text": pa.array(words.vocabulary, pa.string()).take(counts["word"]),
                "count": counts["count_all"],
            }
        ).to_batches()


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    """Expand word counts into feature counts for every level."""
    for batch in arrays.slice_text_batches(batches):
        words = batch["text"].to_numpy(zero_copy_only=False)
        for level, (word_indices, features) in enumerate(
            _features(words, longest_ngram)
        ):
            rows = pa.table(batch.select(["lang", "count"]).take(word_indices))
            counts = (
                rows.append_column("feature", pa.array(features.view(np.int64)))
                .group_by(["lang", "feature"], use_threads=False)
                .aggregate([("count", "sum")])
            )
            columns = [
                counts["lang"],
                np.full(len(counts), level),
                counts["feature"],
                counts["count_sum"],
            ]
            yield from pa.table(
                columns, ["lang", "level", "feature", "count"]
            ).to_batches()


def _features(
    words: np.ndarray, longest_ngram: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a (word indices, feature hashes) pair for each level."""
    return [
        (np.arange(len(words)), arrays.hash_strings(words)),
        *hash_character_ngrams(words, longest_ngram),
    ]


def _level(entries: pa.Table, languages: pa.ChunkedArray) -> _Level:
    features = entries["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    offsets = arrays.run_bounds(features[order])
    lang_indices = pc.index_in(entries["lang"], languages).to_numpy()[order]
    counts = entries["count"].to_numpy()[order]
    totals = np.bincount(lang_indices, counts)
    gains = np.log(
        counts / totals[lang_indices] * totals.max(initial=1) / _FLOOR
    ).astype(np.float32)
    return features[order[offsets[:-1]]], offsets.astype(np.int32), lang_indices, gains


def _word_gains(
    words: np.ndarray, levels: list[_Level], language_count: int
) -> np.ndarray:
    """Compute each word's gain per language, using the first backoff level with a match."""
    word_gains = np.zeros((len(words), language_count))
    is_unscored = np.ones(len(words), bool)
    word_level, *ngram_levels = zip(levels, _features(words, len(levels) - 1))
    for (vocabulary, offsets, lang_indices, gains), (word_indices, features) in [
        word_level,
        *reversed(ngram_levels),
    ]:
        needs_lookup = is_unscored[word_indices]
        positions = arrays.lookup(vocabulary, features[needs_lookup])
        word_indices = word_indices[needs_lookup][positions >= 0].astype(np.int64)
        positions = positions[positions >= 0]
        match_counts = np.bincount(word_indices, minlength=len(words))

        lengths = offsets[positions + 1] - offsets[positions]
        entries = arrays.ranges(offsets[positions], lengths)
        word_indices = np.repeat(word_indices, lengths)
        flat_indices = word_indices * language_count + lang_indices[entries]
        mean_gains = np.bincount(
            flat_indices, gains[entries] / match_counts[word_indices], word_gains.size
        )
        word_gains += mean_gains.reshape(word_gains.shape)
        is_unscored &= match_counts == 0
    return word_gains
