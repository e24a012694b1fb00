"""Bag-of-subwords toxicity classifier (based on Joulin et al., 2017, and Bojanowski et al., 2017).

A word vector is the mean of the embeddings of the word and its character n-grams, so an unseen
misspelling still shares most of that vector. A text vector is the mean of its word vectors, and a
linear softmax layer maps it to a probability. The embeddings and softmax layer are trained jointly
on a bounded sample; scoring is a single pass over the corpus with no shuffle.

Mean pooling and the softmax weights are both linear, so the weights are applied to the embeddings
first and only one scalar per subword is averaged. This gives the same values and gradients.

All subwords are trainable. The loss includes an elastic-net penalty on each embedding's norm, so
noise from many non-toxic words does not outweigh a few toxic ones. The penalty strength is tuned on
a holdout split of the sample. Under this penalty an embedding stays at zero while its gradient is
small, so the full gradient is computed only once per sweep and the steps in between update only the
active set of subwords.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from wearline.llm import batches as arrays
from wearline.llm.exchange import group_indices_by_bucket
from wearline.llm.subwords import hash_character_ngrams
from wearline.llm.tables import sanitize_text, checkpoint_table

_MIN_NGRAM_LENGTH = 3
_MAX_NGRAM_LENGTH = 5

# Converts the logits of labels 0 and 1 into the log odds of label 1.
_LOGIT_CONTRAST = np.array([-1.0, 1.0])

# Every Nth example is held out to tune the penalty.
_HOLDOUT_STRIDE = 4

# Select the smallest penalty whose holdout error is within this factor of the minimum.
_LOSS_TOLERANCE_FACTOR = 1.1

# A subword's scale is the standard deviation of its frequency in a text with this many subwords.
_SUBWORDS_PER_TEXT = 2500

# Maximum number of subwords added to the active set per sweep; the rest are deferred to the next.
_NEW_SUBWORDS_PER_SWEEP = 400

_MIN_SHARE = 1e-9


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, sample limits and training hyperparameters.

    The sample contains up to ``max_examples`` distinct, untruncated texts totaling at most
    ``max_bytes``, with both limits split evenly between the labels. The penalty search starts at
    the value that keeps all embeddings at zero and halves it up to ``halvings`` times, running
    ``sweeps`` sweeps of ``steps`` gradient steps for each value.
    """

    max_examples: int = 10_000
    max_bytes: int = 16 << 20
    buckets: int = 1 << 20
    dims: int = 8
    halvings: int = 7
    sweeps: int = 2
    steps: int = 150
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse ``embeddings`` for the hash buckets in ``subwords``, plus a linear softmax layer."""

    buckets: int
    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def of_buckets(self) -> np.ndarray:
        """Return each bucket embedding's contribution to the log odds of label 1."""
        log_odds = np.zeros(self.buckets, np.float32)
        log_odds[self.subwords] = self.embeddings @ self.weights @ _LOGIT_CONTRAST
        return log_odds

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words = arrays.extract_letter_words(texts)
        word_log_odds = _subword_means(words.vocabulary, self.buckets).of(
            self.of_buckets()
        )
        return _toxic_probability(
            _word_means(words).of(word_log_odds) + self.bias @ _LOGIT_CONTRAST
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels and ids are ignored. Identical texts are deduplicated and treated as toxic if any
    copy is labeled toxic. The sample is reweighted to match the true class distribution. A class
    with no examples is never predicted, and with no examples at all nothing is classified as toxic.
    """

    def fit_sample(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("fingerprint")
        targets, label_counts = (
            sample[name].to_numpy() for name in ("toxic", "label_count")
        )
        sample_weights = label_counts / np.bincount(targets)[targets]
        model = fit(
            sample["text"].combine_chunks(),
            targets,
            sample_weights / sample_weights.sum(),
            config,
        )
        param_names = ("subwords", "embeddings", "weights", "bias")
        return pa.table({name: [getattr(model, name).ravel()] for name in param_names})

    model_rows = (
        _sample(docs, labels, config)
        .groupBy()
        .applyInArrow(
            fit_sample,
            "subwords array<long>, embeddings array<double>, weights array<double>,"
            " bias array<double>",
        )
        .collect()
    )
    if not model_rows:
        return fit(pa.array([""]), np.zeros(1, int), np.ones(1), config)
    subwords, embeddings, weights, bias = map(np.array, model_rows[0])
    return ToxicityModel(
        config.buckets,
        subwords.astype(int),
        embeddings.reshape(-1, config.dims),
        weights.reshape(-1, 2),
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, based only on its full text.

    Texts that are null or have no letters map to the zero vector, so only the bias determines their
    score. Duplicate rows get identical scores, and empty input produces an empty result.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = arrays.slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *[model.scores(batch["text"]) for batch in batches]])
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the score.
    return docs.withColumn("score", score.asNondeterministic()(sanitize_text()))


def fit(
    texts: pa.Array,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Fit a model to in-memory texts by minimizing the regularized, weighted cross-entropy."""
    bags = EmbeddingBags(texts, config.buckets)
    is_holdout = np.zeros(len(targets), bool)
    is_holdout[
        np.argsort(targets, kind="stable")[_HOLDOUT_STRIDE - 1 :: _HOLDOUT_STRIDE]
    ] = True

    trainer = _Trainer(bags, targets, sample_weights * ~is_holdout, config)
    models = [trainer.untrained()]
    max_penalty = trainer.pulls(models[0]).max() if targets.min() < targets.max() else 0
    if not max_penalty:
        return models[0]

    penalties = max_penalty / 2.0 ** np.arange(config.halvings + 1)
    for penalty in penalties[1:]:
        models.append(trainer.trained(models[-1], penalty))
    errors = np.array(
        [sample_weights * is_holdout @ trainer.misses(model) ** 2 for model in models]
    )
    best_index = np.flatnonzero(errors <= errors.min() * _LOSS_TOLERANCE_FACTOR)[-1]
    return _Trainer(bags, targets, sample_weights, config).trained(
        models[best_index], penalties[best_index]
    )


def compute_gradients(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    parameters: list[np.ndarray],
) -> list[np.ndarray]:
    """Return the cross-entropy gradients with respect to the embeddings, softmax weights and bias.

    ``features`` holds the pooling weight of each embedding in each text vector.
    """
    embeddings, weights, bias = parameters
    direction = weights @ _LOGIT_CONTRAST
    log_odds = (
        features @ (embeddings @ direction).astype(features.dtype)
        + bias @ _LOGIT_CONTRAST
    )
    text_grads = (_toxic_probability(log_odds) - targets) * sample_weights
    subword_grads = text_grads.astype(features.dtype) @ features
    return [
        np.outer(subword_grads, direction),
        np.outer(subword_grads @ embeddings, _LOGIT_CONTRAST),
        text_grads.sum() * _LOGIT_CONTRAST,
    ]


class EmbeddingBags:
    """Two-level mean pooling: subwords into words, and words into texts."""

    def __init__(self, texts: pa.Array, buckets: int) -> None:
        words = arrays.extract_letter_words(texts)
        self.buckets = buckets
        self.of_words = _word_means(words).merged()
        self.of_subwords = _subword_means(words.vocabulary, buckets)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Mean-pool per-bucket values into one value per text."""
        return self.of_words.of(self.of_subwords.of(bucket_values))

    def sums(self, text_values: np.ndarray) -> np.ndarray:
        """Sum per-text values for each bucket, weighted by its pooling weight in each text."""
        word_sums = self.of_words.gradient(text_values, self.of_subwords.row_count)
        return self.of_subwords.gradient(word_sums, self.buckets)

    def dense(self, subwords: np.ndarray) -> np.ndarray:
        """Return a dense text-by-subword matrix of pooling weights for the given buckets."""
        bucket_to_feature = np.full(self.buckets, -1)
        bucket_to_feature[subwords] = np.arange(len(subwords))
        selected = self.of_subwords.only(
            bucket_to_feature[self.of_subwords.columns] >= 0
        )
        starts = np.searchsorted(
            self.of_words.columns, np.arange(selected.row_count + 1)
        )
        features = np.zeros((len(subwords), self.of_words.row_count), np.float32)
        for feature_index, entries in group_indices_by_bucket(
            bucket_to_feature[selected.columns]
        ):
            words = selected.rows[entries]
            counts = starts[words + 1] - starts[words]
            occurrences = self.of_words.only(arrays.ranges(starts[words], counts))
            pooling_weights = occurrences.shares * np.repeat(
                selected.shares[entries], counts
            )
            features[feature_index] = np.bincount(
                occurrences.rows, pooling_weights, occurrences.row_count
            )
        return features.T


class _Trainer:
    """Trains a model on weighted examples.

    Embeddings are scaled by their subword's standard deviation before the penalty is applied, so
    rare and common subwords are regularized comparably.
    """

    def __init__(
        self,
        bags: EmbeddingBags,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        self.bags = bags
        self.toxic = targets
        self.training = config
        self.shares = sample_weights / sample_weights.sum()
        self.spreads = np.sqrt(
            (bags.sums(self.shares) + _MIN_SHARE) / _SUBWORDS_PER_TEXT
        )

    def untrained(self) -> ToxicityModel:
        """Return the optimal bias-only model, which has no embeddings."""
        buckets = self.training.buckets
        dims = self.training.dims
        weights = np.random.default_rng(self.training.seed).standard_normal((dims, 2))
        bias = np.log(np.bincount(self.toxic, self.shares, 2) + _MIN_SHARE)
        return ToxicityModel(
            buckets,
            np.empty(0, int),
            np.empty((0, dims)),
            _normalize_weights(weights),
            bias,
        )

    def misses(self, model: ToxicityModel) -> np.ndarray:
        """Return each example's residual (score minus label)."""
        return (
            _toxic_probability(
                self.bags.means(model.of_buckets()) + model.bias @ _LOGIT_CONTRAST
            )
            - self.toxic
        )

    def pulls(self, model: ToxicityModel) -> np.ndarray:
        """Return the gradient norm for each bucket's scaled embedding."""
        return np.abs(self.bags.sums(self.misses(model) * self.shares)) / self.spreads

    def trained(self, model: ToxicityModel, penalty: float) -> ToxicityModel:
        """Train with the given penalty, warm-starting from ``model``."""
        for _ in range(self.training.sweeps):
            grad_norms = self.pulls(model)
            grad_norms[model.subwords] = 0
            new_subwords = np.flatnonzero(grad_norms > penalty)
            new_subwords = new_subwords[
                np.argsort(-grad_norms[new_subwords], kind="stable")[
                    :_NEW_SUBWORDS_PER_SWEEP
                ]
            ]
            subwords = np.concatenate([model.subwords, new_subwords])

            scales = self.spreads[subwords, None].astype(np.float32)
            embeddings = (
                np.pad(model.embeddings, ((0, len(new_subwords)), (0, 0))) * scales
            )
            features = self.bags.dense(subwords) / scales.T
            softmax_params = [model.weights, model.bias]
            embeddings, *softmax_params = self._descend(
                features, [embeddings, *softmax_params], penalty
            )
            is_active = embeddings.any(axis=1)
            model = ToxicityModel(
                model.buckets,
                subwords[is_active],
                (embeddings / scales)[is_active],
                *softmax_params,
            )
        return model

    def _descend(
        self, features: np.ndarray, parameters: list[np.ndarray], penalty: float
    ) -> list[np.ndarray]:
        """Run accelerated proximal gradient descent on all parameters (Beck and Teboulle, 2009)."""
        # The row sums of an upper bound on the Hessian give a safe step size for each embedding.
        curvature = self.shares * (features.sum(axis=1) + 1) / 4
        embedding_lr = 1 / (curvature @ features + _MIN_SHARE)[:, None]
        softmax_lr = 1 / (2 * curvature.sum())
        shrinkage = embedding_lr * penalty
        lookahead = parameters
        for step in range(self.training.steps):
            embedding_grads, weight_grads, bias_grads = compute_gradients(
                features, self.toxic, self.shares, lookahead
            )
            embeddings = lookahead[0] - embedding_lr * embedding_grads
            norms = np.maximum(
                np.linalg.norm(embeddings, axis=1, keepdims=True), shrinkage
            )
            updated = [
                embeddings * (1 - shrinkage / norms) / (1 + shrinkage),
                _normalize_weights(lookahead[1] - softmax_lr * weight_grads),
                lookahead[2] - softmax_lr * bias_grads,
            ]
            lookahead = [
                new + step / (step + 3) * (new - old)
                for new, old in zip(updated, parameters)
            ]
            parameters = updated
        return parameters


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    """Rescale the weights to a fixed norm so they cannot grow to offset the embedding penalty."""
    return weights / np.linalg.norm(weights @ _LOGIT_CONTRAST)


def _sample(docs: DataFrame, labels: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample labeled texts by lowest fingerprint, shuffling only fingerprints and sizes."""
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "fingerprint", xxhash64("text")
    )
    labels_by_doc = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    labeled_df = checkpoint_table(
        texts.select("doc_id", "fingerprint", octet_length("text").alias("size"))
        .join(labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic")), "doc_id")
        .groupBy("fingerprint", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    label_counts = dict(labeled_df.groupBy("toxic").count().collect())
    max_bytes_per_label = config.max_bytes // 2
    non_toxic_df, toxic_df = (
        labeled_df.filter(
            (col("toxic") == label) & (col("size") <= max_bytes_per_label)
        )
        .orderBy("fingerprint")
        .limit(config.max_examples // 2)
        .withColumn(
            "bytes",
            F.sum("size").over(Window.partitionBy("toxic").orderBy("fingerprint")),
        )
        .filter(col("bytes") <= max_bytes_per_label)
        .select(
            "fingerprint", "toxic", lit(label_counts.get(label, 0)).alias("label_count")
        )
        for label in (0, 1)
    )
    sampled_df = broadcast(non_toxic_df.union(toxic_df))
    return texts.drop("doc_id").join(sampled_df, "fingerprint").distinct()


class _Means(NamedTuple):
    """A sparse mean-pooling matrix in COO format; each row averages some entries of a vector."""

    rows: np.ndarray
    columns: np.ndarray
    shares: np.ndarray
    row_count: int

    def of(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, values[self.columns] * self.shares, self.row_count
        )

    def gradient(self, row_grads: np.ndarray, column_count: int) -> np.ndarray:
        return np.bincount(
            self.columns, row_grads[self.rows] * self.shares, column_count
        )

    def only(self, indexer: np.ndarray) -> "_Means":
        return _Means(
            self.rows[indexer],
            self.columns[indexer],
            self.shares[indexer],
            self.row_count,
        )

    def merged(self) -> "_Means":
        """Return an equivalent matrix with duplicate entries summed, sorted by column."""
        row_count = np.int64(self.row_count)
        flat_indices, inverse = np.unique(
            self.columns * row_count + self.rows, return_inverse=True
        )
        columns, rows = np.divmod(flat_indices, row_count)
        return _Means(rows, columns, np.bincount(inverse, self.shares), self.row_count)


def _subword_means(words: np.ndarray, buckets: int) -> _Means:
    features = [(np.arange(len(words), dtype=np.int32), arrays.hash_strings(words))]
    features += list(hash_character_ngrams(words, _MAX_NGRAM_LENGTH))[
        _MIN_NGRAM_LENGTH - 1 :
    ]
    word_indices = np.concatenate([indices for indices, _ in features])
    columns = np.concatenate(
        [(hashes % buckets).astype(np.int32) for _, hashes in features]
    )
    return _Means(
        word_indices,
        columns,
        (1 / np.bincount(word_indices).astype(np.float32))[word_indices],
        len(words),
    )


def _word_means(words: arrays.TokenizedTexts) -> _Means:
    text_indices = words.owners()
    counts = np.diff(words.offsets)
    return _Means(text_indices, words.codes, 1 / counts[text_indices], len(counts))


def _toxic_probability(log_odds: np.ndarray) -> np.ndarray:
    """Return the probability of label 1 as the sigmoid of the logit difference."""
    return np.exp(-np.logaddexp(0, -log_odds))
