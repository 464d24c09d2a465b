"""Toxicity classifier using averaged subword n-gram embeddings and a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Each word
is represented as a bag of character n-grams, so an unseen misspelling still shares many embeddings
with the original word.
"""

import functools
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import offsets_to_row_indices, row_sums
from wardlens.llm.training import fit_on_executor, sigmoid
from wardlens.llm.words import SubwordHasher, split_words
from wardlens.llm.workers import byte_lengths, slices, make_text_udf

SUBWORDS = SubwordHasher(shortest=3, longest=7, bits=21)
DIMENSIONS = 4

# Number of zero vectors added to each average, so one n-gram cannot dominate a short text's score.
PADDING = 500

STEPS = 50
LEARNING_RATE = 0.015
BIAS_LEARNING_RATE = 0.25
WEIGHT_DECAY = 0.003
DROPOUT = 0.3
# Adam's epsilon. Gradients below this get a reduced step, so rare n-grams learn slowly.
DAMPING = 1e-3
# Embeddings are shrunk by min(z-score / threshold, 1) ** SHRINKAGE. The significance threshold is
# the z-score at rank CLEAR_RANK or the largest z-score expected by chance, whichever is greater.
CLEAR_RANK = 200
SHRINKAGE = 6

# Approximate bytes of text processed per chunk during training.
_PART_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the n-gram ``buckets`` seen in training, plus a softmax layer.

    The two classes are clean and toxic. Unseen buckets have zero embeddings.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _predict_probabilities(texts, self._votes(), np.diff(self.biases).item())

    def packed(self) -> "PackedModel":
        """Return a compressed model for serialisation, with logits quantised to 16 bits."""
        bucket_logits = self._votes()
        scale = float(np.abs(bucket_logits).max()) / np.iinfo(np.int16).max or 1.0
        quantised = np.rint(bucket_logits / scale).astype("<i2")
        return PackedModel(zlib.compress(quantised), scale, np.diff(self.biases).item())

    def _votes(self) -> np.ndarray:
        """Reduce each embedding to one toxicity logit; pooling and the output layer are linear."""
        bucket_logits = np.zeros((SUBWORDS.buckets, 1), np.float32)
        bucket_logits[self.buckets] = np.einsum(
            "ij,jk->ik", self.embeddings, np.diff(self.weights)
        )
        return bucket_logits


class PackedModel(NamedTuple):
    """Compressed per-bucket logits in multiples of ``unit``: at most 4 MB, usually under 1 MB."""

    votes: bytes
    unit: float
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _predict_probabilities(texts, _unpack_votes(self), self.bias)


@functools.lru_cache(maxsize=1)
def _unpack_votes(model: PackedModel) -> np.ndarray:
    return np.frombuffer(zlib.decompress(model.votes), "<i2")[:, None] * np.float32(
        model.unit
    )


def _predict_probabilities(
    texts: pa.Array, bucket_logits: np.ndarray, bias: float
) -> np.ndarray:
    """Compute the two-class softmax as the sigmoid of the logit difference."""
    sums, counts = SUBWORDS.totals(split_words(pc.utf8_lower(texts)), bucket_logits)
    return sigmoid(sums[:, 0] / (counts + PADDING) + bias)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 24 << 20,
) -> PackedModel:
    """Train the model on documents whose ``label`` in ``labels`` is 1 (toxic) or 0 (clean).

    Training uses a sample of at most ``max_examples`` untruncated texts and ``max_bytes`` in total.
    If the sample does not contain both classes, the model scores every text 0.5.
    """
    return fit_on_executor(
        lambda *sample: fit(*sample).packed(), docs, labels, max_examples, max_bytes
    )


def score_toxicity(
    docs: DataFrame, model: PackedModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Each row is scored independently on its full text, so duplicate rows and null ids need no
    special handling. Null or empty texts have no n-grams and are scored from the biases alone.
    Existing columns with the same names are overwritten. Empty input returns no rows. A very long
    text needs roughly 30 times its size in task memory.
    """
    return docs.withColumn("score", _score_column(docs, model)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: PackedModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score below the threshold, with the schema unchanged.

    Null, empty and long texts and duplicate rows are handled as in :func:`score_toxicity`.
    """
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: PackedModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return make_text_udf(docs.sparkSession, score, "double")("text")


class NgramBags:
    """Sparse matrix of each n-gram bucket's weight in each text's average.

    It is stored as the product of two much smaller matrices, text-by-word and word-by-bucket. Each
    is split into CSR-style chunks of column indices and row offsets.
    """

    def __init__(self, texts: pa.Array):
        vocabulary, word_counts = _count_words(texts)
        chunks = slices(byte_lengths(vocabulary), _PART_BYTES // SUBWORDS.longest + 1)
        self._grams = [(chunk, *SUBWORDS.of(vocabulary[chunk])) for chunk in chunks]
        bucket_index = np.zeros(SUBWORDS.buckets, np.int32)
        for _, ngrams, _ in self._grams:
            bucket_index[ngrams] = 1
        self.buckets = np.flatnonzero(bucket_index).astype(np.int32)
        bucket_index[self.buckets] = np.arange(len(self.buckets), dtype=np.int32)
        for _, ngrams, _ in self._grams:
            ngrams[:] = bucket_index[ngrams]

        self._lengths = np.concatenate(
            [np.diff(offsets) for *_, offsets in self._grams]
        )
        for _, codes, offsets, counts in word_counts:
            padded_lengths = row_sums(counts * self._lengths[codes], offsets) + PADDING
            counts /= padded_lengths.repeat(np.diff(offsets))
        self._words = word_counts

    def average(self, by_bucket: np.ndarray) -> np.ndarray:
        """Average per-bucket values over the n-grams of each text."""
        by_word = np.concatenate(
            [row_sums(by_bucket.take(ids), offsets) for _, ids, offsets in self._grams]
        )
        return np.concatenate(
            [
                row_sums(by_word.take(ids) * weights, offsets)
                for _, ids, offsets, weights in self._words
            ]
        )

    def spread(self, by_text: np.ndarray, power: float = 1) -> np.ndarray:
        """Scatter-add per-text values into buckets, scaled by word weights raised to ``power``."""
        by_word = np.zeros(len(self._lengths))
        by_bucket = np.zeros(len(self.buckets), np.float32)
        for chunk, codes, offsets, weights in self._words:
            np.add.at(
                by_word, codes, by_text[chunk].repeat(np.diff(offsets)) * weights**power
            )
        for chunk, ngrams, offsets in self._grams:
            np.add.at(
                by_bucket, ngrams, np.float32(by_word[chunk]).repeat(np.diff(offsets))
            )
        return by_bucket


def _count_words(texts: pa.Array) -> tuple[pa.Array, list[tuple]]:
    """Return the vocabulary and, per chunk of texts, the distinct words, offsets and counts."""
    vocabulary = pa.array([], pa.string())
    word_counts = []
    for chunk in slices(byte_lengths(texts), _PART_BYTES):
        words = split_words(pc.utf8_lower(texts[chunk]).cast(pa.string()))
        merged = pa.concat_arrays([vocabulary, words.vocabulary]).dictionary_encode()
        codes = np.asarray(merged.indices)[len(vocabulary) :][words.codes]
        text_word_keys, counts = np.unique(
            offsets_to_row_indices(words.offsets) << 32 | codes, return_counts=True
        )
        offsets = np.searchsorted(text_word_keys >> 32, range(len(words.offsets)))
        word_counts.append(
            (chunk, text_word_keys.astype(np.int32), offsets, counts.astype(np.float32))
        )
        vocabulary = merged.dictionary
        pa.default_memory_pool().release_unused()
    return vocabulary, word_counts


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Jointly train the softmax layer and an embedding for every bucket seen in the texts.

    Adam minimises the class-balanced cross-entropy. Abuse is typically a few words in a long text,
    and an unregularised model would overfit to the other words, so embeddings are shrunk more the
    weaker their bucket's association with the label. N-gram dropout on alternate steps simulates
    misspellings, so the model learns to recognise partial words.
    """
    rng = np.random.default_rng(seed)
    biases = np.zeros(2, np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bags = NgramBags(texts)
    if not (np.bincount(labels, minlength=2).all() and len(bags.buckets)):
        return ToxicityModel(
            np.zeros(0, int), np.zeros((0, DIMENSIONS)), weights, biases
        )

    scales = _compute_bucket_scales(bags, labels)
    unscaled = np.zeros((DIMENSIONS, len(scales)), np.float32)
    parameters = (*unscaled, weights, biases)
    hyperparams = [(LEARNING_RATE, WEIGHT_DECAY)] * (DIMENSIONS + 1) + [
        (BIAS_LEARNING_RATE, 0)
    ]
    moments = [np.zeros((2, *param.shape), np.float32) for param in parameters]
    for step in range(1, STEPS + 1):
        masked_scales = scales * (
            rng.random(len(scales), np.float32) >= DROPOUT * (step % 2)
        )
        gradients = compute_gradients(
            bags, labels, masked_scales, unscaled, weights, biases
        )
        updates = zip(parameters, gradients, moments, hyperparams)
        lr_factor = (1 - step / STEPS) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, (first_moment, second_moment), (lr, weight_decay) in updates:
            grad += weight_decay * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= lr * lr_factor * first_moment / (np.sqrt(second_moment) + DAMPING)
    unscaled *= scales
    return ToxicityModel(bags.buckets, unscaled.T, weights, biases)


def compute_gradients(
    bags: NgramBags,
    labels: np.ndarray,
    scales: np.ndarray,
    unscaled: np.ndarray,
    weights: np.ndarray,
    biases: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the gradients of the class-balanced cross-entropy for embeddings ``scales * unscaled``.

    Gradients are yielded lazily for each row of ``unscaled``, then the weights, then the biases.
    """
    weight_diff = np.diff(weights)[:, 0]
    signs = np.array([-1, 1], weights.dtype)
    bucket_logits = scales * np.einsum("i,ij->j", weight_diff, unscaled)
    errors = sigmoid(bags.average(bucket_logits) + np.diff(biases)) - labels
    errors /= 2 * np.bincount(labels)[labels]
    bucket_grad = scales * bags.spread(errors)
    weight_grad = np.outer(np.einsum("ij,j->i", unscaled, bucket_grad), signs)
    yield from (component * bucket_grad for component in weight_diff)
    yield from (weight_grad, float(errors.sum()) * signs)


def _compute_bucket_scales(bags: NgramBags, labels: np.ndarray) -> np.ndarray:
    """Compute each bucket's embedding scale from the z-score of its association with the label."""
    deviations = labels - labels.mean()
    variances = bags.spread(deviations**2 + labels.var()) / 2
    z_scores = np.abs(bags.spread(deviations, 0.5)) / np.sqrt(variances)
    rms_weights = np.sqrt(bags.spread(np.ones(len(labels)), 2) / len(labels))
    z_threshold = max(
        np.sort(z_scores)[-CLEAR_RANK:][0], math.sqrt(2 * math.log(len(z_scores) + 1))
    )
    return np.minimum(z_scores / z_threshold, 1) ** SHRINKAGE / rms_weights
