"""Size-bounded sampling of labelled documents for training classifiers."""

import pickle
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.workers import sanitize_text
from wardlens.sources.shipping import ship_library

Model = TypeVar("Model")

_NO_EXAMPLES = pa.array([], pa.string()), np.zeros(0, np.int32)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect up to ``max_examples`` full texts and their labels, within ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, null ids and ids
    with conflicting labels are ignored, and rows are deduplicated. Rows are sampled by a hash of
    their id, so the sample and its order do not depend on input partitioning. Only sampled texts
    are shuffled.
    """
    sample_df = _sample_documents(docs, labels, max_examples, max_bytes)
    return (
        _NO_EXAMPLES if sample_df is None else _to_example_arrays(sample_df.toArrow())
    )


def fit_on_executor(
    fit_fn: Callable[[pa.Array, np.ndarray], Model],
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
) -> Model:
    """Run ``fit_fn`` on an executor and collect only the fitted model.

    The training data is sampled as in :func:`collect_labelled_sample`.
    """

    def train(sample: pa.Table) -> pa.Table:
        return pa.table({"model": [pickle.dumps(fit_fn(*_to_example_arrays(sample)))]})

    if (sample_df := _sample_documents(docs, labels, max_examples, max_bytes)) is None:
        return fit_fn(*_NO_EXAMPLES)
    ship_library(docs.sparkSession)
    single_group = sample_df.withColumn("sample", F.lit(0)).groupBy("sample")
    return pickle.loads(
        single_group.applyInArrow(train, "model binary").collect()[0].model
    )


def _to_example_arrays(sample: pa.Table) -> tuple[pa.Array, np.ndarray]:
    sample = sample.sort_by([("digest", "ascending"), ("doc_id", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def _sample_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame | None:
    consistent_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
    )
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "digest", F.xxhash64("text")
    )
    candidates = (
        texts.select("doc_id", "digest", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= max_bytes)
        .distinct()
        .join(consistent_labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "digest")
        .limit(max_examples)
        .toArrow()
    )
    sample_size = int(
        np.searchsorted(np.cumsum(candidates["bytes"].to_numpy()), max_bytes, "right")
    )
    if not sample_size:
        return None
    sampled_keys = docs.sparkSession.createDataFrame(candidates[:sample_size])
    return texts.join(F.broadcast(sampled_keys), ["doc_id", "digest"]).distinct()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
