"""Tests that the toxicity model generalizes to held-out rows and unseen spellings."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows, get_sample_folder
from wardlens.llm import jobs, toxicity
from wardlens.llm.training import collect_labelled_sample, softmax

# Made-up words that stand in for toxic content.
TOXIC_WORDS = ["frobnicator", "quuxwhistle", "zarkwaffle"]


def make_text_with_words(rng: random.Random, extra_words: list[str]) -> str:
    all_words = words(rng, 60) + extra_words
    return " ".join(rng.sample(all_words, len(all_words)))


@pytest.fixture(scope="module")
def model() -> toxicity.ToxicityModel:
    rng = random.Random(0)
    labels = np.array([1, 0, 0, 0] * 60)
    texts = [
        make_text_with_words(rng, rng.choices(TOXIC_WORDS, k=3 * label))
        for label in labels
    ]
    return toxicity.fit(pa.array(texts), labels)


@pytest.fixture(scope="module")
def sample_model(spark) -> toxicity.PackedModel:
    return jobs.toxicity_model(spark, get_sample_folder("sf0.1"))


def test_classifies_held_out_documents(spark, sample_model, monkeypatch):
    monkeypatch.setattr(jobs, "toxicity_model", lambda *_: sample_model)
    folder = get_sample_folder("sf0.1")
    scores = jobs.toxicity_scores(spark, folder).toPandas()
    assert len(scores) == jobs.read_table(spark, folder, "documents").count()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(
        jobs.read_table(spark, folder, "labels").toPandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.01


def test_detects_held_out_documents_with_doubled_letters_in_toxic_words(
    spark, sample_model
):
    folder = get_sample_folder("sf0.1")
    rng = random.Random(0)
    docs_df, labels_df = (
        jobs.read_table(spark, folder, table) for table in ("documents", "labels")
    )
    rows = docs_df.join(labels_df, "doc_id").collect()
    doc_freqs_by_label = [Counter(), Counter()]
    held_out = [row for row in rows if zlib.crc32(b"%d" % row.doc_id) % 3 == 1]
    for row in set(rows) - set(held_out):
        doc_freqs_by_label[row.toxic].update(
            set(re.findall(r"\w{4,}", row.text.lower()))
        )

    def misspell_if_toxic(match: re.Match) -> str:
        clean_count, toxic_count = (
            doc_freqs[match[0].lower()] for doc_freqs in doc_freqs_by_label
        )
        position = rng.randrange(1, len(match[0]) - 1)
        return (
            match[0][: position + (toxic_count >= 4 and toxic_count > 2 * clean_count)]
            + match[0][position:]
        )

    texts = [
        re.sub(r"\w{4,}", misspell_if_toxic, row.text)
        for row in sorted(held_out)
        if row.toxic
    ]
    assert (sample_model.probabilities(pa.array(texts)) >= 0.7).mean() >= 0.85


def test_gradients_match_finite_differences_of_reference_loss(monkeypatch):
    monkeypatch.setattr(toxicity, "_PART_BYTES", 9)
    texts = ["ba zark ba", "", "kelo ba", "zark zork a"]
    labels = np.array([1, 0, 0, 0])
    bags = toxicity.NgramBags(pa.array(texts))
    rng = np.random.default_rng(0)
    buckets_per_text = [
        toxicity.SUBWORDS.of(pa.array(text.split(), pa.string()))[0] for text in texts
    ]
    shapes = len(bags.buckets), (3, len(bags.buckets)), (3, 2), 2
    scales, unscaled, weights, biases = (rng.normal(0, 2, shape) for shape in shapes)

    def compute_loss() -> float:
        total, embeddings = 0, (scales * unscaled).T
        for text_buckets, label in zip(buckets_per_text, labels):
            vectors = embeddings[np.searchsorted(bags.buckets, text_buckets)]
            logits = (
                vectors.sum(axis=0) / (len(text_buckets) + toxicity.PADDING) @ weights
                + biases
            )
            total -= np.log(softmax(logits[None])[0, label]) / 2 / sum(labels == label)
        return total

    gradients = list(
        toxicity.compute_gradients(bags, labels, scales, unscaled, weights, biases)
    )
    for params, gradient in zip([*unscaled, weights, biases], gradients, strict=True):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-6, rel=1e-3, abs=1e-7
            )
            params[index] -= 1e-6


def test_detects_unseen_misspellings_via_subwords(model):
    rng = random.Random(1)
    misspellings = ["frobnicatorrr", "QUUXWHISTL3", "zzarkwaffle!"]
    scores = model.probabilities(
        pa.array([make_text_with_words(rng, misspellings * (i % 2)) for i in range(40)])
    )
    assert scores[1::2].min() >= 0.7 > 0.3 >= scores[::2].max()


def test_score_is_softmax_of_averaged_embeddings(model):
    text = "ba zarkwaffle ba kelo"
    embedding_by_bucket = dict(zip(model.buckets, model.embeddings))
    buckets, _ = toxicity.SUBWORDS.of(pa.array(text.split()))
    mean_embedding = sum(embedding_by_bucket.get(bucket, 0) for bucket in buckets) / (
        len(buckets) + toxicity.PADDING
    )
    expected = softmax((mean_embedding @ model.weights + model.biases)[None])[0, 1]
    assert model.probabilities(pa.array([text])) == pytest.approx([expected], rel=1e-4)


def test_seen_buckets_are_trained_and_packed_model_preserves_scores(model):
    assert len(model.buckets) > 50_000 and model.embeddings.any(axis=1).mean() > 0.99
    rng = random.Random(3)
    texts = pa.array(
        [make_text_with_words(rng, [TOXIC_WORDS[0][:size]]) for size in range(12)]
    )
    packed_scores = model.packed().probabilities(texts)
    assert packed_scores == pytest.approx(model.probabilities(texts), abs=1e-3)


def test_long_text_is_not_truncated(model):
    clean_prefix = " ".join(words(random.Random(2), 20_000))
    clean_score, toxic_score = model.probabilities(
        pa.array([clean_prefix, clean_prefix + " zarkwaffle" * 1_000])
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    rows = [*make_edge_case_rows(), (99, " ".join(TOXIC_WORDS * 2))]
    model = model.packed()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    scored_rows = toxicity.score_toxicity(docs_df, model).collect()
    assert sort_rows((row.doc_id, row.text) for row in scored_rows) == sort_rows(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 99)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert collect_sorted_rows(
        toxicity.drop_toxic(docs_df, model)
    ) == collect_sorted_rows(docs_df.where("NOT doc_id <=> 99"))


@pytest.mark.parametrize("labelled", [[], [(4, 1)], [(4, None), (None, 0), (77, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labelled):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    model = toxicity.train_toxicity(
        docs_df, spark.createDataFrame(labelled, "doc_id long, label int")
    )
    assert set(
        collect_sorted_rows(
            toxicity.score_toxicity(docs_df, model), "score", "predicted"
        )
    ) == {(0.5, 0)}
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [(i, f"text {i:04d}") for i in range(200)] * 2)
    label_rows = [(i, i % 2) for i in range(200)] + [(i, 1) for i in range(0, 100, 2)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    texts, labels = collect_labelled_sample(docs_df, labels_df, 50, 10_000)
    assert len(set(texts.to_pylist())) == len(texts) == 50
    doc_ids = np.array([int(text[5:]) for text in texts.to_pylist()])
    assert (doc_ids % 2 == labels).all() and doc_ids[labels == 0].min() >= 100
    assert (
        collect_labelled_sample(docs_df.repartition(7), labels_df, 50, 10_000)[0]
        == texts
    )
    assert len(collect_labelled_sample(docs_df, labels_df, 50, 95)[0]) == 10
