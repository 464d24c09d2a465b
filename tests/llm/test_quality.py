"""Tests that quality ranking follows pairwise preferences and filters at the requested quantile."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows, get_sample_folder
from wardlens.llm import jobs, quality
from wardlens.llm.text_features import FEATURES, extract_text_features


def make_noisy_text(rng: random.Random, noise_ratio: float) -> str:
    """Generate synthetic text with the given fraction of its words corrupted."""
    num_corrupted = round(200 * noise_ratio)
    return " ".join(
        word + "#$" * (i < num_corrupted) for i, word in enumerate(words(rng, 200))
    )


@pytest.fixture(scope="module")
def model() -> quality.QualityModel:
    rng = random.Random(0)
    pairs = np.sort([rng.sample(range(400), 2) for _ in range(4_000)])
    return quality.fit(
        pa.array([make_noisy_text(rng, i / 400) for i in range(400)]), *pairs.T
    )


def test_classifies_held_out_documents(spark):
    folder = get_sample_folder("sf0.1")
    scores = jobs.quality_scores(spark, folder).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        jobs.read_table(spark, folder, "labels").toPandas()
    )
    assert held_out.predicted[held_out.quality == 1].mean() >= 0.98
    assert held_out.predicted[held_out.quality == 0].mean() <= 0.03


def test_text_features_match_hand_computed_values():
    features = extract_text_features(pa.array(["", "Ab c1 c1 | \n\nend.\nend."]))
    assert not features[0].any()
    expected = [
        np.log(7),
        15 / 6,
        1 / 6,
        2 / 6,
        1 / 6,
        2 / 6,
        4 / 6,
        0,
        1 / 6,
        2 / 6,
        2 / 6,
        0,
    ]
    expected += [1 / 6, np.log(3), 2 / 3, 1 / 3]
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        dict(zip(FEATURES, expected))
    )


def test_learns_total_order_from_pairwise_preferences(model):
    rng = random.Random(1)
    strengths = model.strengths(
        pa.array([make_noisy_text(rng, noise_level / 10) for noise_level in range(10)])
    )
    assert (np.diff(strengths) < 0).all()


@pytest.mark.parametrize(("drop_share", "kept"), [(0, 20), (0.25, 15), (1, 0)])
def test_rejects_lowest_scoring_fraction(spark, model, drop_share, kept):
    rng = random.Random(2)
    docs_df = make_documents_df(
        spark, [(i, make_noisy_text(rng, i / 20)) for i in range(20)]
    )
    scored_rows = collect_sorted_rows(
        quality.score_quality(docs_df, model, drop_share), "strength", "predicted"
    )
    assert [predicted for _, predicted in scored_rows] == [0] * (20 - kept) + [1] * kept


def test_keeps_all_ties_at_threshold(spark, model):
    docs_df = make_documents_df(
        spark, [(i, random_text(random.Random(3), 50)) for i in range(10)]
    )
    assert (
        collect_sorted_rows(quality.score_quality(docs_df, model, 0.5), "predicted")
        == [(1,)] * 10
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    scored_df = quality.score_quality(docs_df, model)
    assert collect_sorted_rows(scored_df, "doc_id") == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for (score,) in collect_sorted_rows(scored_df, "score"))
    assert quality.score_quality(make_documents_df(spark, []), model).count() == 0
    untrained_model = quality.train_quality_model(
        docs_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert set(
        collect_sorted_rows(
            quality.score_quality(docs_df, untrained_model), "predicted"
        )
    ) == {(1,)}


def test_sampled_pairs_rank_like_all_pairs_and_threshold_is_exact_quantile(spark):
    rng = random.Random(4)
    noise_ratios = [rng.random() for _ in range(120)]
    labels = np.array([ratio + rng.gauss(0, 0.2) < 0.5 for ratio in noise_ratios])
    texts = pa.array([make_noisy_text(rng, ratio) for ratio in noise_ratios])
    all_pairs = np.nonzero(labels[:, None] > labels)
    full_model = quality.fit(texts, *all_pairs)
    sampled_model = quality.fit(texts, *quality.sample_preference_pairs(labels))
    assert (
        np.corrcoef(full_model.strengths(texts), sampled_model.strengths(texts))[0, 1]
        > 0.98
    )

    # At the optimum, the log-likelihood gain from scaling all strengths equals the added ridge penalty.
    margins = np.subtract(
        *(full_model.strengths(texts)[indices] for indices in all_pairs)
    )
    likelihood_gain = sum(margin / (1 + np.exp(margin)) for margin in margins) / len(
        margins
    )
    assert likelihood_gain == pytest.approx(
        quality.RIDGE_PENALTY * full_model.weights @ full_model.weights, rel=0.02
    )

    docs_df = make_documents_df(spark, list(enumerate(texts.to_pylist())))
    scored_df = quality.score_quality(docs_df, full_model, 0.35)
    threshold = sorted(full_model.strengths(texts))[42]
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == list(
        enumerate(full_model.strengths(texts) >= threshold)
    )
