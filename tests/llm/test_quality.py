import math

import numpy as np
import pytest

from aerostrata.llm import quality
from aerostrata.llm.adam import Adam
from aerostrata.llm.language import LanguageModel
from aerostrata.llm.quality import (
    QualityModel,
    estimate_prior,
    minimise_risk,
    score_quality,
    train_quality_model,
    trusted_sample,
)
from tests.llm.corpus import add_conflicting_columns, make_documents, generate_text


def generate_corrupted_text(seed: int, num_words: int) -> str:
    """Generate synthetic low-quality text by corrupting generated prose."""
    text = generate_text(seed, num_words)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:6]} " * num_words,
    ][seed % 3]


def generate_mixture(
    num_samples: int, prior: float, noise_dims: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    is_positive = rng.random(num_samples) < prior
    signal = rng.standard_normal(num_samples) + np.where(is_positive, 2.5, -2.5)
    return (
        np.column_stack(
            [
                signal,
                rng.standard_normal((num_samples, noise_dims)),
                np.ones(num_samples),
            ]
        ),
        is_positive,
    )


@pytest.fixture(scope="module")
def model(spark):
    trusted = make_documents(
        spark, [(n, generate_text(n, 150)) for n in range(300)] + [(None, None)]
    )
    web_rows = [
        (n, generate_text(n, 150) if n % 5 < 3 else generate_corrupted_text(n, 150))
        for n in range(1000, 1600)
    ]
    return train_quality_model(
        add_conflicting_columns(trusted, "features"),
        make_documents(spark, web_rows + [web_rows[4]] * 300),
    )


def scores(spark, model, texts) -> list[float]:
    docs = add_conflicting_columns(
        make_documents(spark, list(enumerate(texts))), "score"
    )
    return [
        row.score
        for row in sorted(
            score_quality(docs, model).collect(), key=lambda row: row.doc_id
        )
    ]


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.85])
def test_estimate_prior_recovers_class_prior(prior):
    assert estimate_prior(
        generate_mixture(3000, 1, 3, 0)[0], generate_mixture(3000, prior, 3, 1)[0]
    ) == pytest.approx(prior, abs=0.04)


def test_risk_stays_non_negative_when_model_can_overfit():
    (positives, _), (unlabelled, _) = generate_mixture(40, 1, 150, 0), generate_mixture(
        120, 0.5, 150, 1
    )
    held_out, is_positive = generate_mixture(2000, 0.5, 150, 2)
    weights = minimise_risk(positives, unlabelled, 0.5)
    mean_scores = [
        np.mean(1 / (1 + np.exp(-rows @ weights))) for rows in (unlabelled, positives)
    ]
    assert mean_scores[0] - 0.5 * mean_scores[1] > -0.02
    assert np.mean((held_out @ weights > 0) == is_positive) > 0.75


def test_risk_gradients_match_finite_differences(monkeypatch):
    (positives, _), (unlabelled, _), steps, original_step = (
        generate_mixture(20, 1, 30, 0),
        generate_mixture(40, 0.5, 30, 1),
        [],
        Adam.step,
    )
    weights = []

    def record_step(optimiser, gradients):
        steps.append((weights[0].astype(float), gradients[0]))
        original_step(optimiser, gradients)

    def compute_risks(coefs: np.ndarray) -> tuple[float, float]:
        """Return the positive-class (good text) risk and the estimated negative-class (bad text) risk."""
        negative_losses = [
            sum(1 / (1 + math.exp(-row @ coefs)) for row in rows) / len(rows)
            for rows in (positives, unlabelled)
        ]
        return (
            0.6 * (1 - negative_losses[0]),
            negative_losses[1] - 0.6 * negative_losses[0],
        )

    def compute_objective(coefs: np.ndarray, overfitted: bool) -> float:
        penalty = (
            (quality._WEIGHT_DECAY + 0.2 / len(positives)) * (coefs[:-1] ** 2).sum() / 2
        )
        return penalty + (
            -compute_risks(coefs)[1] if overfitted else sum(compute_risks(coefs))
        )

    monkeypatch.setattr(Adam, "step", record_step)
    monkeypatch.setattr(
        quality,
        "Adam",
        lambda params, *args: weights.extend(params) or Adam(params, *args),
    )
    minimise_risk(positives, unlabelled, 0.6)
    delta = 1e-6 * np.random.default_rng(0).standard_normal(positives.shape[1])
    branches = set()
    for coefs, gradient in steps[::7]:
        branches.add(overfitted := compute_risks(coefs)[1] < 0)
        difference = compute_objective(coefs + delta, overfitted) - compute_objective(
            coefs - delta, overfitted
        )
        assert difference == pytest.approx(2 * gradient @ delta, rel=1e-3, abs=1e-13)
    assert branches == {False, True}


def test_separates_unseen_clean_and_corrupted_text_without_negative_labels(
    spark, model
):
    assert model.prior == pytest.approx(0.6, abs=0.07)
    assert (
        min(scores(spark, model, [generate_text(n, 120) for n in range(5000, 5060)]))
        > 0.5
    )
    assert (
        max(
            scores(
                spark,
                model,
                [generate_corrupted_text(n, 120) for n in range(5000, 5060)],
            )
        )
        < 0.3
    )


def test_long_corrupted_text_scores_low_despite_clean_prefix(spark, model):
    assert (
        scores(
            spark,
            model,
            [f"{generate_text(1, 20_000)} {generate_corrupted_text(3, 300_000)}"],
        )[0]
        < 0.3
    )


def test_null_scores_as_empty_and_duplicates_score_equally(spark, model):
    null, empty, blank, original, duplicate = scores(
        spark, model, [None, "", " \n", "Émile", "Émile"]
    )
    assert (
        null == empty
        and original == duplicate
        and all(0 <= score <= 1 for score in (empty, blank, original))
    )
    assert scores(spark, model, []) == []


def test_training_handles_empty_and_single_row_inputs(spark):
    empty_docs = make_documents(spark, [])
    single_doc = make_documents(spark, [(1, "text")])
    for tables in ((empty_docs, single_doc), (single_doc, empty_docs)):
        assert scores(spark, train_quality_model(*tables), ["a", None]) == [0.5, 0.5]
    assert (
        0 <= scores(spark, train_quality_model(single_doc, single_doc), ["a"])[0] <= 1
    )


def test_trusted_sample_respects_size_limit(spark):
    docs = spark.range(100).toDF("doc_id")
    trusted = spark.range(200).selectExpr("id % 50 * 2 AS doc_id")
    sampled_ids = [
        row.doc_id
        for row in trusted_sample(docs, trusted, sample_documents=20).collect()
    ]
    assert len(set(sampled_ids)) == len(sampled_ids) == 20 and all(
        key % 2 == 0 for key in sampled_ids
    )


def test_save_and_load_preserves_scores_and_rejects_wrong_model_type(
    spark, model, folder
):
    path = f"{folder}/model.json"
    texts = [None, generate_text(7, 50), generate_corrupted_text(7, 50)]
    model.save(spark, path)
    assert scores(spark, QualityModel.load(spark, path), texts) == scores(
        spark, model, texts
    )
    with pytest.raises(ValueError, match="holds no language model"):
        LanguageModel.load(spark, path)
