import numpy as np
import pytest

from aerostrata.frames import literal_frame
from aerostrata.llm import language
from aerostrata.llm.language import (
    WINDOW_BYTES,
    ByteNetwork,
    LanguageModel,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import add_conflicting_columns, make_documents, generate_text

# Alphabets for synthetic languages. The first two share most of their letters.
ALPHABETS = {"aa": "abcdefghijk", "bb": "defghijklmn", "gr": "αβγδεζηθ"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    counts = {"aa": 900, "bb": 90, "gr": 3}
    rows = [
        (generate_text(n, 40, ALPHABETS[lang]), lang)
        for lang, count in counts.items()
        for n in range(count)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("no label", None),
        ("123", "digits"),
        *[rows[0]] * 500,
    ]
    return add_conflicting_columns(
        literal_frame(spark, rows + edge_cases, LABELLED_SCHEMA), "content", "windows"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_documents=400, steps=300)


def collect_predictions(spark, model, texts) -> list[tuple]:
    docs_df = add_conflicting_columns(
        make_documents(spark, list(enumerate(texts))), "score", "lang_pred"
    )
    rows = sorted(
        identify_language(docs_df, model).collect(), key=lambda row: row.doc_id
    )
    assert all(row["_result"] == "extra" for row in rows)
    return [(row.lang_pred, row.score) for row in rows]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, 2, rng)
    for name in ("embedding", "filters", "thresholds", "weights", "biases"):
        setattr(network, name, getattr(network, name).astype(float))
    windows = rng.integers(256, size=(5, WINDOW_BYTES + 4), dtype=np.uint8)
    classes = np.array([0, 1, 2, 0, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), classes]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, classes), strict=True
    ):
        perturbation = (
            1e-7
            * rng.standard_normal(parameter.shape)
            * (network.mask if parameter is network.filters else 1)
        )
        previous_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - previous_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifies_unseen_texts_including_rarest_language(spark, model):
    expected = [lang for lang in ALPHABETS for _ in range(30)]
    result = collect_predictions(
        spark,
        model,
        [
            generate_text(5000 + n, 12, ALPHABETS[lang])
            for n, lang in enumerate(expected)
        ],
    )
    assert [lang for lang, _ in result] == expected and all(
        0.5 < score <= 1 for _, score in result
    )
    assert model.languages == tuple(ALPHABETS)


def reference_prediction(model: LanguageModel, text: str) -> tuple[str, float]:
    """Compute the forward pass and weighted vote with explicit loops over windows, filters and positions."""
    network = model.network
    content = f" {text} ".encode().lower()
    votes = 0
    widths = np.repeat(
        language.FILTER_WIDTHS, len(network.thresholds) // len(language.FILTER_WIDTHS)
    )
    for start in range(0, len(content) - 1, WINDOW_BYTES):
        window, features = content[start:].ljust(2 * WINDOW_BYTES, b"\xff"), []
        for weights, width, threshold in zip(
            network.filters.T, widths, network.thresholds, strict=True
        ):
            ngrams = (
                network.embedding[list(window[offset : offset + width])].ravel()
                for offset in range(WINDOW_BYTES)
            )
            features.append(
                max(
                    max(ngram @ weights[: len(ngram)] for ngram in ngrams) + threshold,
                    0,
                )
            )
        exp_logits = np.exp(
            np.array(features, float) @ network.weights + network.biases
        )
        letter_count = sum(
            chr(byte).isalpha() if byte < 0x80 else byte < 0xFF
            for byte in window[:WINDOW_BYTES]
        )
        votes = votes + letter_count * exp_logits / exp_logits.sum()
    return model.languages[votes.argmax()], pytest.approx(
        votes.max() / votes.sum(), abs=1e-4
    )


def test_predictions_match_reference_implementation(spark, model):
    mixed_text = f"{generate_text(1, 30, ALPHABETS['aa'])}, 123 {generate_text(2, 9, ALPHABETS['gr'])} {generate_text(3, 20, ALPHABETS['bb']).upper()}"
    texts = [mixed_text[:length] for length in (1, 62, 63, 64, 65, 128, 200, 400)]
    assert collect_predictions(spark, model, texts) == [
        reference_prediction(model, text) for text in texts
    ]


def test_window_sampling_takes_all_windows_or_samples_evenly_when_capped(spark):
    labelled = literal_frame(
        spark, [("a" * 6399 + "z" * 6399, "aa"), ("short", "bb")], LABELLED_SCHEMA
    )
    all_windows, sampled_windows = (
        language._sample_windows(labelled, 10, max_windows, 0)["window"].to_pylist()
        for max_windows in (10**6, 20)
    )
    content = b" " + b"a" * 6399 + b"z" * 6399 + b" "
    assert all_windows == [
        *sorted(
            content[offset:][: WINDOW_BYTES + 4]
            for offset in range(0, 12_800, WINDOW_BYTES)
        ),
        b" short ",
    ]
    assert b"".join(window[1:2] for window in sampled_windows) == b"aaaaazzzzzs"


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text(1, 100_000, ALPHABETS['aa'])} {generate_text(2, 200_000, ALPHABETS['bb'])}"
    ((lang, score),) = collect_predictions(spark, model, [text])
    assert lang == "bb" and score == pytest.approx(2 / 3, abs=0.02)


def test_texts_without_letters_are_undetermined_and_duplicates_get_same_prediction(
    spark, model
):
    result = collect_predictions(
        spark, model, [None, "", " 12, 3!", "€ ١ 😀", "abc", "abc", "字"]
    )
    assert (
        result[:4] == [("und", 0.0)] * 4
        and result[4] == result[5]
        and result[6][0] in ALPHABETS
    )
    assert collect_predictions(spark, model, []) == []


def test_training_is_independent_of_partitioning(labelled):
    baseline_model, repartitioned_model = (
        train_language_model(df, 400, steps=5)
        for df in (labelled, labelled.repartition(7))
    )
    assert np.array_equal(
        baseline_model.network.filters, repartitioned_model.network.filters
    )


def test_training_on_zero_or_one_language_gives_constant_prediction(spark):
    for rows, expected in (([], ("und", 0.0)), ([("abc", "aa")], ("aa", 1.0))):
        assert collect_predictions(
            spark,
            train_language_model(literal_frame(spark, rows, LABELLED_SCHEMA)),
            ["xyz"],
        ) == [expected]


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, folder):
    path = f"{folder}/model.json"
    texts = [
        None,
        "def ghi",
        *(generate_text(7, 9, alphabet) for alphabet in ALPHABETS.values()),
    ]
    model.save(spark, path)
    assert collect_predictions(
        spark, LanguageModel.load(spark, path), texts
    ) == collect_predictions(spark, model, texts)
    with pytest.raises(FileExistsError):
        model.save(spark, path)
