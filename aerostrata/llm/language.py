"""Language identification with a small byte-level convolutional network.

Filters of several widths are applied to a fixed-length window, followed by max pooling and a softmax over
languages. Each text is split into windows, and their predictions are combined by weighted voting.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    from_json,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from aerostrata.llm.adam import Adam
from aerostrata.llm.arrays import sizes_to_offsets, members
from aerostrata.llm.model_files import read_model, write_model
from aerostrata.llm.tables import is_sampled, expand_struct
from aerostrata.llm.texts import as_bytes, apply_text_udf

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 12_000
SAMPLE_WINDOWS = 100_000
MAX_LANGUAGES = 1_000

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)

_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TRAINING_BATCH = 64
_SCORING_BATCH = 32

# Adjacent windows overlap so that the filters see every byte n-gram.
_SPAN = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1

# This byte never occurs in UTF-8.
_PAD = b"\xff"
_IS_LETTER_BYTE = np.array(
    [bytes([code]).isalpha() or 0x80 <= code < 0xFF for code in range(256)]
)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork:
    """Byte embedding, convolution, max pooling and softmax. Filters of all widths share one zero-padded matrix."""

    def __init__(
        self, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ):
        def init_weights(*shape: int, fan_in: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) * np.float32(fan_in**-0.5)

        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        self.mask = (
            np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_SIZE)[:, None] < widths
        )
        self.embedding = init_weights(256, _EMBEDDING_SIZE, fan_in=4)
        self.filters = init_weights(*self.mask.shape, fan_in=len(self.mask)) * self.mask
        self.weights = init_weights(len(widths), num_classes, fan_in=len(widths))
        self.thresholds = np.zeros(len(widths), np.float32)
        self.biases = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameter arrays."""
        return [
            self.embedding,
            self.filters,
            self.thresholds,
            self.weights,
            self.biases,
        ]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by position, window and filter."""
        ngrams = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(WINDOW_BYTES, len(windows), -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        batches = (
            windows[start : start + _SCORING_BATCH]
            for start in range(0, len(windows), _SCORING_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return _softmax(
            np.maximum(pooled + self.thresholds, 0) @ self.weights + self.biases
        )

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of the ``parameters``."""
        responses = self._responses(windows)
        rows = np.arange(len(windows))
        features = np.maximum(responses.max(axis=0) + self.thresholds, 0)
        logit_grads = _softmax(features @ self.weights + self.biases)
        logit_grads[rows, targets] -= 1
        logit_grads /= len(windows)
        feature_grads = (logit_grads @ self.weights.T) * (features > 0)
        # Max pooling passes gradients only to the n-gram with each filter's highest response.
        argmax_ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            rows[:, None], responses.argmax(axis=0)
        ]
        inputs = self.embedding.take(argmax_ngrams, axis=0).reshape(
            *feature_grads.shape, -1
        )
        input_grads = (feature_grads[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return [
            np.stack(
                [
                    np.bincount(argmax_ngrams.ravel(), column, 256)
                    for column in input_grads.T
                ],
                axis=1,
            ),
            np.einsum("wfi,wf->if", inputs, feature_grads) * self.mask,
            feature_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte windows covering all texts, and the index of each text's first window."""
    window_counts = np.array([len(text) // WINDOW_BYTES + 1 for text in texts])
    padded_sizes = ((window_counts + 1) * WINDOW_BYTES).tolist()
    padded = b"".join(
        (b" %b " % text).ljust(size, _PAD)
        for text, size in zip(texts, padded_sizes, strict=True)
    ).lower()
    all_windows = sliding_window_view(np.frombuffer(padded, np.uint8), _SPAN)[
        ::WINDOW_BYTES
    ]
    text_idx, _ = members(window_counts)
    return (
        all_windows[np.arange(len(text_idx)) + text_idx],
        sizes_to_offsets(window_counts)[:-1],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, a few tens of kilobytes in size."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``lang_pred`` and ``score``, weighting each window by its number of letter bytes."""
        windows, offsets = _split_into_windows(as_bytes(texts))
        weights = (
            np.count_nonzero(_IS_LETTER_BYTE[windows[:, :WINDOW_BYTES]], axis=1) + 1e-6
        )
        votes = np.add.reduceat(
            self.network.probabilities(windows) * weights[:, None], offsets
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        languages = pc.if_else(
            has_letter,
            pa.array(self.languages).take(votes.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(
            pc.equal(languages, UNDETERMINED),
            0.0,
            votes.max(axis=1) / votes.sum(axis=1),
        )
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        write_model(
            spark,
            path,
            "language",
            languages=self.languages,
            parameters=self.network.parameters,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model. Its predictions are identical to the original's."""
        fields = read_model(spark, path, "language")
        _, _, conv_biases, _, biases = fields["parameters"]
        network = ByteNetwork(
            len(biases),
            len(conv_biases) // len(FILTER_WIDTHS),
            np.random.default_rng(0),
        )
        for parameter, saved in zip(
            network.parameters, fields["parameters"], strict=True
        ):
            parameter[...] = saved
        return cls(tuple(fields["languages"]), network)


def _sample_windows(
    labelled: DataFrame, max_documents: int, max_windows: int, seed: int
) -> pa.Table:
    """Sample up to ``max_windows`` windows, evenly spaced across up to ``max_documents`` distinct texts.

    Both limits are split equally between languages.
    """
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    quota = max(max_documents // max(len(lang_counts), 1), 1)
    doc_count = from_json(lit(json.dumps(lang_counts)), "map<string, bigint>")[
        col("lang")
    ]
    sampled_docs = labelled.withColumn("lot", xxhash64("text", lit(seed))).filter(
        is_sampled(col("lot"), quota / doc_count)
    )
    content = concat(lit(" "), "text", lit(" ")).cast("binary")
    deduplicated = (
        sampled_docs.select("lang", "lot", content.alias("content")).dropna().distinct()
    )
    window_spec = Window.partitionBy("lang").orderBy("lot", "content")
    length = F.length("content")
    texts = deduplicated.withColumn("rank", row_number().over(window_spec)).filter(
        f"rank <= {quota}"
    )
    # Treat each language's texts as concatenated, and start a window at every multiple of the stride.
    spacing = F.sum(length).over(Window.partitionBy("lang")) / max(
        max_windows // max(len(lang_counts), 1), 1
    )
    stride = greatest(ceil(spacing), lit(WINDOW_BYTES))
    with_offsets = texts.withColumns(
        {
            "stride": stride,
            "first": pmod(length - F.sum(length).over(window_spec), stride),
        }
    )
    starts = explode(sequence("first", length - 1, "stride"))
    with_starts = with_offsets.filter(col("first") < length).withColumn("start", starts)
    sample = with_starts.selectExpr(
        "lang", f"substring(content, int(start) + 1, {_SPAN}) AS window"
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("window", "ascending")])


def train_language_model(
    labelled: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_windows: int = SAMPLE_WINDOWS,
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``sample_documents`` rows, sampled by text hash.

    All windows of the sampled texts are used, unless there are more than ``sample_windows``, in which case they
    are downsampled evenly. Rows with a null language and windows without letters are dropped, and texts are
    deduplicated. If no data remains, the model always predicts ``UNDETERMINED``. The defaults suit a few
    languages; for many, increase both sample sizes, ``filters_per_width`` and ``steps``.
    """
    valid_docs = labelled.select("text", "lang").filter("lang IS NOT NULL")
    sample = _sample_windows(valid_docs, sample_documents, sample_windows, seed)
    padded = b"".join(
        window.ljust(_SPAN, _PAD) for window in sample["window"].to_pylist()
    ).lower()
    windows = np.frombuffer(padded, np.uint8).reshape(-1, _SPAN)
    has_letter = _IS_LETTER_BYTE[windows].any(axis=1)
    windows = windows[has_letter]
    labels = sample["lang"].filter(has_letter).combine_chunks().dictionary_encode()
    languages = tuple(labels.dictionary.to_pylist()) or (UNDETERMINED,)
    targets = labels.indices.to_numpy()
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages), filters_per_width, rng)
    optimiser = Adam(network.parameters, 0.02, steps)
    for _ in range(steps if len(languages) > 1 else 0):
        batch_idx = rng.integers(len(windows), size=_TRAINING_BATCH)
        # Randomly truncate about half the windows to mimic short texts and the ends of long ones.
        is_padding = np.arange(_SPAN) >= rng.integers(
            _MAX_FILTER_WIDTH, 2 * _SPAN, size=(_TRAINING_BATCH, 1)
        )
        optimiser.step(
            network.gradients(
                np.where(is_padding, _PAD[0], windows[batch_idx]), targets[batch_idx]
            )
        )
    return LanguageModel(languages, network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share of the weighted votes over the whole text) without a shuffle.

    A text that is null or has no letters is ``UNDETERMINED`` with score 0. Ties go to the language that sorts
    first. Rows are scored independently, so duplicate rows get the same result and empty input gives empty
    output. Existing ``lang_pred`` and ``score`` columns are replaced, and all other columns are preserved.
    """
    return expand_struct(
        docs,
        apply_text_udf(model.predict, "struct<lang_pred: string, score: double>", text),
    )
