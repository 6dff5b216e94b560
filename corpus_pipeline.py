"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a directory of Parquet tables, and processes the
full output of the previous stage. All stages but the last preserve the input schema.

If that directory contains ``models/language.json`` and ``models/quality.json``, those pretrained models are used, so a
crawl needs no labels. Otherwise, the first two stages train their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerostrata.llm.decontamination import find_contamination
from aerostrata.llm.language import (
    UNDETERMINED,
    LanguageModel,
    identify_language,
    train_language_model,
)
from aerostrata.llm.near_duplicates import drop_near_duplicates
from aerostrata.llm.packing import Packer
from aerostrata.llm.quality import (
    QualityModel,
    score_quality,
    train_quality_model,
    trusted_sample,
)
from aerostrata.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    document_pieces,
    table,
)
from aerostrata.llm.tables import filter_documents, materialize
from aerostrata.sources import files

# Minimum share of a text's votes that a single language must receive.
LANGUAGE_THRESHOLD = 0.5

LANGUAGE_MODEL = "models/language.json"
QUALITY_MODEL = "models/quality.json"


def _get_language_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> LanguageModel | None:
    if files.exists(spark, f"{sf_dir}/{LANGUAGE_MODEL}"):
        return LanguageModel.load(spark, f"{sf_dir}/{LANGUAGE_MODEL}")
    return train_language_model(docs) if "lang" in docs.columns else None


def _get_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityModel | None:
    if files.exists(spark, f"{sf_dir}/{QUALITY_MODEL}"):
        return QualityModel.load(spark, f"{sf_dir}/{QUALITY_MODEL}")
    if not files.exists(spark, f"{sf_dir}/labels.parquet"):
        return None
    return train_quality_model(
        trusted_sample(docs, table(spark, sf_dir, "labels").filter("quality = 1")), docs
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a known language.

    Without a saved model or ``lang`` labels, every text containing a letter is kept.
    Texts are never truncated, duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    model = _get_language_model(spark, docs, sf_dir)
    if model is None or model.languages == (UNDETERMINED,):
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_documents(
        docs,
        lambda texts_df: identify_language(texts_df, model),
        col("score") >= LANGUAGE_THRESHOLD,
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using the saved model, or else one trained on the positive examples in ``labels``.

    Without either, all documents are kept. Null text is scored as an empty string, and texts are never truncated.
    Duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    model = _get_quality_model(spark, docs, sf_dir)
    if model is None:
        return docs
    return filter_documents(
        docs,
        lambda texts_df: score_quality(texts_df, model),
        col("score") >= QUALITY_THRESHOLD,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each cluster of near-duplicates, linked by 80% overlap of five-word shingles.

    Texts are never truncated. Null texts and texts without words match nothing, and rows with a null ID are kept.
    Other duplicate rows are reduced to one, and empty input returns no rows.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with ``benchmark`` passages.

    Texts are never truncated. Null texts and texts without words are kept. Duplicate rows are kept or dropped
    together, and empty input returns no rows.
    """
    benchmark_df = table(spark, sf_dir, "benchmark")
    return filter_documents(
        docs,
        lambda texts_df: find_contamination(texts_df, benchmark_df),
        ~col("contaminated"),
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 4096-token sequence.

    ``doc_id`` is the only input column kept. Null or empty text yields one token, and text longer than a sequence
    is split into chunks. Duplicate rows are each packed, and empty input returns no rows.
    """
    return Packer(SEQUENCE_TOKENS).pack(document_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
