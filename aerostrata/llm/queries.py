"""Predefined queries that apply each corpus operator to a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
    zeroifnull,
)

from aerostrata.frames import literal_frame
from aerostrata.llm import quality, url_filter, warc
from aerostrata.llm.archive import Archive
from aerostrata.llm.decontamination import find_contamination
from aerostrata.llm.embedding_duplicates import embedding_groups
from aerostrata.llm.hamming import nearest_codes, sign_code
from aerostrata.llm.language import identify_language, train_language_model
from aerostrata.llm.licences import scan_licences, standard_licences
from aerostrata.llm.minhash import MinHash
from aerostrata.llm.near_duplicates import duplicate_groups
from aerostrata.llm.packing import Packer
from aerostrata.llm.sharding import assign_shards
from aerostrata.llm.tokens import tokenize_documents
from aerostrata.session import new_work_folder

NEIGHBOURS = 10
QUERY_EVERY = 50
SHARDS = 8
QUALITY_THRESHOLD = 0.3

SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# The pages have no fetch timestamp, but WARC records require one.
CAPTURED_AT = datetime(2024, 1, 1, tzinfo=UTC)

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_holdout() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training and used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces using the tokenizer in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_documents(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the ten nearest of all embeddings by Hamming distance between sign bits."""
    codes = table(spark, data_dir, "embeddings").select(
        "vec_id", sign_code(col("embedding")).alias("code")
    )
    return nearest_codes(
        codes, codes.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle, with its text size and checksum.

    Shards are balanced by row count, as recorded in ``law``. Adding a shard would reshuffle all rows, so
    ``grown_shard`` is null. A null text counts as zero bytes.
    """
    sharded = assign_shards(
        table(spark, data_dir, "documents"), SHARDS, ["doc_id", xxhash64("text")]
    )
    return sharded.select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("bigint") + 1).alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the standard licence matching each document's full text, if any, and the licences its lines mention."""
    return scan_licences(table(spark, data_dir, "documents"), standard_licences(spark))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigram sets are at least 80% similar."""
    return duplicate_groups(
        table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    rules = literal_frame(spark, URL_RULES, url_filter.RULES_SCHEMA)
    return url_filter.classify_urls(table(spark, data_dir, "pages"), rules).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positive labels. Negative labels are never used."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    training_docs = docs.filter(~is_holdout())
    positive_labels = table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~is_holdout()
    )
    model = quality.train_quality_model(
        quality.trusted_sample(training_docs, positive_labels), training_docs
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on the non-holdout documents."""
    docs = table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_holdout()))
    )
    return predictions.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, with a digest of the matched item ids."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's placement and token id checksum."""
    pieces = document_pieces(table(spark, data_dir, "documents"))
    return Packer(SEQUENCE_TOKENS).pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, export them as WARC files with revisit records for duplicate payloads, and index the files."""
    work_dir = new_work_folder(spark, "crawl")
    archive = Archive(spark, f"{work_dir}/archive")
    archive.store(
        warc.build_response_records(table(spark, data_dir, "pages"), CAPTURED_AT)
    )
    warc.write_warc(archive.deduplicated(["page_id"]), f"{work_dir}/warc")
    return warc.build_payload_index(warc.read_warc(spark, f"{work_dir}/warc"))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and link count, linking same-label pairs with cosine similarity of at least 0.93."""
    return embedding_groups(table(spark, data_dir, "embeddings"), within="label")
