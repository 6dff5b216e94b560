"""Builders for small test corpora. All texts, pages and addresses in this directory are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aerostrata.frames import literal_frame

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    id key a b all lot rank count size bucket digest lines plain length item group bin node host payload
    _id _item _size _number _position _result _found _salt document origin copies layout _metadata
""".split()


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return literal_frame(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns to ``df`` whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def write_corpus(spark: SparkSession, folder: str, **rows_by_table: list[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        literal_frame(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
