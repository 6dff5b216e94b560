"""Tests for the built-in corpus queries against sample and empty tables."""

import inspect
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerostrata.llm import queries
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import write_corpus
from tests.llm.test_packing import count_sequences

SQL_FILES = sorted(Path(queries.__file__).parent.glob("*.sql"))
FUNCTIONS = inspect.getmembers(queries, inspect.isfunction)
QUERY_NAMES = [
    name
    for name, query in FUNCTIONS
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return dict(
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, str(tmp_path_factory.mktemp("no-corpus")))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, data_dir, statement):
    result = getattr(queries, statement.stem)(spark, data_dir)
    assert_same_rows(result.toArrow(), run_sql(statement.read_text("utf-8"), data_dir))


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query", [queries.shuffled_shards, queries.licence_scan, queries.url_verdicts]
)
def test_query_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, capsys, query):
    query(spark, data_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_shards_are_balanced_and_contain_every_document(spark, data_dir, texts):
    rows = queries.shuffled_shards(spark, data_dir).collect()
    assert sorted(row.slot * 8 + row.shard for row in rows) == list(range(len(texts)))
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        key: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for key, text in texts.items()
    }


def test_licence_scan_detects_documents_with_notices(spark, data_dir, texts):
    actual = {
        row.doc_id: "MIT" in row.notices
        for row in queries.licence_scan(spark, data_dir).collect()
    }
    assert actual == {
        key: "released under the mit license." in text.lower().split("\n")
        for key, text in texts.items()
    }
    assert any(actual.values())


def test_packing_preserves_token_ids_and_is_within_one_sequence_of_lower_bound(
    spark, data_dir, texts
):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = []
    for key, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for index, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append((key, index, 4096 * index, len(piece), zlib.crc32(piece)))
    rows = queries.packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_sequences(rows, 4096) <= sum(row.length for row in rows) // 4096 + 2


def test_predicts_language_of_held_out_documents(spark, data_dir):
    docs = queries.table(spark, data_dir, "documents")
    rows = queries.language_predictions(spark, data_dir).join(docs, "doc_id").toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(key).encode()) % 5 == 0 for key in rows.doc_id
    ]
    assert (
        len(rows) == docs.count()
        and (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98
    )


def test_predicts_quality_of_held_out_documents(spark, data_dir):
    rows = (
        queries.quality_scores(spark, data_dir)
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (rows.predicted == (rows.score >= 0.3)).all()
    acceptance_rates = rows[rows.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[0] < 0.2 and acceptance_rates[1] > 0.97


@pytest.mark.parametrize(
    "query", [queries.language_predictions, queries.quality_scores]
)
def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, folder, query):
    def write_corrupted_labels(table_name: str, column: str, value: str) -> None:
        df = queries.table(spark, data_dir, table_name)
        label_expr = f"if(crc32(string(doc_id)) % 5 = 0, {value}, {column}) AS {column}"
        df.selectExpr(f"* EXCEPT ({column})", label_expr).write.parquet(
            f"{folder}/{table_name}.parquet"
        )

    write_corrupted_labels("documents", "lang", "'xx'")
    write_corrupted_labels("labels", "quality", "1 - quality")
    assert_same_rows(query(spark, folder).toArrow(), query(spark, data_dir).toArrow())
