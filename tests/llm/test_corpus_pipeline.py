import corpus_pipeline
from aerostrata.frames import literal_frame
from aerostrata.llm.language import train_language_model
from aerostrata.llm.quality import train_quality_model
from aerostrata.llm.queries import table
from aerostrata.llm.tables import materialize
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    add_conflicting_columns,
    make_documents,
    generate_text,
    write_corpus,
)
from tests.llm.test_packing import count_sequences


def test_each_stage_drops_injected_documents_and_keeps_clean_ones(spark, data_dir):
    sample_df, labels_df = (
        table(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = sample_df.join(
        labels_df.filter("quality = 1"), "doc_id", "left_semi"
    )
    first, second, third = (
        high_quality_df.filter("lang = 'en' AND n_chars BETWEEN 1000 AND 1400")
        .orderBy("doc_id")
        .take(3)
    )
    passage = table(spark, data_dir, "benchmark").agg({"text": "max"}).first()[0]
    reversed_texts = [" ".join(reversed(row.text.split())) for row in (second, third)]
    injected_by_stage = {
        "language_id": [(10**6, None), (10**6 + 1, ""), (10**6 + 2, "12 + 34")],
        "quality_classifier": [(10**6 + 3, first.text.replace(" ", "$$$ ### "))],
        "minhash_near_dedup": [
            (10**6 + 4, first.text),
            (10**6 + 5, f"{first.text} the"),
        ],
        "benchmark_decontamination": [(10**6 + 6, f"{reversed_texts[0]}\n{passage}")],
    }
    extra_rows = [
        *(row for rows in injected_by_stage.values() for row in rows),
        (None, reversed_texts[1]),
        (third.doc_id, third.text),
    ]
    extra_df = literal_frame(
        spark,
        [(*row, None, None, None) for row in extra_rows],
        TABLE_SCHEMAS["documents"],
    )
    docs_df = add_conflicting_columns(
        sample_df.union(extra_df),
        "score",
        "kept",
        "contaminated",
        "lang_pred",
        "n_words",
    )
    high_quality_ids = {row.doc_id for row in high_quality_df.collect()}
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        dropped_ids = {
            row.doc_id
            for row in input_df.select("doc_id")
            .subtract(docs_df.select("doc_id"))
            .collect()
        }
        assert {key for key in dropped_ids if key >= 10**6} == {
            key for key, _ in injected_by_stage[name]
        }
        assert (
            docs_df.dtypes == expected_dtypes and docs_df.exceptAll(input_df).isEmpty()
        )
        is_quality_filter = name in ("language_id", "quality_classifier")
        assert len(dropped_ids & high_quality_ids) <= (
            0.01 if is_quality_filter else 0.2
        ) * len(high_quality_ids)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    retained_ids = [row.doc_id for row in docs_df.select("doc_id").collect()]
    assert {row.doc_id for row in pieces} == set(retained_ids) and len(
        set(retained_ids)
    ) == len(retained_ids)
    assert count_sequences(pieces, 4096) and all(
        len(row.ids) == 4 * row.length for row in pieces
    )


def test_unlabelled_corpus_is_deduplicated_and_keeps_null_id_and_long_documents(
    spark, folder
):
    rows = [
        (1, None),
        (2, ""),
        (3, "word"),
        (3, "word"),
        (4, "WORD"),
        (None, "other"),
        (5, generate_text(0, 200_000)),
    ]
    unlabelled_rows = [(*row, None, None, None) for row in rows]
    corpus_dir = write_corpus(
        spark,
        folder,
        documents=unlabelled_rows,
        benchmark=[(None, None)],
        labels=[(None, None, None)],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id").collect()
    assert [row.doc_id for row in pieces if row.piece == 0] == [None, 3, 5]
    assert count_sequences(pieces, 4096) > 100


def test_saved_models_filter_crawl_without_language_or_quality_labels(
    spark, data_dir, folder
):
    sample_df = table(spark, data_dir, "documents")
    high_quality_df = sample_df.join(
        table(spark, data_dir, "labels").filter("quality = 1"), "doc_id", "left_semi"
    )
    text = (
        high_quality_df.filter("lang = 'en' AND n_chars BETWEEN 1000 AND 1400")
        .orderBy("doc_id")
        .first()
        .text
    )
    crawl_df = make_documents(
        spark, [(1, text), (2, "12 + 34"), (3, text.replace(" ", "$$$ ### "))]
    )
    crawl_df.write.parquet(f"{folder}/documents.parquet")
    literal_frame(spark, [], TABLE_SCHEMAS["benchmark"]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    language_filtered_df = corpus_pipeline.keep_known_languages(spark, crawl_df, folder)
    assert {
        row.doc_id
        for row in corpus_pipeline.keep_good_quality(
            spark, language_filtered_df, folder
        ).collect()
    } == {1, 3}
    train_language_model(sample_df).save(
        spark, f"{folder}/{corpus_pipeline.LANGUAGE_MODEL}"
    )
    train_quality_model(high_quality_df, sample_df).save(
        spark, f"{folder}/{corpus_pipeline.QUALITY_MODEL}"
    )
    assert [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()] == [1]


def test_empty_corpus_produces_no_sequences(spark, folder):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, folder))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
