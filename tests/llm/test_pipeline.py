"""Test the pipeline on synthetic cases and the queries on the stored tables."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetgauge.llm import queries, queries_sql
from fleetgauge.llm.__main__ import main
from fleetgauge.llm.pieces import Vocabulary, decode_pieces
from fleetgauge.llm.tables import SCHEMAS, read_corpus_table, get_tokenizer_path
from tests.llm.corpus import (
    collect_by_id,
    make_dataframe,
    make_edge_case_documents,
    generate_words,
    generate_sentences,
)
from tests.support import assert_same_rows

RNG = random.Random(19)
CLEAN_DOCS = {n: generate_sentences(RNG, RNG.randint(100, 1500)) for n in range(60)}
LOW_QUALITY_DOCS = {
    n: generate_sentences(RNG, 200).replace(" ", " ### ") for n in range(60, 80)
}
BENCHMARK_ITEM = generate_words(RNG, 30)
PASSAGE, FRESH, LONG = (generate_sentences(RNG, n_words) for n_words in (60, 300, 4000))
INJECTED_DOCS = {
    100: CLEAN_DOCS[0],
    101: LONG,
    102: f"{LONG} More.",
    103: f"{PASSAGE}\nNow {generate_sentences(RNG, 300)}",
    104: f"{PASSAGE}\n{FRESH}",
    105: f"{generate_sentences(RNG, 200)} {BENCHMARK_ITEM} {generate_sentences(RNG, 200)}",
}


def write_tables(spark, output_dir, **tables):
    for name, schema in SCHEMAS.items():
        make_dataframe(spark, tables.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, t, "en", None, len(t))
            for n, t in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
        ],
        labels=[(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_pipeline_removes_injected_cases_and_keeps_clean_documents(spark, planted_dir):
    encoded_df = corpus_pipeline.run(spark, planted_dir)
    decoded_df = decode_pieces(
        encoded_df, Vocabulary(get_tokenizer_path(queries.PIECE_MODEL))
    )
    expected = CLEAN_DOCS | {101: LONG, 103: INJECTED_DOCS[103], 104: FRESH}
    assert collect_by_id(decoded_df, "text", "n_chars") == {
        n: (t, len(t)) for n, t in expected.items()
    }


def test_cli_writes_result_and_populates_cache(
    spark, planted_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetgauge.llm.__main__.build_session", lambda master: spark)
    main(
        [
            "token_counts",
            planted_dir,
            f"{tmp_path}/counts",
            "--cache",
            f"{tmp_path}/cache",
        ]
    )
    counts_df, cache_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("counts", "cache")
    )
    assert (counts_df.count(), cache_df.count()) == (86, 85)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, planted_dir, name, stage
):
    rows = [
        *make_edge_case_documents(),
        *[(1, CLEAN_DOCS[1])] * 2,
        (None, CLEAN_DOCS[2]),
        (None, None),
    ]
    conflicting_columns = (
        "score",
        "fingerprint",
        "kept_text",
        "n_words",
        "contaminated",
        "copy",
    )
    docs = make_dataframe(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    docs = docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("own")))
    result_df = stage(spark, docs, planted_dir)

    result_rows = result_df.collect()
    assert {1, None} <= {row.doc_id for row in result_rows}
    assert {row[column] for row in result_rows for column in conflicting_columns} == {
        "own"
    }
    if stage is not corpus_pipeline.encode:
        assert result_df.dtypes == docs.dtypes


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries_sql.TEXT_STATISTICS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["text statistics", "repeated passages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        query(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("query", "table", "is_right", "accuracy"),
    [
        (queries.languages, "documents", "lang_pred = lang", 0.98),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.94),
    ],
)
def test_accuracy_on_held_out_documents(
    spark, data_dir, query, table, is_right, accuracy
):
    held_out_df = query(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_corpus_table(spark, data_dir, table), "doc_id")
    assert labelled_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= accuracy
