"""Test every operator on empty input and on input with nulls, duplicates and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import (
    backoff_scores,
    decontamination,
    language_id,
    pieces,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)
from fleetgauge.llm.tables import get_tokenizer_path
from fleetgauge.sources.workspace import new_scratch_path
from tests.llm.corpus import make_dataframe, make_edge_case_documents

CONFLICTING_COLUMNS = [
    *(
        "score",
        "Fingerprint",
        "component_id",
        "n_words",
        "kept",
        "label",
        "copy",
        "digest",
    ),
    *(
        "matches",
        "seeds",
        "block",
        "item_id",
        "text_sha256",
        "hits",
        "lang_pred",
        "n_tokens",
    ),
    *("_salt", "carried_2", "quality", "toxic", "col", "with.dot"),
]
ROWS = [
    *make_edge_case_documents(),
    *[(1, "a repeated row")] * 2,
    (None, "no id"),
    (None, None),
]


def make_labels(docs):
    label = (F.col("doc_id") % 2).cast("int")
    return docs.select("doc_id", label.alias("quality"), label.alias("toxic"))


def identify_languages(docs):
    return language_id.identify_languages(
        docs, language_id.fit_languages(docs, "label", updates=2)
    )


def score_quality(docs):
    model = quality_classifier.fit_quality_rules(docs, make_labels(docs))
    return quality_classifier.score_quality(docs, model)


def count_tokens(docs):
    cache_path = new_scratch_path(docs.sparkSession, "cache")
    return token_counts.count_tokens(
        docs, get_tokenizer_path("byte_bpe_50k.json"), cache_path
    )


def flag_contaminated(docs):
    items_df = docs.select(
        F.col("doc_id").alias("item_id"), F.left("text", F.lit(99)).alias("text")
    )
    return decontamination.flag_contaminated(docs, items_df)


def encode_pieces(docs):
    return pieces.encode_pieces(
        docs, pieces.Vocabulary(get_tokenizer_path("piece_bpe_32k.model"))
    )


def score_toxicity(docs):
    return toxicity.score_toxicity(docs, toxicity.fit_lexicon(docs, make_labels(docs)))


# (operator, one of its output columns, whether it passes other input columns through)
OPERATORS = [
    (simhash.near_duplicate_groups, "fingerprint", False),
    (quality_rules.apply_thresholds, "kept", True),
    (identify_languages, "score", True),
    (score_quality, "score", True),
    (count_tokens, "n_tokens", False),
    (backoff_scores.backoff_scores, "n_words", False),
    (flag_contaminated, "contaminated", True),
    (encode_pieces, "n_tokens", True),
    (score_toxicity, "score", True),
    (substring_dedup.remove_repeats, "n_words", True),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Deliberately corrupted: the bytes are not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 2L AS doc_id, string(x'61ff20e282') AS text")
    return (
        make_dataframe(spark, ROWS)
        .union(invalid_utf8_df)
        .select("*", *(F.lit("own").alias(n) for n in CONFLICTING_COLUMNS))
    )


@pytest.mark.parametrize(("operator", "column", "carries"), OPERATORS)
def test_handles_edge_case_rows_and_empty_input(docs, operator, column, carries):
    result = operator(docs).toArrow()
    n_deduplicated = operator is substring_dedup.remove_repeats
    assert len(result) == len(ROWS) + 1 - n_deduplicated
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    assert not {None, "own"} & set(result[column].to_pylist())
    if carries:
        for name in (
            "copy",
            "matches",
            "text_sha256",
            "_salt",
            "carried_2",
            "with.dot",
        ):
            assert set(result[name].to_pylist()) == {"own"}

    empty_result = operator(docs.filter(F.col("doc_id") < 0)).toArrow()
    assert (len(empty_result), empty_result.column_names) == (0, result.column_names)
