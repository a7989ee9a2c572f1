"""Test token counts and SentencePiece ids against reference libraries and with round trips."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from fleetgauge.llm import pieces, token_counts
from fleetgauge.llm.pieces import Vocabulary, decode_pieces, encode_pieces
from fleetgauge.llm.tables import get_tokenizer_path
from fleetgauge.llm.token_counts import count_tokens
from tests.llm.corpus import collect_by_id, make_dataframe, make_edge_case_documents
from tests.support import collect_sorted_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *(
        "the",
        "inter",
        "national",
        "Über",
        "12",
        "ha" * 40,
        "語",
        "😀",
        "𝄞",
        "<|endoftext|>",
    ),
    *(
        "'s",
        "'",
        "!?",
        ".",
        ",",
        " ",
        " ",
        " ",
        "  ",
        " " * 19,
        "\n",
        "\n",
        "\t",
        "\x1c",
    ),
    *("\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\N{NEXT LINE}"),
]


def make_tokenizer_documents():
    rng = random.Random(13)
    random_docs = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))))
        for doc_id in range(300)
    ]
    return random_docs + make_edge_case_documents()


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path(PIECES))


@pytest.fixture
def cache(tmp_path):
    return str(tmp_path / "cache")


def test_counts_match_reference_and_cache_is_isolated_per_tokenizer(spark, cache):
    docs = make_tokenizer_documents()
    for name in (BYTE_LEVEL, WORD_LEVEL, PIECES):
        encode = load_reference_encoder(name)
        counts_df = count_tokens(
            make_dataframe(spark, docs), get_tokenizer_path(name), cache
        )
        expected = {
            doc_id: (len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in docs
        }
        assert collect_by_id(counts_df, "n_bytes", "n_tokens") == expected


def test_per_word_counting_matches_reference():
    rng = random.Random(20)
    encode = load_reference_encoder(BYTE_LEVEL)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(8))) for _ in range(20_000)
    ]
    count_fn = token_counts._load_json(
        Path(get_tokenizer_path(BYTE_LEVEL)).read_bytes()
    )
    assert count_fn(pa.array(texts)).tolist() == [len(encode(text)) for text in texts]


@pytest.mark.parametrize("broadcast_digests", [0, 100])
def test_only_distinct_misses_are_added_to_the_cache(
    spark, cache, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(token_counts, "BROADCAST_DIGESTS", broadcast_digests)

    def get_counts_and_cache_size(*docs):
        counts_df = count_tokens(
            make_dataframe(spark, docs), get_tokenizer_path(BYTE_LEVEL), cache, F.lower
        )
        return (
            collect_sorted_rows(counts_df, "doc_id", "n_tokens"),
            spark.read.parquet(cache).count(),
        )

    initial_docs = [(1, "a b"), (1, "a b"), (None, "A B"), (2, None), (3, "")]
    assert get_counts_and_cache_size(*initial_docs) == (
        [(None, 2), (1, 2), (1, 2), (2, 0), (3, 0)],
        2,
    )
    assert get_counts_and_cache_size((4, "a b"), (5, "a b c")) == ([(4, 2), (5, 3)], 3)
    monkeypatch.delattr(token_counts, "_Counter")
    assert get_counts_and_cache_size((6, "a B c")) == ([(6, 3)], 3)


def test_token_ids_match_reference_without_dropout(spark, vocabulary):
    docs = [
        (doc_id, text and text.replace("▁", ""))
        for doc_id, text in make_tokenizer_documents()
    ]
    encode = load_reference_encoder(PIECES)
    actual = collect_by_id(
        encode_pieces(make_dataframe(spark, docs), vocabulary, dropout=0), "token_ids"
    )
    assert actual == {doc_id: encode(text or "") for doc_id, text in docs}


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_round_trip_is_lossless_with_dropout(spark, vocabulary, dropout):
    docs = make_tokenizer_documents()
    expected = {doc_id: text or "" for doc_id, text in docs}
    encoded_df = encode_pieces(make_dataframe(spark, docs), vocabulary, dropout).drop(
        "text"
    )
    rows = decode_pieces(encoded_df, vocabulary).collect()
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECES)
    )
    assert {row.doc_id: row.text for row in rows} == expected
    assert {
        row.doc_id: reference_tokenizer.decode(row.token_ids) for row in rows
    } == expected
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)


def test_dropout_depends_on_seed_not_partitioning(spark, vocabulary):
    docs = make_dataframe(
        spark, [(doc_id, "the international community " * 40) for doc_id in range(20)]
    )

    def collect_token_ids(df, **options):
        return collect_by_id(encode_pieces(df, vocabulary, **options), "token_ids")

    baseline = collect_token_ids(docs)
    assert (
        baseline
        == collect_token_ids(docs.repartition(7))
        != collect_token_ids(docs, seed=1)
    )
    assert len({tuple(token_ids) for token_ids in baseline.values()}) == 20
    assert (
        len(collect_token_ids(docs, dropout=0)[0])
        < len(baseline[0])
        < len(collect_token_ids(docs, dropout=0.5)[0])
    )


def test_dropout_is_independent_of_merge_queue_type_and_size(vocabulary, monkeypatch):
    texts = pa.array([text for _, text in make_tokenizer_documents()[:100]])

    def encode_with_symbol_limit(max_symbols):
        monkeypatch.setattr(pieces, "MAX_LOCKSTEP_SYMBOLS", max_symbols)
        monkeypatch.setattr(pieces, "AGENDA_SYMBOLS", 50 * max_symbols)
        return pieces._encode(texts, np.arange(100, dtype=np.uint64), vocabulary, 0.3)

    assert encode_with_symbol_limit(1) == encode_with_symbol_limit(10_000)


def test_decode_handles_non_text_ids_and_invalid_utf8(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    rows = [(1, None), (2, [None, 1, 2, -5, 10**6]), (3, [lead_byte_id])]
    decoded_df = decode_pieces(
        make_dataframe(spark, rows, "doc_id bigint, token_ids array<int>"), vocabulary
    )
    assert collect_by_id(decoded_df, "text") == {1: "", 2: "", 3: "�"}
