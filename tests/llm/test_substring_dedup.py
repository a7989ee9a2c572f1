"""Removal of repeated passages, against a set of all windows seen so far."""

import random

import pytest

from fleetgauge.llm import substring_dedup
from fleetgauge.llm.substring_dedup import drop_repeated_passages, remove_repeats
from tests.llm.corpus import (
    collect_by_id,
    make_dataframe,
    make_edge_case_documents,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_rows, session_settings


def deduplicate_by_brute_force(docs, length):
    seen_windows, retained_words = set(), {}
    for doc_id, text in sorted(docs):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            if window in seen_windows:
                removed_positions.update(range(start, start + length))
            seen_windows.add(window)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained_words


def assert_matches_brute_force(spark, docs, length, anchor):
    expected = deduplicate_by_brute_force(docs, length)
    rows = remove_repeats(make_dataframe(spark, docs), length, anchor).collect()
    assert {row.doc_id: split_words(row.kept_text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(split_words(row.text))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed == sum(end - start for start, end in row.repeats)
        assert all(
            left.end < right.start for left, right in zip(row.repeats, row.repeats[1:])
        )


@pytest.mark.parametrize("crowded_seeds", [1000, 3])
def test_shared_passages_of_varying_length_match_brute_force(
    spark, monkeypatch, crowded_seeds
):
    monkeypatch.setattr(substring_dedup, "CROWDED_SEEDS", crowded_seeds)
    rng = random.Random(4)
    passage = generate_words(rng, 90).split()

    def sample_excerpt():
        start = rng.randrange(60)
        return " ".join(passage[start : start + rng.randint(8, 30)])

    texts = [
        f"{generate_words(rng, rng.randrange(25))} {sample_excerpt()}\n{sample_excerpt()} x"
        for _ in range(400)
    ]
    docs = [
        *zip(rng.sample(range(-300, 300), 430), texts + texts[:30]),
        *make_edge_case_documents(),
    ]
    assert_matches_brute_force(spark, docs, 20, 8)


@pytest.mark.parametrize(("length", "anchor"), [(12, 1), (12, 5), (11, 11)])
def test_two_word_vocabulary_matches_brute_force_across_anchor_batches(
    spark, length, anchor
):
    rng = random.Random(anchor)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(120)]
    assert_matches_brute_force(spark, docs, length, anchor)


def test_duplicate_ids_count_as_one_document_and_null_ids_pass_through(spark):
    text = generate_words(random.Random(5), 30)
    docs_df = make_dataframe(
        spark, [(2, text), (2, text), (None, text), (1, f"{text} a"), (1, "zzz")]
    )
    assert collect_by_id(remove_repeats(docs_df), "kept_text") == {
        2: text,
        None: text,
        1: "zzz",
    }


def test_removal_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    passage = generate_words(random.Random(6), 20)
    docs = [
        (1, f" {passage}\n", -1),
        (2, f"é\n\nb {passage} c\td", 0),
        (3, passage, 0),
        (4, None, 7),
    ]
    deduplicated_df = drop_repeated_passages(
        make_dataframe(spark, docs, "doc_id bigint, text string, n_chars bigint")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        docs[0],
        (2, "é\n\nb c\td", 8),
        docs[3],
    ]


def test_document_shuffle_is_reused(spark, tmp_path, capsys):
    make_dataframe(spark, make_edge_case_documents()).write.parquet(
        path := str(tmp_path / "documents")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeats(spark.read.parquet(path))
        result_df.collect()
        result_df.explain()
    assert "ReusedExchange [doc_id" in capsys.readouterr().out


def test_heavily_duplicated_id_collects_same_seeds_as_single_row(spark):
    text = generate_words(random.Random(9), 60)

    def collect_seeds(n_copies):
        docs_df = make_dataframe(spark, [(1, text), *[(2, text)] * n_copies])
        seeds_df = substring_dedup._find_seeds_by_document(
            docs_df, substring_dedup._MatchLengths(20, 8)
        )
        return sorted(collect_by_id(seeds_df, "seeds")[2])

    assert collect_seeds(2000) == collect_seeds(1)
    skewed_df = make_dataframe(
        spark, [(1, text), *[(2, text)] * 2000, *[(3, None)] * 500]
    )
    assert collect_by_id(substring_dedup.remove_repeats(skewed_df), "n_removed") == {
        1: 0,
        2: 60,
        3: 0,
    }
