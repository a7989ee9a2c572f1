"""Test that injected benchmark items are detected and alignments match reference Smith-Waterman."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import decontamination
from fleetgauge.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import (
    collect_by_id,
    make_dataframe,
    make_edge_case_documents,
    generate_words,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def best_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal_score = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def test_alignment_scores_match_reference_implementation():
    rng = np.random.default_rng(0)
    items = rng.integers(4, size=(60, 9))
    passages = rng.integers(5, size=(60, 25))
    scores, _ = decontamination.smith_waterman(items, passages)
    assert scores.tolist() == list(map(best_score, items, passages))


@pytest.mark.parametrize("block_bytes", [2**20, 400])
def test_detects_edited_copies_without_false_positives(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(14)
    item = generate_words(rng, 40).split()
    copies = [
        item,
        [word if i % 5 else "changed" for i, word in enumerate(item)],
        [word for i, word in enumerate(item) if i % 6],
        [word if i % 4 else f"{word} added" for i, word in enumerate(item)],
        item[20:] + item[:20],
        item[10:23],
    ]
    hard_negatives = [item[10:22], sorted(item), item[::-1]]
    injected_texts = (" ".join(words) for words in copies + hard_negatives)
    docs = [
        (n, f"{generate_words(rng, 130)} {text} {generate_words(rng, 90)}")
        for n, text in enumerate(injected_texts)
    ]
    items = [
        (7, ", ".join(item).title()),
        (8, generate_words(rng, 50)),
        (9, None),
        (10, "one"),
        (11, ""),
    ]

    leaks_df = find_leaks(
        make_dataframe(spark, docs + make_edge_case_documents()),
        make_dataframe(spark, items * 2, ITEMS_SCHEMA),
    )
    actual = collect_by_id(leaks_df, "item_id", "score", "similarity", "start", "end")
    assert {n: leak[:2] for n, leak in actual.items()} == {
        n: (7, best_score(item, text.split())) for n, text in docs[: len(copies)]
    }
    assert (actual[0][2:], actual[5][3:]) == ((1.0, 130, 170), (130, 143))


def test_detects_item_with_high_document_frequency(spark):
    rng = random.Random(15)
    item = f"which of the following {generate_words(rng, 12)}"
    docs = [
        (n, f"{generate_words(rng, 9)} {item if n % 3 else item[:22]} end")
        for n in range(300)
    ]
    clean_df = drop_contaminated(
        make_dataframe(spark, docs), make_dataframe(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(clean_df) == docs[::3]


@pytest.mark.parametrize("kind", ["excerpt", "edited", "one seed"])
def test_detects_partial_leak_in_hundreds_of_documents(spark, kind):
    rng = random.Random(19)
    item = generate_words(rng, 60).split()
    leak = {
        "excerpt": item[20:33],
        "edited": [
            word if i % 3 or i in (9, 30) else "changed" for i, word in enumerate(item)
        ],
        "one seed": [
            word if i % 3 or i == 0 else "changed" for i, word in enumerate(item)
        ],
    }[kind]
    injected_texts = [" ".join(leak)] * 300 + [" ".join(leak[:12])] * 50
    docs = [
        (n, f"{generate_words(rng, n % 7)} {text} end")
        for n, text in enumerate(injected_texts)
    ]
    leaks_df = find_leaks(
        make_dataframe(spark, docs),
        make_dataframe(spark, [(1, " ".join(item))], ITEMS_SCHEMA),
    )
    score = best_score(item, leak)
    assert collect_by_id(leaks_df, "score", "end") == {
        n: (score, n % 7 + len(leak)) for n in range(300)
    }


def test_alignment_scores_never_exceed_upper_bound():
    rng = np.random.default_rng(1)
    vocabulary = rng.integers(2**64, size=30, dtype=np.uint64)
    items, passages = (rng.choice(vocabulary, (2_000, width)) for width in (9, 25))
    passages[:100, :9] = items[:100]
    scores, _ = decontamination.smith_waterman(items, passages)
    assert (decontamination.score_upper_bound(items, passages) - scores).min() == 0


@pytest.mark.parametrize("seeds_at_once", [2**18, 7])
def test_shared_phrase_seeds_a_match_for_every_item(monkeypatch, seeds_at_once):
    monkeypatch.setattr(decontamination, "SEEDS_AT_ONCE", seeds_at_once)
    rng = random.Random(20)
    phrase = generate_words(rng, 13)
    items = {
        "item_id": range(20),
        "text": [f"{phrase} {generate_words(rng, 40)}" for _ in range(20)],
    }
    index = decontamination._build_index(pa.table(items), 3)
    texts = pa.array([phrase, "clean", f"so {phrase}"])
    leaks = decontamination._find_leaks_in_batch(
        texts, index, decontamination.MatchConfig()
    )
    expected_first, expected_last = (
        [(n, 26, 13 / 53, start, start + 13) for n in range(20)] for start in (0, 1)
    )
    assert list(map(sorted, leaks)) == [expected_first, [], expected_last]


@pytest.mark.parametrize("block_bytes", [2**20, 50])
def test_handles_ties_duplicate_rows_null_ids_and_empty_benchmark(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item = generate_words(random.Random(16), 5)
    docs = make_dataframe(
        spark, [(1, item), (1, item), (None, f"{item} {item}"), (None, "clean")]
    )
    flagged_df = flag_contaminated(
        docs, make_dataframe(spark, [(n, item) for n in (4, 3, 5, 6)], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(flagged_df.drop("text")) == [
        (None, False, 0, None, 0.0),
        (None, True, 4, 3, 1.0),
        *[(1, True, 4, 3, 1.0)] * 2,
    ]
    assert drop_contaminated(docs, make_dataframe(spark, [], ITEMS_SCHEMA)).count() == 4
