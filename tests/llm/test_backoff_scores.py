"""Test Stupid Backoff scores against a reference implementation based on n-gram counters."""

import math
import random
from collections import Counter

import pytest

from fleetgauge.llm import backoff_scores as module
from fleetgauge.llm.backoff_scores import backoff_scores
from tests.llm.corpus import collect_by_id, make_dataframe
from tests.support import collect_sorted_rows


def tokens(text):
    return (text or "").lower().replace(",", " ").split()


def count(texts, order):
    return Counter(
        tuple(words[end - n : end])
        for words in map(tokens, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tokens(text)
    ngrams = (
        tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
    )
    return sum(math.log10(score_ngram(ngram)) for ngram in ngrams)


def generate_texts(seed, n):
    rng = random.Random(seed)

    def random_word():
        return (
            rng.choice("wWé") + str(int(rng.paretovariate(0.6))) + rng.choice(["", ","])
        )

    return [
        " ".join(random_word() for _ in range(rng.randrange(60))) for _ in range(n)
    ] + [None, ""]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 2**20), (3, 300), (1, 2**20), (5, 2**20)]
)
def test_scores_use_leave_one_out_counts(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    texts = generate_texts(order, 100)
    total_counts = count(texts, order)
    expected = [
        score(text, total_counts - count([text], order), order) for text in texts
    ]
    actual = collect_by_id(
        backoff_scores(make_dataframe(spark, enumerate(texts)), order=order),
        "log10_score",
    )
    assert actual == pytest.approx(dict(enumerate(expected)))


@pytest.mark.parametrize("n_counted", [0, 80])
def test_scores_against_reference_corpus(spark, n_counted):
    texts = generate_texts(1, 30)
    corpus = generate_texts(2, 80)[:n_counted]
    scores_df = backoff_scores(
        make_dataframe(spark, enumerate(texts)),
        make_dataframe(spark, enumerate(corpus)),
    )
    expected = [score(text, count(corpus, 3), 3) for text in texts]
    assert collect_by_id(scores_df, "log10_score") == pytest.approx(
        dict(enumerate(expected))
    )


@pytest.mark.parametrize("doc_id", [None, -1])
def test_heavily_duplicated_rows_are_salted_and_all_scored(spark, monkeypatch, doc_id):
    monkeypatch.setattr(module, "FLOOD_BYTES", 1000)
    texts = generate_texts(3, 40)
    duplicate_text = "w1 w2 w1 w7"
    docs = make_dataframe(spark, [*[(doc_id, duplicate_text)] * 500, *enumerate(texts)])
    keyed_rows = module._with_block_keys(docs)[0].collect()
    assert len({row.lot for row in keyed_rows if row.doc_id == doc_id}) == 500

    ordered_texts = [duplicate_text] * 500 + texts
    total_counts = count(ordered_texts, 3)
    expected = {
        text: score(text, total_counts - count([text], 3), 3)
        for text in set(ordered_texts)
    }
    actual = [
        value
        for _, value in collect_sorted_rows(
            backoff_scores(docs), "doc_id", "log10_score"
        )
    ]
    assert actual == pytest.approx([expected[text] for text in ordered_texts])


def test_worked_example_with_duplicate_row_and_null_id(spark):
    docs = make_dataframe(
        spark, [(1, "a b"), (1, "a b"), (None, "“B” — new"), (2, None)]
    )
    scores_df = backoff_scores(docs)
    assert collect_sorted_rows(
        scores_df, "doc_id", "n_words", "n_unknown", "n_backoffs"
    ) == [
        (None, 2, 1, 2),
        (1, 2, 0, 0),
        (1, 2, 0, 0),
        (2, 0, 0, 0),
    ]
    perplexities = [
        value for _, value in collect_sorted_rows(scores_df, "doc_id", "perplexity")
    ]
    assert perplexities == pytest.approx([(2 / 4 * 0.4**2 / 5) ** -0.5, 2, 2, None])
