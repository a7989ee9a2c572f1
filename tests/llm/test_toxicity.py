"""Tests for edit-distance fuzzy matching and toxicity scoring. All insults are made-up words."""

import random
from functools import cache
from itertools import product

import pyarrow as pa
import pytest

from fleetgauge.llm import fuzzy_lexicon
from fleetgauge.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from fleetgauge.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.llm.corpus import (
    collect_by_id,
    make_dataframe,
    make_edge_case_documents,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zurkwit", "vrotz", "yüxstür"]


@cache
def distance(left, right):
    if not left or not right:
        return len(left + right)
    substitution_cost = distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, distance(left[1:], right) + 1, distance(left, right[1:]) + 1
    )


@pytest.mark.parametrize("max_states", [100_000, 5])
def test_automaton_matches_exactly_the_terms_within_max_edit_distance(
    monkeypatch, max_states
):
    monkeypatch.setattr(fuzzy_lexicon, "MAX_STATES", max_states)
    rng = random.Random(17)
    terms = sorted({*generate_words(rng, 25, "abé").split(), "a", "ab"})
    max_edits = [rng.randrange(3) for _ in terms]
    automaton = FuzzyLexicon(terms, max_edits)
    for _ in range(3):
        words = [*generate_words(rng, 200, "aabbé😀").split(), "", "b"]
        distances = [
            [(distance(word, term), n) for n, term in enumerate(terms)]
            for word in words
        ]
        expected = [
            sorted((d, n) for d, n in row if d <= max_edits[n]) for row in distances
        ]
        assert automaton.match_all(pa.array(words)) == expected
        term_ids, _ = automaton.match(pa.array(words))
        assert term_ids.tolist() == [row[0][1] if row else NO_TERM for row in expected]


def test_context_separates_quotation_from_abuse(spark):
    abusive = [
        "What a ZURKWIT!",
        "you z0rkwit",
        'She wrote "fine" and all that, but he is a zurkwit, "really".',
        "it's the zurkwit who took the boys' ball",
        f"{generate_words(random.Random(0), 50_000)} zurkwitt",
    ]
    benign = [
        'He shouted "you are a zurkwit" and left.',
        "Sie rief „so ein Zurkwit“ und ging.",
        "Il a crié « quel zurkwit » hier.",
        "Earlier:\n> you zurkwit\nPlease be kind.",
        "The word zurkwit is rude.",
        "The zurkwig is a small bird.",
        "zorkwat",
    ]
    lexicon = Lexicon({"zurkwit": (0.95, 0.85)}, seen={"zurkwig": 0})
    docs_df = make_dataframe(spark, enumerate(abusive + benign))
    results = collect_by_id(score_toxicity(docs_df, lexicon), "score", "hits")
    assert [n for n in sorted(results) if results[n][0] >= 0.7] == list(
        range(len(abusive))
    )
    assert results[1][1][0][:5] == (1, "z0rkwit", "zurkwit", 1, False)
    assert results[len(abusive)][1][0].quoted


def test_learned_lexicon_detects_unseen_misspellings_and_ignores_duplicate_texts(spark):
    rng = random.Random(18)
    vocabulary = generate_words(rng, 400).split()

    def make_text(*extra_words):
        words = [*rng.choices(vocabulary, k=60), *extra_words]
        return " ".join(rng.sample(words, len(words)))

    duplicated_text = make_text("vrotz", "wuzzytown")
    labelled = [(make_text(), 0) for _ in range(300)] + [(duplicated_text, 1)] * 20
    labelled += [(make_text(rng.choice(INSULTS)), 1) for _ in range(45)]
    docs_df = make_dataframe(spark, [(n, text) for n, (text, _) in enumerate(labelled)])
    labels_df = make_dataframe(
        spark, [(n, label) for n, (_, label) in enumerate(labelled)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(docs_df, labels_df)
    assert lexicon.strengths.keys() == set(INSULTS)

    held_out = [
        make_text("zurkw1t"),
        make_text("vrottz"),
        make_text("YÜXSTUR"),
        make_text("wuzzytown"),
        make_text(),
    ]
    held_out_df = make_dataframe(
        spark, [*enumerate(held_out), *make_edge_case_documents()]
    )
    scores = collect_by_id(score_toxicity(held_out_df, lexicon), "score")
    assert {n for n, score in scores.items() if score >= 0.7} == {0, 1, 2}
    assert {score for n, score in scores.items() if n > 2} == {0}


def test_lexicon_includes_all_significant_terms_without_truncation(spark):
    rng = random.Random(21)
    insults = ["".join(letters) for letters in product("qrstuvwxyzü", repeat=3)][:1_100]
    common_terms = insults[:-1]
    rarest_term = insults[-1]
    toxic = [
        rng.sample(words, len(words)) for words in [insults] * 10 + [common_terms] * 10
    ]
    benign = generate_words(rng, 1_000)
    labelled = [(" ".join(words), 1) for words in toxic] + [(benign, 0)] * 200
    docs_df = make_dataframe(spark, [(n, text) for n, (text, _) in enumerate(labelled)])
    labels_df = make_dataframe(
        spark, [(n, label) for n, (_, label) in enumerate(labelled)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(docs_df, labels_df)
    assert len(lexicon.strengths) == len(insults)
    assert lexicon.strengths.keys() == set(insults)
    assert (
        collect_by_id(
            score_toxicity(make_dataframe(spark, [(0, rarest_term)]), lexicon), "score"
        )[0]
        > 0
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0), (2, None)], [(1, 1), (2, 0)]]
)
def test_insufficient_labels_yield_empty_lexicon(spark, labels):
    docs_df = make_dataframe(spark, [(1, "vrotz"), (2, "fine")])
    lexicon = fit_lexicon(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    assert collect_by_id(score_toxicity(docs_df, lexicon), "score") == {1: 0, 2: 0}
