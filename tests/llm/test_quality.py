"""Tests for text statistics, threshold-based quality rules and the learned quality classifier."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import quality_classifier, quality_rules, text_stats
from fleetgauge.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    drop_low_quality,
    fit_quality_rules,
    score_quality,
)
from fleetgauge.llm.quality_rules import Threshold, apply_thresholds
from tests.llm.corpus import (
    collect_by_id,
    make_dataframe,
    make_edge_case_documents,
    generate_words,
    generate_sentences,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    repeated = {
        i + offset
        for i, gram in enumerate(trigrams)
        if frequencies[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def runs_in_one_stage_without_python(df, capsys):
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return not any(
        operator in plan for operator in ("Exchange", "EvalPython", "Arrow", "Pandas")
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(7)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<b>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(150)))) for n in range(300)
    ]
    docs += make_edge_case_documents()
    actual = collect_by_id(
        apply_thresholds(make_dataframe(spark, docs)),
        *quality_rules.REPORTED_STATISTICS,
    )
    assert actual == {doc_id: counts(text) for doc_id, text in docs}


def test_each_default_rule_flags_only_violating_text(spark):
    rng = random.Random(8)
    clean_text = generate_sentences(rng, 100)
    lines = clean_text.split("\n")
    texts_by_rule = {
        "too_short": generate_sentences(rng, 40),
        "repeated_phrases": " ".join(lines[:2] * 5),
        "odd_word_length": clean_text.replace("a", "a" * 40),
        "symbols": clean_text.replace("and", "and #|"),
        "few_letters": clean_text.replace(".", ". 12345 67890 12345 67890 12345"),
        "shouting": clean_text.upper(),
        "few_stop_words": generate_words(rng, 100, "qrs"),
        "repeated_lines": clean_text + "\nMore" * 8,
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": clean_text.replace(".", "... "),
    }
    result_df = apply_thresholds(
        make_dataframe(spark, enumerate([*texts_by_rule.values(), clean_text]))
    )
    expected = [*(([name], False) for name in texts_by_rule), ([], True)]
    assert collect_by_id(result_df, "failed_rules", "kept") == dict(enumerate(expected))


def test_thresholds_are_inclusive_and_configurable(spark, capsys):
    docs_df = make_dataframe(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    result_df = apply_thresholds(
        docs_df, [Threshold("length", "n_words", 2, 3)], reported=[]
    )
    assert collect_by_id(result_df, "kept") == {0: False, 1: True, 2: True, 3: False}
    assert all(collect_by_id(apply_thresholds(docs_df, []), "kept").values())
    assert runs_in_one_stage_without_python(
        apply_thresholds(docs_df).where("kept"), capsys
    )
    with pytest.raises(ValueError, match="n_typos"):
        apply_thresholds(docs_df, [Threshold("typos", "n_typos", 0)])


def test_learned_model_is_sparse_and_accurate_on_held_out_texts(spark, capsys):
    rng = random.Random(9)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text[:30] * 20,
    ]
    texts = [generate_sentences(rng, rng.randint(20, 200)) for _ in range(500)]
    docs = [
        (n, rng.choice(corruptions)(t) if n % 4 == 0 else t)
        for n, t in enumerate(texts)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(350)),
        (351, None),
        (None, 0),
        (1, 1),
    ]
    model = fit_quality_rules(
        make_dataframe(spark, docs),
        make_dataframe(spark, labels, LABELS_SCHEMA),
        max_documents=300,
    )

    assert 0 < len(model.weights) <= 12
    assert " if " in str(model)
    filtered_df = drop_low_quality(make_dataframe(spark, docs[350:]), model)
    assert collect_by_id(filtered_df, "text") == {
        n: text for n, text in docs[350:] if n % 4
    }
    assert runs_in_one_stage_without_python(filtered_df, capsys)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_empty_or_single_class_labels_yield_constant_score(spark, labels, score):
    docs_df = make_dataframe(spark, [(0, "some text"), (1, None)])
    model = fit_quality_rules(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    assert collect_by_id(score_quality(docs_df, model), "score") == pytest.approx(
        {0: score, 1: score}
    )


def make_repetition_rules(*limits):
    return RuleEnsemble(
        0.0, {(Condition("repeat_word_share", True, limit),): -1.0 for limit in limits}
    )


@pytest.mark.parametrize("limits", [(0.1,), (0.5, 0.75), (0.75, 0.9)])
def test_scores_reflect_exact_repetition_ratio(spark, limits):
    rng = random.Random(10)
    # Synthetic texts: random words, and a duplicated phrase with repetition ratios at or near the limits.
    texts = [
        " ".join(map(str, rng.choices(range(2 + n % 30), k=n % 70))) for n in range(400)
    ]
    texts += [f"a b c {' '.join(map(str, range(n)))}\va\fb\r\nc" for n in range(60)]
    docs = [
        *enumerate(texts),
        *make_edge_case_documents(),
        (None, "a a a a"),
        (7, None),
        (7, "a"),
    ] * 2

    def expected_score(text):
        n_words, *_, n_repeats = counts(text)
        return 1 / (
            1 + np.exp(sum(n_repeats / max(n_words, 1) > limit for limit in limits))
        )

    rows = score_quality(
        make_dataframe(spark, docs), make_repetition_rules(*limits)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    assert [row.score for row in rows] == pytest.approx(
        [expected_score(row.text) for row in rows]
    )


def test_scoring_skips_statistics_that_cannot_affect_rules(spark, monkeypatch, capsys):
    def fail_if_evaluated(words):
        return F.raise_error("made-up failure of the search")

    monkeypatch.setattr(text_stats, "_words_in_repeated_windows", fail_if_evaluated)
    # Synthetic texts: the first has no repeated words and the second has no repeated bigrams.
    texts = [
        " ".join(map(str, range(99))),
        " ".join(f"the {n} of {n}" for n in range(99)),
    ]
    scored_df = score_quality(
        make_dataframe(spark, enumerate(texts)), make_repetition_rules(0.3)
    )
    assert collect_by_id(scored_df, "score") == {0: 0.5, 1: 0.5}
    scored_df.explain()
    assert "RLIKE" not in capsys.readouterr().out
    with pytest.raises(Exception, match="made-up failure"):
        score_quality(
            make_dataframe(spark, [(0, "a b c " * 9)]), make_repetition_rules(0.3)
        ).collect()


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 12)) < 0.3
    labels = (
        rng.random(2000) < 0.2 + 0.5 * features[:, 0] + 0.25 * features[:, 1]
    ) * 1.0
    intercept, *weights = quality_classifier._fit_lasso_logistic(
        features, labels, penalty=0.01
    )

    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = features.T @ residuals / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -0.01, -0.01], abs=1e-3
    )
    assert np.abs(gradient[2:]).max() <= 0.01
