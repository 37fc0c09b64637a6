"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import random

import pytest

from isotherm.llm.toxicity import ToxicityModel
from isotherm.llm.transducers import Arc, Transducer
from tests.llm.corpus import (
    edge_case_rows,
    prose,
    table,
    evaluate_on_texts,
    with_clashing_columns,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "I will hurt you",
    "YOU’RE PATHETIC",
    "It is not raining, you moron!",
    'He said "hello". You are scum.',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you",
    'She wrote "you are an idiot" on the wall.',
    "He said you are a loser.",
    "Take out the trash. Thank you.",
    "Long meetings kill your focus.",
    "You know many idioms and idiotypes.",
]


def test_transducer_composition_matches_sequential_application():
    delay = Transducer.from_rule(
        "a",
        "ab",
        lambda prev, symbol: Arc(symbol, prev, 2.0 if prev == symbol else 1.0),
    )
    counter = Transducer.from_rule(
        0, "ab", lambda n, symbol: Arc((n + (symbol == "b")) % 3, "ab"[n % 2], n)
    )
    symbols = random.Random(0).choices("ab", k=100)
    delay_arcs = list(delay.path(symbols))
    counter_arcs = counter.path(arc.output for arc in delay_arcs)
    expected = [
        (right.output, left.weight * right.weight)
        for left, right in zip(delay_arcs, counter_arcs)
    ]
    assert [arc[1:] for arc in delay.compose(counter).path(symbols)] == expected


def test_score_depends_on_clause_context_not_just_keywords(spark):
    texts = [*TOXIC_TEXTS, f"{prose(0, 60_000)} You idiot", *NON_TOXIC_TEXTS, None, ""]
    scores = evaluate_on_texts(spark, texts, ToxicityModel().score)
    assert [score >= 0.7 for score in scores] == [True] * (len(TOXIC_TEXTS) + 1) + [
        False
    ] * (len(NON_TOXIC_TEXTS) + 2)
    assert scores[-1] == scores[-2] == pytest.approx(0.01, rel=0.01)


def test_returns_matched_clauses_with_weights(spark):
    clauses, null_clauses = evaluate_on_texts(
        spark,
        ["Well, you total idiot. Not stupid, though.", None],
        ToxicityModel().clauses,
    )
    assert dict(clauses) == pytest.approx(
        {"you total idiot": 0.7 * 1.5 * 3, "not stupid": 0.7 * 0.15}
    )
    assert null_clauses == []


def test_fit_learns_new_insults_and_downweights_benign_terms(spark):
    rows = [
        (100 + n, prose(n, 40) + (" Take out your trash." if n % 5 else f" Zorblat{n}"))
        for n in range(200)
    ]
    labels = [(100 + n, None, int(n % 5 == 0)) for n in range(200)] + [
        (1, None, 1),
        (2, None, 0),
        (5, None, None),
    ]
    docs = with_clashing_columns(table(spark, "documents", rows + edge_case_rows()))
    model = ToxicityModel().fit(
        docs, with_clashing_columns(table(spark, "labels", labels))
    )
    texts = ["zorblatish", "I will hurt you", "Take out your trash.", prose(999, 500)]
    assert [score >= 0.7 for score in evaluate_on_texts(spark, texts, model.score)] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(1, None, 0)], [(1, None, 1)]])
def test_fit_is_noop_unless_both_classes_are_present(spark, labels):
    docs = table(spark, "documents", [(1, "text")])
    assert ToxicityModel().fit(docs, table(spark, "labels", labels)) == ToxicityModel()
