"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.llm import queries
from isotherm.llm.boosting import BoostedTrees
from isotherm.llm.logistic import fit_calibration, sigmoid
from isotherm.llm.pii import PersonalDataFinder
from isotherm.llm.pii_examples import generate_annotated_examples
from isotherm.llm.pii_patterns import KINDS, find_strict_spans
from isotherm.llm.spans import SPANS_TYPE, redact
from tests.builders import read_rows
from tests.llm.corpus import (
    edge_case_rows,
    prose,
    table,
    evaluate_on_texts,
    with_clashing_columns,
)

REDACTIONS = {
    "😀 write to ann@example.org now": "😀 write to [EMAIL] now",
    "mail me: ann [at] example [dot] org, thanks": "mail me: [EMAIL], thanks",
    "from josé.ruiz@example.es today": "from [EMAIL] today",
    "please call (212) 555-0147 after six": "please call [PHONE] after six",
    "the host 2001:db8::8a2e:7 is down": "the host [IP] is down",
    "both 4111111111111111 5500005555555559 failed": "both [CARD] [CARD] failed",
    "my phone: 2125550147 is new": "my phone: [PHONE] is new",
}
NON_PII_TEXTS = [
    "your order: 2125550147 has shipped",
    "we met on 2021-03-04 at 10:30:00 sharp",
    "see isbn 978-3-161-48410-0 for more",
    "it is available at example.org for free",
    "a total of 12 345 678 people came",
]


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def finder(spark):
    return PersonalDataFinder.fit(
        generate_annotated_examples(
            with_clashing_columns(table(spark, "documents", edge_case_rows()))
        )
    )


def test_linear_time_search_matches_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@.. -+(é٣a0",
        "a.b",
        "@a.b",
        "1.2",
        ".255",
        ".256",
        ".007",
        "4111 1111",
        "11111111",
        "+1 212",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(20_000)]
    assert {span[0] for text in texts for span in reference_spans(text)} == set(KINDS)
    for text in texts:
        assert sorted(span[:3] for span in find_strict_spans(text)) == sorted(
            reference_spans(text)
        ), text


def test_redacts_pii_based_on_format_and_context(spark, finder):
    texts = [*REDACTIONS, *NON_PII_TEXTS, None, ""]
    redacted = evaluate_on_texts(
        spark, texts, lambda text: redact(text, finder.find(text))
    )
    assert redacted == [*REDACTIONS.values(), *NON_PII_TEXTS, None, ""]


def test_precision_and_recall_on_unseen_examples(spark, finder):
    context_docs = table(
        spark, "documents", [(n, prose(n, 50, "de")) for n in range(20)]
    )
    holdout_df = generate_annotated_examples(context_docs, size=4600).offset(4000)
    rows = holdout_df.select("spans", finder.find(F.col("text"))).collect()
    expected, predicted = (
        {(n, *span[:3]) for n, row in enumerate(rows) for span in row[col]}
        for col in (0, 1)
    )
    assert len(expected & predicted) > 0.9 * len(expected) and len(
        expected & predicted
    ) > 0.9 * len(predicted)


def test_scans_long_repetitive_input_in_linear_time(spark, finder):
    texts = [
        f"{fragment * 200_000} and 10.0.0.1"
        for fragment in ("a", "7", "a@", "a.", "+1 ")
    ]
    assert all(
        spans[-1].kind == "ip"
        for spans in evaluate_on_texts(spark, texts[:4], finder.find)
    )
    assert find_strict_spans(texts[4])[-1].kind == "ip"


def test_untrained_finder_uses_only_strict_patterns(spark):
    untrained = PersonalDataFinder.fit(
        spark.createDataFrame([(None, None)], f"text string, spans {SPANS_TYPE}")
    )
    assert evaluate_on_texts(
        spark, ["call (212) 555-0147 or a@b.c"], untrained.find
    ) == [[("email", 23, 28, True)]]


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(4000, 3), dtype=np.uint8)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], count=10, depth=3)
    assert np.array_equal(trees.log_odds(features[2000:]) > 0, labels[2000:])
    scores = rng.normal(0, 4, 20_000)
    outcomes = rng.random(20_000) < sigmoid(scores / 2 - 1)
    assert fit_calibration(scores, outcomes) == pytest.approx((0.5, -1), abs=0.06)


def test_query_reports_strict_matches_on_sample_corpus(spark, sample_dir):
    report = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for document in read_rows(sample_dir, "documents"):
        row, spans = report[document["doc_id"]], reference_spans(document["text"])
        entries = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", document["text"])
