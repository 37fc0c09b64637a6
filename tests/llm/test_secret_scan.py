"""Tests for secret scanning. All keys and passwords are synthetic."""

import base64
import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from isotherm.llm import queries
from isotherm.llm.secret_scan import (
    RULE_KINDS,
    SecretScanner,
    generate_labelled_samples,
)
from isotherm.llm.spans import redact
from tests.builders import read_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    prose,
    table,
    evaluate_on_texts,
    with_clashing_columns,
)

IDENTIFIERS = [
    "getElementsByTagName",
    "AbstractSingletonProxyFactoryBean",
    "MAX_CONNECTION_RETRIES",
    "internationalization",
    "src/main/resources/templates",
    "weather-report-2024-03-01",
    "calculate_monthly_average",
    "4111111111111111",
]


def reference_spans(text: str, whole_matches: bool = False) -> list[tuple]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(
        generate_labelled_samples(
            with_clashing_columns(table(spark, "documents", edge_case_rows()))
        )
    )


def test_rule_spans_match_reference_regexes(spark, scanner):
    rng = random.Random(0)
    fragments = [
        *" =:'\"😀\nx",
        "TOKEN",
        "toKen",
        "api_key=",
        "Password: ",
        "AKIA",
        "ABCDEF12",
        "0123456789ab",
    ]
    texts = ["".join(rng.choices(fragments, k=20)) for _ in range(1500)]
    texts += [
        None,
        "",
        "token=abcdef " * 20_000,
        f"{prose(0, 60_000)} secret=abcdef",
        "a" * 300_000,
    ]
    actual = [
        [span[:3] for span in spans if span.by_rule]
        for spans in evaluate_on_texts(spark, texts, scanner.find)
    ]
    assert {span[0] for spans in actual for span in spans} == set(RULE_KINDS)
    assert actual == [reference_spans(text or "") for text in texts]


def test_distinguishes_keys_from_identifiers(spark, scanner):
    rng = random.Random(0)
    keys = [
        encode(rng.randbytes(20)).decode()
        for encode in [base64.b64encode, base64.b32encode] * 100
    ]
    actual = evaluate_on_texts(
        spark, [f"use {token} here" for token in IDENTIFIERS + keys], scanner.find
    )
    assert actual[: len(IDENTIFIERS)] == [[]] * len(IDENTIFIERS)
    detected = [
        spans == [("random", 4, 4 + len(key), False)]
        for key, spans in zip(keys, actual[len(IDENTIFIERS) :])
    ]
    assert sum(detected) >= 0.95 * len(keys)


@pytest.mark.parametrize(("symbols", "length"), [("", 12), ("", 15), ("!@#$%^&*", 16)])
def test_detects_full_span_of_short_keys_and_passwords_with_symbols(
    spark, scanner, symbols, length
):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + symbols, k=length))
        for _ in range(200)
    ]
    actual = evaluate_on_texts(spark, [f"use {key} here" for key in keys], scanner.find)
    assert sum(
        spans == [("random", 4, 4 + length, False)] for spans in actual
    ) >= 0.9 * len(keys)


def test_symbols_do_not_cause_false_positives_or_negatives(spark, scanner):
    non_secrets = [
        "wonderful!!!",
        "someone@example.org",
        "**important**",
        "#" * 30,
        "index?page&size",
        "getUserName",
    ]
    assert evaluate_on_texts(spark, non_secrets, scanner.find) == [[]] * len(
        non_secrets
    )
    prefix = "internationalization&" * 10
    assert evaluate_on_texts(spark, [f"{prefix}q8Zr2LxV0pTk7Hw3"], scanner.find) == [
        [("random", 210, 226, False)]
    ]


def test_min_token_length_is_configurable(spark, scanner):
    strict_scanner = SecretScanner(scanner.log_ratios, min_length=11)
    assert evaluate_on_texts(spark, ["q8Zr2LxV0p"], scanner.find) == [
        [("random", 0, 10, False)]
    ]
    assert evaluate_on_texts(spark, ["q8Zr2LxV0p"], strict_scanner.find) == [[]]


def test_secret_matched_by_rule_is_not_reported_twice(spark, scanner):
    text = "token = 'q8Zr2LxV0pTk7Hw3Nb5Y' and 7fQx9ZkW2mVb4JtR8yLc3HdP"
    assert evaluate_on_texts(spark, [text], scanner.find) == [
        [("assign", 9, 29, True), ("random", 35, 59, False)]
    ]
    redacted = evaluate_on_texts(
        spark, [text], lambda text: redact(text, scanner.find(text))
    )
    assert redacted == ["token = '[ASSIGN]' and [RANDOM]"]


def test_untrained_scanner_uses_only_rules_and_no_python_udf(spark):
    untrained = SecretScanner.fit(
        spark.createDataFrame(
            [(None, True), ("a", None)], "token string, is_random boolean"
        )
    )
    spans_df = make_documents(spark, ["7fQx9ZkW2mVb4JtR8yLc3HdP passwd=abcdef"]).select(
        untrained.find(col("text"))
    )
    assert spans_df.first()[0] == [("assign", 32, 38, True)]
    assert "Python" not in spans_df._jdf.queryExecution().executedPlan().toString()


def test_query_reports_rule_matches_on_sample_corpus(spark, sample_dir):
    report = {row.doc_id: row for row in queries.secrets(spark, sample_dir).collect()}
    for document in read_rows(sample_dir, "documents"):
        spans = reference_spans(document["text"], whole_matches=True)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULE_KINDS]
        assert report[document["doc_id"]][1:] == (
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )


def test_query_assignment_span_starts_at_key_name(spark, folder):
    expected = {
        "😀 Password : 'abcdef'": (1, 0, 0, "assign:2:20"),
        f"token={'0' * 24} apikey=AKIA{'A' * 16}": (
            2,
            1,
            1,
            "assign:0:30,hex:6:30,assign:31:58,access:38:58",
        ),
        "password = abcde": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    make_documents(spark, list(expected)).write.parquet(f"{folder}/documents.parquet")
    report = [row[1:] for row in sorted(queries.secrets(spark, folder).collect())]
    assert report == [
        (*n, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        for *n, spans_str in expected.values()
    ]
