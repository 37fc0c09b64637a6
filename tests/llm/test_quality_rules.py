import re
from collections import Counter

import numpy as np
import pytest

from isotherm.llm.quality_rules import evaluate_document_quality
from isotherm.llm.robust_covariance import chi_squared_quantile, fit_mcd
from isotherm.llm.text_statistics import text_statistics
from tests.builders import read_rows
from tests.llm.corpus import (
    edge_case_rows,
    prose,
    table,
    evaluate_on_texts,
    with_clashing_columns,
)


def reference_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference(spark, data_root):
    texts = [row[1] for row in edge_case_rows()] + [
        row["text"] for row in read_rows(f"{data_root}/sf0.001", "documents")
    ]
    texts += [
        "a " * 5,
        "a " * 6,
        "a " * 50_000,
        "a b c d e x a b c d e",
        "<a>\n<a>\n<a> \n\n\n \n \n<a>",
    ]
    actual = evaluate_on_texts(spark, texts, text_statistics)
    assert [row[:5] for row in actual] == [
        reference_statistics(text or "") for text in texts
    ]


def test_chi_squared_quantiles_match_published_tables():
    assert chi_squared_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_squared_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 540.0], [540.0, 900.0]])
    inliers = rng.multivariate_normal([100, -50], covariance, 4000).tolist()
    rows = (
        [("clean", point) for point in inliers]
        + [("constant", [3.0, 4.0])] * 50
        + [("small", [0.0, 0.0])] * 5
    )
    rows += [
        ("mixed", point)
        for point in inliers + rng.normal([150, -150], 5, (1000, 2)).tolist()
    ]
    points = spark.createDataFrame(rows, "group string, vector array<double>")
    estimates = {
        row.group: row
        for row in fit_mcd(points, 2, support=0.75, min_points=10).collect()
    }

    def get_covariance(group: str) -> np.ndarray:
        return np.linalg.inv(np.reshape(estimates[group].precision, (2, 2)))

    assert estimates.keys() == {"clean", "mixed", "constant"}
    assert get_covariance("clean") == pytest.approx(covariance, rel=0.12)
    assert get_covariance("constant") == pytest.approx(np.eye(2), abs=1e-9)
    assert estimates["mixed"].centre == pytest.approx([100, -50], abs=3)
    mixed_cov = get_covariance("mixed")
    assert mixed_cov[0, 1] / np.sqrt(
        mixed_cov[0, 0] * mixed_cov[1, 1]
    ) == pytest.approx(0.9, abs=0.03)


def test_outliers_are_detected_relative_to_document_group(spark):
    def make_tabular_text(seed: int) -> str:
        return prose(seed, 100).replace(" ", " | ")

    rows = [(100 + n, prose(n, 80 + n), "en", "web") for n in range(150)]
    rows += [(300 + n, make_tabular_text(n), "en", "tables") for n in range(32)]
    rows += [
        (400, make_tabular_text(0), "en", "web"),
        (401, make_tabular_text(0), "en", "rare"),
        (402, prose(0, 90), "en", "rare"),
    ]
    rows += [
        (403, prose(0, 90).upper(), "en", "web"),
        (404, "again and " * 40, "en", "web"),
    ]
    result = evaluate_document_quality(
        with_clashing_columns(table(spark, "documents", rows + edge_case_rows()))
    ).collect()

    assert len(result) == len(rows) + len(edge_case_rows())
    assert {row.doc_id for row in result if row.base_failed} == {
        1,
        2,
        3,
        7,
        8,
        404,
        None,
    }
    assert {row.doc_id for row in result if row.kept == row.base_failed} == {
        400,
        401,
        403,
    }
    assert [(row.kept, row.distance) for row in result if row.doc_id == 4] == [
        (True, None)
    ]


def test_rejects_long_text_with_many_short_duplicate_lines(spark):
    def make_boilerplate_text(repeats: int) -> str:
        # Synthetic page boilerplate for this test.
        return prose(0, 378, line_words=18).replace("\n", "\nread further\n", repeats)

    rows = [(n, prose(n, 400), "en", "web") for n in range(40)]
    rows += [
        (100, make_boilerplate_text(20), "en", "web"),
        (101, make_boilerplate_text(2), "en", "web"),
    ]
    result = evaluate_document_quality(table(spark, "documents", rows)).collect()
    assert [(row.doc_id, row.base_failed) for row in result if not row.kept] == [
        (100, False)
    ]
