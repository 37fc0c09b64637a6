import re

import pytest

from isotherm.llm import queries
from isotherm.llm.decontamination import ContainmentSearch
from tests.builders import read_rows
from tests.llm.corpus import edge_case_rows, prose, table, with_clashing_columns
from tests.sql_comparison import assert_same_rows

BENCHMARK_ITEMS = [
    (1, prose(51, 14)),
    (2, prose(52, 54, "ru")),
    (2, prose(52, 54, "ru")),
    (3, prose(53, 300)),
    (4, "Three short words"),
    (None, prose(54, 20)),
    (5, None),
    (6, "?!"),
]


def reference_matches(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None, width: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    width_by_item = {
        item: next((w for w in (5, 4, 3, 2, 1) if get_shingles(item[1], w)), None)
        for item in set(items)
    }
    shingled_items = [
        (item[0], width, get_shingles(item[1], width))
        for item, width in width_by_item.items()
        if width
    ]
    matches = []
    for doc_id, text, *_ in docs:
        doc_shingles = {
            width: get_shingles(text, width)
            for width in set(width_by_item.values()) - {None}
        }
        counts = [
            (item_id, len(shingles & doc_shingles[width]), len(shingles))
            for item_id, width, shingles in shingled_items
        ]
        matches += [
            (doc_id, item_id, shared, total, shared / total)
            for item_id, shared, total in counts
            if 5 * shared >= 4 * total
        ]
    return matches


def with_edits(text: str, *positions: int) -> str:
    return " ".join(
        "changed" if i in positions else word for i, word in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def rows():
    return [
        *edge_case_rows(),
        (10, f"{prose(10, 60_000)} {BENCHMARK_ITEMS[0][1].upper()}"),
        (
            11,
            f"{prose(11, 500)} {with_edits(BENCHMARK_ITEMS[1][1], 10, 30)} {prose(12, 500)}",
        ),
        (12, with_edits(BENCHMARK_ITEMS[1][1], 0, 10, 30)),
        (13, f"{BENCHMARK_ITEMS[3][1]}\n{BENCHMARK_ITEMS[5][1]}"),
        (None, "these THREE, short; words_here"),
        (14, BENCHMARK_ITEMS[0][1]),
        (14, BENCHMARK_ITEMS[0][1]),
    ]


@pytest.mark.parametrize(
    "search", [ContainmentSearch(), ContainmentSearch(miss_rate=0, block_chars=1500)]
)
def test_matches_agree_with_brute_force(spark, rows, search):
    docs = with_clashing_columns(table(spark, "documents", rows))
    items = table(spark, "benchmark", BENCHMARK_ITEMS)
    expected = reference_matches(rows, BENCHMARK_ITEMS)
    assert (11, 2, 40, 50, 0.8) in expected and {row[0] for row in expected} == {
        10,
        11,
        13,
        14,
        None,
    }
    assert_same_rows(
        search.matches(docs, with_clashing_columns(items)).collect(), expected
    )

    clean_docs = search.drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(
        clean_docs.select("doc_id").collect(),
        [row[:1] for row in edge_case_rows()] + [(12,)],
    )


def test_signature_length_increases_with_document_size_and_decreases_with_item_size():
    length = ContainmentSearch().signature_length
    assert (
        length(4000, 256)
        < length(4000, 32)
        < length(4000, 8)
        < 4000
        < length(64_000, 32)
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = table(spark, "documents", [(1, "text"), (2, None)])
    items = table(spark, "benchmark", [])
    assert ContainmentSearch().drop_contaminated(docs, items).count() == 2


def test_query_finds_all_leaks_in_sample_corpus(spark, sample_dir):
    docs, items = (
        [tuple(row.values()) for row in read_rows(sample_dir, name)]
        for name in ("documents", "benchmark")
    )
    expected = reference_matches(docs, items)
    assert expected
    assert_same_rows(queries.benchmark_leaks(spark, sample_dir).collect(), expected)
