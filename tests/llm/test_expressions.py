import operator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col

from isotherm.llm.batches import TEXT_BATCH_BYTES, iter_text_batches
from isotherm.llm.expressions import prefix_scan
from isotherm.llm.samples import sample_labelled_texts
from isotherm.llm.spans import SPANS_TYPE, Span, redact
from tests.llm.corpus import table


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 3, 4, 12, 99, 100)]
    df = spark.createDataFrame([(values,) for values in arrays], "numbers array<int>")
    totals = [
        row[0] for row in df.select(prefix_scan(col("numbers"), operator.add)).collect()
    ]
    assert totals == [list(accumulate(values, initial=0)) for values in arrays]


def test_redact_merges_overlapping_spans_and_uses_code_point_offsets(spark):
    cases = [
        (
            "😀 one two three",
            [Span("a", 2, 9), Span("b", 3, 5), Span("c", 6, 11)],
            "😀 [A]hree",
        ),
        ("abcd", [Span("a", 0, 2), Span("b", 2, 4)], "[A][B]"),
        ("plain", [], "plain"),
        ("", [], ""),
        (None, [], None),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], f"text string, spans {SPANS_TYPE}"
    )
    assert [
        row[0] for row in df.select(redact(col("text"), col("spans"))).collect()
    ] == [c[2] for c in cases]


def test_text_batches_are_bounded_and_never_split_a_text():
    texts = [None, "x" * (3 * TEXT_BATCH_BYTES), *["y" * 1000] * 1000, *[""] * 10_000]
    batches = list(iter_text_batches(pa.array(texts)))
    assert [text for batch in batches for text in batch] == [
        text or "" for text in texts
    ]
    assert all(
        sum(map(len, batch[1:])) <= TEXT_BATCH_BYTES and len(batch) < 3000
        for batch in batches
    )
    assert list(iter_text_batches(pa.array([], pa.string()))) == []


def test_labelled_sample_respects_limit_with_duplicates_and_skips_nulls(spark):
    docs = table(
        spark,
        "documents",
        [(1, "b")] * 50 + [(1, "a"), (2, None), (3, "c"), (None, "d")],
    )
    labels = table(
        spark, "labels", [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)]
    )
    assert sorted(sample_labelled_texts(docs, labels, "quality", 10).collect()) == [
        (0, ""),
        (1, "a"),
    ]
    assert sample_labelled_texts(docs, labels, "quality", 1).count() == 1
