import random
import re
from fractions import Fraction

import pytest

from isotherm.llm import line_dedup, queries
from isotherm.llm.expressions import document_key
from isotherm.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from isotherm.workspace import session_setting
from tests.builders import read_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
)
from tests.sql_comparison import assert_same_rows


def reference_dedup(
    rows: list[tuple], threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    seen_token_sets, result = [], []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if tokens := set(re.findall(r"[^\x20\x09-\x0D]+", line)):
                overlaps = (
                    (len(tokens & other), len(tokens) + len(other))
                    for other in seen_token_sets
                )
                if any(
                    n * threshold.denominator >= (size_sum - n) * threshold.numerator
                    for n, size_sum in overlaps
                ):
                    removed.append(line_no)
                seen_token_sets.append(tokens)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result.append((doc_id, deduped_text, len(lines), removed))
    return result


def mutated_lines(count: int) -> list[str]:
    """Generate lines of varying length by mutating earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(400)]
    lines = [
        rng.sample(vocabulary, size)
        for size in (1, 2, 3, 4, 5, 8, 9, 10, 20, 45, 100, 300)
    ]
    while len(lines) < count:
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, len(line) // 4 + 1)):
            pos = rng.randint(0, len(line))
            line[pos : pos + rng.randint(0, 1)] = rng.sample(
                vocabulary, rng.randint(0, 1)
            )
        lines.append(line)
    rng.shuffle(lines)
    return [rng.choice((" ", "\t", "  ")).join(line) for line in lines]


@pytest.mark.parametrize(
    ("similarity", "passes"), [(Fraction(4, 5), 2), (Fraction(9, 10), 1)]
)
def test_similarity_join_matches_brute_force(spark, similarity, passes):
    lines = mutated_lines(1500)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    result = deduplicate_lines(make_documents(spark, texts), float(similarity), passes)
    assert_same_rows(
        result.collect(), reference_dedup(list(enumerate(texts)), similarity)
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_line = prose(7, 30_000, line_words=30_000)
    expected_texts = {
        (10, "a b c d\n\na b c d e\n\nb c d e\nA b c d"): "a b c d\n\n\nA b c d",
        (11, f"{prose(1, 40)}\nown line"): "own line",
        (12, long_line): long_line,
        (13, f"first\n{long_line} more"): "first",
    }
    duplicate_rows = [(14, "d c b a a\n "), (15, prose(3, 40))]
    docs = with_clashing_columns(
        table(spark, "documents", [*edge_case_rows(), *expected_texts, *duplicate_rows])
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [row[:2] for row in edge_case_rows()] + [
        (doc_id, text) for (doc_id, _), text in expected_texts.items()
    ]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_large_near_duplicate_cluster_avoids_pairwise_verification(spark, monkeypatch):
    pair_counts, verify = [], line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or verify(*args),
    )
    base = [f"w{i}" for i in range(12)]
    texts = [
        " ".join([*base[: n % 12], f"own{n}", *base[n % 12 + 1 :]]) for n in range(3000)
    ]
    result = deduplicate_lines(make_documents(spark, [*texts, None])).collect()
    assert sorted(row.doc_id for row in result if row.text) == list(range(12))
    assert (3000, None, 0, []) in result
    assert sum(pair_counts) < 100


def test_positional_filter_size_bound_is_exact(spark):
    cases = [
        (size, position) for size in range(1, 60) for position in range(size // 5 + 1)
    ]
    df = table(spark, "size int, position int", cases)
    max_size = line_dedup._JaccardThreshold(Fraction(4, 5)).largest_partner(
        df["size"], df["position"]
    )
    for size, position, actual in df.select("*", max_size).collect():
        assert actual == max(
            other
            for other in range(100)
            if 5 * (size - position) >= 4 * (other + position)
        )


def test_word_count_uses_few_partitions_with_many_small_files(
    spark, monkeypatch, folder
):
    texts = [prose(seed, 50) for seed in range(200)]
    make_documents(spark, texts).repartition(100).write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    scan_partitions = {}
    original_checkpoint = line_dedup.checkpoint

    def checkpoint_spy(df):
        scan_partitions[tuple(df.columns)] = docs.select("text").rdd.getNumPartitions()
        return original_checkpoint(df)

    monkeypatch.setattr(line_dedup, "checkpoint", checkpoint_spy)
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "16m"),
        session_setting(spark, "spark.sql.files.minPartitionNum", "1"),
    ):
        assert_same_rows(
            deduplicate_lines(docs).collect(), reference_dedup(list(enumerate(texts)))
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert scan_partitions["bucket", "frequency"] <= 4 < max(scan_partitions.values())


def test_splits_words_on_ascii_whitespace_and_lines_only_on_line_feed(spark):
    texts = [
        "a b c",
        *(
            f"own{n}\n{space}c{space}b{space} a{space}\n{space}"
            for n, space in enumerate("\t\r\v\f\xa0")
        ),
    ]
    result = deduplicate_lines(make_documents(spark, texts)).collect()
    assert_same_rows(result, reference_dedup(list(enumerate(texts))))
    assert sorted(row.doc_id for row in result if row.removed_lines) == [1, 2, 3, 4]


def test_whitespace_search_is_bytewise_and_never_matches_inside_multibyte_characters(
    spark, monkeypatch
):
    plans = []
    original_checkpoint = line_dedup.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(line_dedup, "checkpoint", checkpoint_spy)
    multibyte = "\u0909 \u0d0d \u010b \u010c"
    texts = [
        multibyte,
        f"\r{multibyte}\t\u010c\v x\f",
        f"{multibyte}\ty\tz",
        "a b",
        *(f"a{c}b" for c in multibyte.split()),
    ]
    result = deduplicate_lines(make_documents(spark, texts).repartition(2)).collect()
    assert_same_rows(result, reference_dedup(list(enumerate(texts))))
    assert [row.doc_id for row in result if row.removed_lines] == [1]
    assert not any("Contains(" in plan for plan in plans)


def test_line_text_lookup_shuffles_only_required_documents(spark):
    docs = make_documents(spark, [f"first {i}\nsecond {i}" for i in range(2000)])
    texts = docs.select(document_key().alias("document"), "text")
    line_keys = texts.filter("document.doc_id % 200 = 0").selectExpr(
        "document", "1 AS line_no"
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        lines_df = line_dedup._with_line_text(line_keys, texts)
        assert sorted(row.line for row in lines_df.collect()) == sorted(
            f"second {n}" for n in range(0, 2000, 200)
        )
    plan = spark._jvm.PythonSQLUtils.explainString(
        lines_df._jdf.queryExecution(), "formatted"
    )
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^,)]+)", plan))) == 10
    )


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(f"{data_root}/sf0.001", "documents")
    ]
    assert_same_rows(
        queries.deduplicated_lines(spark, f"{data_root}/sf0.001").collect(),
        reference_dedup(rows),
    )
