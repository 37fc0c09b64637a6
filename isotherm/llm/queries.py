"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a whole corpus.

Queries that train a model exclude a deterministic subset of documents from training and flag it as
``held_out``, so that every run can be evaluated on unseen documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from isotherm.functions.columns import with_pushdown_barrier
from isotherm.llm import pii_patterns, secret_scan
from isotherm.llm.decontamination import ContainmentSearch
from isotherm.llm.language import LanguageFilters
from isotherm.llm.line_dedup import deduplicate_lines
from isotherm.llm.packing import pack_pieces
from isotherm.llm.pii import PersonalDataFinder
from isotherm.llm.pii_examples import generate_annotated_examples
from isotherm.llm.quality_network import QualityNetwork
from isotherm.llm.quality_rules import evaluate_document_quality
from isotherm.llm.simhash import find_near_duplicate_groups
from isotherm.llm.tables import load
from isotherm.llm.tokenizing import default_tokenizer_file, tokenize_documents
from isotherm.llm.toxicity import ToxicityModel

_PREDICTION_THRESHOLD = 0.7


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical for its language and source."""
    return evaluate_document_quality(load(spark, data_dir, "documents")).drop(
        "n_letters", "n_capitals", "n_lines"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its containment score."""
    return ContainmentSearch().matches(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    network = QualityNetwork.fit(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(docs, held_out, network.score(col("text")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    prediction = LanguageFilters.fit(docs.filter(~held_out)).identify(col("text"))
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    docs = load(spark, data_dir, "documents")
    finder = PersonalDataFinder.fit(generate_annotated_examples(docs))
    return _build_span_report(docs, finder.find(col("text")), pii_patterns.KINDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = ToxicityModel().fit(docs, load(spark, data_dir, "labels").filter(~held_out))
    return _build_predictions(docs, held_out, model.score(col("text")))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(
        load(spark, data_dir, "documents"), tokenizer_file or default_tokenizer_file()
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(load(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key and password spans in each document. Assignment spans cover both the name and the value."""
    docs = load(spark, data_dir, "documents")
    scanner = secret_scan.SecretScanner.fit(secret_scan.generate_labelled_samples(docs))
    return _build_span_report(
        docs, scanner.find(col("text"), whole_matches=True), secret_scan.RULE_KINDS
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _build_predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= _PREDICTION_THRESHOLD).cast("int")
    )


def _build_span_report(
    docs: DataFrame, spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Report span offsets per document, omitting the matched text to avoid leaking sensitive data.

    The counts and ``base_sha256`` cover only rule-based matches, so they are stable across retraining.
    """

    def serialize_spans(span_array: Column) -> Column:
        entries = transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return docs.select("doc_id", with_pushdown_barrier(spans).alias("spans")).select(
        "doc_id",
        *map(count_rule_spans, kinds),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
