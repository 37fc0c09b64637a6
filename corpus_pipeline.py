"""Pipeline that converts raw documents into packed training sequences.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Every stage takes ``(spark, docs, sf_dir)``,
where ``sf_dir`` is the directory of the corpus tables. All stages except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from isotherm.llm.decontamination import ContainmentSearch
from isotherm.llm.language import LanguageFilters, filter_by_language_score
from isotherm.llm.line_dedup import drop_duplicate_lines
from isotherm.llm.packing import pack_pieces
from isotherm.llm.simhash import drop_near_duplicates
from isotherm.llm.tables import load
from isotherm.llm.tokenizing import default_tokenizer_file, tokenize_documents
from isotherm.workspace import checkpoint, session_setting


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages."""
    return filter_by_language_score(docs, LanguageFilters.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents that lose all their words as a result."""
    return drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates share a cluster, as do all empty texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return ContainmentSearch().drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a packed 2,048-token sequence."""
    # Token ids are larger than the source text. Small Arrow batches and zstd compression limit memory and disk usage.
    with (
        session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"),
        session_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        return pack_pieces(tokenize_documents(docs, default_tokenizer_file()))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing to the shared directory between stages."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
