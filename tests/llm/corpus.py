"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from isotherm.llm.tables import CORPUS_SCHEMAS
from tests.builders import make_arrow_table

SYLLABLES = {
    "en": "th er an in ed ing ou st ly wh ble tion".split(),
    "de": "sch ung ein lich keit ach pf tz ä ö ü ge".split(),
    "ru": "на ко ст ра ли ве до ш ы ть ов жи".split(),
}

# The operators' internal column names, plus one name that needs quoting.
CLASHING_NAMES = (
    "row document fingerprint kept outcome line size words group vector score spans label rank count distance a.b"
).split()


def prose(seed: int, words: int, lang: str = "en", line_words: int = 25) -> str:
    """Generate random pseudo-words, in capitalized lines that end with a full stop."""
    rng = random.Random(f"{seed} {lang}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + line_words]).capitalize() + "."
        for i in range(0, words, line_words)
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame using the named corpus table's schema or a DDL string. Omitted trailing values are null."""
    schema = CORPUS_SCHEMAS.get(schema, schema)
    columns = [field.split()[0] for field in schema.split(", ")]
    arrow_table: pa.Table = make_arrow_table(
        schema, [dict(zip(columns, row)) for row in rows]
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(2)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    return table(
        spark,
        "documents",
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit(name).alias(name) for name in CLASHING_NAMES])


def evaluate_on_texts(spark: SparkSession, texts: list[str | None], column_fn) -> list:
    """Apply a column function to each text and return the results in input order."""
    rows = (
        with_clashing_columns(make_documents(spark, texts))
        .select("doc_id", column_fn(col("text")))
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and a duplicate ID."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n\n\r", "en", "web"),
        (None, prose(1, 40), "en", "web"),
        (4, prose(2, 40), None, None),
        (5, prose(3, 40), "en", "web"),
        (5, prose(3, 40), "en", "web"),
        (5, prose(4, 40), "en", "web"),
        (6, prose(5, 70_000), "en", "web"),
        (7, "x" * 300_000, "en", "web"),
        (8, "Ünïcode 😀 \x00 no break ΑΣ", "en", "web"),
        (None, None, None, None),
    ]
