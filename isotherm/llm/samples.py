"""Size-limited training samples. Sampling is hash-based, so it is deterministic across runs and retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)


def sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows."""
    return df.orderBy(xxhash64(*df.columns)).limit(size)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``size`` documents labelled in the ``label_col`` column of ``labels``.

    Null labels and ids are ignored, and null text becomes an empty string. Duplicate ids resolve to
    the highest label and the first text in sort order.
    """
    valid_labels = (
        labels.groupBy("doc_id").agg(F.max(label_col).alias("label")).dropna()
    )
    sampled = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(size)
    )
    # Safe to broadcast: at most `size` rows with two numeric columns.
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return (
        labelled_docs.groupBy("doc_id", "label")
        .agg(coalesce(F.min("text"), lit("")).alias("text"))
        .drop("doc_id")
    )


def sample_excerpts(docs: DataFrame, size: int, length: int) -> DataFrame:
    """Sample at most ``size`` ``text`` excerpts of up to ``length`` characters, one per document at a hashed offset."""
    start = (
        pmod(xxhash64("text"), greatest(F.length("text") - length, lit(1))).cast("int")
        + 1
    )
    return sample(
        docs.filter(F.length("text") > 0).select(
            substring("text", start, length).alias("text")
        ),
        size,
    )
