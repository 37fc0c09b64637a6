"""Rejecting documents whose statistics are unlike those of their language and source, with built-in functions only.

Fixed limits suit one kind of text and ruin another. Here every language and source gets a robust
estimate of how its documents usually look, and a document goes if it lies too far from that.

The spread is never taken as less than the fixed scales below. Where a group varies less than they
allow, as plain prose does, they set the limits and only the centre is the group's own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    log,
    sqrt,
)

from isotherm.llm.robust_covariance import (
    chi_squared_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from isotherm.llm.text_statistics import text_statistics
from isotherm.operators.skew import salted_join
from isotherm.workspace import checkpoint

# Each share as its count, what it is a share of, and the difference in its angle that never matters.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_letters", "word_chars", 0.08),
    ("n_capitals", "word_chars", 0.07),
    ("n_dup_lines", "n_words", 0.06),
    ("n_dup_lines", "n_lines", 0.15),
    ("n_repeat_words", "n_words", 0.15),
)
_NEGLIGIBLE_LOG_WORD_LENGTH = 0.08
_DIMENSIONS = len(_RATIO_FEATURES) + 1


def evaluate_document_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    support: float = 0.75,
    coverage: float = 0.999,
    min_peers: int = 30,
) -> DataFrame:
    """``doc_id``, the text's statistics, ``base_failed``, ``kept`` and the Mahalanobis ``distance`` for every row.

    A document fails the base rules if it has too few words or too many in repeated windows, as
    null and empty texts do. It then takes no part in any estimate. The others are kept if they lie
    within the distance that would hold ``coverage`` of normally distributed documents.

    A source with fewer than ``min_peers`` documents in a language is compared with that whole
    language. If that has too few as well, there is no distance and the base rules alone decide. A
    null ``lang`` or ``source`` is a value like any other. Repeated rows count each time and get the
    same verdict. Other columns are ignored, and no rows give no rows.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    measured = checkpoint(
        docs.select(
            "doc_id", "lang", "source", inline(array(text_statistics(col("text"))))
        )
    ).withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)

    language = col("lang").cast("string")
    source = col("source").cast("string")
    groups = {"by_source": array(language, source), "by_language": array(language)}
    judged = measured.withColumn("vector", _feature_vector())
    points = judged.filter("not base_failed").select(
        explode(array(*groups.values())).alias("group"), "vector"
    )
    estimates = fit_mcd(points, _DIMENSIONS, support, min_peers)
    for name, group in groups.items():
        compared = salted_join(
            judged.withColumn("group", group), estimates, ["group"], ["doc_id"], "left"
        )
        judged = compared.select(
            *judged.columns, sqrt(squared_mahalanobis_distance(_DIMENSIONS)).alias(name)
        )

    distance = coalesce(*groups)
    usual = coalesce(
        distance**2 <= chi_squared_quantile(coverage, _DIMENSIONS), lit(True)
    )
    kept = ~col("base_failed") & usual
    return judged.select(
        *measured.drop("lang", "source").columns,
        kept.alias("kept"),
        distance.alias("distance")
    )


def _feature_vector() -> Column:
    """The statistics on scales where they spread about evenly: a logarithm for word length, an angle for a share."""

    def ratio(count: str, of: str) -> Column:
        return col(count) / greatest(of, lit(1))

    word_length = (
        log(greatest(ratio("word_chars", "n_words"), lit(1.0)))
        / _NEGLIGIBLE_LOG_WORD_LENGTH
    )
    return array(
        word_length,
        *[
            asin(sqrt(ratio(count, of))) / negligible
            for count, of, negligible in _RATIO_FEATURES
        ]
    )
