"""Fuzzy matching of user-typed city names to listed places within two edits, without a cross join.

Candidates are joined on blocking keys. Two names within two edits always share a deletion variant
(``remnant``): a string obtained from each by deleting at most two characters. Long names have too many
variants, so they are split into three segments (``third``) instead: two edits leave at least one intact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    xxhash64,
)

from isotherm.functions.lookups import is_by_city, normalized
from isotherm.operators.skew import repartition_for_fanout
from isotherm.workspace import checkpoint

MAX_EDITS = 2

# Listed names up to this length are matched on deletion variants, longer ones on segments.
_SHORT_NAME_LENGTH = 32


def typed_names(lookups: DataFrame) -> DataFrame:
    """Return the normalized ``typed_name`` of each lookup by city, skipping empty names."""
    name = normalized("city_text")
    return lookups.filter(is_by_city() & (name != "")).select(name.alias("typed_name"))


def suggest_city_names(lookups: DataFrame, places: DataFrame) -> DataFrame:
    """Return each distinct typed name with the closest place by Levenshtein distance, if within two ``edits``.

    Ties go to the smallest ``place_id``. Case and surrounding spaces are ignored.
    """
    names = checkpoint(
        typed_names(lookups)
        .toDF("name")
        .unionByName(
            places.select(normalized("place_name").alias("name"), "place_id"),
            allowMissingColumns=True,
        )
        .filter(col("name") != "")
        .groupBy("name")
        .agg(
            count_if(col("place_id").isNull()).alias("requests"),
            F.min("place_id").alias("place_id"),
        )
    )
    listed = names.filter(col("place_id").isNotNull()).select("name", "place_id")
    typed = names.filter(col("requests") > 0).withColumnRenamed("name", "typed_name")
    unmatched = typed.filter(col("place_id").isNull()).select("typed_name")

    exact_matches = typed.select("typed_name", "place_id").dropna()
    matches = (
        exact_matches.union(_candidates(unmatched, listed))
        .join(places, "place_id")
        .withColumn(
            "edits", levenshtein("typed_name", normalized("place_name"), MAX_EDITS)
        )
        .filter(col("edits") >= 0)
        .select("typed_name", struct("edits", "place_id", "place_name").alias("match"))
    )
    return (
        typed.unionByName(matches, allowMissingColumns=True)
        .groupBy("typed_name")
        .agg(F.max("requests").alias("requests"), F.min("match").alias("best"))
        .select(
            "typed_name", "requests", "best.place_id", "best.place_name", "best.edits"
        )
    )


def _candidates(unmatched: DataFrame, listed: DataFrame) -> DataFrame:
    """Generate (``typed_name``, ``place_id``) candidate pairs, guaranteed to include each name's best match."""
    listed_segments = _listed_name_segments(
        listed.filter(length("name") > _SHORT_NAME_LENGTH)
    )
    typed_segments = _typed_name_segments(
        unmatched.filter(length("typed_name") > _SHORT_NAME_LENGTH - MAX_EDITS)
    )

    # When more names share a segment than each has deletion variants, joining on variants is cheaper.
    hot_segments = (
        listed_segments.groupBy("third")
        .agg((count("*") > F.pow(F.max(length("name")), 2) / 2).alias("crowded"))
        .filter("crowded")
    )
    segment_candidates = _shuffle_join(
        typed_segments,
        listed_segments.join(hot_segments, "third", "left_anti"),
        "third",
    )

    short_listed = listed.filter(length("name") <= _SHORT_NAME_LENGTH)
    short_typed = unmatched.filter(
        length("typed_name") <= _SHORT_NAME_LENGTH + MAX_EDITS
    )
    variant_candidates = _join_on_deletion_variants(
        short_typed.union(
            typed_segments.join(hot_segments, "third", "left_semi").select(
                unmatched.columns
            )
        ),
        short_listed.union(
            listed_segments.join(hot_segments, "third", "left_semi").select(
                listed.columns
            )
        ),
    )
    return segment_candidates.union(variant_candidates).distinct()


def _shuffle_join(typed: DataFrame, listed: DataFrame, join_key: str) -> DataFrame:
    """Force a sort-merge join. Both sides have many rows per name, so Spark underestimates their broadcast size."""
    return typed.join(listed.hint("merge"), join_key).select("typed_name", "place_id")


def _join_on_deletion_variants(unmatched: DataFrame, listed: DataFrame) -> DataFrame:
    """Join typed names to the places that share a deletion variant.

    Places that produce the same variant from the same deletion positions need the same edits, so only
    the smallest ``place_id`` is kept. The name length therefore bounds the number of places per variant.
    """
    variant_index = (
        _with_deletion_variants(listed, "name")
        .repartition("remnant")
        .groupBy("remnant", "length", "first_cut", "second_cut")
        .agg(F.min("place_id").alias("place_id"))
    )
    return _shuffle_join(
        _with_deletion_variants(unmatched, "typed_name"), variant_index, "remnant"
    )


def _with_deletion_variants(names: DataFrame, name_col: str) -> DataFrame:
    """Explode each name into one row per way of deleting up to two characters. Deleting past the end is a no-op."""
    past_end = col("length") + 1
    first_pos = col("first_cut")
    second_pos = col("second_cut")

    def delete_char(text: Column, position: Column) -> Column:
        return overlay(text, lit(""), position, 1)

    return (
        repartition_for_fanout(names, name_col)
        .distinct()
        .withColumn("length", length(name_col))
        .withColumn("first_cut", explode(sequence(lit(1), past_end)))
        .withColumn(
            "second_cut", explode(sequence(least(first_pos + 1, past_end), past_end))
        )
        .withColumn(
            "remnant", delete_char(delete_char(col(name_col), second_pos), first_pos)
        )
    )


def _segment_hash(text: Column, listed_length: Column, offset: Column) -> Column:
    """Hash the substring of ``text`` at the position of a listed name's segment ``part``, shifted by ``offset``."""
    start, end = (
        (listed_length * part / 3).cast("int")
        for part in (col("part"), col("part") + 1)
    )
    return xxhash64(
        listed_length, "part", text.substr(start + offset + 1, end - start)
    ).alias("third")


def _explode_literals(values: range) -> Column:
    return explode(lit(list(values)))


def _listed_name_segments(listed: DataFrame) -> DataFrame:
    segments = listed.withColumn("part", _explode_literals(range(3)))
    return segments.select(
        *listed.columns, _segment_hash(col("name"), length("name"), lit(0))
    )


def _typed_name_segments(unmatched: DataFrame) -> DataFrame:
    """Hash a typed name's candidate segments for each possible length change before and after the segment."""
    length_deltas = range(-MAX_EDITS, MAX_EDITS + 1)
    prefix_delta = col("gained_before")
    suffix_delta = col("gained_after")
    return (
        unmatched.withColumn("part", _explode_literals(range(3)))
        .withColumn("gained_before", _explode_literals(length_deltas))
        .withColumn("gained_after", _explode_literals(length_deltas))
        .filter(F.abs(prefix_delta) + F.abs(suffix_delta) <= MAX_EDITS)
        .select(
            "typed_name",
            _segment_hash(
                col("typed_name"),
                length("typed_name") - prefix_delta - suffix_delta,
                prefix_delta,
            ),
        )
    )
