"""Near-duplicate detection with SimHash and an inverted index over the fingerprint bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. A self-join on the index generates candidate pairs, which are filtered by that minimum
number of matching bytes and then verified by their exact Hamming distance.

A posting list keyed on a single byte would hold 1/256 of all fingerprints. Each index key therefore
combines several positions, chosen so that any pair with enough matching bytes shares at least one key.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from isotherm.functions.columns import sum_columns
from isotherm.llm.batches import map_texts
from isotherm.llm.expressions import document_key
from isotherm.operators.components import connected_components
from isotherm.operators.skew import salted_join
from isotherm.workspace import checkpoint

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
# Largest block size that cannot overflow a uint16 counter.
_VOTES_PER_BLOCK = 65535


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including duplicates, after ASCII lowercasing.

    A bit is set if it is set in the XXH64 of more than half of the shingles, so ties resolve to zero. A
    text shorter than ``shingle_words`` is a single shingle. Returns zero if the text is null or has no words.
    """
    return map_texts(
        text,
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. All texts without words form one
    group. Null ids are preserved, but ``component_id`` is null only if every id in the group is null.
    Extra columns are ignored, and empty input gives an empty result.
    """
    grouped = _with_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id",
        "fingerprint",
        col("representative.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties are broken by a hash of the row's content.
    """
    representatives = (
        _with_representative(docs, shingle_words, max_distance)
        .select(col("representative").alias("document"))
        .distinct()
    )
    dedup_window = Window.partitionBy("document").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        docs.select(document_key().alias("document"), struct("*").alias("row"))
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .join(representatives, "document")
        .select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, key_bytes: int = 5
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``max_distance`` bits once, as ``node`` and ``other``.

    The ``fingerprint`` values must be unique. ``key_bytes`` is the number of byte positions per index
    key. Larger values give more, shorter posting lists without changing the result.
    """
    min_shared = _FINGERPRINT_BYTES - max_distance
    if not 0 < min_shared <= _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}")
    masks = [
        _byte_mask(positions)
        for positions in covering_positions(min_shared, min(key_bytes, min_shared))
    ]
    keys = array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
    postings = fingerprints.select(
        posexplode(keys).alias("positions", "bytes"), "fingerprint"
    )

    diff_bits = col("one.fingerprint").bitwiseXOR(col("other.fingerprint"))
    shared_bytes = sum_columns(
        (diff_bits.bitwiseAND(_byte_mask([position])) == 0).cast("int")
        for position in range(_FINGERPRINT_BYTES)
    )
    first_match_index = coalesce(
        *[when(diff_bits.bitwiseAND(mask) == 0, i) for i, mask in enumerate(masks)]
    )
    return (
        postings.alias("one")
        .join(postings.alias("other").hint("merge"), ["positions", "bytes"])
        .filter(col("one.fingerprint") < col("other.fingerprint"))
        .filter((shared_bytes >= min_shared) & (col("positions") == first_match_index))
        .filter(bit_count(diff_bits) <= max_distance)
        .select(
            col("one.fingerprint").alias("node"),
            col("other.fingerprint").alias("other"),
        )
    )


def covering_positions(min_shared: int, key_bytes: int) -> list[tuple[int, ...]]:
    """Greedily choose sets of ``key_bytes`` byte positions so that any ``min_shared`` positions contain one."""
    uncovered = [
        set(shared) for shared in combinations(range(_FINGERPRINT_BYTES), min_shared)
    ]
    cover = []
    while uncovered:
        best = max(
            combinations(range(_FINGERPRINT_BYTES), key_bytes),
            key=lambda key: sum(map(set(key).issubset, uncovered)),
        )
        cover.append(best)
        uncovered = [shared for shared in uncovered if not shared.issuperset(best)]
    return cover


def _with_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``document``, ``fingerprint`` and the group's ``representative``. Each fingerprint is indexed only once."""
    fingerprinted = checkpoint(
        docs.select(
            document_key().alias("document"),
            simhash_fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    min_document = F.min(struct(col("document.doc_id").isNull(), "document"))[
        "document"
    ]
    unique_fingerprints = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(min_document.alias("document"))
    )

    components = connected_components(
        checkpoint(find_near_duplicate_pairs(unique_fingerprints, max_distance))
    )
    members = checkpoint(
        unique_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    component_representatives = members.groupBy("component").agg(
        min_document.alias("leader")
    )
    member_representatives = salted_join(
        members.drop("document"),
        component_representatives,
        ["component"],
        ["fingerprint"],
    )
    representatives = unique_fingerprints.join(
        member_representatives, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "document").alias("representative"))
    return salted_join(fingerprinted, representatives, ["fingerprint"], ["document"])


def _byte_mask(positions: Sequence[int]) -> Column:
    mask_bytes = bytes(
        0xFF * (position in positions) for position in range(_FINGERPRINT_BYTES)
    )
    return lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("long")


def _compute_fingerprints(texts: list[str], shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 8 * _FINGERPRINT_BYTES), bool)
    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*shifted_words)),
                repeat(_HASH_SEED),
            ),
            "<u8",
        )
        votes = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
        for start in range(0, len(hashes), _VOTES_PER_BLOCK):
            bits = np.unpackbits(
                hashes[start : start + _VOTES_PER_BLOCK].view(np.uint8),
                bitorder="little",
            )
            votes += bits.reshape(-1, 8 * _FINGERPRINT_BYTES).sum(
                axis=0, dtype=np.uint16
            )
        fingerprint_bits[row] = 2 * votes > len(hashes)
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))
