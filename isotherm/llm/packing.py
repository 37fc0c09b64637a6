"""Best-fit bin packing of pieces into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The plan
therefore assigns whole runs at once, and its size depends only on the capacity. Each piece is then
mapped to a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from isotherm.functions.columns import named
from isotherm.llm.expressions import constant_array
from isotherm.workspace import checkpoint

# Pieces of equal length are ranked in salted stripes. These set the target stripe size and the maximum stripe count.
_STRIPE_PIECES = 128
_MAX_STRIPES = 1 << 16


class SlotRange(NamedTuple):
    """A range of slots for ``pieces`` pieces of equal length, starting at ``first_rank``.

    They fill consecutive sequences from ``first_sequence``, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute best-fit-decreasing slot assignments from a histogram of piece lengths.

    Each length creates or splits at most three runs of sequences, and uses each run at most once.
    """
    plan = []
    runs: list[tuple[int, int, int]] = []
    next_sequence_id = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while num_unassigned := histogram[length] - rank:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, first_sequence, num_sequences = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = next_sequence_id
                num_sequences = -(-num_unassigned // (capacity // length))
                next_sequence_id += num_sequences
            per_sequence = min(free_space // length, num_unassigned)
            num_used = min(num_sequences, num_unassigned // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
            if num_used < num_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``. Each sequence is filled contiguously from offset 0.

    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``. Input columns are
    preserved, except that the two new ones replace any of the same name. Rows of equal length,
    including duplicates, each get their own slot. Empty input produces empty output.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    checkpointed = checkpoint(
        pieces.select(
            col("length").cast("long"),
            monotonically_increasing_id().alias("row_id"),
            struct(*map(named, passthrough_cols)).alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    slots = pa.array(
        plan_slots(histogram, capacity),
        pa.struct(dict.fromkeys(SlotRange._fields, pa.int64())),
    )
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_struct_array(slots))
    return (
        _rank_within_length(checkpointed, histogram, capacity)
        .join(broadcast(plan), "length")
        .withColumn("slot", col("rank") - col("first_rank"))
        .filter(col("slot").between(0, col("pieces") - 1))
        .select(
            "row.*",
            expr("first_sequence + slot div per_sequence").alias("sequence_id"),
            expr("first_offset + slot % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each piece a zero-based ``rank`` within its length. Frequent lengths are salted to avoid skew."""
    stripe_counts = (
        min(histogram.get(length, 0) // _STRIPE_PIECES + 1, _MAX_STRIPES)
        for length in range(capacity + 1)
    )
    striped = pieces.withColumn(
        "stripe",
        pmod(xxhash64("row_id"), constant_array(stripe_counts, "int")[col("length")]),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    )
    stripe_starts = (
        striped.groupBy("length", "stripe")
        .count()
        .withColumn("stripe_start", cumulative_count - col("count"))
    )
    rank_in_stripe = row_number().over(
        Window.partitionBy("length", "stripe").orderBy("row_id")
    )
    return striped.join(stripe_starts, ["length", "stripe"]).select(
        "length", "row", (col("stripe_start") + rank_in_stripe - 1).alias("rank")
    )
