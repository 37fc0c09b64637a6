"""Approximate aggregations using fixed-size sketches."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from isotherm.functions.clock import month_start
from isotherm.operators.series import has_city_and_time, filter_plausible
from isotherm.operators.spelling import typed_names

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2 ** 15 HyperLogLog registers take 32 KB and give a standard error of about 0.6%.
_REGISTER_BITS = 15


def temperature_quantiles(observations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each city's p05, p50 and p95 temperature, with a rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("temp", list(QUANTILES.values()), accuracy)
    return (
        filter_plausible(observations)
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def coverage_sketches(observations: DataFrame) -> DataFrame:
    """Compute each month's row count and mergeable HyperLogLog sketches of its cities and readings."""
    return (
        observations.filter(has_city_and_time())
        .groupBy(month_start("timestamp").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("city"), _REGISTER_BITS).alias("cities"),
            hll_sketch_agg(xxhash64("city", "timestamp"), _REGISTER_BITS).alias(
                "readings"
            ),
        )
    )


def coverage_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cities and readings per month, plus a grand total row with a null month.

    A month may have several sketches, for instance one from each load.
    """
    aggregations = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("cities", "readings")
        ],
    ]
    return (
        sketches.groupBy("month_start")
        .agg(*aggregations)
        .unionByName(sketches.agg(*aggregations), allowMissingColumns=True)
    )


def top_lookups(
    lookups: DataFrame, top_n: int = 20, tracked: int = 20_000
) -> DataFrame:
    """Estimate the ``top_n`` most requested city names, using summaries of ``tracked`` counters each.

    Each task builds a Misra-Gries summary, and the counters are summed. Counts are never
    overestimated, and are underestimated by less than ``1 / tracked`` of all requests.
    """
    names = typed_names(lookups).select(
        "typed_name", lit(1).cast("long").alias("requests")
    )
    return (
        names.mapInArrow(
            partial(_summarize_frequent_names, tracked=max(tracked, top_n)),
            "typed_name string, requests long",
        )
        .groupBy("typed_name")
        .agg(greatest(F.sum("requests"), lit(1)).alias("requests"))
        .orderBy(desc("requests"), "typed_name")
        .limit(top_n)
    )


def _summarize_frequent_names(
    batches: Iterator[pa.RecordBatch], tracked: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary. Zero-count names are kept until evicted, so it is never underfilled."""
    summary = []
    for batch in batches:
        combined = pa.concat_tables(
            [*summary, pa.table(batch)], promote_options="default"
        )
        counters = combined.group_by("typed_name", use_threads=False).aggregate(
            [("requests", "sum")]
        )
        names, counts = counters.sort_by([("requests_sum", "descending")]).columns
        decrement = counts[tracked] if len(counts) > tracked else 0
        summary = [
            pa.table(
                {
                    "typed_name": names[:tracked],
                    "requests": pc.subtract(counts[:tracked], decrement),
                }
            )
        ]
    for counters in summary:
        yield from counters.to_batches()
