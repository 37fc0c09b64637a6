"""Determine which lookups need a service call and which can reuse a cached response.

Whether a request is sent depends on when its cache key was last sent. This is computed in parallel
rather than by scanning each key's history sequentially. A gap of at least one TTL starts a new *burst*,
whose first request is always sent. Each request links to its *successor*: the next cache miss if that
request were sent. The sent requests are those reachable through these links from the start of a burst.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from isotherm.functions.clock import MICROS_PER_SECOND, floor_div, to_micros
from isotherm.functions.lookups import has_valid_choice, is_by_city, normalized
from isotherm.operators.skew import salted_join
from isotherm.workspace import checkpoint

# Each window partition covers this many TTLs of requests for one cache key.
_LIFETIMES_PER_BLOCK = 36


def plan_cached_lookups(lookups: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """Return whether each lookup with a valid choice is ``sent`` and which request it is ``served_by``.

    A response is cached for ``ttl_seconds`` from its request time. Cache hits do not extend the TTL.
    """
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    requested_at = col("at")
    sent_at = col("sent_at")
    requests = lookups.filter(has_valid_choice()).select(
        "request_id",
        _cache_key().alias("lookup"),
        to_micros(col("requested_at")).alias("at"),
    )
    unique_requests = requests.groupBy("lookup", "at").agg(
        F.min("request_id").alias("request_id")
    )
    linked_requests = checkpoint(_with_successors(unique_requests, ttl_micros))

    # At most one request per key is sent in each TTL-sized slot, and its response expires by the end of the next slot.
    slot = floor_div(requested_at, ttl_micros)
    cache_entries = (
        linked_requests.join(
            _find_reachable_requests(linked_requests), "request_id", "left_semi"
        )
        .select(
            "lookup", explode(array(slot, slot + 1)).alias("slot"), "at", "request_id"
        )
        .withColumnsRenamed({"at": "sent_at", "request_id": "served_by"})
    )
    return (
        salted_join(
            requests.withColumn("slot", slot),
            cache_entries,
            ["lookup", "slot"],
            ["request_id"],
        )
        .filter((sent_at <= requested_at) & (requested_at < sent_at + ttl_micros))
        .select(
            "request_id",
            (col("request_id") == col("served_by")).alias("sent"),
            "served_by",
        )
    )


def _cache_key() -> Column:
    """Build a JSON cache key from the normalized city name or coordinates."""
    city_key = array(normalized("city_text"))
    return to_json(
        when(is_by_city(), city_key).otherwise(
            array(normalized("lat_text"), normalized("lon_text"))
        )
    )


def _with_successors(requests: DataFrame, ttl_micros: int) -> DataFrame:
    """Add ``starts_burst`` and the ``successor`` request id, which is null if the successor is in a later burst.

    Each request is exploded into a request event and an expiry event. Two running windows then find
    the previous and next request for each event. Time blocks overlap enough to include those requests.
    """
    block_micros = ttl_micros * _LIFETIMES_PER_BLOCK
    requested_at = col("at")
    is_expiry = col("is_expiry")
    previous_request_at = col("before")
    next_request = col("after")
    overlapping_blocks = sequence(
        floor_div(requested_at - 2 * ttl_micros, block_micros),
        floor_div(requested_at + ttl_micros, block_micros),
    )
    events = (
        requests.withColumn("block", explode(overlapping_blocks))
        .withColumn("is_expiry", explode(lit([False, True])))
        .withColumn(
            "position",
            when(is_expiry, requested_at + ttl_micros).otherwise(requested_at),
        )
    )
    block_window = Window.partitionBy("lookup", "block")
    lookback_window = block_window.orderBy("position").rangeBetween(
        Window.unboundedPreceding, -1
    )
    lookahead_window = block_window.orderBy(desc("position"))
    in_burst = coalesce(
        next_request["at"] - previous_request_at < ttl_micros, lit(False)
    )
    return (
        events.withColumn(
            "before", F.max(when(~is_expiry, requested_at)).over(lookback_window)
        )
        .withColumn(
            "after",
            F.min(when(~is_expiry, struct("at", "request_id"))).over(lookahead_window),
        )
        .filter(col("block") == floor_div(requested_at, block_micros))
        .groupBy("lookup", "block", "at", "request_id")
        .agg(
            bool_or(~is_expiry & ~in_burst).alias("starts_burst"),
            F.max(when(is_expiry & in_burst, next_request["request_id"])).alias(
                "successor"
            ),
        )
        .drop("block")
    )


def _find_reachable_requests(linked_requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` of each burst's first request and of every request reachable from it.

    Uses pointer jumping: each iteration follows the edges from the requests reached so far, then
    replaces each successor with that successor's own. A burst of n calls takes about log2(n) iterations.
    """
    reachable = [linked_requests.filter("starts_burst").select("request_id")]
    edges = linked_requests.select(
        "request_id", "successor", col("starts_burst").alias("sent")
    ).dropna()
    while not edges.isEmpty():
        newly_reached = edges.filter("sent").select(
            col("successor").alias("request_id")
        )
        reachable.append(newly_reached)
        next_hops = edges.select(
            col("request_id").alias("successor"), col("successor").alias("beyond")
        )
        edges = checkpoint(
            edges.join(next_hops, "successor")
            .join(newly_reached.withColumn("arrived", lit(True)), "request_id", "left")
            .select(
                "request_id",
                col("beyond").alias("successor"),
                coalesce("arrived", "sent").alias("sent"),
            )
        )
    return reduce(DataFrame.union, reachable)
