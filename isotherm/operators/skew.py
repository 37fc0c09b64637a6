"""Partition sizing and salted joins that keep tasks balanced under data skew."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from isotherm.workspace import session_setting

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_HOT_KEYS = 1000
_ROWS_PER_SALT = 1000
# In a sort or a hash table, narrow rows take more than ten times their on-disk size.
_BYTES_PER_TASK = 8 << 20
# Above this many tasks, shuffle bookkeeping costs more than letting each task spill.
_MOST_TASKS = 1 << 16


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, so it would assign a single task a few megabytes that are
    about to grow a hundredfold.
    """
    return rows.repartition(_get_shuffle_partitions(rows), *key)


def _estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count from the source file size of ``rows``, with at least one partition per core."""
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    ]
    num_partitions = (
        sum(sizes) // _BYTES_PER_TASK + 1
        if max(sizes) < unknown_size
        else _get_shuffle_partitions(rows)
    )
    return max(
        min(num_partitions, _MOST_TASKS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_size(rows: DataFrame, *key: str | Column) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the input size."""
    return rows.repartition(_estimate_partition_count(rows), *key)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the number of scan and shuffle partitions with the input size of ``rows``.

    Use this to group by high-cardinality keys, where a task buffers all its input. Finer existing settings are kept.
    """
    spark = rows.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(advisory_key)
        )
    )
    # Shuffle data is about three times the size of the same rows in columnar files.
    num_partitions = max(
        conf.numShufflePartitions(),
        min(3 * _estimate_partition_count(rows), _MOST_TASKS),
    )
    split_bytes = min(conf.filesMaxPartitionBytes(), _BYTES_PER_TASK)
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)),
        session_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(num_partitions),
        ),
        session_setting(spark, advisory_key, str(min(advisory_bytes, _BYTES_PER_TASK))),
    ):
        yield


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits within the session's broadcast threshold, based on source file size.

    Spark's estimate ignores rows added by generators such as explode, so plans containing one are rejected.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = rows._jdf.queryExecution().optimizedPlan()
    generate_pattern = (
        rows.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.GENERATE()
    )
    return plan.stats().sizeInBytes() <= threshold and not plan.containsPattern(
        generate_pattern
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run ``rows.join(lookup, on, how)`` as an inner or left join, salting the hot keys of ``rows``.

    Rows with a hot key are distributed across tasks by a hash of ``salt_cols``, and only that key's
    lookup rows are replicated for each salt. Detecting hot keys costs an extra pass over the join
    keys, which is skipped if either side is small enough to broadcast.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Cannot balance a {how} join")
    if _is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    if _is_broadcastable(rows):
        # The left side of a left join cannot be broadcast, but here it is too small to overload a task.
        return rows.hint("broadcast" if how == "inner" else "merge").join(
            lookup, list(on), how
        )

    key_hash = xxhash64(*on).alias("key_hash")
    num_salts = least(
        ceil(col("count") / _ROWS_PER_SALT), lit(4 * _get_shuffle_partitions(rows))
    )
    hot_keys = (
        rows.groupBy(key_hash)
        .count()
        .filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), "key_hash")
        .limit(_HOT_KEYS)
        .select("key_hash", num_salts.alias("salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: at most _HOT_KEYS rows of two numeric columns.
        with_salt_counts = (
            df.select("*", key_hash)
            .join(broadcast(hot_keys), "key_hash", "left")
            .fillna({"salts": 1})
        )
        return with_salt_counts.select(*df.columns, salt.alias("salt"))

    # The partition ID spreads even exact duplicates and, unlike a random salt, is stable across retries.
    row_salt = pmod(xxhash64(*salt_cols, spark_partition_id()), "salts")
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    return (
        with_salt(rows, row_salt)
        .join(with_salt(lookup, all_salts), [*on, "salt"], how)
        .drop("salt")
    )
