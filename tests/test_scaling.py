"""Test query plan properties that matter for large or skewed data."""

import re
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from isotherm.operators import skew
from isotherm.operators.quality import suspect_readings
from isotherm.operators.skew import salted_join
from isotherm.queries import climate, geography, lookups, report
from isotherm.sources import files
from isotherm.workspace import (
    checkpoint,
    new_scratch_path,
    session_setting,
    get_shared_folder,
)
from tests.builders import at, make_df, observation
from tests.sql_comparison import assert_matches_sql, assert_same_rows


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcasts(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, no_broadcasts, how
):
    id_col = col("id")
    skewed_df = spark.range(60_000).withColumn(
        "key", when(id_col % 2 == 0, 0).when(id_col % 4 == 1, id_col % 500)
    )
    lookup_df = spark.range(600).select(
        (id_col % 300).alias("key"), id_col.alias("value")
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
        assert_same_rows(
            joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def _max_tasks_per_stage(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    return max(
        stage.numTasks
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (lookups.stale_locations, lookups.STALE_LOCATIONS_SQL),
        (climate.resample_six_hourly, climate.RESAMPLE_SIX_HOURLY_SQL),
    ],
    ids=["stale_locations", "resample_six_hourly"],
)
def test_time_series_task_count_scales_with_input_size(
    spark, monkeypatch, sample_dir, query, sql
):
    input_bytes = sum(
        spark.read.format("binaryFile")
        .load(f"{sample_dir}/observations.parquet")
        .toPandas()["length"]
    )
    monkeypatch.setattr(skew, "_BYTES_PER_TASK", input_bytes // 40, raising=False)
    assert (
        _max_tasks_per_stage(
            spark, lambda: assert_matches_sql(query(spark, sample_dir), sql, sample_dir)
        )
        >= 40
    )


def _shuffle_sizes(plan) -> list[tuple[int, int]]:
    """Return the row and column counts of each shuffle an executed plan reads, starting with the last shuffle."""
    children = plan.children()
    child_shuffles = [
        shuffle
        for i in range(children.size())
        for shuffle in _shuffle_sizes(children.apply(i))
    ]
    if "Exchange" not in plan.nodeName():
        return child_shuffles
    exchange = plan.child() if plan.nodeName() == "ReusedExchange" else plan
    return [
        (exchange.longMetric("shuffleRecordsWritten").value(), plan.output().size()),
        *child_shuffles,
    ]


def test_suspect_readings_reads_each_bucket_once_and_reshuffles_only_boundary_rows(
    spark,
):
    # Ten full 14-day buckets, with three copies of every reading.
    rows = [
        observation(timestamp=at("1970-01-01", days=day), temp=float(day % 3))
        for day in range(140)
    ] * 3
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        flagged_df = suspect_readings(make_df(spark, "observations", rows))
        assert flagged_df.collect() == []
        boundary_shuffle, *bucket_shuffles, _ = _shuffle_sizes(
            flagged_df._jdf.queryExecution().executedPlan()
        )
    assert boundary_shuffle == (10 * 4, 5)
    assert bucket_shuffles == [(140, 3)]


def test_single_long_stuck_run_is_distributed_across_partitions(spark):
    rows = [
        observation(timestamp=at("2023-01-01", hours=hour)) for hour in range(20_000)
    ]
    flagged_df = suspect_readings(make_df(spark, "observations", rows))
    partition_sizes = [
        row["count"]
        for row in flagged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(rows)
    assert max(partition_sizes) < 2 * len(rows) / min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_results_do_not_depend_on_broadcasting(spark, no_broadcasts, sample_dir):
    assert_matches_sql(
        geography.local_day_summary(spark, sample_dir),
        geography.LOCAL_DAY_SUMMARY_SQL,
        sample_dir,
    )
    assert_matches_sql(
        lookups.nearest_place(spark, sample_dir), lookups.NEAREST_PLACE_SQL, sample_dir
    )


@pytest.mark.parametrize(
    "query", [report.monthly_peak, report.one_per_location, report.daily_summary]
)
def test_row_selection_uses_partial_aggregation_and_one_shuffle(
    spark, sample_dir, query
):
    plan = _executed_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "Window" not in plan and "partial_" in plan.partition("Exchange")[2]


def test_report_uses_single_scan_pruned_to_five_columns(spark, sample_dir):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        _executed_plan(report.consolidated_report(spark, sample_dir)),
    )
    assert re.findall(r"(\w+)#", columns) == [
        "timestamp",
        "temp",
        "temp_max",
        "temp_min",
        "city",
    ]


def test_heat_waves_pushes_down_temperature_filter(spark, sample_dir):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        assert "GreaterThanOrEqual(temp_max,30.0)" in _executed_plan(
            climate.heat_waves(spark, sample_dir)
        )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        f"{spark.conf.get('spark.checkpoint.dir')}/work-"
    )


def test_checkpoint_deletes_only_the_checkpoint_it_replaces(spark, folder):
    spark.range(3).write.parquet(f"{folder}/input")
    input_df = spark.read.parquet(f"{folder}/input")
    first_df = checkpoint(input_df, replacing=input_df)
    second_df = checkpoint(first_df, replacing=first_df)
    assert [
        files.exists(spark, df.inputFiles()[0])
        for df in (input_df, first_df, second_df)
    ] == [True, False, True]


def test_exploded_dataframe_is_not_broadcastable(spark):
    exploded_df = spark.range(1).select(
        explode(sequence(lit(1), lit(10**7))).alias("key")
    )
    assert skew._is_broadcastable(spark.range(1)) and not skew._is_broadcastable(
        exploded_df
    )
    assert skew._is_broadcastable(spark.range(1).toDF("Generate"))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
