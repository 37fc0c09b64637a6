from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit, raise_error, when

from isotherm.operators.readings import top_row_per_key
from isotherm.sources import files
from isotherm.sources.csv_export import CsvExport
from isotherm.sources.tables import BatchLog, MergeOnReadTable, CopyOnWriteTable, Table
from tests.builders import make_df, observation
from tests.sql_comparison import assert_same_rows


def _rows(spark, *pairs):
    return make_df(
        spark,
        "key int, value string",
        [{"key": key, "value": value} for key, value in pairs],
    )


def _make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    value = when(col("id") == 3, raise_error("lost")).otherwise("new")
    return spark.range(4, numPartitions=4).select(
        col("id").cast("int").alias("key"), value.alias("value")
    )


def test_failed_replace_preserves_previous_version(spark, folder):
    table = Table(spark, folder)
    table.replace(_rows(spark, (1, "old")))
    with pytest.raises(Exception, match="lost"):
        table.replace(_make_failing_df(spark))
    assert table.read().collect() == [(1, "old")]
    assert table.superseded() == []

    assert table.replace(spark.range(1)).collect() == [(0,)]
    assert table.superseded() == [f"{folder}/version=1", f"{folder}/version=2"]


def test_version_column_does_not_collide_with_version_directory(spark, folder):
    df = _rows(spark, (7, "a")).withColumnRenamed("key", "version")
    assert Table(spark, f"{folder}/table").replace(df, ["value"]).collect() == [
        (7, "a")
    ]
    assert BatchLog(spark, f"{folder}/log").append(df, 0).collect() == [(7, "a")]
    with pytest.raises(ValueError):
        BatchLog(spark, f"{folder}/partitioned", ["value"]).append(df, 0)


def test_read_before_first_write_raises_file_not_found(spark, folder):
    for table in (Table(spark, folder), BatchLog(spark, folder)):
        with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
            table.read()


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    table = CopyOnWriteTable(spark, folder, floor(col("key") / 10))
    table.upsert(_rows(spark, (1, "a"), (11, "b"), (12, "c"), (None, "d")), ["key"])
    table.upsert(_rows(spark, (11, "B"), (21, "E"), (None, "D")), ["key"])
    assert_same_rows(
        table.read().collect(), [(1, "a"), (11, "B"), (12, "c"), (21, "E"), (None, "D")]
    )
    assert sorted(path.name for path in Path(folder).glob("version=2/slice=*")) == [
        "slice=-1",
        "slice=1",
        "slice=2",
    ]
    assert table.superseded() == []

    table.upsert(_rows(spark, (1, "A")), ["key"])
    assert table.superseded() == [f"{folder}/version=1"]


def test_upsert_is_atomic_and_skips_replayed_batches(spark, folder):
    table = CopyOnWriteTable(spark, folder, col("key"))
    table.upsert(_rows(spark, (1, "old")), ["key"], batch=1)
    with pytest.raises(Exception, match="lost"):
        table.upsert(_make_failing_df(spark), ["key"], batch=2)
    assert table.read().collect() == [(1, "old")]

    table.upsert(_rows(spark, (1, "second")), ["key"], batch=2)
    table.upsert(_rows(spark, (1, "old")), ["key"], batch=1)
    assert table.read().collect() == [(1, "second")]


def test_batch_log_commits_each_batch_exactly_once(spark, folder):
    log = BatchLog(spark, folder, partition_by=["value"])
    log.append(_rows(spark, (1, "007")), 0)
    with pytest.raises(Exception, match="lost"):
        log.append(_make_failing_df(spark), 1)
    assert log.last_batch() == 0
    for value in ("retried", "repeated"):
        log.append(_rows(spark, (2, value)), 1)
    assert sorted(log.read().collect()) == [(1, "007"), (2, "retried")]
    assert log.superseded() == [f"{folder}/version=2"]


def test_per_batch_cost_does_not_grow_with_history(spark, folder, monkeypatch):
    log = BatchLog(spark, f"{folder}/log")
    latest = MergeOnReadTable(
        spark,
        f"{folder}/latest",
        lit(0),
        lambda df: top_row_per_key(df, ["key"], ["value"]),
    )
    monkeypatch.setattr(MergeOnReadTable, "_parts_to_rewrite", 3)
    listings, numbers_in = [], files.numbers_in
    monkeypatch.setattr(
        files,
        "numbers_in",
        lambda *args, **kwargs: listings.append(args[2]) or numbers_in(*args, **kwargs),
    )
    for batch_id in range(8):
        listings.clear()
        latest.add(
            log.append(_rows(spark, (batch_id % 2, str(batch_id))), batch_id), batch_id
        )
        assert batch_id == 0 or "version" not in listings
        assert len(latest.require().parts) == batch_id % 3 + 1
    assert len({path.stat().st_size for path in Path(log.path).glob("*/_COMMIT")}) == 1
    assert (
        sorted(latest.read().collect()) == [(0, "6"), (1, "7")]
        and log.read().count() == 8
    )
    assert len(latest.superseded()) == 6


def test_csv_export_writes_header_and_replaces_previous_export(spark, folder):
    export = CsvExport(spark, folder)
    export.replace(
        make_df(spark, "observations", [observation("Old", source="by_location")])
    )
    output_path = export.replace(make_df(spark, "observations", [observation("New")]))
    (csv_file,) = Path(output_path).glob("source=by_city/*.csv")
    assert (
        csv_file.read_text().splitlines()[0]
        == "timestamp,temp,temp_max,temp_min,latitude,longitude,city"
    )
    assert export.read().select("source", "city").collect() == [("by_city", "New")]
