"""Tests for reruns and incremental loads of warehouse tables."""

import datetime

import pytest

from isotherm.plans.backfill import backfill
from isotherm.plans.incremental import DailySummaryTable, ReadingsTable
from isotherm.plans.screening import screen_observations
from isotherm.plans.star_schema import StarSchema
from isotherm.queries import warehouse
from isotherm.sources.inputs import load
from tests.builders import at, make_df, observation, place
from tests.sql_comparison import assert_matches_sql, assert_same_rows


def _make_observations(spark, *rows):
    return make_df(spark, "observations", list(rows))


def _january(day: int) -> datetime.date:
    return datetime.date(2023, 1, day)


def test_partial_backfill_preserves_other_run_dates(spark, folder):
    rows = [
        observation(timestamp=at("2023-01-01"), temp=2.0),
        observation(timestamp=at("2023-01-04"), temp=4.0),
    ]
    backfill(_make_observations(spark, *rows), folder)
    corrected_df = _make_observations(
        spark, *rows, observation(timestamp=at("2023-01-01"), temp=10.0)
    )
    backfill(corrected_df, folder, _january(2), _january(2))
    runs_df = backfill(corrected_df, folder, _january(6), _january(6))
    assert [(row.run_date.day, *row[1:4]) for row in sorted(runs_df.collect())] == [
        (1, 1, 1, 2.0),
        (2, 0, 2, 6.0),
        (3, 0, 1, 2.0),
        (4, 1, 2, 3.0),
        (6, 0, 3, 16 / 3),
    ]


def test_daily_summary_applies_late_data_and_skips_replayed_batches(spark, folder):
    batches = {
        1: [observation("Alba", temp=2.0), observation(timestamp=None)],
        2: [observation("Brin", temp=-4.0)],
        3: [],
    }
    for batch_id in (1, 1, 2, 1, 3, 2):
        DailySummaryTable(spark, folder).apply(
            _make_observations(spark, *batches[batch_id]), batch_id
        )
    assert_same_rows(
        DailySummaryTable(spark, folder).read().collect(),
        [
            (_january(10), 2, -1.0, -4.0, "Brin", "Alba", 1, 2),
            (None, 1, 10.0, 10.0, "Alba", "Alba", 1, 1),
        ],
    )


def test_readings_merge_is_idempotent(spark, folder, awkward_dir):
    observations_df = load(spark, awkward_dir, "observations")
    table = ReadingsTable(spark, folder)
    table.create_if_missing(load(spark, awkward_dir, "archive_readings"))
    table.merge(observations_df)
    first_merge_rows = table.read().collect()
    assert {row.action for row in first_merge_rows} == {"inserted", "updated", "kept"}
    assert (
        table.set_aside().count()
        == observations_df.filter("city IS NULL OR timestamp IS NULL").count()
    )
    table.merge(observations_df)
    assert_same_rows(
        table.read().collect(), [(*row[:-1], "kept") for row in first_merge_rows]
    )


def test_failed_merge_preserves_existing_readings(spark, folder, monkeypatch):
    table = ReadingsTable(spark, folder)
    table.merge(_make_observations(spark, observation(temp=1.0)))
    original_rows = table.read().collect()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ReadingsTable, "_newest", lambda *_: 1 / 0)
        table.merge(
            _make_observations(spark, observation(temp=2.0, landed_at=at("2023-02-01")))
        )
    assert table.read().collect() == original_rows


def test_star_schema_has_one_fact_per_city_and_day(spark, data_dir):
    joined_df = warehouse.star_schema_load(spark, data_dir)
    assert_matches_sql(
        joined_df.drop("location_key"), warehouse.DAILY_FACTS_SQL, data_dir
    )
    keys = dict(joined_df.select("city", "location_key").distinct().collect())
    assert (
        len(keys)
        == len(set(keys.values()) - {None})
        == joined_df.select("location_key").distinct().count()
    )


def test_location_surrogate_keys_are_stable_across_loads(spark, folder):
    star_schema, keys = StarSchema(spark, folder), {}
    for cities, country in [
        (["Brin", "Cova"], "North"),
        (["Alba", "Cova"], "North"),
        (["Brin", "Dún"], "South"),
    ]:
        star_schema.load(
            _make_observations(spark, *map(observation, cities)),
            make_df(spark, "places", [place(1, "Brin", country=country)]),
        )
        rows = star_schema.read().collect()
        assert {row.city: row.country for row in rows} == {
            city: country if city == "Brin" else None for city in cities
        }
        assert all(
            keys.setdefault(row.city, row.location_key) == row.location_key
            for row in rows
        )
    assert len(set(keys.values())) == 4


def test_union_of_valid_and_quarantined_observations_equals_input(
    spark, folder, awkward_dir
):
    observations_df = load(spark, awkward_dir, "observations")
    valid_df, quarantined_df = screen_observations(observations_df, folder)
    assert_same_rows(
        valid_df.union(quarantined_df.drop("reasons")).collect(),
        observations_df.collect(),
        tolerance=0,
    )
