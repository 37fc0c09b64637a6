"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import datetime
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from isotherm.errors import StreamFinishedError
from isotherm.operators.readings import as_readings, monthly_peaks
from isotherm.sources.inputs import INPUT_SCHEMAS
from isotherm.streaming.feeds import FeedWarehouse
from isotherm.streaming.readings import (
    CurrentConditions,
    DistinctReadings,
    MonthlyPeaks,
)
from isotherm.streaming.service_health import FailureRate, LookupOutcomes
from isotherm.streaming.weather_events import FrostEpisodes, HeatAlerts
from isotherm.workspace import session_setting
from tests.builders import (
    make_arrow_table,
    at,
    make_df,
    lookup,
    observation,
    read_rows,
    reply,
)
from tests.sql_comparison import assert_same_rows

DAY = datetime.timedelta(days=1)


class StreamHarness:
    """Writes rows to a job's source directories and runs a new job instance after each delivery."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.deliveries = 0

    def deliver(self, job_class, finish: bool = False, **tables: list[dict]):
        self.deliveries += 1
        for name, rows in tables.items():
            (self.folder / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(INPUT_SCHEMAS[name], rows),
                self.folder / name / f"{self.deliveries}.parquet",
            )
        job = job_class(self.spark, str(self.folder / "job"))
        (job.finish if finish else job.run)(
            *[
                self.spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
                    str(self.folder / name)
                )
                for name in tables
            ]
        )
        return job

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in self.folder.glob("job/progress/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def replay(
        self, job_class, table_name: str, rows: list[dict], finish: bool = False
    ):
        """Deliver the rows in three chunks, forcing the batch before the final delivery to be reprocessed."""
        chunk_size = len(rows) // 3
        self.deliver(job_class, **{table_name: rows[:chunk_size]})
        self.deliver(job_class, **{table_name: rows[chunk_size : 2 * chunk_size]})
        self.forget_last_commit()
        return self.deliver(job_class, finish, **{table_name: rows[2 * chunk_size :]})


@pytest.fixture
def rig(spark, tmp_path):
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def arrivals(awkward_dir):
    return sorted(
        read_rows(awkward_dir, "observations"), key=lambda row: row["landed_at"]
    )


@pytest.fixture(scope="module")
def on_time(arrivals):
    return [
        row
        for row in arrivals
        if row["timestamp"]
        and row["landed_at"] - DAY <= row["timestamp"] <= row["landed_at"]
    ]


def _to_reading(row: dict) -> tuple:
    return row["city"], row["timestamp"], row["temp"], row["temp_max"], row["temp_min"]


def _series_by_city(rows: list[dict], highest: float) -> dict[str, list[tuple]]:
    series = defaultdict(list)
    for row in rows:
        if (
            row["city"] is not None
            and row["temp"] is not None
            and -90 <= row["temp"] <= highest
        ):
            series[row["city"]].append((row["timestamp"], row["temp"]))
    return {city: sorted(values) for city, values in series.items()}


def test_deduplicates_on_time_readings_and_diverts_other_rows(rig, arrivals, on_time):
    job = rig.replay(DistinctReadings, "observations", arrivals)
    assert_same_rows(job.result().collect(), set(map(_to_reading, on_time)))
    assert job.diverted().count() == len(arrivals) - len(on_time)


def test_deduplication_state_is_retained_until_watermark_passes(spark, rig):
    start = at("2023-03-11 12:00")
    rig.deliver(
        DistinctReadings,
        observations=[observation("Alba", start), observation("Brin", start + DAY)],
    )
    max_delay_rows = [
        observation(city, start, landed_at=start + DAY) for city in ("Alba", "Cova")
    ]
    job = rig.deliver(DistinctReadings, observations=max_delay_rows)
    assert sorted(row.location for row in job.result().collect()) == [
        "Alba",
        "Brin",
        "Cova",
    ]

    source_dir = rig.folder / "observations"
    pq.write_table(
        make_arrow_table(
            INPUT_SCHEMAS["observations"], [observation("Dún", start + 3 * DAY)]
        ),
        source_dir / "last.parquet",
    )
    queries = job.start(
        spark.readStream.schema(INPUT_SCHEMAS["observations"]).parquet(str(source_dir))
    )
    for query in queries:
        query.awaitTermination()
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 1


def test_current_conditions_are_independent_of_arrival_order(rig, awkward_dir):
    rows = read_rows(awkward_dir, "observations")
    valid_rows = [
        row
        for row in rows
        if None not in _to_reading(row)[:3] and row["timestamp"] <= row["landed_at"]
    ]
    valid_rows.sort(
        key=lambda row: (
            row["timestamp"],
            row["landed_at"],
            [(t is not None, t) for t in _to_reading(row)[2:]],
        )
    )
    expected = {
        row["city"]: (*_to_reading(row), row["landed_at"]) for row in valid_rows
    }
    assert_same_rows(
        rig.replay(CurrentConditions, "observations", rows).result().collect(),
        expected.values(),
    )


def test_monthly_peaks_are_independent_of_arrival_order(spark, rig, awkward_dir):
    rows = read_rows(awkward_dir, "observations")
    expected_df = monthly_peaks(as_readings(make_df(spark, "observations", rows)))
    assert_same_rows(
        rig.replay(MonthlyPeaks, "observations", rows).result().collect(),
        expected_df.collect(),
    )


def test_frost_episodes(rig, arrivals, on_time):
    episodes = []
    for city, values in _series_by_city(on_time, highest=0).items():
        for time, temp in values:
            if (
                episodes
                and episodes[-1][0] == city
                and time - episodes[-1][2] <= 1.5 * DAY
            ):
                _, start_time, _, reading_count, min_temp = episodes.pop()
                episodes.append(
                    (city, start_time, time, reading_count + 1, min(min_temp, temp))
                )
            else:
                episodes.append((city, time, time, 1, temp))
    assert_same_rows(
        rig.replay(FrostEpisodes, "observations", arrivals, finish=True)
        .result()
        .collect(),
        episodes,
    )


def test_late_frost_merges_episodes_and_warm_reading_advances_watermark(rig):
    start, middle, end = (at("2023-01-01", hours=hours) for hours in (0, 36, 60))
    job = rig.deliver(
        FrostEpisodes,
        observations=[observation("Alba", start, -1.0), observation("Alba", end, -2.0)],
    )
    assert job.result().count() == 0
    rows = [
        observation("Alba", middle, -3.0, landed_at=end),
        observation("Brin", end + 5 * DAY, 20.0),
    ]
    assert rig.deliver(FrostEpisodes, observations=rows).result().collect() == [
        ("Alba", start, end, 3, -3.0)
    ]


def test_heat_alerts(rig, arrivals, on_time):
    transitions, active_cities = [], set()
    for city, values in _series_by_city(on_time, highest=60).items():
        for time, temp in dict(values).items():
            if temp < 25 if city in active_cities else temp >= 30:
                transitions.append(
                    (city, time, temp, "cleared" if city in active_cities else "raised")
                )
                active_cities ^= {city}
    job = rig.replay(HeatAlerts, "observations", arrivals, finish=True)
    assert_same_rows(job.result().collect(), transitions)
    assert {row.city for row in job.active().collect()} == active_cities


def test_failure_rate_counts_each_response_once_per_sliding_window(rig, awkward_dir):
    rows = sorted(
        read_rows(awkward_dir, "api_responses"), key=lambda row: row["received_at"]
    )
    slide = datetime.timedelta(minutes=5)
    windows = defaultdict(dict)
    for row in rows:
        start = row["received_at"] - (row["received_at"] - at("2000-01-01")) % slide
        for window in (start, start - slide):
            windows[window][row["request_id"], row["attempt"]] = row
    expected = []
    for start, calls in windows.items():
        statuses = [row["http_status"] for row in calls.values()]
        failures = sum(status is None or status >= 400 for status in statuses)
        latencies = [
            row["latency_ms"] for row in calls.values() if row["latency_ms"] is not None
        ]
        mean_latency = sum(latencies) / len(latencies) if latencies else None
        expected.append(
            (
                start,
                len(calls),
                failures,
                statuses.count(429),
                failures / len(calls),
                mean_latency,
            )
        )
    assert_same_rows(
        rig.replay(FailureRate, "api_responses", rows).result().collect(), expected
    )


def test_lookup_outcomes_wait_for_responses_across_restarts(rig):
    requested_at, deadline, hour_later = (
        at("2023-01-10 08:00", minutes=minutes) for minutes in (0, 10, 60)
    )
    initial_responses = [
        reply(1),
        reply(1),
        reply(2, 1, None),
        reply(3, 1, 500),
        reply(9, received_at=deadline),
    ]
    job = rig.deliver(
        LookupOutcomes,
        lookup_requests=[
            *map(lookup, range(1, 6)),
            lookup(6, choice="3", requested_at=hour_later),
        ],
        api_responses=[reply(5, received_at=requested_at - DAY), *initial_responses],
    )
    assert job.result().count() == 0
    rig.forget_last_commit()
    past_deadline = deadline + datetime.timedelta(microseconds=1)
    job = rig.deliver(
        LookupOutcomes,
        lookup_requests=[{"requested_at": hour_later}],
        api_responses=[
            reply(2, 2, received_at=deadline),
            reply(4, received_at=past_deadline),
            reply(9, 2, received_at=hour_later),
        ],
    )
    assert sorted(job.result().collect()) == [
        (1, 1, requested_at, "answered"),
        (2, 2, deadline, "answered"),
        (3, 1, None, "failed"),
        (4, 0, None, "overdue"),
        (5, 0, None, "overdue"),
    ]


def test_finish_flushes_pending_lookups_and_rejects_further_input(rig):
    job = rig.deliver(
        LookupOutcomes,
        finish=True,
        lookup_requests=[lookup(1), lookup(2)],
        api_responses=[reply(1)],
    )
    assert sorted(job.result().select("request_id", "outcome").collect()) == [
        (1, "answered"),
        (2, "overdue"),
    ]
    for finish in (False, True):
        with pytest.raises(StreamFinishedError):
            rig.deliver(
                LookupOutcomes, finish, lookup_requests=[lookup(3)], api_responses=[]
            )


def test_late_responses_are_counted_within_watermark_and_reported_as_dropped_beyond_it(
    rig,
):
    rig.deliver(FailureRate, api_responses=[reply(1)])
    rig.deliver(FailureRate, api_responses=[reply(2)])
    late_responses = [
        reply(minutes, received_at=at("2023-01-10 08:00", minutes=-minutes))
        for minutes in (10, 60)
    ]
    job = rig.deliver(FailureRate, api_responses=late_responses)
    assert (
        sum(row.calls for row in job.result().collect()) == 2 * 3 and job.late_rows == 1
    )


def test_old_redelivery_reads_only_matching_seen_id_partitions(rig):
    def make_event(event_id: int) -> dict:
        return {
            "event_id": event_id,
            "feed": "roofs",
            "published_at": at("2023-01-01", days=30 * event_id),
        }

    rig.deliver(FeedWarehouse, feed_events=list(map(make_event, range(6))))
    _, *unrelated_files = sorted(rig.folder.glob("job/seen/*/slice=*/*.parquet"))
    for path in [*unrelated_files, *rig.folder.glob("job/lake/*/feed=*/*.parquet")]:
        path.write_text("damaged on purpose, so that reading it would fail")
    job = rig.deliver(FeedWarehouse, feed_events=[make_event(0), make_event(6)])
    assert len(unrelated_files) == 5 and sorted(
        row.event_id for row in job.quarantine().collect()
    ) == list(range(7))


def test_each_event_is_written_once_to_lake_and_to_warehouse_or_quarantine(
    rig, awkward_dir
):
    rows = read_rows(awkward_dir, "feed_events")
    job = rig.replay(FeedWarehouse, "feed_events", rows)
    assert_same_rows(job.lake().collect(), {tuple(row.values()) for row in rows})
    accepted_ids, rejected_ids = (
        [row.event_id for row in df.collect()]
        for df in (job.result(), job.quarantine())
    )
    assert accepted_ids and sorted(accepted_ids + rejected_ids) == sorted(
        {row["event_id"] for row in rows}
    )
    assert any(rig.folder.glob("job/lake/*/feed=roofs/*.parquet"))
