"""Edge-case input tables with ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately corrupted lines and replies.
"""

import csv
import datetime
import io
import json
import random
from xml.sax.saxutils import escape

from isotherm.records import RECORD_FIELDS, SOURCES
from tests.builders import at, lookup, observation, place, reply, reply_body

NAMES = [
    "Alba",
    "alba",
    " Alba ",
    "Alba\u00a0",
    "Brin",
    "Cova",
    "D\u00fan & Co",
    "Du\u0301n & Co",
    'Camp "E", Old Town',
    "two\nlines",
    "two\r\nlines\r",
    "back\\slash\\",
    "\\N",
    "null",
    "#1",
    "ＡＢ",
    "🌦 Town",
    "",
    " ",
    '"',
    "long " * 400,
]
POSITIONS = [
    (10.5, 20.25),
    (10.504, 20.253),
    (10.61, 20.27),
    (10.43, 20.19),
    (-15.0, 179.998),
    (-15.003, -179.997),
    (-15.11, 180.0),
    (-14.93, -180.0),
    (90.0, 0.0),
    (89.95, 170.0),
    (89.93, -15.0),
    (-90.0, 5.0),
    (0.0, 0.0),
    (-0.001, -5.0),
]
TEMPERATURES = [
    -999.0,
    -90.01,
    -90.0,
    -7.5,
    -0.0,
    0.0,
    0.01,
    10.0,
    24.99,
    25.0,
    25.01,
    29.99,
    30.0,
    31.5,
    60.0,
    291.4,
]

# Near DST transitions, month and year boundaries, and a leap day.
ANCHOR_TIMES = [
    "2023-03-12 02:00",
    "2023-03-26 00:00",
    "2023-11-05 00:00",
    "2024-01-01",
    "2024-02-29",
    "2024-07-01",
]
DELAYS = [
    0,
    0,
    0,
    600,
    600,
    1200.5,
    86_399.999999,
    86_400,
    86_400.000001,
    86_401,
    4_000_000,
    -0.5,
    -7200,
]
MISTYPED_VALUES = [
    "12.5",
    "NaN",
    "",
    True,
    [1],
    {"value": 1},
    7,
    1.5,
    "2023-02-30 10:00:00",
    "2023-01-10T08:00:00",
    "2023-01-10",
]


def generate(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    lookups = _generate_lookups(rng)
    return {
        "observations": observations,
        "archive_readings": _generate_archive(rng, observations),
        "places": _generate_places(rng),
        "lookup_requests": lookups,
        "api_responses": _generate_replies(rng, lookups),
        "landing_lines": _generate_lines(rng),
        "landing_documents": _generate_documents(rng),
        "feed_events": _generate_events(rng),
        "declared_schemas": _generate_declarations(),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _random_time(rng: random.Random) -> datetime.datetime:
    return at(
        rng.choice(ANCHOR_TIMES),
        hours=6 * rng.randint(-14, 14),
        seconds=rng.choice([0, 0, 0, 0, 1800, -0.000001, 0.25]),
    )


def _random_name(rng: random.Random) -> str:
    return "Alba" if rng.random() < 0.33 else rng.choice(NAMES)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_observation(rng: random.Random) -> dict:
    timestamp, (latitude, longitude) = _random_time(rng), rng.choice(
        [*POSITIONS, (95.0, 10.0), (10.0, -3e10)]
    )
    return observation(
        _maybe_null(rng, _random_name(rng)),
        _maybe_null(
            rng,
            rng.choice(
                [timestamp] * 40 + [at("1970-01-01"), at("1969-12-31 23:59:59.5")]
            ),
        ),
        _maybe_null(rng, rng.choice(TEMPERATURES)),
        temp_max=_maybe_null(rng, rng.choice(TEMPERATURES)),
        temp_min=_maybe_null(rng, rng.choice(TEMPERATURES)),
        latitude=_maybe_null(rng, latitude),
        longitude=_maybe_null(rng, longitude),
        source=rng.choice(SOURCES),
        landed_at=timestamp + datetime.timedelta(seconds=rng.choice(DELAYS)),
    )


def _generate_observations(rng: random.Random) -> list[dict]:
    random_rows = [_random_observation(rng) for _ in range(2500)]
    stuck_sensor_rows = [
        observation(
            city, at("2023-01-01", hours=step_hours * i), float(i // run_length % 2)
        )
        for city, step_hours, run_length in [
            ("Five", 130, 5),
            ("Six", 130, 6),
            ("Seven", 7, 7),
            ("Rare", 900, 6),
            ("Two days", 48, 1),
        ]
        for i in range(14 if city == "Rare" else 90)
    ]
    null_row = observation(None, None, None, latitude=None, longitude=None)
    precision_row = observation(
        "Cova", temp=0.1 + 0.2, latitude=5e-324, longitude=1.7976931348623157e308
    )
    return _with_duplicates(
        rng, [*random_rows, *stuck_sensor_rows, null_row, null_row, precision_row]
    )


def _generate_archive(rng: random.Random, observations: list[dict]) -> list[dict]:
    rows_by_key = {
        (row["city"], row["timestamp"]): row
        for row in observations[:300]
        if row["city"] is not None and row["timestamp"]
    }
    rows_by_key["Gone", at("2022-03-13 02:30:00.000001")] = observation()
    return [
        {
            "location": city,
            "date_time": timestamp,
            "temperature": _maybe_null(rng, row["temp"]),
            "max_temperature": row["temp_max"],
            "min_temperature": row["temp_min"],
            "landed_at": row["landed_at"]
            + datetime.timedelta(days=rng.choice([-1, 0, 0, 90])),
        }
        for (city, timestamp), row in rows_by_key.items()
    ]


def _generate_places(rng: random.Random) -> list[dict]:
    time_zones = [
        "Europe/Rome",
        "Asia/Kathmandu",
        "America/New_York",
        "Africa/Monrovia",
        "Pacific/Kiritimati",
        "HST",
        "unknown",
        "+02:00",
        "",
    ]
    names = [*NAMES[:-6], "Alba", "Brin", *[f"Silent {i}" for i in range(12)]]
    return [
        place(
            place_id,
            name,
            *rng.choice(POSITIONS),
            country=_maybe_null(rng, rng.choice(["North", "South", ""])),
            elevation=_maybe_null(rng, rng.randint(-20, 2000)),
            time_zone=_maybe_null(rng, rng.choice(time_zones)),
        )
        for place_id, name in zip(rng.sample(range(-5, 100), len(names)), names)
    ]


def _generate_lookups(rng: random.Random) -> list[dict]:
    coordinate_inputs = [
        (str(latitude), str(longitude)) for latitude, longitude in POSITIONS
    ]
    coordinate_inputs += [
        (" +10.55 ", "020.2"),
        ("10,5", "20"),
        ("1e1", "2"),
        ("10.", ".5"),
        ("NaN", "1"),
        ("90.01", "0"),
        ("1\n", "2"),
        ("", ""),
    ]
    rows = []
    for request_id in rng.sample(range(-50, 5000), 700):
        lat_text, lon_text = rng.choice(coordinate_inputs)
        burst_time = at(
            rng.choice(ANCHOR_TIMES[:2]),
            seconds=rng.choice([150, 200, 600]) * rng.randint(-20, 20),
        )
        rows.append(
            lookup(
                request_id,
                _maybe_null(
                    rng,
                    rng.choice(
                        [
                            _random_name(rng),
                            _random_name(rng),
                            "ALBA",
                            "Brni",
                            "a~b*c+d%20",
                        ]
                    ),
                ),
                run_id=rng.randint(1, 9),
                requested_at=rng.choice([_random_time(rng), burst_time]),
                choice=rng.choice(["1"] * 8 + ["2"] * 5 + [" 1", "", None]),
                lat_text=_maybe_null(rng, lat_text),
                lon_text=_maybe_null(rng, lon_text),
            )
        )
    return rows


def _generate_replies(rng: random.Random, lookups: list[dict]) -> list[dict]:
    def random_body() -> str | None:
        epoch_seconds = int((_random_time(rng) - at("1970-01-01")).total_seconds())
        valid = reply_body(
            _random_name(rng),
            rng.choice(TEMPERATURES),
            dt=rng.choice([epoch_seconds] * 9 + [-1]),
        )
        mistyped = reply_body(
            **{
                rng.choice(["dt", "name", "temp", "coord", "main"]): rng.choice(
                    [*MISTYPED_VALUES, None]
                )
            }
        )
        nested = reply_body(
            **{
                "a.b": 1,
                "a": {"b": 2, "": {"deep": {"er": [{"unseen": 1}]}}},
                "Name": None,
            }
        )
        malformed = [
            valid[:-9],
            valid + " trailing",
            valid + ",",
            f"[{valid}]",
            "<html></html>",
            "",
            "null",
            None,
        ]
        return rng.choice(
            [valid] * 6
            + [
                mistyped,
                mistyped,
                nested,
                json.dumps(json.loads(valid), indent=2),
                rng.choice(malformed),
            ]
        )

    rows = [
        reply(
            row["request_id"],
            attempt,
            rng.choice(
                [200] * 7 + [304, 399, 400, 404, 429, 499, 500, 503, None, None]
            ),
            received_at=row["requested_at"]
            + datetime.timedelta(
                seconds=rng.choice([0, 0.2, 300, 600, 600.000001, 7200, -1])
            ),
            error_kind=rng.choice([None, "timeout", "connection"]),
            latency_ms=_maybe_null(rng, rng.randint(1, 30_000)),
            body=random_body(),
        )
        for row in lookups
        for attempt in rng.choice(
            [[], [1], [1], [1, 2], [1, 2, 3], [2], [1, 3], [1, 2, 3, 4]]
        )
    ]
    return _with_duplicates(rng, rows)


def _random_record(rng: random.Random) -> dict:
    row = _random_observation(rng)
    record = {
        name: row[name] for name in rng.sample(RECORD_FIELDS, rng.choice([7] * 9 + [5]))
    }
    if record.get("timestamp"):
        record["timestamp"] = f"{record['timestamp']:%Y-%m-%d %H:%M:%S}"
    for name in rng.sample(
        [*RECORD_FIELDS, "City", "extra"], rng.choice([0, 0, 0, 1, 2])
    ):
        record[name] = rng.choice(MISTYPED_VALUES)
    return record


def _generate_lines(rng: random.Random) -> list[dict]:
    def random_line() -> str:
        text = json.dumps(_random_record(rng), ensure_ascii=rng.random() < 0.5)
        malformed = [
            text[:-1],
            text[:30],
            text + ",,",
            text + "]",
            text + text,
            f"{text},{text},",
            f"[{text}]",
            text + ", x",
        ]
        junk = [
            "",
            "  ",
            "\t",
            ",",
            "{}",
            "{},",
            "null,",
            "42",
            '"text"',
            "[",
            "{'temp': 1},",
        ]
        return rng.choice(
            [f"{text},"] * 6
            + [text, f"  {text} , ", rng.choice(malformed), rng.choice(junk)]
        )

    source_by_file = {
        "a.json": "by_city",
        "b by_location.json": "by_city",
        "c+1%20é.json": "by_location",
        "d.json": "by_location",
    }
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "source": source,
            "line_text": random_line(),
        }
        for file_name, source in source_by_file.items()
        for line_no in range(1, 200)
    ]


def _generate_documents(rng: random.Random) -> list[dict]:
    arrays = [
        json.dumps([_random_record(rng) for _ in range(rng.randint(0, 9))], indent=2)
        for _ in range(20)
    ]
    record = json.dumps(_random_record(rng), indent=1)
    malformed = [
        record[:-2],
        f"{record},{record}",
        f"[{record}, 3]",
        f"[{record}, null]",
        f"[[{record}]]",
        f"[{record}] x",
        f"[{record}",
        "null",
        "3",
    ]
    texts = [
        *arrays,
        record,
        f"\r\n\t[{record},\r\n{record}]\n",
        "[{}]",
        "[]\n",
        "",
        " \n",
        *malformed,
    ]
    return [
        {"file_name": f"export {i}.json", "file_text": text}
        for i, text in enumerate(texts)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    def to_csv(record: dict) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([record.get(name) for name in RECORD_FIELDS])
        return buffer.getvalue().removesuffix("\r\n")

    def to_xml(record: dict) -> str:
        escaped_fields = {
            name: escape(str(record[name]).replace("\r", ""))
            for name in RECORD_FIELDS
            if record.get(name) is not None
        }
        return (
            "<obs>"
            + "".join(
                f"<{name}>{text}</{name}>" for name, text in escaped_fields.items()
            )
            + "</obs>"
        )

    rows = []
    for event_id in range(500):
        payload_format, serialize = rng.choice(
            [("json", json.dumps), ("csv", to_csv), ("xml", to_xml)]
        )
        payload = serialize(_random_record(rng))
        rows.append(
            {
                "event_id": event_id,
                "feed": rng.choice(["roofs", "a/b=c", "007", ""]),
                "published_at": _random_time(rng),
                "payload_format": rng.choice(
                    [payload_format] * 12 + ["text", "JSON", None]
                ),
                "payload": rng.choice(
                    [payload] * 10
                    + [
                        payload[:-1],
                        payload[:25],
                        payload + ",x",
                        payload * 2,
                        "ping",
                        None,
                    ]
                ),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_declarations() -> list[dict]:
    declarations = [
        "city StringType(),timestamp TimestampType(),temp FloatType()",
        "temp IntegerType(),temp StringType(),timestamp DateType()",
        "City StringType(),extra IntegerType(),a.b FloatType()",
        "city StringType(),",
        "city  StringType()",
        "city StringType()\n",
        "temp DoubleType()",
        " StringType()",
        "",
        None,
    ]
    return [
        {"schema_name": f"schema {i}", "declaration": text}
        for i, text in enumerate(declarations)
    ]
