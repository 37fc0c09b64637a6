"""Builders for small test input tables. Omitted fields default to null or a typical value."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from isotherm.sources.inputs import INPUT_SCHEMAS

# Dummy key for tests.
ACCESS_KEY = "not/a real key"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str, **offset: float) -> datetime.datetime:
    """A time, optionally moved: ``at("2023-01-10 08:00", hours=2)``."""
    return datetime.datetime.fromisoformat(text) + datetime.timedelta(**offset)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark: SparkSession, name_or_schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame using the named input table's schema or a DDL schema string."""
    schema = INPUT_SCHEMAS.get(name_or_schema, name_or_schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_plausible_rows(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "observations")
        if None not in (row["city"], row["timestamp"], row["temp"])
        and -90 <= row["temp"] <= 60
    ]


def observation(
    city="Alba", timestamp=at("2023-01-10 08:00"), temp=10.0, **others
) -> dict:
    defaults = {
        "temp_max": temp,
        "temp_min": temp,
        "latitude": 10.5,
        "longitude": 20.25,
        "source": "by_city",
    }
    return {
        "city": city,
        "timestamp": timestamp,
        "temp": temp,
        "landed_at": timestamp or at("2023-01-10"),
        **defaults,
        **others,
    }


def place(
    place_id: int, place_name="Alba", latitude=10.5, longitude=20.25, **others
) -> dict:
    return {
        "place_id": place_id,
        "place_name": place_name,
        "latitude": latitude,
        "longitude": longitude,
        **others,
    }


def lookup(request_id: int, city_text="Alba", **others) -> dict:
    defaults = {"run_id": 1, "requested_at": at("2023-01-10 08:00"), "choice": "1"}
    return {"request_id": request_id, "city_text": city_text, **defaults, **others}


def reply_body(name="Alba", temp=2.0, **others) -> str:
    main = {"temp": temp, "temp_max": 5.0, "temp_min": -1.0}
    return json.dumps(
        {
            "dt": 1673337600,
            "name": name,
            "coord": {"lat": 10.5, "lon": 20.25},
            "main": main,
            **others,
        }
    )


def reply(request_id: int, attempt=1, http_status=200, **others) -> dict:
    defaults = {
        "received_at": at("2023-01-10 08:00"),
        "body": reply_body() if http_status == 200 else None,
    }
    return {
        "request_id": request_id,
        "attempt": attempt,
        "http_status": http_status,
        **defaults,
        **others,
    }


def record_json(**overrides) -> str:
    defaults = {
        "timestamp": "2023-01-10 08:00:00",
        "temp": 2.0,
        "temp_max": 5.0,
        "temp_min": -1.0,
    }
    return json.dumps(
        {**defaults, "latitude": 10.5, "longitude": 20.25, "city": "Alba", **overrides}
    )
