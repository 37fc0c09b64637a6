"""Tests for landing zone reads and writes. The malformed lines and files are synthetic."""

import json
import random
import re
from pathlib import Path

import pytest

from isotherm.operators.landing_checks import check_schema_declarations
from isotherm.records import RECORD_FIELDS
from isotherm.sources import files
from tests.builders import at, make_df

RECORD = (at("2023-01-10 08:00"), 2.0, 5.0, -1.0, 10.5, 20.25, "Alba")
NULL_RECORD = (None,) * 7


def _make_lines(spark, texts):
    return make_df(
        spark,
        "landing_lines",
        [{"line_no": i, "line_text": text} for i, text in enumerate(texts)],
    )


def _make_records(spark, *rows):
    return make_df(spark, "observations", list(rows)).select("source", *RECORD_FIELDS)


def _reference_parse(text: str) -> tuple:
    """Parse a line with Python's JSON parser and return its kind followed by the record fields."""
    try:
        fields = json.loads(text.rstrip(" ").removesuffix(","), parse_int=float)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "unreadable", *NULL_RECORD
    timestamp, *numbers, city = map(fields.get, RECORD_FIELDS)
    try:
        timestamp = at(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", timestamp)[0])
    except (TypeError, ValueError):
        timestamp = None
    numbers = [number if isinstance(number, float) else None for number in numbers]
    return "record", timestamp, *numbers, city if isinstance(city, str) else None


def test_declared_integer_fields_require_integer_literals(spark):
    values = [
        "1",
        "-2147483648",
        "2147483648",
        "1.0",
        "1e0",
        '"1"',
        "null",
        '"x", "n": 5',
    ]
    declarations = make_df(
        spark,
        "declared_schemas",
        [{"schema_name": "s", "declaration": "n IntegerType()"}],
    )
    counts = check_schema_declarations(
        declarations, _make_lines(spark, [f'{{"n": {value}}}' for value in values])
    ).first()
    assert (counts.absent, counts.fitting, counts.misfitting) == (1, 3, 4)
