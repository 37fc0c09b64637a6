"""Check that records round-trip losslessly through CSV, the landing zone or a database."""

import random

import pytest

from isotherm.records import RECORD_FIELDS, SOURCES
from isotherm.sources.csv_export import CsvExport
from tests.builders import at, make_df, observation
from tests.sql_comparison import assert_same_rows, to_tuples

CHARACTERS = "a ,\"'\\#\t\r\n\x00\x1a\x7f\x85\u2028\ufeff\uffff\U0001f326"
TIMES = [
    "0001-01-02 00:00:00",
    "1500-06-01 12:00:00",
    "1969-12-31 23:59:59",
    "2023-03-12 02:30:00",
    "9999-12-30 23:59:59",
]


@pytest.fixture(scope="module")
def records(spark):
    """Build synthetic records with special characters in names, edge-case timestamps and full-precision floats."""
    rng = random.Random(13)
    rows = [
        observation(
            "".join(rng.choices(CHARACTERS, k=rng.randint(0, 4))),
            at(rng.choice(TIMES)),
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300),
            source=rng.choice(SOURCES),
        )
        for _ in range(5000)
    ]
    return make_df(spark, "observations", [*rows, observation("x" * 100_000)]).select(
        "source", *RECORD_FIELDS
    )


def _assert_round_trip(actual_df, expected_df):
    assert_same_rows(
        to_tuples(actual_df.toArrow()), to_tuples(expected_df.toArrow()), tolerance=0
    )


def test_csv_round_trip(spark, records, folder):
    export = CsvExport(spark, folder)
    export.replace(records)
    _assert_round_trip(export.read(), records)
