"""Outputs are complete and free of duplicates when tasks fail mid-write and are retried."""

import pytest
from pyspark import TaskContext

from isotherm.operators.readings import as_readings
from isotherm.records import RECORD_FIELDS
from isotherm.sources.csv_export import CsvExport
from isotherm.sources.inputs import load
from isotherm.sources.tables import overwrite_table
from tests.sql_comparison import assert_same_rows


@pytest.fixture
def records(spark, data_root):
    return load(spark, f"{data_root}/sf0.001", "observations").select(
        "source", *RECORD_FIELDS
    )


def _inject_task_failures(df):
    """Return the same data, with each task failing its first attempt after emitting all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.repartition(3, "city").mapInArrow(fail_first_attempt, df.schema)


def test_table_overwrite_tolerates_task_retries(records, folder):
    assert_same_rows(
        overwrite_table(_inject_task_failures(records), folder, ["source"]).collect(),
        records.collect(),
    )


def test_csv_export_tolerates_task_retries(spark, records, folder):
    export = CsvExport(spark, folder)
    export.replace(_inject_task_failures(records))
    assert_same_rows(export.read().collect(), records.collect())
