"""Tests that run the configured jobs through the CLI."""

import dataclasses
import datetime
import os
from pathlib import Path

import pytest

from isotherm import cli
from isotherm.sources.tables import Table
from isotherm.streaming.weather_events import FrostEpisodes
from tests.builders import (
    at,
    make_df,
    observation,
    write_tables,
)

MINIMAL_CONFIG = (
    "[job]\nwork_folder = w\n[database]\nurl = u\ndriver = d\n[landing]\nfolder = l\n"
)


def test_stream_finish_flushes_open_episode(spark, folder):
    make_df(spark, "observations", [observation(temp=-2.0)]).write.parquet(
        f"{folder}/inbox"
    )
    cli.main(
        [
            "stream",
            "frost-episodes",
            "--input",
            f"{folder}/inbox",
            "--output",
            f"{folder}/stream",
            "--finish",
        ]
    )
    assert FrostEpisodes(spark, f"{folder}/stream").result().select(
        "city", "low_temp"
    ).collect() == [("Alba", -2.0)]


def test_cli_lists_queries_and_writes_query_results(spark, tmp_path, capsys):
    cli.main(["list"])
    assert "daily_summary: The average" in capsys.readouterr().out
    data_dir = write_tables(tmp_path, observations=[observation()])
    cli.main(
        ["query", "daily_summary", "--data", data_dir, "--output", f"{tmp_path}/result"]
    )
    assert Table(spark, f"{tmp_path}/result").read().collect() == [
        (datetime.date(2023, 1, 10), 10.0, 10.0, "Alba", "Alba")
    ]
