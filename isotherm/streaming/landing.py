"""Incremental ingestion of landing files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from isotherm.sources.landing import records_in, unreadable_in, without_record_text
from isotherm.streaming.job import StreamJob
from isotherm.workspace import persisted


class LandingLoad(StreamJob):
    """Appends the records of each new landing file to a table and quarantines malformed lines."""

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        """Start ingesting a landing zone's ``line_stream()``."""
        return [self._sink("landing", without_record_text(lines), self._write)]

    def result(self) -> DataFrame:
        """Return every record loaded so far, with its ``file_name`` and ``source``."""
        return self._log("records").read()

    def unreadable(self) -> DataFrame:
        """Return the non-blank lines that could not be parsed as records."""
        return self._log("unreadable").read()

    def _write(self, lines: DataFrame, batch_id: int) -> None:
        with persisted(lines):
            self._log("records").append(
                records_in(lines, "file_name", "source"), batch_id
            )
            self._log("unreadable").append(unreadable_in(lines), batch_id)
