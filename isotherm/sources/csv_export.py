"""Lossless CSV export that preserves numeric precision, whitespace, line breaks and nulls."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from isotherm.records import RECORD_FIELDS, RECORD_SCHEMA
from isotherm.sources.tables import VersionedFolder

# Embedded quotes are escaped by doubling. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so limit the file size.
_RECORDS_PER_FILE = 2_000_000


class CsvExport(VersionedFolder):
    """An export of observations as CSV files with headers, partitioned into ``source=<mode>`` directories."""

    def replace(self, observations_df: DataFrame) -> str:
        """Publish a new export that supersedes any previous one and return its directory."""
        writer = (
            observations_df.select("source", *RECORD_FIELDS)
            .write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
            .partitionBy("source")
        )
        return self.publish(writer.csv).folder

    def read(self) -> DataFrame:
        """Read the current export using the record schema."""
        # Spark reads "" as null unless nullValue is set to a different string.
        null_sentinel = uuid.uuid4().hex
        return (
            self.spark.read.schema(
                StructType([*RECORD_SCHEMA, StructField("source", StringType())])
            )
            .options(
                **_CSV_OPTIONS,
                multiLine="true",
                nullValue=null_sentinel,
                mode="FAILFAST",
            )
            .csv(self.require().folder)
            .select("source", *RECORD_FIELDS)
        )
