"""Compaction of landing files into a table that is efficient to query."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from isotherm.functions.clock import month_start
from isotherm.records import RECORD_FIELDS
from isotherm.sources.landing import records_in
from isotherm.sources.tables import repartition_for_write, overwrite_table


def compact_to_lake(parsed_lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the lake table with deduplicated records, partitioned by month, and return the stored table.

    ``copies`` counts a record's occurrences, and ``files`` counts the distinct landing files that contain it.
    """
    deduplicated = (
        records_in(parsed_lines, "file_name")
        .groupBy(*RECORD_FIELDS, month_start("timestamp").alias("month_start"))
        .agg(count("*").alias("copies"), count_distinct("file_name").alias("files"))
    )
    return overwrite_table(
        repartition_for_write(deduplicated, "month_start"), path, ["month_start"]
    )
