"""Queries that validate, cast, write and compact landing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isotherm.functions.clock import timestamp_literal
from isotherm.operators import landing_checks
from isotherm.plans import lake, screening
from isotherm.queries.shared_sql import (
    LANDED_RECORDS_SQL,
    PARSED_LINES_SQL,
    RECORD_SQL,
    time_sql,
)
from isotherm.records import RECORD_FIELDS
from isotherm.sources.csv_export import CsvExport
from isotherm.sources.declarations import conform, declared_schema
from isotherm.sources.inputs import load
from isotherm.sources.landing import LandingZone, parse_lines, records_in
from isotherm.workspace import new_scratch_path

# A schema declaration that covers all five supported types and includes one field missing from observations.
COARSE_DECLARATION = (
    "city StringType(),timestamp TimestampType(),temp FloatType(),latitude IntegerType(),"
    "longitude IntegerType(),landed_at DateType(),humidity IntegerType()"
)


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "landing_lines")


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(_load_lines(spark, data_dir))


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records parsed from landing lines, with their file names and line numbers."""
    return records_in(_load_parsed_lines(spark, data_dir), "file_name", "line_no")


SCAN_JSON_LINES_SQL = (
    f"SELECT file_name, line_no, {RECORD_SQL} FROM {LANDED_RECORDS_SQL}"
)


def landing_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, blank lines and malformed lines in each landing file."""
    return landing_checks.count_lines_per_file(_load_parsed_lines(spark, data_dir))


LANDING_ROW_COUNT_SQL = f"""
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (line_kind = 'blank') AS blank_lines,
           count(*) FILTER (line_kind = 'record') AS records,
           count(*) FILTER (line_kind = 'unreadable') AS unreadable_lines,
           min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
    FROM {PARSED_LINES_SQL} GROUP BY file_name
"""


def load_declared_schema(
    spark: SparkSession, data_dir: str, declaration: str = COARSE_DECLARATION
) -> DataFrame:
    """Load observations and conform their columns and types to the declared schema."""
    schema = declared_schema(declaration)
    return conform(load(spark, data_dir, "observations"), schema)


LOAD_DECLARED_SCHEMA_SQL = """
    SELECT city, timestamp, temp::FLOAT AS temp, try_cast(trunc(latitude) AS INT) AS latitude,
           try_cast(trunc(longitude) AS INT) AS longitude, landed_at::DATE AS landed_at, NULL::INT AS humidity
    FROM observations
"""


def check_declared_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, valid and mistyped values in the landing records for each field of each declared schema."""
    declarations = load(spark, data_dir, "declared_schemas")
    return landing_checks.check_schema_declarations(
        declarations, _load_lines(spark, data_dir)
    )


CHECK_DECLARED_SCHEMAS_SQL = rf"""
    WITH valid AS (
        SELECT schema_name, string_split(declaration, ',') AS pairs FROM declared_schemas
        WHERE regexp_full_match(declaration || ',', '([^ ,]+ (String|Integer|Float|Date|Timestamp)Type\(\),)+')
    ), fields AS (
        SELECT schema_name, generate_subscripts(pairs, 1)::INT AS field_no, unnest(pairs) AS pair FROM valid
    ), seen AS (
        SELECT schema_name, field_no, split_part(pair, ' ', 1) AS field_name, line_no IS NOT NULL AS counted,
               coalesce(json_type(document, '$."' || field_name || '"'), 'NULL') AS kind,
               document ->> ('$."' || field_name || '"') AS content,
               CASE split_part(pair, ' ', 2)
                   WHEN 'StringType()' THEN kind = 'VARCHAR'
                   WHEN 'IntegerType()' THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(content AS INT) IS NOT NULL
                   WHEN 'FloatType()' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   WHEN 'DateType()' THEN {time_sql("content || ' 00:00:00'")} IS NOT NULL
                   ELSE {time_sql("content")} IS NOT NULL END AS fits
        FROM fields LEFT JOIN {LANDED_RECORDS_SQL} ON true
    )
    SELECT schema_name, field_no, field_name, count(*) FILTER (counted AND kind = 'NULL') AS absent,
           count(*) FILTER (fits) AS fitting, count(*) FILTER (kind <> 'NULL' AND NOT fits) AS misfitting
    FROM seen GROUP BY ALL
    UNION ALL BY NAME SELECT schema_name, 0 AS field_no FROM declared_schemas ANTI JOIN valid USING (schema_name)
"""


def quarantine_landing_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid landing lines to a typed table, and return those quarantined as malformed or mistyped."""
    lines = _load_lines(spark, data_dir)
    return screening.screen_landing_lines(
        lines, output_dir or new_scratch_path(spark, "lines")
    ).quarantine.drop("source")


_BAD_FIELDS_SQL = ", ".join(
    f"CASE WHEN {name} IS NULL AND json_type(document, '$.{name}') <> 'NULL' THEN '{name}' END"
    for name in RECORD_FIELDS
)

QUARANTINE_LANDING_LINES_SQL = f"""
    SELECT file_name, line_no, if(line_kind = 'record', 'mistyped', line_kind) AS reason,
           nullif(concat_ws(',', {_BAD_FIELDS_SQL}), '') AS bad_fields, line_text
    FROM {PARSED_LINES_SQL} WHERE line_kind = 'unreadable' OR bad_fields IS NOT NULL
"""


def compact_landing_to_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the landing records into a deduplicated table partitioned by month, and return it."""
    return lake.compact_to_lake(
        _load_parsed_lines(spark, data_dir),
        output_dir or new_scratch_path(spark, "lake"),
    )


COMPACT_LANDING_TO_LAKE_SQL = f"""
    SELECT {RECORD_SQL}, date_trunc('month', timestamp)::DATE AS month_start,
           count(*) AS copies, count(DISTINCT file_name) AS files
    FROM {LANDED_RECORDS_SQL} GROUP BY ALL
"""


def sink_landing_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_at: str = "2024-01-01",
) -> DataFrame:
    """Append the observations to a landing zone in two batches, and return the zone's records."""
    landing_zone = LandingZone(spark, output_dir or new_scratch_path(spark, "landing"))
    observations = load(spark, data_dir, "observations")
    is_before_split = col("landed_at") < timestamp_literal(split_at)
    for batch_filter in (is_before_split, ~is_before_split):
        landing_zone.append(
            observations.filter(batch_filter).select("source", *RECORD_FIELDS)
        )
    return landing_zone.records()


SINK_LANDING_JSON_SQL = f"""
    SELECT * REPLACE (date_trunc('second', timestamp) AS timestamp) FROM (SELECT source, {RECORD_SQL} FROM observations)
"""


def export_csv_per_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the observations to one CSV directory per source, and read them back."""
    export = CsvExport(spark, output_dir or new_scratch_path(spark, "export"))
    export.replace(load(spark, data_dir, "observations"))
    return export.read()


EXPORT_CSV_PER_SOURCE_SQL = f"SELECT source, {RECORD_SQL} FROM observations"
