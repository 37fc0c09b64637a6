"""DuckDB SQL fragments shared across queries."""

RECORD_SQL = "timestamp, temp, temp_max, temp_min, latitude, longitude, city"

AS_READING_SQL = (
    "city AS location, timestamp AS date_time, temp AS temperature, "
    "temp_max AS max_temperature, temp_min AS min_temperature"
)

SUMMARY_SQL = """
    avg(temp) AS average_temperature,
    min(temp) AS minimum_temperature,
    first(city ORDER BY temp_min, city NULLS LAST) FILTER (temp_min IS NOT NULL) AS loc_min_temperature,
    first(city ORDER BY temp_max DESC, city NULLS LAST) FILTER (temp_max IS NOT NULL) AS loc_max_temperature
"""

PLAUSIBLE_SQL = "(FROM observations WHERE city IS NOT NULL AND timestamp IS NOT NULL AND temp BETWEEN -90 AND 60)"

CITY_DAYS_SQL = f"""(
    SELECT city, timestamp::DATE AS day, count(*) AS readings,
           avg(temp) AS mean_temp, min(temp) AS low_temp, max(temp) AS high_temp
    FROM {PLAUSIBLE_SQL} GROUP BY ALL
)"""

REVISED_SERIES_SQL = f"""(
    SELECT city, timestamp, first(temp ORDER BY landed_at DESC, temp DESC) AS temp FROM {PLAUSIBLE_SQL} GROUP BY ALL
)"""

PLACE_OF_CITY_SQL = """(
    SELECT place_name AS city, * FROM places QUALIFY row_number() OVER (PARTITION BY place_name ORDER BY place_id) = 1
)"""


def distance_sql(left_alias: str, right_alias: str) -> str:
    """Build SQL for the haversine distance in kilometres between the rows of two table aliases."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({right_alias}.latitude - {left_alias}.latitude) / 2), 2)
        + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
          * pow(sin(radians({right_alias}.longitude - {left_alias}.longitude) / 2), 2))))"""


def time_sql(string_expr: str) -> str:
    """Build SQL that strictly parses a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({string_expr}, '{pattern}') THEN try_cast({string_expr} AS TIMESTAMP) END"


def json_text_sql(json_expr: str, path: str) -> str:
    """Build SQL that extracts a JSON string field, returning null for other types."""
    return f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN {json_expr} ->> '$.{path}' END"


def json_number_sql(json_expr: str, path: str) -> str:
    """Build SQL that extracts a numeric JSON field as a double, returning null for other types."""
    is_number = f"json_type({json_expr}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"CASE WHEN {is_number} THEN try_cast({json_expr} ->> '$.{path}' AS DOUBLE) END"
    )


def json_record_sql(json_expr: str) -> str:
    """Build a select list that extracts the seven record fields from a JSON object."""
    numeric_fields = ("temp", "temp_max", "temp_min", "latitude", "longitude")
    return ", ".join(
        [
            f"{time_sql(json_text_sql(json_expr, 'timestamp'))} AS timestamp",
            *[
                f"{json_number_sql(json_expr, name)} AS {name}"
                for name in numeric_fields
            ],
            f"{json_text_sql(json_expr, 'city')} AS city",
        ]
    )


PARSED_LINES_SQL = rf"""(
    SELECT *, {json_record_sql("document")},
           CASE WHEN json_type(document) = 'OBJECT' THEN 'record'
                WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
                ELSE 'unreadable' END AS line_kind
    FROM (SELECT *, try_cast(regexp_replace(line_text, ',\s*$', '') AS JSON) AS document FROM landing_lines)
)"""

LANDED_RECORDS_SQL = f"(FROM {PARSED_LINES_SQL} WHERE line_kind = 'record')"

FLAT_REPLIES_SQL = f"""(
    SELECT request_id, attempt, http_status,
           CASE WHEN json_type(document, '$.dt') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp(try_cast(document ->> '$.dt' AS BIGINT) * 1000000) END AS timestamp,
           {json_number_sql("document", "main.temp")} AS temp,
           {json_number_sql("document", "main.temp_max")} AS temp_max,
           {json_number_sql("document", "main.temp_min")} AS temp_min,
           {json_number_sql("document", "coord.lat")} AS latitude,
           {json_number_sql("document", "coord.lon")} AS longitude,
           {json_text_sql("document", "name")} AS city
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS document FROM api_responses)
)"""
