"""The weather record schema shared by all sources, and its value thresholds."""

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# An observation for one location and timestamp. Times are in UTC, temperatures in Celsius and coordinates in degrees.
RECORD_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampNTZType()),
        StructField("temp", DoubleType()),
        StructField("temp_max", DoubleType()),
        StructField("temp_min", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("city", StringType()),
    ]
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.fieldNames())
TEMPERATURE_FIELDS = ("temp", "temp_max", "temp_min")

# Weather lookup modes. A record's source identifies the mode that produced it.
BY_CITY = "by_city"
BY_LOCATION = "by_location"
SOURCES = (BY_CITY, BY_LOCATION)

# Air temperatures outside this range have never been measured on Earth.
MIN_PLAUSIBLE_TEMP = -90.0
MAX_PLAUSIBLE_TEMP = 60.0

# Readings at or below this temperature are classified as frost.
FREEZING_POINT = 0.0
