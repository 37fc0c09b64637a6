"""Data quality checks on raw landing file lines, run before or alongside a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    forall,
    inline,
    left,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    nullif,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from isotherm.functions.clock import parse_date, parse_timestamp
from isotherm.functions.columns import (
    any_of,
    with_pushdown_barrier,
    concat_matching_names,
    bind_once,
)
from isotherm.functions.strict_json import parse_strict_json
from isotherm.sources.declarations import PAIR_PATTERN

# Matches a JSON string and captures everything after its opening quote.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'


def count_lines_per_file(parsed_lines: DataFrame) -> DataFrame:
    """Return line counts by kind and the record timestamp range for each file."""
    line_kind = col("line_kind")
    return parsed_lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        count_if(line_kind == "blank").alias("blank_lines"),
        count_if(line_kind == "record").alias("records"),
        count_if(line_kind == "unreadable").alias("unreadable_lines"),
        F.min("record.timestamp").alias("first_timestamp"),
        F.max("record.timestamp").alias("last_timestamp"),
    )


def classify_lines(parsed_lines: DataFrame) -> DataFrame:
    """Add ``bad_fields`` and a ``verdict`` of ``sound``, ``mistyped``, ``unreadable`` or ``blank``.

    ``bad_fields`` lists fields whose value does not match the declared type. Only records with a null
    field are reparsed, to distinguish type mismatches from missing values.
    """
    field_names = parsed_lines.schema["record"].dataType.fieldNames()
    record = col("record")
    is_record = col("line_kind") == "record"
    string_schema = StructType(
        [StructField(name, StringType()) for name in field_names]
    )
    bad_fields = bind_once(
        parse_strict_json(col("line_text"), string_schema, trailing_comma=True),
        lambda raw: concat_matching_names(
            {
                name: record[name].isNull() & raw[name].isNotNull()
                for name in field_names
            }
        ),
    )
    needs_reparse = is_record & any_of(record[name].isNull() for name in field_names)
    status = (
        when(~is_record, col("line_kind"))
        .when(col("bad_fields").isNull(), "sound")
        .otherwise("mistyped")
    )
    return (
        parsed_lines.withColumn(
            "bad_fields", with_pushdown_barrier(when(needs_reparse, bad_fields))
        )
        .withColumn("bad_fields", nullif("bad_fields", lit("")))
        .withColumn("verdict", status)
    )


def check_schema_declarations(declarations: DataFrame, lines: DataFrame) -> DataFrame:
    """Count missing (``absent``), valid (``fitting``) and mistyped (``misfitting``) values per declared field.

    An invalid declaration produces one row with ``field_no`` 0. Regardless of the number of schemas,
    the lines are scanned once to profile every field against every supported type.
    """
    # Each field joins to two profile rows: its own, and the null-key row holding the total record count.
    declared_fields = _parse_declared_fields(declarations).withColumn(
        "wanted", explode(array("field_name", lit(None)))
    )
    joined = declared_fields.join(
        _profile_fields(lines), col("wanted").eqNullSafe(col("key")), "left"
    )

    def sum_if(condition: Column, count: Column) -> Column:
        return when(
            col("field_name").isNotNull(),
            coalesce(F.sum(when(condition, count)), lit(0)),
        )

    is_field_row = col("key").isNotNull()
    record_count = sum_if(~is_field_row, col("present"))
    present_count = sum_if(is_field_row, col("present"))
    valid_count = sum_if(is_field_row, col("fitting")[col("word")])
    return joined.groupBy("schema_name", "field_no", "field_name").agg(
        (record_count - present_count).alias("absent"),
        valid_count.alias("fitting"),
        (present_count - valid_count).alias("misfitting"),
    )


def _parse_declared_fields(declarations: DataFrame) -> DataFrame:
    """Explode each valid declaration into one row per field, with its ``field_name`` and type name (``word``)."""
    pairs = split("declaration", ",")
    pair_parts = split("pair", " ")
    is_valid = forall(pairs, lambda pair: pair.rlike(rf"\A{PAIR_PATTERN}\z"))
    return declarations.select(
        "schema_name", posexplode_outer(when(is_valid, pairs)).alias("index", "pair")
    ).select(
        "schema_name",
        coalesce(col("index") + 1, lit(0)).alias("field_no"),
        pair_parts[0].alias("field_name"),
        pair_parts[1].alias("word"),
    )


def _profile_fields(lines: DataFrame) -> DataFrame:
    """For each top-level ``key``, count the non-null values and how many are valid for each supported type.

    All values are parsed as strings, which cannot fail. To keep JSON strings distinguishable from other
    types, each is first prefixed with ``s``, which no other JSON value starts with.
    """
    prefixed_json = regexp_replace("line_text", _JSON_STRING, '"s$1')
    fields = parse_strict_json(
        prefixed_json, MapType(StringType(), StringType()), trailing_comma=True
    )
    key, value = col("key"), col("value")
    string_value = when(value.startswith("s"), substr(value, lit(2)))
    type_checks = {
        "StringType()": string_value.isNotNull(),
        "IntegerType()": when(
            value.rlike(r"\A-?\d+\z"), value.try_cast("int")
        ).isNotNull(),
        "FloatType()": ~left(value, lit(1)).isin(*"s{[tf"),
        "DateType()": parse_date(string_value).isNotNull(),
        "TimestampType()": parse_timestamp(string_value).isNotNull(),
    }
    return (
        lines.select(with_pushdown_barrier(fields).alias("fields"))
        .select(inline(array_append(_deduplicate_keys(col("fields")), lit(None))))
        .groupBy(substr(key, lit(2)).alias("key"))
        .agg(
            count_if(key.isNull() | value.isNotNull()).alias("present"),
            map_from_arrays(
                lit(list(type_checks)), array(*map(count_if, type_checks.values()))
            ).alias("fitting"),
        )
    )


def _deduplicate_keys(fields: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each duplicate key."""
    keys = reverse(map_keys(fields))
    entries = map_entries(fields)
    deduplicated = F.filter(
        reverse(entries),
        lambda entry, index: array_position(keys, entry["key"]) == index + 1,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )
