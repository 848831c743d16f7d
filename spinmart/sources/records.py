"""Strict parsing of JSON records from the ``body`` column of raw rows.

Spark's typed JSON reader is too permissive for a warehouse load: it reads quoted numbers as null
and ignores content after the first object. This module reads values as strings and coerces them.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from spinmart.functions.text import is_blank
from spinmart.schemas import EVENT_COLUMNS, SONG_COLUMNS, Columns
from spinmart.sources import literals
from spinmart.sources.coercion import build_coercion_sql
from spinmart.sources.mapping import KeyMapping, map_by_name, get_path_segments

NOT_AN_OBJECT = "not_an_object"
BAD_NUMBER = "bad_number"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_SENTINEL_KEY = "end"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def parse_events(raw_df: DataFrame, mapping: KeyMapping) -> DataFrame:
    """Parse event log records using a path mapping; see :func:`parse_records`."""
    return parse_records(raw_df, EVENT_COLUMNS, mapping)


def parse_songs(raw_df: DataFrame) -> DataFrame:
    """Parse catalog records, matching keys to columns by name; see :func:`parse_records`."""
    return parse_records(raw_df, SONG_COLUMNS, map_by_name(SONG_COLUMNS))


def is_valid_record() -> Column:
    """Return a predicate that is true for parsed records that can be loaded."""
    return col("reason").isNull()


def parse_records(
    raw_df: DataFrame, columns: Columns, mapping: KeyMapping
) -> DataFrame:
    """Drop blank rows and add the typed ``columns``, ``reason`` and ``column_name`` to the rest.

    Keys are case-sensitive. JSON nulls and paths that do not resolve yield null. String columns
    receive strings unchanged and any other value as its JSON text. Numeric columns accept in-range
    JSON numbers, quoted or unquoted, and treat the empty string as null.

    ``reason`` is null for valid records. Otherwise it is ``not_an_object``, or ``bad_number``
    with the first invalid column in ``column_name``.
    """
    paths = {
        name: get_path_segments(path)
        for name, path in mapping.items()
        if name in columns
    }
    keys = list(
        dict.fromkeys([_SENTINEL_KEY, *(segments[0] for segments in paths.values())])
    )
    # Rename fields by position because Spark cannot distinguish names that differ only in case.
    fields = [_SENTINEL_KEY, *(f"key_{index}" for index in range(1, len(keys)))]
    text_columns = {name: f"_text_{index}" for index, name in enumerate(paths)}
    extract_exprs = {
        text_columns[name]: reduce(
            _extract_json_child, nested_segments, col("object")[fields[keys.index(key)]]
        )
        for name, (key, *nested_segments) in paths.items()
    }

    def build_column_sql(name: str, data_type: str) -> str:
        value_sql = (
            build_coercion_sql(text_columns[name], data_type)
            if name in text_columns
            else "NULL"
        )
        return f"CAST({value_sql} AS {data_type}) AS `{name}`"

    invalid_column_exprs = [
        f"if(`{name}` IS NULL AND {text_columns[name]} <> '', '{name}', NULL)"
        for name, data_type in columns.items()
        if name in text_columns and data_type != "string"
    ]
    body = col("body")
    records = raw_df.filter(~is_blank(body)).withColumn(
        literals.MARKER_COLUMN, literals.choose_marker(body)
    )
    return (
        _with_parsed_object(
            records,
            literals.mark_literals(body),
            _build_string_schema(keys),
            _build_string_schema(fields),
        )
        .withColumns(extract_exprs)
        .withColumns(
            {name: expr(literals.restore_literal_sql(name)) for name in extract_exprs}
        )
        .selectExpr("*", *(build_column_sql(*column) for column in columns.items()))
        .selectExpr(
            "*",
            f"coalesce({', '.join([*invalid_column_exprs, 'string(NULL)'])}) AS column_name",
        )
        .selectExpr(
            *(f"`{name}`" for name in (*raw_df.columns, *columns)),
            f"CASE WHEN object IS NULL THEN '{NOT_AN_OBJECT}' "
            f"WHEN column_name IS NOT NULL THEN '{BAD_NUMBER}' END AS reason",
            "column_name",
        )
    )


def count_object_shapes(raw_df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Count rows whose body is a single JSON object, grouped by ``group_keys`` and object shape.

    The result has ``group_keys``, ``records`` and ``kinds``, an array of top-level (json_key, kind)
    pairs. The kinds are ``string``, ``number``, ``boolean``, ``null``, ``object`` and ``array``.
    """
    # Prefix every string with "s", since "1" and 1 are indistinguishable once parsed as text.
    tagged_json = regexp_replace("body", _JSON_STRING, '"s$1"')
    string_map_type = MapType(StringType(), StringType())
    first_chars = transform(map_values("object"), lambda value: substring(value, 1, 1))
    shape_counts = (
        _with_parsed_object(raw_df, tagged_json, string_map_type, string_map_type)
        .filter(col("object").isNotNull())
        .groupBy(
            *group_keys,
            map_keys("object").alias("names"),
            first_chars.alias("initials"),
        )
        .agg(count("*").alias("records"))
    )

    def build_kind_entry(tagged_key: Column) -> Column:
        first_char = get(
            "initials", array_position("names", tagged_key).cast("int") - 1
        )
        kind = (
            when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(substr(tagged_key, lit(2)).alias("json_key"), kind.alias("kind"))

    kinds = transform(array_distinct("names"), build_kind_entry)
    return shape_counts.select(*group_keys, "records", kinds.alias("kinds"))


def _extract_json_child(parent_json: Column, step: str | int) -> Column:
    """Extract the text of the value at object key or array index ``step`` in ``parent_json``."""

    def extract_child(json_text: Column) -> Column:
        if isinstance(step, int):
            elements = from_json(json_text, ArrayType(StringType()), _STRICT_JSON)
            return when(json_text.startswith("["), get(elements, step))
        fields = from_json(json_text, _build_string_schema([step]), _STRICT_JSON)
        return when(json_text.startswith("{"), fields[step])

    return transform(array(parent_json), extract_child)[0]


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _with_parsed_object(
    raw_df: DataFrame,
    json_text: Column,
    parse_schema: DataType,
    output_schema: DataType,
) -> DataFrame:
    """Add an ``object`` column: the parsed ``json_text``, or null unless it is exactly one object.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array ending with a checksum sentinel, which is the second element only if the text is one value.
    """
    checksum = xxhash64("body").cast("string")
    wrapped = concat(
        lit("["), json_text, lit(f',{{"{_SENTINEL_KEY}":"'), checksum, lit('"}]')
    )
    parsed = from_json(wrapped, ArrayType(parse_schema), _STRICT_JSON).cast(
        ArrayType(output_schema)
    )

    def extract_single_object(values: Column) -> Column:
        return when(
            (size(values) == 2) & (values[1][_SENTINEL_KEY] == checksum), values[0]
        )

    # The explode generator acts as an optimization barrier. With a plain projection, the optimizer
    # would repeat the parse in every downstream filter.
    return raw_df.withColumn(
        "object", explode(transform(array(parsed), extract_single_object))
    )
