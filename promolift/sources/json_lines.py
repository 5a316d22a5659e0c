"""Strict JSON Lines parsing with schema validation.

Spark's JSON reader is permissive: it coerces numbers to strings, ignores trailing content after an
object and expands an array into multiple rows. Lines are therefore read as text and parsed with
``from_json`` in a way that detects each of these cases and preserves the raw text of invalid lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    transform_values,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

SKIPPED, ACCEPTED, REJECTED = STATUSES = ("skipped", "accepted", "rejected")

_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Group 1 captures everything before the next number outside a string literal; group 2 captures that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d.eE+-]++)'


def read_lines(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Recursively read the files at ``location`` into ``file_name``, ``file_path`` and ``line_text`` columns."""
    text_df = reader.text(location, lineSep="\n", recursiveFileLookup=True)
    # Spark reports URI-encoded file names. Escape plus signs so they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"),
        "_metadata.file_path",
        col("value").alias("line_text"),
    )


def _to_parser_type(data_type: DataType) -> DataType:
    """Replace types that the parser would coerce to with variants, which preserve the original JSON type."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parser_type(data_type.elementType))
    return (
        VariantType() if isinstance(data_type, StringType | DoubleType) else data_type
    )


def _has_type_mismatch(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda element: _has_type_mismatch(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return ~schema_of_variant(value).isin("STRING", "VOID")
    if isinstance(data_type, DoubleType):
        return ~schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)")
    return lit(False)


def _parse_map_preserving_numbers(
    line: Column, name: str, parsed_map: Column
) -> Column:
    """Parse a string map, preserving numeric literals that the parser would round-trip through a double.

    The line is reparsed with its numbers quoted. Nested values are taken from ``parsed_map``.
    """
    quoted_map = from_json(
        regexp_replace(line, _NEXT_NUMBER_PATTERN, '$1"$2"'),
        f"`{name}` map<string,string>",
    )[name]
    return transform_values(
        quoted_map,
        lambda key, value: when(value.rlike(r"^[\[{]"), parsed_map[key]).otherwise(
            value
        ),
    )


def parse_lines(lines_df: DataFrame, schema: StructType | None) -> DataFrame:
    """Add a ``status`` to each line and populate the ``schema`` fields for accepted lines.

    Blank lines are skipped. A line is accepted if it is exactly one JSON object whose declared
    fields are missing, null or correctly typed; unknown fields are ignored. All other lines are
    rejected with a ``reason``, and only rejected lines keep their ``line_text``. If ``schema`` is
    None, no lines are accepted.
    """
    fields = schema or StructType()
    line_text = col("line_text")
    record_schema = StructType().add("_seal", StringType())
    for field in fields:
        record_schema.add(field.name, _to_parser_type(field.dataType))
    # Parse the line as the first of two array elements. The second is a hash sentinel that the line cannot
    # forge, and is reached only if the line is one complete value with no trailing content. The sentinel is
    # read as a string, which accepts any value, so an input field named _seal is ignored like any unknown field.
    sentinel = xxhash64(line_text).cast("string")
    envelope_json = concat(
        lit('{"records":['), line_text, lit(',{"_seal":'), sentinel, lit("}]}")
    )
    envelope_schema = (
        StructType()
        .add("records", ArrayType(record_schema))
        .add("_fault", StringType())
    )
    records = col("_parsed.records")
    record = get(records, 0)

    is_object = (
        (array_size(records) == 2)
        & record.isNotNull()
        & (get(records, 1)["_seal"] == sentinel)
    )
    is_corrupt = col("_parsed._fault").isNotNull()
    reason = when(~is_object.eqNullSafe(True), "not a JSON object").when(
        is_corrupt, "wrong type"
    )
    for field in fields:
        reason = reason.when(
            _has_type_mismatch(record[field.name], field.dataType), "wrong type"
        )
    is_blank = line_text.isNull() | line_text.rlike(r"^\s*+$")

    status = (
        when(col("reason").isNull(), ACCEPTED)
        .when(is_blank, SKIPPED)
        .otherwise(REJECTED)
    )
    is_accepted = col("status") == ACCEPTED
    is_rejected = col("status") == REJECTED

    def cast_field(name: str, dtype: DataType) -> Column:
        return (
            _parse_map_preserving_numbers(line_text, name, record[name])
            if isinstance(dtype, MapType)
            else record[name].try_cast(dtype)
        )

    return (
        lines_df.withColumn(
            "_parsed", from_json(envelope_json, envelope_schema, _PARSER_OPTIONS)
        )
        .withColumn("reason", lit("unknown feed") if schema is None else reason)
        .withColumn("status", status)
        .withColumns(
            {
                field.name: when(is_accepted, cast_field(field.name, field.dataType))
                for field in fields
            }
        )
        .withColumns(
            {name: when(is_rejected, col(name)) for name in ("line_text", "reason")}
        )
        .drop("_parsed")
    )
