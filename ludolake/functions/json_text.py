"""Validation and parsing of JSON strings.

Spark's parser stops after the first value and ignores trailing content. To check that a string
contains exactly one value, it is parsed as the first element of a two-element array whose second
element is a sentinel. The parser only reaches the sentinel if the string is one complete value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake.functions.expressions import collection_literal

_SENTINEL_KEY = "end of text"
_SENTINEL = f'{{"{_SENTINEL_KEY}":0}}'

_LENIENT_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a string value that starts with an opening brace and could be mistaken for an object.
_QUOTED_BRACE_PATTERN = r':\s*"(?:\{|\\u007[bB])'


def _parse_with_sentinel(
    text: Column, item_type: str, options: dict[str, str]
) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(f",{_SENTINEL}]"))
    return F.from_json(wrapped, f"array<{item_type}>", options)


def _first_before_sentinel(items: Column, is_sentinel) -> Column:
    """Return the first of two items if the second is the sentinel. Evaluates `items` only once."""
    valid = F.filter(
        F.array(items), lambda pair: (F.size(pair) == 2) & is_sentinel(F.get(pair, 1))
    )
    return F.get(F.get(valid, 0), 0)


def is_json_object(text: Column) -> Column:
    """Check whether the entire string is a single standard JSON object. Never returns null."""
    item_type = f"struct<`{_SENTINEL_KEY}`:int>"
    expected = collection_literal([{}, {_SENTINEL_KEY: 0}], f"array<{item_type}>")
    parsed = F.when(
        text.contains("{"), _parse_with_sentinel(text, item_type, _STRICT_OPTIONS)
    )
    return parsed.eqNullSafe(expected)


def starts_with_json_object(line: Column) -> Column:
    """Check whether Spark's JSON reader would parse the line as a record. Never returns null.

    The reader accepts single quotes and ignores trailing content after the object.
    """
    options = _LENIENT_OPTIONS | {"columnNameOfCorruptRecord": "_unparsed"}
    parsed = F.from_json(line, "_unparsed string", options)
    return F.when(
        line.rlike(r"\A[ \t\r\n]*\{"), parsed["_unparsed"].isNull()
    ).otherwise(False)


def normalize_json_quotes(text: Column) -> Column:
    """Convert one complete value that may use single quotes to standard JSON; null if invalid."""
    return _first_before_sentinel(
        _parse_with_sentinel(text, "string", _LENIENT_OPTIONS),
        lambda item: item == _SENTINEL,
    )


def parse_integer_map(text: Column) -> Column:
    """Parse one complete JSON object of integers and nulls into a map; null if invalid."""
    items = _parse_with_sentinel(text, "map<string,bigint>", _STRICT_OPTIONS)
    return _first_before_sentinel(
        items, lambda item: F.map_contains_key(item, _SENTINEL_KEY)
    )


def parse_record(text: Column, schema: StructType | str) -> Column:
    """Parse a JSON object into a struct with the given schema.

    Missing fields and type mismatches become null without affecting other fields. A number in a
    string field is coerced to a string.
    """
    return F.from_json(text, schema, _LENIENT_OPTIONS)


def parse_variant_map(text: Column) -> Column:
    """Parse a JSON object into a map of field name to variant, without requiring a schema."""
    return F.from_json(text, "map<string,variant>", _LENIENT_OPTIONS)


def object_values(text: Column) -> Column:
    """Return the values of a JSON object that are themselves objects, as JSON strings."""
    raw_values = F.map_values(F.from_json(text, "map<string,string>"))
    non_string_values = F.zip_with(
        raw_values,
        F.map_values(parse_variant_map(text)),
        lambda raw_value, variant: F.when(
            F.schema_of_variant(variant) != "STRING", raw_value
        ),
    )
    values = F.when(text.rlike(_QUOTED_BRACE_PATTERN), non_string_values).otherwise(
        raw_values
    )
    return F.filter(values, lambda value: value.startswith("{"))


def extract_json_records(body: Column, is_detail: Column) -> Column:
    """Extract records from a response: one for a detail body, one per object value in a listing."""
    return F.when(is_detail, F.array(body)).otherwise(object_values(body))


def prepend_field(record: Column, name: str, value_json: Column) -> Column:
    """Prepend a field to a JSON object and collapse it to one line, preserving other fields."""
    whitespace = F.lit(" \t")
    single_line = F.btrim(
        F.replace(F.replace(record, F.lit("\n")), F.lit("\r")), whitespace
    )
    rest = F.btrim(F.substr(single_line, F.lit(2)), whitespace)
    prefix = F.concat(F.lit(f'{{"{name}":'), value_json)
    return F.concat(prefix, F.when(rest.startswith("}"), "").otherwise(","), rest)
