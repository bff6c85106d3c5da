"""Strict JSON parsing on top of Spark's built-in parser.

By default, ``from_json`` is too permissive for auditing a feed. It accepts single quotes and
``NaN``, ignores trailing content after the first value, and reads ``"1"`` and ``1`` as the same
string. These expressions add the missing checks and run entirely in the JVM.

A duplicate key in an object keeps its first position and its last value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_rejected_text"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMERIC_TEXT = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Only escapes and raw control characters can make the contents of a JSON string invalid.
_ESCAPE_OR_CONTROL_CHAR = r"[\\\x00-\x1f]"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value. The result is never null."""
    return F.array_size(_parse_padded(text, StringType())).eqNullSafe(2)


def document_kind(text: Column) -> Column:
    """Return the top-level JSON type of ``text``, or null if it is not valid JSON."""
    return F.when(is_json(text), get_json_type(F.regexp_extract(text, r"\S", 0)))


def get_json_type(value: Column) -> Column:
    """Infer a value's JSON type from its first character. SQL null is treated as JSON null."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char == '"', "string")
        .when(first_char.between("-", "9"), "number")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("null")
    )


def parse_fields(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct. The result is reliable only where ``is_object`` is true.

    A member of the wrong type becomes null without affecting the other fields.
    """
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    return F.from_json(
        text,
        parse_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def is_object(text: Column, fields: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, given its ``parse_fields`` result.

    The fast path accepts records that are not marked corrupt and end at their first closing
    brace. Only the few remaining records are parsed again.
    """
    before_brace = F.substring_index(text, "}", 1)
    is_simple_object = fields[_CORRUPT_RECORD_COLUMN].isNull() & (
        F.octet_length(before_brace) + 1 == F.octet_length(text)
    )
    return is_simple_object | (document_kind(text) == "object")


def get_last_numeric_field(text: Column, fields: Column, key: str) -> Column:
    """Return a numeric field from ``parse_fields``, or null if the key's last value is not a number.

    In that case the parser keeps an earlier value, but also marks the record as corrupt. Only the
    few corrupt records with a duplicate key, or an escape that could hide one, are parsed again.
    """
    needs_reparse = fields[_CORRUPT_RECORD_COLUMN].isNotNull() & text.rlike(
        rf'(?s)"{key}".*"{key}"|\\u'
    )
    last_value = F.from_json(text, f"{key} variant", _STRICT_JSON_OPTIONS)[key]
    number = F.when(
        ~F.schema_of_variant(last_value).isin("STRING", "BOOLEAN"),
        last_value.try_cast("double"),
    )
    return F.when(needs_reparse, number).otherwise(fields[key])


def member_names(text: Column) -> Column:
    """Return the distinct top-level keys in document order, or null if ``text`` is not an object."""
    return F.array_distinct(F.map_keys(_parse_map(text, StringType())))


def parse_quoted_members(text: Column) -> Column:
    """Parse an object into a string map whose keys and string values keep their opening quote.

    The quote lets ``get_json_type`` distinguish ``"1"`` from ``1``. Returns null if ``text`` is
    not an object. A variant would also preserve types, but rejects the whole document if it
    contains a duplicate key at any depth.
    """
    quoted = F.regexp_replace(text, _STRING_TOKEN, r'"\\"$1"')
    return _deduplicate_keys(
        _evaluate_once(quoted, lambda x: _parse_map(x, StringType()))
    )


def unquote_key(key: Column) -> Column:
    """Strip the opening quote from a ``parse_quoted_members`` key."""
    return F.substr(key, F.lit(2))


def get_member_type(members: Column, key: Column | str) -> Column:
    """Return the JSON type of a ``parse_quoted_members`` entry. A missing key counts as JSON null."""
    return get_json_type(F.try_element_at(members, F.concat(F.lit('"'), F.lit(key))))


def parse_object_map(text: Column, schema: StructType) -> Column:
    """Parse a JSON object of objects into a map of structs in document order.

    Returns null if ``text`` is not an object. Members that are not objects map to null.
    """
    # A single parse handles nearly all inputs, but fails if any member is not an object.
    has_valid_strings = ~text.rlike(_ESCAPE_OR_CONTROL_CHAR) | is_json(text)
    fast_path = F.when(has_valid_strings, _parse_map(text, schema))

    def parse_each_member(members: Column) -> Column:
        return F.transform_values(
            _parse_map(text, StringType()),
            lambda key, value: F.when(
                get_member_type(members, key) == "object", F.from_json(value, schema)
            ),
        )

    return _deduplicate_keys(
        F.coalesce(
            fast_path, _evaluate_once(parse_quoted_members(text), parse_each_member)
        )
    )


def as_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def as_number(variant: Column) -> Column:
    """Cast a variant to double if it is a JSON number or numeric string, otherwise return null."""
    # A plain cast would also accept true, "NaN" and "1d".
    parsed_number = F.regexp_substr(variant.cast("string"), F.lit(_NUMERIC_TEXT)).cast(
        "double"
    )
    is_string_or_boolean = F.schema_of_variant(variant).isin("STRING", "BOOLEAN")
    return F.when(is_string_or_boolean, parsed_number).otherwise(
        variant.try_cast("double")
    )


def as_integer(variant: Column) -> Column:
    """Cast a variant to bigint if it is a JSON number without a fraction or exponent, else null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def _parse_padded(text: Column, value_type: DataType) -> Column:
    """Parse ``[text,null]``, which has two elements if and only if ``text`` is one JSON value.

    The padding forces the parser to consume the whole input. Input that closes the array itself
    would end parsing early, so any input with a closing bracket gets a separate length check.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    padded = F.concat(F.lit("["), text, F.lit(",null]"))
    return F.when(
        ~text.contains("]") | is_single_value,
        F.from_json(padded, ArrayType(value_type), _STRICT_JSON_OPTIONS),
    )


def _parse_map(text: Column, value_type: DataType) -> Column:
    return _evaluate_once(
        _parse_padded(text, MapType(StringType(), value_type)),
        lambda padded: F.when(F.array_size(padded) == 2, padded[0]),
    )


def _deduplicate_keys(parsed_map: Column) -> Column:
    def deduplicate(members: Column) -> Column:
        def get_last_entry(key: Column) -> Column:
            return F.element_at(
                F.filter(F.map_entries(members), lambda entry: entry["key"] == key), -1
            )

        distinct_keys = F.array_distinct(F.map_keys(members))
        has_duplicates = F.array_size(distinct_keys) < F.size(members)
        return F.when(
            has_duplicates,
            F.map_from_entries(F.transform(distinct_keys, get_last_entry)),
        ).otherwise(members)

    return _evaluate_once(parsed_map, deduplicate)
