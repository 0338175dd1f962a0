"""Parsers for untrusted JSON payloads, which may be malformed or have unexpected field types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    exists,
    forall,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    substr,
    transform,
    transform_keys,
    transform_values,
    try_validate_utf8,
    when,
)

from tickloom.functions.parsing import finite_or_null, parse_decimal
from tickloom.schemas import Schema, to_ddl

_CORRUPT_RECORD_COLUMN = "_fault"

# Matches the rest of a JSON string after its opening quote.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
# Detects strings that start like an object, and numbers that a double may not represent exactly.
_LOSSY_PARSE_PATTERN = r'"(?:\{|\\u007)|\d(?:[\d.]{16}|[eE][+-]?\d{3})'


def payload_text(payload: Column) -> Column:
    """Decode a binary payload as UTF-8, returning null if the encoding is invalid."""
    return try_validate_utf8(payload.cast("string"))


def parse_json(text: Column, data_type: str, single_quotes: bool = False) -> Column:
    """Parse text as the Spark type `data_type`, returning null unless it is exactly one JSON value.

    Within an object, a type mismatch nulls only the affected field. A `string` field accepts any
    value as compact JSON text, so use `variant` to distinguish strings from other types.
    """
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    # Spark stops parsing after the first value. Wrap the text in an envelope to force it to read the whole input.
    envelope = concat(lit('{"value":'), text, lit(',"complete":true}'))

    def parse_envelope(schema: Schema) -> Column:
        return array(
            from_json(
                envelope,
                to_ddl(
                    {**schema, "complete": "boolean", _CORRUPT_RECORD_COLUMN: "string"}
                ),
                options,
            )
        )

    def is_valid(parsed: Column) -> Column:
        return parsed["complete"] & parsed[_CORRUPT_RECORD_COLUMN].isNull()

    # Syntax errors and type mismatches both mark a record as corrupt. To tell them apart,
    # reparse only the corrupt records, this time without the value's schema.
    is_well_formed = exists(parse_envelope({}), is_valid)
    values = transform(
        parse_envelope({"value": data_type}),
        lambda parsed: when(is_valid(parsed) | is_well_formed, parsed["value"]),
    )
    # Reject input that extends or closes the envelope: it won't also parse as a single array element.
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(is_single_value, values[0])


def parse_object(text: Column, schema: Schema, single_quotes: bool = False) -> Column:
    """Parse the top-level fields in `schema` into a struct, or null if the text is not a complete JSON object."""
    return parse_json(text, f"struct<{to_ddl(schema)}>", single_quotes)


def is_missing(variant: Column) -> Column:
    """Check whether a variant is SQL null or JSON null."""
    return variant.isNull() | is_variant_null(variant)


def string_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def string_list(variant: Column) -> Column:
    """Return the variant's elements if it is an array containing only strings, otherwise null."""
    elements = variant.try_cast("array<string>")
    is_string_array = schema_of_variant(variant).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(
        is_string_array & forall(elements, lambda element: element.isNotNull()),
        elements,
    )


def amount_value(variant: Column) -> Column:
    """Return the variant as a double if it is a number or a plain decimal string, otherwise null."""
    variant_type = schema_of_variant(variant)
    parsed_decimal = parse_decimal(variant.cast("string"))
    return when(variant_type == "STRING", parsed_decimal).when(
        variant_type != "BOOLEAN", finite_or_null(variant.try_cast("double"))
    )


def extract_list_objects(text: Column, key: str, elements: Column) -> Column:
    """Losslessly extract each object in an array as JSON text. Non-object elements become null.

    `elements` is the array under `key` in the well-formed JSON `text`, parsed as `array<string>`. That parse rounds
    numbers to doubles and can't distinguish an object from a string containing its JSON. Input that may be affected
    by either problem is reparsed with its strings and numbers tagged by a prefix.
    """
    before_number_pattern = rf'\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN})*+)'
    tagged_json = regexp_replace(
        _prefix_json_strings(text), rf"{before_number_pattern}([\d.eE+-]++)", '$1"#$2"'
    )

    def strip_tags(element: Column) -> Column:
        return regexp_replace(
            object_or_null(element),
            rf'"#([^"]*+)"|(")~({_STRING_TAIL_PATTERN})',
            "$1$2$3",
        )

    def object_or_null(element: Column) -> Column:
        return when(element.startswith("{"), element)

    lossless_objects = transform(
        from_json(tagged_json, to_ddl({f"~{key}": "array<string>"}))[f"~{key}"],
        strip_tags,
    )
    return when(
        elements.isNotNull() & text.rlike(_LOSSY_PARSE_PATTERN), lossless_objects
    ).otherwise(transform(elements, object_or_null))


def object_entries(text: Column) -> Column:
    """Parse a well-formed JSON object into a `map<string, string>`. Null input returns null.

    For duplicate keys the last value is kept, consistent with `parse_object`.
    """

    def deduplicate_keys(json_map: Column) -> Column:
        keys = map_keys(json_map)
        deduplicated_entries = F.filter(
            map_entries(json_map),
            lambda entry, index: index
            == size(keys) - array_position(reverse(keys), entry["key"]),
        )
        return when(
            size(array_distinct(keys)) < size(keys),
            map_from_entries(deduplicated_entries),
        ).otherwise(json_map)

    return transform(array(from_json(text, "map<string, string>")), deduplicate_keys)[0]


def json_value_types(text: Column) -> Column:
    """Map each key of a well-formed JSON object to its value's type: string, number, boolean, list, object or null."""

    def infer_type(_: Column, value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(value.startswith("~"), "string")
            .when(value.startswith("["), "list")
            .when(value.startswith("{"), "object")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    value_types = transform_values(
        object_entries(_prefix_json_strings(text)), infer_type
    )
    return transform_keys(value_types, lambda key, _: substr(key, lit(2)))


def _prefix_json_strings(text: Column) -> Column:
    """Prefix every key and string value in well-formed JSON with `~`."""
    return regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', '"~$1')
