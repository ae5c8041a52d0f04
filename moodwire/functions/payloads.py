"""Parse and serialize JSON message payloads. Malformed payloads never raise an error."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.expressions import let
from moodwire.functions.times import from_epoch_millis

# Milliseconds per unit, stored as (numerator, denominator) to avoid inexact float multipliers.
MILLIS_PER_UNIT = {"s": (1000, 1), "ms": (1, 1), "us": (1, 1000)}

_CORRUPT_RECORD_COLUMN = "_unparsed"
_JSON_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}
_REFORMATTED_NUMBER_PATTERN = (
    r"\A(?s:-?(?:\d+\.\d+(?:E-?\d+)?|Infinity)\z|[\[{].*(?:\d\.\d|Infinity))"
)
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(\.\d{1,6})?"


def decode_payload(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_json(json: Column, fields: Mapping[str, str]) -> Column:
    """Parse the top-level keys of a JSON object into a struct with an extra ``readable`` flag.

    ``fields`` maps each key to a type. STRING accepts any value and renders non-strings as compact
    JSON, preserving number formatting. DOUBLE accepts only numbers. VARIANT distinguishes numbers
    from other values. A type mismatch nulls only the affected field. If ``json`` is not exactly
    one complete object, ``readable`` is false and every field is null.
    """
    return let(
        parse_json_first_pass(json, fields),
        lambda parsed: finalize_parsed_json(json, parsed, fields),
    )


def parse_json_first_pass(json: Column, fields: Mapping[str, str]) -> Column:
    """Run the first step of :func:`parse_json`, returning Spark's raw parse of the object."""
    lenient_fields = {
        key: "VARIANT" if dtype == "DOUBLE" else dtype for key, dtype in fields.items()
    }
    return _parse_json_object(json, lenient_fields)


def finalize_parsed_json(
    json: Column, parsed: Column, fields: Mapping[str, str]
) -> Column:
    """Run the second step of :func:`parse_json` on the result of :func:`parse_json_first_pass`.

    Only rare payloads need a second pass: Spark rejects variants with duplicate keys, and
    reformats floating-point numbers when it reads them as strings.
    """

    def build_result(readable: Column, values: Column) -> Column:
        def extract_field(key: str) -> Column:
            value = json_number(values[key]) if fields[key] == "DOUBLE" else values[key]
            return F.when(readable, value).alias(key)

        return F.struct(readable.alias("readable"), *map(extract_field, fields))

    def parse_second_pass(syntax_check: Column) -> Column:
        readable = _is_well_formed(syntax_check)
        verbatim = F.when(readable, _parse_preserving_numbers(json, fields))
        return let(verbatim, lambda values: build_result(readable, values))

    string_values = (parsed[key] for key, dtype in fields.items() if dtype == "STRING")
    readable = _is_well_formed(parsed)
    is_nested = F.substring_index(json, "{", 2) != json
    needs_reparse = reduce(
        or_, map(_may_have_reformatted_number, string_values), ~readable & is_nested
    )
    reparsed = let(_parse_json_object(json, {"_any": "STRING"}), parse_second_pass)
    return F.when(needs_reparse, reparsed).otherwise(build_result(readable, parsed))


def _parse_json_object(json: Column, fields: Mapping[str, str]) -> Column:
    columns = [
        f"`{key}` {dtype}"
        for key, dtype in {**fields, _CORRUPT_RECORD_COLUMN: "STRING"}.items()
    ]
    return F.from_json(json, ", ".join(columns), _JSON_READ_OPTIONS)


def _is_well_formed(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def _may_have_reformatted_number(text: Column) -> Column:
    """Check whether a string field may contain a float. Two cheap checks usually skip the regex."""
    has_candidate_prefix = F.ascii(text).isin(*b"-0123456789I[{")
    return (
        has_candidate_prefix
        & (text.contains(".") | text.contains("Infinity"))
        & text.rlike(_REFORMATTED_NUMBER_PATTERN)
    )


def _parse_preserving_numbers(json: Column, fields: Mapping[str, str]) -> Column:
    """Parse a well-formed object, preserving its original number formatting.

    Numbers are first quoted and prefixed with a marker that cannot occur in the payload.
    """

    def parse_with_marker(marker: Column) -> Column:
        quoted = F.regexp_replace(
            json, _NEXT_NUMBER_PATTERN, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
        )
        marker_pattern = F.concat(F.lit('"?'), marker, F.lit('([^"]*)"?'))

        def extract_field(parsed: Column, key: str) -> Column:
            text = F.regexp_replace(parsed[key], marker_pattern, "$1")
            if fields[key] == "STRING":
                return text.alias(key)
            number = F.when(parsed[key].startswith(marker), F.try_parse_json(text))
            return number.otherwise(text.cast("variant")).alias(key)

        as_strings = _parse_json_object(quoted, dict.fromkeys(fields, "STRING"))
        return let(
            as_strings,
            lambda parsed: F.struct(*(extract_field(parsed, key) for key in fields)),
        )

    return let(F.md5(json), parse_with_marker)


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Numeric strings return null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_key_types(json: Column) -> Column:
    """Return the ``field`` and ``json_type`` of each top-level key of a well-formed object.

    For duplicate keys, only the last occurrence is kept.
    """
    # Prefix every string with "s" so that, once the values are parsed as text,
    # the first character identifies the JSON type.
    prefixed_json = F.regexp_replace(json, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    entries = F.map_entries(F.from_json(prefixed_json, "MAP<STRING, STRING>"))
    types = {"s": "string", "t": "boolean", "f": "boolean", "[": "array", "{": "object"}
    type_by_prefix = F.create_map(
        *(F.lit(part) for pair in types.items() for part in pair)
    )

    def describe_entry(entry: Column, position: Column) -> Column:
        known_type = F.try_element_at(type_by_prefix, F.substring(entry["value"], 1, 1))
        json_type = F.when(entry["value"].isNull(), "null").otherwise(
            F.coalesce(known_type, F.lit("number"))
        )
        field = F.substr(entry["key"], F.lit(2))
        return F.struct(
            field.alias("field"),
            position.alias("position"),
            json_type.alias("json_type"),
        )

    def deduplicate_keys(keys: Column) -> Column:
        def is_last(key: Column, index: Column) -> Column:
            return ~key["field"].eqNullSafe(F.get(keys, index + 1)["field"])

        return F.filter(keys, is_last)

    return let(F.sort_array(F.transform(entries, describe_entry)), deduplicate_keys)


def epoch_time(value: Column, unit: str = "ms", quoted: bool = True) -> Column:
    """Convert a numeric epoch variant to a timestamp. If ``quoted``, also accept digit strings."""
    multiplier, divisor = MILLIS_PER_UNIT[unit]

    def number_to_millis(text: Column, number: Column) -> Column:
        # Truncate the digits as a string, because a double would round a long fraction up.
        digits = F.regexp_extract(text, r"\A(\d++(?:\.\d{1,3})?)\d*+\z", 1)
        exact_millis = F.floor(digits.try_cast("decimal(22, 3)") * multiplier / divisor)
        return F.when(
            number.isNotNull(), F.coalesce(exact_millis, number * multiplier / divisor)
        )

    def to_millis(text: Column) -> Column:
        numeric_millis = let(
            json_number(value), lambda number: number_to_millis(text, number)
        )
        is_integer = F.lit(quoted) & text.rlike(r"\A\d+\z")
        return F.when(is_integer, text.cast("double") * multiplier / divisor).otherwise(
            numeric_millis
        )

    return let(let(value.try_cast("string"), to_millis), from_epoch_millis)


def parse_creation_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as a UTC timestamp, or return null if invalid."""
    well_formed = text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z")
    return F.when(well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit offset, or return null if invalid."""
    well_formed = text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(Z|[+-]\d\d:\d\d)\z")
    return F.when(well_formed, text.try_cast("timestamp"))


def encode_json(*fields: Column | str) -> Column:
    """Serialize the fields as single-line UTF-8 JSON, with explicit nulls and UTC timestamps."""
    return F.to_json(F.struct(*fields), _JSON_WRITE_OPTIONS).cast("binary")


def post_digest() -> Column:
    """Hash a post's five fields with SHA-256, to compare posts without shuffling their text."""
    payload = encode_json(
        "id", "user", "text", "platform", F.unix_micros("timestamp").alias("at")
    )
    return F.unhex(F.sha2(payload, 256))
