"""Strict JSON parsing on top of `from_json`.

By default, `from_json` accepts single quotes and NaN, ignores anything after the first value, and returns
the same all-null struct for `{}` and for malformed input. To detect invalid input, the text is wrapped in an
array alongside sentinel elements that hold its hash. The sentinels only parse at their expected positions if
the text is exactly one JSON value, so validation and parsing take a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_FLOAT_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Matches a float as `from_json` formats it when reading it into a string field.
_FORMATTED_DOUBLE_PATTERN = r'^"?-?(?:[0-9]++\.[0-9]|Infinity)'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _json_array(first: Column, *others: Column) -> Column:
    separated = (part for other in others for part in (F.lit(","), other))
    return F.concat(F.lit("["), first, *separated, F.lit("]"))


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON value of any type. Never returns null."""
    sentinel = F.xxhash64(text).cast("string")
    return F.equal_null(
        F.get(
            F.from_json(
                _json_array(text, sentinel), "ARRAY<STRING>", _STRICT_JSON_OPTIONS
            ),
            1,
        ),
        sentinel,
    )


def parse_variant_array(text: Column, field: str) -> Column:
    """Parse an array field into variants. Returns null unless the text is a single well-formed JSON object."""
    sentinel = F.xxhash64(text).cast("string")

    def extract_elements(pair: Column) -> Column:
        is_single_value = F.try_variant_get(pair, "$[1]", "STRING") == sentinel
        return F.when(
            is_single_value, F.try_variant_get(pair, f"$[0].{field}", "ARRAY<VARIANT>")
        )

    return _evaluate_once(
        F.try_parse_json(_json_array(text, sentinel)), extract_elements
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse the text into a struct with the DDL `schema`, or null unless it is a single well-formed JSON object.

    A field with a type mismatch becomes null without affecting other fields; a number in a string field is read
    as a string. The struct has an extra trailing sentinel field, `_seal`.
    """
    digest = F.xxhash64(text)
    sentinel = F.concat(F.lit('{"_seal":'), digest.cast("string"), F.lit("}"))
    wrapped = F.concat(
        F.lit('{"sealed":'), _json_array(sentinel, text, sentinel), F.lit("}")
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "trouble"}

    def unwrap_if_valid(parsed: Column) -> Column:
        sentinels = parsed["sealed"]["_seal"]
        is_single_value = (F.get(sentinels, 0) == F.get(sentinels, 2)) & (
            F.get(sentinels, 0) == digest
        )
        # The parser recovers from both type mismatches and some syntax errors, so revalidate corrupt records.
        is_well_formed = F.isnull(parsed["trouble"]) | is_json(text)
        return F.when(is_single_value & is_well_formed, F.get(parsed["sealed"], 1))

    wrapper_schema = f"sealed ARRAY<STRUCT<{schema}, _seal BIGINT>>, trouble STRING"
    return _evaluate_once(
        F.from_json(wrapped, wrapper_schema, options), unwrap_if_valid
    )


def parse_object_array(text: Column, field: str, schema: str) -> Column:
    """Parse each element of a JSON object's array field with the DDL `schema`.

    Returns null unless the text is a well-formed object, and an empty array if the field is missing or not an
    array. Non-object elements keep their position and have all fields null.
    """

    def parse_elements(document: Column) -> Column:
        def extract_with_fallback(parsed: Column) -> Column:
            elements = F.coalesce(
                parsed[field], _parse_elementwise(document, field, schema), F.array()
            )
            return F.when(F.isnotnull(parsed), elements)

        return _evaluate_once(
            parse_object(document, f"`{field}` ARRAY<STRUCT<{schema}>>"),
            extract_with_fallback,
        )

    def may_have_reformatted_float(element: Column) -> Column:
        leaves = F.array(F.lit(""), *_iter_string_leaves(element, element_type))
        # Quotes, signs and digits sort before letters, so the comparison skips the regex for most strings.
        return F.exists(
            leaves, lambda leaf: (leaf < "A") & leaf.rlike(_FORMATTED_DOUBLE_PATTERN)
        )

    def run_parse_pass(acc: Column, is_first_pass: Column) -> Column:
        # Scanning for floats costs half as much as parsing, so only scan if a value may have been reformatted.
        document = F.when(is_first_pass, text).when(
            F.exists(acc, may_have_reformatted_float), _quote_floats(text)
        )
        return _evaluate_once(
            document,
            lambda doc: F.when(F.isnull(doc), acc).otherwise(parse_elements(doc)),
        )

    element_type = StructType.fromDDL(schema)
    return F.aggregate(
        F.lit([True, False]), F.lit(None).cast(ArrayType(element_type)), run_parse_pass
    )


def _iter_string_leaves(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StringType):
        yield value
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_leaves(value[field.name], field.dataType)


def _quote_floats(text: Column) -> Column:
    """Quote non-integer numeric field values so that 0.0005 is not read as 5.0E-4.

    Quoted or not, these numbers parse as null in any non-string field. JSON validity is unaffected.
    Returns null if there is nothing to quote.
    """
    skip_pattern = rf'(?:"{_STRING_BODY_PATTERN}"|[^":]++|:(?!\s*+{_FLOAT_PATTERN}))*+'
    quoted = F.regexp_replace(
        text, rf"\G({skip_pattern}:\s*+)({_FLOAT_PATTERN})", '$1"$2"'
    )
    return F.when(text.rlike(r":(?<![0-9]:)\s*+-?[0-9]++[.eE]"), quoted)


def extract_array_elements(text: Column, field: str) -> Column:
    """Extract the elements of a JSON object's array field as JSON text. String elements are unquoted."""
    return F.from_json(text, f"`{field}` ARRAY<STRING>")[field]


def _parse_elementwise(text: Column, field: str, schema: str) -> Column:
    """Parse each element separately. Slow fallback for arrays mixing scalars and objects, which `from_json` drops."""
    # Prefix every string in a copy of the text to distinguish real objects from strings that contain JSON objects.
    prefixed = extract_array_elements(
        F.regexp_replace(text, f'"({_STRING_BODY_PATTERN})"', '"_$1"'), f"_{field}"
    )

    def parse(element: Column, prefixed_element: Column) -> Column:
        return F.when(
            prefixed_element.startswith("{"), F.from_json(element, f"STRUCT<{schema}>")
        )

    return F.zip_with(extract_array_elements(text, field), prefixed, parse)


def replace_line_feeds(text: Column) -> Column:
    """Replace line feeds with carriage returns in any text. JSON validity and parsed values are unaffected."""
    return F.replace(text, F.lit("\n"), F.lit("\r"))


def to_single_line(text: Column) -> Column:
    """Remove line breaks from well-formed JSON. Unescaped ones only occur between tokens, so values are unchanged."""
    return F.replace(F.replace(text, F.lit("\n")), F.lit("\r"))
