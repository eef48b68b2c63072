"""Helpers for schemaless JSON. Parse once with ``parse_json_object``, then extract fields."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    get,
    get_json_object,
    lit,
    regexp_like,
    schema_of_variant,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomized so that input cannot spoof the end of the wrapper array in ``parse_json_object``.
_END_SENTINEL = secrets.token_hex(16)


def parse_json_object(text: Column | str) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel and accepted only if the sentinel is the second element.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    starts_with_brace = regexp_like(text, lit(r"\A\s*+\{"))
    validated = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
    )
    return when(
        starts_with_brace, try_variant_get(get(validated, 0), "$[0]", "variant")
    )


def normalize_json_escapes(text: Column) -> Column:
    """Replace optional escape sequences in a JSON object string with their literal characters.

    Rewriting is kept to a minimum because the final fallback, needed for emoji, turns 7.0 into 7.
    """
    reserialized = get_json_object(text, "$")
    return (
        when(~text.contains("\\"), text)
        .when(~reserialized.contains("\\uD"), reserialized)
        .otherwise(to_json(parse_json_object(text)))
    )


def get_json_field(document: Column | str, name: str) -> Column:
    """Extract a top-level field as a variant, or null if it is absent. Keys are case-sensitive."""
    return try_variant_get(document, f"$.{name}", "variant")


def get_scalar_text(document: Column | str, name: str) -> Column:
    """Extract a top-level scalar as a string, or null if the field is absent, null or nested.

    Numbers are normalized but keep the decimal point: ``7.50`` -> ``7.5``, ``7.00`` -> ``7.0``.
    """
    variant_type = schema_of_variant(get_json_field(document, name))
    text = try_variant_get(document, f"$.{name}", "string")
    # Integers of up to 18 digits parse as BIGINT, so a scale-0 decimal had a point in the source.
    needs_decimal_point = variant_type.rlike(r"^DECIMAL\((\d|1[0-8]),0\)")
    return when(needs_decimal_point, concat(text, lit(".0"))).when(
        ~variant_type.rlike("^(ARRAY|OBJECT)"), text
    )


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',"
        " 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return coalesce(try_element_at(type_map, variant_type), lit("number"))
