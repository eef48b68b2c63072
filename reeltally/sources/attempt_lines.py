"""JSON Lines format for attempts: one object per line, with twelve fields and payload nested."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    rtrim,
    schema_of_variant,
    split,
    struct,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField

from reeltally.functions.payloads import (
    get_json_field,
    parse_json_object,
    normalize_json_escapes,
)
from reeltally.functions.text import is_blank, timestamp_from_text
from reeltally.sources.tables import ATTEMPT

MALFORMED = "malformed"
INCOMPLETE = "incomplete"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def serialize_attempt() -> Column:
    """Serialize an attempt as one JSON line. A payload that is not a JSON object becomes null."""
    payload = col("payload")
    single_line = regexp_replace(normalize_json_escapes(payload), r"[\r\n]\s*", "")
    payload_json = when(parse_json_object(payload).isNotNull(), single_line).otherwise(
        "null"
    )
    fields_json = to_json(struct(*ATTEMPT.columns).dropFields("payload"), _JSON_OPTIONS)
    return concat(
        rtrim(fields_json, lit("}")), lit(',"payload":'), payload_json, lit("}")
    )


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per non-blank ``line``, keeping original line numbers.

    Rows are rebalanced across partitions so that large files are parsed in parallel.
    """
    return (
        files_df.select(
            "*", posexplode(split("file_text", "\n")).alias("line_number", "line")
        )
        .drop("file_text")
        .filter(~is_blank("line"))
        .withColumn("line_number", col("line_number").cast("bigint") + 1)
        .hint("rebalance")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into typed attempt fields and record any validation error in ``fault``.

    A line is malformed if it is not a JSON object or a value has the wrong JSON type, and
    incomplete if it lacks a required field. Spark's JSON source would accept both because it
    coerces any value to a string and does not enforce ``NOT NULL``.
    """
    documents_df = lines_df.withColumn("_document", parse_json_object("line"))
    typed_df = documents_df.select(
        "*",
        *(_extract_typed_field(field).alias(field.name) for field in ATTEMPT.schema),
    )

    type_mismatches = [
        expr(
            f"{name} IS NULL AND try_variant_get(_document, '$.{name}', 'string') IS NOT NULL"
        )
        for name in ATTEMPT.columns
    ]
    null_violations = [
        isnull(field.name) for field in ATTEMPT.schema if not field.nullable
    ]
    error_type = when(
        reduce(or_, type_mismatches, isnull("_document")), MALFORMED
    ).when(reduce(or_, null_violations), INCOMPLETE)
    return typed_df.withColumn("fault", error_type).drop("line", "_document")


def validate_files(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Count lines and errors per file. Files without errors, including empty ones, are readable."""
    error_type = col("fault")
    return (
        files_df.select("file_uri")
        .unionByName(
            parsed_df.select("file_uri", "line_number", "fault"),
            allowMissingColumns=True,
        )
        .groupBy("file_uri")
        .agg(
            count("line_number").alias("line_count"),
            count_if(error_type == MALFORMED).alias("malformed_lines"),
            count_if(error_type == INCOMPLETE).alias("incomplete_lines"),
            F.min(when(error_type.isNotNull(), col("line_number"))).alias(
                "first_bad_line"
            ),
        )
        .withColumn("readable", isnull("first_bad_line"))
    )


def filter_readable_lines(
    parsed_df: DataFrame, file_column: str = "file_uri"
) -> DataFrame:
    """Keep only the lines from files with no validation errors."""
    invalid_files_df = (
        parsed_df.filter(isnotnull("fault")).select(file_column).distinct()
    )
    return parsed_df.join(invalid_files_df, file_column, "left_anti").drop("fault")


def _extract_typed_field(field: StructField) -> Column:
    """Extract a field's value, or null if its JSON type does not match the schema."""
    value = get_json_field("_document", field.name)
    json_type = schema_of_variant(value)
    expected_type = field.dataType.simpleString().upper()
    if field.name == "payload":
        # Extract objects from the raw line because a variant would not preserve number formatting.
        raw_json = when(
            json_type.startswith("OBJECT"), get_json_object("line", "$.payload")
        )
        return coalesce(raw_json, nullif(to_json(value), lit("null")))
    if expected_type == "TIMESTAMP":
        return when(
            json_type == "STRING", timestamp_from_text(value.try_cast("string"))
        )
    return when(json_type == expected_type, try_variant_get(value, "$", expected_type))
