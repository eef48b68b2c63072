"""Parse revenue CSV files: a header line, then six positional fields per record, read as strings.

A quoted field may contain commas, line breaks and doubled quotes. An unquoted empty field is null
and a quoted one is the empty string. A file with an unclosed quote or a wrong field count is
marked unreadable and yields no records; other files are unaffected.

Spark's CSV source is unsuitable: it accepts an unclosed quote at EOF, normalizes line breaks
inside titles (which changes their keys), and reads each multiline file in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)

from reeltally.operators.ordered import running_totals
from reeltally.session import materialize
from reeltally.sources.inbox import Inbox
from reeltally.sources.tables import RAW_REVENUE_FIELDS

# When reading from disk, a quoted field spanning more lines than this is treated as unclosed.
MOST_LINES_PER_RECORD = 250_000

_FILE_COLUMNS = ("file_uri", "uploaded_at", "readable")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_HEADER = r"\A[^\n]*+"
_FIELD = r'(?:(?:"[^"]*+")++|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD}){{{len(RAW_REVENUE_FIELDS) - 1}}}"
_WHOLE_RECORD = rf"\A{_RECORD}\z"
_NEXT_RECORD_OR_REST = rf"\G(?:\r?\n)*+({_RECORD}(?=\r?\n|\z)|(?s:.++))"

# A quote in the middle of a field is a literal character and does not start a quoted field.
_STRAY_QUOTE = r'[^,"]"[^,"\r]'


@dataclass(frozen=True)
class CsvLoad:
    """The result of reading a set of CSV files.

    ``files`` has ``file_uri``, ``uploaded_at`` and ``readable``. ``records`` has ``file_uri`` and
    the six fields, for readable files only.
    """

    files: DataFrame
    records: DataFrame


def parse_csv_texts(uploads: DataFrame) -> CsvLoad:
    """Parse CSV files stored one per row in the ``file_text`` column.

    Each file is split into records in a single pass. At the first malformed record, the rest of
    the file becomes the last element. Records are rebalanced across tasks before field parsing.
    """
    body = regexp_replace("file_text", _HEADER, "")
    is_last_record_valid = try_element_at("parts", lit(-1)).rlike(_WHOLE_RECORD)
    parsed = materialize(
        uploads.withColumn("parts", regexp_extract_all(body, lit(_NEXT_RECORD_OR_REST)))
        .withColumn("readable", coalesce(is_last_record_valid, lit(True)))
        .selectExpr(
            *_FILE_COLUMNS,
            "posexplode_outer(if(readable, parts, NULL)) AS (place, record)",
        ),
        "csv-records",
    )
    records = parsed.filter("record IS NOT NULL").hint("rebalance")
    return CsvLoad(
        parsed.filter("coalesce(place, 0) = 0").select(*_FILE_COLUMNS),
        _parse_fields(records),
    )


def read_csv_files(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> CsvLoad:
    """Read every file in an ``Inbox``, splitting large files across tasks.

    ``skip`` lists the ``file_uri`` and ``uploaded_at`` of files to exclude.
    """
    inbox = Inbox(spark, path)
    listing = inbox.listing()
    if skip is not None:
        listing = listing.join(skip, ["file_uri", "uploaded_at"], "left_anti")
    listing = materialize(listing, "csv-listing")
    records = _assemble_records(
        _add_line_numbers(inbox.lines(listing)).filter("number > 1")
    )

    is_valid = col("record").rlike(_WHOLE_RECORD)
    file_validity = records.groupBy("file_uri").agg(
        bool_and(is_valid).alias("readable")
    )
    files = (
        listing.join(file_validity, "file_uri", "left")
        .fillna(True)
        .select(*_FILE_COLUMNS)
    )
    files = materialize(files, "csv-files")
    return CsvLoad(
        files,
        _parse_fields(records.join(files.filter("readable"), "file_uri", "left_semi")),
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file, using in-block positions and per-block line counts."""
    lines = materialize(lines, "csv-lines")
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_uri").orderBy("block")
    )
    offsets = lines.groupBy("file_uri", "block").agg(
        (running_count - F.max("place")).alias("offset")
    )
    return lines.join(
        materialize(offsets, "csv-blocks"), ["file_uri", "block"]
    ).selectExpr("file_uri", "place + offset AS number", "value")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records and drop empty lines between records.

    A multiline record starts and ends on a line with an odd number of quotes. Only these few
    boundary lines are sorted and paired; lines outside a pair are single-line records. A pair that
    exceeds ``MOST_LINES_PER_RECORD`` is not merged, so its opening line makes the file unreadable.
    """
    num_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    boundaries = lines.filter(
        (num_quotes % 2 == 1) & ~col("value").rlike(_STRAY_QUOTE)
    ).drop("value")
    span_lines = (
        running_totals(boundaries, ["number"], {"edge": lit(1)}, group=["file_uri"])
        .groupBy("file_uri", expr("(edge + 1) div 2"))
        .agg(F.min("number").alias("start"), F.max("number").alias("stop"))
        .filter(col("stop") - col("start") < MOST_LINES_PER_RECORD)
        .selectExpr("file_uri", "start", "explode(sequence(start, stop)) AS number")
    )
    span_lines = materialize(span_lines, "csv-spans")

    sorted_lines = sort_array(collect_list(struct("number", "value")))
    multiline_records = (
        lines.join(span_lines, ["file_uri", "number"])
        .groupBy("file_uri", col("start").alias("number"))
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    return (
        lines.join(span_lines, ["file_uri", "number"], "left_anti")
        .filter(~col("value").isin("", "\r"))
        .unionByName(multiline_records)
        .select("file_uri", regexp_replace("value", r"\r\z", "").alias("record"))
    )


def _parse_fields(records: DataFrame) -> DataFrame:
    fields = regexp_extract_all(concat("record", lit(",")), lit(f"({_FIELD}),"))
    return records.withColumn("fields", fields).select(
        "file_uri",
        *(
            _unquote_field(get("fields", i)).alias(name)
            for i, name in enumerate(RAW_REVENUE_FIELDS)
        ),
    )


def _unquote_field(raw_field: Column) -> Column:
    inside_quotes = substring(raw_field, 2, length(raw_field) - 2)
    unquoted = replace(inside_quotes, lit('""'), lit('"'))
    return when(raw_field.startswith('"'), unquoted).when(raw_field != "", raw_field)
