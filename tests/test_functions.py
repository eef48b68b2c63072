"""Tests for column expressions against hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from reeltally.functions import keys, measures, payloads, text
from reeltally.functions.periods import DateRange, period_start
from tests import step_by_step
from tests.make import parse_utc
from tests.support import index_by_key, column, make_dataframe


def assert_expression_results(spark, expression, cases):
    df = make_dataframe(spark, "text string", [(raw,) for raw in cases])
    assert (
        index_by_key(df.withColumn("result", expression("text")), "text", "result")
        == cases
    )


def test_distributor_cleaning_trims_unicode_whitespace_and_nulls_blank_or_exact_na(
    spark,
):
    cases = {
        "\t\xa0A  b　\n": "A  b",
        "​A": "​A",
        "n/a": "n/a",
        "Unknown": "Unknown",
    }
    assert_expression_results(
        spark, text.unless_missing, cases | dict.fromkeys([" N/A ", " ", "", None])
    )


def test_titles_are_normalized(spark):
    assert_expression_results(
        spark, text.normalized_title, {"\xa0L'ÉTÉ \n\t De  Маяк ": "l'été de маяк"}
    )


def test_date_parsing_rejects_partial_invalid_and_untrimmed_dates(spark):
    valid = {
        "2020-1-5": date(2020, 1, 5),
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
    }
    invalid = [
        "2021",
        "2021-02-29",
        "2020-13-01",
        "0000-01-01",
        "2020-01-02 x",
        " 2020-01-02",
    ]
    assert_expression_results(
        spark,
        text.date_from_text,
        valid | dict.fromkeys([*invalid, "2020-01-02\n", None]),
    )


def test_integer_parsing_requires_ascii_digits_within_bigint_range(spark):
    valid = {"\xa0+012 ": 12, "-9223372036854775808": -(2**63)}
    invalid = ["9223372036854775808", "12.0", "1e3", "1 2", "١٢", "-", "", None]
    assert_expression_results(
        spark, text.integer_from_text, valid | dict.fromkeys(invalid)
    )


def test_decimal_parsing_rounds_half_up_to_scale_nine_and_rejects_overflow(spark):
    max_decimal = "9" * 29 + "." + "9" * 9
    valid = {
        " +12e-2\t": "0.12",
        "1.": "1",
        "-.5": "-0.5",
        "0.0000000005": "1e-9",
        "-0.0000000005": "-1e-9",
        "0.00000000049": "0",
        "0e99": "0",
        "1e-999999999": "0",
        max_decimal: max_decimal,
    }
    invalid = [
        max_decimal + "5",
        "1e29",
        "1e999999999",
        "1,000",
        "NaN",
        "1d",
        ".",
        "$5",
        "",
        None,
    ]
    cases = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, text.decimal_from_text, cases)


def test_timestamp_parsing_preserves_microseconds_and_applies_offsets(spark):
    valid = {
        "2024-01-05T04:00:00.000001+00:00": parse_utc("2024-01-05 04:00:00.000001"),
        "2024-01-05T04:00+01:30": parse_utc("2024-01-05 02:30"),
        "2024-01-05T04:00:00,5Z": parse_utc("2024-01-05 04:00:00.5"),
        "2024-01-05 04:00:00": parse_utc("2024-01-05 04:00"),
    }
    invalid = [
        "2024",
        "now",
        "04:00:00",
        "2024-01-05T25:00:00Z",
        "2024-01-05T04:00:00 CET",
    ]
    assert_expression_results(
        spark, text.timestamp_from_text, valid | dict.fromkeys(invalid)
    )


def test_extracts_only_top_level_scalars_from_single_valid_json_object(spark):
    valid = {
        '\n {"k": "[\\u00e9]"}\r': "[é]",
        '{"k": 2020}': "2020",
        '{"k": 2020.0}': "2020.0",
        '{"k": 7.50}': "7.5",
        '{"k": true}': "true",
        '{"k": "first", "k": "last"}': "last",
    }
    invalid = [
        *('{"K": 1}', '{"k": null}', '{"k": [1]}', '{"k": {}}', '{"a": {"k": 1}}'),
        *(
            '[{"k": 1}]',
            "{'k': 1}",
            '{"k": 1',
            '{"k": 1}}',
            '{"k": 1}{"k": 2}',
            "",
            None,
        ),
        *(
            '{"k": 1}}]<html>',
            '{"k": 1},"x":1',
            '{"k": 1}]',
            '{"k": 1},"x"',
            '{"k": 1},"x"] tail',
        ),
    ]
    assert_expression_results(
        spark,
        lambda name: payloads.get_scalar_text(payloads.parse_json_object(name), "k"),
        valid | dict.fromkeys(invalid),
    )


def test_movie_keys_match_reference_implementation(spark):
    day = date(2020, 1, 1)
    identities = [
        ("Alpha", day, "N/A"),
        ("Alpha", day, None),
        ("Alpha", day, "null"),
        ('a"b\\c/\b\t\n\f\r\x00\x1f\x7f é 灯 🎬 ', date(987, 6, 5), ""),
    ]
    df = make_dataframe(spark, "title string, day date, company string", identities)
    actual = column(
        df.select(keys.movie_key("title", "day", "company").alias("key")), "key"
    )
    assert actual == [step_by_step.movie_key(*identity) for identity in identities]
    assert actual[0] == 6941142696448584431
    assert len(set(actual)) == len(actual)


def test_decimal_arithmetic_preserves_scale(spark):
    amounts_df = make_dataframe(
        spark, "a decimal(38,9), b decimal(38,9)", [(Decimal("3e-9"), Decimal("2e-9"))]
    )
    a, b = col("a"), col("b")
    result = amounts_df.select(
        measures.difference(a, b), measures.exact_multiply(b, 10)
    ).first()
    assert tuple(result) == (Decimal("1e-9"), Decimal("2e-8"))


def test_subtraction_is_exact_at_max_precision(spark):
    max_decimal = "9" * 29 + "." + "9" * 9
    pairs = [
        (max_decimal, "1e-9"),
        (max_decimal, max_decimal),
        ("-0.5", "1e28"),
        (f"-{max_decimal}", "-0.25"),
    ]
    amounts_df = make_dataframe(
        spark, "a decimal(38,9), b decimal(38,9)", [map(Decimal, p) for p in pairs]
    )
    result_df = amounts_df.select(
        measures.difference(col("a"), col("b")).alias("difference")
    )
    expected = [max_decimal[:-1] + "8", "0", f"-{10**28}.5", f"-{'9' * 29}.749999999"]
    assert column(result_df, "difference") == list(map(Decimal, expected))


def test_rejects_invalid_date_range_and_grain(spark):
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2020, 1, 2), date(2020, 1, 1))
    with pytest.raises(ValueError, match="grain"):
        period_start("day", "fortnight")
