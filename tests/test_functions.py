"""Tests for column expressions, using hand-computed expected values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, lit, transform

from polltide.functions import csv_text, dates, labels, numbers, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_cases(column_fn, dtype: str, cases: list[tuple]) -> None:
        df = spark.createDataFrame([(value,) for value, _ in cases], f"given {dtype}")
        assert [row[0] for row in df.select(column_fn(col("given"))).collect()] == [
            expected for _, expected in cases
        ]

    return assert_cases


def test_trim_removes_leading_and_trailing_unicode_whitespace(check):
    cases = [
        ("a b", "a b"),
        ("\t a\xa0", "a"),
        ("\N{EM SPACE}é\n", "é"),
        ("a\n", "a"),
        (" ", ""),
        (None, None),
    ]
    check(
        text.trim_whitespace,
        "string",
        [*cases, ("\N{ZERO WIDTH SPACE}a", "\N{ZERO WIDTH SPACE}a")],
    )


def test_strips_composed_and_decomposed_accents(check):
    cases = [
        ("Diseño", "Diseno"),
        ("n\N{COMBINING TILDE}", "n"),
        ("Dvořák Việt", "Dvorak Viet"),
        ("ß\xa0€", "ß\xa0€"),
    ]
    check(text.strip_accents, "string", cases)


def test_sentence_case_capitalises_only_first_letter(check):
    check(
        text.sentence_case,
        "string",
        [("panel EN Línea", "Panel en línea"), ("él", "Él"), ("", "")],
    )
    check(
        text.sentence_case,
        "string",
        [(" telefónica", " Telefónica"), ("(2) WEB", "(2) Web"), ("12", "12")],
    )


def test_snake_case_is_idempotent(check):
    cases = [
        ("Año (2024)", "ano_2024"),
        ("¿ID?", "id"),
        ("2º", "x2"),
        ("", "x"),
        ("__", "x"),
    ]
    check(
        text.snake_case,
        "string",
        cases + [(normalised, normalised) for _, normalised in cases],
    )


def test_duplicate_names_are_suffixed_until_unique(check):
    cases = [
        (["a", "b", "a", "a"], ["a", "b", "a_2", "a_3"]),
        (["a", "a", "a_2"], ["a", "a_2", "a_2_2"]),
        ([], []),
    ]
    check(
        text.make_names_unique,
        "array<string>",
        [*cases, (["a_2", "a_2_2", "a", "a"], ["a_2", "a_2_2", "a", "a_2_2_2"])],
    )


def test_wrapping_does_not_split_words(check):
    cases = [
        ("41% Otro", "41% Otro"),
        ("41% Ana de la Luz", "41% Ana de\nla Luz"),
        ("5% Extraordinariamente yo", "5%\nExtraordinariamente\nyo"),
        ("1234567890  b", "1234567890\n b"),
    ]
    check(lambda label: text.wrap_words(label, 10), "string", cases)


def test_parse_number_accepts_only_plain_decimals(check):
    valid_cases = [
        ("34.5", 34.5),
        ("\xa0+7 ", 7.0),
        ("-0.25", -0.25),
        ("999999999", 999999999.0),
    ]
    invalid_inputs = [
        "NE",
        "",
        "1,200",
        "34%",
        ".5",
        "5.",
        "1e2",
        "NaN",
        "1234567890",
        "٣",
        "1 2",
        None,
    ]
    check(
        numbers.parse_number,
        "string",
        valid_cases + [(cell, None) for cell in invalid_inputs],
    )


def test_parse_count_truncates_towards_zero(check):
    check(
        numbers.parse_count,
        "string",
        [("1200.9", 1200), ("-1.9", -1), ("+5.99999999999999999999", 5)],
    )


def test_parse_one_decimal_rounds_exact_input_half_to_even(check):
    cases = [
        ("2.45", 2.4),
        ("2.55", 2.6),
        ("2.35", 2.4),
        ("2.4500000000000000001", 2.5),
        ("3.1", 3.1),
        ("NE", None),
    ]
    check(numbers.parse_one_decimal, "string", cases)


def test_means_round_half_to_even_exactly(check):
    def compute_mean(pair):
        return numbers.rounded_mean(pair["total"], pair["n"], places=1).cast("double")

    cases = [
        ("0.5", 2, 0.2),
        ("0.7", 2, 0.4),
        ("0.750000000000000001", 3, 0.3),
        ("1", 3, 0.3),
        ("1", 0, None),
    ]
    check(
        compute_mean,
        "struct<total: decimal(38,18), n: bigint>",
        [((Decimal(total), n), expected) for total, n, expected in cases],
    )


def test_whole_percentages_ignore_floating_point_error(check):
    check(
        numbers.to_whole_percent,
        "double",
        [(0.405, 40), (0.415, 42), (0.545, 54), (0.575, 58), (None, None)],
    )


def test_number_formatting_never_shows_negative_zero(check):
    check(
        labels.format_one_decimal,
        "double",
        [(-0.04, "0.0"), (0.25, "0.2"), (0.35, "0.4"), (-1234.0, "-1234.0")],
    )
    check(
        labels.format_integer,
        "double",
        [(-0.2, "0"), (52.5, "52"), (53.5, "54"), (None, None)],
    )
    check(
        labels.format_thousands,
        "int",
        [(1200, "1,200"), (-1234567, "-1,234,567"), (None, None)],
    )


def test_dates_are_formatted_in_spanish(check):
    check(
        dates.format_short_date,
        "date",
        [(date(2024, 5, 2), "02-may-24"), (date(2003, 12, 31), "31-dic-03")],
    )
    check(
        dates.format_long_date,
        "date",
        [(date(2024, 9, 5), "05 de septiembre 2024"), (None, None)],
    )
    check(
        dates.format_cover_date,
        "date",
        [(date(2024, 5, 22), "MIÉRCOLES 22 DE MAYO DE 2024")],
    )


def test_calendar_helpers(check):
    check(
        dates.week_start,
        "date",
        [
            (date(2024, 5, 19), date(2024, 5, 13)),
            (date(2024, 5, 20), date(2024, 5, 20)),
        ],
    )
    timestamps = [
        datetime(2024, 5, 20, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    check(
        dates.utc_date,
        "timestamp",
        [(timestamp, timestamp.date()) for timestamp in timestamps],
    )


def test_csv_records_split_only_with_valid_quoting(check):
    def parse_cells(record):
        return transform(csv_text.split_cells(record), csv_text.unquote)

    long_cell = 'a"",' * 50_000
    valid_cases = [
        ("a,,b,", ["a", "", "b", ""]),
        ('"a,""b""",""', ['a,"b"', ""]),
        (f'"{long_cell}"', ['a",' * 50_000]),
    ]
    check(
        parse_cells,
        "string",
        valid_cases + [(record, None) for record in ('"a', 'a"b', '"a"b,c', ' "a"')],
    )


def test_csv_round_trip_preserves_cells(check):
    def round_trip(cells):
        records = csv_text.split_records(concat(csv_text.join_cells(cells), lit("\n")))
        return transform(csv_text.split_cells(records[0]), csv_text.unquote)

    cells = [" a ", 'say "hi", twice', "two\nlines\r", "é", '"', ""]
    check(round_trip, "array<string>", [(cells, cells)])
