"""Tests for text, period and price column expressions. The malformed values are synthetic."""

import csv
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricepanel.functions import periods, prices, text
from pricepanel.runtime.session import create_local_df
from tests.builders import values


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = create_local_df(spark, enumerate(inputs), f"place int, x {data_type}")
    return values(df.withColumn("result", function("x")), "result", by=["place"])


def assert_function_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_parse_price_handles_decimal_comma_and_thousands_separator(spark):
    cases = {"1.234,5": 1234.5, "12.5": 125.0, "7,25": 7.25, "-3": -3.0, "+,5e2": 50.0}
    assert_function_results(spark, prices.parse_price, cases)


def test_parse_price_returns_null_for_malformed_or_non_finite_values(spark):
    invalid_inputs = [
        None,
        "",
        "n.d.",
        "nan",
        "inf",
        "12d",
        "1f",
        "1 200",
        "1,2,3",
        "1e999",
        "-1e999",
        ".",
    ]
    assert_function_results(spark, prices.parse_price, dict.fromkeys(invalid_inputs))


def test_clean_text_strips_unicode_whitespace_and_keeps_na(spark):
    cases = {"\t a b\xa0": "a b", "\u2003\x85": None, "": None, None: None, "NA": "NA"}
    assert_function_results(spark, text.clean_text, cases)


def test_clean_zone_name_strips_apostrophes_then_whitespace(spark):
    cases = {
        "'OLD TOWN '": "OLD TOWN",
        "''": "",
        "' 'A' '": "'A'",
        " 'A'": "'A",
        None: None,
    }
    assert_function_results(spark, text.clean_zone_name, cases)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(';;"" a\xa0\x85', max_size=14), min_size=60, max_size=120))
def test_field_splitting_matches_csv_module(spark, lines):
    expected = [next(csv.reader([line], delimiter=";")) or [""] for line in lines]
    assert evaluate_column_function(spark, text.split_fields, lines) == expected
    expected_stripped = [[field.strip() for field in fields] for fields in expected]
    assert (
        evaluate_column_function(spark, text.stripped_fields, lines)
        == expected_stripped
    )
    expected_blank = [not "".join(fields).strip() for fields in expected]
    assert evaluate_column_function(spark, text.is_blank_line, lines) == expected_blank


def test_long_fields_and_lines_are_parsed_without_truncation(spark):
    field = 'ab;""' * 50_000
    assert evaluate_column_function(spark, text.split_fields, [f'x;"{field}"']) == [
        ["x", 'ab;"' * 50_000]
    ]
    assert evaluate_column_function(spark, text.is_blank_line, ['"" ;' * 50_000]) == [
        True
    ]


def test_period_arithmetic(spark):
    assert_function_results(
        spark, periods.next_period, {20251: 20252, 20252: 20261}, "int"
    )
    assert_function_results(
        spark, periods.period_label, {20041: "2004/1", None: None}, "int"
    )
    first, second = evaluate_column_function(
        spark, periods.period_ordinal, [20042, 20051], "int"
    )
    assert second - first == 1
    assert_function_results(
        spark,
        lambda x: periods.period_from_ordinal(col(x)),
        {first: 20042, second: 20051},
        "int",
    )


def test_banner_period_uses_only_first_match(spark):
    cases = {
        "x Semestre 2005/1 (segue Semestre 2004/2)": 20051,
        "Semestre 205/1 Semestre 2005/21": 20052,
        "Semestre 2005/3 Semestre 2005/1": None,
        "semestre 2005/1": None,
        "": None,
    }
    assert_function_results(spark, periods.banner_period, cases)


def test_whole_price_rounds_half_to_even_despite_floating_point_error(spark):
    midpoints = [n + 0.5 for n in range(1000, 1100)]
    noisy_midpoints = [math.exp(math.log(midpoint)) for midpoint in midpoints]
    assert evaluate_column_function(
        spark, prices.whole_price, noisy_midpoints, "double"
    ) == list(map(round, midpoints))
