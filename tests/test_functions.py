"""Tests for column expressions on inputs where Spark built-ins fail or give misleading results."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from motorledger.functions.dates import (
    date_from_parts,
    parse_named_file_date,
    parse_numeric_file_date,
)
from motorledger.functions.numbers import parse_integer
from motorledger.functions.text import (
    normalize_key,
    normalize_name,
    is_blank,
    label,
    zero_pad,
)
from motorledger.sources.layouts import deduplicate_headers
from tests.plain_workbooks import whole


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(expression, cases, schema="x string"):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = spark.createDataFrame(rows, schema).select(expression).collect()
        return dict(zip(cases, (row[0] for row in results)))

    return run


def test_normalize_key_removes_all_unicode_whitespace(evaluate):
    cases = {" V 1\t": "V1", "V\xa01\u3000": "V1", "V1\n": "V1", "vñ": "vñ"}
    cases |= dict.fromkeys([" \x85", "", None])
    assert evaluate(normalize_key("x"), cases) == cases


def test_is_blank_detects_empty_and_whitespace_only_text(evaluate):
    cases = {"": True, " \xa0\n": True, " a\n": False, None: None}
    assert evaluate(is_blank(col("x")), cases) == cases


def test_zero_pad_does_not_truncate(evaluate):
    cases = {5: "05", 12: "12", 123: "123", None: None}
    assert evaluate(zero_pad(col("x"), 2), cases, "x int") == cases


def test_label_renders_null_parts_as_na(evaluate):
    cases = {7: "LEASING 7", None: "LEASING NA"}
    assert evaluate(label(lit("LEASING"), col("x")), cases, "x int") == cases


def test_normalize_name_keeps_base_letters_and_digits(evaluate):
    cases = {"CÚCUTA Nº 2 (Ñ)": "CUCUTAN2N", "ÉØỆ": "EE", "#": ""}
    assert evaluate(normalize_name("x"), cases) == cases


def test_date_from_parts_returns_null_for_invalid_dates(evaluate):
    invalid_dates = [
        (2022, 2, 29),
        (2022, None, 3),
        (2022, 13, 1),
        (999, 1, 1),
        (2022, 1, -(2**31)),
    ]
    cases = {
        (2024, 2, 29): date(2024, 2, 29),
        (9999, 12, 31): date.max,
    } | dict.fromkeys(invalid_dates)
    assert (
        evaluate(date_from_parts(*map(col, "ymd")), cases, "y int, m int, d int")
        == cases
    )


def test_parses_numeric_date_from_file_name(evaluate):
    invalid_names = [
        "31.022022",
        "01.010999",
        "~$15.032022",
        "1.032022.x",
        "15-032022",
        "١٥.032022",
        "",
    ]
    cases = {"15.032022_v2.xlsx": date(2022, 3, 15)} | dict.fromkeys(invalid_names)
    assert evaluate(parse_numeric_file_date("x"), cases) == cases


def test_parses_english_month_date_from_file_name(evaluate):
    cases = {"28-fEb.xlsx": date(2022, 2, 28), "01-Marzo": date(2022, 3, 1)}
    cases |= dict.fromkeys(["29-Feb", "15-Ene", "00-Jan", "1-Jan"])
    assert evaluate(parse_named_file_date("x", date(2022, 12, 1)), cases) == cases


def test_parse_integer_is_exact(evaluate):
    cases = {
        "07": 7,
        "7.0": 7,
        "-7.": -7,
        "7E+09": 7 * 10**9,
        "700e-2": 7,
        "0e99999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
    }
    invalid_inputs = [
        "7-4",
        "7.5",
        "1e-40",
        "1e99999999999",
        "9223372036854775808",
        "7\n",
    ]
    cases |= dict.fromkeys(
        [*invalid_inputs, ".", "NaN", "7d", "7." + "0" * 40 + "1", "", None]
    )
    assert evaluate(parse_integer(col("x"), "bigint"), cases) == cases


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_parse_integer_matches_reference_implementation(evaluate, rng):
    texts = ["".join(rng.choices("00019.e-+", k=rng.randint(1, 6))) for _ in range(500)]
    assert evaluate(parse_integer(col("x"), "int"), texts) == {
        t: whole(t, 32) for t in texts
    }


def test_duplicate_and_null_headers_get_position_suffix(spark):
    header = lit(["PRENDA", None, "prenda", "PRENDA"])
    names = spark.range(1).select(deduplicate_headers(header)).first()[0]
    assert names == ["PRENDA...1", "...2", "prenda", "PRENDA...4"]
