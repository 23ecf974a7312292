"""Tests for parsing numbers, dates, codes, CSV lines and JSON."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, repeat, transform

from herdline.functions import keys, text
from herdline.sources.json_text import with_json_object


def assert_text_results(spark, column_fn, expected: dict) -> None:
    input_df = spark.createDataFrame([(value,) for value in expected], "text string")
    assert dict(input_df.select("text", column_fn(col("text"))).collect()) == expected


def test_parses_formatted_numbers(spark):
    valid = {
        "1,234,567": 1234567.0,
        "  12 ": 12.0,
        "-3.5": -3.5,
        ".5": 0.5,
        "+7.": 7.0,
        "1.2e+04": 12000.0,
    }
    invalid = [
        "(D)",
        "12d",
        "1f",
        "0x1F",
        "inf",
        "NaN",
        "",
        " ",
        ".",
        "1 000",
        "12\n",
        "١٢",
        "1e",
        "1e999",
        None,
    ]
    assert_text_results(spark, text.published_number, valid | dict.fromkeys(invalid))


def test_parses_integers(spark):
    valid = {
        "007": 7,
        "+5": 5,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    assert_text_results(
        spark,
        text.whole_number,
        valid | dict.fromkeys([str(2**63), "1.0", "1e3", " 4", "4 ", "-", "", None]),
    )


def test_parses_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "2020-13-01",
        "2020-1-01",
        "2020-01",
        "2020-01-01T00:00",
        " 2020-01-01",
        "0000-01-01",
    ]
    assert_text_results(
        spark, text.iso_date, {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid)
    )


def test_zero_fill_never_truncates(spark):
    assert_text_results(
        spark,
        lambda code: keys.zero_fill(code, 3),
        {"1": "001", "": "000", "0011": "0011", None: None},
    )


def test_extracts_tariff_codes(spark):
    valid = {"01.2.3 - a - b": "01.2.3", "1.2.3.4 - ": "1.2.3.4"}
    invalid = [
        "1.2 - a",
        "1.2.3.4.5 - a",
        "1.2.3",
        " 1.2.3 - a",
        "1.2.3  - a",
        "1.2.3 – a",
        "",
        None,
    ]
    assert_text_results(spark, keys.tariff_code, valid | dict.fromkeys(invalid))


def test_extracts_commodity_descriptions(spark):
    assert_text_results(
        spark,
        keys.commodity_description,
        {"1.2 - a - b": "a - b", "no code": "no code", "x\ny - z": "z"},
    )


def test_json_must_be_single_well_formed_object(spark):
    # The malformed documents are synthetic.
    malformed = [
        '{"a": "x"',
        '{"a": "x"} {}',
        '{"a": "x"},{}',
        "{'a': 'x'}",
        '{"a": NaN}',
        '[{"a": "x"}]',
        "5",
        "",
        None,
    ]
    malformed += [
        '{"a": "x"},"end of document"] junk',
        '{"a": "x"}]',
        '{"a": "\\q"}',
        '{"a": "\n"}',
        '{"a": 01}',
    ]
    valid = {' {"b": 1,\n"a": "x"} ': ("x",), '{"A": "x"}': (None,)}
    valid['{"a": "x", "b": {"c": 1, "c": 2}, "a": "y"}'] = ("y",)
    input_df = spark.createDataFrame(
        [(document,) for document in [*valid, *malformed]], "text string"
    )
    parsed_df = with_json_object(input_df, "parsed", "text", "struct<a:string>")
    assert dict(parsed_df.collect()) == valid | dict.fromkeys(malformed)


def test_oversized_json_raises_instead_of_being_treated_as_malformed(spark):
    body = concat(
        lit('{"a": "'), repeat(col("id").cast("string"), 130 * 2**20), lit('"}')
    )
    with pytest.raises(PySparkException, match="too large"):
        with_json_object(spark.range(1), "parsed", body, "struct<b:string>").collect()


def split_line(line):
    return transform(text.split_csv_line(line), text.field_text)


def test_csv_fields_with_malformed_quotes_are_kept_verbatim(spark):
    assert_text_results(
        spark,
        split_line,
        {
            'a"b,"c': ['a"b', '"c'],
            '"a"b,c"': ['"a"b', 'c"'],
            '"': ['"'],
            ' "a"': [' "a"'],
        },
    )
    assert_text_results(
        spark,
        split_line,
        {'x""y,"x""y"': ['x""y', 'x"y'], '"a"b"': ['"a"b"'], '"""': ['"""']},
    )


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=6), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_csv_lines_round_trip(spark, records):
    expected = {}
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for record in records:
            line = io.StringIO()
            csv.writer(line, quoting=quoting).writerow(record)
            expected[line.getvalue().removesuffix("\r\n")] = [
                field or None for field in record
            ]
    assert_text_results(spark, split_line, expected)
