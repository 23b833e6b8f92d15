"""Test column expressions against hand-computed results."""

import hashlib
from datetime import UTC, date, datetime

from pyspark.sql import Column, SparkSession

from feedwright.functions import naming, text, time


def assert_expression_results(
    spark: SparkSession, expression: Column, cases: dict, value_type: str = "string"
) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {value_type}"
    )
    results = input_df.select(expression).toArrow().column(0).to_pylist()
    assert dict(zip(cases, results, strict=True)) == cases


def test_to_number_accepts_only_finite_decimals_with_optional_space_padding(spark):
    valid_cases = {
        "12": 12.0,
        " -3.50 ": -3.5,
        ".00000": 0.0,
        "+4.": 4.0,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid_values = [
        None,
        "",
        " ",
        ".",
        "N/A",
        "NaN",
        "Infinity",
        "1e999",
        "x12",
        "1,5",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "٣",
    ]
    assert_expression_results(
        spark, text.to_number("value"), valid_cases | dict.fromkeys(invalid_values)
    )


def test_only_non_blank_text_is_flagged_as_malformed_number(spark):
    assert_expression_results(
        spark,
        text.is_garbled_number("value"),
        {None: False, "": False, "7": False, " ": True, "N/A": True},
    )


def test_whitespace_is_not_blank(spark):
    assert_expression_results(
        spark, text.is_blank("value"), {None: True, "": True, " ": False, "a": False}
    )
    assert_expression_results(
        spark,
        text.first_non_blank("value", default="other"),
        {None: "other", "": "other", " ": " "},
    )


def test_is_email_requires_full_match(spark):
    # All email addresses are synthetic.
    invalid_emails = [
        None,
        "",
        "ann",
        "ann@shop",
        " ann@x.example",
        "ann@x.example\n",
        "ann@x..example",
        "ñ@x.example",
    ]
    assert_expression_results(
        spark,
        text.is_email("value"),
        {"Ann.B+x@a-b.shop.example": True} | dict.fromkeys(invalid_emails, False),
    )


def test_label_and_company_suffix_expressions(spark):
    assert_expression_results(
        spark, naming.label("value", "value"), {"a": "a|a", None: "|"}
    )
    assert_expression_results(
        spark,
        naming.extract_label_id("value"),
        {"W1|Main|north": "W1", "W2": "W2", "|x": "", None: None},
    )
    assert_expression_results(
        spark,
        naming.strip_company_suffix("value"),
        {"North - X - Y": "North", "North-X": "North-X"},
    )


def test_attribute_code_is_suffix_of_case_insensitive_hash(spark):
    expected_code = hashlib.sha1("floresañil ".encode()).hexdigest()[15:]
    assert_expression_results(
        spark,
        naming.attribute_code("'Flores'", "value"),
        {"Añil ": expected_code, "AÑIL ": expected_code, None: None},
    )


def test_date_and_hour_truncation_use_utc(spark):
    end_of_day = datetime(2025, 3, 3, 23, 59, 59, 999_999, UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, UTC)
    assert_expression_results(
        spark,
        time.utc_date("value"),
        {end_of_day: date(2025, 3, 3), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    expected_hours = {
        timestamp: timestamp.replace(minute=0, second=0, microsecond=0)
        for timestamp in (end_of_day, pre_epoch)
    }
    assert_expression_results(
        spark, time.utc_hour("value"), expected_hours, "timestamp"
    )
    assert time.to_utc(datetime(2025, 3, 3)) == datetime(2025, 3, 3, tzinfo=UTC)
