"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import evaluate
from tillhouse.functions import bands, csv_lines, dates, labels, numbers, text
from tillhouse.schemas import PRICE, QUANTITY
from tillhouse.sources.lookups import create_lookup_table


def check(spark, expression, expected, input_type="string"):
    assert evaluate(spark, expression, expected, input_type) == expected


def test_null_if_missing_matches_only_exact_placeholders(spark):
    expected = {
        "": None,
        "nan": None,
        "<NA>": None,
        "Nan": "Nan",
        " nan": " nan",
        " ": " ",
    }
    check(spark, text.null_if_missing("v"), expected)


def test_trim_keeps_tabs_and_strip_removes_them(spark):
    check(spark, text.trim_to_null("v"), {"  ": None, " a\t ": "a\t", "\xa0": "\xa0"})
    check(spark, text.strip("v"), {"\t a  b\xa0\u3000\n": "a  b", " ": "", None: None})


def test_strip_is_fast_on_long_inner_whitespace(spark):
    padded = f"a{' ' * 500_000}b"
    check(spark, F.length(text.strip("v")), {padded: len(padded)})


def test_case_normalization(spark):
    check(
        spark,
        text.capitalize("v"),
        {"coffee MACHINE": "Coffee machine", " c1": " c1", "": ""},
    )
    check(spark, text.title_case("v"), {" coffee MACHINE\t": "Coffee Machine"})
    check(
        spark,
        labels.payment_spelling("v"),
        {" pay\tPAL": "Paypal", " ": "", None: None},
    )


def test_parse_number_rounds_half_away_from_zero_and_nulls_invalid_input(spark):
    valid = {
        "1.015": "1.02",
        "-1.015": "-1.02",
        " +.5 ": "0.5",
        "1.5e2": "150",
        "5.": "5",
    }
    invalid = [
        "1,200",
        "12d",
        "Infinity",
        "nan",
        "\t4",
        "4\n",
        "٣",
        "",
        ".",
        "99999999.995",
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(spark, numbers.parse_number("v", QUANTITY), expected)


def test_extreme_exponents_do_not_fail_the_job(spark):
    expected = {
        "1e-999999999": 0,
        "0e999": 0,
        "1e999999999999": None,
        "1e-000002": Decimal("0.01"),
    }
    check(spark, numbers.parse_number("v", PRICE), expected)


def test_currency_parser_allows_only_dollar_signs_and_lenient_parser_allows_any_symbol(
    spark,
):
    check(
        spark,
        numbers.parse_currency("v"),
        {"-$3": -3, "$-3": -3, "€3": None, "$2,259": None},
    )
    lenient_cases = {
        "$2,259 net": 2259,
        "€3": 3,
        "1.2.3": None,
        "--5": None,
        "free": None,
        "-": None,
    }
    check(spark, numbers.parse_number_lenient("v", PRICE), lenient_cases)


def test_parse_integer(spark):
    expected = {
        "3.00": 3,
        "+2": 2,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3.": None,
    }
    check(spark, numbers.parse_integer("v"), expected | {"3.5": None, "1e2": None})


def test_mean_price_is_rounded_only_once(spark):
    # The mean is 0.00499997, which would round up to 0.01 if first rounded to six decimal places.
    price = F.when(F.col("id") < 100_000, Decimal("0.01")).otherwise(0).cast(PRICE)
    assert spark.range(200_001).agg(numbers.mean_price(price)).first()[0] == 0
    assert spark.range(200_000).agg(numbers.mean_price(price)).first()[0] == Decimal(
        "0.01"
    )


def test_invalid_dates_parse_to_null_without_rollover(spark):
    invalid_dates = [
        "2023-02-29",
        "2023-13-01",
        "0000-01-01",
        "13/01/2023",
        "2023-01-01 24:00:00",
    ]
    check(
        spark,
        dates.parse_timestamp("v"),
        dict.fromkeys([*invalid_dates, "2023", "2023-1-5"]),
    )


def test_date_format_parsing_and_detection(spark):
    leap_day = datetime(2024, 2, 29)
    check(
        spark,
        dates.parse_timestamp("v"),
        {" 02/29/2024 ": leap_day, "2024/02/29": leap_day},
    )
    plain_cases = {
        "2024-02-29": leap_day,
        "2024-02-29T00:00:00": None,
        "2024/02/29": None,
    }
    check(spark, dates.parse_timestamp("v", dates.PLAIN_FORMATS), plain_cases)
    expected_formats = {
        "2024-02-29T10:00:00": "iso_datetime",
        "2023-02-29": "invalid",
        "  ": "missing",
    }
    check(
        spark,
        dates.detect_date_format("v", dates.parse_timestamp("v")),
        expected_formats,
    )


def test_timestamps_ignore_session_time_zone_dst_gap(spark):
    timestamp = dates.parse_timestamp("v")
    check(spark, timestamp, {"2022-09-11 00:30:00": datetime(2022, 9, 11, 0, 30)})
    latest = dates.timestamp_literal(datetime(2022, 9, 12, 0, 30))
    expected = {
        "2022-09-11 00:30:00": 2,
        "2022-09-11 00:30:01": 1,
        "2022-09-10 00:30:00": 3,
    }
    check(spark, dates.recency_days(timestamp, latest), expected)


def test_calendar_attributes(spark):
    timestamp = dates.parse_timestamp("v")
    attributes = F.array(
        dates.weekday_name(timestamp),
        dates.month_name(timestamp),
        dates.month_label(timestamp),
    )
    expected = {
        "0001-01-01": ["Monday", "January", "0001-01"],
        "2023-12-31 23:59:59": ["Sunday", "December", "2023-12"],
    }
    check(spark, attributes, expected)
    months = dates.month_sequence("v", F.lit(date(2024, 1, 2)))
    check(
        spark,
        months,
        {date(2023, 12, 31): [date(2023, 12, 1), date(2024, 1, 1)]},
        "date",
    )


def test_warehouse_label_rules_are_stricter_than_analytics_rules(spark):
    common_cases = {
        "h": "Headphones",
        " Phone": "Smartphone",
        "cof": "Coffee Machine",
        None: "Other",
    }
    check(
        spark,
        labels.product_label("v"),
        common_cases | {"earbuds": "Headphones", "\tl": "Laptop"},
    )
    warehouse_label = labels.product_label(
        "v", labels.WAREHOUSE_PRODUCT_PREFIXES, labels.SPACES_ONLY
    )
    check(spark, warehouse_label, common_cases | {"earbuds": "Other", "\tl": "Other"})
    check(
        spark,
        labels.status_label("v"),
        {"COMPLETE\xa0": "Completed", "x": "Not specified"},
    )
    check(
        spark,
        labels.status_label("v", labels.SPACES_ONLY),
        {"complete\t": "Not specified"},
    )


def test_payment_labels(spark):
    expected = {
        "pay pal": "PayPal",
        "credit_card": "Credit Card",
        "paypal cashback": "PayPal",
    }
    check(
        spark,
        labels.payment_label("v"),
        expected | {"Wire": None, "credit cards": None},
    )


def test_boundary_values_fall_in_lower_band(spark):
    prices = {
        None: "Standard",
        500.0: "Standard",
        500.01: "High",
        1000.0: "High",
        1e4: "Premium",
    }
    check(spark, bands.price_band("v"), prices, "double")
    amounts = {
        None: "Low",
        100.0: "Low",
        100.01: "Medium",
        1000.0: "Medium",
        1000.01: "High",
    }
    check(spark, bands.amount_tier("v"), amounts, "double")
    ages = {None: "unknown", 30: "0-30", 31: "31-60", 90: "61-90", 91: "90+"}
    check(spark, bands.age_group("v"), ages, "int")
    severities = {None: None, 29: None, 30: "warning", 90: "warning", 91: "critical"}
    check(spark, bands.inactivity_severity("v"), severities, "int")


def test_band_requires_one_more_label_than_edges():
    with pytest.raises(ValueError, match="need 2 labels"):
        bands.band("v", [1], ["only"])


def test_csv_lines_are_split_strictly(spark):
    expected = {
        " a ,,b,": [" a ", "", "b", ""],
        '"a,b","say ""hi""","",c\\': ["a,b", 'say "hi"', "", "c\\"],
        '""""': ['"'],
    }
    malformed = dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"a""'])
    check(spark, csv_lines.split_fields(F.col("v")), expected | malformed)
    headers = {'\ufeff"Id", Unit Price ': ["id", "unit_price"]}
    check(spark, csv_lines.parse_header(F.col("v")), headers)


def test_long_csv_line_does_not_cause_stack_overflow(spark):
    line = '"' + 'a""' * 100_000 + '"' + ",x" * 100_000
    fields = csv_lines.split_fields(F.col("v"))
    sizes = create_lookup_table(spark, [(line,)], "v string").select(
        F.size(fields), F.length(fields[0])
    )
    assert tuple(sizes.first()) == (100_001, 200_000)
