"""Parse the raw feed into typed columns without dropping rows or failing on malformed values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bands import price_category
from tillhouse.functions.dates import PLAIN_FORMATS, detect_date_format, parse_timestamp
from tillhouse.functions.numbers import (
    line_amount,
    parse_currency,
    parse_number,
    positive_or_null,
)
from tillhouse.functions.text import null_if_missing
from tillhouse.operators.columns import transform_text_columns, override_where
from tillhouse.schemas import FEED_COLUMNS, QUANTITY


def parse_numbers(raw: DataFrame) -> DataFrame:
    """Parse ``quantity`` and ``price``, preserving zero and negative values."""
    return raw.withColumns(
        {
            "quantity": parse_number("quantity", QUANTITY),
            "price": parse_currency("price"),
        }
    )


def feed_numbers(raw: DataFrame) -> DataFrame:
    """Return each row's quantity, price and line amount before any corrections."""
    return parse_numbers(raw).select("quantity", "price", line_amount().alias("amount"))


def flag_refunds(df: DataFrame) -> DataFrame:
    """Flag negative prices in ``is_refund`` and make them positive. Zero prices become null."""
    return df.withColumns(
        {
            "is_refund": F.when(F.col("price") < 0, 1).otherwise(0),
            "price": positive_or_null(F.abs("price")),
        }
    )


def parse_feed(raw: DataFrame) -> DataFrame:
    """Parse dates and numbers, flag refunds, correct quantities and categorize prices.

    Placeholders such as ``nan`` and unparseable values become null. A quantity of zero or less is
    treated as a data entry error and set to 1.
    """
    parsed = (
        transform_text_columns(raw, null_if_missing, FEED_COLUMNS)
        .withColumn(
            "transaction_date", parse_timestamp("transaction_date", PLAIN_FORMATS)
        )
        .transform(parse_numbers)
        .transform(flag_refunds)
        .withColumn("price_category", price_category("price"))
    )
    return override_where(
        parsed, F.col("quantity") <= 0, {"quantity": F.lit(1).cast(QUANTITY)}
    )


def recover_dates(raw: DataFrame) -> DataFrame:
    """Parse dates in any supported format into ``parsed_at``.

    ``layout`` holds the detected format, or the reason the date could not be parsed.
    """
    parsed = raw.withColumn("parsed_at", parse_timestamp("transaction_date"))
    return parsed.withColumn(
        "layout", detect_date_format("transaction_date", "parsed_at")
    )


def refund_rows(raw: DataFrame) -> DataFrame:
    """Return every parsed refund, including duplicates.

    Adds the refund's value and a flag for whether cleaning retains the row.
    """
    parsed = parse_feed(raw)
    first_per_id = parsed.groupBy("transaction_id").agg(
        F.min("src_seq").alias("src_seq")
    )
    first_row_flags = first_per_id.select("src_seq", F.lit(True).alias("_is_first"))
    is_retained = F.col("_is_first").isNotNull() & F.col("customer_id").isNotNull()
    return (
        parsed.filter(F.col("is_refund") == 1)
        .join(first_row_flags, "src_seq", "left")
        .withColumns({"refund_value": line_amount(), "survives_cleaning": is_retained})
        .drop("_is_first")
    )
