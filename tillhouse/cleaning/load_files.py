"""Prepare rows for the warehouse's initial and delta load files.

Cleaning is minimal because the warehouse applies its own: duplicates, negative quantities and nulls
are all kept. Prices are converted to absolute values, so refunds look like sales downstream.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bands import amount_tier
from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.labels import product_label
from tillhouse.functions.numbers import line_amount, parse_number, parse_number_lenient
from tillhouse.functions.text import null_if_missing
from tillhouse.operators.columns import transform_text_columns, override_where
from tillhouse.operators.ranking import rank_rows
from tillhouse.schemas import FEED_COLUMNS, PRICE, QUANTITY

INITIAL = "initial"
DELTA = "delta"
INITIAL_FRACTION = 0.9


def filter_parseable_dates(raw: DataFrame) -> DataFrame:
    """Return raw rows whose date can be parsed in a supported format."""
    return raw.filter(parse_timestamp("transaction_date").isNotNull())


def split_by_time(raw: DataFrame, fraction: float = INITIAL_FRACTION) -> DataFrame:
    """Split rows with parseable dates, assigning the oldest ``fraction`` to the initial file.

    ``position`` is the chronological row number and ``load_file`` is ``initial`` or ``delta``.
    The date column keeps its raw string value.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the initial fraction must lie between 0 and 1, got {fraction}"
        )
    ratio = Fraction(fraction).limit_denominator(10**6)
    dated = raw.withColumn("_moment", parse_timestamp("transaction_date")).dropna(
        subset="_moment"
    )
    ranked = rank_rows(dated, ["_moment", "src_seq"], rank="position", size="_rows")
    is_initial = (
        F.col("position") * ratio.denominator <= F.col("_rows") * ratio.numerator
    )
    load_file = F.when(is_initial, INITIAL).otherwise(DELTA)
    return ranked.select(
        "src_seq", load_file.alias("load_file"), "position", *FEED_COLUMNS
    )


def apply_load_file_rules(raw: DataFrame) -> DataFrame:
    """Parse numbers, standardize product names, and add ``total_amount`` and ``value_tier``."""
    parsed = transform_text_columns(raw, null_if_missing, FEED_COLUMNS).withColumns(
        {
            "product_name": product_label("product_name"),
            "quantity": parse_number("quantity", QUANTITY),
            "price": F.abs(parse_number_lenient("price", PRICE)),
        }
    )
    with_amount = parsed.withColumn("total_amount", line_amount())
    return with_amount.withColumn("value_tier", amount_tier("total_amount"))


def override_first_customer_tier(load_rows: DataFrame, tier: str = "High") -> DataFrame:
    """Return the delta rows, with the initial file's first customer reassigned to ``tier``.

    ``former_tier`` holds the original tier, and ``overridden`` flags that customer's rows.
    """
    candidates = load_rows.filter(
        (F.col("load_file") == INITIAL) & F.col("customer_id").isNotNull()
    )
    first_customer_id = candidates.agg(F.min_by("customer_id", "position")).scalar()
    delta = load_rows.filter(F.col("load_file") == DELTA).withColumns(
        {
            "former_tier": F.col("value_tier"),
            "overridden": F.coalesce(
                F.col("customer_id") == first_customer_id, F.lit(False)
            ),
        }
    )
    return override_where(delta, F.col("overridden"), {"value_tier": tier})
