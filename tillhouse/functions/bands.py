"""Bucket numeric values into labelled bands. Upper bounds are inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column

from tillhouse.functions.conditions import ColumnOrName, as_column, first_match

VALUE_TIERS = ("Low", "Medium", "High")

# Business thresholds: unit prices, line amounts and days without a purchase.
HIGH_PRICE = 500
PREMIUM_PRICE = 1000
AMOUNT_TIER_THRESHOLDS = (100, 1000)
WARNING_DAYS = 30
OVERDUE_DAYS = 90
AGE_THRESHOLDS = (WARNING_DAYS, 60, OVERDUE_DAYS)


def band(
    value: ColumnOrName, thresholds: Sequence, labels: Sequence, if_null: object = None
) -> Column:
    """Return the label for the first threshold that is greater than or equal to the value.

    ``thresholds`` must be ascending and may be literals or columns. Values above every threshold
    get the last label.
    """
    if len(labels) != len(thresholds) + 1:
        raise ValueError(
            f"{len(thresholds)} edges need {len(thresholds) + 1} labels, got {len(labels)}"
        )
    value = as_column(value)
    cases = [
        (value <= threshold, label) for threshold, label in zip(thresholds, labels)
    ]
    return first_match([(value.isNull(), if_null), *cases], labels[-1])


def price_category(price: ColumnOrName) -> Column:
    """Classify a price as Standard or High; null maps to Standard."""
    return band(price, [HIGH_PRICE], ["Standard", "High"], if_null="Standard")


def price_band(price: ColumnOrName) -> Column:
    """Classify a price as Standard, High or Premium; null maps to Standard."""
    labels = ["Standard", "High", "Premium"]
    return band(price, [HIGH_PRICE, PREMIUM_PRICE], labels, if_null="Standard")


def amount_tier(amount: ColumnOrName) -> Column:
    """Classify an amount as Low, Medium or High using fixed thresholds; null maps to Low."""
    return band(amount, AMOUNT_TIER_THRESHOLDS, VALUE_TIERS, if_null=VALUE_TIERS[0])


def age_group(days: ColumnOrName, thresholds: Sequence[int] = AGE_THRESHOLDS) -> Column:
    """Bucket days into ranges such as ``0-30``, ``31-60`` or ``90+``; null maps to ``unknown``."""
    lower_bounds = [0, *(threshold + 1 for threshold in thresholds)]
    labels = [f"{start}-{end}" for start, end in zip(lower_bounds, thresholds)]
    return band(days, thresholds, [*labels, f"{thresholds[-1]}+"], if_null="unknown")


def inactivity_severity(days: ColumnOrName) -> Column:
    """Return ``warning`` for 30 to 90 whole days, ``critical`` above 90, and null below 30."""
    return band(days, [WARNING_DAYS - 1, OVERDUE_DAYS], [None, "warning", "critical"])
