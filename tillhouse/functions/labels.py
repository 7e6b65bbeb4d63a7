"""Standard labels for products, statuses, payment methods and customer segments.

Analytics and the warehouse normalize labels slightly differently. Both publish their results, so
both rule sets are kept: the warehouse trims only spaces, not other whitespace, and does not
recognize the ``ear`` prefix.
"""

import re
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.conditions import ColumnOrName, as_column, first_match
from tillhouse.functions.text import capitalize, lower_without_whitespace

COMPLETED = "Completed"
PENDING = "Pending"
FAILED = "Failed"
UNSPECIFIED_STATUS = "Not specified"
OTHER_PRODUCT = "Other"
UNKNOWN = "Unknown"

CHAMPIONS = "Champions"
AT_RISK = "At Risk"
NEWBIES = "Newbies"
SLEEPING = "Sleeping"
SEGMENTS = (CHAMPIONS, AT_RISK, NEWBIES, SLEEPING)
WINBACK_SEGMENTS = (AT_RISK, SLEEPING)

# Product category by lowercase name prefix; point-of-sale systems truncate names at any length.
PRODUCT_PREFIXES = {
    "h": "Headphones",
    "ear": "Headphones",
    "s": "Smartphone",
    "phone": "Smartphone",
    "c": "Coffee Machine",
    "t": "Tablet",
    "l": "Laptop",
}
WAREHOUSE_PRODUCT_PREFIXES = {
    prefix: product for prefix, product in PRODUCT_PREFIXES.items() if prefix != "ear"
}

# Status label by lowercase raw value.
STATUS_LABELS = {
    "completed": COMPLETED,
    "complete": COMPLETED,
    "pending": PENDING,
    "failed": FAILED,
}

# Matched against the lowercase payment method with spaces removed; the first match wins.
PAYMENT_PATTERNS = {
    r"\Acredit_?card\z": "Credit Card",
    "paypal": "PayPal",
    "cash": "Cash",
}

# Regex patterns for the padding to ignore around a label.
ANY_WHITE_SPACE = r"\p{IsWhite_Space}*+"
SPACES_ONLY = " *+"


def map_labels(
    value: ColumnOrName, labels: Mapping, default: str | None = None
) -> Column:
    """Look up a value in a small mapping, returning ``default`` for null or unmapped values."""
    lookup = F.create_map(
        *(F.lit(item) for item in chain.from_iterable(labels.items()))
    )
    return F.coalesce(F.try_element_at(lookup, as_column(value)), F.lit(default))


def _build_alternation(labels: Mapping[str, str]) -> str:
    return f"({'|'.join(re.escape(key) for key in labels)})"


def product_label(
    name: ColumnOrName,
    prefixes: Mapping[str, str] = PRODUCT_PREFIXES,
    padding: str = ANY_WHITE_SPACE,
) -> Column:
    """Return the category of the first matching name prefix, or ``Other`` if none matches."""
    prefix = F.regexp_extract(
        F.lower(name), rf"\A{padding}{_build_alternation(prefixes)}", 1
    )
    return map_labels(prefix, prefixes, OTHER_PRODUCT)


def status_label(status: ColumnOrName, padding: str = ANY_WHITE_SPACE) -> Column:
    """Completed, Pending, Failed or ``Not specified``."""
    pattern = rf"\A{padding}{_build_alternation(STATUS_LABELS)}{padding}\z"
    status_key = F.regexp_extract(F.lower(status), pattern, 1)
    return map_labels(status_key, STATUS_LABELS, UNSPECIFIED_STATUS)


def payment_spelling(method: ColumnOrName) -> Column:
    """Normalize case and whitespace of any payment method: ``' pay PAL'`` becomes ``'Paypal'``."""
    return capitalize(lower_without_whitespace(method))


def payment_label(method: ColumnOrName) -> Column:
    """Map a payment method to ``Credit Card``, ``PayPal`` or ``Cash``, or null if unrecognized."""
    normalized = F.replace(F.lower(method), F.lit(" "), F.lit(""))
    return first_match(
        (normalized.rlike(pattern), label)
        for pattern, label in PAYMENT_PATTERNS.items()
    )
