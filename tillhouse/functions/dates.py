"""Date parsing and calendar attributes.

Timestamps have no time zone, and nothing here depends on the session time zone or locale.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.conditions import ColumnOrName, as_column, first_match
from tillhouse.functions.text import trim_to_null
from tillhouse.schemas import TIMESTAMP

WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
MONTH_NAMES = "January February March April May June July August September October November December"

_YEAR = "((?!0000)[0-9]{4})"
_MONTH = "(0[1-9]|1[0-2])"
_DAY = "(0[1-9]|[12][0-9]|3[01])"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


@dataclass(frozen=True)
class DateFormat:
    """A date format: a regex and an optional replacement that puts its groups in ISO order."""

    name: str
    pattern: str
    iso_order: str | None = None

    def matches(self, text: Column) -> Column:
        return text.rlike(rf"\A{self.pattern}\z")

    def to_iso(self, text: Column) -> Column:
        return (
            F.regexp_replace(text, self.pattern, self.iso_order)
            if self.iso_order
            else text
        )


PLAIN_FORMATS = (DateFormat("plain", f"{_YEAR}-{_MONTH}-{_DAY}(?: {_TIME})?"),)
MIXED_FORMATS = (
    DateFormat("iso_date", f"{_YEAR}-{_MONTH}-{_DAY}"),
    DateFormat("iso_datetime", f"{_YEAR}-{_MONTH}-{_DAY}[ T]{_TIME}"),
    DateFormat("year_first", f"{_YEAR}/{_MONTH}/{_DAY}", "$1-$2-$3"),
    DateFormat("month_first", f"{_MONTH}/{_DAY}/{_YEAR}", "$3-$1-$2"),
)


def parse_timestamp(
    text: ColumnOrName, formats: Sequence[DateFormat] = MIXED_FORMATS
) -> Column:
    """Parse a timestamp in any of ``formats``, ignoring leading and trailing spaces.

    Unrecognized text and invalid dates return null: February 30 does not roll over to March.
    """
    text = F.trim(text)
    iso_text = first_match((fmt.matches(text), fmt.to_iso(text)) for fmt in formats)
    return iso_text.try_cast(TIMESTAMP)


def detect_date_format(
    text: ColumnOrName,
    parsed: ColumnOrName,
    formats: Sequence[DateFormat] = MIXED_FORMATS,
) -> Column:
    """Return the matching format's name, ``missing`` if blank, or ``invalid`` if parsing failed."""
    error_cases = [
        (trim_to_null(text).isNull(), "missing"),
        (as_column(parsed).isNull(), "invalid"),
    ]
    format_cases = [(fmt.matches(F.trim(text)), fmt.name) for fmt in formats]
    return first_match(error_cases + format_cases)


def timestamp_literal(moment: datetime | None) -> Column:
    """Create a timestamp literal. ``lit`` would read a naive datetime in the system time zone."""
    return F.lit(moment and moment.isoformat()).cast(TIMESTAMP)


def day_of(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(moment), "month")


def month_label(moment: ColumnOrName) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return F.substring(day_of(moment).cast("string"), 1, 7)


def month_index(moment: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(day_of(moment)) * 12 + F.month(day_of(moment))


def day_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), F.datediff(end, start))
    return F.transform(offsets, lambda offset: F.date_add(start, offset))


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates, from the month of ``start`` through that of ``end``."""
    offsets = F.sequence(F.lit(0), month_index(end) - month_index(start))
    return F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))


def weekday_name(moment: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.split(F.lit(WEEKDAY_NAMES), " "), F.weekday(day_of(moment)))


def month_name(moment: ColumnOrName) -> Column:
    """Return the full English name of the month."""
    return F.get(F.split(F.lit(MONTH_NAMES), " "), F.month(day_of(moment)) - 1)


def recency_days(moment: ColumnOrName, latest: ColumnOrName) -> Column:
    """Return whole days from ``moment`` to ``latest`` plus one, so ``latest`` has recency 1."""
    return F.extract(F.lit("day"), as_column(latest) - as_column(moment)) + 1
