"""Numeric parsing for dirty text, and exact monetary arithmetic.

Text is cast directly to decimal, which rounds half away from zero. Casting through floating point
would accept ``Infinity`` and ``12d`` and would round 1.015 down.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.conditions import ColumnOrName, as_column
from tillhouse.schemas import AMOUNT, PRICE, REVENUE

_DIGITS_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER_PATTERN = rf"\A *+[+-]?{_DIGITS_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *+\z"
# Numbers that round to zero but whose exponents are out of range for a decimal cast.
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A *+[+-]?(?:(?=[0.]++[eE]){_DIGITS_PATTERN}[eE][+-]?[0-9]++|{_DIGITS_PATTERN}[eE]-0*+[0-9]{{5,}}+) *+\z"
_INTEGER_PATTERN = r"\A([+-]?[0-9]++)(?:\.0++)?\z"


def parse_number(text: ColumnOrName, dtype: DecimalType) -> Column:
    """Parse an ASCII decimal number with an optional sign, exponent and surrounding spaces.

    Returns null for any other text and for values that overflow ``dtype``.
    """
    text = as_column(text)
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(dtype)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(dtype)),
    )


def parse_currency(text: ColumnOrName, dtype: DecimalType = PRICE) -> Column:
    """Parse a number that may contain dollar signs but no other formatting."""
    return parse_number(F.replace(text, F.lit("$"), F.lit("")), dtype)


def strip_non_numeric(text: ColumnOrName) -> Column:
    """Remove everything except digits, decimal points and minus signs."""
    return F.regexp_replace(text, r"[^0-9.-]+", "")


def parse_number_lenient(text: ColumnOrName, dtype: DecimalType) -> Column:
    """Parse a number, ignoring non-numeric characters: ``'$2,259.99 net'`` becomes 2259.99."""
    # A failed cast throws an exception internally, which is slow, so null out empty strings first.
    return F.nullif(strip_non_numeric(text), F.lit("")).try_cast(dtype)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, even if exported as a float (``3.0``); return null if invalid."""
    return F.nullif(F.regexp_extract(text, _INTEGER_PATTERN, 1), F.lit("")).try_cast(
        "int"
    )


def positive_or_null(number: ColumnOrName) -> Column:
    """Replace zero and negative numbers with null."""
    number = as_column(number)
    return F.when(number > 0, number)


def line_amount(
    quantity: ColumnOrName = "quantity",
    price: ColumnOrName = "price",
    dtype: DecimalType = AMOUNT,
) -> Column:
    """Return quantity times price: exact by default, rounded or null if ``dtype`` is narrower."""
    return (as_column(quantity) * as_column(price)).try_cast(dtype)


def total(value: ColumnOrName, dtype: DecimalType | str = REVENUE) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(dtype)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null on division by zero.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers or decimals exactly and truncate the fractional part."""
    return F.call_function("div", numerator, F.lit(denominator))


def mean_price(price: ColumnOrName) -> Column:
    """Average a group of non-negative prices, rounding half up to cents without double rounding."""
    count = F.count(price)
    cents = integer_divide(F.sum(price) * 200 + count, F.nullif(count, F.lit(0)) * 2)
    return (cents.cast("decimal(20,0)") / 100).cast(PRICE)
