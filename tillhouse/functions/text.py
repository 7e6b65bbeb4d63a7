"""String cleaning and normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.conditions import ColumnOrName, as_column

# Placeholders that export tools write for missing values.
MISSING_TOKENS = ("", "nan", "NaN", "NAN", "None", "<NA>")

# (?U) makes \s match Unicode whitespace. The lookbehind avoids rescanning long interior runs.
_WHITE_SPACE = r"(?U)\s+"
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_CASED = r"\A\p{LC}"


def null_if_missing(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces (not tabs), returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def strip(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITE_SPACE, "")


def lower_without_whitespace(text: ColumnOrName) -> Column:
    """Lowercase the text and remove all whitespace: ``' Pay Pal'`` becomes ``'paypal'``."""
    return F.regexp_replace(F.lower(text), _WHITE_SPACE, "")


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def title_case(text: ColumnOrName) -> Column:
    """Strip the text and capitalize each run of cased letters, as in ``Two-Year Plan``."""
    runs = F.regexp_extract_all(strip(text), F.lit(r"\p{LC}+|\P{LC}+"), 0)
    titled = F.transform(
        runs, lambda run: F.when(run.rlike(_CASED), F.initcap(run)).otherwise(run)
    )
    return F.array_join(titled, "")
