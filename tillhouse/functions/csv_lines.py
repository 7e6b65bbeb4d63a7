"""Strict parsing of individual CSV lines.

Spark's CSV reader applies one header to every file and silently repairs invalid quoting. These
expressions let a job parse each file with its own header and detect malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import strip

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields; return null on a stray or unclosed quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(line.rlike(_LINE_PATTERN), F.transform(raw_fields, _unquote))


def parse_header(line: Column) -> Column:
    """Parse a header into trimmed, lowercase names with underscores; return null if malformed."""
    names = split_fields(F.regexp_replace(line, r"\A\ufeff", ""))
    return F.transform(names, lambda name: F.translate(F.lower(strip(name)), " ", "_"))
