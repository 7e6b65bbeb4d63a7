"""Exact quantiles computed without moving all of a group's values to a single task.

Spark's ``percentile`` holds all distinct values of a group in one task. Here rows are aggregated to
counts per distinct value, and values are bucketed into narrow bands by magnitude. Only a group's
band totals go to a single task. They identify the few bands that contain the target positions, and
only those bands are sorted.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.bands import band
from tillhouse.functions.conditions import ColumnOrName, any_of, as_column
from tillhouse.functions.numbers import integer_divide

MEDIAN = Fraction(1, 2)
LOWER_QUARTILE = Fraction(1, 4)
UPPER_QUARTILE = Fraction(3, 4)
QUARTILES = {"q1": LOWER_QUARTILE, "median_value": MEDIAN, "q3": UPPER_QUARTILE}

# A band's width is about 0.4% of its magnitude, and any decimal column has under 45,000 bands.
_BANDS_PER_LOG_UNIT = 256


def count_values(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` of each distinct non-null value in each group."""
    non_null_rows = df.filter(F.col(value).isNotNull())
    return non_null_rows.groupBy(*by, value).agg(F.count("*").alias("row_count"))


def with_value_positions(
    counts: DataFrame,
    value: str,
    by: Sequence[str] = (),
    band_filter: Column | None = None,
) -> DataFrame:
    """Add each value's position (``rows_below``) and group size (``group_rows``) to ``counts``.

    ``counts`` is the output of ``count_values``. ``band_filter`` is an optional predicate built
    from ``contains_position``; bands that do not satisfy it are dropped.
    """
    number = F.col(value).cast("double")
    band_index = F.signum(number) * F.floor(
        F.log1p(F.abs(number)) * _BANDS_PER_LOG_UNIT
    )
    banded = counts.withColumn("_band", band_index.cast("int"))
    keys = [*by, "_band"]

    def count_preceding_rows(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.sum("row_count").over(window) - F.col("row_count")

    band_totals = banded.groupBy(*keys).agg(F.sum("row_count").alias("row_count"))
    bands = band_totals.withColumns(
        {
            "rows_below": count_preceding_rows(by, "_band"),
            "group_rows": F.sum("row_count").over(Window.partitionBy(*by)),
        }
    )
    if band_filter is not None:
        bands = bands.filter(band_filter)
    band_offsets = bands.select(
        *(F.col(key).alias(f"_of_{key}") for key in keys), "rows_below", "group_rows"
    )
    joined = banded.join(
        band_offsets, [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys]
    )
    rows_below = F.col("rows_below") + count_preceding_rows(keys, value)
    return joined.select(*counts.columns, rows_below.alias("rows_below"), "group_rows")


def contains_position(position: Column) -> Column:
    """Return whether a value or band covers the zero-based ``position`` in its sorted group."""
    rows_below = F.col("rows_below")
    return (rows_below <= position) & (position < rows_below + F.col("row_count"))


class Quantile:
    """The quantile ``p`` of ``size`` sorted rows, starting at zero-based position ``start``.

    Uses linear interpolation at position ``p * (size - 1)``, which is exact for medians and
    quartiles.
    """

    def __init__(
        self, p: Fraction, size: ColumnOrName = "group_rows", start: Column | int = 0
    ):
        scaled_position = (as_column(size) - 1) * p.numerator
        self._lower = contains_position(
            integer_divide(scaled_position, p.denominator) + start
        )
        self._upper = contains_position(
            integer_divide(scaled_position + (p.denominator - 1), p.denominator) + start
        )
        self._weight = (scaled_position % p.denominator / p.denominator).cast(
            "decimal(7,6)"
        )

    def is_neighbour(self) -> Column:
        """Return whether the row covers either of the two positions used for interpolation."""
        return self._lower | self._upper

    def of(self, value: str) -> Column:
        """Return the quantile as an aggregate over a group's ``with_value_positions`` rows."""
        lower = F.max(F.when(self._lower, F.col(value)))
        upper = F.max(F.when(self._upper, F.col(value)))
        return lower + (upper - lower) * F.max(self._weight)


def exact_quantiles(
    counts: DataFrame,
    value: str,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``count_values`` output to one row per group, with a column per named quantile."""
    quantiles = {name: Quantile(p) for name, p in probabilities.items()}
    band_filter = any_of(quantile.is_neighbour() for quantile in quantiles.values())
    value_positions = with_value_positions(counts, value, by, band_filter)
    return value_positions.groupBy(*by).agg(
        *(quantile.of(value).alias(name) for name, quantile in quantiles.items())
    )


def with_quantile_tier(
    df: DataFrame, value: str, labels: Sequence[str], tier: str
) -> DataFrame:
    """Label rows by equal-frequency bins of ``value``. Ties share a tier; nulls get no tier.

    The bin edges are a scalar subquery, so they are not computed if the tier column is unused.
    """
    quantiles = {f"edge_{i}": Fraction(i, len(labels)) for i in range(1, len(labels))}
    edges = exact_quantiles(count_values(df, value), value, quantiles).select(
        F.struct(*quantiles)
    )
    label = band(value, [F.col("_edges")[name] for name in quantiles], labels)
    return (
        df.withColumn("_edges", edges.scalar()).withColumn(tier, label).drop("_edges")
    )


def within_iqr_fences(
    value: ColumnOrName, q1: ColumnOrName = "q1", q3: ColumnOrName = "q3"
) -> Column:
    """Return whether a value is within ``[q1 - 1.5 * IQR, q3 + 1.5 * IQR]``."""
    q1, q3 = as_column(q1), as_column(q3)
    margin = (q3 - q1) * F.lit(Decimal("1.5"))
    return as_column(value).between(q1 - margin, q3 + margin)
