"""Table constraints, validated with queries because Parquet does not enforce them.

Each check returns one row per violating value: ``rule``, ``column_name``, ``value`` and
``row_count``. Where supported, ``counted`` means the input is pre-aggregated and each row
represents ``count`` rows.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of
from tillhouse.operators.columns import union_with_label, union_tables

RowRule = tuple[str, str, Column]


class ConstraintError(ValueError):
    """Raised when rows violate a constraint and are therefore not published."""


def rule_violations(rules: Iterable[RowRule]) -> Column:
    """Return an array of (column_name, rule) structs for the rules that the row violates."""
    violations = (
        F.when(
            violated,
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for column, rule, violated in rules
    )
    return F.array_compact(F.array(*violations))


def length_rules(max_lengths: Mapping[str, int]) -> list[RowRule]:
    """Build a ``too_long`` rule for each column from its maximum length in characters."""
    return [
        (name, "too_long", F.length(name) > limit)
        for name, limit in max_lengths.items()
    ]


def check_not_null(
    df: DataFrame, columns: Sequence[str], counted: bool = False
) -> DataFrame:
    """Check that the columns contain no nulls."""
    rules = [(name, "required", F.col(name).isNull()) for name in columns]
    invalid_rows = df.filter(any_of(violated for _, _, violated in rules))
    return invalid_rows.select(
        F.inline(rule_violations(rules)),
        F.lit(None).cast("string").alias("value"),
        (F.col("count") if counted else F.lit(1)).alias("row_count"),
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Check that ``key`` is a primary key: unique and non-null."""
    counts = df.groupBy(key).count()
    return _format_violations(
        counts.filter((F.col("count") > 1) | F.col(key).isNull()), "primary_key", key
    )


def check_new_rows_unique(
    df: DataFrame, columns: Sequence[str], is_new: Column
) -> DataFrame:
    """Check that no new row duplicates another on ``columns``; existing duplicates are allowed."""
    name = "_".join(columns)
    counts = df.groupBy(F.struct(*columns).alias(name)).agg(
        F.count("*").alias("count"), F.bool_or(is_new).alias("has_new")
    )
    return _format_violations(
        counts.filter((F.col("count") > 1) & F.col("has_new")), "unique", name
    )


def check_foreign_key(
    df: DataFrame, parent: DataFrame, key: str, counted: bool = False
) -> DataFrame:
    """Check that each non-null ``key`` exists in ``parent``."""
    non_null_rows = df.filter(F.col(key).isNotNull())
    counts = non_null_rows if counted else non_null_rows.groupBy(key).count()
    return _format_violations(
        counts.join(parent.select(key), key, "anti"), "foreign_key", key
    )


def _format_violations(counts: DataFrame, rule: str, key: str) -> DataFrame:
    return counts.select(
        F.lit(key).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.col(key).cast("string").alias("value"),
        F.col("count").alias("row_count"),
    )


def enforce_constraints(checks: Mapping[str, Sequence[DataFrame]]) -> None:
    """Run the checks for all tables in one query; raise ``ConstraintError`` on any violation."""
    violations = union_with_label(
        {table: union_tables(*results) for table, results in checks.items()},
        "table_name",
    )
    violations_by_rule = violations.groupBy("table_name", "column_name", "rule").agg(
        F.sum("row_count").alias("row_count"), F.min("value").alias("example")
    )
    if failures := violations_by_rule.collect():
        raise ConstraintError(
            "; ".join(
                f"{failure.table_name}.{failure.column_name} breaks {failure.rule} in "
                f"{failure.row_count} rows (for example {failure.example!r})"
                for failure in sorted(failures)
            )
        )
