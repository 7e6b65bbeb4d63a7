"""Validate staged values against the core layer's key, type and length constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.numbers import (
    strip_non_numeric,
    parse_integer,
    parse_number_lenient,
)
from tillhouse.functions.text import trim_to_null
from tillhouse.operators.columns import transform_text_columns
from tillhouse.operators.constraints import ConstraintError, RowRule, rule_violations
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.ranking import head
from tillhouse.schemas import (
    MONETARY,
    PLACE_COLUMNS,
    PRICE,
    QUANTITY,
    INTEGER_SCORE_COLUMNS,
)

# Core layer column constraints. Each applies to the staging tables that have the column.
REQUIRED_STAGE_COLUMNS = ("transaction_id", "transaction_date", "customer_id")
MAX_LENGTHS = {
    **dict.fromkeys(("transaction_id", "customer_id", "segment", "value_tier"), 50),
    **dict.fromkeys(PLACE_COLUMNS, 100),
}
DECIMAL_TYPES = {"quantity": QUANTITY, "price": PRICE, "monetary": MONETARY}


def _build_parse_rules() -> list[RowRule]:
    date = F.col("transaction_date")
    rules = [
        (
            "transaction_date",
            "bad_date",
            date.isNotNull() & parse_timestamp(date).isNull(),
        )
    ]
    for name, dtype in DECIMAL_TYPES.items():
        parse_failed = (strip_non_numeric(name) != "") & parse_number_lenient(
            name, dtype
        ).isNull()
        rules.append((name, "bad_number", parse_failed))
    for name in INTEGER_SCORE_COLUMNS:
        parse_failed = F.col(name).isNotNull() & parse_integer(name).isNull()
        rules.append((name, "bad_number", parse_failed))
    return rules


def _evaluate_rules(trimmed: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    columns = set(trimmed.columns)
    applicable_rules = [rule for rule in rules if rule[0] in columns]
    return trimmed.select("src_seq", F.inline(rule_violations(applicable_rules)))


def find_violations(staged: DataFrame, key: str) -> DataFrame:
    """Return one row per violation in a staging table: ``src_seq``, ``column_name`` and ``rule``.

    ``key`` must be unique within a load; each occurrence after the first is a ``duplicate_key``.
    """
    trimmed = transform_text_columns(staged, trim_to_null)
    not_null_rules = [
        (name, "required", F.col(name).isNull()) for name in REQUIRED_STAGE_COLUMNS
    ]
    row_violations = _evaluate_rules(
        trimmed, [*not_null_rules, *_build_length_rules(staged), *_build_parse_rules()]
    )

    key_rows = trimmed.select("loaded_at", key, "src_seq").dropna(subset=key)
    key_columns = ["loaded_at", key]
    duplicate_keys = materialize_lookup(
        key_rows.groupBy(*key_columns)
        .agg(F.min("src_seq").alias("first_seq"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    key_violations = (
        lookup_join(
            key_rows,
            duplicate_keys,
            key_columns,
            "inner",
            spread_by="src_seq",
            key_counts=duplicate_keys,
        )
        .filter(F.col("src_seq") > F.col("first_seq"))
        .select(
            "src_seq",
            F.lit(key).alias("column_name"),
            F.lit("duplicate_key").alias("rule"),
        )
    )
    return row_violations.unionByName(key_violations)


def with_length_violations(staged: DataFrame) -> DataFrame:
    """Add ``violations``: the columns whose trimmed values are too long for the core layer."""
    return staged.withColumn("violations", rule_violations(_build_length_rules(staged)))


def _build_length_rules(staged: DataFrame) -> list[RowRule]:
    columns = (name for name in MAX_LENGTHS if name in staged.columns)
    return [
        (name, "too_long", F.length(F.trim(name)) > MAX_LENGTHS[name])
        for name in columns
    ]


def validate_staged_values(staged: DataFrame, max_examples: int = 5) -> None:
    """Raise ``ConstraintError`` on unparseable or overlong values, listing the first violations."""
    rules = [*_build_parse_rules(), *_build_length_rules(staged)]
    violations = _evaluate_rules(transform_text_columns(staged, trim_to_null), rules)
    if examples := head(violations, max_examples, ["src_seq", "column_name"]).collect():
        messages = (
            f"{row.rule} in {row.column_name} of row {row.src_seq}" for row in examples
        )
        raise ConstraintError(f"unfit values: {', '.join(messages)}")
