"""Clean staged loads according to the warehouse rules.

A load is all rows with the same ``loaded_at``. Multiple loads are cleaned in a single pass, but
deduplication and median prices are always scoped to one load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_match
from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.labels import (
    SPACES_ONLY,
    WAREHOUSE_PRODUCT_PREFIXES,
    payment_label,
    product_label,
    status_label,
)
from tillhouse.functions.numbers import (
    parse_integer,
    positive_or_null,
    parse_number_lenient,
)
from tillhouse.functions.text import trim_to_null
from tillhouse.operators.columns import (
    compute_once,
    transform_text_columns,
    drop_blank_rows,
)
from tillhouse.operators.imputation import fill_with_group_median
from tillhouse.operators.key_filter import split_candidate_duplicates
from tillhouse.operators.ranking import keep_first
from tillhouse.schemas import (
    MONETARY,
    PRICE,
    QUANTITY,
    SCORE_FILE_COLUMNS,
    INTEGER_SCORE_COLUMNS,
)
from tillhouse.sources.scratch import COMPACT_CODEC, materialize
from tillhouse.warehouse.validation import validate_staged_values


def with_defect_reason(staged: DataFrame) -> DataFrame:
    """Add the rejection reason as ``defect``: ``no_id``, ``no_customer``, ``no_date``, or null."""
    defects = [
        (trim_to_null("transaction_id").isNull(), "no_id"),
        (trim_to_null("customer_id").isNull(), "no_customer"),
        (parse_timestamp("transaction_date").isNull(), "no_date"),
    ]
    return staged.withColumn("defect", first_match(defects))


def delivered_rows(staged: DataFrame) -> DataFrame:
    """Return the first valid row per load and transaction id, parsed and with normalized labels.

    Missing or non-positive quantities and prices become null.
    """
    parsed_columns = {
        "transaction_date": parse_timestamp("transaction_date"),
        "quantity": parse_number_lenient("quantity", QUANTITY),
        "price": parse_number_lenient("price", PRICE),
    }

    def parse_and_filter(df: DataFrame) -> DataFrame:
        return compute_once(df, parsed_columns).dropna(subset="transaction_date")

    keys = ["loaded_at", "transaction_id"]
    with_ids = drop_blank_rows(
        transform_text_columns(staged, F.trim), ["transaction_id", "customer_id"]
    )
    candidate_duplicates, unique = map(
        parse_and_filter, split_candidate_duplicates(with_ids, keys)
    )
    return unique.unionByName(keep_first(candidate_duplicates, keys)).withColumns(
        {
            "product_name": product_label(
                "product_name", WAREHOUSE_PRODUCT_PREFIXES, SPACES_ONLY
            ),
            "quantity": positive_or_null("quantity"),
            "price": positive_or_null("price"),
            "payment_method": payment_label("payment_method"),
            "transaction_status": status_label("transaction_status", SPACES_ONLY),
        }
    )


def prepare_loads(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``delivered_rows`` with missing quantities and prices imputed.

    Quantity defaults to 1. Price defaults to the product's median within the load, or 0 if there is
    none. With ``strict``, an unparseable or overlong value raises ``ConstraintError`` instead. The
    result is backed by materialized rows, so it is cheap to reuse.
    """
    if strict:
        validate_staged_values(staged)
    typed = materialize(delivered_rows(staged), COMPACT_CODEC)
    imputed = fill_with_group_median(
        typed, "price", ["loaded_at", "product_name"], "src_seq"
    )
    return imputed.fillna({"quantity": 1, "price": 0})


def parse_scores(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the first score row per load and customer, without verifying or recomputing scores.

    ``bad_fields`` counts the numeric fields that failed to parse. With ``strict``, a parse failure
    or an overlong value raises ``ConstraintError`` instead.
    """
    if strict:
        validate_staged_values(staged)
    with_ids = transform_text_columns(staged, trim_to_null).dropna(subset="customer_id")
    numbers = {name: parse_integer(name) for name in INTEGER_SCORE_COLUMNS}
    numbers["monetary"] = parse_number_lenient("monetary", MONETARY)
    parse_failures = (
        F.col(name).isNotNull() & number.isNull() for name, number in numbers.items()
    )
    typed = keep_first(with_ids, ["loaded_at", "customer_id"]).withColumns(
        {**numbers, "bad_fields": sum(failed.cast("int") for failed in parse_failures)}
    )
    score_columns = [name for name in SCORE_FILE_COLUMNS if name != "customer_id"]
    return typed.select(
        "loaded_at", "customer_id", "src_seq", *score_columns, "bad_fields"
    )
