"""Build and load the cleaned table used by all customer and sales analyses.

Cleaning retains as many rows as possible: null dates are kept, and refunds get an amount of 0.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning.feed import parse_feed
from tillhouse.functions.bands import VALUE_TIERS
from tillhouse.functions.dates import weekday_name
from tillhouse.functions.draws import DEFAULT_SEED, weighted_choice
from tillhouse.functions.labels import payment_spelling, product_label, status_label
from tillhouse.functions.numbers import line_amount
from tillhouse.functions.text import capitalize, null_if_missing
from tillhouse.operators.columns import require_columns
from tillhouse.operators.imputation import fill_with_group_median
from tillhouse.operators.quantiles import with_quantile_tier
from tillhouse.operators.ranking import drop_duplicates
from tillhouse.schemas import AMOUNT, RAW_TRANSACTIONS
from tillhouse.sources.inputs import DataFolder
from tillhouse.sources.scratch import COMPACT_CODEC, materialize

CLEANED_TABLE = "clean_transactions"

LABEL_RULES = {
    "product_name": product_label,
    "transaction_status": status_label,
    "payment_method": payment_spelling,
}

# The feed has no cost data, so discount probabilities and the margin on net sales are modelled.
DISCOUNT_PROBABILITIES = {
    Decimal("0.00"): 0.5,
    Decimal("0.05"): 0.2,
    Decimal("0.10"): 0.15,
    Decimal("0.15"): 0.1,
    Decimal("0.20"): 0.05,
}
MARGIN_RATE = Decimal("0.4")


def _deduplicate_and_parse(raw: DataFrame) -> DataFrame:
    require_columns(raw, RAW_TRANSACTIONS.names)
    normalized = raw.withColumn("transaction_id", null_if_missing("transaction_id"))
    return parse_feed(drop_duplicates(normalized, ["transaction_id"]))


def deduplicate_feed(raw: DataFrame) -> DataFrame:
    """Keep the first row per transaction ID, then parse and materialize the result.

    All missing IDs are treated as a single key.
    """
    return materialize(_deduplicate_and_parse(raw), COMPACT_CODEC)


def finish_cleaning(deduplicated: DataFrame) -> DataFrame:
    """Drop rows without a customer, impute prices, standardize labels and assign value tiers.

    Expects the output of ``deduplicate_feed``. Prices are imputed per raw product name, so this
    must happen before labels are standardized. Remaining nulls get the overall median of the
    imputed column. ``price_category`` still reflects the price before imputation.
    """
    amount = F.when(F.col("is_refund") == 1, 0).otherwise(line_amount()).cast(AMOUNT)
    return (
        deduplicated.filter(F.col("customer_id").isNotNull())
        .transform(
            fill_with_group_median,
            "price",
            ["product_name"],
            "src_seq",
            then_overall=True,
        )
        .withColumns(
            {
                **{name: rule(name) for name, rule in LABEL_RULES.items()},
                "transaction_id": capitalize("transaction_id"),
                "customer_id": capitalize("customer_id"),
                "total_amount": amount,
            }
        )
        .transform(with_quantile_tier, "total_amount", VALUE_TIERS, "value_tier")
        .withColumn("day_of_week", weekday_name("transaction_date"))
    )


def clean_feed(raw: DataFrame) -> DataFrame:
    """Turn the raw feed into typed, deduplicated, imputed, labelled and tiered transactions."""
    return finish_cleaning(deduplicate_feed(raw))


def load_cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored cleaned table if it is up to date; otherwise clean the raw feed."""
    folder = DataFolder(spark, data_dir)
    if folder.is_current(CLEANED_TABLE, "raw_transactions"):
        return folder.store.read(CLEANED_TABLE)
    return clean_feed(folder.read("raw_transactions", check=True))


def load_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer and date of each ``load_cleaned_feed`` row, skipping price imputation."""
    folder = DataFolder(spark, data_dir)
    if folder.is_current(CLEANED_TABLE, "raw_transactions"):
        return folder.store.read(CLEANED_TABLE).select(
            "customer_id", "transaction_date"
        )
    deduplicated = _deduplicate_and_parse(folder.read("raw_transactions", check=True))
    visits = deduplicated.select(
        capitalize("customer_id").alias("customer_id"), "transaction_date"
    )
    return visits.dropna(subset="customer_id")


def filter_dated(cleaned: DataFrame) -> DataFrame:
    """Return rows with a non-null transaction date."""
    return cleaned.filter(F.col("transaction_date").isNotNull())


def filter_scorable(cleaned: DataFrame) -> DataFrame:
    """Return rows with a non-null date and amount; only these are scored and exported."""
    return filter_dated(cleaned).filter(F.col("total_amount").isNotNull())


def with_discount_and_margin(
    cleaned: DataFrame, seed: int = DEFAULT_SEED, margin_rate: Decimal = MARGIN_RATE
) -> DataFrame:
    """Add a deterministically sampled ``discount`` and the ``margin`` on the discounted amount."""
    discount = weighted_choice("src_seq", DISCOUNT_PROBABILITIES, seed).cast(
        "decimal(3,2)"
    )
    margin = F.col("total_amount") * (1 - F.col("discount")) * F.lit(margin_rate)
    discounted = cleaned.withColumn("discount", discount)
    return discounted.withColumn("margin", margin.cast("decimal(28,7)"))
