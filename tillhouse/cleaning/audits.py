"""Data quality reports on the raw feed and the effects of cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.analysis import LABEL_RULES, finish_cleaning, deduplicate_feed
from tillhouse.cleaning.feed import parse_feed
from tillhouse.functions.conditions import first_match, concat_matching_names
from tillhouse.functions.labels import OTHER_PRODUCT
from tillhouse.functions.numbers import total
from tillhouse.functions.text import null_if_missing, title_case
from tillhouse.operators.columns import union_tables
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.ranking import distinct_rows, rank_rows
from tillhouse.schemas import FEED_COLUMNS
from tillhouse.sources.scratch import materialize


def count_label_spellings(raw: DataFrame) -> DataFrame:
    """Return each raw product, status and payment method value with its label and frequency."""
    unpivoted = raw.unpivot([], list(LABEL_RULES), "field", "raw_value")
    counts = unpivoted.groupBy("field", "raw_value").agg(
        F.count("*").alias("row_count")
    )
    ranked = rank_rows(
        counts, [F.desc("row_count"), "raw_value"], by=["field"], rank="frequency_rank"
    )
    field = F.col("field")
    raw_value = null_if_missing("raw_value")
    label = first_match(
        (field == name, rule(raw_value)) for name, rule in LABEL_RULES.items()
    )
    return ranked.select(
        "field", "raw_value", label.alias("label"), "row_count", "frequency_rank"
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate transaction IDs with their row count, version count and differing fields."""
    fields = [name for name in FEED_COLUMNS if name != "transaction_id"]
    normalized = raw.withColumn(
        "transaction_id", null_if_missing(F.trim("transaction_id"))
    )
    # Most IDs are unique, so filter those out before comparing full rows.
    duplicate_ids = materialize_lookup(
        normalized.groupBy("transaction_id").count().filter(F.col("count") > 1)
    )
    duplicate_rows = lookup_join(
        normalized.dropna(subset="transaction_id"),
        duplicate_ids,
        "transaction_id",
        "semi",
        spread_by="src_seq",
        key_counts=duplicate_ids.dropna(),
    )
    versions = duplicate_rows.groupBy("transaction_id", *fields).agg(
        F.count("*").alias("copies"),
        F.min("src_seq").alias("first_seq"),
        F.max("src_seq").alias("last_seq"),
    )
    field_differs = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in fields
    }
    return versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("first_seq").alias("first_src_seq"),
        F.max("last_seq").alias("last_src_seq"),
        concat_matching_names(field_differs).alias("differing_fields"),
    )


def reconcile_row_counts(raw: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of counts from the raw feed through cleaning to export."""
    deduplicated = deduplicate_feed(raw)
    has_date = F.col("transaction_date").isNotNull()
    has_amount = F.col("total_amount").isNotNull()
    has_customer = F.col("customer_id").isNotNull()
    price_is_null = F.col("price").isNull()
    stage_counts = union_tables(
        raw.agg(F.count("*").alias("raw_rows")),
        distinct_rows(materialize(parse_feed(raw))).agg(
            F.count("*").alias("distinct_rows")
        ),
        deduplicated.agg(
            F.count("*").alias("distinct_ids"),
            F.count_if(has_customer & price_is_null).alias("price_gaps"),
        ),
        finish_cleaning(deduplicated).agg(
            F.count("*").alias("clean_rows"),
            F.count_if(price_is_null).alias("unfilled_gaps"),
            F.count_if(F.col("is_refund") == 1).alias("refund_rows"),
            F.count_if(~has_date).alias("undated_rows"),
            F.count_if(~has_amount).alias("no_amount_rows"),
            F.count_if(has_date & has_amount).alias("exported_rows"),
        ),
    )
    counts = stage_counts.agg(
        *(F.max(name).alias(name) for name in stage_counts.columns)
    )
    return counts.selectExpr(
        "raw_rows",
        "raw_rows - distinct_rows AS duplicate_rows",
        "distinct_rows - distinct_ids AS repeated_id_rows",
        "distinct_ids - clean_rows AS no_customer_rows",
        "clean_rows",
        "price_gaps - unfilled_gaps AS filled_prices",
        "refund_rows",
        "undated_rows",
        "no_amount_rows",
        "exported_rows",
    )


def audit_lookup_coverage(
    raw: DataFrame, product_branches: DataFrame, directory: DataFrame
) -> DataFrame:
    """Report the branch match, transaction count and revenue per title-cased product and label.

    ``matched_by`` is ``name`` if the title-cased name is in the lookup, ``prefix`` if the match
    relies on the inferred label, and ``fallback`` if no label could be inferred.
    """
    cleaned = finish_cleaning(
        deduplicate_feed(raw).withColumn("spelling", F.col("product_name"))
    )
    spelling_totals = cleaned.groupBy(
        "spelling", F.col("product_name").alias("label")
    ).agg(F.count("*").alias("transactions"), total("total_amount").alias("revenue"))
    title_totals = spelling_totals.groupBy(
        title_case("spelling").alias("product_title"), "label"
    ).agg(
        F.sum("transactions").alias("transactions"),
        F.count("spelling").alias("spellings"),
        total("revenue").alias("revenue"),
    )
    title_lookup, label_lookup = (
        product_branches.select(
            F.col("product_name").alias(join_key), F.col("branch").alias(branch_col)
        )
        for join_key, branch_col in (
            ("product_title", "of_title"),
            ("label", "of_label"),
        )
    )
    match_rules = [
        (F.col("of_title").isNotNull(), "name"),
        (F.col("label") != OTHER_PRODUCT, "prefix"),
    ]
    known_branches = directory.select("branch", F.lit(True).alias("on_map"))
    return (
        title_totals.join(title_lookup, "product_title", "left")
        .join(label_lookup, "label", "left")
        .withColumn("branch", F.coalesce("of_title", "of_label"))
        .join(known_branches, "branch", "left")
        .withColumn("matched_by", first_match(match_rules, "fallback"))
        .select(*title_totals.columns, "matched_by", "branch", "on_map")
        .fillna(False)
    )
