"""Enrich transactions with a branch and its location and manager attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import is_distinct_from
from tillhouse.functions.draws import DEFAULT_SEED, uniform_index
from tillhouse.functions.labels import UNKNOWN
from tillhouse.functions.text import strip
from tillhouse.operators.columns import drop_columns, transform_text_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import LOCATION_COLUMNS

BRANCH_ATTRIBUTES = tuple(name for name in LOCATION_COLUMNS if name != "branch")


def enrich_by_branch(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Join the directory's columns on ``branch``, replacing any that ``df`` already has."""
    attribute_cols = [name for name in directory.columns if name != "branch"]
    return lookup_join(drop_columns(df, attribute_cols), directory, "branch")


def enrich_by_product(
    df: DataFrame,
    product_branches: DataFrame,
    directory: DataFrame,
    spread_by: str | None = None,
) -> DataFrame:
    """Look up each row's branch by product and add the branch's directory attributes.

    An unmatched branch or manager defaults to ``Unknown``; other unmatched attributes are null.
    """
    location_lookup = enrich_by_branch(product_branches, directory)
    without_location = drop_columns(df, LOCATION_COLUMNS)
    enriched = lookup_join(
        without_location, location_lookup, "product_name", spread_by=spread_by
    )
    name_cols = ["branch", "manager"]
    return transform_text_columns(enriched.fillna(UNKNOWN, name_cols), strip, name_cols)


def assign_branches(
    df: DataFrame, directory: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a directory entry, sampled uniformly and deterministically."""
    branch_count = directory.count()
    if not branch_count:
        raise ValueError("the branch directory is empty")
    indexed_branches = directory.withColumn(
        "_draw", F.row_number().over(Window.orderBy("branch"))
    )
    assigned = drop_columns(df, LOCATION_COLUMNS).withColumn(
        "_draw", uniform_index("src_seq", branch_count, seed).cast("int")
    )
    return lookup_join(assigned, indexed_branches, "_draw", spread_by="src_seq").drop(
        "_draw"
    )


def refresh_locations(staged: DataFrame, directory: DataFrame) -> DataFrame:
    """Overwrite locations from the current directory and add ``listed`` and ``changed`` flags."""
    location = F.struct(*BRANCH_ATTRIBUTES)
    with_original = staged.withColumns(
        {"branch": F.trim("branch"), "_delivered": location}
    )
    refreshed = enrich_by_branch(
        with_original, directory.withColumn("listed", F.lit(True))
    )
    flags = {
        "listed": F.col("listed").isNotNull(),
        "changed": is_distinct_from("_delivered", location),
    }
    return refreshed.withColumns(flags).drop("_delivered")
