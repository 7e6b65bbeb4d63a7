"""Association measures for numeric, categorical and mixed column pairs."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import flag_candidate_duplicates
from tillhouse.operators.quantiles import with_value_positions
from tillhouse.sources.scratch import materialize


def correlations(numbers: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per column pair, over pairwise complete rows.

    Both are null for a constant column. The input is read twice, so pass a materialized table.
    """
    pairs = dict(enumerate(combinations(sorted(numbers.columns), 2)))
    pearson_df = _pearson_correlation(numbers, pairs)
    spearman_df = _spearman_correlation(numbers, pairs)
    return pearson_df.join(spearman_df, "pair", "left").drop("pair")


def _pearson_correlation(
    numbers: DataFrame, pairs: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Return each pair's names, complete row count and Pearson coefficient in one aggregation."""
    summaries = []
    for pair_id, (name_a, name_b) in pairs.items():
        is_complete = F.col(name_a).isNotNull() & F.col(name_b).isNotNull()
        a = F.when(is_complete, F.col(name_a))
        b = F.when(is_complete, F.col(name_b))
        has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        pearson = _coefficient(F.covar_pop(a, b), F.var_pop(a), F.var_pop(b))
        summaries.append(
            F.struct(
                F.lit(pair_id).alias("pair"),
                F.lit(name_a).alias("column_a"),
                F.lit(name_b).alias("column_b"),
                F.count_if(is_complete).alias("pair_count"),
                F.when(has_variance, pearson).alias("pearson"),
            )
        )
    doubles_df = numbers.select(
        *(F.col(name).cast("double") for name in numbers.columns)
    )
    return doubles_df.agg(F.array(*summaries).alias("pairs")).select(F.inline("pairs"))


def _spearman_correlation(
    numbers: DataFrame, pairs: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Compute each pair's Spearman coefficient from zero-centred ranks weighted by frequency."""
    pair_structs = (
        F.struct(F.lit(pair_id).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
        for pair_id, (a, b) in pairs.items()
    )
    points_df = numbers.select(F.inline(F.array(*pair_structs))).dropna()
    weighted_df = materialize(
        points_df.groupBy("pair", "a", "b").agg(F.count("*").alias("weight"))
    )
    unpivoted_df = weighted_df.unpivot(["pair", "weight"], ["a", "b"], "side", "value")
    counts_df = unpivoted_df.groupBy("pair", "side", "value").agg(
        F.sum("weight").alias("row_count")
    )
    centred_rank = F.col("rows_below") + (F.col("row_count") - F.col("group_rows")) / 2
    positions_df = with_value_positions(counts_df, "value", ["pair", "side"])
    ranks_df = materialize(
        positions_df.select("pair", "side", "value", centred_rank.alias("rank"))
    )
    for side in ("a", "b"):
        side_ranks_df = ranks_df.filter(F.col("side") == side).select(
            "pair", F.col("value").alias(side), F.col("rank").alias(f"rank_{side}")
        )
        weighted_df = lookup_join(weighted_df, side_ranks_df, ["pair", side], "inner")
    a = F.col("rank_a")
    b = F.col("rank_b")
    weight = F.col("weight")
    spearman = _coefficient(
        F.sum(weight * a * b), F.sum(weight * a * a), F.sum(weight * b * b)
    )
    return weighted_df.groupBy("pair").agg(spearman.alias("spearman"))


def _coefficient(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Compute a correlation coefficient, clamped to [-1, 1] to guard against rounding error."""
    value = safe_divide(covariance, F.sqrt(variance_a * variance_b))
    return F.when(F.abs(value) > 1, F.signum(value)).otherwise(value)


def _mask_singleton_values(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the flagged DataFrame and per-column expressions that null out known singletons.

    Values that occur once all contribute equally, so they can be pooled into a single group.
    """
    masked_cols, flagged_df = {}, df
    for index, name in enumerate(columns):
        flagged_df = flag_candidate_duplicates(
            flagged_df, [name], f"_may_repeat_{index}", among=df
        )
        masked_cols[name] = F.when(F.col(f"_may_repeat_{index}"), F.col(name))
    return flagged_df, masked_cols


def category_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Cramér's V (0 to 1) for two or more columns of any cardinality.

    Rare values bias the statistic upward. ``adjusted_cramers_v`` corrects for this (Bergsma,
    2013), and is null if all values in either column are unique.
    """
    pairs = list(combinations(sorted(columns), 2))
    flagged_df, masked_cols = _mask_singleton_values(df, columns)
    pair_structs = (
        F.struct(
            F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), pair_id).alias("pair"),
            masked_cols[a].alias("a"),
            masked_cols[b].alias("b"),
        )
        for pair_id, (a, b) in enumerate(pairs)
    )
    points_df = flagged_df.select(F.inline(F.array(*pair_structs))).dropna(
        subset="pair"
    )
    contingency_df = materialize(points_df.groupBy("pair", "a", "b").count())
    unpivoted_df = contingency_df.unpivot(
        ["pair", "count"], ["a", "b"], "side", "value"
    )
    marginals_df = materialize(
        unpivoted_df.groupBy("pair", "side", "value").agg(F.sum("count").alias("count"))
    )
    count = F.col("count")
    for side in ("a", "b"):
        totals_df = marginals_df.filter(F.col("side") == side).withColumnRenamed(
            "value", side
        )
        marginal_count = F.when(F.col(side).isNull(), 1).otherwise(count)
        lookup_df = totals_df.select(
            "pair", side, marginal_count.alias(f"total_{side}")
        )
        contingency_df = lookup_join(
            contingency_df,
            lookup_df,
            ["pair", side],
            "inner",
            null_safe=True,
            key_counts=totals_df,
        )

    # A pooled cell represents ``count`` contingency cells with one row each.
    cell_count = F.when(F.col("a").isNull() | F.col("b").isNull(), 1).otherwise(count)
    phi_squared = (
        F.sum(count.cast("double") * cell_count / F.col("total_a") / F.col("total_b"))
        - 1
    )
    # Each value's cell proportions sum to 1, giving the distinct count without another shuffle.
    dof_a, dof_b = (
        F.round(F.sum(count / F.col(f"total_{side}"))) - 1 for side in ("a", "b")
    )
    min_dof = F.least(dof_a, dof_b)
    total_dof = F.sum(count) - 1
    adjusted_phi_squared = phi_squared - safe_divide(dof_a * dof_b, total_dof)
    adjusted_dof = min_dof - safe_divide(min_dof * min_dof, total_dof)
    pair_names = F.array(*(F.array(F.lit(a), F.lit(b)) for a, b in pairs))[
        F.col("pair")
    ]
    associations_df = contingency_df.groupBy("pair").agg(
        pair_names[0].alias("column_a"),
        pair_names[1].alias("column_b"),
        _sqrt_ratio(phi_squared, min_dof).alias("cramers_v"),
        F.when(
            F.greatest(dof_a, dof_b) < total_dof,
            _sqrt_ratio(adjusted_phi_squared, adjusted_dof),
        ).alias("adjusted_cramers_v"),
    )
    return associations_df.drop("pair")


def correlation_ratios(
    df: DataFrame, categories: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Compute the correlation ratio (eta) for each categorical and numeric column pair.

    Eta is the square root of the share of variance explained by the category.
    ``adjusted_correlation_ratio`` corrects for the bias due to the number of groups.
    """
    pair_keys = ["column_a", "column_b"]

    def build_variance_stats(
        numeric_col: str, condition: Column, *labels: Column
    ) -> Column:
        value = F.when(
            condition, F.nanvl(F.col(numeric_col).cast("double"), F.lit(None))
        )
        return F.struct(
            *labels,
            F.lit(numeric_col).alias("column_b"),
            (F.count(value) * F.var_pop(value)).alias("squares"),
            (F.count(value) - 1).alias("freedom"),
        )

    total_stats = (
        build_variance_stats(
            numeric_col, F.col(name).isNotNull(), F.lit(name).alias("column_a")
        )
        for name in categories
        for numeric_col in numbers
    )
    total_stats_df = df.agg(F.array(*total_stats).alias("spreads")).select(
        F.inline("spreads")
    )

    # A singleton category adds nothing to the within-group sum of squares or degrees of freedom.
    flagged_df, masked_cols = _mask_singleton_values(df, categories)
    group_stats = F.array(
        *(build_variance_stats(numeric_col, F.lit(True)) for numeric_col in numbers)
    )
    group_stats_df = (
        flagged_df.select(
            *numbers, *(masked_cols[name].alias(name) for name in categories)
        )
        .unpivot(list(numbers), list(categories), "column_a", "category")
        .dropna(subset="category")
        .groupBy("column_a", "category")
        .agg(group_stats.alias("spreads"))
        .select("column_a", "category", F.inline("spreads"))
    )
    stats_df = group_stats_df.unionByName(
        total_stats_df, allowMissingColumns=True
    ).filter(F.col("freedom") >= 0)
    is_total, is_group = (
        F.col("category").isNull() == whole for whole in (True, False)
    )

    def sum_where(name: str, condition: Column) -> Column:
        return total(F.when(condition, F.col(name)), "double")

    ss_total = sum_where("squares", is_total)
    ss_within = sum_where("squares", is_group)
    dof_ratio = safe_divide(
        sum_where("freedom", is_total), sum_where("freedom", is_group)
    )
    return stats_df.groupBy(*pair_keys).agg(
        _sqrt_ratio(ss_total - ss_within, ss_total).alias("correlation_ratio"),
        _sqrt_ratio(ss_total - ss_within * dof_ratio, ss_total).alias(
            "adjusted_correlation_ratio"
        ),
    )


def _sqrt_ratio(part: Column, whole: Column) -> Column:
    ratio = safe_divide(part, whole)
    return F.when(ratio <= 0, 0.0).otherwise(F.sqrt(ratio))
