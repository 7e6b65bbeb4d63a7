"""Exploratory profiling report for a table of string columns, in long format for BI tools.

Each row is one finding: its ``section``, the ``column_name`` it describes (null for table-level
metrics), an ``item`` within that column such as a value or a bin, a ``metric`` and its ``value``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from tillhouse.functions.conditions import first_match
from tillhouse.functions.dates import month_label, parse_timestamp
from tillhouse.functions.numbers import parse_currency, safe_divide, total
from tillhouse.functions.text import null_if_missing
from tillhouse.operators.columns import union_tables, conform_to_schema
from tillhouse.operators.ranking import distinct_rows, head, sample_rows, top_k
from tillhouse.profiling import associations, numeric, text
from tillhouse.schemas import TEXT, build_schema, get_string_columns
from tillhouse.session import run_concurrently
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.scratch import materialize

REPORT_SCHEMA = build_schema(
    section=TEXT, column_name=TEXT, item=TEXT, metric=TEXT, value=DoubleType()
)

TOP_VALUES = 10
SAMPLE_ROWS = 10
# Minimum share of a column's non-missing values that must parse as a type for it to be inferred.
TYPE_INFERENCE_THRESHOLD = 0.8
# Low-cardinality text is classified as categorical. Both types are profiled the same way.
MAX_CATEGORY_DISTINCT_SHARE = 0.2

# Warning name -> (metric, threshold). Raised when the metric's absolute value exceeds the threshold.
WARNING_THRESHOLDS = {
    "duplicate_rows": ("duplicate_share", 0),
    "many_missing": ("missing_share", 0.05),
    "unreadable_values": ("unreadable_share", 0),
    "nearly_unique": ("distinct_share", 0.9),
    "dominant_value": ("top_share", 0.5),
    "zeros": ("zero_count", 0),
    "negative_values": ("negative_count", 0),
    "high_correlation": ("spearman", 0.5),
    "high_association": ("adjusted_cramers_v", 0.5),
    "explained_by_category": ("adjusted_correlation_ratio", 0.5),
}

_DEFAULT_NUMERIC_TYPE = DecimalType(18, 4)


def build_exploratory_report(
    df: DataFrame,
    key: str = "src_seq",
    number_types: Mapping[str, DecimalType] | None = None,
) -> DataFrame:
    """Infer each string column's type, profile it accordingly, and add data quality warnings.

    ``key`` is a unique column that defines the row order. ``number_types`` sets the decimal type of
    numeric columns, so out-of-range values count as unparseable instead of skewing the statistics.
    """
    columns = get_string_columns(df.schema)
    counts_df = materialize(text.value_counts(df, columns))
    number_types = dict.fromkeys(columns, _DEFAULT_NUMERIC_TYPE) | dict(
        number_types or {}
    )
    types_df = materialize(infer_types(counts_df, number_types))
    inferred_types = {row.column_name: row.inferred_type for row in types_df.collect()}
    date_cols, numeric_cols, categorical_cols = (
        [name for name in columns if inferred_types.get(name) in type_names]
        for type_names in (["date"], ["number"], ["category", "text"])
    )
    typed_df = df.withColumns(
        {name: parse_currency(name, number_types[name]) for name in numeric_cols}
    )

    def materialize_sections(*sections: DataFrame) -> DataFrame:
        return materialize(
            union_tables(
                create_lookup_table(df.sparkSession, [], REPORT_SCHEMA), *sections
            )
        )

    section_builders = {
        "table": lambda: materialize_sections(
            _build_overview_section(df, key),
            _build_sample_sections(df, key),
            _build_missing_section(df, columns),
        ),
        "text": lambda: materialize_sections(*_build_text_sections(counts_df, columns)),
        "dates": lambda: materialize_sections(
            _build_timeline_section(counts_df, date_cols)
        ),
        "numbers": lambda: materialize_sections(
            *_build_numeric_sections(typed_df, numeric_cols)
        ),
        "categories": lambda: materialize_sections(
            *_build_category_sections(typed_df, categorical_cols, numeric_cols)
        ),
    }
    section_dfs = run_concurrently(df.sparkSession, section_builders).values()
    report_df = union_tables(
        _to_report_rows("types", types_df, item="inferred_type"), *section_dfs
    )
    return report_df.unionByName(_build_warnings(report_df))


def infer_types(
    counts_df: DataFrame, number_types: Mapping[str, DecimalType]
) -> DataFrame:
    """Classify each column as empty, date, number, category or text from its ``value_counts``."""
    value = null_if_missing(F.trim("value"))
    row_count = F.col("row_count")

    def count_non_null_rows(expr: Column) -> Column:
        return total(F.when(expr.isNotNull(), row_count), "long")

    non_missing_count = count_non_null_rows(value)
    parsed_number = first_match(
        (F.col("column_name") == name, parse_currency("value", decimal_type))
        for name, decimal_type in number_types.items()
    )
    shares_df = counts_df.groupBy("column_name").agg(
        (1 - safe_divide(non_missing_count, F.sum(row_count))).alias("missing_share"),
        safe_divide(F.count(value), non_missing_count).alias("distinct_share"),
        safe_divide(
            F.max(F.when(value.isNotNull(), row_count)), non_missing_count
        ).alias("top_share"),
        safe_divide(
            count_non_null_rows(parse_timestamp("value")), non_missing_count
        ).alias("dates"),
        safe_divide(count_non_null_rows(parsed_number), non_missing_count).alias(
            "numbers"
        ),
        F.count(value).alias("values"),
    )
    distinct_count = F.col("values")
    parseable_share = F.greatest("dates", "numbers")
    is_low_cardinality = F.col("distinct_share") <= MAX_CATEGORY_DISTINCT_SHARE
    type_rules = [
        (distinct_count == 0, "empty"),
        (F.col("dates") >= TYPE_INFERENCE_THRESHOLD, "date"),
        (F.col("numbers") >= TYPE_INFERENCE_THRESHOLD, "number"),
        (is_low_cardinality, "category"),
    ]
    return shares_df.withColumns(
        {
            "inferred_type": first_match(type_rules, "text"),
            "unreadable_share": F.when(
                parseable_share >= TYPE_INFERENCE_THRESHOLD, 1 - parseable_share
            ),
        }
    ).drop("dates", "numbers", "values")


def _to_report_rows(
    section: str, summary_df: DataFrame, column: str = "column_name", item: str = "item"
) -> DataFrame:
    """Unpivot all summary columns except ``column`` and ``item`` into report metric rows."""
    renamed_df = summary_df.withColumnsRenamed({column: "column_name", item: "item"})
    id_cols = [name for name in ("column_name", "item") if name in renamed_df.columns]
    metric_cols = [name for name in renamed_df.columns if name not in id_cols]
    doubles_df = renamed_df.withColumns(
        {name: F.col(name).cast("double") for name in metric_cols}
    )
    unpivoted_df = doubles_df.unpivot(id_cols, metric_cols, "metric", "value").dropna(
        subset="value"
    )
    return conform_to_schema(
        unpivoted_df.withColumn("section", F.lit(section)), REPORT_SCHEMA
    )


def _build_overview_section(df: DataFrame, key: str) -> DataFrame:
    distinct_count = distinct_rows(df, key).agg(F.count("*")).scalar()
    shape_df = df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )
    counts_df = shape_df.withColumn(
        "duplicate_rows", F.col("row_count") - distinct_count
    )
    overview_df = counts_df.withColumn(
        "duplicate_share", safe_divide("duplicate_rows", "row_count")
    )
    return _to_report_rows("overview", overview_df)


def _build_sample_sections(df: DataFrame, key: str) -> DataFrame:
    samples = {
        "first_rows": head(df, SAMPLE_ROWS, [key]),
        "random_rows": sample_rows(df, SAMPLE_ROWS, key),
    }
    row_json = F.to_json(F.struct(*df.columns)).alias("item")
    sections = (
        _to_report_rows(name, sample_df.select(row_json, key))
        for name, sample_df in samples.items()
    )
    return union_tables(*sections)


def _build_missing_section(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    normalized_df = df.select(
        *(null_if_missing(F.trim(name)).alias(name) for name in columns)
    )
    return _to_report_rows(
        "missing",
        text.count_missing_patterns(normalized_df, columns),
        item="missing_fields",
    )


def _build_text_sections(
    counts_df: DataFrame, columns: Sequence[str]
) -> list[DataFrame]:
    profile_df = text.profile_text(counts_df, columns).drop(
        "min_value", "max_value", "top_value"
    )
    by_frequency = [F.desc("row_count"), "value"]
    top_values_df = top_k(
        counts_df.dropna(subset="value"), ["column_name"], by_frequency, TOP_VALUES
    )
    return [
        _to_report_rows("text", profile_df),
        _to_report_rows("top_values", top_values_df, item="value"),
    ]


def _build_timeline_section(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    by_month = counts_df.filter(F.col("column_name").isin(columns)).groupBy(
        "column_name", month_label(parse_timestamp("value")).alias("item")
    )
    return _to_report_rows(
        "timeline", by_month.agg(F.sum("row_count").alias("row_count")).dropna()
    )


def _build_numeric_sections(df: DataFrame, columns: Sequence[str]) -> list[DataFrame]:
    if not columns:
        return []
    numeric_df = materialize(df.select(*columns))
    sections = [
        _to_report_rows("numbers", numeric.profile_numbers(numeric_df)),
        _to_report_rows(
            "histogram", numeric.compute_histograms(numeric_df), item="bin"
        ),
    ]
    if len(columns) > 1:
        correlations_df = associations.correlations(numeric_df)
        sections.append(
            _to_report_rows(
                "correlations", correlations_df, column="column_a", item="column_b"
            )
        )
    return sections


def _build_category_sections(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> list[DataFrame]:
    association_dfs = []
    if len(categorical_cols) > 1:
        association_dfs.append(associations.category_associations(df, categorical_cols))
    if categorical_cols and numeric_cols:
        association_dfs.append(
            associations.correlation_ratios(df, categorical_cols, numeric_cols)
        )
    return [
        _to_report_rows("associations", pairs_df, column="column_a", item="column_b")
        for pairs_df in association_dfs
    ]


def _build_warnings(report_df: DataFrame) -> DataFrame:
    warning = first_match(
        ((F.col("metric") == metric) & (F.abs("value") > threshold), name)
        for name, (metric, threshold) in WARNING_THRESHOLDS.items()
    )
    warnings_df = report_df.withColumns(
        {"section": F.lit("warnings"), "metric": warning}
    )
    return warnings_df.dropna(subset="metric")
