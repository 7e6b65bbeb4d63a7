"""Tests for sketch accuracy, outlier trimming against brute force, and the profiling report."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.builders import make_raw_feed, rows
from tests.comparison import run_sql
from tillhouse.profiling import associations, numeric, queries, report, text
from tillhouse.schemas import FEED_COLUMNS
from tillhouse.sources.inputs import read_table
from tillhouse.sources.lookups import create_lookup_table


def test_schema_summary_counts_non_null_typed_values(spark, odd_dir):
    typed = run_sql(odd_dir, "type_transactions")
    summary = queries.schema_summary(spark, odd_dir)
    assert rows(summary.drop("data_type")) == [
        (position, name, typed.num_rows, typed.num_rows - typed[name].null_count)
        for position, name in enumerate(typed.column_names, start=1)
    ]
    assert ("price", "decimal(12,2)") in rows(summary, "column_name", "data_type")


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_profile_is_within_error_bounds(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    typed = run_sql(data_dir, "type_transactions")
    profile = queries.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(FEED_COLUMNS)
    for name, count, distinct_count, *quartiles in profile:
        values = sorted(typed[name].drop_null().to_pylist())
        assert count == len(values)
        assert distinct_count == pytest.approx(len(set(values)), rel=0.05, abs=2)
        if name not in ("quantity", "price"):
            assert quartiles == [None] * 3
            continue
        for p, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= p * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_frequent_values_are_within_error_bounds(
    request, spark, folder, tmp_path
):
    raw = read_table(spark, request.getfixturevalue(folder), "raw_transactions")
    raw.repartition(5).write.parquet(str(tmp_path / "raw_transactions.parquet"))
    result = queries.approx_frequent_values(spark, str(tmp_path)).collect()
    table = raw.toArrow()
    for name in FEED_COLUMNS:
        exact_counts = Counter(table[name].drop_null().to_pylist())
        total, reported = exact_counts.total(), [
            row for row in result if row.column_name == name
        ]
        assert {v for v, n in exact_counts.items() if n > 0.01 * total} <= {
            row.value for row in reported
        }
        for row in reported:
            assert row.value_count == total and exact_counts[row.value] >= 0.005 * total
            assert abs(row.approx_count - exact_counts[row.value]) <= 0.005 * total


def reference_iqr_trim(prices):
    def quantile(values, p):
        lower, weight = divmod(Decimal(p) * (len(values) - 1), 1)
        return (
            values[int(lower)] * (1 - weight)
            + values[int(lower) + (weight > 0)] * weight
        )

    remaining, passes = sorted(prices), 0
    while True:
        q1, q3 = quantile(remaining, "0.25"), quantile(remaining, "0.75")
        inliers = [
            v
            for v in remaining
            if q1 - (q3 - q1) * 3 / 2 <= v <= q3 + (q3 - q1) * 3 / 2
        ]
        if inliers == remaining:
            median = quantile(remaining, "0.5").quantize(Decimal("0.01"), ROUND_HALF_UP)
            return (
                passes,
                len(remaining),
                len(prices) - len(remaining),
                remaining[0],
                remaining[-1],
                median,
            )
        remaining, passes = inliers, passes + 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outlier_trimming_matches_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    prices = defaultdict(list)
    for fact in read_table(spark, data_dir, "fact_transactions").collect():
        prices[fact.product_id].append(fact.price)
    expected = sorted(
        (product, *reference_iqr_trim(values)) for product, values in prices.items()
    )
    assert rows(queries.trim_price_outliers(spark, data_dir)) == expected


def test_profiles_constant_and_all_null_columns(spark):
    schema = "same decimal(9,2), rising decimal(9,2), unset decimal(9,2)"
    df = create_lookup_table(spark, [(5, 1, None), (5, 2, None)], schema)
    profile_columns = ["column_name", "value_count", "distinct_count", "median_value"]
    assert rows(numeric.profile_numbers(df), *profile_columns) == [
        ("rising", 2, 2, 1.5),
        ("same", 2, 1, 5),
        ("unset", 0, 0, None),
    ]
    non_empty_bins = numeric.compute_histograms(df).where("row_count > 0")
    assert rows(non_empty_bins, "column_name", "bin") == [
        ("rising", 0),
        ("rising", 49),
        ("same", 0),
    ]
    assert rows(associations.correlations(df)) == [
        ("rising", "same", 2, None, None),
        ("rising", "unset", 0, None, None),
        ("same", "unset", 0, None, None),
    ]


def test_empty_table_profile_has_one_row_per_column(spark):
    profile = text.profile_text(
        text.value_counts(make_raw_feed(spark), FEED_COLUMNS), FEED_COLUMNS
    )
    assert rows(profile, "row_count", "top_count", "top_value") == [(0, 0, None)] * 8


def test_cramers_v_for_independent_and_dependent_columns(spark):
    df = spark.range(60).selectExpr(
        "string(id % 2) a", "string(id % 3) b", "string(id % 6) c"
    )
    result = rows(associations.category_associations(df, df.columns))
    expected_adjusted = [0, (54 / 58) ** 0.5, (54 / 57) ** 0.5]
    assert [row[3] for row in result] == pytest.approx(expected_adjusted, abs=1e-6)
    strengths = {(a, b): v for a, b, v, _ in result}
    assert strengths == pytest.approx(
        {("a", "b"): 0, ("a", "c"): 1, ("b", "c"): 1}, abs=1e-6
    )


def test_correlation_ratio_reflects_variance_explained_by_category(spark):
    numeric_exprs = {
        "none": "id % 3",
        "some": "id % 4",
        "whole": "id % 2 * 10",
        "flat": "7",
    }
    columns = (f"{expr} AS {name}" for name, expr in numeric_exprs.items())
    df = spark.range(60).selectExpr("string(id % 2) AS parity", *columns)
    ratios = associations.correlation_ratios(df, ["parity"], numeric_exprs)
    expected = {"none": 0, "some": 0.2**0.5, "whole": 1, "flat": None}
    assert dict(rows(ratios, "column_b", "correlation_ratio")) == pytest.approx(
        expected, abs=1e-6
    )


def test_report_infers_types_and_emits_warnings(spark, small_dir):
    findings = queries.exploratory_profile_report(spark, small_dir).collect()
    sections = defaultdict(list)
    for finding in findings:
        sections[finding.section].append(finding)

    types = {finding.column_name: finding.item for finding in sections["types"]}
    assert types["transaction_id"] == "text" and types["transaction_date"] == "date"
    assert types["price"] == "number" and types["payment_method"] == "category"

    raw = [
        tuple(row)[1:]
        for row in read_table(spark, small_dir, "raw_transactions").collect()
    ]
    overview = {finding.metric: finding.value for finding in sections["overview"]}
    assert overview["row_count"] == len(raw)
    assert overview["duplicate_rows"] == len(raw) - len(set(raw))

    warnings = {
        (finding.column_name, finding.metric) for finding in sections["warnings"]
    }
    assert {(None, "duplicate_rows"), ("price", "negative_values")} <= warnings
    assert ("product_name", "explained_by_category") in warnings
    assert ("transaction_id", "dominant_value") not in warnings
    assert (
        len(sections["first_rows"])
        == len(sections["random_rows"])
        == report.SAMPLE_ROWS
    )
    assert all(sections[name] for name in ("histogram", "timeline", "correlations"))

    products = read_table(spark, small_dir, "raw_transactions").select(
        "src_seq", "product_name"
    )
    prices = run_sql(small_dir, "feed_numbers").select(["src_seq", "price"]).to_pandas()
    joined = products.toPandas().merge(prices).dropna().astype({"price": float})
    expected_ratio = (
        joined.groupby("product_name").price.transform("mean").std()
        / joined.price.std()
    )
    strengths = {
        (f.column_name, f.item, f.metric): f.value for f in sections["associations"]
    }
    assert strengths["product_name", "price", "correlation_ratio"] == pytest.approx(
        expected_ratio
    )


def test_report_includes_associations_for_high_cardinality_columns(spark):
    columns = "concat('item ', id % 5000) AS name", "concat('aisle ', id % 5) AS aisle"
    df = spark.range(15_000).selectExpr(
        "id AS src_seq", *columns, "string(id % 50) AS price"
    )
    findings = (
        report.build_exploratory_report(df).where("section = 'associations'").collect()
    )
    strengths = {(f.column_name, f.item, f.metric): f.value for f in findings}
    assert strengths["aisle", "name", "cramers_v"] == pytest.approx(1)
    assert strengths["name", "price", "correlation_ratio"] == pytest.approx(1)


def test_report_handles_edge_case_rows(spark, odd_dir):
    findings = queries.exploratory_profile_report(spark, odd_dir).where(
        "section = 'text'"
    )
    reported = {
        row[:2]: row[2] for row in rows(findings, "column_name", "metric", "value")
    }
    expected = {
        (column["column_name"], metric): value
        for column in run_sql(odd_dir, "profile_raw_columns").to_pylist()
        for metric, value in column.items()
        if not isinstance(value, str)
    }
    assert reported == pytest.approx(expected)
