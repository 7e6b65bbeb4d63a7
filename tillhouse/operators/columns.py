"""Narrow DataFrame transformations of column names, schemas and values. None requires a shuffle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.conditions import all_of
from tillhouse.functions.text import trim_to_null
from tillhouse.schemas import get_string_columns


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if any of the columns is missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replace spaces with underscores, and keep the first duplicate."""
    positions: dict[str, int] = {}
    for position, name in enumerate(df.columns):
        positions.setdefault(
            name.lstrip("\ufeff").strip().lower().replace(" ", "_"), position
        )
    indexed = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return indexed.select(
        *(F.col(f"_{position}").alias(name) for name, position in positions.items())
    )


def drop_columns(
    df: DataFrame, names: Iterable[str] = (), containing: Sequence[str] = ()
) -> DataFrame:
    """Drop the named columns, if present, and any whose name has a substring in ``containing``."""
    matching_columns = [
        name
        for name in df.columns
        if any(substring in name for substring in containing)
    ]
    return df.drop(*names, *matching_columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    missing_columns = {
        name: F.lit(None) for name in schema.names if name not in existing_columns
    }
    return df.withColumns(missing_columns).selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def transform_text_columns(
    df: DataFrame, func: Callable[[str], Column], columns: Iterable[str] | None = None
) -> DataFrame:
    """Apply a text function to the given columns, or to every string column by default."""
    names = get_string_columns(df.schema) if columns is None else columns
    return df.withColumns({name: func(name) for name in names})


def compute_once(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in later filters.

    Spark inlines a column's expression into each filter on it, unless a generator blocks pushdown.
    """
    values_struct = F.struct(*(expr.alias(name) for name, expr in expressions.items()))
    computed = df.withColumn("_values", F.explode(F.array(values_struct)))
    return computed.withColumns(
        {name: F.col("_values")[name] for name in expressions}
    ).drop("_values")


def drop_blank_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of the given text columns is null, empty or only spaces."""
    return df.filter(all_of(trim_to_null(name).isNotNull() for name in columns))


def override_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Overwrite columns in the rows that match ``condition``."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicate rows and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union tables like ``union_tables``, with each table's name in a leading ``label`` column."""
    return union_tables(
        *(df.select(F.lit(name).alias(label), "*") for name, df in tables.items())
    )
