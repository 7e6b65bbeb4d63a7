"""Bulk-load delivered CSV files into the text staging tables with their values unchanged.

A landing folder has one subfolder per delivery, named by timestamp, such as
``delivery=2025-01-01T02_09_41``. Files have a header, but fields are mapped to a column list by
position. Records that cannot be staged are quarantined and counted; they never fail the load.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.conditions import first_match
from tillhouse.functions.csv_lines import split_fields
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.numbers import total
from tillhouse.operators.columns import (
    union_with_label,
    union_tables,
    conform_to_schema,
)
from tillhouse.operators.constraints import rule_violations, length_rules
from tillhouse.schemas import (
    INPUT_TABLES,
    LONG,
    TIMESTAMP,
    STAGE_TRANSACTIONS,
    TEXT,
    delivery_schema,
    build_schema,
    get_string_columns,
)
from tillhouse.session import unsorted_writes
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.csv_records import (
    extract_partition_value,
    number_records,
    read_records,
)
from tillhouse.sources.files import Folder
from tillhouse.sources.store import Store, TableFiles

# Maximum length in characters of each string column, by staging table.
STAGE_LIMITS = {
    "stage_transactions": {
        **dict.fromkeys(get_string_columns(STAGE_TRANSACTIONS), 100),
        "transaction_date": 50,
        "product_name": 255,
        "quantity": 50,
        "price": 50,
    },
    "stage_rfm": {},
}

_REJECTED_COLUMNS = (
    "loaded_at",
    "row_no",
    "src_seq",
    "record",
    "violations",
    "delivery",
)


def delivery_label(loaded_at: str = "loaded_at") -> Column:
    """Format a load timestamp as a path-safe string that sorts chronologically."""
    return F.translate(F.col(loaded_at).cast("string"), " :", "T_")


def write_deliveries(staged: DataFrame, landing_path: str) -> None:
    """Write staged rows out as one CSV delivery per load, for example to restage them elsewhere."""
    rows = staged.withColumn("delivery", delivery_label()).drop("loaded_at")
    write_csv(rows, landing_path, partition_by=["delivery"])


def stage_deliveries(
    store: Store,
    table: str,
    landing_path: str,
    columns: Sequence[str] = (),
    *,
    multiline: bool = False,
    load_times: Mapping[str, datetime] | None = None,
) -> dict[str, TableFiles]:
    """Write all deliveries in ``landing_path`` to a staging table and return the files to commit.

    ``columns`` names the CSV fields and defaults to the table's columns without ``loaded_at``.
    Fields not in the table are dropped, and unlisted columns are null, except that an unlisted
    ``src_seq`` continues from the highest staged value. ``row_no`` numbers the records within each
    delivery. ``load_times`` supplies timestamps for deliveries that are not named by timestamp.
    ``multiline`` is passed to ``read_records``.

    Restaging a delivery overwrites only its partition. Records that are malformed or have an
    overlong or unparseable value go to ``<table>_rejected`` with their ``violations``.
    """
    schema = INPUT_TABLES[table]
    columns = list(columns or delivery_schema(schema).names)
    delivery = F.col("delivery")
    parsed_time = F.translate(delivery, "T_", " :").cast(TIMESTAMP)
    time_overrides = [
        (delivery == name, timestamp_literal(t))
        for name, t in (load_times or {}).items()
    ]
    missing_delivery = (
        delivery.isNull(),
        F.raise_error(f"{landing_path} has a file outside any delivery"),
    )
    seq_offset = F.lit(0)
    if table in store.tables:
        seq_offset = store.read(table).agg(F.zeroifnull(F.max("src_seq"))).scalar()

    records = _parse_records(
        read_records(store.spark, landing_path, multiline), table, columns
    )
    partition_value = extract_partition_value(F.col("file_path"), "delivery").alias(
        "delivery"
    )
    rows = number_records(
        records, by=[partition_value], rank="row_no", overall="record_no"
    )
    rows = rows.withColumn(
        "loaded_at", first_match([missing_delivery, *time_overrides], parsed_time)
    )
    if "src_seq" not in columns:
        rows = rows.withColumn("src_seq", F.col("record_no") + seq_offset)
    is_valid = F.col("record").isNull()
    output_schema = StructType([*schema, *build_schema(row_no=LONG, delivery=TEXT)])
    outputs = {
        table: conform_to_schema(rows.filter(is_valid), output_schema),
        f"{table}_rejected": rows.filter(~is_valid).select(*_REJECTED_COLUMNS),
    }
    with unsorted_writes(store.spark):
        written = store.write_all(outputs, partition_by=["delivery"])
    deliveries = Folder(store.spark, landing_path).names()
    return {
        name: store.with_partitions_replaced(name, files, deliveries)
        for name, files in written.items()
    }


def _parse_records(records: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Parse each record into the listed staging table columns and add its ``violations``.

    The raw ``record`` text is retained only for rows with violations.
    """
    schema = delivery_schema(INPUT_TABLES[table])
    # Use a generator so Spark does not inline the split into each filter and expression on a field.
    with_fields = records.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("record"))))
    )
    field_count_matches = F.array_size("fields").eqNullSafe(len(columns))
    raw_values = {
        name: F.when(
            field_count_matches,
            F.nullif(F.get("fields", columns.index(name)), F.lit("")),
        )
        for name in schema.names
        if name in columns
    }
    typed_values = {
        name: raw.try_cast(schema[name].dataType) for name, raw in raw_values.items()
    }
    rules = [("record", "malformed", ~field_count_matches)]
    rules += (
        rule for rule in length_rules(STAGE_LIMITS[table]) if rule[0] in raw_values
    )
    for name, raw in raw_values.items():
        if schema[name].dataType != TEXT:
            rules.append((name, "bad_number", raw.isNotNull() & F.col(name).isNull()))
    validated = (
        with_fields.withColumns(typed_values)
        .withColumn("violations", rule_violations(rules))
        .drop("fields")
    )
    return validated.withColumn(
        "record", F.when(F.size("violations") > 0, F.col("record"))
    )


def build_staging_report(store: Store) -> DataFrame:
    """Report delivered, staged and rejected row counts and text control totals by table and load."""
    row_metrics = {}
    for table in STAGE_LIMITS:
        lengths = [
            F.zeroifnull(F.length(name))
            for name in get_string_columns(INPUT_TABLES[table])
        ]
        row_metrics[table] = store.read(table).select(
            "loaded_at",
            F.lit(True).alias("staged"),
            sum((length > 0).cast("int") for length in lengths).alias("filled_cells"),
            sum(lengths).alias("text_chars"),
        )
        rejected = store.read(f"{table}_rejected").select("loaded_at")
        row_metrics[table] = union_tables(row_metrics[table], rejected)
    loads = union_with_label(row_metrics, "source_table").groupBy(
        "source_table", "loaded_at"
    )
    return loads.agg(
        F.count("*").alias("delivered_rows"),
        F.count("staged").alias("staged_rows"),
        F.count_if(F.col("staged").isNull()).alias("rejected_rows"),
        total("filled_cells", "long").alias("filled_cells"),
        total("text_chars", "long").alias("text_chars"),
    )
