"""Column groups and declared schemas of the feed, the lookups and the warehouse layers."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
QUANTITY = DecimalType(10, 2)
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(22, 4)
SALE_AMOUNT = DecimalType(14, 2)
MONETARY = DecimalType(15, 4)
REVENUE = DecimalType(38, 4)
COORDINATE = DecimalType(10, 6)

FEED_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "customer_id",
    "product_name",
    "quantity",
    "price",
    "payment_method",
    "transaction_status",
)
PLACE_COLUMNS = ("branch", "city", "country", "region", "department", "manager")
LOCATION_COLUMNS = (*PLACE_COLUMNS, "lat", "lon")
CUSTOMER_PLACE_COLUMNS = ("region", "branch", "department", "city", "country")
SCORE_TYPES = {
    "recency": INT,
    "frequency": INT,
    "monetary": MONETARY,
    "value_tier": TEXT,
    "r_score": INT,
    "f_score": INT,
    "m_score": INT,
    "rfm_score": INT,
    "segment": TEXT,
}
INTEGER_SCORE_COLUMNS = tuple(
    name for name, dtype in SCORE_TYPES.items() if dtype == INT
)
SCORE_FILE_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
    "value_tier",
)


def build_schema(**columns: DataType) -> StructType:
    """Return a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def get_string_columns(schema: StructType) -> list[str]:
    """Return the names of a schema's string columns."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def delivery_schema(stage_schema: StructType) -> StructType:
    """Return a staging table's source file schema, which excludes the ``loaded_at`` timestamp."""
    return StructType([field for field in stage_schema if field.name != "loaded_at"])


def _text_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


_COORDINATES = {"lat": COORDINATE, "lon": COORDINATE}
_LOCATION = {**_text_fields(PLACE_COLUMNS), **_COORDINATES}

RAW_TRANSACTIONS = build_schema(src_seq=LONG, **_text_fields(FEED_COLUMNS))
EXPORT_LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

STAGE_TRANSACTIONS = build_schema(
    src_seq=LONG, loaded_at=TIMESTAMP, **_text_fields(FEED_COLUMNS), **_LOCATION
)
STAGE_RFM = build_schema(
    src_seq=LONG, loaded_at=TIMESTAMP, **_text_fields(SCORE_FILE_COLUMNS)
)

DIM_PRODUCT = build_schema(product_id=LONG, product_name=TEXT, base_price=PRICE)
DIM_BRANCH = build_schema(branch_id=LONG, **_LOCATION)
DIM_CUSTOMER = build_schema(
    customer_sk=LONG,
    customer_id=TEXT,
    **SCORE_TYPES,
    **_text_fields(CUSTOMER_PLACE_COLUMNS),
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BooleanType(),
)
FACT_TRANSACTIONS = build_schema(
    transaction_id=TEXT,
    transaction_date=TIMESTAMP,
    customer_sk=LONG,
    product_id=LONG,
    branch_id=LONG,
    quantity=QUANTITY,
    price=PRICE,
    payment_method=TEXT,
    transaction_status=TEXT,
    **_text_fields(CUSTOMER_PLACE_COLUMNS),
    **_COORDINATES,
)
FACT_CORRECTIONS = build_schema(
    transaction_id=TEXT,
    corrected_at=TIMESTAMP,
    old_quantity=QUANTITY,
    new_quantity=QUANTITY,
    old_price=PRICE,
    new_price=PRICE,
    old_status=TEXT,
    new_status=TEXT,
    mart_change=TEXT,
    revenue_change=REVENUE,
)

DIM_DATE = build_schema(
    date_id=INT,
    date=DateType(),
    year=INT,
    quarter=INT,
    month=INT,
    month_name=TEXT,
    day_of_week=TEXT,
    is_weekend=BooleanType(),
)
FACT_SALES = build_schema(
    transaction_id=TEXT,
    transaction_date=TIMESTAMP,
    customer_id=TEXT,
    customer_sk=LONG,
    product_id=LONG,
    branch_id=LONG,
    quantity=QUANTITY,
    price=PRICE,
    total_amount=SALE_AMOUNT,
    payment_method=TEXT,
    transaction_status=TEXT,
    **_text_fields(CUSTOMER_PLACE_COLUMNS),
    manager=TEXT,
    **_COORDINATES,
)

BRANCH_DIRECTORY = build_schema(**_LOCATION)
PRODUCT_BRANCHES = build_schema(product_name=TEXT, branch=TEXT)
ACCESS_GRANTS = build_schema(user_name=TEXT, role_name=TEXT, city=TEXT, branch=TEXT)

INPUT_TABLES = {
    "raw_transactions": RAW_TRANSACTIONS,
    "export_lines": EXPORT_LINES,
    "stage_transactions": STAGE_TRANSACTIONS,
    "stage_rfm": STAGE_RFM,
    "fact_transactions": FACT_TRANSACTIONS,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_branch": DIM_BRANCH,
    "branch_directory": BRANCH_DIRECTORY,
    "product_branches": PRODUCT_BRANCHES,
    "access_grants": ACCESS_GRANTS,
}
