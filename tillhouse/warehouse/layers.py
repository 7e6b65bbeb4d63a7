"""Warehouse storage layout: the stage, core and mart tables and the load log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tillhouse import schemas
from tillhouse.sources.key_index import KeyIndex
from tillhouse.sources.store import Store, TableFiles
from tillhouse.warehouse.load_log import LOAD_CHANGES, compute_running_totals
from tillhouse.warehouse.mart import with_second_branch_table
from tillhouse.warehouse.star import FACTS, SALES, Star

STAGED_TRANSACTIONS = "stage/stage_transactions"
STAGED_SCORES = "stage/stage_rfm"
QUARANTINE_TABLES = {
    STAGED_TRANSACTIONS: "stage/quarantined_transactions",
    STAGED_SCORES: "stage/quarantined_scores",
}
CHANGES = "core/load_changes"
CORRECTIONS = "core/fact_corrections"
RELINKED_FACTS = "core/relinked_facts"
DATES = "mart/dim_date"
FACT_IDS = KeyIndex("core/fact_ids", "transaction_id")

DIMENSION_KEYS = {
    "dim_product": "product_id",
    "dim_branch": "branch_id",
    "dim_customer": "customer_sk",
}

# Stored facts also record their load timestamp and are partitioned by year.
_FACT_EXTRA_FIELDS = schemas.build_schema(loaded_at=schemas.TIMESTAMP, year=schemas.INT)
_VIOLATION_FIELDS = schemas.build_schema(
    violations=ArrayType(
        schemas.build_schema(column_name=schemas.TEXT, rule=schemas.TEXT)
    )
)

TABLE_SCHEMAS = {
    STAGED_TRANSACTIONS: schemas.STAGE_TRANSACTIONS,
    STAGED_SCORES: schemas.STAGE_RFM,
    QUARANTINE_TABLES[STAGED_TRANSACTIONS]: StructType(
        [*schemas.STAGE_TRANSACTIONS, *_VIOLATION_FIELDS]
    ),
    QUARANTINE_TABLES[STAGED_SCORES]: StructType(
        [*schemas.STAGE_RFM, *_VIOLATION_FIELDS]
    ),
    "core/dim_product": schemas.DIM_PRODUCT,
    "core/dim_branch": schemas.DIM_BRANCH,
    "core/dim_customer": schemas.DIM_CUSTOMER,
    FACTS: StructType([*schemas.FACT_TRANSACTIONS, *_FACT_EXTRA_FIELDS]),
    CHANGES: LOAD_CHANGES,
    CORRECTIONS: schemas.FACT_CORRECTIONS,
    RELINKED_FACTS: schemas.build_schema(transaction_id=schemas.TEXT),
    "mart/dim_product": schemas.DIM_PRODUCT,
    "mart/dim_branch": schemas.DIM_BRANCH,
    "mart/branch": schemas.DIM_BRANCH,
    "mart/dim_customer": schemas.DIM_CUSTOMER,
    DATES: schemas.DIM_DATE,
    SALES: StructType([*schemas.FACT_SALES, *_FACT_EXTRA_FIELDS]),
}


class Warehouse(Store):
    """A store for the tables in ``TABLE_SCHEMAS``. Readers see only completed loads.

    Its ``notes`` metadata holds the ``pending_loads`` of an unfinished run and the
    ``reserved_keys`` that new surrogate keys must exceed.
    """

    @classmethod
    def create(cls, spark: SparkSession, root: str, reset: bool = False) -> "Warehouse":
        """Open the warehouse at ``root``, with empty tables if it is new or ``reset`` is set."""
        warehouse = cls(spark, root)
        if reset or not warehouse.version:
            empty_tables = {
                name: TableFiles(name, schema) for name, schema in TABLE_SCHEMAS.items()
            }
            initial_keys = dict.fromkeys(DIMENSION_KEYS.values(), 0)
            empty_tables[FACT_IDS.name] = FACT_IDS.empty(spark)
            warehouse.commit(
                empty_tables,
                pending_loads=[],
                reserved_keys=initial_keys,
                aggregated_loads=None,
            )
        if missing := {*TABLE_SCHEMAS, FACT_IDS.name} - set(warehouse.tables):
            raise ValueError(
                f"{warehouse.root} is no warehouse: it lacks {min(missing)}"
            )
        return warehouse

    def is_empty(self) -> bool:
        """Return whether the warehouse has no bootstrapped data, completed or pending loads."""
        return not self.tables[CHANGES].folders and not self.notes["pending_loads"]

    def core(self) -> Star:
        """Return the core star schema: facts of every status and their dimensions."""
        tables = dict(self.tables)
        return Star(lambda name: self.read_files(tables[f"core/{name}"]))

    def mart(self) -> Star:
        """Return the mart star schema: published sales and their dimensions."""
        return Star.published_in(self)

    def load_log(self) -> DataFrame:
        """Return one row per completed load, with cumulative warehouse totals."""
        return compute_running_totals(self.read(CHANGES))


def map_to_core_and_mart(dimensions: Mapping[str, TableFiles]) -> dict[str, TableFiles]:
    """Map dimension files to both core and mart tables. Files are immutable, so sharing is safe."""
    tables = {
        f"{layer}/{name}": files.showing(TABLE_SCHEMAS[f"{layer}/{name}"])
        for layer in ("core", "mart")
        for name, files in dimensions.items()
    }
    return with_second_branch_table(tables) if "dim_branch" in dimensions else tables
