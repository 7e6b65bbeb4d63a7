"""Star schema with one fact table and three dimensions."""

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.inputs import DataFolder
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

CORE_TABLES = ("fact_transactions", "dim_customer", "dim_product", "dim_branch")
FACTS = "core/fact_transactions"
SALES = "mart/fact_sales"


class Star:
    """Star schema of facts, customers, products and branches, each opened lazily by ``reader``."""

    def __init__(self, reader: Callable[[str], DataFrame]):
        self.table = cache(reader)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Return a data folder's core star schema, including facts of every status."""
        return cls(DataFolder(spark, data_dir).read)

    @classmethod
    def for_sales(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Return the cheapest valid source of sales: the mart if up to date, otherwise the core.

        A warehouse updates its mart and core in the same commit. A standalone mart records which
        core it was built from.
        """
        folder = DataFolder(spark, data_dir)
        if FACTS in folder.store.tables or folder.is_current(SALES, *CORE_TABLES):
            return cls.published_in(folder.store)
        if SALES in folder.store.tables:
            log.warning(
                "The mart in %s is stale, so the core is read instead", data_dir
            )
        return cls(folder.read)

    @classmethod
    def published_in(cls, store: Store) -> "Star":
        """Return a snapshot of the mart's sales and dimensions as of the store's version."""
        tables = dict(store.tables)
        dimensions = cls(lambda name: store.read_files(tables[f"mart/{name}"]))
        return dimensions.with_facts(store.read(SALES))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Star":
        """Build from ``fact_transactions``, ``dim_customer``, ``dim_product`` and ``dim_branch``."""
        return cls(tables.__getitem__)

    def with_facts(self, facts: DataFrame) -> "Star":
        """Return a copy with the same dimensions and the given fact table."""
        return self.replacing(fact_transactions=facts)

    def replacing(self, **tables: DataFrame) -> "Star":
        """Return a copy with the given tables replaced."""
        return Star(lambda name: tables[name] if name in tables else self.table(name))

    @property
    def is_mart(self) -> bool:
        """Whether the facts are mart sales, which have denormalized customer and branch columns."""
        return "customer_id" in self.facts.columns

    @property
    def facts(self) -> DataFrame:
        return self.table("fact_transactions")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def branches(self) -> DataFrame:
        return self.table("dim_branch")
