"""Read a job's input tables from a data directory.

A data directory holds each table as ``<name>.parquet``. It may also contain the output of earlier
jobs, including a warehouse, in which case their committed tables take precedence over those files.
"""

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import require_columns
from tillhouse.schemas import INPUT_TABLES
from tillhouse.sources.files import Folder
from tillhouse.sources.store import Store


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


class DataFolder:
    """Reader for the tables in a data directory. Stored tables are all read as of the same commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.store = Store(spark, path)

    def _stored_name(self, name: str) -> str | None:
        """Resolve an input name to a stored table, using the mart copy only as a last resort."""
        for candidate in (f"core/{name}", name):
            if candidate in self.store.tables:
                return candidate
        use_mart_fallback = (
            f"mart/{name}" in self.store.tables and not self._file_stamp(name)
        )
        return f"mart/{name}" if use_mart_fallback else None

    def _file_stamp(self, name: str) -> str | None:
        return Folder(self.spark, table_path(self.path, name)).stamp()

    def _stamp(self, name: str) -> str | None:
        stored_name = self._stored_name(name)
        return (
            str(self.store.tables[stored_name].folders)
            if stored_name
            else self._file_stamp(name)
        )

    def read(self, name: str, check: bool = False) -> DataFrame:
        """Read an input table with its declared schema.

        Columns missing from the files are read as null. With ``check``, missing columns raise
        ``ValueError`` instead, at the cost of a small Spark job.
        """
        schema = INPUT_TABLES[name]
        path = table_path(self.path, name)
        if stored_name := self._stored_name(name):
            return self.store.read(stored_name).select(*schema.names)
        if check:
            require_columns(self.spark.read.parquet(path), schema.names)
        return self.spark.read.schema(schema).parquet(path)

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a hash that changes whenever any of the given input tables changes."""
        return sha256(str([self._stamp(name) for name in names]).encode()).hexdigest()

    def is_current(self, derived_table: str, *source_tables: str) -> bool:
        """Return whether a stored derived table can be used in place of its source tables.

        It can if the sources are unchanged since it was built, or the first (primary) one is absent.
        """
        files = self.store.tables.get(derived_table)
        return files is not None and (
            self._stamp(source_tables[0]) is None
            or files.source == self.fingerprint(source_tables)
        )


def read_table(
    spark: SparkSession, data_dir: str, name: str, check: bool = False
) -> DataFrame:
    """Read a single input table using ``DataFolder.read``."""
    return DataFolder(spark, data_dir).read(name, check)
