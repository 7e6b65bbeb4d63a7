"""Expose results to SQL users as catalog tables or JDBC database tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.sources.store import Store


def register_external_table(store: Store, name: str, catalog_table: str) -> None:
    """Create or replace an external catalog table over an unpartitioned Parquet table in a store.

    Raises ``ValueError`` if a managed table has that name, since dropping it would delete its files.
    """
    spark, files = store.spark, store.tables[name]
    if files.file_format != "parquet" or len(files.folders) != 1:
        raise ValueError(f"{name} is not a single Parquet folder")
    if spark.catalog.tableExists(catalog_table):
        if spark.catalog.getTable(catalog_table).tableType != "EXTERNAL":
            raise ValueError(f"{catalog_table} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": catalog_table})
    (path,) = store.paths(files)
    spark.catalog.createTable(catalog_table, path, "parquet", files.schema)


def write_database_table(
    df: DataFrame,
    url: str,
    table: str,
    *,
    mode: str = "overwrite",
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Overwrite or append to a JDBC table, using at most ``connections`` concurrent connections.

    Pass credentials in ``properties``. The database's JDBC driver must be on Spark's classpath.
    """
    jdbc_properties = {
        "numPartitions": str(connections),
        "batchsize": "10000",
        **(properties or {}),
    }
    df.write.jdbc(url, table, mode=mode, properties=jdbc_properties)
