"""Find which of a batch's keys already exist in a large table, without shuffling that table.

A copy of the table's keys is stored in hash buckets, so only the batch side of the join is shuffled.
Spark reads bucketing metadata only from its catalog, so the files are registered as an external
table for the duration of one statement. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillhouse.schemas import TEXT
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, TableFiles


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"tillhouse_keys_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class KeyIndex:
    """A bucketed index of the distinct values of string column ``key``, stored as table ``name``.

    The bucket count is fixed to the session's shuffle partition count at the first write.
    """

    name: str
    key: str

    def empty(self, spark: SparkSession) -> TableFiles:
        """Return an empty index."""
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        key_field = StructField(self.key, TEXT, metadata={"buckets": num_buckets})
        return TableFiles(self.name, StructType([key_field]))

    def _files(self, store: Store) -> tuple[TableFiles, int]:
        files = store.tables.get(self.name) or self.empty(store.spark)
        return files, files.schema[self.key].metadata["buckets"]

    def unseen(self, store: Store, batch: DataFrame) -> DataFrame:
        """Return the rows of a materialized batch whose key is not in the committed index."""
        spark, (files, num_buckets) = store.spark, self._files(store)
        if not files.folders:
            return batch
        with _temp_catalog_table(spark) as table:
            location = f"{store.root}/{files.directory}".replace("\\", r"\\").replace(
                "'", r"\'"
            )
            spark.sql(
                f"CREATE TABLE {table} (`{self.key}` string, write string) USING parquet "
                f"PARTITIONED BY (write) CLUSTERED BY (`{self.key}`) INTO {num_buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            partition_specs = (
                f"PARTITION (write = '{f.removeprefix('write=')}')"
                for f in files.folders
            )
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
            batch_keys = batch.select(self.key).hint("shuffle_hash")
            existing_keys = materialize(
                spark.table(table).join(batch_keys, self.key, "semi").drop("write")
            )
        return batch.join(existing_keys, self.key, "anti")

    def add(self, store: Store, df: DataFrame) -> dict[str, TableFiles]:
        """Write the keys of ``df``, which must be new and distinct, and return the updated index."""
        files, num_buckets = self._files(store)
        retained_files, files_to_compact = store.split_for_compaction(files)
        keys = (
            store.read_files(files_to_compact)
            .union(df.select(self.key))
            .repartition(num_buckets, self.key)
        )
        new_files = store.new_files(self.name, files.schema)
        with _temp_catalog_table(store.spark) as table:
            writer = keys.write.format("parquet").bucketBy(num_buckets, self.key)
            writer.saveAsTable(table, path=store.paths(new_files)[0])
        return {self.name: retained_files.plus(new_files)}
