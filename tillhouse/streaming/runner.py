"""Run a streaming job over a landing folder with exactly-once semantics.

A delivery is a subfolder of Parquet files that is moved into the landing folder atomically. Job
state is persisted in a store's tables. Each micro-batch commits its changes together with its batch
ID, so a batch that Spark retries after a crash is detected and skipped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.joins import fits_broadcast
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import Store, TableFiles

# By default Spark silently skips files that are over a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table to which each batch appends only its changes.

    ``merge`` reduces each key's changes to one row, and must give the same result when applied
    incrementally. Batches periodically compact the latest changes, applying ``merge`` if it is set,
    to keep the file count low.
    """

    name: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] | None = None

    def _files(self, store: Store) -> TableFiles:
        return store.tables.get(self.name, TableFiles(self.name, self.schema))

    def _merged(self, changes: DataFrame) -> DataFrame:
        return (
            conform_to_schema(self.merge(changes), self.schema)
            if self.merge
            else changes
        )

    def read(self, store: Store, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of the store's version. It is empty before the first batch.

        If ``keys`` is given, rows are filtered to those keys before merging. If ``keys`` is small
        enough to broadcast, this also avoids shuffling the rest of the table.
        """
        changes = store.read_files(self._files(store))
        if keys is not None:
            join_keys = F.broadcast(keys) if fits_broadcast(keys) else keys
            changes = changes.join(join_keys, keys.columns, "semi")
        return self._merged(changes)

    def add(self, store: Store, changes: DataFrame) -> dict[str, TableFiles]:
        """Write a batch's changes and return the table to commit."""
        retained, to_compact = store.split_for_compaction(self._files(store))
        changes = conform_to_schema(changes, self.schema)
        if to_compact.folders:
            changes = self._merged(store.read_files(to_compact).unionByName(changes))
        return {self.name: retained.plus(store.write(self.name, changes))}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's input schema and the function that updates its tables per micro-batch."""

    schema: StructType
    update: Callable[[Store, DataFrame], Mapping[str, TableFiles]]

    def apply_batch(self, root: str, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch to the store at ``root``, skipping it if already committed."""
        store = Store(batch_df.sparkSession, root)
        if batch_id == store.notes.get("batch_id"):
            return
        if batch_id < store.notes.get("batch_id", 0):
            raise RuntimeError(
                f"the stream checkpoint of {root} is older than its tables"
            )
        with scratch_scope(store.spark):
            store.commit(self.update(store, batch_df), batch_id=batch_id)

    def start(
        self, spark: SparkSession, landing_dir: str, root: str, every: str | None = None
    ) -> StreamingQuery:
        """Process the available deliveries and stop, or poll at the trigger interval ``every``.

        Restarting with the same ``root`` resumes from the checkpoint.
        """
        reader = spark.readStream.schema(self.schema).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        stream_df = reader.parquet(landing_dir, recursiveFileLookup=True)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda df, batch_id: self.apply_batch(root, df, batch_id)
            )
            .option("checkpointLocation", f"{root}/stream_checkpoint")
            .trigger(**trigger)
            .start()
        )
