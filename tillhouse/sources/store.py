"""A versioned table store with atomic multi-table commits.

Spark writes each table into a new subfolder. A small JSON manifest in ``versions`` then lists the
subfolders that make up every table, and readers use the latest manifest. As a result, partial
writes from a failed job are never visible, a job may read the table that it replaces, and no file
is ever modified or deleted. A store supports one writing job at a time.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.files import Folder
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.scratch import (
    COMPACT_CODEC,
    scratch_scope,
    create_session_folder,
)

log = logging.getLogger(__name__)

COMPACT_AFTER_WRITES = 16


@dataclass(frozen=True)
class TableFiles:
    """A table's data folders under ``directory``, which is relative to the store root.

    ``source`` is the fingerprint of a derived table's input tables.
    """

    directory: str
    schema: StructType
    folders: tuple[str, ...] = ()
    file_format: str = "parquet"
    source: str | None = None

    def plus(self, other: "TableFiles") -> "TableFiles":
        """Return a copy with the folders of ``other`` appended."""
        return replace(self, folders=self.folders + other.folders)

    def showing(self, schema: StructType) -> "TableFiles":
        """Return a projection of the same Parquet files onto the columns in ``schema``."""
        return replace(self, schema=schema)

    def derived_from(self, source: str | None) -> "TableFiles":
        """Return a copy tagged with the fingerprint of its inputs."""
        return replace(self, source=source)

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: dict) -> "TableFiles":
        schema = StructType.fromJson(entry["schema"])
        return cls(**entry | {"schema": schema, "folders": tuple(entry["folders"])})


class Store:
    """A snapshot of the tables under ``root``, as of this object's creation or its last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._versions = Folder(spark, f"{self.root}/versions")
        self.version = 0
        self.tables: dict[str, TableFiles] = {}
        self.notes: dict[str, object] = {}
        if manifest_name := self._versions.last_name("[0-9]*.json"):
            manifest = json.loads(self._versions.read_text(manifest_name))
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self.tables = {
                name: TableFiles.from_json(entry)
                for name, entry in manifest["tables"].items()
            }

    def paths(self, files: TableFiles) -> list[str]:
        """Return the full paths of a table's folders."""
        return [f"{self.root}/{files.directory}/{folder}" for folder in files.folders]

    def read(self, name: str) -> DataFrame:
        """Read a committed table."""
        if name not in self.tables:
            raise LookupError(f"{self.root} has no table {name!r}")
        return self.read_files(self.tables[name])

    def read_files(self, files: TableFiles) -> DataFrame:
        """Read a table's files, whether or not they are committed."""
        if not files.folders:
            return create_lookup_table(self.spark, [], files.schema)
        paths = self.paths(files)
        base_path = f"{self.root}/{files.directory}"
        if files.file_format == "csv":
            df = read_csv(
                self.spark, paths, files.schema, multiline=True, basePath=base_path
            )
        else:
            df = (
                self.spark.read.schema(files.schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        return df.select(*(f"`{name}`" for name in files.schema.names))

    def new_files(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> TableFiles:
        """Return a ``TableFiles`` pointing to a unique folder for a new write."""
        folder = f"write=v{self.version + 1:06d}-{uuid4().hex[:12]}"
        return TableFiles(name, schema, (folder,), file_format)

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        as_csv: bool = False,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> TableFiles:
        """Write data files for a table. They are not visible to readers until committed."""
        files = self.new_files(name, df.schema, "csv" if as_csv else "parquet")
        (path,) = self.paths(files)
        if as_csv:
            write_csv(df, path, partition_by, compression)
        else:
            df.write.partitionBy(*partition_by).parquet(
                path, compression=compression or COMPACT_CODEC
            )
        return files

    def write_all(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        **write_options: object,
    ) -> dict[str, TableFiles]:
        """Write several tables concurrently, passing ``write_options`` to ``write``.

        If building a DataFrame triggers Spark jobs, pass a callable to run those concurrently too.
        """

        def write_table(name: str) -> TableFiles:
            table = tables[name]
            return self.write(
                name, table() if callable(table) else table, **write_options
            )

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def gather(
        self, *steps: Callable[[], Mapping[str, TableFiles]]
    ) -> dict[str, TableFiles]:
        """Run write steps concurrently and merge the tables they return into one mapping."""
        results = run_concurrently(self.spark, dict(enumerate(steps)))
        return {
            name: files for tables in results.values() for name, files in tables.items()
        }

    def appended(self, name: str, files: TableFiles) -> TableFiles:
        """Return the table's committed files, if any, with ``files`` appended."""
        return self.tables[name].plus(files) if name in self.tables else files

    def with_partitions_replaced(
        self, name: str, files: TableFiles, partitions: Collection[str]
    ) -> TableFiles:
        """Return the table's committed files with ``partitions`` replaced by the new ``files``.

        Partitions are identified by their folder names, ``column=value``.
        """
        committed = (
            self._partition_folders(self.tables[name]) if name in self.tables else []
        )
        retained = [
            folder
            for folder in committed
            if folder.rpartition("/")[2] not in partitions
        ]
        return replace(files, folders=(*retained, *self._partition_folders(files)))

    def _partition_folders(self, files: TableFiles) -> list[str]:
        folders = []
        for folder, path in zip(files.folders, self.paths(files)):
            if "/" in folder:
                folders.append(folder)
            else:
                folders += (
                    f"{folder}/{name}" for name in Folder(self.spark, path).names()
                )
        return folders

    def split_for_compaction(self, files: TableFiles) -> tuple[TableFiles, TableFiles]:
        """Split an append-only table's folders into those to retain and those to compact next.

        Once there are ``COMPACT_AFTER_WRITES`` folders, compaction starts at the oldest one that is
        no larger than all later ones combined, and always includes the last. This bounds the folder
        count while rarely rewriting old data.
        """
        split_index = len(files.folders)
        if split_index >= COMPACT_AFTER_WRITES:
            sizes = [Folder(self.spark, path).size() for path in self.paths(files)]
            candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            split_index = next(candidates, split_index - 1)
        retained = files.folders[:split_index]
        to_compact = files.folders[split_index:]
        return replace(files, folders=retained), replace(files, folders=to_compact)

    def commit(self, tables: Mapping[str, TableFiles], **notes: object) -> None:
        """Atomically replace the given tables and ``notes`` metadata, leaving the rest unchanged.

        Raises ``FileExistsError`` if another writer has committed since this store was opened.
        """
        tables, notes = {**self.tables, **tables}, {**self.notes, **notes}
        version = self.version + 1
        entries = {name: files.to_json() for name, files in tables.items()}
        manifest = {"version": version, "notes": notes, "tables": entries}
        self._versions.add_text(f"{version:010d}.json", json.dumps(manifest))
        self.version, self.tables, self.notes = version, tables, notes

    def publish(self, name: str, df: DataFrame, **write_options: object) -> DataFrame:
        """Replace one table and read it back. ``write_options`` is passed to ``write``."""
        self.commit({name: self.write(name, df, **write_options)})
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted writes, for a retention job to expire."""
        tables = self.tables.values()
        in_use = {
            (files.directory, f.partition("/")[0])
            for files in tables
            for f in files.folders
        }
        return [
            f"{self.root}/{directory}/{folder}"
            for directory in sorted({files.directory for files in tables})
            for folder in Folder(self.spark, f"{self.root}/{directory}").names()
            if (directory, folder) not in in_use
        ]


@contextmanager
def job_output(spark: SparkSession, output_dir: str | None) -> Iterator[Store]:
    """Yield a job's output store and clean up the job's scratch space on exit.

    Without ``output_dir``, a temporary store is created for the lifetime of the Spark application.
    """
    with scratch_scope(spark):
        store = Store(spark, output_dir or create_session_folder(spark, "output"))
        initial_tables = store.tables
        yield store
    for name, files in store.tables.items():
        if files != initial_tables.get(name):
            log.info("Stored %s in %s", name, ", ".join(store.paths(files)))
