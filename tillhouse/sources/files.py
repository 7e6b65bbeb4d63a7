"""Basic file operations on any Hadoop-compatible file system available to Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self.file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.file_system.makeQualified(raw_path)
        self.path = self.hadoop_path.toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.file_system.exists(self.hadoop_path):
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def stamp(self) -> str | None:
        """Return a size and mtime fingerprint for change detection, or None if the path is missing."""
        if not self.file_system.exists(self.hadoop_path):
            return None
        modified_at = self.file_system.getFileStatus(
            self.hadoop_path
        ).getModificationTime()
        return f"{self.size()} bytes at {modified_at}"

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if none match."""
        entries = self.file_system.globStatus(self._child(pattern))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"_{uuid4().hex}"
        stream = self.file_system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        target = self._child(new_name)
        if self.file_system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self.file_system.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
