"""Tables whose rows count only once a record says that their step is complete.

A step writes its rows for all tables into new folders and then creates one
empty record file, which happens whole or not at all.  Readers see only parts
with a record, so a step that was stopped leaves nothing behind that counts, and
running it again gives each row once.  One job writes to a folder at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class CommittedTables:
    """The tables below ``folder``: ``<folder>/<table>/<part>``, with a record ``<folder>/records/<part>`` for each part."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def written_by(self, step: str, table: str) -> DataFrame:
        """The rows that one step added to a table."""
        part = self.parts()[self.steps().index(step)]
        return self.spark.read.parquet(f"{self.folder}/{table}/{part}")

    def _path(self, *names: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *names]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def parts(self) -> list[str]:
        """Names of the complete parts, in the order of their steps."""
        path, files = self._path("records")
        found = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return sorted(found, key=lambda part: int(part.split(".")[0]))

    def steps(self) -> list[str]:
        """Names of the complete steps, in order."""
        return [part.split(".")[1] for part in self.parts()]

    def commit(self, step: str, **tables: DataFrame) -> None:
        """Add rows to tables as one step, unless the step is complete already."""
        done = self.steps()
        if step in done:
            return
        part = f"{len(done)}.{step}.{uuid.uuid4().hex[:12]}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.folder}/{name}/{part}")
        path, files = self._path("records", part)
        files.mkdirs(path.getParent())
        if not files.createNewFile(path):
            raise FileExistsError(str(path))

    def replace(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write new versions of tables that are replaced whole, all as one step, and return the versions that now count.

        Older versions stay, so that queries that still read them end well.
        """
        self.commit(f"version-{len(self.parts())}", **tables)
        return {name: self.newest(name) for name in tables}

    def folders(self, table: str, before: str | None = None) -> list[str]:
        """Folders of a table's complete parts in order; with ``before``, only those of steps before that one."""
        held, steps = [], self.steps()
        for part in self.parts()[:steps.index(before) if before in steps else None]:
            path, files = self._path(table, part)
            if files.exists(path):
                held.append(str(path))
        return held

    def read(self, table: str, schema=None) -> DataFrame | None:
        """All rows of a table, or None before the first step that adds to it (no rows if ``schema`` is given)."""
        folders = self.folders(table)
        if folders:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(*folders)
        return self.spark.createDataFrame([], schema) if schema else None

    def newest(self, table: str) -> DataFrame | None:
        """The rows that the last step wrote to a table that is replaced whole each time, or None before the first."""
        folders = self.folders(table)
        return self.spark.read.parquet(folders[-1]) if folders else None
