"""A folder of Parquet tables that jobs read, append to, edit and rewrite.

A table's rows lie in ``<root>/<name>/v=<n>/``, one folder per written batch. ``<root>/<name>/versions/``
has one small file for each version of the table, which names the folders and files that make it up. A write
adds a folder and then such a file, and never changes a path that is being read, so a write that dies half-way
is invisible and rows read earlier stay readable. One writer per store is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbank.config import INPUT_SCHEMAS, STORED_SCHEMAS
from tillbank.session import scratch_path
from tillbank.sources.tables import Tables, table_path

#: Once a version has this many batches of less than this size, the next append merges them into one.
MERGED_BATCHES, SMALL_BATCH_BYTES = 50, 64 * 2**20

Rows = Callable[[DataFrame], DataFrame]


def _write(rows: DataFrame, folder: str) -> None:
    """Write one batch; tables are rewritten often, so they are packed tighter than by default."""
    rows.write.option("compression", "zstd").parquet(folder)


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "store") -> Store:
        """An empty store in a new folder below the shared checkpoint folder."""
        return cls(spark, scratch_path(spark, label))

    # -- file system -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _version(self, name: str) -> tuple[int, list[str]]:
        """The current version of a table (0: none) and the folders and files that it is made of."""
        pattern, fs = self._fs(f"{self.root}/{name}/versions/*.txt")
        found = {int(status.getPath().getName()[:-4]): status.getPath() for status in fs.globStatus(pattern) or []}
        if not found:
            return 0, []
        stream = fs.open(found[max(found)])
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return max(found), text.splitlines()

    def _publish(self, name: str, version: int, parts: list[str]) -> None:
        """Make ``parts`` the table's next version; the file that names them appears whole or not at all."""
        draft, fs = self._fs(f"{self.root}/{name}/versions/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(bytearray("\n".join(parts), "utf-8"))
        stream.close()
        final = self._fs(f"{self.root}/{name}/versions/{version:010d}.txt")[0]
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer has changed table {name!r}")

    def _new_batch(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version:010d}/{uuid.uuid4().hex}"

    def _local_path(self, uri: str) -> str:
        """A path without its scheme and escapes, so that Spark's and the file system's spellings compare equal."""
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toUri().getPath()

    def _files(self, part: str) -> dict[str, str]:
        """The data files of a folder, or the file itself, by local path."""
        path, fs = self._fs(part)
        found = [status.getPath() for status in fs.listStatus(path) if not status.getPath().getName().startswith(("_", "."))]
        return {file.toUri().getPath(): file.toString() for file in found}

    # -- tables --------------------------------------------------------------
    def version(self, name: str) -> int:
        """The number of the table's current version; 0 when never written."""
        return self._version(name)[0]

    def exists(self, name: str) -> bool:
        return bool(self.version(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current rows of ``name``; empty with its declared schema when never written."""
        parts = self._version(name)[1]
        if parts:
            return self.spark.read.parquet(*parts)
        schema = schema or STORED_SCHEMAS.get(name)
        if schema is None:
            raise KeyError(f"table {name!r} is not in the store and has no declared schema")
        return self.spark.createDataFrame([], schema)

    def adopt(self, name: str, path: str) -> None:
        """Let a table start from Parquet files that lie elsewhere, unless the store has it. They are never changed."""
        if not self.exists(name):
            folder, fs = self._fs(path)
            self._publish(name, 1, [folder.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows as one batch: all of them are seen, or none."""
        version, parts = self._version(name)
        batch = self._new_batch(name, version + 1)
        _write(df, batch)
        self._publish(name, version + 1, [*parts, batch])
        if len(parts) >= MERGED_BATCHES:
            self._merge_small(name)
        return self.read(name)

    def _merge_small(self, name: str) -> None:
        version, parts = self._version(name)
        small = [part for part in parts if (at := self._fs(part))[1].getContentSummary(at[0]).getLength() < SMALL_BATCH_BYTES]
        if len(small) >= MERGED_BATCHES:
            merged = self._new_batch(name, version + 1)
            _write(self.spark.read.parquet(*small).coalesce(1), merged)
            self._publish(name, version + 1, [*(part for part in parts if part not in small), merged])

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the table's rows."""
        version = self._version(name)[0] + 1
        batch = self._new_batch(name, version)
        _write(df, batch)
        self._publish(name, version, [batch])
        return self.read(name)

    def edit(self, name: str, matching: Rows, change: Rows, add: DataFrame | None = None) -> DataFrame:
        """Change the rows that ``matching`` picks, writing anew only the files that hold any, and ``add`` others.

        ``change`` gets all rows of those files and returns what takes their place. Names of files reach the
        driver, rows do not. A table without a matching row stays as it is, but for the added ones.
        """
        version, parts = self._version(name)
        found = matching(self.read(name).withColumn("_file", F.col("_metadata.file_path"))).select("_file").distinct().collect()
        touched = {self._local_path(row[0]) for row in found}
        if not touched:
            return self.read(name) if add is None or add.isEmpty() else self.append(name, add)
        homes = touched | {path.rsplit("/", 1)[0] for path in touched}
        kept, old = [], []
        for part in parts:
            if self._fs(part)[0].toUri().getPath() in homes:
                files = self._files(part)
                old += [file for path, file in files.items() if path in touched]
                kept += [file for path, file in files.items() if path not in touched]
            else:
                kept.append(part)
        batch = self._new_batch(name, version + 1)
        rows = change(self.spark.read.parquet(*old))
        _write(rows if add is None else rows.unionByName(add), batch)
        self._publish(name, version + 1, [*kept, batch])
        return self.read(name)

    def delete(self, name: str, condition: str) -> DataFrame:
        """Delete the rows for which an SQL condition holds; rows for which it is null stay."""
        return self.edit(name, lambda rows: rows.where(condition), lambda rows: rows.where(~F.coalesce(F.expr(condition), F.lit(False))))

    def replace_days(self, name: str, rows: DataFrame, dates: DataFrame) -> DataFrame:
        """Make ``rows`` the table's rows of ``dates`` (one column ``date``); rows of other days stay as they are."""
        if self.exists(name):
            others = self.read(name).join(dates, "date", "left_anti")
            rows = others.select(*rows.columns).unionByName(rows)
        return self.overwrite(name, rows)


class CurrentTables(Tables):
    """The tables of a data folder as a store holds them now: those it has not changed are read as delivered."""

    def __init__(self, store: Store, data_dir: str):
        super().__init__(store.spark, data_dir)
        self.store = store

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or not self.store.exists(name):
            return super().__getattr__(name)
        return self.store.read(name).select([F.col(f.name).cast(f.dataType).alias(f.name) for f in INPUT_SCHEMAS[name].fields])

    def adopt(self, *names: str) -> None:
        """Let the store edit these tables, starting from the delivered files."""
        for name in names:
            self.store.adopt(name, table_path(self.data_dir, name))
