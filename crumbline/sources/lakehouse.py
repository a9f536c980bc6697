"""Layered table store: bronze, silver and gold tables in the session catalog.

Every write goes to a new version folder under ``<root>/<layer>/<table>/``; only after the
files are complete is the catalog entry pointed at the new folder. So a failed or stopped
write leaves the previous table in place, a rerun replaces rather than appends, and a
reader sees either the old or the new table, never a half-written one. The Parquet format
is the default; a transactional table format can be chosen with ``fmt``.

A changed schema needs a new catalog entry. It is registered under a pending name before the old
entry goes, so a run stopped between the two leaves the new table there, and the next access puts
it in place.

Tables with a ``sale_block`` column are partitioned by it, and ``replace_blocks`` renews single
partitions: their new files go to a version folder too, and then the partitions are pointed at it
one by one. The other partitions, and their files, stay as they are.

The layers' schema names come from the settings ``crumbline.layer.bronze``, ``.silver``, ``.gold``
and ``.quality`` (with or without a leading ``spark.``), or from ``schemas``, so environments can
share one catalog.

Old version folders are kept (they are the previous snapshots) until ``drop_superseded``, which removes
only folders that the running application wrote itself. A failed write leaves only Spark's aborted
output in its own new folder, which no table points to.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crumbline.model import BLOCK
from crumbline.session import setting, warehouse_root

PENDING = "__pending"

# Rows of tables in blocks can be long, so they are written where they are: each task keeps the files of several
# blocks open instead of sorting its rows by block, and copies one stored file, whose rows share their texts.
_BLOCK_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "64", "spark.sql.files.openCostInBytes": "128m"}

# Version folders this application wrote, oldest first, by table folder; True once complete.
_written: dict[str, dict[str, bool]] = defaultdict(dict)


class SchemaMismatch(RuntimeError):
    """A write was refused because the stored table has another schema."""


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    return ([(f.name.lower(), f.dataType.simpleString()) for f in a.fields]
            == [(f.name.lower(), f.dataType.simpleString()) for f in b.fields])


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold for a while."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


class Lakehouse:
    """Reads and writes ``<layer>.<table>`` tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 schemas: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root or os.path.join(warehouse_root(spark), "crumbline")
        self.fmt = fmt
        self.schemas = dict(schemas or {})
        self._layers: set[str] = set()

    # ------------------------------------------------------------ names
    def schema_name(self, layer: str) -> str:
        """The catalog schema that holds a layer: the configured name, else the layer's own. Looked up once."""
        if layer not in self.schemas:
            key = f"crumbline.layer.{layer}"
            self.schemas[layer] = setting(self.spark, key) or setting(self.spark, f"spark.{key}") or layer
        return self.schemas[layer]

    def name(self, layer: str, table: str) -> str:
        return f"`{self.schema_name(layer)}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        name, pending = self.name(layer, table), self.name(layer, table + PENDING)
        if self.spark.catalog.tableExists(name):
            return True
        if not self.spark.catalog.tableExists(pending):
            return False
        self.spark.sql(f"ALTER TABLE {pending} RENAME TO {name}")
        return True

    def read(self, layer: str, table: str) -> DataFrame:
        self.exists(layer, table)
        return self.spark.table(self.name(layer, table))

    def _ensure_layer(self, layer: str) -> None:
        if layer in self._layers:
            return
        self._layers.add(layer)
        schema = self.schema_name(layer)
        if not self.spark.catalog.databaseExists(schema):
            location = os.path.join(self.root, schema)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")

    def _table_folder(self, layer: str, table: str) -> str:
        return os.path.join(self.root, self.schema_name(layer), table)

    def _new_version_path(self, layer: str, table: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return os.path.join(self._table_folder(layer, table), f"v{stamp}-{uuid.uuid4().hex[:8]}")

    # ------------------------------------------------------------ writes
    def write(self, df: DataFrame, layer: str, table: str, keep_schema: bool = False) -> DataFrame:
        """Replace ``layer.table`` with ``df`` and return the stored table.

        ``keep_schema`` refuses (raising ``SchemaMismatch``) when the stored table exists
        with other column names or types; the stored table is then left untouched.
        """
        self._ensure_layer(layer)
        stored = self.read(layer, table).schema if self.exists(layer, table) else None
        if keep_schema and stored is not None and not _same_schema(stored, df.schema):
            raise SchemaMismatch(
                f"{layer}.{table} stores {stored.simpleString()}, refusing {df.schema.simpleString()}")
        self._point(layer, table, self._save(df, layer, table), stored, df.schema)
        return self.read(layer, table)

    def _save(self, df: DataFrame, layer: str, table: str) -> str:
        """Write ``df`` to a new version folder of the table and return its path."""
        path = self._new_version_path(layer, table)
        versions = _written[self._table_folder(layer, table)]
        versions[path] = False
        writer = df.write.format(self.fmt).mode("errorifexists")
        if BLOCK in df.columns:
            with _settings(self.spark, _BLOCK_WRITES):
                writer.partitionBy(BLOCK).save(path)
        else:
            writer.save(path)
        versions[path] = True
        return path

    def replace_blocks(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Put the rows of ``df`` in place of the blocks that occur in it; other blocks stay untouched.

        Each block changes at once, several change one after the other: after a stop, repeat the call.
        """
        path = self._save(df, layer, table)
        name = self.name(layer, table)
        for row in self.spark.read.format(self.fmt).load(path).select(BLOCK).distinct().collect():
            block = f"PARTITION ({BLOCK}='{row[0]}')"
            folder = f"{path}/{BLOCK}={row[0]}"
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {block} LOCATION '{folder}'")
            self.spark.sql(f"ALTER TABLE {name} {block} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(name)
        return self.read(layer, table)

    def register(self, layer: str, table: str, path: str) -> DataFrame:
        """Point ``layer.table`` at a folder written elsewhere, such as a stream's output, and return it."""
        self._ensure_layer(layer)
        stored = self.read(layer, table).schema if self.exists(layer, table) else None
        self._point(layer, table, path, stored, self.spark.read.format(self.fmt).load(path).schema)
        name = self.name(layer, table)
        if any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            self.spark.catalog.recoverPartitions(name)
        return self.read(layer, table)

    def _point(self, layer: str, table: str, path: str, stored: T.StructType | None,
               written: T.StructType) -> None:
        """Point the catalog entry at the new folder: in place when the schema is unchanged,
        otherwise, or if the table has partitions, through a pending entry that takes the old one's place."""
        name, pending = self.name(layer, table), self.name(layer, table + PENDING)
        if stored is not None:
            if _same_schema(stored, written) and BLOCK not in written.names:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE IF EXISTS {pending}")
            self._create(pending, path, written)
            self.spark.sql(f"DROP TABLE {name}")
            self.exists(layer, table)
            return
        self._create(name, path, written)

    def _create(self, name: str, path: str, written: T.StructType) -> None:
        if BLOCK not in written.names:
            self.spark.catalog.createTable(name, path=path, source=self.fmt)
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING {self.fmt} PARTITIONED BY ({BLOCK}) LOCATION '{path}'")
        self.spark.catalog.recoverPartitions(name)

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise KeyError(f"{layer}.{table} has no location")

    # ------------------------------------------------------------ old versions
    def _hadoop(self, path: str):
        """A path and its file system, whichever store it is in."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self, layer: str, table: str) -> list[str]:
        """Names of the version folders in storage, oldest first."""
        folder, store = self._hadoop(self._table_folder(layer, table))
        if not store.exists(folder):
            return []
        return sorted(f.getPath().getName() for f in store.listStatus(folder) if f.isDirectory())

    def drop_superseded(self, layer: str, table: str, keep: int = 1) -> None:
        """Remove a table's versions beyond the newest ``keep`` (the current one included) and leftovers
        of failed writes, as far as this application wrote them; others are left to their owner.

        The table must not be written meanwhile, and readers of a removed version fail.
        """
        if keep < 1:
            raise ValueError("the current version always stays")
        written = _written[self._table_folder(layer, table)]
        current = {os.path.basename(self.location(layer, table).rstrip("/"))}
        if BLOCK in self.read(layer, table).columns:  # blocks may lie in several versions
            current |= {part for file in self.read(layer, table).inputFiles() for part in file.split("/")[-3:-2]}
        earlier = [path for path, complete in written.items() if complete and os.path.basename(path) not in current]
        kept = set(earlier[len(earlier) - (keep - 1):])
        for path in [p for p in written if p not in kept and os.path.basename(p) not in current]:
            folder, store = self._hadoop(path)
            store.delete(folder, True)
            del written[path]
