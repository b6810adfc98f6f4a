"""Stored tables that change together: readers see all of them as one refresh left them."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.sinks import versions

#: Ids whose rows lie in one part of a table, the unit that a change rewrites.
IDS_A_PART = 100_000
LIST_SCHEMA = "name string, part long, path string"


class Conflict(RuntimeError):
    """Another writer has changed the store since this change began."""


class Snapshot:
    """One state of all tables: for each, the folders of its parts. Those files never change."""

    def __init__(self, spark: SparkSession, number: int, files: Mapping[str, Mapping[int, str]]):
        self.spark, self.number, self.files = spark, number, files

    def __contains__(self, name: str) -> bool:
        return name in self.files

    def table(self, name: str, parts: set[int] | None = None) -> DataFrame:
        """A table, or only some of its parts. Part -1 has no rows; it keeps the columns of an empty table."""
        wanted = [path for part, path in sorted(self.files[name].items()) if parts is None or part == -1 or part in parts]
        return self.spark.read.parquet(*wanted)


class SnapshotStore:
    """A folder of tables.

    ``snapshots/v<n>`` lists the files of every table's state n; a state counts
    once its list is complete, which switches all tables at once. ``data`` has the
    files. Older states stay readable; nothing is removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def exists(self) -> bool:
        return versions(self.spark, f"{self.root}/snapshots")[0] > 0

    def current(self) -> Snapshot:
        """The newest complete state; one without tables before the first."""
        return self.state(versions(self.spark, f"{self.root}/snapshots")[0])

    def state(self, number: int) -> Snapshot:
        files: dict[str, dict[int, str]] = {}
        if number:
            # A row for each part of each table, in a file of its own.
            for r in self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.root}/snapshots/v{number}").collect():
                files.setdefault(r["name"], {})[r["part"]] = f"{self.root}/{r['path']}"
        return Snapshot(self.spark, number, files)

    def change(self) -> Change:
        return Change(self, self.current())


class Change:
    """New states of some tables, prepared beside the current ones and shown together by :meth:`commit`."""

    def __init__(self, store: SnapshotStore, base: Snapshot):
        self.store, self.base = store, base
        self.next = Snapshot(base.spark, base.number, {name: dict(parts) for name, parts in base.files.items()})

    def _write(self, name: str, rows: DataFrame) -> dict[int, str]:
        """Write ``rows`` by their ``_part``; returns the folders, relative to the store's."""
        spark, place = rows.sparkSession, f"data/{name}-{uuid.uuid4().hex[:12]}"
        path = f"{self.store.root}/{place}"
        rows.hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{path}/rows")
        rows.drop("_part").limit(0).write.parquet(f"{path}/columns")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/rows/_part=*")
        found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
        names = [f.getPath().getName() for f in found]
        return {int(n.split("=")[1]): f"{path}/rows/{n}" for n in names} | {-1: f"{path}/columns"}

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Give a table new contents; returns them as stored."""
        self.next.files[name] = self._write(name, rows.withColumn("_part", F.lit(0).cast("long")))
        return self.next.table(name)

    def upsert(self, name: str, rows: DataFrame, key: str, part_id: str) -> DataFrame:
        """Put ``rows`` into a table by ``key``; returns the table as stored.

        Parts are ranges of the whole-number column ``part_id``, which never changes
        for a key. Only parts with a row that is new or differs are written.
        """
        if name not in self.next:
            self.next.files[name] = self._write(name, rows.withColumn("_part", _part(part_id)))
            return self.next.table(name)
        columns = rows.columns
        touched = parts_of(rows, part_id)
        old = self.next.table(name, touched).select(*columns)
        same = old.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
        fresh = rows.join(same, F.col(key) == F.col("_key"), "left").where(~F.struct(*columns).eqNullSafe(F.col("_old"))).select(*columns)
        touched = parts_of(fresh, part_id)
        if touched:
            kept = self.next.table(name, touched).select(*columns).join(fresh.select(key), key, "left_anti").select(*columns)
            self.next.files[name] |= self._write(name, kept.unionByName(fresh).withColumn("_part", _part(part_id)))
        return self.next.table(name)

    def commit(self) -> Snapshot:
        """Show all new states at once; raises :class:`Conflict` if another change came first."""
        spark, lists = self.store.spark, f"{self.store.root}/snapshots"
        complete, begun = versions(spark, lists)
        if complete != self.base.number:
            raise Conflict(f"the store is at state {complete}, this change began at {self.base.number}")
        rows = [(name, part, path.removeprefix(f"{self.store.root}/")) for name, parts in self.next.files.items() for part, path in parts.items()]
        spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.parquet(f"{lists}/v{begun + 1}")
        return self.store.state(begun + 1)


def _part(column: str) -> Column:
    return F.floor(F.col(column) / IDS_A_PART).cast("long").alias("_part")


def parts_of(rows: DataFrame, column: str) -> set[int]:
    """The parts that ``rows`` belong to by their ids in ``column``: a number for each part."""
    return {r[0] for r in rows.select(_part(column)).distinct().collect()}
