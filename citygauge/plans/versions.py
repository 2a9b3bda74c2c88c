"""Tables that change as a whole, by a pointer that is switched last.

A :class:`TableStore` keeps named tables under one folder::

    <location>/data/<id>/          files of one write, never changed afterwards
    <location>/versions/00000007   which folders make up every table in version 7

Writing a table only adds a new data folder.  It becomes visible when the next
version file appears, which happens in one file operation.  So

* a job that stops at any step leaves every table as it was;
* readers keep the version they started with, whatever is published meanwhile;
* several tables are replaced together, and read together, or not at all;
* of two jobs that claim the same version number, one gets it.  The other one
  puts its tables on top, or, when it had built on rows that have changed
  since, gets :class:`ConcurrentWrite` and can start again from the new ones.

Claiming a version needs a file system whose rename refuses an existing
target, such as HDFS, or a local disk.  Old versions stay readable; nothing is
deleted here except folders that the same job wrote and then gave up.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")


class ConcurrentWrite(RuntimeError):
    """Another job changed a table that this one had built on."""


@dataclass(frozen=True)
class Table:
    """The folders that hold one state of a table, relative to the store."""

    folders: list[str]
    schema: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    note: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """All tables of a store in one version; number 0 is the empty store."""

    number: int
    tables: dict[str, Table]


class TableStore:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._path("").getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    # -- reading ------------------------------------------------------------

    def versions(self) -> list[int]:
        """Numbers of all published versions, oldest first."""
        folder = self._path("versions")
        if not self._files.exists(folder):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return sorted(int(name) for name in names if name.isdigit())

    def snapshot(self, number: int | None = None) -> Snapshot:
        """The latest version, or the one with this number."""
        if number is None:
            number = max(self.versions(), default=0)
        if number == 0:
            return Snapshot(0, {})
        stream = self._files.open(self._path(f"versions/{number:08d}"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Snapshot(number, {name: Table(**table) for name, table in json.loads(text).items()})

    def read(self, table: str | Table, snapshot: Snapshot | None = None) -> DataFrame | None:
        """A table's rows, or None if it was never published."""
        if isinstance(table, str):
            table = (snapshot or self.snapshot()).tables.get(table)
            if table is None:
                return None
        schema = StructType.fromJson(json.loads(table.schema))
        if not table.folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(table.fmt).options(**table.options).schema(schema).load(self.paths(table))

    def paths(self, table: Table) -> list[str]:
        return [f"{self.location}/{folder}" for folder in table.folders]

    def subfolders(self, table: Table) -> list[str]:
        """The partition folders of a table written with ``partition_by``."""
        found = []
        for folder in table.folders:
            names = [status.getPath().getName() for status in self._files.listStatus(self._path(folder))]
            found += [f"{folder}/{name}" for name in sorted(names) if "=" in name]
        return found

    # -- writing ------------------------------------------------------------

    def write(self, df: DataFrame, partition_by: Iterable[str] = ()) -> Table:
        """Write rows to a folder of their own; nobody sees them before ``publish``."""
        return self.write_with(lambda path: df.write.partitionBy(*partition_by).parquet(path), df.schema)

    def write_with(
        self, save: Callable[[str], None], schema: StructType, fmt: str = "parquet", **options: str
    ) -> Table:
        """Like ``write``, with a writer of the caller's own; ``options`` read its files back."""
        folder = f"data/{uuid.uuid4().hex}"
        save(f"{self.location}/{folder}")
        return Table([folder], schema.json(), fmt, options)

    def give_up(self, table: Table) -> None:
        """Delete the folders of a table that this job wrote and won't publish."""
        for folder in table.folders:
            self._files.delete(self._path(folder), True)

    def publish(self, tables: dict[str, Table], since: Snapshot | None = None) -> Snapshot:
        """Make tables current, all at once; the others stay as they are.

        Pass the snapshot that the new rows were built on as ``since``.  If one
        of the tables has changed after it, nothing is published.
        """
        while True:
            latest = self.snapshot()
            if since is not None:
                changed = [name for name in tables if latest.tables.get(name) != since.tables.get(name)]
                if changed:
                    raise ConcurrentWrite(f"changed by another job: {', '.join(changed)}")
            following = Snapshot(latest.number + 1, latest.tables | tables)
            if self._claim(following):
                return following

    def update(self, change: Callable[[Snapshot], T], attempts: int = 5) -> T:
        """Run a read-and-publish step again whenever another job came first."""
        for attempt in range(1, attempts + 1):
            try:
                return change(self.snapshot())
            except ConcurrentWrite:
                if attempt == attempts:
                    raise
        raise AssertionError("unreachable")

    def _claim(self, snapshot: Snapshot) -> bool:
        """Create the version file with its content in one step, unless it exists."""
        text = json.dumps({name: asdict(table) for name, table in snapshot.tables.items()}, sort_keys=True)
        draft = self._path(f"versions/.{uuid.uuid4().hex}")
        target = self._path(f"versions/{snapshot.number:08d}")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        try:
            if self._files.getScheme() == "file":  # a local rename would replace the target
                os.link(draft.toUri().getPath(), target.toUri().getPath())
                return True
            return not self._files.exists(target) and self._files.rename(draft, target)
        except FileExistsError:
            return False
        finally:
            self._files.delete(draft, False)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}" if name else self.location)


def together(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent small Spark jobs side by side; results in the given order."""
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]
