"""A store of Parquet tables that change together.

Each run writes its tables into a folder of its own and then publishes them
with one small commit record, ``commits/<number>.json``, that lists the folders
of every table. Readers follow the newest record, so they see all tables of a
finished run or none, also while a run is writing. A run that stops half-way
leaves folders that no record names; the next run starts from the last record.

The record is created under its final name only if no such file exists, which
the file system decides for one of two runs at the same time. Nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from jamlens.sources.reports import hadoop_fs


class Store:
    """The tables under ``root``, as the newest commit record lists them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.fs, self._commits = hadoop_fs(spark, f"{self.root}/commits")

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        """Number and contents of the newest record; 0 and no tables without one."""
        names = [s.getPath().getName() for s in self.fs.listStatus(self._commits)] if self.fs.exists(self._commits) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()]
        if not numbers:
            return 0, {}
        record = self.spark.read.text(f"{self.root}/commits/{max(numbers)}.json", wholetext=True).first()[0]
        return max(numbers), json.loads(record)

    def begin(self) -> Run:
        return Run(self, *self._latest())

    def read(self, table: str, schema: str) -> DataFrame:
        """A table as the newest finished run left it; empty if there is none."""
        return self.begin().read(table, schema)


class Run:
    """One run's view of the store, and the tables that it will publish."""

    def __init__(self, store: Store, number: int, tables: dict[str, list[str]]):
        self.store, self.number, self.tables = store, number, dict(tables)
        self.folder = f"run-{uuid.uuid4().hex}"

    def read(self, table: str, schema: str) -> DataFrame:
        spark, folders = self.store.spark, self.tables.get(table, [])
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self.store.root}/{f}" for f in folders])

    def replace(self, table: str, rows: DataFrame) -> None:
        """Write all rows of a table anew."""
        rows.write.parquet(f"{self.store.root}/{self.folder}/{table}")
        self.tables[table] = [f"{self.folder}/{table}"]

    def append(self, table: str, rows: DataFrame) -> None:
        """Write further rows beside those of earlier runs."""
        before = self.tables.get(table, [])
        self.replace(table, rows)
        self.tables[table] = before + self.tables[table]

    def commit(self) -> None:
        """Publish all tables at once. Fails if another run was faster."""
        _, draft = hadoop_fs(self.store.spark, f"{self.store.root}/{self.folder}/commit.json")
        stream = self.store.fs.create(draft, False)
        stream.write(bytearray(json.dumps(self.tables).encode()))
        stream.close()
        self.store.fs.mkdirs(self.store._commits)
        _, record = hadoop_fs(self.store.spark, f"{self.store.root}/commits/{self.number + 1}.json")
        if self.store.fs.exists(record) or not self.store.fs.rename(draft, record):
            raise RuntimeError(f"another run has already published version {self.number + 1} of {self.store.root}")
