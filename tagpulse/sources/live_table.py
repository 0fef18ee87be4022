"""A stored table whose folders are replaced as a whole, readers never seeing a half-written state.

Rows lie in one folder per value of a key, and each write makes new folders.
Which folders are live is a list of its own; a write ends by storing the next
list, and only then do readers see its rows. So a replay replaces the rows of
its keys, and a write that fails half-way changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tagpulse.sources.tables import folder_names, mounted_path, path_exists


def rows_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[str, pa.Table]]:
    """Every key with its rows, from batches in which the rows of a key follow each other."""

    def runs() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            found, start = pc.run_end_encode(batch.column(key)), 0
            rows = batch.drop_columns([key])
            for value, end in zip(found.values.to_pylist(), found.run_ends.to_pylist()):
                yield value, rows.slice(start, end - start)
                start = end

    for value, parts in groupby(runs(), itemgetter(0)):
        yield value, pa.Table.from_batches([rows for _, rows in parts])


def folder_writer(target: str, key: str) -> Callable[[Iterator], Iterator]:
    """Stores the rows of each key as the one file of its folder and returns the keys.

    The rows of a key must follow each other in one task. A task that runs
    again replaces the files, each in one step.
    """

    def store(value: str, rows: pa.Table) -> str:
        folder = f"{target}/{key}={value}"
        os.makedirs(folder, exist_ok=True)
        unfinished = f"{folder}/.{uuid.uuid4().hex}"
        pq.write_table(rows, unfinished, use_dictionary=False)  # a few rows hardly repeat a value
        os.replace(unfinished, f"{folder}/rows.parquet")
        return value

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = (store(value, rows) for value, rows in rows_by_key(batches, key))
        while values := list(islice(stored, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string())], [key])

    return write


def folder_reader(target: str, key: str, columns: pa.Schema) -> Callable[[Iterator], Iterator]:
    """Turns batches of live folders (``key`` and ``write``) into the rows that these hold."""

    def files(value: str | None, write: int) -> Iterator[pa.Table]:
        folder = f"{target}/write={write}/{key}={value}"
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet") and name[0] not in "._":
                rows = pq.ParquetFile(f"{folder}/{name}").read(use_threads=False)
                yield rows if rows.schema.equals(columns) else rows.select(columns.names).cast(columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(folder[key], rows) for folder in batch.to_pylist() for rows in files(folder[key], folder["write"])]
            if found:
                keys = pa.array([value for value, rows in found for _ in range(rows.num_rows)], pa.string())
                yield from pa.concat_tables([rows for _, rows in found]).append_column(key, keys).combine_chunks().to_batches()

    return read


class LiveTable:
    """``schema`` lists the stored columns; the string column ``key`` names each row's folder.

    ``small`` is for a great many folders of a few rows each, whose keys can be
    folder names as they are. On a mounted disk, tasks then write and read the
    folders themselves: no list of all files is made, and a folder costs a
    fraction of what it costs through Spark's own writer.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str = "folder", small: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = StructType([f for f in schema.fields if f.name != key])
        self.mounted = mounted_path(spark, f"{self.path}/rows") if small else None

    def _version(self) -> int:
        """Number of the newest complete list of live folders, 0 before the first write."""
        lists = f"{self.path}/live"
        numbers = sorted((int(name) for name in folder_names(self.spark, lists)), reverse=True)
        return next((n for n in numbers if path_exists(self.spark, f"{lists}/{n}/_SUCCESS")), 0)

    def folders(self) -> DataFrame:
        """The live folders: key and the write that made them."""
        schema = StructType([StructField(self.key, StringType()), StructField("write", LongType())])
        version = self._version()
        if not version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/live/{version}")

    def write(self, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Store ``rows`` (with their ``key``) in place of all rows of the same keys.

        Folders of the keys in ``replaced`` go too, also if no row is written for
        them. Every task writes a file per key it holds, so gather the rows of
        a key first.
        """
        before, number = self.folders(), self._version() + 1
        while any(path_exists(self.spark, f"{self.path}/{used}{number}") for used in ("rows/write=", "written/")):  # left by a write that failed
            number += 1
        target = f"{self.path}/rows/write={number}"
        names = [StructField(self.key, StringType())]
        if self.mounted:
            store = folder_writer(f"{self.mounted}/write={number}", self.key)
            keyed = rows.where(F.col(self.key).isNotNull()).repartition(self.spark.sparkContext.defaultParallelism, self.key)
            keyed.sortWithinPartitions(self.key).mapInArrow(store, StructType(names)).write.parquet(f"{self.path}/written/{number}")
            written = self.spark.read.schema(StructType(names)).parquet(f"{self.path}/written/{number}")
        else:
            # Nobody reads these folders yet, so tasks may move their files there themselves.
            writer = rows.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            writer.partitionBy(self.key).parquet(target)
            written = self.spark.read.schema(StructType([*self.schema.fields, *names])).parquet(target).select(self.key).distinct()
        gone = written if replaced is None else written.unionByName(replaced.select(self.key)).distinct()
        live = before.join(gone, self.key, "left_anti").unionByName(written.withColumn("write", F.lit(number).cast("long")))
        live.write.parquet(f"{self.path}/live/{number}")

    def read(self, where=None) -> DataFrame:
        """The live rows, of the folders whose key meets ``where``."""
        live = self.folders() if where is None else self.folders().where(where)
        if not self._version():
            return self.spark.createDataFrame([], StructType([*self.schema.fields, StructField(self.key, StringType())]))
        if self.mounted:
            reader = folder_reader(self.mounted, self.key, to_arrow_schema(self.schema))
            shared_out = live.repartition(self.spark.sparkContext.defaultParallelism)
            return shared_out.mapInArrow(reader, StructType([*self.schema.fields, StructField(self.key, StringType())]))
        folders = [StructField("write", LongType()), StructField(self.key, StringType())]
        stored = self.spark.read.schema(StructType([*self.schema.fields, *folders])).parquet(f"{self.path}/rows")
        stored = stored if where is None else stored.where(where)
        return stored.join(live, ["write", self.key], "left_semi").drop("write")

    def delete(self, values: DataFrame, column: str) -> None:
        """Delete all rows whose ``column`` is among ``values``; only folders that hold one are rewritten."""
        stored = self.read()
        touched = stored.select(column, self.key).join(values.select(column), column, "left_semi").select(self.key).distinct()
        kept = stored.join(touched, self.key, "left_semi").join(values.select(column), column, "left_anti")
        self.write(kept.select(*self.schema.names, self.key).hint("rebalance", self.key), touched)
