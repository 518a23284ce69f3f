"""A data source for binary key-value files of (int key, double value) pairs.

The files are uncompressed Hadoop SequenceFiles of ``IntWritable`` and ``DoubleWritable``, so other
tools can read them. All records have the same size, so whole Arrow batches are turned into bytes and
back without touching single rows.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

# The source runs in tasks, whose workers may not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Record length, key length, key and value, highest bytes first.
RECORD = np.dtype([("length", ">i4"), ("key_length", ">i4"), ("key", ">i4"), ("value", ">f8")])
CLASSES = (b"org.apache.hadoop.io.IntWritable", b"org.apache.hadoop.io.DoubleWritable")
#: Format version 6; then the classes' names, two flags for compression, the number of metadata entries.
HEADER = b"SEQ\x06" + b"".join(bytes([len(name)]) + name for name in CLASSES) + b"\0\0" + b"\0\0\0\0"
#: A file's own random bytes follow the header and, after this mark, a group of records.
MARK = b"\xff\xff\xff\xff"
MARK_BYTES = 16
GROUP_RECORDS = 1 << 16


@dataclass
class Written(WriterCommitMessage):
    """A file that a task has finished under a hidden name, and its final name."""

    hidden: str
    name: str


@dataclass
class File(InputPartition):
    path: str


class Writer(DataSourceArrowWriter):
    """Each task writes one hidden file; all of them get their names when every task has succeeded."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder)
        name, own = f"part-{uuid.uuid4().hex}", uuid.uuid4().bytes
        with files.open_output_stream(f"{folder}/.{name}") as out:
            out.write(HEADER + own)
            for batch in iterator:
                records = np.empty(batch.num_rows, RECORD)
                records["length"], records["key_length"] = 12, 4
                records["key"], records["value"] = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
                for start in range(0, len(records), GROUP_RECORDS):
                    out.write(records[start : start + GROUP_RECORDS].tobytes() + MARK + own)
        return Written(f"{folder}/.{name}", f"{folder}/{name}")

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = fs.FileSystem.from_uri(self.path)
        for written in filter(None, messages):
            files.move(written.hidden, written.name)
        files.create_dir(folder)
        files.open_output_stream(f"{folder}/_SUCCESS").close()

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for written in filter(None, messages):
            files.delete_file(written.hidden)


class Reader(DataSourceReader):
    """One partition per file."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[File]:
        files, folder = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(folder))
        return [File(f.path) for f in found if f.is_file and not f.base_name.startswith((".", "_"))]

    def read(self, partition: File) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark asks for one partition if there are no files
            return
        files, _ = fs.FileSystem.from_uri(self.path)
        with files.open_input_stream(partition.path) as stream:
            if stream.read(len(HEADER)) != HEADER:
                raise ValueError(f"{partition.path} holds no uncompressed pairs of int and double")
            mark, rest = MARK + stream.read(MARK_BYTES), b""
            while True:
                data = stream.read(RECORD.itemsize * GROUP_RECORDS)
                *groups, rest = (rest + data).split(mark)
                if not data:
                    groups.append(rest)
                for group in groups:
                    records = np.frombuffer(group, RECORD)
                    columns = [pa.array(records["key"].astype(np.int32)), pa.array(records["value"].astype(np.float64))]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "value"])
                if not data:
                    return


class KeyValueFiles(DataSource):
    """``spark.read.format("keyvalue").load(path)`` and ``df.write.format("keyvalue").mode("append").save(path)``."""

    @classmethod
    def name(cls) -> str:
        return "keyvalue"

    def schema(self) -> str:
        return "key int, value double"

    def reader(self, schema) -> Reader:
        return Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> Writer:
        if overwrite:
            raise ValueError("existing pairs are never replaced; write them to a new folder")
        return Writer(self.options["path"])


def write_pairs(pairs: DataFrame, key: str, value: str, path: str) -> None:
    """Add (key, value) rows to the files below ``path``. Rows with a null in either are left out."""
    pairs.sparkSession.dataSource.register(KeyValueFiles)
    rows = pairs.selectExpr(f"cast(`{key}` AS int) AS key", f"cast(`{value}` AS double) AS value").dropna()
    rows.write.format("keyvalue").mode("append").save(path)


def read_pairs(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """The pairs below ``path`` as a DataFrame ``(key int, value double)``."""
    spark.dataSource.register(KeyValueFiles)
    return spark.read.format("keyvalue").load(path).toDF(key, value)
