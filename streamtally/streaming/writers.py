"""A row writer for streaming results, opened and closed per partition and epoch.

``RowFileWriter`` is a ``ForeachWriter``: Spark calls ``open(partition, epoch)``
on an executor, then ``process(row)`` for every row of that partition and
``close(error)``. It writes the rows as JSON lines to a temporary file and moves
it into ``epoch=<e>/part-<p>.jsonl`` on a clean close, so a reader never sees a
half-written file. An epoch whose part file already exists was delivered before
(the query is replaying it), and ``open`` declines it. On an error, the
temporary file is dropped and an error note is written next to it.

Files are written through ``pyarrow.fs``, so the root may be any file system
that pyarrow reaches (local, HDFS, S3).
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import uuid

from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.session import new_run_folder
from streamtally.sources.filesystems import filesystem_of
from streamtally.streaming.runner import run_available_now
from streamtally.streaming.snapshots import device_activity_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _plain(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (value - _EPOCH) // dt.timedelta(microseconds=1)
    return value


class RowFileWriter:
    """Deliver every row of an epoch to JSON-lines files under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.filesystem, base = filesystem_of(self.root)
        folder = f"{base}/epoch={epoch_id}"
        self.final = f"{folder}/part-{partition_id:05d}.jsonl"
        if self.filesystem.get_file_info(self.final).type != pafs.FileType.NotFound:
            return False
        self.filesystem.create_dir(folder, recursive=True)
        self.temp = f"{folder}/_tmp-{partition_id:05d}-{uuid.uuid4().hex}"
        self.out = self.filesystem.open_output_stream(self.temp)
        return True

    def process(self, row) -> None:
        record = {k: _plain(v) for k, v in row.asDict().items()}
        self.out.write((json.dumps(record) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        out = getattr(self, "out", None)
        if out is None:
            return
        out.close()
        if error is None:
            self.filesystem.move(self.temp, self.final)
        else:
            self.filesystem.delete_file(self.temp)
            folder, _, name = self.final.rpartition("/")
            note = f"{folder}/_{name}.error"  # readers skip names that start with an underscore
            with self.filesystem.open_output_stream(note) as f:
                f.write(str(error).encode("utf-8"))


DEVICE_WINDOW_ROWS = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("deviceId", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def with_scheme(spark: SparkSession, path: str) -> str:
    """``path`` with the cluster's default file system named, where it names none:
    executors would else take it for their own disk."""
    if ":" in path.partition("/")[0]:
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return default.rstrip("/") + path


def delivered_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows the writer received in the newest epoch under ``root``."""
    rows = spark.read.schema(schema).json(root)
    newest = rows.agg(F.max("epoch")).scalar()
    return rows.where(F.col("epoch") == newest).drop("epoch")


def device_activity_row_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Device window counts of a complete-mode stream, delivered to a row writer;
    returns what the writer received in the last epoch."""
    root = with_scheme(spark, new_run_folder(spark, "device_activity_row_writer"))
    writer = device_activity_stream(spark, folder).writeStream.outputMode("complete").foreach(
        RowFileWriter(f"{root}/rows")
    )
    run_available_now(writer, f"{root}/_checkpoint")
    rows = delivered_rows(spark, f"{root}/rows", DEVICE_WINDOW_ROWS)
    return rows.select(
        F.timestamp_micros("window_start").alias("window_start"),
        F.timestamp_micros("window_end").alias("window_end"),
        "deviceId",
        "n",
    )
