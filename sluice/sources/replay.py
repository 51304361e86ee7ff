"""Replaying stored tables as streams.

:func:`write_batch_folders` lays a table out as ``<path>/batch_id=<n>/``, one
folder per epoch-aligned interval of a time column that holds rows, numbered
0, 1, 2, ... in time order (one parallel write).  The ``batch_folders``
stream source then delivers those folders in order, a fixed number per trigger,
files packed into partitions by size.  Its position is the last delivered batch id, which
Spark logs in the query's checkpoint.  A restarted query goes on from the last
position logged there, so it neither skips nor repeats a folder.
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "batch_folders"


def write_batch_folders(df: DataFrame, ts: str, seconds: int, path: str) -> int:
    """Write ``df`` under ``path`` split by interval; returns the number of folders.

    Only the distinct intervals are ranked; their number is bounded by the time
    span divided by the interval.  Rows are then range-partitioned on
    (batch id, a hash of the row), so each task writes a contiguous run of
    intervals: folders get few files even when the input is not in time order,
    and an interval larger than one task is still split across several.
    """
    interval = F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")
    tagged = df.withColumn("_interval", interval)
    ranks = (tagged.select("_interval").distinct()
             .withColumn("batch_id", (F.row_number().over(Window.orderBy("_interval")) - 1).cast("bigint"))
             .persist())
    n = ranks.count()
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    (tagged.join(ranks, "_interval").drop("_interval")
     .repartitionByRange("batch_id", spread)
     .write.mode("errorifexists").partitionBy("batch_id").parquet(path))
    ranks.unpersist()
    return n


class _FilesPartition(InputPartition):
    """Files of consecutive batches read by one task: ``[(batch_id, path), ...]``."""

    def __init__(self, files: list[tuple[int, str]]):
        self.files = files


def _filesystem(path: str):
    """(file system, path within it) for a local path or a URI; Spark's
    single-slash ``file:/x`` form is accepted too."""
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


class BatchFolderStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"].rstrip("/")
        self.per_trigger = int(options.get("batchesPerTrigger", "1"))
        self.max_bytes = int(options.get("maxPartitionBytes", str(128 * 1024 * 1024)))
        self.schema = schema
        self.position = self._logged_position(options["checkpoint"].rstrip("/"))

    def _logged_position(self, checkpoint: str) -> int:
        """The position of the latest batch in the checkpoint's offset log, -1 if there is none."""
        from pyarrow import fs as pafs

        fs, root = _filesystem(checkpoint)
        logged = [info for info in fs.get_file_info(pafs.FileSelector(f"{root}/offsets", allow_not_found=True))
                  if info.base_name.isdigit()]
        if not logged:
            return -1
        with fs.open_input_stream(max(logged, key=lambda info: int(info.base_name)).path) as f:
            lines = [json.loads(line) for line in f.read().decode().splitlines() if line.startswith("{")]
        return int(next(line["batch"] for line in lines if "batch" in line))

    def initialOffset(self) -> dict:
        return {"batch": -1}

    def latestOffset(self) -> dict:
        """Up to ``batchesPerTrigger`` further folders; only those are looked up."""
        from pyarrow import fs as pafs

        fs, root = _filesystem(self.path)
        following = [f"{root}/batch_id={self.position + i}" for i in range(1, self.per_trigger + 1)]
        for info in fs.get_file_info(following):
            if info.type != pafs.FileType.Directory:
                break
            self.position += 1
        return {"batch": self.position}

    def partitions(self, start: dict, end: dict):
        """Files of batches ``(start, end]`` packed into partitions of at most
        ``maxPartitionBytes`` (a larger file gets a partition of its own)."""
        from pyarrow import fs as pafs

        from urllib.parse import urlparse

        fs, root = _filesystem(self.path)
        uri = urlparse(self.path)
        prefix = f"{uri.scheme}://{uri.netloc}" if "://" in self.path else ""
        parts, current, size = [], [], 0
        for b in range(int(start["batch"]) + 1, int(end["batch"]) + 1):
            infos = fs.get_file_info(pafs.FileSelector(f"{root}/batch_id={b}", allow_not_found=True))
            for info in sorted(infos, key=lambda i: i.path):
                if info.type != pafs.FileType.File or not info.base_name.endswith(".parquet"):
                    continue
                if current and size + info.size > self.max_bytes:
                    parts.append(_FilesPartition(current))
                    current, size = [], 0
                current.append((b, prefix + info.path))
                size += info.size
        if current:
            parts.append(_FilesPartition(current))
        return parts

    def read(self, partition: _FilesPartition):
        import pyarrow as pa
        import pyarrow.parquet as pq

        names = [f.name for f in self.schema.fields]
        file_cols = [n for n in names if n != "batch_id"]
        for batch_id, path in partition.files:
            fs, p = _filesystem(path)
            for batch in pq.ParquetFile(p, filesystem=fs).iter_batches(columns=file_cols):
                arrays = []
                for n in names:
                    if n == "batch_id":
                        arrays.append(pa.array([batch_id] * batch.num_rows, pa.int64()))
                        continue
                    col = batch.column(n)
                    if pa.types.is_timestamp(col.type):
                        # Stored instants are UTC; Spark takes microseconds.
                        col = col.cast(pa.timestamp("us", tz="UTC"))
                    arrays.append(col)
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    def commit(self, end: dict) -> None:
        pass


class BatchFolderSource(DataSource):
    """Stream source ``batch_folders``: options ``path``, ``batchesPerTrigger``
    (default 1), ``maxPartitionBytes`` (default 128 MiB) and ``checkpoint``, the query's checkpoint
    folder; the schema must be given and may include ``batch_id``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("the batch_folders source needs an explicit schema")

    def streamReader(self, schema):
        return BatchFolderStreamReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Register the source; its code travels with it, so workers need not
    have this package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(BatchFolderSource)


def stream_batch_folders(spark: SparkSession, path: str, schema, checkpoint: str,
                         batches_per_trigger: int = 1) -> DataFrame:
    """Stream the folders written by :func:`write_batch_folders`, in order; ``checkpoint`` is
    the folder that the query is started with."""
    register(spark)
    return (spark.readStream.format(FORMAT).schema(schema).option("path", path)
            .option("batchesPerTrigger", str(batches_per_trigger)).option("checkpoint", checkpoint)
            .load())
