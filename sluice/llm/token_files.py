"""Token ids in ORC files that many readers can share.

Files hold documents in ascending id order, one row each. ORC packs the ids by
run length, divides a file into stripes that are read in parallel, and keeps row
indexes and a Bloom filter on the document id, so that a lookup reads only the
stripes that may hold it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import add_running_total, map_batches, record_batch, store, texts
from sluice.llm.wordpieces import END, encoder, tokenizer_file
from sluice.session import run_dir
from sluice.sources.tables import load_table

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}


def write_token_files(documents: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text, closed by id 0, to a new folder of ORC files.

    Columns: ``doc_id``, ``ids`` (array of int) and ``row``, which orders all rows across files. Null ids come
    first, a null text is empty, and repeated rows are kept.
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [own + END for own in encoder(tokenizer).encode(texts(batch["text"]))]
        ends = np.cumsum([0] + [len(own) // 4 for own in ids]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return record_batch(doc_id=batch["doc_id"], ids=pa.ListArray.from_arrays(pa.array(ends), values), row=batch["row"])

    ordered = (documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .sort("doc_id").withColumn("row", F.monotonically_increasing_id()))
    map_batches(ordered, encode, "doc_id long, ids array<int>, row long").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files; a filter on ``doc_id`` skips stripes by index and Bloom filter."""
    return spark.read.schema("doc_id long, ids array<int>, row long").orc(path)


def token_digest(files: DataFrame) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["ids"]
        values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        return record_batch(doc_id=batch["doc_id"], row=batch["row"], n_tokens=pa.array(np.diff(ends).astype(np.int64)),
                            ids_crc32=pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64()))

    read = map_batches(files.select("doc_id", "ids", "row"), digest, "doc_id long, row long, n_tokens long, ids_crc32 long")
    return (add_running_total(store(read, "token-digest"), "n_tokens", "start")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's byte-level tokens to token files and describe what the files hold."""
    path = run_dir(spark, "tokens")
    write_token_files(load_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_digest(read_token_files(spark, path))
