"""Helpers shared by the text operators: stable intermediate tables and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.session import ensure_checkpoint_dir

# Rows a task turns into Python objects at a time, so that long texts stay few in memory.
ROWS_AT_A_TIME = 512


def written(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``frame`` once to the cluster's shared folder and return it as read from there.

    The copy cuts lineage: later steps read files that outlive any executor.
    """
    spark = frame.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def numbered(frame: DataFrame, column: str = "row_number") -> DataFrame:
    """The same rows with a number of their own, written so that the numbers hold in every later read."""
    return written(frame.withColumn(column, F.monotonically_increasing_id()), "numbered")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, on any file system Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, a null as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def labelled_sample(docs: DataFrame, labels: DataFrame, max_texts: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``max_texts`` different labelled texts, to fit a model on.

    ``labels`` has ``doc_id`` and ``label``. The texts with the lowest hashes are
    taken. Equal texts count once, with the largest of their labels; rows with a
    null in any of the columns are left out. Only hashes are shuffled, and the
    choice is broadcast, since its size is bounded.
    """
    keys = docs.filter("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"))
    chosen = written(
        keys.join(labels.select("doc_id", "label").filter("label IS NOT NULL"), "doc_id").groupBy("hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label")).orderBy("hash").limit(max_texts)
        .select("doc_id", "label"), "chosen")
    return written(docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id"), "labelled")
