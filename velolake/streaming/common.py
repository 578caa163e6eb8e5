"""Shared pieces of the streaming jobs: sources, state stores, idempotent batch writes.

Every stream keeps its progress in a checkpoint folder. A micro-batch adds its rows to a
table in a folder of its own, so that replaying it after a failure writes the same folder
again, and its work does not grow with what earlier ones wrote. Jobs run with ``availableNow`` triggers: each run drains what has landed and
stops, which suits a scheduler as well as a long-running cluster.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velolake.session import fresh_dir, small_lookup, table_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Landed bytes that one micro-batch takes, or one file if that is larger.
BATCH_BYTES = 256 * 1024 * 1024


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large de-duplication and aggregation state in RocksDB, off the JVM heap.

    Only applied when the session names no provider; a checkpoint remembers the
    provider it started with.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) in (None, ""):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed Parquet table read as a stream of files.

    A micro-batch takes ``max_files`` files or, by default, files of ``BATCH_BYTES`` together: its
    fixed cost then follows the amount of data, not the number of files it came in.
    A table stored as a folder is streamed as that folder; a table stored as one file is
    streamed from its parent folder, filtered to that file name.
    """
    schema = spark.read.parquet(table_path(root, name)).schema
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    local = table_path(root, name)
    plain = local[len("file:"):] if local.startswith("file:") else local
    if "://" not in plain and os.path.isfile(plain):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(local)


def state_dir(spark: SparkSession, label: str, location: str | None) -> str:
    """The given folder, or a fresh one below the checkpoint folder."""
    return location or fresh_dir(spark, label)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(rows: DataFrame, table: str, batch_id: int, *partition_by: str) -> None:
    """Add the rows of one micro-batch to ``table``; a replayed micro-batch replaces its own rows."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    """All rows that micro-batches added to ``table``, with their ``batch``; none before the first."""
    schema = f"{ddl}, batch bigint"
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def newest_batches(log: DataFrame, keys: list[str]) -> DataFrame:
    """The last micro-batch that ``log`` names for each key."""
    return log.groupBy(*keys).agg(F.max("batch").alias("batch"))


def current_rows(rows: DataFrame, log: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that are not replaced: those of the last micro-batch in ``log`` for their keys."""
    return rows.join(small_lookup(newest_batches(log, keys)), [*keys, "batch"], "left_semi")
