"""Partitions kept in versions, so that readers only ever see complete ones.

A store is a folder. ``data/write=W/partition=P`` holds the rows that one write gave a partition,
and ``log`` says which writes are complete and which version of a partition each brought. A write
adds its log entries last, in a single file; whatever a broken write left before that is never
read, and the write can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.session import cut_lineage, small_lookup

LOG_DDL = "partition string, version int, write string, source string, rows bigint, published_at timestamp"


def new_write() -> str:
    """A name for one write, unlike any other."""
    return f"w{uuid.uuid4().hex}"


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], ddl)


def version_log(spark: SparkSession, store: str) -> DataFrame:
    """Every complete version: partition, its number, the write, what it was made of, rows and time."""
    return _read(spark, f"{store}/log", LOG_DDL).where(F.col("partition").isNotNull())


def has_source(spark: SparkSession, store: str, source: str) -> bool:
    """Whether a complete write names ``source``."""
    return not _read(spark, f"{store}/log", LOG_DDL).where(F.col("source") == source).isEmpty()


def latest_versions(log: DataFrame, as_of: str | None = None) -> DataFrame:
    """The newest version of every partition, or the newest that was published up to ``as_of``."""
    if as_of is not None:
        log = log.where(F.col("published_at") <= F.lit(as_of).cast("timestamp"))
    newest = F.row_number().over(Window.partitionBy("partition").orderBy(F.desc("version")))
    return log.withColumn("newest", newest).where("newest = 1").drop("newest")


def read_latest(spark: SparkSession, store: str, ddl: str, as_of: str | None = None) -> DataFrame:
    """Rows of the newest versions, or of those current at ``as_of``; ``ddl`` names their columns."""
    current = small_lookup(latest_versions(version_log(spark, store), as_of).select("write", "partition"))
    data = _read(spark, f"{store}/data", f"{ddl}, write string, partition string")
    return data.join(current, ["write", "partition"]).drop("write", "partition")


def publish(rows: DataFrame, store: str, versions: DataFrame, write: str | None = None) -> None:
    """Write ``rows`` (with a column ``partition``) as the versions that ``versions`` lists.

    ``versions`` has ``partition, version, source, published_at``; one without rows is published
    empty, and an entry without a partition only records its source.
    """
    spark, write = rows.sparkSession, write or new_write()
    path = f"{store}/data/write={write}"
    rows.write.partitionBy("partition").parquet(path)
    counts = _read(spark, path, "partition string").groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    entries = versions.join(counts, "partition", "left").select(
        "partition", "version", F.lit(write).alias("write"), "source", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "published_at")
    cut_lineage(entries).coalesce(1).write.mode("append").parquet(f"{store}/log")


def replace_partitions(rows: DataFrame, store: str, partitions: DataFrame, source: str, write: str | None = None) -> None:
    """Give every partition listed in ``partitions`` its next version, with its share of ``rows``.

    ``source`` is recorded even if there is no partition; see :func:`has_source`.
    """
    spark = rows.sparkSession
    current = latest_versions(version_log(spark, store)).select("partition", "version")
    numbered = partitions.join(current, "partition", "left").select("partition", (F.coalesce("version", F.lit(0)) + 1).alias("version"))
    entries = numbered.unionByName(spark.range(1).select(F.lit(None).cast("string").alias("partition"), F.lit(0).alias("version")))
    publish(rows, store, entries.select("*", F.lit(source).alias("source"), F.current_timestamp().alias("published_at")), write)


def start(rows: DataFrame, store: str, column: str) -> None:
    """Fill a new store with a table, partitioned by ``column``; does nothing if that was done before."""
    if not has_source(rows.sparkSession, store, "0"):
        parts = rows.withColumn("partition", F.col(column).cast("string"))
        replace_partitions(parts, store, parts.select("partition").distinct(), "0")


def write_beside(df: DataFrame, store: str, name: str, write: str) -> None:
    """Rows of a further table that become visible with the write ``write``."""
    df.write.parquet(f"{store}/{name}/write={write}")


def read_beside(spark: SparkSession, store: str, name: str, ddl: str) -> DataFrame:
    """The rows that complete writes added to a further table."""
    complete = small_lookup(_read(spark, f"{store}/log", LOG_DDL).select("write").distinct())
    return _read(spark, f"{store}/{name}", f"{ddl}, write string").join(complete, "write", "left_semi").drop("write")
