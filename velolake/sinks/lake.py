"""Sinks: Parquet lake partitions and catalog tables, with load statistics.

The lake holds one folder per table, partitioned Hive-style (``yyyymm=M`` for trips,
``gtfs_snapshot_date=D`` for feed snapshots), so readers prune partitions for free.
Rewrites are partition-scoped: a rerun replaces the partitions it plans and leaves the
others alone. Catalog tables are loaded from the lake files just written.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "transport"
# Transit objects are routed to tables by the start of their file name.
ROUTES_BY_PREFIX = (("mbta_stops", "mbta_stops", "append"), ("mbta_routes", "mbta_routes", "append"))
FALLBACK_TABLE = ("mbta_misc", "overwrite")


@dataclass(frozen=True)
class LoadResult:
    table: str
    partition: str | None
    rows: int


def parquet_write(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a clean table as a Parquet folder and return its path."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitions(df: DataFrame, path: str, column: str, values: list[str]) -> dict[str, int]:
    """Replace the partitions ``values`` of ``column`` under ``path``; keep all others.

    Partitions that receive rows are replaced by dynamic overwrite. A planned partition
    without rows gets an empty file, so it exists and holds nothing stale.
    Rows per planned partition are counted during the write itself and returned.
    """
    obs = Observation(f"write {path}")
    metrics = [F.count(F.when(F.col(column) == F.lit(v), 1)).alias(str(v)) for v in values]
    watched = df.observe(obs, F.count(F.lit(1)).alias("_all"), *metrics)
    (
        watched.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    counts = {str(v): int(obs.get.get(str(v), 0)) for v in values}
    spark = df.sparkSession
    empty_schema = StructType([f for f in df.schema.fields if f.name != column])
    for v in (v for v, n in counts.items() if n == 0):
        spark.createDataFrame([], empty_schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{column}={v}")
    return counts


def lake_write_monthly(df: DataFrame, lake: str, months: list[str], dataset: str = "bluebikes") -> tuple[str, dict[str, int]]:
    """Publish trips under ``<lake>/<dataset>/yyyymm=M/``, replacing the planned months."""
    path = f"{lake.rstrip('/')}/{dataset}"
    return path, write_partitions(df, path, "yyyymm", months)


def lake_write_snapshot(df: DataFrame, lake: str, table: str, dates: list[str]) -> tuple[str, dict[str, int]]:
    """Publish a dated feed table under ``<lake>/mbta/<table>/gtfs_snapshot_date=D/``.

    One root per table, so stops and routes never share a folder or a schema.
    """
    path = f"{lake.rstrip('/')}/mbta/{table}"
    return path, write_partitions(df, path, "gtfs_snapshot_date", dates)


def parquet_scan(spark: SparkSession, path: str, schema: str | StructType | None = None,
                 glob: str | None = None) -> DataFrame:
    """Read lake files back; an explicit schema keeps partition values as text."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None) -> str:
    """Create the database if absent (optionally at a given location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    return database


def _observed_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def table_append(df: DataFrame, table: str, partition_by: str | None = None) -> LoadResult:
    """Append to a catalog table, creating it from the data's schema on first load."""
    spark = df.sparkSession
    watched, obs = _observed_rows(df, f"load {table}")
    if spark.catalog.tableExists(table):
        cols = [c.name for c in spark.catalog.listColumns(table)]
        watched.select(*cols).write.insertInto(table)
    else:
        writer = watched.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(table)
    rows = obs.get["rows"]
    log.info("%s rows=%d", table, rows)
    return LoadResult(table, None, rows)


def table_overwrite(df: DataFrame, table: str, partition_by: str | None = None) -> LoadResult:
    """Replace a table's whole contents."""
    watched, obs = _observed_rows(df, f"overwrite {table}")
    writer = watched.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(table)
    return LoadResult(table, None, obs.get["rows"])


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def table_replace_partitions(df: DataFrame, table: str, column: str, values: list[str]) -> list[LoadResult]:
    """Replace the partitions ``values`` of a partitioned table; other partitions stay.

    Dynamic overwrite replaces partitions that receive rows; planned partitions without
    rows are dropped, so no stale month survives a rerun. Returns rows per partition.
    """
    spark = df.sparkSession
    metrics = [F.count(F.when(F.col(column) == F.lit(v), 1)).alias(str(v)) for v in values]
    obs = Observation(f"replace {table}")
    watched = df.observe(obs, F.count(F.lit(1)).alias("_all"), *metrics) if metrics else df
    if not spark.catalog.tableExists(table):
        watched.write.mode("overwrite").partitionBy(column).saveAsTable(table)
    else:
        cols = [c.name for c in spark.catalog.listColumns(table)]
        with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            watched.select(*cols).write.insertInto(table, overwrite=True)
    counts = obs.get if metrics else {}
    results = []
    for v in values:
        n = int(counts.get(str(v), 0))
        if n == 0:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column}='{v}')")
        results.append(LoadResult(table, str(v), n))
        log.info("%s %s=%s rows=%d", table, column, v, n)
    return results


def load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """The loads of a run as a small table: ``table_name, partition, rows``."""
    rows = [(r.table, r.partition, int(r.rows)) for r in results]
    return spark.createDataFrame(rows, "table_name string, partition string, rows bigint")


def route_to_tables(objects: DataFrame) -> DataFrame:
    """Destination table and write mode of each published feed object, by file name.

    ``mbta_stops*`` and ``mbta_routes*`` append to their tables; anything else overwrites
    ``mbta_misc``, so only the last such object (greatest ``updated``, then path) remains
    in effect.
    """
    date_seg = r"(?:^|/)gtfs_snapshot_date=(\d{4}-\d{2}-\d{2})(?:/|$)"
    base = F.substring_index(F.col("path"), "/", -1)
    feed = objects.where(F.col("path").rlike(date_seg)).select(
        "path", "updated", F.to_date(F.regexp_extract("path", date_seg, 1)).alias("gtfs_snapshot_date"), base.alias("base")
    )
    table = F.lit(FALLBACK_TABLE[0])
    mode = F.lit(FALLBACK_TABLE[1])
    for prefix, tbl, m in reversed(ROUTES_BY_PREFIX):
        table = F.when(F.col("base").startswith(prefix), F.lit(tbl)).otherwise(table)
        mode = F.when(F.col("base").startswith(prefix), F.lit(m)).otherwise(mode)
    routed = feed.select("path", "gtfs_snapshot_date", "updated", table.alias("table_name"), mode.alias("mode"))
    last_misc = (
        routed.where(F.col("mode") == "overwrite")
        .agg(F.max(F.struct("updated", "path")).alias("last"))
        .select(F.col("last.path").alias("last_path"))
    )
    out = routed.join(F.broadcast(last_misc), F.col("path") == F.col("last_path"), "left")
    effective = (F.col("mode") == "append") | F.col("last_path").isNotNull()
    return out.select("path", "gtfs_snapshot_date", "table_name", "mode", effective.alias("effective"))
