"""Single steps of the ingest, each runnable on its own over the landed tables.

Useful for inspecting a run stage by stage: which months a plan covers, which archives
a scan sees, how a record's text is bound and typed, what a sink writes. Steps that
write use a fresh folder and database of their own, so they never touch a live table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.months import month_plan as plan_months
from velolake.functions.parse import parse_double, parse_timestamp
from velolake.jobs.ingest import TRIP_RUN_DATE, TRIP_TABLE, lake_trips
from velolake.jobs.landing import backfill_rows, chosen_archive_rows, trip_inputs
from velolake.plans import conform as C
from velolake.plans.specs import ROUTES, STOPS, TRIP_COLUMNS, TRIP_SCHEMA_DDL, TRIPS
from velolake.session import fresh_dir, read_table
from velolake.sinks import lake as K
from velolake.sources import archives as A
from velolake.sources import delimited as D


def _archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_archives")


def _typed(spark: SparkSession, root: str) -> DataFrame:
    headers, records = trip_inputs(D.trip_archives_named(_archives(spark, root)))
    return C.typed_trips(records, headers)


def month_plan(spark: SparkSession, root: str, as_of: str = TRIP_RUN_DATE) -> DataFrame:
    """Months a full backfill plans: from the earliest landed archive month to the month before ``as_of``."""
    first = A.trip_archive_names(_archives(spark, root)).agg(F.min("yyyymm")).first()[0]
    months = plan_months(first, dt.date.fromisoformat(as_of), 0) if first else []
    return spark.createDataFrame([(m,) for m in months], "yyyymm string")


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """The pattern-named trip archives with their bytes, as the loads read them."""
    return D.trip_archives_named(_archives(spark, root)).select("path", "modificationTime", "length", "content")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every landed CSV member (trip data and feed stops and routes) as fields."""
    records = D.landed_records(_archives(spark, root), read_table(spark, root, "gtfs_feeds"))
    return records.select("path", "member", "record_no", "fields", "malformed")


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The lake's trip table read back with its schema pinned (``yyyymm`` stays text)."""
    return K.parquet_scan(spark, f"{root.rstrip('/')}/bike_trips.parquet", TRIP_SCHEMA_DDL)


def project_or_null(spark: SparkSession, root: str) -> DataFrame:
    """Each well-formed trip record's text bound to the 13 targets; unbound targets NULL."""
    return _typed(spark, root).select(
        "path", "member", "record_no", *[F.col(f"raw_{t}").alias(t) for t in TRIPS.names]
    )


def tag_source_month(spark: SparkSession, root: str) -> DataFrame:
    """Each well-formed trip record with the month of the archive that carried it."""
    return _typed(spark, root).select("path", "member", "record_no", "yyyymm")


def filter_end_time(spark: SparkSession, root: str) -> DataFrame:
    """Each well-formed trip record's end time and whether the end-time rule keeps it."""
    reason = F.col("reason")
    typed = _typed(spark, root).where(reason.isNull() | (reason == "end_before_2011"))
    return typed.select("path", "member", "record_no", "end_time",
                        (F.col("reason").isNull()).alias("kept"))


def cast_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Start and end time text of each trip record with its parsed zone-less timestamp."""
    t = _typed(spark, root)
    return t.select("path", "member", "record_no",
                    F.col("raw_start_time").alias("start_text"), parse_timestamp(F.col("raw_start_time")).alias("start_time"),
                    F.col("raw_end_time").alias("end_text"), parse_timestamp(F.col("raw_end_time")).alias("end_time"))


def cast_double(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate text of each trip record with its parsed value."""
    t = _typed(spark, root)
    cols = []
    for c in ("start_lat", "start_lng", "end_lat", "end_lng"):
        cols += [F.col(f"raw_{c}").alias(f"{c}_text"), parse_double(F.col(f"raw_{c}")).alias(c)]
    return t.select("path", "member", "record_no", *cols)


def cast_string(spark: SparkSession, root: str) -> DataFrame:
    """Stop and route identifiers of the landed feeds, kept as text (leading zeros intact)."""
    feeds = D.gtfs_feeds_named(read_table(spark, root, "gtfs_feeds"))
    headers, records = D.member_headers(feeds, D.GTFS_RULE), D.member_records(feeds, D.GTFS_RULE)
    stops = C.typed_gtfs(records, headers, STOPS, "stops.txt").select(
        "path", "member", "record_no", F.lit("stop_id").alias("column_name"), F.col("stop_id").cast("string").alias("value"))
    routes = C.typed_gtfs(records, headers, ROUTES, "routes.txt").select(
        "path", "member", "record_no", F.lit("route_id").alias("column_name"), F.col("route_id").cast("string").alias("value"))
    return stops.unionByName(routes)


def union_members(spark: SparkSession, root: str) -> DataFrame:
    """All members of each archive the backfill loads, unioned by column name, repeats kept."""
    months = plan_months("202201", TRIP_RUN_DATE, 0)
    headers, records = trip_inputs(chosen_archive_rows(_archives(spark, root), months))
    return C.conform_trips(records, headers)


def parquet_write(spark: SparkSession, root: str) -> DataFrame:
    """The backfill's rows written as one Parquet folder and read back."""
    path = fresh_dir(spark, "parquet")
    K.parquet_write(backfill_rows(spark, root), path)
    return K.parquet_scan(spark, path, TRIP_SCHEMA_DDL)


def lake_write_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The backfill published as ``yyyymm=M`` partitions; rows per partition read back."""
    lake = fresh_dir(spark, "lake")
    months = plan_months("202201", TRIP_RUN_DATE, 0)
    path, _ = K.lake_write_monthly(backfill_rows(spark, root), lake, months)
    return K.parquet_scan(spark, path, TRIP_SCHEMA_DDL).groupBy("yyyymm").agg(F.count(F.lit(1)).alias("rows"))


def lake_write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every landed feed's stops and routes published as dated partitions; rows read back."""
    from velolake.jobs.landing import ingest_gtfs_routes, ingest_gtfs_stops

    lake = fresh_dir(spark, "lake")
    outs = []
    for table, rows in (("mbta_stops", ingest_gtfs_stops(spark, root)), ("mbta_routes", ingest_gtfs_routes(spark, root))):
        dates = [str(r[0]) for r in rows.select("gtfs_snapshot_date").distinct().collect()]
        path, _ = K.lake_write_snapshot(rows, lake, table, dates)
        back = K.parquet_scan(spark, path).groupBy("gtfs_snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
        outs.append(back.select(F.lit(table).alias("table_name"), "gtfs_snapshot_date", "rows"))
    return outs[0].unionByName(outs[1])


def _scratch_database(spark: SparkSession) -> tuple[str, str]:
    lake = fresh_dir(spark, "tables")
    db = f"scratch_{uuid.uuid4().hex[:10]}"
    K.ensure_database(spark, db, f"{lake}/{db}.db")
    return db, lake


def table_create(spark: SparkSession, root: str) -> DataFrame:
    """A trip table created from the published backfill's schema on first load; its columns."""
    db, lake = _scratch_database(spark)
    months = plan_months("202201", TRIP_RUN_DATE, 0)
    K.lake_write_monthly(backfill_rows(spark, root), lake, months)
    K.table_append(lake_trips(spark, lake, months), f"{db}.{TRIP_TABLE}", partition_by="yyyymm")
    cols = spark.catalog.listColumns(f"{db}.{TRIP_TABLE}")
    return spark.createDataFrame([(c.name, c.dataType, bool(c.isPartition)) for c in cols],
                                 "column_name string, data_type string, is_partition boolean")


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """The backfill's published partitions appended to a new trip table; the table's rows."""
    db, lake = _scratch_database(spark)
    months = plan_months("202201", TRIP_RUN_DATE, 0)
    K.lake_write_monthly(backfill_rows(spark, root), lake, months)
    K.table_append(lake_trips(spark, lake, months), f"{db}.{TRIP_TABLE}", partition_by="yyyymm")
    return spark.table(f"{db}.{TRIP_TABLE}").select(*TRIP_COLUMNS)


def table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """A table overwritten twice with the stop history; it holds the last write only."""
    db, _ = _scratch_database(spark)
    stops = read_table(spark, root, "stop_history")
    for _ in range(2):
        K.table_overwrite(stops, f"{db}.mbta_misc")
    return spark.table(f"{db}.mbta_misc")
