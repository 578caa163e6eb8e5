"""The weekly ingest jobs: trip archives and transit feeds to lake partitions and tables.

Trip job: plan months, fail before writing if a folder lacks a planned month, choose
each folder's archive per month, conform every CSV member, quarantine dropped records
beside the clean rows, publish ``yyyymm=M`` partitions, then load the partitions just
written into the catalog table (append for the weekly run, replace for the backfill).

Transit job: take each agency's feed of the run date, conform stops and routes, publish
``gtfs_snapshot_date=D`` partitions under one root per table, route the published
objects to their tables by name and append them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.months import month_plan
from velolake.jobs.landing import chosen_archive_rows, trip_inputs
from velolake.plans import conform as C
from velolake.plans.specs import CALENDAR, ROUTES, STOPS, TRIP_COLUMNS, TRIP_SCHEMA_DDL, TRIPS, FeedSpec
from velolake.session import cut_lineage, fresh_dir, read_table
from velolake.sinks import lake as K
from velolake.sources import archives as A
from velolake.sources import delimited as D

log = logging.getLogger(__name__)

WEEKLY_START = "202301"
WEEKLY_CAP = 2
# Run dates of the landed data's weekly trip run and transit run.
TRIP_RUN_DATE = "2025-01-06"
FEED_RUN_DATE = "2024-06-03"
TRIP_TABLE = "bluebikes_trips"


def _database(spark: SparkSession, lake: str, database: str) -> str:
    return K.ensure_database(spark, database, f"{lake}/warehouse/{database}.db")


ON_ERROR = ("drop", "fail")


def publish_trips(spark: SparkSession, archives: DataFrame, months: list[str], lake: str,
                  on_error: str = "drop", listing: DataFrame | None = None) -> dict[str, int]:
    """Conform the chosen archives of ``months`` and publish lake partitions.

    Dropped records (malformed or unparseable) are written beside the clean rows under
    ``<lake>/bluebikes_rejects``. With ``on_error="fail"`` a well-formed record with an
    unparseable time or coordinate fails the run before anything is written instead;
    a bad value never silently becomes NULL. The typed records are persisted for the
    writes and released afterwards; a lost executor recomputes its share from the archives.
    ``listing`` may name all landed files where ``archives`` holds those of ``months`` only.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    rows = chosen_archive_rows(archives, months, listing=listing)
    headers, records = trip_inputs(rows)
    binding = C.trip_binding(headers)
    # An archive with no CSV data member has no binding row; it fails the run before writing.
    A.raise_on_empty_archives(rows.select("path").join(binding.select("path"), "path", "left_anti"))
    typed = C.typed_trips(records, headers, keep_malformed=True, binding=binding).select(
        "path", "member", "record_no", "reason", *TRIPS.names, "yyyymm").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if on_error == "fail":
            bad = typed.where(F.col("reason").isin("bad_start_time", "bad_end_time", "bad_coordinate"))
            first = bad.select("path", "member", "record_no", "reason").limit(10).collect()
            if first:
                raise ValueError("unparseable trip values: " + "; ".join(
                    f"{r['path']}!{r['member']} record {r['record_no']}: {r['reason']}" for r in first))
        clean = typed.where(F.col("reason").isNull()).select(*TRIPS.names, "yyyymm")
        _, counts = K.lake_write_monthly(clean, lake, months)
        rejects = typed.where(F.col("reason").isNotNull()).select("path", "member", "record_no", "reason", "yyyymm")
        K.write_partitions(rejects, f"{lake}/bluebikes_rejects", "yyyymm", months)
    finally:
        typed.unpersist()
    return counts


def lake_trips(spark: SparkSession, lake: str, months: list[str]) -> DataFrame:
    """The published trip partitions of ``months`` (partition-pruned read)."""
    path = f"{lake}/bluebikes"
    return K.parquet_scan(spark, path, TRIP_SCHEMA_DDL).where(F.col("yyyymm").isin(*months)).select(*TRIP_COLUMNS)


def load_trips(spark: SparkSession, archives: DataFrame, months: list[str], lake: str, database: str, replace: bool,
               on_error: str = "drop", listing: DataFrame | None = None) -> tuple[dict[str, int], list[K.LoadResult]]:
    """Publish the planned months to the lake and load them into the trip table; returns both counts."""
    counts = publish_trips(spark, archives, months, lake, on_error, listing)
    log.info("published %s", counts)
    db = _database(spark, lake, database)
    table = f"{db}.{TRIP_TABLE}"
    published = lake_trips(spark, lake, months)
    if replace:
        results = K.table_replace_partitions(published, table, "yyyymm", months)
    else:
        results = [K.table_append(published, table, partition_by="yyyymm")]
    for r in results:
        log.info("%s rows=%d", r.table + (f" {r.partition}" if r.partition else ""), r.rows)
    return counts, results


def run_trip_ingest(spark: SparkSession, root: str, months: list[str], lake: str | None, database: str,
                    replace: bool, on_error: str = "drop") -> tuple[DataFrame, list[K.LoadResult]]:
    """Load the planned months of the table of trip archives; returns the published rows and the loads."""
    lake = lake or fresh_dir(spark, "lake")
    _, results = load_trips(spark, read_table(spark, root, "trip_archives"), months, lake, database, replace, on_error)
    return lake_trips(spark, lake, months), results


def ingest_trips(spark: SparkSession, root: str, lake: str | None = None, database: str = K.DEFAULT_DATABASE,
                 start: str = WEEKLY_START, cap: int = WEEKLY_CAP, as_of: str = TRIP_RUN_DATE,
                 on_error: str = "drop") -> DataFrame:
    """Weekly run: the last ``cap`` months before ``as_of``, appended to the trip table."""
    months = month_plan(start, as_of, cap)
    rows, _ = run_trip_ingest(spark, root, months, lake, database, replace=False, on_error=on_error)
    return rows


def ingest_trips_backfill(spark: SparkSession, root: str, lake: str | None = None,
                          database: str = K.DEFAULT_DATABASE, start: str = "202201",
                          as_of: str = TRIP_RUN_DATE, on_error: str = "drop") -> DataFrame:
    """Every month since ``start``, replacing whole months, so reruns never duplicate."""
    months = month_plan(start, as_of, 0)
    rows, _ = run_trip_ingest(spark, root, months, lake, database, replace=True, on_error=on_error)
    return rows


def load_report(spark: SparkSession, root: str, lake: str | None = None, database: str = K.DEFAULT_DATABASE,
                start: str = "202201", as_of: str = TRIP_RUN_DATE) -> DataFrame:
    """Rows loaded per month by the backfill, as the table load reports them."""
    months = month_plan(start, as_of, 0)
    _, results = run_trip_ingest(spark, root, months, lake, database, replace=True)
    report = K.load_report(spark, results)
    return report.select(F.lit(TRIP_TABLE).alias("table_name"), F.col("partition").alias("yyyymm"), "rows")


def load_feeds(spark: SparkSession, feeds: DataFrame, run_date: str, lake: str, database: str, on_error: str = "drop",
               further: Sequence[FeedSpec] = ()) -> list[K.LoadResult]:
    """Publish the feeds of ``run_date`` as a dated snapshot and load it into the tables.

    Stops and routes are loaded, and the members that ``further`` describes. Each feed's members
    are parsed once (the records are persisted for all tables); feeds lacking a member are found
    from the header pass and logged. With ``on_error="fail"`` a record whose typed value does not
    parse fails the run before anything is written; by default such records are dropped.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    specs = [STOPS, ROUTES, *further]
    rule = D.MemberRule(tuple(spec.member for spec in specs))
    todays = feeds.where(A.file_name(F.col("path")) == F.lit(feed_file_name(run_date)))
    headers = cut_lineage(D.member_headers(todays, rule))
    wanted = F.explode(F.array(*[F.lit(spec.member) for spec in specs])).alias("wanted")
    absent = todays.select("path", wanted).join(headers.select("path", "wanted"), ["path", "wanted"], "left_anti")
    A.warn_absent_members(absent.withColumn("found", F.lit(False)))
    records = D.member_records(todays, rule).persist(StorageLevel.MEMORY_AND_DISK)
    published = []
    try:
        if on_error == "fail":
            bad = C.gtfs_rejects(records, headers, specs).where(F.col("reason") != "malformed").limit(10).collect()
            if bad:
                raise ValueError("unparseable feed values: " + "; ".join(
                    f"{r['path']}!{r['member']} record {r['record_no']}: {r['reason']}" for r in bad))
        for spec in specs:
            rows = C.conform_member(records, headers, spec)
            path, counts = K.lake_write_snapshot(rows if spec in further else rows.drop("agency"), lake, spec.name, [run_date])
            # The fallback table is overwritten even by a day without rows, so it never holds an older one.
            if counts.get(run_date, 0) or spec in further:
                published.append(path)
    finally:
        records.unpersist()
    db = _database(spark, lake, database)
    results = []
    for path in published:
        table, mode = _route(path.rsplit("/", 1)[-1])
        snapshot = K.parquet_scan(spark, path).where(F.col("gtfs_snapshot_date") == F.lit(run_date).cast("date"))
        load = K.table_append if mode == "append" else K.table_overwrite
        results.append(K.LoadResult(table, run_date, load(snapshot, f"{db}.{table}", partition_by="gtfs_snapshot_date").rows))
    return results


def feed_file_name(run_date: str) -> str:
    """The name under which a day's transit feed lands."""
    return f"transit_gtfs_{run_date}.zip"


def ingest_gtfs(spark: SparkSession, root: str, run_date: str = FEED_RUN_DATE, lake: str | None = None,
                database: str = K.DEFAULT_DATABASE, on_error: str = "drop", further: Sequence[FeedSpec] = ()) -> DataFrame:
    """Weekly transit run for ``run_date``: the rows that each table received; see :func:`load_feeds`."""
    results = load_feeds(spark, read_table(spark, root, "gtfs_feeds"), run_date, lake or fresh_dir(spark, "lake"), database,
                         on_error, further)
    out = spark.createDataFrame([(r.table, r.rows) for r in results], "table_name string, rows bigint")
    return out.select("table_name", F.lit(run_date).cast("date").alias("gtfs_snapshot_date"), "rows")


def ingest_gtfs_calendar(spark: SparkSession, root: str, run_date: str = FEED_RUN_DATE, lake: str | None = None,
                         database: str = K.DEFAULT_DATABASE) -> DataFrame:
    """The transit run with the service calendar; returns the fallback table, which holds this run's rows only."""
    ingest_gtfs(spark, root, run_date, lake, database, further=(CALENDAR,))
    return spark.table(f"{database}.{K.FALLBACK_TABLE[0]}").select("agency", *CALENDAR.names, "gtfs_snapshot_date")


def weekly_run(spark: SparkSession, trip_folder: str, feed_folder: str, run_date: str, lake: str | None = None,
               database: str = K.DEFAULT_DATABASE, start: str = WEEKLY_START, cap: int = WEEKLY_CAP) -> DataFrame:
    """The weekly load of trips and transit from folders of delivered ZIP files.

    Trips load as in :func:`ingest_trips` with ``run_date`` as the day of the run, feeds as in
    :func:`ingest_gtfs`. A half that fails, such as trips with a planned month that some folder
    lacks, does not keep the other from loading; the run then fails with the first half's error.
    Returns ``table_name, partition, rows`` for every month planned and every transit table with rows.
    """
    lake, months, loads, failures = lake or fresh_dir(spark, "lake"), month_plan(start, run_date, cap), [], []
    try:
        archives = A.landing_folder(spark, trip_folder, A.archive_file_names(months))
        counts, _ = load_trips(spark, archives, months, lake, database, replace=False, listing=A.landing_folder(spark, trip_folder))
        loads += [K.LoadResult(TRIP_TABLE, month, counts[month]) for month in months]
    except Exception as error:  # whatever stops the trips, the feeds still load
        log.error("the trip load failed: %s", error)
        failures.append(error)
    try:
        loads += load_feeds(spark, A.landing_folder(spark, feed_folder, [feed_file_name(run_date)]), run_date, lake, database)
    except Exception as error:
        log.error("the transit load failed: %s", error)
        failures.append(error)
    if failures:
        raise failures[0]
    return K.load_report(spark, loads)


def _route(name: str) -> tuple[str, str]:
    for prefix, table, mode in K.ROUTES_BY_PREFIX:
        if name.startswith(prefix):
            return table, mode
    return K.FALLBACK_TABLE
