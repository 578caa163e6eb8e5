"""Jobs over the landing folders: archive choice, members, headers, records, conformance.

``root`` is a folder holding the landing listings ``trip_archives.parquet`` and
``gtfs_feeds.parquet`` (one row per landed file with its bytes, as Spark's
``binaryFile`` source returns them) and the lake tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.months import month_of, month_plan
from velolake.operators.fleet import bike_relocations as relocations
from velolake.plans import conform as C
from velolake.plans.specs import BIKE_TRIPS, ROUTES, STOPS, TRIP_COLUMNS, FeedSpec
from velolake.session import cut_lineage, materialize_small, read_table
from velolake.sources import archives as A
from velolake.sources import delimited as D

log = logging.getLogger(__name__)

# The multi-year backfill: every month since the first landed month, no cap.
BACKFILL_START = "202201"
BACKFILL_RUN_DATE = "2025-01-06"
# How archives before the ISO times write them: month first, without leading zeros.
OLDER_TIME_FORMATS = ("M/d/yyyy H:mm",)
# The pre-load check of missing months looks back one month before the landed range.
MISSING_CHECK_START = "202112"
MISSING_CHECK_RUN_DATE = "2025-02-01"


def _archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_archives")


def _feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gtfs_feeds")


def trip_inputs(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, records) of the CSV data members of the given archive rows."""
    return D.member_headers(archives, D.TRIP_RULE), D.member_records(archives, D.TRIP_RULE)


def chosen_archive_rows(archives: DataFrame, months: list[str], fail_on_missing: bool = True,
                        listing: DataFrame | None = None) -> DataFrame:
    """Rows (with bytes) of the archive chosen for every folder and planned month.

    The per-folder, per-month choice is computed once from a path-only scan and
    materialised; it serves both the missing-month check and the broadcast semi-join
    that picks the archives' bytes. ``listing`` may name all landed files where ``archives``
    holds those of ``months`` only.
    """
    listing = archives if listing is None else listing
    resolved, small = materialize_small(A.archive_resolve(listing))
    if fail_on_missing:
        A.raise_on_missing(A.missing_months(listing, months, resolved))
    chosen = resolved.where(F.col("yyyymm").isin(*months)).select(F.col("chosen_path").alias("path"))
    return archives.join(F.broadcast(chosen) if small else chosen, "path", "left_semi")


def conformed_months(archives: DataFrame, months: list[str]) -> DataFrame:
    """The 14-column rows of the archives chosen for ``months`` (no writes)."""
    rows = chosen_archive_rows(archives, months)
    headers, records = trip_inputs(rows)
    return C.conform_trips(records, headers).select(*TRIP_COLUMNS)


def backfill_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the multi-year backfill loads: every month since 2022-01, chosen archives."""
    months = month_plan(BACKFILL_START, BACKFILL_RUN_DATE, 0)
    return conformed_months(_archives(spark, root), months)


def backfill_records(spark: SparkSession, root: str) -> tuple[list[str], DataFrame]:
    """The backfill's months, and all their records with the ``reason`` why a load drops them (NULL if kept)."""
    months = month_plan(BACKFILL_START, BACKFILL_RUN_DATE, 0)
    headers, records = trip_inputs(chosen_archive_rows(_archives(spark, root), months))
    return months, C.typed_trips(records, headers, keep_malformed=True).select(*TRIP_COLUMNS, "reason")


def archive_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Per system folder and month: the bluebikes archive, else the hubway one."""
    return A.archive_resolve(_archives(spark, root))


def missing_months(spark: SparkSession, root: str) -> DataFrame:
    """Planned months some folder has no archive for (checked before any load)."""
    months = month_plan(MISSING_CHECK_START, MISSING_CHECK_RUN_DATE, 0)
    return A.missing_months(_archives(spark, root), months)


def zip_members_by_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Members of every pattern-named trip archive, marking the CSV data to load."""
    archives = _archives(spark, root)
    members = A.zip_members_by_suffix(archives)
    for r in A.archives_without_data(members, archives).toLocalIterator():
        log.error("archive without a CSV member, a load of it fails: %s", r["path"])
    return members


def zip_members_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Stops and routes members of each feed, by case-insensitive stored path."""
    found = A.zip_members_by_name(_feeds(spark, root))
    A.warn_absent_members(found)
    return found


def _landed_headers(spark: SparkSession, root: str) -> DataFrame:
    return D.landed_headers(_archives(spark, root), _feeds(spark, root))


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Header columns of every CSV member to load, trips and feeds."""
    return D.header_layouts(_landed_headers(spark, root))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every raw header name seen in the landed files with its normalised name."""
    return D.normalize_columns(_landed_headers(spark, root))


def csv_detect_delimiter(spark: SparkSession, root: str) -> DataFrame:
    """Each member's delimiter, detected from its header line."""
    return D.csv_detect_delimiter(_landed_headers(spark, root))


def csv_infer_types(spark: SparkSession, root: str) -> DataFrame:
    """An inferred type for every column of every landed member."""
    archives, feeds = _archives(spark, root), _feeds(spark, root)
    return D.csv_infer_types(D.landed_headers(archives, feeds), D.landed_records(archives, feeds))


def csv_skip_malformed(spark: SparkSession, root: str) -> DataFrame:
    """The malformed records of every landed member; loads skip them."""
    return D.csv_skip_malformed(D.landed_records(_archives(spark, root), _feeds(spark, root)))


def resolve_aliases(spark: SparkSession, root: str) -> DataFrame:
    """For each trip header layout: which source column feeds each target column."""
    named = D.trip_archives_named(_archives(spark, root))
    return C.resolve_aliases(D.member_headers(named, D.TRIP_RULE))


def conform_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV member of every pattern-named archive in the trip schema, with lineage."""
    headers, records = trip_inputs(D.trip_archives_named(_archives(spark, root)))
    return C.conform_trips(records, headers)


def conform_trips_time_formats(spark: SparkSession, root: str, time_formats: Sequence[str] = OLDER_TIME_FORMATS) -> DataFrame:
    """As :func:`conform_trips`, but times may also be written in the given formats."""
    headers, records = trip_inputs(D.trip_archives_named(_archives(spark, root)))
    return C.conform_trips(records, headers, time_formats)


def trip_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed trip records dropped for a bad time or coordinate, or an early end."""
    headers, records = trip_inputs(D.trip_archives_named(_archives(spark, root)))
    return C.trip_rejects(records, headers)


def trip_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records the trip loads quarantine, per archive month and reason (malformed included)."""
    headers, records = trip_inputs(D.trip_archives_named(_archives(spark, root)))
    typed = C.typed_trips(records, headers, keep_malformed=True).where(F.col("reason").isNotNull())
    return typed.groupBy("yyyymm", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("path").alias("archives"))


def gtfs_feed_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landed feed: stops and routes members, bytes, records read, malformed, rejected, loaded."""
    feeds = _feeds(spark, root)
    named = A.feed_names(feeds).select("path", "gtfs_snapshot_date")
    headers, records = _feed_inputs(spark, root)
    members = headers.groupBy("path").agg(
        F.count(F.lit(1)).alias("members"), F.coalesce(F.sum("uncompressed_bytes"), F.lit(0)).alias("uncompressed_bytes"))
    read = records.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("malformed"), 1)).alias("malformed"))
    typed = [C.typed_gtfs(records, headers, spec, wanted).select("path", "reason")
             for spec, wanted in ((C.STOPS, "stops.txt"), (C.ROUTES, "routes.txt"))]
    outcome = typed[0].unionByName(typed[1]).groupBy("path").agg(
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"))
    out = named.join(members, "path", "left").join(read, "path", "left").join(outcome, "path", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("path", "gtfs_snapshot_date", *[F.coalesce(c, zero).alias(c) for c in
                      ["members", "uncompressed_bytes", "records", "malformed", "rejected", "loaded"]])


def _feed_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    feeds = D.gtfs_feeds_named(_feeds(spark, root))
    return D.member_headers(feeds, D.GTFS_RULE), D.member_records(feeds, D.GTFS_RULE)


def _landed_member(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """One member of every landed feed, typed and dated; feeds without it are logged and skipped."""
    feeds, rule = D.gtfs_feeds_named(_feeds(spark, root)), D.MemberRule((spec.member,))
    headers = cut_lineage(D.member_headers(feeds, rule))
    absent = feeds.select("path").join(headers.select("path"), "path", "left_anti")
    A.warn_absent_members(absent.select("path", F.lit(spec.member).alias("wanted"), F.lit(False).alias("found")))
    return C.conform_member(D.member_records(feeds, rule), headers, spec).drop("agency")


def ingest_gtfs_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stops of every landed feed as typed, dated snapshots."""
    return _landed_member(spark, root, STOPS)


def ingest_gtfs_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes of every landed feed as typed, dated snapshots."""
    return _landed_member(spark, root, ROUTES)


def gtfs_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stops and routes records not loaded, with the reason."""
    headers, records = _feed_inputs(spark, root)
    return C.gtfs_rejects(records, headers)


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per trip archive: members, bytes, records read, malformed, rejected and kept."""
    archives = _archives(spark, root)
    named = A.trip_archive_names(archives).select("path", "yyyymm")
    chosen = A.archive_resolve(archives).select(F.col("chosen_path").alias("path"), F.lit(True).alias("chosen"))
    headers, records = trip_inputs(D.trip_archives_named(archives))
    # The materialised header binding lists every selected member with its size, so the
    # member counts need no pass of their own over the archive bytes.
    binding = C.trip_binding(headers)
    members = binding.groupBy("path").agg(
        F.count(F.lit(1)).alias("csv_members"),
        F.coalesce(F.sum("uncompressed_bytes"), F.lit(0)).alias("uncompressed_bytes"),
    )
    typed = C.typed_trips(records, headers, keep_malformed=True, binding=binding)
    counts = typed.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason") == "malformed", 1)).alias("malformed"),
        F.count(F.when(F.col("reason").isNotNull() & (F.col("reason") != "malformed"), 1)).alias("rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"),
    )
    out = named.join(chosen, "path", "left").join(members, "path", "left").join(counts, "path", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "path", "yyyymm", F.coalesce("chosen", F.lit(False)).alias("chosen"),
        *[F.coalesce(c, zero).alias(c) for c in
          ["csv_members", "uncompressed_bytes", "records", "malformed", "rejected", "kept"]],
    )


def archive_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Per archive loaded by the backfill: rows, distinct rows, rows repeated across members."""
    archives = _archives(spark, root)
    months = month_plan(BACKFILL_START, BACKFILL_RUN_DATE, 0)
    headers, records = trip_inputs(chosen_archive_rows(archives, months))
    rows = C.conform_trips(records, headers)
    per_row = rows.groupBy("path", *TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("c"), F.countDistinct("member").alias("members")
    )
    return per_row.groupBy("path").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("members") >= 2, 1)).alias("cross_member_rows"),
    )


def layout_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Header layout each system folder used in each month, and when it changed."""
    archives = _archives(spark, root)
    resolved = A.archive_resolve(archives)
    headers = D.member_headers(D.trip_archives_named(archives), D.TRIP_RULE)
    layouts = headers.select(
        "path", F.array_join(C.normalized_header(F.col("header")), ",").alias("layout")
    ).groupBy("path").agg(F.array_join(F.array_sort(F.collect_set("layout")), "|").alias("layout"))
    per_month = resolved.join(layouts, resolved["chosen_path"] == layouts["path"], "left").select(
        "folder", "yyyymm", F.coalesce("layout", F.lit("")).alias("layout")
    )
    w = Window.partitionBy("folder").orderBy("yyyymm")
    prev = F.lag("layout").over(w)
    return per_month.select("folder", "yyyymm", "layout",
                            F.coalesce(prev != F.col("layout"), F.lit(False)).alias("changed"))


def late_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Backfill rows whose start falls outside the month of their archive."""
    rows = backfill_rows(spark, root).where(F.col("start_time").isNotNull())
    rows = rows.withColumn("start_month", month_of(F.col("start_time")))
    return rows.where(F.col("start_month") != F.col("yyyymm")).groupBy("yyyymm", "start_month").agg(
        F.count(F.lit(1)).alias("rows")
    )


def lake_vs_archive_months(spark: SparkSession, root: str) -> DataFrame:
    """Per month: rows in the trip table, rows a reload would bring, and rows in common."""
    lake = read_table(spark, root, "bike_trips").select(*TRIP_COLUMNS)
    fresh = backfill_rows(spark, root)
    lake_counts = lake.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("lake_rows"),
    )
    lake_distinct = lake.distinct().groupBy("yyyymm").agg(F.count(F.lit(1)).alias("lake_distinct"))
    fresh_counts = fresh.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("archive_rows"))
    common = lake.intersect(fresh).groupBy("yyyymm").agg(F.count(F.lit(1)).alias("common_rows"))
    months = lake.select("yyyymm").union(fresh.select("yyyymm")).distinct()
    out = months
    for part in (lake_counts, lake_distinct, fresh_counts, common):
        out = out.join(part, "yyyymm", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("yyyymm", *[F.coalesce(c, zero).alias(c)
                                  for c in ["lake_rows", "lake_distinct", "archive_rows", "common_rows"]])


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Bikes moved between rides, from the chosen archives whose header names the bike."""
    months = month_plan(BACKFILL_START, BACKFILL_RUN_DATE, 0)
    headers, records = trip_inputs(chosen_archive_rows(_archives(spark, root), months))
    rides = C.typed_trips(records, headers, spec=BIKE_TRIPS).where(F.col("reason").isNull())
    return relocations(rides.withColumn("folder", A.folder_of(F.col("path"))))


def route_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse table and write mode of each published feed object."""
    from velolake.sinks.lake import route_to_tables as route

    return route(read_table(spark, root, "lake_objects"))


def lake_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Data files, bytes, commit marker and last update per published lake partition."""
    objects = read_table(spark, root, "lake_objects")
    part = r"^((?:.*?/)?(yyyymm|gtfs_snapshot_date)=([^/]*))(?:/|$)"
    base = F.substring_index(F.col("path"), "/", -1)
    tagged = objects.where(F.col("path").rlike(part)).select(
        F.regexp_extract("path", part, 1).alias("partition_path"),
        F.regexp_extract("path", part, 2).alias("partition_key"),
        F.regexp_extract("path", part, 3).alias("partition_value"),
        "size", "updated", base.alias("base"),
    )
    is_data = ~(F.col("base").startswith("_") | F.col("base").startswith("."))
    return tagged.groupBy("partition_path", "partition_key", "partition_value").agg(
        F.count(F.when(is_data, 1)).alias("data_files"),
        F.coalesce(F.sum(F.when(is_data, F.col("size"))), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.max(F.col("base") == "_SUCCESS").alias("committed"),
        F.max("updated").alias("last_updated"),
    )
