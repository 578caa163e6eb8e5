"""Continuous ingest of the landing folders, as Structured Streaming jobs.

Files are read as a stream and handled in ``foreachBatch`` with the same batch operators as
the weekly jobs. A micro-batch writes its rows to a folder of its own and then a log of what
they replace (a month of a system folder, a feed file, a snapshot's changes), so a batch
replayed after a failure or a restart writes the same: nothing is lost or loaded twice.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.operators.stops import snapshot_steps, stop_snapshot_diff
from velolake.plans import conform as C
from velolake.plans.specs import ROUTES, STOPS, TRIP_COLUMNS, TRIP_SCHEMA_DDL
from velolake.session import checked_broadcast, cut_lineage, small_lookup
from velolake.sources import archives as A
from velolake.sources import delimited as D
from velolake.streaming.common import current_rows, drain, newest_batches, read_batches, state_dir, stream_table, write_batch

log = logging.getLogger(__name__)

# Days after the end of its month by which a monthly archive is expected.
LATE_AFTER_DAYS = 30
SECONDS_PER_DAY = 86_400


def _run(stream: DataFrame, handler, base: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    drain(q)


def archive_arrivals(files: DataFrame) -> DataFrame:
    """Pattern-named archives with days after their month's end and a late flag."""
    named = A.trip_archive_names(files)
    month_end = F.unix_date(F.add_months(F.to_date("yyyymm", "yyyyMM"), 1)).cast("long") * SECONDS_PER_DAY
    days = F.floor((F.unix_seconds("modificationTime") - month_end) / SECONDS_PER_DAY).cast("int")
    return named.select("path", "yyyymm", F.col("modificationTime").alias("arrived"), days.alias("days_after_month")).withColumn(
        "late", F.col("days_after_month") > LATE_AFTER_DAYS)


ARRIVAL_DDL = "path string, yyyymm string, arrived timestamp, days_after_month int, late boolean"


def archive_arrival_monitor(spark: SparkSession, root: str, location: str | None = None, max_files: int | None = None) -> DataFrame:
    """Watch the landing folder and flag monthly trip archives that arrive late."""
    base = state_dir(spark, "arrivals", location)
    table = f"{base}/archive_arrivals"
    files = stream_table(spark, root, "trip_archives", max_files).select("path", "modificationTime")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = cut_lineage(archive_arrivals(batch))
        for r in arrivals.where("late").select("path", "days_after_month").toLocalIterator():
            log.warning("late archive %s arrived %d days after its month", r["path"], r["days_after_month"])
        write_batch(arrivals, table, batch_id)

    _run(files, handle, base)
    return read_batches(spark, table, ARRIVAL_DDL).select("path", "yyyymm", "arrived", "days_after_month", "late")


def latest_landings(files: DataFrame) -> DataFrame:
    """The last landed version of each path; a version listed twice counts once."""
    last = files.groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))
    return files.join(last, ["path", "modificationTime"]).dropDuplicates(["path"])


SEEN_DDL = "path string, modificationTime timestamp, folder string, yyyymm string, kind string"
LOADED_DDL = "path string, folder string, yyyymm string"


def ingest_trips_stream(spark: SparkSession, root: str, location: str | None = None, max_files: int | None = None) -> DataFrame:
    """Conform trip archives as they land; a preferred or re-landed archive replaces its month.

    Progress is the stream checkpoint plus two logs beside the output: the archives seen, and
    those loaded. Per folder and month the winner over all archives seen so far is the
    bluebikes name, else the hubway name, the latest landing of a name winning; a batch
    conforms the winners it carries, and they replace that folder's month. An archive
    without CSV members, or with damaged ones, is logged as an error and leaves its month as it was.
    """
    base = state_dir(spark, "trip-stream", location)
    registry, loaded, lake = f"{base}/seen_archives", f"{base}/loaded_archives", f"{base}/bluebikes"
    files = stream_table(spark, root, "trip_archives", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = latest_landings(batch)
        members = A.intact_archives(D.trip_archives_named(landed)).select("path", F.lit(True).alias("readable")).distinct()
        checked = cut_lineage(A.trip_archive_names(landed).join(members, "path", "left"))
        for r in checked.where("readable IS NULL").select("path").toLocalIterator():
            log.error("archive %s has no CSV member or a damaged one; its month stays as loaded before", r["path"])
        named = checked.where("readable").drop("readable")
        write_batch(named, registry, batch_id)
        # Of a path seen before, only its last landing counts.
        seen = read_batches(spark, registry, SEEN_DDL).join(named.select("folder", "yyyymm").distinct(), ["folder", "yyyymm"])
        last = seen.groupBy("folder", "yyyymm", "path", "kind").agg(F.max_by("modificationTime", "batch").alias("modificationTime"))
        rank = F.struct((F.col("kind") == A.PREFERRED_KIND).alias("preferred"), F.col("modificationTime"), F.col("path"))
        winners = last.groupBy("folder", "yyyymm").agg(F.max(rank).alias("w")).select("folder", "yyyymm", F.col("w.path").alias("path"))
        # A winner of this batch, not an earlier one whose path landed again unreadable.
        current = cut_lineage(winners.join(named.select("path"), "path", "left_semi").select("path", "folder", "yyyymm"))
        if current.isEmpty():
            return
        mine = landed.join(checked_broadcast(current.select("path")), "path")
        rows = C.conform_trips(D.member_records(mine, D.TRIP_RULE), D.member_headers(mine, D.TRIP_RULE))
        write_batch(rows.select("path", *TRIP_COLUMNS).hint("rebalance", "yyyymm"), lake, batch_id, "yyyymm")
        write_batch(current, loaded, batch_id)

    _run(files, handle, base)
    log_of_months = read_batches(spark, loaded, LOADED_DDL)
    newest = log_of_months.join(newest_batches(log_of_months, ["folder", "yyyymm"]), ["folder", "yyyymm", "batch"])
    return current_rows(read_batches(spark, lake, f"path string, {TRIP_SCHEMA_DDL}"), newest, ["path"]).select(*TRIP_COLUMNS)


# Published feed tables and the member and spec that feed them.
FEED_OUT = {
    "mbta_stops": ("stops.txt", STOPS),
    "mbta_routes": ("routes.txt", ROUTES),
}


def ingest_gtfs_stream(spark: SparkSession, root: str, location: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load each feed snapshot as it lands; returns rows per table and snapshot date.

    Both tables are partitioned by snapshot date and keep the path of each row's feed, so a
    replayed or re-landed file replaces its own rows and nothing else.
    """
    base = state_dir(spark, "gtfs-stream", location)
    landed = f"{base}/landed_feeds"
    files = stream_table(spark, root, "gtfs_feeds", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        feeds = D.gtfs_feeds_named(latest_landings(batch))
        headers = cut_lineage(D.member_headers(feeds, D.GTFS_RULE))
        records = D.member_records(feeds, D.GTFS_RULE).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, (wanted, spec) in FEED_OUT.items():
                typed = C.typed_gtfs(records, headers, spec, wanted)
                kept = typed.where(F.col("reason").isNull()).select("path", *spec.names, "gtfs_snapshot_date")
                write_batch(kept.hint("rebalance", "gtfs_snapshot_date"), f"{base}/{table}", batch_id, "gtfs_snapshot_date")
        finally:
            records.unpersist()
        write_batch(A.feed_names(feeds).select("path"), landed, batch_id)

    _run(files, handle, base)
    outs = []
    for table in FEED_OUT:
        df = current_rows(read_batches(spark, f"{base}/{table}", "path string, gtfs_snapshot_date date"),
                          read_batches(spark, landed, "path string"), ["path"])
        outs.append(df.groupBy("gtfs_snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(table).alias("table_name"), "gtfs_snapshot_date", "rows"))
    return outs[0].unionByName(outs[1])


SNAPSHOT = ["agency", "gtfs_snapshot_date"]
SNAPSHOT_DDL = "agency string, gtfs_snapshot_date date"
STORE_DDL = (f"{SNAPSHOT_DDL}, stop_id string, stop_name string, stop_lat double, stop_lon double, "
             "location_type bigint, parent_station string")
CHANGE_DDL = f"{SNAPSHOT_DDL}, stop_id string, change string"


def feed_stop_changes_stream(spark: SparkSession, root: str, location: str | None = None, max_files: int | None = None) -> DataFrame:
    """As feeds land, how each agency's stops changed against its previous snapshot.

    The stops of every landed snapshot are kept in a store, and a small registry lists the
    snapshots and the batches that brought them. A batch recomputes the diffs of the
    snapshots it brings and of the snapshot that follows each of them (its predecessor
    may have changed), reading from the store only the batches that hold those snapshots
    and their predecessors, and replaces exactly those diffs in the change log.
    """
    base = state_dir(spark, "stop-changes", location)
    store, registry, changes, compared = (f"{base}/{t}" for t in ("stop_store", "snapshots", "stop_changes", "compared"))
    files = stream_table(spark, root, "gtfs_feeds", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        feeds = D.gtfs_feeds_named(latest_landings(batch))
        typed = C.typed_gtfs(D.member_records(feeds, D.GTFS_RULE), cut_lineage(D.member_headers(feeds, D.GTFS_RULE)), STOPS, "stops.txt")
        stops = typed.where(F.col("reason").isNull()).select(A.folder_of(F.col("path")).alias("agency"), "gtfs_snapshot_date", *STOPS.names)
        write_batch(stops, store, batch_id)
        stored = read_batches(spark, store, STORE_DDL)
        new = cut_lineage(stored.where(F.col("batch") == batch_id).select(*SNAPSHOT).distinct())
        if new.isEmpty():
            return
        write_batch(new, registry, batch_id)
        # One row per snapshot seen: small, so its steps and the key lists stay small.
        known = newest_batches(read_batches(spark, registry, SNAPSHOT_DDL), SNAPSHOT)
        steps = cut_lineage(snapshot_steps(known, scope=("agency",)))
        following = steps.join(new, SNAPSHOT).where(F.col("next_date").isNotNull()).select("agency", F.col("next_date").alias("gtfs_snapshot_date"))
        affected = cut_lineage(new.unionByName(following).distinct())
        before = steps.join(affected, SNAPSHOT).where(F.col("prev_date").isNotNull()).select(
            "agency", F.col("prev_date").alias("gtfs_snapshot_date"))
        needed = small_lookup(known.join(affected.unionByName(before).distinct(), SNAPSHOT))
        batches = [r.batch for r in needed.select("batch").distinct().collect()]
        history = stored.where(F.col("batch").isin(*batches)).join(needed, [*SNAPSHOT, "batch"], "left_semi").drop("batch")
        diffs = stop_snapshot_diff(history, scope=("agency",))
        write_batch(diffs.join(checked_broadcast(affected), SNAPSHOT, "left_semi"), changes, batch_id)
        write_batch(affected, compared, batch_id)

    _run(files, handle, base)
    return current_rows(read_batches(spark, changes, CHANGE_DDL), read_batches(spark, compared, SNAPSHOT_DDL), SNAPSHOT).select(
        *SNAPSHOT, "stop_id", "change")
