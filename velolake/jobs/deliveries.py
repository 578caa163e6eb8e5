"""Deliveries of trips brought into versioned trip tables, each exactly once.

Published months keep every earlier state, and a merge keeps a log of what it changed. Both write
through :mod:`velolake.sinks.versions`: a run that breaks off leaves nothing that readers see, and
the next run does the same work again.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.jobs.landing import backfill_records, backfill_rows, ingest_gtfs_stops
from velolake.operators.merge import best_per_ride
from velolake.operators.trips import trips_for_analysis
from velolake.plans import conform as C
from velolake.plans.specs import TRIP_COLUMNS, TRIP_SCHEMA_DDL
from velolake.session import checked_broadcast, cut_lineage, fresh_dir, keep_rows, read_table, small_lookup
from velolake.sinks import lake as K
from velolake.sinks import versions as V
from velolake.sources import archives as A
from velolake.sources import delimited as D

log = logging.getLogger(__name__)


def archive_versions(named: DataFrame, published: DataFrame) -> DataFrame:
    """The versions that newly landed archives bring: one whenever a month's preferred archive changes.

    ``named`` are readable archives with ``partition``; ``published`` is the log so far. Archives
    count in the order in which they landed. Returns ``path, modificationTime, partition, version``.
    """
    known = published.select(F.col("source").alias("path"), F.col("published_at").alias("modificationTime"))
    current = V.latest_versions(published).select(
        "partition", "version", F.col("source").alias("path"), F.col("published_at").alias("modificationTime"))
    new = named.join(known, ["path", "modificationTime"], "left_anti").select(
        "partition", F.lit(None).cast("int").alias("version"), "path", "modificationTime")
    preferred = A.file_name(F.col("path")).contains(f"-{A.PREFERRED_KIND}-")
    landed = new.unionByName(current).withColumn("choice", F.struct(preferred.alias("preferred"), "path", "modificationTime"))
    order = Window.partitionBy("partition").orderBy(F.col("version").isNull(), "modificationTime", "path")
    before = F.max("choice").over(order.rowsBetween(Window.unboundedPreceding, -1))
    changes = landed.withColumn("before", before).where(F.col("before").isNull() | (F.col("choice") > F.col("before")))
    first = F.coalesce(F.max("version").over(Window.partitionBy("partition")), F.lit(0))
    number = F.row_number().over(order) - F.count("version").over(Window.partitionBy("partition"))
    return changes.withColumn("next", (first + number).cast("int")).where(F.col("version").isNull()).select(
        "path", "modificationTime", "partition", F.col("next").alias("version"))


def publish_trip_versions(spark: SparkSession, archives: DataFrame, store: str) -> None:
    """Publish a new version of every folder's month whose preferred archive changed.

    A second run over the same archives writes nothing. Archives without a readable CSV member are
    logged and count as not landed.
    """
    folder = F.sha2(A.folder_of(F.col("path")).cast("binary"), 256).substr(1, 16)
    named = A.trip_archive_names(archives).withColumn("partition", F.concat_ws("_", "yyyymm", folder))
    headers = cut_lineage(D.member_headers(D.trip_archives_named(archives), D.TRIP_RULE))
    readable = headers.select("path").distinct()
    for r in named.join(readable, "path", "left_anti").toLocalIterator():
        log.error("archive %s has no readable CSV member and is not published", r["path"])
    changes = cut_lineage(archive_versions(named.join(readable, "path", "left_semi"), V.version_log(spark, store)))
    if changes.isEmpty():
        return
    # Versions of one month go out one after the other, so that each partition of a write holds one.
    for r in changes.select("version").distinct().orderBy("version").collect():
        now = changes.where(F.col("version") == r.version)
        owners = checked_broadcast(now.select("path", "partition"))
        trips = C.conform_trips(D.member_records(archives.join(owners, "path", "left_semi"), D.TRIP_RULE), headers)
        V.publish(trips.join(owners, "path").select(*TRIP_COLUMNS, "partition"), store,
                  now.select("partition", "version", F.col("path").alias("source"), F.col("modificationTime").alias("published_at")))


def published_trips(spark: SparkSession, store: str, as_of: str | None = None) -> DataFrame:
    """The trips of the latest versions, or as readers saw them at the moment ``as_of``."""
    return V.read_latest(spark, store, TRIP_SCHEMA_DDL, as_of).select(*TRIP_COLUMNS)


def trips_versioned_publish(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every version of every folder's month: its archive, rows, and when it was current."""
    store = store or fresh_dir(spark, "trip-versions")
    publish_trip_versions(spark, read_table(spark, root, "trip_archives"), store)
    following = F.lead("published_at").over(Window.partitionBy("partition").orderBy("version"))
    path = F.col("source")
    return V.version_log(spark, store).select(
        A.folder_of(path).alias("folder"), F.regexp_extract(A.file_name(path), A.TRIP_ARCHIVE_NAME, 1).alias("yyyymm"),
        "version", path.alias("path"), "rows", "published_at", following.alias("replaced_at"))


# A merged trip table keeps beside each row which delivery brought it; 0 for its first contents.
MERGED_DDL = f"{TRIP_SCHEMA_DDL}, delivery int"
MERGE_DDL = "delivery int, yyyymm string, inserted bigint, updated bigint, unchanged bigint, without_id bigint"


def start_trip_table(spark: SparkSession, store: str, trips: DataFrame) -> None:
    """Fill a new trip table for merges; does nothing if it was filled before."""
    V.start(trips.select(*TRIP_COLUMNS, F.lit(0).alias("delivery")), store, "yyyymm")


def _row(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in TRIP_COLUMNS])


def _monthly_winners(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Per ride id and month of a delivery: the row to take, and how it compares with the table then.

    Columns: the trip columns, ``last`` (no later month of the delivery has the ride id) and
    ``change`` (``inserted``, ``updated`` or ``unchanged``).
    """
    by_ride = Window.partitionBy("ride_id")
    known = rows.where(F.col("ride_id").isNotNull()).join(held, "ride_id", "left").withColumn("first_month", F.min("yyyymm").over(by_ride))
    # A row equal to the table's wins a tie, unless an earlier month has replaced that row by then.
    same = F.coalesce((F.col("yyyymm") == F.col("first_month")) & ((_row() == F.col("least")) | (_row() == F.col("greatest"))), F.lit(False))
    best = F.max(F.struct("end_time", "start_station_id", same.alias("same"), _row().alias("row"), "least", "greatest")).alias("best")
    winners = known.groupBy("ride_id", "yyyymm", "first_month").agg(best)
    least, greatest, row = (F.col(f"best.{c}") for c in ("least", "greatest", "row"))
    change = (F.when(F.col("yyyymm") > F.col("first_month"), "updated").when(least.isNull(), "inserted")
              .when((least == row) & (greatest == row), "unchanged").otherwise("updated"))
    return winners.select("best.row.*", change.alias("change"), (F.col("yyyymm") == F.max("yyyymm").over(by_ride)).alias("last"))


def merge_delivery(spark: SparkSession, store: str, delivery: int, rows: DataFrame) -> None:
    """Merge a delivery into the trip table by ride id, month by month, and log what changed.

    Each ride id keeps one row: the delivery's last month's, within a month the latest end, then
    the greatest start station. Rows without a ride id replace those that an earlier delivery
    brought for their month, and leave the table's first contents alone. Only months that change
    are written anew. A delivery that was merged before changes nothing.
    """
    if V.has_source(spark, store, str(delivery)):
        return
    rows = keep_rows(rows.select(*TRIP_COLUMNS))
    table = V.read_latest(spark, store, MERGED_DDL)
    with_id = table.where(F.col("ride_id").isNotNull())
    held = with_id.groupBy("ride_id").agg(F.min(_row()).alias("least"), F.max(_row()).alias("greatest"))
    winners = keep_rows(_monthly_winners(rows, held))
    taken = winners.where("last").select(*TRIP_COLUMNS, F.lit(delivery).alias("delivery"))
    without_id = rows.where(F.col("ride_id").isNull())
    brought = without_id.select("yyyymm").distinct()

    replaced = with_id.join(taken.select("ride_id"), "ride_id", "left_semi").select("yyyymm")
    repeated = with_id.join(with_id.groupBy("ride_id").count().where("count > 1"), "ride_id", "left_semi").select("yyyymm")
    months = small_lookup(taken.select("yyyymm").union(brought).union(replaced).union(repeated).distinct())

    kept = best_per_ride(with_id.join(taken.select("ride_id"), "ride_id", "left_anti"), "delivery")
    own = table.where(F.col("ride_id").isNull()).join(
        brought.withColumn("again", F.lit(True)), "yyyymm", "left").where((F.col("delivery") == 0) | F.col("again").isNull()).drop("again")
    merged = kept.unionByName(taken).unionByName(own).unionByName(without_id.withColumn("delivery", F.lit(delivery)))

    def count(change: str) -> Column:
        return F.count(F.when(F.col("change") == change, 1)).alias(change)

    changes = winners.select("yyyymm", "change").unionByName(without_id.select("yyyymm", F.lit("without_id").alias("change")))
    report = changes.groupBy("yyyymm").agg(*map(count, ("inserted", "updated", "unchanged", "without_id")))
    write = V.new_write()
    V.write_beside(report.select(F.lit(delivery).alias("delivery"), "*"), store, "merges", write)
    changed = merged.join(months, "yyyymm", "left_semi").withColumn("partition", F.col("yyyymm"))
    V.replace_partitions(changed, store, months.select(F.col("yyyymm").alias("partition")), str(delivery), write)


def merged_trips(spark: SparkSession, store: str) -> DataFrame:
    """The trip table after all merges."""
    return V.read_latest(spark, store, MERGED_DDL).select(*TRIP_COLUMNS)


def merge_report(spark: SparkSession, store: str) -> DataFrame:
    """What each merged delivery changed, per month."""
    return V.read_beside(spark, store, "merges", MERGE_DDL)


def trips_upsert_by_ride_id(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The trip table after the backfill's rows were merged into it by ride id, in place."""
    store = store or fresh_dir(spark, "trips")
    start_trip_table(spark, store, read_table(spark, root, "bike_trips"))
    merge_delivery(spark, store, 1, backfill_rows(spark, root))
    return merged_trips(spark, store)


def _replaced(table: DataFrame, new: DataFrame, store: str, column: str) -> DataFrame:
    """``table`` in a store, with those partitions replaced that ``new`` has rows for."""
    V.start(table, store, column)
    new = cut_lineage(new.select(*table.columns, F.col(column).cast("string").alias("partition")))
    V.replace_partitions(new, store, new.select("partition").distinct(), "replaced")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)
    return V.read_latest(table.sparkSession, store, ddl).select(*table.columns)


def trips_replace_partitions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The trip table after every month that the backfill brings was replaced in place."""
    trips = read_table(spark, root, "bike_trips").select(*TRIP_COLUMNS)
    return _replaced(trips, backfill_rows(spark, root), store or fresh_dir(spark, "trips"), "yyyymm")


def audit_months(records: DataFrame, months: list[str], most_dropped: Decimal) -> DataFrame:
    """Per planned month: its ``records``, how many are ``dropped``, and whether it may be published.

    A month is held back if more than the share ``most_dropped`` is dropped, or if nothing is left.
    """
    planned = records.sparkSession.createDataFrame([(m,) for m in months], "yyyymm string")
    counts = records.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("records"), F.count("reason").alias("dropped"))
    audited = planned.join(F.broadcast(counts), "yyyymm", "left").na.fill(0, ["records", "dropped"])
    passes = (F.col("dropped") < F.col("records")) & (F.col("dropped") <= F.lit(most_dropped) * F.col("records"))
    return audited.withColumn("status", F.when(passes, "published").otherwise("held"))


def trips_audited_publish(spark: SparkSession, root: str, most_dropped: str = "0.005", store: str | None = None) -> DataFrame:
    """Replace the backfill's months in the trip table, but hold back those that lost too many records.

    Months are checked before any reader sees them. The new rows of held months are kept in the
    table ``held`` beside the trip table. Returns every month with its status and rows in the table.
    """
    store = store or fresh_dir(spark, "trips")
    V.start(read_table(spark, root, "bike_trips").select(*TRIP_COLUMNS), store, "yyyymm")
    months, records = backfill_records(spark, root)
    records = cut_lineage(records)
    audit = cut_lineage(audit_months(records, months, Decimal(most_dropped)))
    for r in audit.where("status = 'held'").orderBy("yyyymm").collect():  # one row for each planned month at most
        log.warning("month %s is held back: %d of %d records dropped", r.yyyymm, r.dropped, r.records)
    rows = records.where(F.col("reason").isNull()).join(F.broadcast(audit.select("yyyymm", "status")), "yyyymm").select(*TRIP_COLUMNS, "status")
    write = V.new_write()
    V.write_beside(rows.where("status = 'held'").drop("status"), store, "held", write)
    published = rows.where("status = 'published'").drop("status").withColumn("partition", F.col("yyyymm"))
    V.replace_partitions(published, store, audit.where("status = 'published'").select(F.col("yyyymm").alias("partition")), "audited", write)
    table = V.latest_versions(V.version_log(spark, store)).select(F.col("partition").alias("yyyymm"), F.col("rows").alias("table_rows"))
    zero = F.lit(0).cast("bigint")
    return audit.join(table, "yyyymm", "full").select(
        "yyyymm", F.coalesce("status", F.lit("untouched")).alias("status"), *[F.coalesce(c, zero).alias(c) for c in ("records", "dropped", "table_rows")])


def held_trips(spark: SparkSession, store: str) -> DataFrame:
    """The new rows of the months that :func:`trips_audited_publish` held back."""
    return V.read_beside(spark, store, "held", TRIP_SCHEMA_DDL)


def trips_analysis_table(spark: SparkSession, root: str, database: str = K.DEFAULT_DATABASE) -> DataFrame:
    """The trip table after the backfill, published for analyses as a table partitioned by month."""
    db = K.ensure_database(spark, database, f"{fresh_dir(spark, 'analysis')}/{database}.db")
    ready = trips_for_analysis(trips_replace_partitions(spark, root))
    table = f"{db}.trips_for_analysis"
    K.table_overwrite(ready, table, "yyyymm")
    return spark.table(table).select(*ready.columns)


def trips_dedupe_exact(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The trip table without the identical copies of repeated appends; only months with copies are rewritten."""
    trips = read_table(spark, root, "bike_trips").select(*TRIP_COLUMNS)
    counted = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    months = small_lookup(counted.where("copies > 1").select("yyyymm").distinct())
    return _replaced(trips, counted.join(months, "yyyymm", "left_semi"), store or fresh_dir(spark, "trips"), "yyyymm")


def stop_history_with_feeds(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stop history with the landed snapshots, each replacing its date in place."""
    history = read_table(spark, root, "stop_history")
    return _replaced(history, ingest_gtfs_stops(spark, root), store or fresh_dir(spark, "stops"), "gtfs_snapshot_date")


def station_months(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per month and station over distinct trips; stations without an id are skipped."""
    ends = F.explode(F.array(F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("out")),
                             F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("out")))).alias("end")
    moves = trips.select(*TRIP_COLUMNS).distinct().select("yyyymm", ends).select("yyyymm", "end.*").where(F.col("station_id").isNotNull())
    return moves.groupBy("yyyymm", "station_id").agg(F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals"))


def refresh_station_months(spark: SparkSession, summary: str, trips: str, months: list[str]) -> None:
    """Rewrite the given months of the summary table from the trip table; others are not read."""
    rows = station_months(spark.table(trips).where(F.col("yyyymm").isin(*months)))
    K.table_replace_partitions(rows, summary, "yyyymm", months)


def station_month_refresh(spark: SparkSession, root: str, database: str = K.DEFAULT_DATABASE) -> DataFrame:
    """The monthly station summary after the backfill has replaced its months in the trip table."""
    db = K.ensure_database(spark, database, f"{fresh_dir(spark, 'stations')}/{database}.db")
    trips, summary = f"{db}.station_trips", f"{db}.station_months"
    K.table_overwrite(read_table(spark, root, "bike_trips").select(*TRIP_COLUMNS), trips, "yyyymm")
    K.table_overwrite(station_months(spark.table(trips)), summary, "yyyymm")
    fresh = cut_lineage(backfill_rows(spark, root))
    months = [r.yyyymm for r in fresh.select("yyyymm").distinct().orderBy("yyyymm").collect()]
    K.table_replace_partitions(fresh, trips, "yyyymm", months)
    refresh_station_months(spark, summary, trips, months)
    return spark.table(summary).select("yyyymm", "station_id", "departures", "arrivals")
