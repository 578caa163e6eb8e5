"""Streaming jobs: results equal the batch answers whatever the batching, across restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.fixtures import csv_text, write_landing, zip_bytes
from velolake.jobs import analyses, landing
from velolake.operators.stops import stop_snapshot_diff
from velolake.sources.archives import folder_of
from velolake.streaming import landing as SL
from velolake.streaming import trips as ST


def land_in_pieces(src_root: str, table: str, dest, pieces: int, order: str | None = None, upto: int | None = None):
    """Copy a landed table into a folder of ``pieces`` files, in ``order``; the first ``upto`` only."""
    t = pq.read_table(f"{src_root}/{table}.parquet")
    if order:
        t = t.sort_by(order)
    folder = dest / f"{table}.parquet"
    folder.mkdir(exist_ok=True)
    step = -(-t.num_rows // pieces)
    for i in range(pieces if upto is None else upto):
        out = folder / f"part-{i:04d}.parquet"
        if not out.exists():
            pq.write_table(t.slice(i * step, step), out)
            os.utime(out, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(dest)


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_ingest_trips_stream_restarts(spark, sf, tmp_path):
    state = str(tmp_path / "state")
    root = land_in_pieces(sf, "trip_archives", tmp_path, pieces=8, order="modificationTime", upto=3)
    ST_rows = SL.ingest_trips_stream(spark, root, location=state, max_files=2)
    assert ST_rows.count() > 0
    land_in_pieces(sf, "trip_archives", tmp_path, pieces=8, order="modificationTime")
    got = SL.ingest_trips_stream(spark, root, location=state, max_files=3).toPandas()
    assert_same_rows(got, landing.backfill_rows(spark, sf).toPandas())


def trip_archive(*rides: str) -> bytes:
    """A made-up archive of the given rides."""
    header = ["ride_id", "started_at", "ended_at"]
    return zip_bytes({"trips.csv": csv_text(header, [[r, "2024-01-05 08:00:00", "2024-01-05 08:10:00"] for r in rides])})


def test_latest_readable_version_of_an_archive_is_loaded(spark, tmp_path):
    state, path = str(tmp_path / "state"), "file:/landing/bikes/sys0001/202401-bluebikes-tripdata.zip"

    def land(step: int, *versions: bytes) -> list[str]:
        folder = tmp_path / f"step{step}"
        folder.mkdir()
        write_landing(folder, "trip_archives", [(path, v, dt.datetime(2024, 2, step, i)) for i, v in enumerate(versions)])
        target = tmp_path / "trip_archives.parquet"
        target.mkdir(exist_ok=True)
        pq.write_table(pq.read_table(folder / "trip_archives.parquet"), target / f"part-{step}.parquet")
        rows = SL.ingest_trips_stream(spark, str(tmp_path), location=state)
        return sorted(r.ride_id for r in rows.collect())

    assert land(1, trip_archive("old1", "old2"), trip_archive("new")) == ["new"]
    # Cut off during its upload: the month loaded before stays.
    assert land(2, trip_archive("cut1", "cut2")[:60]) == ["new"]
    assert land(3, trip_archive("later")) == ["later"]


def test_monthly_counts_stream_dedupes_across_batches(spark, sf, tmp_path):
    state = str(tmp_path / "state")
    root = land_in_pieces(sf, "bike_trips", tmp_path, pieces=5, upto=2)
    ST.monthly_counts_stream(spark, root, location=state, max_files=1).count()
    land_in_pieces(sf, "bike_trips", tmp_path, pieces=5)
    got = ST.monthly_counts_stream(spark, root, location=state, max_files=2).toPandas()
    assert_same_rows(got, analyses.monthly_ride_counts(spark, sf).toPandas())


def test_station_hourly_stream(spark, sf, tmp_path):
    root = land_in_pieces(sf, "bike_trips", tmp_path, pieces=3)
    got = ST.station_hourly_stream(spark, root, location=str(tmp_path / "state"), max_files=1).toPandas()
    trips = spark.read.parquet(f"{sf}/bike_trips.parquet").distinct().where(
        "start_time IS NOT NULL AND start_station_id IS NOT NULL")
    want = trips.groupBy("start_station_id", F.date_trunc("hour", "start_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("departures")).withColumn("window_start", F.col("window_start").cast("timestamp_ntz"))
    assert_same_rows(got, want.toPandas())


def test_gtfs_stream_matches_batch(spark, sf, tmp_path):
    root = land_in_pieces(sf, "gtfs_feeds", tmp_path, pieces=6, order="modificationTime")
    got = SL.ingest_gtfs_stream(spark, root, location=str(tmp_path / "state"), max_files=2).toPandas()
    stops = landing.ingest_gtfs_stops(spark, sf).groupBy("gtfs_snapshot_date").count()
    routes = landing.ingest_gtfs_routes(spark, sf).groupBy("gtfs_snapshot_date").count()
    want = stops.select(F.lit("mbta_stops").alias("table_name"), "gtfs_snapshot_date", F.col("count").alias("rows"))
    want = want.unionByName(routes.select(F.lit("mbta_routes").alias("table_name"), "gtfs_snapshot_date",
                                          F.col("count").alias("rows")))
    assert_same_rows(got, want.toPandas())


def test_stop_changes_stream_matches_batch_diff(spark, sf, tmp_path):
    state = str(tmp_path / "state")
    root = land_in_pieces(sf, "gtfs_feeds", tmp_path, pieces=4, order="modificationTime", upto=2)
    SL.feed_stop_changes_stream(spark, root, location=state, max_files=1).count()
    land_in_pieces(sf, "gtfs_feeds", tmp_path, pieces=4, order="modificationTime")
    got = SL.feed_stop_changes_stream(spark, root, location=state, max_files=1).toPandas()
    feeds = spark.read.parquet(f"{sf}/gtfs_feeds.parquet").select("path", folder_of(F.col("path")).alias("agency"))
    from velolake.plans import conform as C
    from velolake.sources import delimited as D

    named = D.gtfs_feeds_named(spark.read.parquet(f"{sf}/gtfs_feeds.parquet"))
    typed = C.typed_gtfs(D.member_records(named, D.GTFS_RULE), D.member_headers(named, D.GTFS_RULE),
                         C.STOPS, "stops.txt")
    stops = typed.where("reason IS NULL").join(feeds, "path")
    want = stop_snapshot_diff(stops, scope=("agency",))
    assert_same_rows(got, want.toPandas())


def test_archive_arrival_monitor(spark, sf, tmp_path):
    root = land_in_pieces(sf, "trip_archives", tmp_path, pieces=4, order="modificationTime")
    got = SL.archive_arrival_monitor(spark, root, location=str(tmp_path / "state"), max_files=1).toPandas()
    rows = []
    for a in pq.read_table(f"{sf}/trip_archives.parquet").to_pylist():
        name = a["path"].rsplit("/", 1)[1]
        if len(name) > 6 and name[:6].isdigit() and name[6:] in ("-bluebikes-tripdata.zip", "-hubway-tripdata.zip"):
            y, m = int(name[:4]), int(name[4:6])
            nxt = dt.datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=dt.timezone.utc)
            days = (a["modificationTime"] - nxt) // dt.timedelta(days=1)
            rows.append((a["path"], name[:6], a["modificationTime"].replace(tzinfo=None), days, days > 30))
    import pandas as pd

    got["arrived"] = pd.to_datetime(got["arrived"]).dt.tz_localize(None)
    assert_same_rows(got, pd.DataFrame(rows, columns=["path", "yyyymm", "arrived", "days_after_month", "late"]))
    assert got["late"].any()


def test_damaged_archive_does_not_stop_the_stream(spark, tmp_path, caplog):
    """An archive whose list of files is whole but whose data is not (made up for the test)."""
    from tests.test_jobs import CURRENT, current_row

    good = {"t.csv": csv_text(CURRENT, [current_row(i) for i in range(50)])}
    damaged = bytearray(zip_bytes(good))
    damaged[60:200] = bytes(140)
    write_landing(tmp_path, "trip_archives", [
        ("file:/landing/sys1/202401-bluebikes-tripdata.zip", good, dt.datetime(2024, 2, 1)),
        ("file:/landing/sys1/202402-bluebikes-tripdata.zip", bytes(damaged), dt.datetime(2024, 3, 1))])
    assert SL.ingest_trips_stream(spark, str(tmp_path)).count() == 50
    assert any("202402" in m for m in caplog.messages)


def data_folders(table) -> int:
    """How many folders below a table hold its files."""
    return len({file.parent for file in table.rglob("*.parquet")})


@pytest.fixture(scope="module")
def many_feeds(tmp_path_factory):
    """Two made-up snapshots of each of twelve agencies; the second renames the only stop."""
    folder = tmp_path_factory.mktemp("feeds")
    stops = ["stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station"]
    routes = ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type"]
    write_landing(folder, "gtfs_feeds", [
        (f"file:/feeds/agency{a}/transit_gtfs_2024-01-0{day}.zip",
         {"stops.txt": csv_text(stops, [["s", f"name {day}", "42.1", "-71.1", "0", ""]]),
          "routes.txt": csv_text(routes, [["r", "1", "R", "Route", "3"]])}, dt.datetime(2024, 1, day))
        for a in range(12) for day in (1, 2)])
    return str(folder)


def test_feeds_of_one_date_share_a_partition(spark, many_feeds, tmp_path):
    rows = SL.ingest_gtfs_stream(spark, many_feeds, location=str(tmp_path)).collect()
    assert sorted((r.table_name, r.gtfs_snapshot_date.day, r.rows) for r in rows) == [
        (table, day, 12) for table in ("mbta_routes", "mbta_stops") for day in (1, 2)]
    assert data_folders(tmp_path / "mbta_stops") == data_folders(tmp_path / "mbta_routes") == 2


def test_snapshots_of_one_batch_share_a_folder(spark, many_feeds, tmp_path):
    rows = SL.feed_stop_changes_stream(spark, many_feeds, location=str(tmp_path)).collect()
    assert sorted((r.agency, r.gtfs_snapshot_date.day, r.stop_id, r.change) for r in rows) == sorted(
        (f"file:/feeds/agency{a}", 2, "s", "renamed") for a in range(12))
    assert data_folders(tmp_path / "stop_store") == data_folders(tmp_path / "stop_changes") == 1


def test_archives_of_one_month_share_a_partition(spark, tmp_path):
    write_landing(tmp_path, "trip_archives", [
        (f"file:/landing/sys{i}/202401-bluebikes-tripdata.zip", trip_archive(f"ride{i}"), dt.datetime(2024, 2, 1)) for i in range(12)])
    rows = SL.ingest_trips_stream(spark, str(tmp_path), location=str(tmp_path / "state")).collect()
    assert sorted(r.ride_id for r in rows) == sorted(f"ride{i}" for i in range(12))
    assert data_folders(tmp_path / "state" / "bluebikes") == 1


def test_small_files_share_a_micro_batch(spark, sf, tmp_path):
    root = land_in_pieces(sf, "bike_trips", tmp_path, pieces=4)
    ST.monthly_counts_stream(spark, root, location=str(tmp_path / "state"))
    assert len([f for f in (tmp_path / "state/checkpoint/commits").iterdir() if f.name.isdigit()]) == 1


def test_departures_counted_before_are_not_written_again(spark, sf, tmp_path):
    trips = spark.read.parquet(f"{sf}/bike_trips.parquet").where("start_station_id IS NOT NULL AND start_time IS NOT NULL").limit(1)
    (tmp_path / "bike_trips.parquet").mkdir()
    for hours in range(3):  # one ride, again an hour later each time: made up for the test
        later = trips.withColumn("start_time", F.col("start_time") + F.expr(f"INTERVAL {hours} HOUR"))
        pq.write_table(later.toArrow(), tmp_path / f"bike_trips.parquet/part-{hours}.parquet")
    assert ST.station_hourly_stream(spark, str(tmp_path), location=str(tmp_path / "state"), max_files=1).count() == 3
    written = [f for f in (tmp_path / "state").rglob("*.parquet") if "log" not in f.parts]
    assert sum(pq.read_metadata(f).num_rows for f in written) == 3
