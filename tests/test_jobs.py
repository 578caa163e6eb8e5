"""Ingest jobs and sinks on small landing folders built by the tests (made-up data)."""

import datetime as dt
import logging

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.fixtures import csv_text, write_landing
from velolake.jobs import ingest, landing
from velolake.sinks import lake as K

CURRENT = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
           "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual"]
LEGACY = ["tripduration", "starttime", "stoptime", "start station id", "start station name",
          "start station latitude", "start station longitude", "end station id", "end station name",
          "end station latitude", "end station longitude", "bikeid", "usertype"]


def current_row(i: int, month: str = "2024-01") -> list[str]:
    return [f"R{i:04d}", "classic_bike", f"{month}-05 08:00:{i % 60:02d}", f"{month}-05 08:30:00",
            "Main St, \"Dock\"", f"0{i % 7}", "Café Sq", "A1", "42.1", "-71.1", "42.2", "-71.2", "member"]


def legacy_row(i: int, month: str) -> list[str]:
    return ["600", f"{month}-03 10:00:00.123", f"{month}-03 10:10:00.456", f"00{i}", "Old Dock", "42.3", "-71.3",
            "B2", "New Dock", "42.4", "-71.4", "77", "Subscriber"]


def land(tmp_path, months: dict[str, str], extra=()):
    files = []
    for m, kind in months.items():
        if kind == "legacy":
            members = {"trips.csv": csv_text(LEGACY, [legacy_row(i, f"{m[:4]}-{m[4:]}") for i in range(3)])}
        else:
            members = {"a/part.csv": csv_text(CURRENT, [current_row(i, f"{m[:4]}-{m[4:]}") for i in range(4)])}
        name = f"{m}-{'hubway' if kind == 'legacy' else 'bluebikes'}-tripdata.zip"
        files.append((f"file:/landing/sys1/{name}", members, dt.datetime(2024, 3, 1)))
    write_landing(tmp_path, "trip_archives", files + list(extra))
    return str(tmp_path)


def test_missing_month_fails_before_writing(spark, tmp_path):
    root = land(tmp_path, {"202401": "current"})
    lake = str(tmp_path / "lake")
    with pytest.raises(FileNotFoundError, match="202402"):
        ingest.ingest_trips(spark, root, lake=lake, database="t_missing", start="202401", cap=0, as_of="2024-03-05")
    assert not (tmp_path / "lake").exists()


def test_weekly_appends_and_backfill_replaces(spark, tmp_path):
    root = land(tmp_path, {"202312": "legacy", "202401": "current", "202402": "current"})
    lake = str(tmp_path / "lake")
    db = "t_weekly"
    rows = ingest.ingest_trips(spark, root, lake=lake, database=db, start="202312", cap=2, as_of="2024-03-05")
    assert rows.count() == 8
    ingest.ingest_trips(spark, root, lake=lake, database=db, start="202312", cap=2, as_of="2024-03-05")
    assert spark.table(f"{db}.bluebikes_trips").count() == 16
    db2 = "t_backfill"
    for _ in range(2):
        out = ingest.ingest_trips_backfill(spark, root, lake=lake, database=db2, start="202312", as_of="2024-03-05")
    assert out.count() == 11
    table = spark.table(f"{db2}.bluebikes_trips")
    assert table.count() == 11
    assert {r[0]: r[1] for r in table.groupBy("yyyymm").count().collect()} == {"202312": 3, "202401": 4, "202402": 4}
    legacy = table.where("yyyymm = '202312'").first()
    assert legacy.ride_id is None and legacy.start_station_id == "000"
    assert legacy.start_time == dt.datetime(2023, 12, 3, 10, 0, 0, 123000)


def test_planned_month_without_rows_is_cleared(spark, tmp_path):
    root = land(tmp_path, {"202401": "current", "202402": "current"})
    lake = str(tmp_path / "lake")
    db = "t_clear"
    ingest.ingest_trips_backfill(spark, root, lake=lake, database=db, start="202401", as_of="2024-03-05")
    # The month is republished with a header only: a rerun must leave it empty, not stale.
    empty = {"a/part.csv": csv_text(CURRENT, [])}
    land(tmp_path, {"202401": "current"},
         extra=[("file:/landing/sys1/202402-bluebikes-tripdata.zip", empty, dt.datetime(2024, 3, 2))])
    out = ingest.ingest_trips_backfill(spark, root, lake=lake, database=db, start="202401", as_of="2024-03-05")
    assert out.where("yyyymm = '202402'").count() == 0
    assert spark.table(f"{db}.bluebikes_trips").where("yyyymm = '202402'").count() == 0
    assert spark.table(f"{db}.bluebikes_trips").where("yyyymm = '202401'").count() == 4
    report = ingest.load_report(spark, root, lake=lake, database=db, start="202401", as_of="2024-03-05")
    assert {r.yyyymm: r.rows for r in report.collect()} == {"202401": 4, "202402": 0}


def test_archive_without_csv_is_an_error(spark, tmp_path):
    root = land(tmp_path, {}, extra=[("file:/landing/sys1/202401-bluebikes-tripdata.zip",
                                     {"notes.txt": "nothing here"}, dt.datetime(2024, 2, 3))])
    with pytest.raises(ValueError, match="without a CSV member"):
        ingest.ingest_trips(spark, root, lake=str(tmp_path / "lake"), database="t_nocsv", start="202401", cap=1,
                            as_of="2024-02-05")


def test_member_edge_cases(spark, tmp_path):
    semi = csv_text(CURRENT, [current_row(1)], delim=";")
    quoted = csv_text(CURRENT, [current_row(2)[:4] + ["Line\nBreak"] + current_row(2)[5:]])
    both_times = csv_text(["starttime", "started_at", "ended_at"], [["2024-01-02 03:04:05", "", "2024-01-02 04:00:00"]])
    no_end = csv_text(["ride_id", "started_at"], [["X1", "2024-01-02 03:04:05"]])
    members = {"s.csv": semi, "q/t.csv": quoted, "r/t.csv": quoted, "h.csv": csv_text(CURRENT, []),
               "both.csv": both_times, "noend.csv": no_end}
    write_landing(tmp_path, "trip_archives",
                  [("file:/landing/sys1/202401-bluebikes-tripdata.zip", members, dt.datetime(2024, 2, 3))])
    rows = landing.conform_trips(spark, str(tmp_path)).collect()
    by_member = {}
    for r in rows:
        by_member.setdefault(r.member, []).append(r)
    assert len(by_member["s.csv"]) == 1 and by_member["s.csv"][0].start_station_name == 'Main St, "Dock"'
    assert by_member["q/t.csv"][0].start_station_name == "Line\nBreak" and len(by_member["r/t.csv"]) == 1
    assert "h.csv" not in by_member
    assert by_member["both.csv"][0].start_time is None
    assert by_member["noend.csv"][0].end_time is None


def test_gtfs_job(spark, tmp_path, caplog):
    stops_h = ["stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station", "stop_desc"]
    routes_h = ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type"]
    stops = csv_text(stops_h, [["007", "A ", "42.1", "-71.1", "", "", "x"], ["8", "B", "", "", "1", "007", "y"],
                               ["9", "C", "north", "-71", "0", "", "z"]], bom=True, newline="\r\n")
    routes = csv_text(routes_h, [["Line-5", "1", "", "Long", "d", "3"], ["6", "2", "6", "L2", "d", "x"]])
    day = "2024-01-08"
    write_landing(tmp_path, "gtfs_feeds", [
        (f"file:/landing/gtfs/agency1/transit_gtfs_{day}.zip", {"Stops.TXT": stops, "routes.txt": routes,
                                                                "agency.txt": "agency_id\n1\n"}, dt.datetime(2024, 1, 8)),
        (f"file:/landing/gtfs/agency2/transit_gtfs_{day}.zip", {"feed/stops.txt": stops, "routes.txt": routes},
         dt.datetime(2024, 1, 8)),
    ])
    lake = str(tmp_path / "lake")
    with caplog.at_level(logging.WARNING):
        out = ingest.ingest_gtfs(spark, str(tmp_path), run_date=day, lake=lake, database="t_gtfs")
    assert any("agency2" in m and "stops.txt" in m for m in caplog.messages)
    assert {r.table_name: r.rows for r in out.collect()} == {"mbta_stops": 2, "mbta_routes": 2}
    ingest.ingest_gtfs(spark, str(tmp_path), run_date=day, lake=lake, database="t_gtfs")
    assert spark.table("t_gtfs.mbta_stops").count() == 4
    assert K.parquet_scan(spark, f"{lake}/mbta/mbta_stops").count() == 2
    first = spark.table("t_gtfs.mbta_stops").where("stop_id = '007'").first()
    assert first.stop_name == "A " and first.location_type is None and first.gtfs_snapshot_date == dt.date(2024, 1, 8)
    rejects = landing.gtfs_rejects(spark, str(tmp_path)).collect()
    assert sorted(r.reason for r in rejects) == ["bad_route_type", "bad_route_type", "bad_stop_lat"]


def test_gtfs_missing_required_column(spark, tmp_path):
    stops = csv_text(["stop_id", "stop_name", "stop_lat", "stop_lon", "location_type"], [["1", "A", "1", "2", "0"]])
    write_landing(tmp_path, "gtfs_feeds", [("file:/landing/gtfs/a/transit_gtfs_2024-01-01.zip", {"stops.txt": stops},
                                           dt.datetime(2024, 1, 1))])
    with pytest.raises(ValueError, match="required column"):
        landing.ingest_gtfs_stops(spark, str(tmp_path)).collect()


def test_route_to_tables(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    base = "gs://lake/mbta/gtfs_snapshot_date=2024-01-01/"
    objects = [(base + "mbta_stops.parquet", 1), (base + "mbta_routes.parquet", 2), (base + "other.parquet", 3),
               (base + "calendar.parquet", 4), ("gs://lake/bluebikes/yyyymm=202401/x.parquet", 5)]
    pq.write_table(pa.Table.from_pylist([
        {"path": p, "size": 10, "updated": dt.datetime(2024, 1, 1, 0, 0, u, tzinfo=dt.timezone.utc), "generation": u}
        for p, u in objects]), f"{tmp_path}/lake_objects.parquet")
    got = {r.path.rsplit("/", 1)[1]: (r.table_name, r.mode, r.effective)
           for r in landing.route_to_tables(spark, str(tmp_path)).collect()}
    assert got == {"mbta_stops.parquet": ("mbta_stops", "append", True),
                   "mbta_routes.parquet": ("mbta_routes", "append", True),
                   "other.parquet": ("mbta_misc", "overwrite", False),
                   "calendar.parquet": ("mbta_misc", "overwrite", True)}


def test_lake_partition_write_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("a", "202401"), ("b", "202402")], "v string, yyyymm string")
    K.write_partitions(df, path, "yyyymm", ["202401", "202402"])
    K.write_partitions(df.where("yyyymm = '202402'").withColumn("v", F.lit("c")), path, "yyyymm", ["202402"])
    got = sorted(tuple(r) for r in K.parquet_scan(spark, path, "v string, yyyymm string").collect())
    assert got == [("a", "202401"), ("c", "202402")]


def test_unparseable_value_fails_when_asked(spark, tmp_path):
    bad = current_row(1)
    bad[2] = "#N/A"
    write_landing(tmp_path, "trip_archives", [
        ("file:/landing/sys1/202401-bluebikes-tripdata.zip", {"t.csv": csv_text(CURRENT, [bad, current_row(2)])},
         dt.datetime(2024, 2, 3))])
    lake = tmp_path / "lake"
    with pytest.raises(ValueError, match="bad_start_time"):
        ingest.ingest_trips(spark, str(tmp_path), lake=str(lake), database="t_fail", start="202401", cap=1,
                            as_of="2024-02-05", on_error="fail")
    assert not (lake / "bluebikes").exists()
    rows = ingest.ingest_trips(spark, str(tmp_path), lake=str(lake), database="t_drop", start="202401", cap=1,
                               as_of="2024-02-05")
    assert rows.count() == 1
    rejects = spark.read.parquet(f"{lake}/bluebikes_rejects").collect()
    assert [(r.record_no, r.reason) for r in rejects] == [(1, "bad_start_time")]


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=6), st.permutations(list(range(len(CURRENT)))))
def test_member_split_and_column_order_do_not_change_rows(spark, tmp_path_factory, cut, order):
    rows = [current_row(i) for i in range(6)]
    one = {"all.csv": csv_text(CURRENT, rows)}
    header = [CURRENT[i] for i in order]
    two = {"p1.csv": csv_text(header, [[r[i] for i in order] for r in rows[:cut]]),
           "p2/p2.csv": csv_text(CURRENT, rows[cut:])}
    results = []
    for members in (one, two):
        folder = tmp_path_factory.mktemp("split")
        write_landing(folder, "trip_archives",
                      [("file:/landing/s/202401-bluebikes-tripdata.zip", members, dt.datetime(2024, 2, 1))])
        results.append(sorted(tuple(r) for r in landing.conform_trips(spark, str(folder)).drop("member").collect()))
    assert results[0] == results[1]


def test_gtfs_unparseable_value_fails_when_asked(spark, tmp_path):
    # Made-up feed with one non-numeric route type.
    routes = csv_text(["route_id", "agency_id", "route_short_name", "route_long_name", "route_type"],
                      [["1", "1", "1", "One", "3"], ["2", "1", "2", "Two", "bus"]])
    write_landing(tmp_path, "gtfs_feeds", [("file:/landing/gtfs/a/transit_gtfs_2024-01-01.zip",
                                           {"routes.txt": routes}, dt.datetime(2024, 1, 1))])
    lake = tmp_path / "lake"
    with pytest.raises(ValueError, match="bad_route_type"):
        ingest.ingest_gtfs(spark, str(tmp_path), run_date="2024-01-01", lake=str(lake), database="t_gfail",
                           on_error="fail")
    assert not (lake / "mbta").exists()
    out = ingest.ingest_gtfs(spark, str(tmp_path), run_date="2024-01-01", lake=str(lake), database="t_gdrop")
    assert {r.table_name: r.rows for r in out.collect()} == {"mbta_routes": 1}


def test_planned_month_without_rows_gets_an_empty_partition(spark, tmp_path):
    path = f"{tmp_path}/lake"
    trips = spark.createDataFrame([("a", "202401")], "v string, yyyymm string")
    assert K.write_partitions(trips, path, "yyyymm", ["202401", "202402"]) == {"202401": 1, "202402": 0}
    assert spark.read.parquet(f"{path}/yyyymm=202402").count() == 0
    assert spark.read.schema("v string, yyyymm string").parquet(path).count() == 1
