"""The weekly run from folders, further feed members and further time formats (made-up files)."""

import datetime as dt
import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.fixtures import csv_text, zip_bytes
from tests.test_jobs import CURRENT, current_row
from velolake.functions.parse import parse_timestamp
from velolake.jobs import ingest, landing
from velolake.plans.specs import CALENDAR
from velolake.session import read_table

STOPS = csv_text(["stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station"], [["1", "A", "42", "-71", "0", ""]])
ROUTES = csv_text(["route_id", "agency_id", "route_short_name", "route_long_name", "route_type"], [["1", "1", "", "L", "3"]] * 2)


def deliver(folder, files):
    for path, members in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(zip_bytes(members))


def test_weekly_run_loads_both_halves(spark, tmp_path, caplog):
    trips, feeds, lake = tmp_path / "bikes", tmp_path / "gtfs", str(tmp_path / "lake")
    deliver(trips, {f"sys{s}/{m}-{kind}-tripdata.zip": {"t.csv": csv_text(CURRENT, [current_row(i) for i in range(n)])}
                    for s, m, kind, n in [(1, "202404", "bluebikes", 3), (1, "202404", "hubway", 9), (1, "202405", "hubway", 2), (1, "202403", "bluebikes", 5),
                                          (2, "202404", "bluebikes", 1), (2, "202405", "bluebikes", 0)]})
    deliver(trips, {"sys1/202404-bluebikes-tripdata (1).zip": {"t.csv": csv_text(CURRENT, [current_row(1)])}})
    deliver(feeds, {"a1/transit_gtfs_2024-06-03.zip": {"stops.txt": STOPS, "routes.txt": ROUTES}, "a2/transit_gtfs_2024-06-03.zip": {"Routes.TXT": ROUTES},
                    "a1/transit_gtfs_2024-05-27.zip": {"stops.txt": STOPS * 2}})
    with caplog.at_level(logging.WARNING):
        got = ingest.weekly_run(spark, str(trips), str(feeds), "2024-06-03", lake, "t_folders")
    assert sorted(map(tuple, got.collect())) == [("bluebikes_trips", "202404", 4), ("bluebikes_trips", "202405", 2),
                                                 ("mbta_routes", "2024-06-03", 4), ("mbta_stops", "2024-06-03", 1)]
    assert any("a2" in m and "stops.txt" in m for m in caplog.messages)
    assert spark.table("t_folders.bluebikes_trips").count() == 6

    # A month that one folder lacks stops the trips, not the feeds.
    with pytest.raises(FileNotFoundError, match="202406"):
        ingest.weekly_run(spark, str(trips), str(feeds), "2024-07-01", lake, "t_folders")
    deliver(feeds, {"a1/transit_gtfs_2024-07-01.zip": {"stops.txt": STOPS, "routes.txt": ROUTES}})
    with pytest.raises(FileNotFoundError, match="202406"):
        ingest.weekly_run(spark, str(trips), str(feeds), "2024-07-01", lake, "t_folders")
    assert spark.table("t_folders.bluebikes_trips").count() == 6
    assert spark.table("t_folders.mbta_stops").count() == 2


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_calendar_holds_the_last_run_only(spark, data_root, tmp_path, tables):
    root, days = f"{data_root}/{tables}", ("2024-05-27", "2024-06-03")
    for day in days:
        got = ingest.ingest_gtfs_calendar(spark, root, day, str(tmp_path / "lake"), f"t_calendar_{tables.replace('.', '_')}")
    columns = ["agency", *CALENDAR.names, "gtfs_snapshot_date"]
    wanted = [tuple(r[c] for c in columns) for r in brute.gtfs_rows(root, "calendar.txt")[0] if str(r["gtfs_snapshot_date"]) == days[-1]]
    assert Counter(tuple(r) for r in got.select(columns).collect()) == Counter(wanted) and wanted


def test_time_formats(spark):
    values = {"1/2/2022 0:21": (2022, 1, 2, 0, 21), "01/02/2022 00:21": (2022, 1, 2, 0, 21), "3/13/2022 2:30": (2022, 3, 13, 2, 30),
              "2022-01-02 03:04:05": (2022, 1, 2, 3, 4, 5), "2/30/2022 1:00": None, "1/2/2022 24:00": None, "1/2/2022 0:21 ": None, "1/2/22 0:21": None,
              "1/2/2022 0:21\n": None, "13/2/2022 1:00": None, "2.1.2022": (2022, 1, 2), "": None}
    table = spark.createDataFrame([(v,) for v in values], "v string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 2:30 does not exist there on 13 March
    try:
        got = {r.v: r.t for r in table.select("v", parse_timestamp(F.col("v"), ["M/d/yyyy H:mm", "d.M.yyyy"]).alias("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {v: t and dt.datetime(*t) for v, t in values.items()}
    with pytest.raises(ValueError, match="time format"):
        parse_timestamp(F.col("v"), ["h:mm a"])


def test_older_archives_keep_their_records(spark, tmp_path):
    rows = [current_row(i) for i in range(3)]
    older = [[*r[:2], "1/5/2024 8:00", "1/5/2024 8:30", *r[4:]] for r in rows] + [[*rows[0][:2], "5.1.2024", *rows[0][3:]]]
    deliver(tmp_path, {"zips/202401-bluebikes-tripdata.zip": {"t.csv": csv_text(CURRENT, older)}})
    spark.read.format("binaryFile").load(str(tmp_path / "zips")).write.parquet(str(tmp_path / "trip_archives.parquet"))
    got = landing.conform_trips_time_formats(spark, str(tmp_path)).collect()
    assert [(r.start_time, r.end_time) for r in got] == [(dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 1, 5, 8, 30))] * 3
    assert landing.conform_trips_time_formats(spark, str(tmp_path), ()).count() == 0
    assert read_table(spark, str(tmp_path), "trip_archives").count() == 1
