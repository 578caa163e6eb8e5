"""Versioned months, merges with a log, and the station summary, against plain Python (made-up small tables)."""

import datetime as dt
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import brute
from velolake.jobs import deliveries, landing
from velolake.operators.merge import upsert_by_ride_id
from velolake.plans.specs import TRIP_COLUMNS
from velolake.session import read_table
from velolake.sinks import versions as V


def bag(df):
    return Counter(tuple(r) for r in df.select(*TRIP_COLUMNS).collect())


def test_versions_follow_each_landing(spark, data_root, tmp_path):
    root, store = f"{data_root}/sf0.001", f"{tmp_path}/store"
    got = deliveries.trips_versioned_publish(spark, root, store).collect()
    chosen, wanted = {}, []
    for a in sorted(brute.landed(root, "trip_archives"), key=lambda a: (a["modificationTime"], a["path"])):
        folder, name = a["path"].rsplit("/", 1)
        m = brute.ARCHIVE.match(name)
        if m and (m[2] == "bluebikes" or (folder, m[1]) not in chosen):
            chosen.setdefault((folder, m[1]), []).append(a)
    kept = Counter(r["path"] for r in brute.trip_rows(root)[0])
    for (folder, month), versions in chosen.items():
        for i, a in enumerate(versions):
            later = versions[i + 1]["modificationTime"].replace(tzinfo=None) if i + 1 < len(versions) else None
            wanted.append((folder, month, i + 1, a["path"], kept[a["path"]], a["modificationTime"].replace(tzinfo=None), later))
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert any(r.replaced_at for r in got)

    latest = {v[-1]["path"] for v in chosen.values()}
    rows = Counter(tuple(r[c] for c in TRIP_COLUMNS) for r in brute.trip_rows(root, latest)[0])
    assert bag(deliveries.published_trips(spark, store)) == rows
    assert deliveries.trips_versioned_publish(spark, root, store).count() == len(got)
    first = min(r.published_at for r in got)
    assert deliveries.published_trips(spark, store, str(first)).count() == sum(r.rows for r in got if r.published_at == first)


def test_broken_writes_are_never_read(spark, data_root, tmp_path, monkeypatch):
    root, store = f"{data_root}/sf0.001", f"{tmp_path}/store"

    def broken(*_args, **_options):
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(V, "cut_lineage", broken)  # after the rows are written, before the log is
        deliveries.publish_trip_versions(spark, read_table(spark, root, "trip_archives"), store)
    assert deliveries.published_trips(spark, store).count() == 0
    deliveries.publish_trip_versions(spark, read_table(spark, root, "trip_archives"), store)
    wanted = deliveries.trips_versioned_publish(spark, root)
    assert deliveries.published_trips(spark, store).count() == wanted.where("replaced_at IS NULL").agg(F.sum("rows")).first()[0]


def trip(ride, month, end=1, station="A", name="x"):
    values = dict.fromkeys(TRIP_COLUMNS)
    values |= {"ride_id": ride, "yyyymm": month, "end_time": dt.datetime(2022, 1, 1, end), "start_station_id": station, "start_station_name": name}
    return tuple(values.values())


def test_merge_changes_what_its_log_says(spark, tmp_path):
    schema = deliveries.TRIP_SCHEMA_DDL
    table = [trip("a", "202101"), trip("a", "202101"), trip("b", "202201", 2), trip("c", "202202"), trip(None, "202201"), trip(None, "202201"),
             trip("t", "202203", 1, "A", "b"), trip("u", "202012"), trip("u", "202102", 3)]
    first = [trip("a", "202203"), trip("b", "202201", 2), trip("b", "202201", 1), trip("n", "202201"), trip("n", "202202"), trip(None, "202201", 5),
             trip(None, "202203"), trip(None, "202203"), trip("t", "202203", 1, "A", "z"), trip("t", "202203", 1, "A", "b")]
    second = [trip("a", "202203", 4), trip("n", "202202"), trip(None, "202203", 7)]
    frames = [spark.createDataFrame(rows, schema) for rows in (table, first, second)]
    store = f"{tmp_path}/store"
    deliveries.start_trip_table(spark, store, frames[0])
    deliveries.merge_delivery(spark, store, 1, frames[1])
    assert bag(deliveries.merged_trips(spark, store)) == Counter([
        trip("a", "202203"), trip("b", "202201", 2), trip("c", "202202"), trip("n", "202202"), trip("t", "202203", 1, "A", "b"), trip("u", "202102", 3),
        trip(None, "202201"), trip(None, "202201"), trip(None, "202201", 5), trip(None, "202203"), trip(None, "202203")])
    deliveries.merge_delivery(spark, store, 2, frames[2])
    state = bag(deliveries.merged_trips(spark, store)), sorted(map(tuple, deliveries.merge_report(spark, store).collect()))
    assert state[0][trip(None, "202203")] == 0 and state[0][trip(None, "202203", 7)] == 1 and state[0][trip("a", "202203", 4)] == 1
    assert state[1] == [(1, "202201", 1, 0, 1, 1), (1, "202202", 0, 1, 0, 0), (1, "202203", 0, 1, 1, 2),
                        (2, "202202", 0, 0, 1, 0), (2, "202203", 0, 1, 0, 1)]
    for delivery, rows in enumerate(frames[1:], 1):
        deliveries.merge_delivery(spark, store, delivery, rows)
    deliveries.start_trip_table(spark, store, frames[0])
    assert state == (bag(deliveries.merged_trips(spark, store)), sorted(map(tuple, deliveries.merge_report(spark, store).collect())))


def test_merge_equals_the_upsert_and_survives_a_crash(spark, data_root, tmp_path, monkeypatch):
    root, store = f"{data_root}/sf0.001", f"{tmp_path}/store"
    table, rows = read_table(spark, root, "bike_trips"), landing.backfill_rows(spark, root)
    deliveries.start_trip_table(spark, store, table)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(V, "replace_partitions", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        deliveries.merge_delivery(spark, store, 1, rows)
    assert bag(deliveries.merged_trips(spark, store)) == bag(table) and deliveries.merge_report(spark, store).count() == 0
    deliveries.merge_delivery(spark, store, 1, rows)
    assert bag(deliveries.merged_trips(spark, store)) == bag(upsert_by_ride_id(table, rows))
    ids = rows.where("ride_id IS NOT NULL").groupBy("yyyymm").agg(F.countDistinct("ride_id").alias("n"))
    report = deliveries.merge_report(spark, store).selectExpr("yyyymm", "inserted + updated + unchanged AS n").where("n > 0")
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, ids.collect()))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_station_summary_equals_a_new_one(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    got = Counter(tuple(r) for r in deliveries.station_month_refresh(spark, root).collect())
    fresh = brute.trip_rows(root, {path for path, *_ in brute.resolve(root).values()})[0]
    fresh = {tuple(r[c] for c in TRIP_COLUMNS) for r in fresh if "202201" <= r["yyyymm"] <= "202412"}
    months = {r[-1] for r in fresh}
    old = duckdb.sql(f"SELECT {', '.join(TRIP_COLUMNS)} FROM read_parquet('{root}/bike_trips.parquet')").fetchall()
    start, end = TRIP_COLUMNS.index("start_station_id"), TRIP_COLUMNS.index("end_station_id")
    out, back = Counter(), Counter()
    for r in fresh | {r for r in old if r[-1] not in months}:
        out[r[-1], r[start]] += 1
        back[r[-1], r[end]] += 1
    assert got == Counter((m, s, out[m, s], back[m, s]) for m, s in out.keys() | back.keys() if s is not None)


def test_merge_keeps_little_beside_its_table(spark, tmp_path):
    def scratch() -> int:
        folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.parent.rglob("*") if f.is_file())

    store = str(tmp_path / "store")
    one = spark.createDataFrame([trip("a", "202401", name="a long station name " * 5)], deliveries.TRIP_SCHEMA_DDL)
    deliveries.start_trip_table(spark, store, one)
    rides = one.drop("ride_id").crossJoin(spark.range(20_000).select(F.col("id").cast("string").alias("ride_id")))
    before = scratch()
    deliveries.merge_delivery(spark, store, 1, rides)
    assert deliveries.merged_trips(spark, store).count() == 20_001
    assert scratch() - before < 100 * 20_000
