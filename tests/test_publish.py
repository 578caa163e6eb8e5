"""The audited publication of months and the trip table for analyses, against plain Python."""

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from tests import brute
from tests.compare import assert_same_rows
from velolake import operators
from velolake.jobs import deliveries
from velolake.plans.specs import TRIP_COLUMNS


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("share", ["0.005", "0.03", "1"])
def test_audited_publish(spark, folder, share, tmp_path):
    planned = brute.months("202201", dt.date(2025, 1, 6), 0)
    chosen = {path: month for (_, month), (path, *_) in brute.resolve(folder).items() if month in planned}
    kept, rejects, malformed = brute.trip_rows(folder, set(chosen))
    fresh = Counter(r["yyyymm"] for r in kept)
    dropped = Counter(chosen[r[0]] for r in [*rejects, *malformed])
    old = Counter(m for m, in duckdb.sql(f"SELECT yyyymm FROM read_parquet('{folder}/bike_trips.parquet')").fetchall())
    wanted, held = {}, 0
    for month in {*planned, *old}:
        if month not in planned:
            wanted[month] = "untouched", 0, 0, old[month]
            continue
        records = fresh[month] + dropped[month]
        fine = fresh[month] and dropped[month] * 1000 <= round(float(share) * 1000) * records
        held += 0 if fine else fresh[month]
        wanted[month] = "published" if fine else "held", records, dropped[month], fresh[month] if fine else old[month]
    store = str(tmp_path / "trips")
    got = {r.yyyymm: tuple(r)[1:] for r in deliveries.trips_audited_publish(spark, folder, share, store).collect()}
    assert got == wanted
    assert deliveries.held_trips(spark, store).count() == held
    if share == "1":
        table = deliveries.V.read_latest(spark, store, deliveries.TRIP_SCHEMA_DDL).select(*TRIP_COLUMNS)
        assert_same_rows(table.toPandas(), deliveries.trips_replace_partitions(spark, folder).toPandas())


def distance(a, b, c, d):
    if None in (a, b, c, d):
        return None
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1, math.sqrt(h)))


def issues(t):
    start, end = t["start_time"], t["end_time"]
    points = [(t["start_lat"], t["start_lng"]), (t["end_lat"], t["end_lng"])]
    found = {
        "bad_coordinate": any((y is not None and abs(y) > 90) or (x is not None and abs(x) > 180) or (y == 0 and x == 0) for y, x in points),
        "end_before_start": start and end and end < start, "missing_end": end is None, "missing_end_station": t["end_station_id"] is None,
        "outside_month": start and f"{start:%Y%m}" != t["yyyymm"], "over_24h": start and end and end - start > dt.timedelta(days=1)}
    return [name for name, has in found.items() if has]


def test_trips_for_analysis(spark, folder):
    bike_trips = deliveries.trips_replace_partitions(spark, folder).toArrow()
    sql = (Path(operators.__file__).parent / "station_name_history.sql").read_text()
    with duckdb.connect() as own:
        own.register("bike_trips", bike_trips)
        periods = own.sql(sql).fetchall()
        rows = [dict(zip(TRIP_COLUMNS, r)) for r in own.sql(f"SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM bike_trips").fetchall()]
    named = {}
    for station, name, first, last, _ in periods:
        named.setdefault(station, []).append((first, last, name))
    name = lambda station, month: next((n for first, last, n in named.get(station, []) if first <= month <= last), None)
    rider = {"member": "member", "subscriber": "member", "casual": "casual", "customer": "casual"}
    wanted = [(t["ride_id"], t["yyyymm"], t["start_time"], t["end_time"], t["rideable_type"], rider.get((t["member_type"] or "").strip().lower()),
               t["start_station_id"], name(t["start_station_id"], t["yyyymm"]), t["end_station_id"], name(t["end_station_id"], t["yyyymm"]),
               (t["end_time"] - t["start_time"]).total_seconds() if t["start_time"] and t["end_time"] else None,
               distance(t["start_lat"], t["start_lng"], t["end_lat"], t["end_lng"]), ",".join(issues(t))) for t in rows]
    table = deliveries.trips_analysis_table(spark, folder)
    got = [(*r[:-1], ",".join(r[-1])) for r in table.collect()]
    assert_same_rows(pd.DataFrame(got, columns=table.columns, dtype=object), pd.DataFrame(wanted, columns=table.columns, dtype=object))
