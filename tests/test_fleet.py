"""Bikes in use, rebalancing needs and relocations against plain Python loops over the odd tables."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from velolake.jobs import analyses, landing
from velolake.plans.specs import TRIP_COLUMNS


def rows(root: str, table: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{root}/{table}.parquet')").fetchall()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def trips(folder):
    return [dict(zip(TRIP_COLUMNS, r)) for r in set(rows(folder, "bike_trips", ", ".join(TRIP_COLUMNS)))]


def test_bikes_in_use_peak(spark, folder, trips):
    valid = [(t["start_time"], t["end_time"]) for t in trips if t["start_time"] and t["end_time"] and t["end_time"] > t["start_time"]]
    moves = Counter()
    for start, end in valid:
        moves[start] += 1
        moves[end] -= 1
    days = {start.date() for start, _ in valid}
    for day in days:
        moves[dt.datetime.combine(day, dt.time())] += 0
    wanted, out = {}, 0
    for moment in sorted(moves):
        out += moves[moment]
        day = moment.date()
        if day in days and (day not in wanted or out > wanted[day][0]):
            wanted[day] = out, moment
    got = {r.ride_date: (r.peak_bikes, r.peak_at) for r in analyses.bikes_in_use_peak(spark, folder).collect()}
    assert got == wanted and len(got) > 10


def test_bikes_out_over_several_days(spark):
    day = dt.datetime(2024, 3, 9)
    times = [(day.replace(hour=23), day + dt.timedelta(days=3)), (day.replace(hour=23), day + dt.timedelta(days=1, hours=1)),
             (day + dt.timedelta(days=1, hours=1), day + dt.timedelta(days=1, hours=2)), (day + dt.timedelta(days=3), day + dt.timedelta(days=3, hours=1))]
    schema = "start_time timestamp_ntz, end_time timestamp_ntz"
    table = spark.createDataFrame(times, schema)
    for column in TRIP_COLUMNS:
        table = table if column in table.columns else table.selectExpr("*", f"'x' AS {column}")
    got = {r.ride_date.day: (r.peak_bikes, r.peak_at) for r in analyses.B.bikes_in_use_peak(table).collect()}
    assert got == {9: (2, times[0][0]), 10: (2, day + dt.timedelta(days=1)), 12: (1, day + dt.timedelta(days=3))}


def test_station_rebalancing_need(spark, folder, trips):
    net = defaultdict(Counter)
    for t in trips:
        for station, moment, change in ((t["start_station_id"], t["start_time"], -1), (t["end_station_id"], t["end_time"], 1)):
            if station is not None and moment:
                net[station][moment.date()] += change
    docks = defaultdict(dict)
    for station, capacity, since in rows(folder, "docks", "station_id, capacity, valid_from"):
        if capacity is not None and capacity >= 0:
            docks[station][since] = max(capacity, docks[station].get(since, 0))
    wanted = {}
    for station, flows in net.items():
        stock = None
        for day in sorted(flows):
            since = max((d for d in docks[station] if d <= day), default=None)
            if since is None:
                wanted[station, day] = flows[day], None, None
                continue
            capacity = docks[station][since]
            closing = (capacity // 2 if stock is None else stock) + flows[day]
            need = -closing if closing < 0 else min(capacity - closing, 0)
            stock = closing + need
            wanted[station, day] = flows[day], capacity, need
    got = {(r.station_id, r.flow_date): (r.net, r.capacity, r.need) for r in analyses.station_rebalancing_need(spark, folder).collect()}
    assert got == wanted and any(n for *_, n in got.values())


def test_station_service_level(spark, folder, trips):
    """Every station walked through day by day and moment by moment."""
    moves = defaultdict(lambda: defaultdict(Counter))
    for t in trips:
        for station, moment, change in ((t["start_station_id"], t["start_time"], -1), (t["end_station_id"], t["end_time"], 1)):
            if station is not None and moment:
                moves[station][moment.date()][moment] += change
    docks = defaultdict(dict)
    for station, capacity, since in rows(folder, "docks", "station_id, capacity, valid_from"):
        if capacity is not None and capacity >= 0:
            docks[station][since] = max(capacity, docks[station].get(since, 0))
    wanted = defaultdict(lambda: [0, 0.0, 0.0])
    for station, days in moves.items():
        known = [d for d in days if any(since <= d for since in docks[station])]
        if not known:
            continue
        day, stock = min(known), None
        while day <= max(known):
            capacity = docks[station][max(d for d in docks[station] if d <= day)]
            stock = capacity // 2 if stock is None else stock
            midnight = dt.datetime.combine(day, dt.time())
            moments = sorted({midnight, *days.get(day, ())})
            for moment, following in zip(moments, [*moments[1:], midnight + dt.timedelta(days=1)]):
                stock += days.get(day, {}).get(moment, 0)
                if capacity:
                    level = wanted[station, f"{day:%Y%m}"]
                    level[0] += moment == midnight
                    level[1] += (following - moment).total_seconds() * (stock <= 0)
                    level[2] += (following - moment).total_seconds() * (stock >= capacity)
            if day in days:  # quiet days keep the stock
                stock = min(max(stock, 0), capacity)
            day += dt.timedelta(days=1)
    got = {(r.station_id, r.yyyymm): [r.days, r.empty_seconds, r.full_seconds] for r in analyses.station_service_level(spark, folder).collect()}
    assert got.keys() == wanted.keys() and got
    assert all(got[k] == pytest.approx(v) for k, v in wanted.items())


def test_bike_relocations(spark, folder):
    """A walk along each bike's rides, over the records that name a bike."""
    from tests.brute import bike_rides

    wanted = []
    for (place, bike), rides in bike_rides(folder).items():
        last = dt.datetime.max, "\U0010ffff"
        ordered = sorted(rides, key=lambda t: (t["start_time"], t["end_time"] or last[0], t["start_station_id"] or last[1], t["end_station_id"] or last[1]))
        for before, ride in zip(ordered, ordered[1:]):
            if None not in (before["end_station_id"], ride["start_station_id"]) and before["end_station_id"] != ride["start_station_id"]:
                wanted.append((place, bike, before["end_station_id"], ride["start_station_id"], before["end_time"], ride["start_time"]))
    got = [tuple(r) for r in landing.bike_relocations(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert got or not folder.endswith("odd")
