"""Analyses without reference SQL, against brute-force versions or stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from velolake.jobs import analyses, deliveries, landing
from velolake.operators.quantiles import exact_median

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def trips(folder):
    return pd.read_parquet(f"{folder}/bike_trips.parquet")


def distinct(df: pd.DataFrame) -> pd.DataFrame:
    return df.astype(object).where(pd.notna(df), None).drop_duplicates()


def test_exact_median_band_path_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(v)) for g in ("a", "b", None) for v in rng.exponential(600, 5000)]
    rows += [("c", 1.0), ("c", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for small in (10, 1_000_000):
        got = {r.g: r.median for r in exact_median(df, ["g"], F.col("v"), small_group=small).collect()}
        for g in ("a", "b", None, "c"):
            assert got[g] == pytest.approx(float(np.median([v for k, v in rows if k == g])), rel=1e-12)


def test_station_components_union_find(spark, folder, trips):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, e in zip(trips.start_station_id, trips.end_station_id):
        for x in (s, e):
            if x is not None:
                find(x)
        if s is not None and e is not None:
            a, b = find(s), find(e)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = [(n, min(g), len(g)) for g in groups.values() for n in g]
    got = analyses.station_components(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=["station_id", "component_id", "component_size"]))


def test_pagerank_power_iteration(spark, folder, trips):
    d = distinct(trips)
    nodes = sorted({x for x in list(d.start_station_id) + list(d.end_station_id) if x is not None})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, e in zip(d.start_station_id, d.end_station_id):
        if s is not None and e is not None and s != e:
            w[idx[s], idx[e]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (contrib + dangling / n)
        done = np.abs(new - r).sum() < 1e-12
        r = new
        if done:
            break
    got = analyses.station_flow_pagerank(spark, folder).toPandas()
    assert got.pagerank.sum() == pytest.approx(1.0, abs=1e-9)
    want = dict(zip(nodes, r))
    for sid, pr in zip(got.station_id, got.pagerank):
        assert pr == pytest.approx(want[sid], abs=1e-9)
    assert len(got) == n


def haversine_m(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))


def boardable_stops(folder):
    s = pd.read_parquet(f"{folder}/stop_history.parquet")
    s = s[s.gtfs_snapshot_date == s.gtfs_snapshot_date.max()]
    s = s[s.stop_lat.notna() & s.stop_lon.notna() & (s.location_type.isna() | s.location_type.isin([0, 1]))]
    s = s.sort_values(["stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station"],
                      na_position="first")
    return s.drop_duplicates("stop_id")


def test_station_nearest_stop_brute_force(spark, folder):
    stops = boardable_stops(folder)
    stations = analyses.station_dimension_latest(spark, folder).where("lat IS NOT NULL AND lng IS NOT NULL").toPandas()
    want = []
    for sid, lat, lng in zip(stations.station_id, stations.lat, stations.lng):
        best = min(((haversine_m(lat, lng, a, b), t) for t, a, b in zip(stops.stop_id, stops.stop_lat, stops.stop_lon)),
                   default=(None, None))
        want.append((sid, best[1], best[0], None if best[0] is None else best[0] <= 400))
    got = analyses.station_nearest_stop(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=["station_id", "stop_id", "distance_m", "within_400m"]))


def test_trips_near_transit_share_brute_force(spark, folder, trips):
    stops = boardable_stops(folder)
    pts = list(zip(stops.stop_lat, stops.stop_lon))
    d = distinct(trips)
    d = d[d.start_lat.notna() & d.start_lng.notna()]
    near_cache = {}
    counts = defaultdict(lambda: [0, 0])
    for m, lat, lng in zip(d.yyyymm, d.start_lat, d.start_lng):
        key = (lat, lng)
        if key not in near_cache:
            near_cache[key] = any(haversine_m(lat, lng, a, b) <= 250 for a, b in pts)
        counts[m][0] += 1
        counts[m][1] += near_cache[key]
    want = pd.DataFrame([(m, t, n, n / t) for m, (t, n) in counts.items()],
                        columns=["yyyymm", "trips", "near_trips", "share"])
    assert_same_rows(analyses.trips_near_transit_share(spark, folder).toPandas(), want)


def test_approx_distinct_within_bounds(spark, folder, trips):
    got = analyses.approx_distinct_stations_month(spark, folder).toPandas().set_index("yyyymm")
    for col, est in (("start_station_id", "stations_estimate"), ("ride_id", "rides_estimate")):
        exact = trips.groupby("yyyymm")[col].nunique()
        errs = [abs(got.loc[m, est] - exact[m]) / max(exact[m], 1) for m in exact.index]
        assert max(errs) <= 0.15 and np.mean([e <= 0.05 for e in errs]) >= 0.95
        assert all(got.loc[m, est] == 0 for m in exact.index if exact[m] == 0)


def test_approx_quantiles_rank_error(spark, folder):
    rows = analyses.trip_duration_stats(spark, folder).toPandas()
    got = analyses.approx_duration_quantiles(spark, folder).toPandas()
    assert_same_rows(got[["yyyymm", "rider_class", "trips"]], rows[["yyyymm", "rider_class", "trips"]])
    from velolake.operators.trips import valid_durations

    durations = valid_durations(spark.read.parquet(f"{folder}/bike_trips.parquet")).toPandas()
    for r in got.itertuples():
        vals = np.sort(durations[(durations.yyyymm == r.yyyymm) & (durations.rider_class.isna() if r.rider_class is None
                                 else durations.rider_class == r.rider_class)].duration.to_numpy())
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            target = math.ceil(q * len(vals))
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert v in vals and (lo - 0.01 * len(vals) - 1e-9 <= target <= hi + 0.01 * len(vals) + 1e-9)


def test_sample_is_reproducible_and_sized(spark, folder, trips):
    a = analyses.trip_sample_by_month(spark, folder).toPandas()
    b = analyses.trip_sample_by_month(spark, folder).toPandas()
    assert_same_rows(a, b)
    pop = distinct(trips)
    assert len(a.astype(object).where(pd.notna(a), None).drop_duplicates()) == len(a)
    sizes = Counter(a.yyyymm)
    for m, n in Counter(pop.yyyymm).items():
        assert abs(sizes.get(m, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_heavy_hitters_bounds(spark, folder, trips):
    got = analyses.heavy_hitter_od_pairs(spark, folder).toPandas()
    d = distinct(trips)
    d = d[d.start_station_id.notna() & d.end_station_id.notna()]
    c = d.groupby(["yyyymm", "start_station_id", "end_station_id"]).size()
    n = d.groupby("yyyymm").size()
    reported = {(r.yyyymm, r.start_station_id, r.end_station_id): r.trips_estimate for r in got.itertuples()}
    for key, cnt in c.items():
        if cnt >= 0.01 * n[key[0]]:
            assert key in reported
        if cnt < 0.009 * n[key[0]]:
            assert key not in reported
        if key in reported:
            assert abs(reported[key] - cnt) <= 0.001 * n[key[0]]


def test_replace_months(spark, folder):
    got = deliveries.trips_replace_partitions(spark, folder).toPandas()
    new = landing.backfill_rows(spark, folder).toPandas()
    old = pd.read_parquet(f"{folder}/bike_trips.parquet")
    keep = old[~old.yyyymm.isin(set(new.yyyymm))]
    assert_same_rows(got, pd.concat([keep, new[keep.columns]]))


def test_upsert_by_ride_id(spark, folder):
    got = deliveries.trips_upsert_by_ride_id(spark, folder).toPandas()
    src = landing.backfill_rows(spark, folder).toPandas()
    tgt = pd.read_parquet(f"{folder}/bike_trips.parquet")
    ids_src = set(src.ride_id.dropna())
    ids_tgt = set(tgt.ride_id.dropna())
    assert got.ride_id.dropna().is_unique
    assert set(got.ride_id.dropna()) == ids_src | ids_tgt
    assert got.ride_id.isna().sum() == src.ride_id.isna().sum() + tgt.ride_id.isna().sum()
    chosen = got.set_index("ride_id")
    for rid, grp in src.dropna(subset=["ride_id"]).groupby("ride_id"):
        best = grp.sort_values(["yyyymm", "end_time", "start_station_id"], na_position="first").iloc[-1]
        assert chosen.loc[rid, "yyyymm"] == best.yyyymm and chosen.loc[rid, "start_station_id"] == best.start_station_id


def test_stop_hierarchy_roots(spark, folder):
    s = pd.read_parquet(f"{folder}/stop_history.parquet")
    s = s.sort_values(["gtfs_snapshot_date", "stop_id", "stop_name", "stop_lat", "stop_lon", "location_type",
                       "parent_station"], na_position="first").drop_duplicates(["gtfs_snapshot_date", "stop_id"])
    want = []
    for day, g in s.groupby("gtfs_snapshot_date"):
        parent = dict(zip(g.stop_id, g.parent_station))
        for sid in g.stop_id:
            path, cur = [sid], sid
            while True:
                p = parent[cur]
                if p is None or (isinstance(p, float) and math.isnan(p)):
                    want.append((day, sid, cur, len(path) - 1, False, False))
                    break
                if p not in parent:
                    want.append((day, sid, cur, len(path) - 1, True, False))
                    break
                if p in path:
                    root = min(path[path.index(p):])
                    want.append((day, sid, root, path.index(root), False, True))
                    break
                path.append(p)
                cur = p
    got = analyses.stop_hierarchy_roots(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=list(got.columns)))


def test_rider_class_model_beats_majority(spark, folder):
    from velolake.operators.models import rider_class_holdout_accuracy

    r = rider_class_holdout_accuracy(spark.read.parquet(f"{folder}/bike_trips.parquet")).first()
    assert r.held_out > 0 and r.accuracy >= r.majority_baseline


def test_rider_class_imputation_covers_unlabelled(spark, folder, trips):
    got = analyses.rider_class_imputation(spark, folder).toPandas()
    words = trips.member_type.str.strip().str.lower()
    unlabelled = distinct(trips[~words.isin(["member", "subscriber", "casual", "customer"])])
    assert len(got) == len(unlabelled)
    assert set(got.predicted_class.dropna()) <= {"member", "casual"}
    assert ((got.confidence >= 0.5) & (got.confidence <= 1.0 + 1e-12)).all()


def test_demand_forecast_weighted_average(spark, folder, trips):
    got = analyses.station_demand_forecast(spark, folder).toPandas().set_index("station_id")
    d = distinct(trips)
    d = d[d.start_station_id.notna()]
    counts = d.groupby(["start_station_id", "yyyymm"]).size()
    last = d.yyyymm.max()
    months = pd.period_range(pd.Period(last, "M") - 2, pd.Period(last, "M"), freq="M").strftime("%Y%m")
    ratio = got.seasonal_ratio.iloc[0]
    for sid in got.index:
        series = [counts.get((sid, m), 0) for m in months]
        wma = (3 * series[2] + 2 * series[1] + 1 * series[0]) / 6
        assert got.loc[sid, "forecast_departures"] == pytest.approx(wma * ratio)


def test_station_clusters_shape(spark, folder):
    got = analyses.station_coordinate_clusters(spark, folder).toPandas()
    assert got.station_id.is_unique
    assert ((got.cluster_points >= 1) & (got.cluster_points <= got.points)).all()
    assert got.shift_m.notna().all()
