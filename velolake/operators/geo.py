"""Distance joins between bike stations or trips and transit stops, without pairing all.

Points are bucketed on a latitude/longitude grid. A *within-radius* test explodes each
stop into the few cells its radius box touches, so a trip point meets only nearby stops.
A *nearest* search runs level by level on grids that double in size: at each level a
station looks at the 3x3 cells around it and is settled once its best candidate is closer
than any point outside those cells can be; unsettled stations move to the next level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.functions.geo import EARTH_RADIUS_M, haversine
from velolake.session import checked_broadcast, cut_lineage

# Finest grid of the nearest search, in degrees (about 550 m of latitude).
BASE_CELL_DEG = 0.005
METERS_PER_DEG_LAT = EARTH_RADIUS_M * math.pi / 180.0


def _columns(deg: float) -> int:
    """Grid columns of equal width, at least ``deg`` each, so that none is cut off at the 180th meridian."""
    return max(1, math.floor(360.0 / deg))


def _cell(lat: Column, lng: Column, deg: float) -> tuple[Column, Column]:
    ncols = _columns(deg)
    y = F.floor((lat + 90.0) / deg).cast("long")
    x = F.pmod(F.floor((lng + 180.0) / (360.0 / ncols)).cast("long"), F.lit(ncols))
    return y, x


def _settled_radius(lat: Column, deg: float) -> Column:
    """Distance below which every point lies inside the 3x3 cells around ``lat``'s cell."""
    if deg >= 120.0:
        return F.lit(float("inf"))
    lat_bound = deg * METERS_PER_DEG_LAT
    s = math.sin(math.radians(min(deg, 90.0)))
    lng_bound = F.lit(EARTH_RADIUS_M) * F.asin(F.cos(F.radians(lat)) * F.lit(s))
    return F.least(F.lit(lat_bound), lng_bound)


def nearest_points(points: DataFrame, targets: DataFrame, base_deg: float = BASE_CELL_DEG) -> DataFrame:
    """For each point (``pid, lat, lng``) the nearest target (``tid, tlat, tlng``).

    Returns ``pid, tid, distance_m``; ties go to the smallest ``tid``. Points get NULLs
    when there are no targets.
    """
    targets = cut_lineage(targets)
    if targets.isEmpty():
        return points.select("pid", F.lit(None).cast("string").alias("tid"), F.lit(None).cast("double").alias("distance_m"))
    pending = points.select("pid", "lat", "lng")
    found = []
    deg = base_deg
    while True:
        ty, tx = _cell(F.col("tlat"), F.col("tlng"), deg)
        cells = targets.select("tid", "tlat", "tlng", ty.alias("cy"), tx.alias("cx"))
        ncols = _columns(deg)
        py, px = _cell(F.col("lat"), F.col("lng"), deg)
        offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                            for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
        around = pending.select("pid", "lat", "lng", py.alias("py"), px.alias("px"), F.explode(offsets).alias("o")).select(
            "pid", "lat", "lng", (F.col("py") + F.col("o.dy")).alias("cy"),
            F.pmod(F.col("px") + F.col("o.dx"), F.lit(ncols)).alias("cx"),
        ).distinct()
        cand = around.join(cells, ["cy", "cx"])
        dist = haversine(F.col("lat"), F.col("lng"), F.col("tlat"), F.col("tlng"), EARTH_RADIUS_M)
        best = cand.groupBy("pid", "lat").agg(F.min(F.struct(dist.alias("d"), F.col("tid").alias("tid"))).alias("b"))
        best = cut_lineage(best.select("pid", "lat", "b.d", "b.tid"))
        settled = best.where(F.col("d") <= _settled_radius(F.col("lat"), deg))
        found.append(settled.select("pid", "tid", F.col("d").alias("distance_m")))
        pending = cut_lineage(pending.join(settled.select("pid"), "pid", "left_anti"))
        if pending.isEmpty() or deg >= 120.0:
            break
        deg *= 2
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def radius_cells(targets: DataFrame, radius_m: float, deg: float) -> DataFrame:
    """Each target (``tid, tlat, tlng``) once per grid cell its radius box touches."""
    dlat = radius_m / METERS_PER_DEG_LAT
    lat, lng = F.col("tlat"), F.col("tlng")
    cos_edge = F.greatest(F.cos(F.radians(F.least(F.abs(lat) + dlat, F.lit(89.999)))), F.lit(1e-6))
    dlng = F.least(F.lit(dlat) / cos_edge, F.lit(180.0))
    ncols = _columns(deg)
    y0 = F.floor((lat - dlat + 90.0) / deg).cast("long")
    y1 = F.floor((lat + dlat + 90.0) / deg).cast("long")
    x0 = F.floor((lng - dlng + 180.0) / (360.0 / ncols)).cast("long")
    x1 = F.floor((lng + dlng + 180.0) / (360.0 / ncols)).cast("long")
    nx = F.least(x1 - x0, F.lit(ncols - 1))
    rows = targets.select("tid", "tlat", "tlng", F.explode(F.sequence(y0, y1)).alias("cy"), x0.alias("x0"), nx.alias("nx"))
    cols = rows.select("tid", "tlat", "tlng", "cy", "x0", F.explode(F.sequence(F.lit(0).cast("long"), F.col("nx"))).alias("k"))
    return cols.select("tid", "tlat", "tlng", "cy", F.pmod(F.col("x0") + F.col("k"), F.lit(ncols)).alias("cx"))


def points_within(points: DataFrame, targets: DataFrame, radius_m: float) -> DataFrame:
    """Points (``lat, lng``) that have some target within ``radius_m``; distinct points."""
    deg = max(radius_m / METERS_PER_DEG_LAT, 1e-4) * 2
    cells = checked_broadcast(cut_lineage(radius_cells(targets, radius_m, deg)))
    py, px = _cell(F.col("lat"), F.col("lng"), deg)
    pts = points.select("lat", "lng").distinct().select("lat", "lng", py.alias("cy"), px.alias("cx"))
    near = pts.join(cells, ["cy", "cx"]).where(
        haversine(F.col("lat"), F.col("lng"), F.col("tlat"), F.col("tlng"), EARTH_RADIUS_M) <= radius_m
    )
    return near.select("lat", "lng").distinct()
