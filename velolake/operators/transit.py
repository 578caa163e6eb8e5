"""Where the two feeds meet: bike stations and trips against transit stops, by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.operators.geo import nearest_points, points_within
from velolake.operators.stops import BOARDABLE_TYPES, DATE, STOP_ATTRS, one_per_id
from velolake.operators.trips import distinct_trips, station_dimension_latest

WALK_TO_STOP_M = 400.0
FIRST_LAST_MILE_M = 250.0


def current_boardable_stops(stops: DataFrame) -> DataFrame:
    """Stops of the newest snapshot with coordinates and a boardable (or unset) type.

    Returns ``tid, tlat, tlng`` (one row per stop id, the first by its attributes).
    """
    newest = stops.agg(F.max(DATE)).first()[0]
    rows = stops.where(
        (F.col(DATE) == F.lit(newest))
        & F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
        & (F.col("location_type").isNull() | F.col("location_type").isin(*BOARDABLE_TYPES))
    )
    first = one_per_id(rows, "stop_id", STOP_ATTRS)
    return first.select(F.col("stop_id").alias("tid"), F.col("stop_lat").alias("tlat"), F.col("stop_lon").alias("tlng"))


def station_nearest_stop(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Each located bike station's nearest current boardable stop, its distance and a 400 m flag."""
    stations = station_dimension_latest(trips).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    points = stations.select(F.col("station_id").alias("pid"), "lat", "lng")
    near = nearest_points(points, current_boardable_stops(stops))
    return points.join(near, "pid", "left").select(
        F.col("pid").alias("station_id"), F.col("tid").alias("stop_id"), "distance_m",
        (F.col("distance_m") <= WALK_TO_STOP_M).alias("within_400m"),
    )


def trips_near_transit_share(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Per month, trips starting within 250 m of a current boardable stop.

    Trips are first counted per month and start point (a combining aggregate, so a
    station whose coordinates carry a large share of all trips collapses map-side);
    only those counts meet the distance test and the join.
    """
    d = distinct_trips(trips).where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
    per_point = d.groupBy("yyyymm", F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")).agg(
        F.count(F.lit(1)).alias("n"))
    near = points_within(per_point, current_boardable_stops(stops), FIRST_LAST_MILE_M).select(
        "lat", "lng", F.lit(True).alias("near"))
    flagged = per_point.join(near, ["lat", "lng"], "left")
    agg = flagged.groupBy("yyyymm").agg(
        F.sum("n").alias("trips"), F.coalesce(F.sum(F.when(F.col("near"), F.col("n"))), F.lit(0)).alias("near_trips")
    )
    return agg.withColumn("share", F.col("near_trips") / F.col("trips"))
