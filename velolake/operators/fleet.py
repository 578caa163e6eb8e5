"""Where the bikes are: bikes in use at once, stations short of bikes or docks, and bikes moved by truck."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.operators.trips import distinct_trips, duration_seconds, station_daily_flow
from velolake.plans.specs import TRIP_COLUMNS


def bikes_in_use_peak(trips: DataFrame) -> DataFrame:
    """Per day with a departure: the most trips under way at one moment, and the first such moment.

    Departures and returns are added up per moment, and then per hour, so that every hour starts
    from the bikes out before it and is followed through in a task of its own.
    """
    valid = distinct_trips(trips).where(F.col("end_time") > F.col("start_time"))

    def event(moment, delta: int, starts: int):
        return F.struct(moment.alias("moment"), F.lit(delta).alias("delta"), F.lit(starts).alias("starts"))

    midnight = F.to_date("start_time").cast("timestamp_ntz")  # the day's first moment counts even if nothing happens then
    events = valid.select(F.inline(F.array(event(F.col("start_time"), 1, 1), event(F.col("end_time"), -1, 0), event(midnight, 0, 0))))
    moments = events.groupBy("moment").agg(F.sum("delta").alias("delta"), F.sum("starts").alias("starts")).select(
        "*", F.to_date("moment").alias("ride_date"), F.hour("moment").alias("hour"))
    # One row per hour of the calendar: few enough for one task.
    before = Window.orderBy("ride_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("ride_date", "hour").agg(F.sum("delta").alias("total")).select(
        "ride_date", "hour", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    inside = Window.partitionBy("ride_date", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    out = moments.withColumn("moved", F.sum("delta").over(inside)).join(hours, ["ride_date", "hour"])
    next_day = F.date_add("ride_date", 1).cast("timestamp_ntz")
    peak = F.max(F.struct((F.col("carried") + F.col("moved")).alias("bikes"), (next_day - F.col("moment")).alias("left"))).alias("peak")
    days = out.groupBy("ride_date").agg(peak, F.sum("starts").alias("starts")).where("starts > 0")
    return days.select("ride_date", F.col("peak.bikes").alias("peak_bikes"), (next_day - F.col("peak.left")).alias("peak_at"))


def dock_periods(docks: DataFrame) -> DataFrame:
    """Capacity of each station from ``valid_from`` until before ``valid_to`` (NULL for the last).

    Rows without a capacity, or with a negative one, are ignored; of several for one day the
    greatest counts.
    """
    daily = docks.where(F.col("capacity") >= 0).groupBy("station_id", "valid_from").agg(F.max("capacity").alias("capacity"))
    return daily.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from")))


def with_capacity(days: DataFrame, docks: DataFrame) -> DataFrame:
    """Rows with ``station_id`` and ``flow_date``, and the station's ``capacity`` on that day."""
    periods = dock_periods(docks)
    valid = (days["station_id"] == periods["station_id"]) & (F.col("flow_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("flow_date") < F.col("valid_to")))
    return days.join(periods, valid, "left").select(*[days[c] for c in days.columns], "capacity")


def _balance(days: pd.DataFrame) -> pd.DataFrame:
    """One station's need per day; its rows are at most as many as there are days."""
    days = days.sort_values("flow_date")
    stock, needs = None, []
    for net, capacity in zip(days["net"], days["capacity"]):
        if pd.isna(capacity):
            needs.append(None)
            continue
        closing = (int(capacity) // 2 if stock is None else stock) + net
        stock = min(max(closing, 0), int(capacity))
        needs.append(stock - closing)
    return days.assign(need=pd.array(needs, "Int64"))


def station_rebalancing_need(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Per station and day: the bikes to add (or, negative, to remove) at the day's end.

    A station opens half full on its first day with a capacity. What it holds at a day's end is
    brought back between nothing and that day's capacity, and carried to its next day.
    """
    days = with_capacity(station_daily_flow(trips).select("station_id", "flow_date", "net"), docks)
    return days.groupBy("station_id").applyInPandas(
        _balance, "station_id string, flow_date date, net bigint, capacity int, need bigint")


def station_service_level(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Per station and month: the counted days, and the seconds without a bike and without a free dock.

    A station is followed from its first to its last day with trips and a known capacity, quiet days
    between them included. Stock is brought back into bounds at each day's end, as
    :func:`station_rebalancing_need` plans it. Days without any dock are not counted.
    """
    needs = station_rebalancing_need(trips, docks).where(F.col("capacity").isNotNull())
    by_day = Window.partitionBy("station_id").orderBy("flow_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    opening = F.floor(F.first("capacity").over(by_day) / 2) + F.coalesce(F.sum(F.col("net") + F.col("need")).over(earlier), F.lit(0))
    until = F.coalesce(F.date_sub(F.lead("flow_date").over(by_day), 1), F.col("flow_date"))
    spans = needs.select("station_id", "flow_date", "net", "need", opening.alias("opening"), until.alias("until"))
    days = spans.select("*", F.explode(F.sequence("flow_date", "until")).alias("day"))
    stock = F.col("opening") + F.when(F.col("day") > F.col("flow_date"), F.col("net") + F.col("need")).otherwise(0)
    opened = with_capacity(days.select("station_id", F.col("day").alias("flow_date"), stock.alias("change")), docks)

    # Every day begins with its stock as one change; its trips follow.
    def move(end: str, change: int):
        return F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_time").alias("moment"), F.lit(change).cast("long").alias("change"))

    moves = distinct_trips(trips).select(F.inline(F.array(move("start", -1), move("end", 1)))).where(
        F.col("station_id").isNotNull() & F.col("moment").isNotNull())
    begun = opened.select("station_id", F.col("flow_date").cast("timestamp_ntz").alias("moment"), "change", "capacity")
    changes = begun.unionByName(moves, allowMissingColumns=True).groupBy("station_id", "moment").agg(
        F.sum("change").alias("change"), F.max("capacity").alias("capacity")).withColumn("day", F.to_date("moment"))
    inside = Window.partitionBy("station_id", "day").orderBy("moment")
    end = F.coalesce(F.lead("moment").over(inside), F.date_add("day", 1).cast("timestamp_ntz"))
    levels = changes.select("station_id", "day", F.sum("change").over(inside).alias("stock"), F.first("capacity").over(inside).alias("capacity"),
                            duration_seconds(F.col("moment"), end).alias("seconds"), (F.row_number().over(inside) == 1).alias("begins"))

    def seconds(where):
        return F.sum(F.when(where, F.col("seconds")).otherwise(0.0))

    return levels.where(F.col("capacity") > 0).groupBy("station_id", F.date_format("day", "yyyyMM").alias("yyyymm")).agg(
        F.count_if("begins").alias("days"), seconds(F.col("stock") <= 0).alias("empty_seconds"),
        seconds(F.col("stock") >= F.col("capacity")).alias("full_seconds"))


def bike_relocations(rides: DataFrame) -> DataFrame:
    """Rides that start elsewhere than their bike's previous ride ended.

    ``rides`` has ``folder``, ``bike_id`` and the trip columns. Equal rows count once. Bikes of
    different folders are different bikes, and a bike's rides are put in order of time.
    """
    known = rides.where(F.col("bike_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "folder", "bike_id", *TRIP_COLUMNS).distinct()
    order = [F.asc_nulls_last(c) for c in ("start_time", "end_time", "start_station_id", "end_station_id")]
    by_bike = Window.partitionBy("folder", "bike_id").orderBy(*order)
    linked = known.select("*", F.lag("end_station_id").over(by_bike).alias("from_station_id"), F.lag("end_time").over(by_bike).alias("left_after"))
    return linked.where(F.col("from_station_id") != F.col("start_station_id")).select(
        "folder", "bike_id", "from_station_id", F.col("start_station_id").alias("to_station_id"), "left_after",
        F.col("start_time").alias("found_at"))
