"""Analyses of the conformed trip table.

Most analyses read the *distinct* rows of the table, because earlier weekly runs
appended some months two or three times; ``distinct`` treats NULLs as equal, which is
what a repeated load looks like. Every aggregate here is algebraic (count, sum, min,
max), so Spark combines map-side before the shuffle and a hot station (one id starts
about a tenth of all trips) costs no more than a cold one.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.geo import EARTH_RADIUS_KM, EARTH_RADIUS_M, haversine
from velolake.functions.months import month_of
from velolake.functions.text import rider_class
from velolake.operators.quantiles import exact_median
from velolake.plans.specs import TRIP_COLUMNS, TRIPS
from velolake.session import join_null_safe, small_lookup

SECONDS_PER_DAY = 86_400


def distinct_trips(trips: DataFrame) -> DataFrame:
    """The distinct rows of the trip table over its 14 columns (NULLs equal)."""
    return trips.select(*TRIP_COLUMNS).distinct()


def duration_seconds(start: Column, end: Column) -> Column:
    """Wall-clock seconds between two zone-less timestamps, fractions kept."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def with_rider_class(trips: DataFrame) -> DataFrame:
    """Every row with one ``rider_class`` over the two rider vocabularies."""
    return trips.withColumn("rider_class", rider_class(F.col("member_type")))


def monthly_ride_counts(trips: DataFrame) -> DataFrame:
    """Distinct rides per month and rider class (NULL class a group)."""
    return (
        with_rider_class(distinct_trips(trips))
        .groupBy("yyyymm", "rider_class")
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def daily_ride_counts(trips: DataFrame) -> DataFrame:
    """Distinct rides and riding hours per calendar day of start."""
    d = distinct_trips(trips).where(F.col("start_time").isNotNull())
    secs = duration_seconds(F.col("start_time"), F.col("end_time"))
    valid = F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    return d.groupBy(F.to_date("start_time").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum(F.when(valid, secs / 3600.0)), F.lit(0.0)).alias("ride_hours"),
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Distinct rides per rider class, ISO weekday (1 Monday) and hour of start."""
    d = with_rider_class(distinct_trips(trips)).where(F.col("start_time").isNotNull())
    return d.groupBy(
        "rider_class",
        (F.weekday("start_time") + 1).cast("int").alias("weekday"),
        F.hour("start_time").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("rides"))


def station_daily_flow(trips: DataFrame) -> DataFrame:
    """Departures (by start day) and arrivals (by end day) per station, with net flow."""
    d = distinct_trips(trips)
    events = d.select(
        F.explode(
            F.array(
                F.when(F.col("start_station_id").isNotNull() & F.col("start_time").isNotNull(),
                       F.struct(F.col("start_station_id").alias("station_id"),
                                F.to_date("start_time").alias("flow_date"), F.lit(1).alias("dep"), F.lit(0).alias("arr"))),
                F.when(F.col("end_station_id").isNotNull() & F.col("end_time").isNotNull(),
                       F.struct(F.col("end_station_id").alias("station_id"),
                                F.to_date("end_time").alias("flow_date"), F.lit(0).alias("dep"), F.lit(1).alias("arr"))),
            )
        ).alias("e")
    ).where(F.col("e").isNotNull())
    agg = events.groupBy("e.station_id", "e.flow_date").agg(
        F.sum("e.dep").cast("bigint").alias("departures"), F.sum("e.arr").cast("bigint").alias("arrivals")
    )
    return agg.select("station_id", "flow_date", "departures", "arrivals",
                      (F.col("arrivals") - F.col("departures")).alias("net"))


def od_pair_counts(trips: DataFrame) -> DataFrame:
    """Distinct trips per month and station pair with the exact median duration in minutes."""
    keys = ["yyyymm", "start_station_id", "end_station_id"]
    d = distinct_trips(trips).where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))
    minutes = duration_seconds(F.col("start_time"), F.col("end_time")) / 60.0
    # Group sizes before de-duplication bound those after it, without the distinct shuffle.
    raw = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    medians = exact_median(d, keys, minutes, size_bound=raw)
    return counts.join(medians, keys, "left").select(*keys, "trips", F.col("median").alias("median_minutes"))


def top_stations_per_month(trips: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` start stations of every month by departures, ties to the smaller id."""
    deps = (
        distinct_trips(trips)
        .where(F.col("start_station_id").isNotNull())
        .groupBy("yyyymm", F.col("start_station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    w = Window.partitionBy("yyyymm").orderBy(F.desc("departures"), F.asc("station_id"))
    return (
        deps.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("yyyymm", "rank", "station_id", "departures")
    )


def valid_durations(trips: DataFrame) -> DataFrame:
    """Distinct rows with both times set and end not before start, with ``duration``."""
    d = distinct_trips(trips).where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    )
    return with_rider_class(d).withColumn("duration", duration_seconds(F.col("start_time"), F.col("end_time")))


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Count, mean, extremes and exact median of durations per month and rider class."""
    keys = ["yyyymm", "rider_class"]
    d = valid_durations(trips)
    stats = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration").alias("mean_seconds"),
        F.min("duration").alias("min_seconds"),
        F.max("duration").alias("max_seconds"),
    )
    # Month by rider class (three classes) is a small key domain; group sizes before
    # de-duplication bound those after it.
    raw = with_rider_class(trips)
    med = exact_median(d, keys, F.col("duration"), bounded_groups=True, size_bound=raw)
    return join_null_safe(stats, med, keys, "left").select(
        *keys, "trips", "mean_seconds", "min_seconds", "max_seconds", F.col("median").alias("median_seconds")
    )


def rideable_type_share(trips: DataFrame) -> DataFrame:
    """Rides per month and bike type with their share of the month's typed rides."""
    d = distinct_trips(trips).where(F.col("rideable_type").isNotNull())
    counts = d.groupBy("yyyymm", "rideable_type").agg(F.count(F.lit(1)).alias("rides"))
    month_total = F.sum("rides").over(Window.partitionBy("yyyymm"))
    return counts.withColumn("share", F.col("rides") / month_total)


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Trips and round trips (same start and end station) per month and rider class."""
    d = with_rider_class(distinct_trips(trips)).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    agg = d.groupBy("yyyymm", "rider_class").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("start_station_id") == F.col("end_station_id"), 1)).alias("round_trips"),
    )
    return agg.withColumn("share", F.col("round_trips") / F.col("trips"))


def trip_distance_stats(trips: DataFrame) -> DataFrame:
    """Haversine distance statistics per month and bike type over fully located trips."""
    coords = ["start_lat", "start_lng", "end_lat", "end_lng"]
    d = distinct_trips(trips).where(" AND ".join(f"{c} IS NOT NULL" for c in coords))
    km = haversine(F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng"), EARTH_RADIUS_KM)
    d = d.withColumn("km", km)
    return d.groupBy("yyyymm", "rideable_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
        F.count(F.when(F.col("km") == 0.0, 1)).alias("zero_distance"),
    )


def copies_per_row(trips: DataFrame) -> DataFrame:
    """Each distinct row with ``copies``, its number of identical rows."""
    return trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_load_audit(trips: DataFrame) -> DataFrame:
    """Rows, distinct rows and the most copies of one row, per month."""
    return copies_per_row(trips).groupBy("yyyymm").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").alias("max_copies"),
    )


def trips_one_per_ride_id(trips: DataFrame) -> DataFrame:
    """One row per ride id: greatest month, latest end (NULL last), latest start, smallest start station.

    Remaining ties are broken by the other returned columns, so the choice is stable.
    """
    cols = ["ride_id", "rideable_type", "start_time", "end_time", "start_station_id", "end_station_id",
            "member_type", "yyyymm"]
    d = trips.where(F.col("ride_id").isNotNull()).select(*cols).distinct()
    w = Window.partitionBy("ride_id").orderBy(
        F.desc("yyyymm"), F.desc_nulls_last("end_time"), F.desc_nulls_last("start_time"), F.asc_nulls_last("start_station_id"),
        F.asc_nulls_last("end_station_id"), F.asc_nulls_last("rideable_type"), F.asc_nulls_last("member_type"),
    )
    return d.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*cols)


def ride_id_conflicts(trips: DataFrame) -> DataFrame:
    """Ride ids whose distinct rows differ, with the number of versions and months."""
    d = distinct_trips(trips).where(F.col("ride_id").isNotNull())
    return (
        d.groupBy("ride_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("yyyymm").alias("months"))
        .where(F.col("versions") > 1)
    )


def _bad_lat(c: Column) -> Column:
    return c.isNotNull() & ((c < -90) | (c > 90))


def _bad_lng(c: Column) -> Column:
    return c.isNotNull() & ((c < -180) | (c > 180))


def _null_island(lat: Column, lng: Column) -> Column:
    return (lat == 0) & (lng == 0)


def trip_issues() -> dict[str, Column]:
    """Checks that the load itself does not make: a condition per issue, never NULL."""
    s, e = F.col("start_time"), F.col("end_time")
    coords_bad = (
        _bad_lat(F.col("start_lat")) | _bad_lat(F.col("end_lat"))
        | _bad_lng(F.col("start_lng")) | _bad_lng(F.col("end_lng"))
        | F.coalesce(_null_island(F.col("start_lat"), F.col("start_lng")), F.lit(False))
        | F.coalesce(_null_island(F.col("end_lat"), F.col("end_lng")), F.lit(False))
    )
    return {
        "end_before_start": s.isNotNull() & e.isNotNull() & (e < s),
        "over_24h": s.isNotNull() & e.isNotNull() & (duration_seconds(s, e) > SECONDS_PER_DAY),
        "missing_end": e.isNull(),
        "missing_end_station": F.col("end_station_id").isNull(),
        "outside_month": s.isNotNull() & (month_of(s) != F.col("yyyymm")),
        "bad_coordinate": F.coalesce(coords_bad, F.lit(False)),
    }


def implausible_trips(trips: DataFrame) -> DataFrame:
    """Rows per month and issue; a row counts under every issue it has (repeats counted)."""
    checks = trip_issues()
    # Count every issue per month in one aggregation, then unpivot the small result.
    agg = trips.groupBy("yyyymm").agg(*[F.count(F.when(c, 1)).alias(n) for n, c in checks.items()])
    long = agg.unpivot("yyyymm", list(checks), "issue", "rows")
    return long.where(F.col("rows") > 0)


def null_profile(trips: DataFrame) -> DataFrame:
    """Rows and NULLs per month and column (empty text is not NULL)."""
    cols = TRIPS.names
    agg = trips.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]
    )
    return agg.unpivot(["yyyymm", "rows"], cols, "column_name", "nulls").select("yyyymm", "column_name", "rows", "nulls")


def rider_class_harmonize(trips: DataFrame) -> DataFrame:
    """Every row of the trip table with its rider class."""
    return with_rider_class(trips.select(*TRIP_COLUMNS))


def station_mentions(trips: DataFrame) -> DataFrame:
    """(station_id, station_name, lat, lng, yyyymm) for both ends of every distinct row."""
    d = distinct_trips(trips)
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name"),
                 F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("station_name"),
                 F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng")),
    )
    m = d.select("yyyymm", F.explode(ends).alias("m")).select("m.*", "yyyymm")
    return m.where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())


def _monthly_names(mentions: DataFrame) -> DataFrame:
    """Per station and month, the most frequent name (ties to the smallest name)."""
    counts = mentions.groupBy("station_id", "yyyymm", "station_name").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("station_id", "yyyymm").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("station_name").alias("name"))).alias("b")
    )
    return best.select("station_id", "yyyymm", F.col("b.name").alias("station_name"))


def station_name_periods(mentions: DataFrame) -> DataFrame:
    """Maximal runs of months in which a station carried one (most frequent) name."""
    monthly = _monthly_names(mentions)
    w = Window.partitionBy("station_id").orderBy("yyyymm")
    changed = F.coalesce(F.lag("station_name").over(w) != F.col("station_name"), F.lit(True))
    runs = monthly.withColumn("run", F.sum(changed.cast("int")).over(w))
    periods = runs.groupBy("station_id", "run").agg(
        F.first("station_name").alias("station_name"),
        F.min("yyyymm").alias("valid_from"),
        F.max("yyyymm").alias("valid_to"),
    )
    last = F.max("valid_to").over(Window.partitionBy("station_id"))
    return periods.select("station_id", "station_name", "valid_from", "valid_to",
                          (F.col("valid_to") == last).alias("is_current"))


def station_name_history(trips: DataFrame) -> DataFrame:
    """Name periods of every station id, from both ends of the distinct trips."""
    return station_name_periods(station_mentions(trips))


def station_dimension_latest(trips: DataFrame) -> DataFrame:
    """One row per station: current name, usual position, first and last month, volume."""
    mentions = station_mentions(trips)
    current = station_name_periods(mentions).where("is_current").select("station_id", "station_name")
    pairs = (
        mentions.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .groupBy("station_id", "lat", "lng")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("station_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), "lat", "lng")).alias("p"))
        .select("station_id", F.col("p.lat").alias("lat"), F.col("p.lng").alias("lng"))
    )
    span = mentions.groupBy("station_id").agg(F.min("yyyymm").alias("first_month"), F.max("yyyymm").alias("last_month"))
    d = distinct_trips(trips)
    deps = d.where(F.col("start_station_id").isNotNull()).groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("departures"))
    arrs = d.where(F.col("end_station_id").isNotNull()).groupBy(F.col("end_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    out = (
        span.join(current, "station_id", "left")
        .join(pairs, "station_id", "left")
        .join(deps, "station_id", "left")
        .join(arrs, "station_id", "left")
    )
    return out.select(
        "station_id", "station_name", "lat", "lng", "first_month", "last_month",
        F.coalesce("departures", F.lit(0)).alias("departures"), F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
    )


def trips_for_analysis(trips: DataFrame) -> DataFrame:
    """Every distinct trip once, with what analyses need beside its times and stations.

    Adds the rider class, duration, distance and issues (see :func:`trip_issues`), and gives each
    station the name that it carried in the trip's month. What cannot be told is NULL.
    """
    periods = small_lookup(station_name_history(trips).select("station_id", "station_name", "valid_from", "valid_to"))
    points = [F.col(c) for c in ("start_lat", "start_lng", "end_lat", "end_lng")]
    located = F.when(reduce(and_, [p.isNotNull() for p in points]), haversine(*points, EARTH_RADIUS_M))
    issues = F.array_compact(F.array(*[F.when(check, F.lit(name)) for name, check in sorted(trip_issues().items())]))
    out = with_rider_class(distinct_trips(trips)).withColumns({
        "duration_seconds": duration_seconds(F.col("start_time"), F.col("end_time")), "distance_m": located, "issues": issues,
    }).drop("start_station_name", "end_station_name")
    for end in ("start", "end"):
        # Periods of one station do not overlap, so a trip meets at most one.
        named = periods.select(F.col("station_id").alias("named_id"), F.col("station_name").alias(f"{end}_station_name"), "valid_from", "valid_to")
        covers = (F.col(f"{end}_station_id") == F.col("named_id")) & F.col("yyyymm").between(F.col("valid_from"), F.col("valid_to"))
        out = out.join(named, covers, "left").drop("named_id", "valid_from", "valid_to")
    return out.select(
        "ride_id", "yyyymm", "start_time", "end_time", "rideable_type", "rider_class", "start_station_id", "start_station_name",
        "end_station_id", "end_station_name", "duration_seconds", "distance_m", "issues")
