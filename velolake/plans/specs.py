"""Column specifications of the three clean tables.

A feed is described by data: for each target column its type and the normalised header
names that may feed it, in priority order. One conform function runs all three specs.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Target:
    name: str
    type_name: str
    aliases: tuple[str, ...]


@dataclass(frozen=True)
class FeedSpec:
    name: str
    targets: tuple[Target, ...]
    # Every target must be bound to a header column, or the load fails.
    all_required: bool
    # The feed member that holds the records, by its lower-cased path; none for trips.
    member: str = ""

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.targets]


# The 13 data columns of the trip table, in table order, with their type and the
# normalised header names that may feed them, in priority order (first present wins).
# The trip table adds `yyyymm`, the month in the archive's name.
TRIP_ALIASES = [
    ("ride_id", "string", ("ride_id", "trip_id")),
    ("rideable_type", "string", ("rideable_type", "bike_type")),
    ("start_time", "timestamp_ntz", ("started_at", "start_time", "starttime")),
    ("end_time", "timestamp_ntz", ("ended_at", "end_time", "stoptime", "stop_time")),
    ("start_station_id", "string",
     ("start_station_id", "start_station_number", "start_station_code", "start_station_id_id")),
    ("start_station_name", "string", ("start_station_name", "start_station")),
    ("end_station_id", "string", ("end_station_id", "end_station_number", "end_station_code", "end_station_id_id")),
    ("end_station_name", "string", ("end_station_name", "end_station")),
    ("start_lat", "double", ("start_lat", "start_latitude", "start_station_latitude")),
    ("start_lng", "double", ("start_lng", "start_longitude", "start_station_longitude")),
    ("end_lat", "double", ("end_lat", "end_latitude", "end_station_latitude")),
    ("end_lng", "double", ("end_lng", "end_longitude", "end_station_longitude")),
    ("member_type", "string", ("member_casual", "usertype", "member_type")),
]

TRIPS = FeedSpec("bluebikes_trips", tuple(Target(n, t, a) for n, t, a in TRIP_ALIASES), all_required=False)

# The trip targets and the bike that was ridden, which older archives name.
BIKE_TRIPS = FeedSpec("bike_trips", (*TRIPS.targets, Target("bike_id", "string", ("bikeid", "bike_id"))), all_required=False)

# GTFS stops and routes: bound by their own (normalised) header names, all required.
STOPS = FeedSpec(
    "mbta_stops",
    tuple(
        Target(n, t, (n,))
        for n, t in [
            ("stop_id", "string"),
            ("stop_name", "string"),
            ("stop_lat", "double"),
            ("stop_lon", "double"),
            ("location_type", "bigint"),
            ("parent_station", "string"),
        ]
    ),
    all_required=True,
    member="stops.txt",
)

ROUTES = FeedSpec(
    "mbta_routes",
    tuple(
        Target(n, t, (n,))
        for n, t in [
            ("route_id", "string"),
            ("agency_id", "string"),
            ("route_short_name", "string"),
            ("route_long_name", "string"),
            ("route_type", "bigint"),
        ]
    ),
    all_required=True,
    member="routes.txt",
)

# The days on which a feed's services run. Feeds write its dates as YYYYMMDD.
CALENDAR = FeedSpec(
    "calendar",
    tuple(
        Target(n, t, (n,))
        for n, t in [
            ("service_id", "string"),
            ("monday", "bigint"),
            ("tuesday", "bigint"),
            ("wednesday", "bigint"),
            ("thursday", "bigint"),
            ("friday", "bigint"),
            ("saturday", "bigint"),
            ("sunday", "bigint"),
            ("start_date", "date"),
            ("end_date", "date"),
        ]
    ),
    all_required=True,
    member="calendar.txt",
)

TRIP_COLUMNS = TRIPS.names + ["yyyymm"]
TRIP_SCHEMA_DDL = (
    "ride_id string, rideable_type string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "start_station_id string, start_station_name string, end_station_id string, end_station_name string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, member_type string, yyyymm string"
)
# Earliest plausible end of a trip; earlier end times are dropped by the conform step.
END_TIME_FLOOR = "2011-01-01 00:00:00"
