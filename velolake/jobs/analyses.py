"""Analysis jobs over the lake's trip, stop and route tables.

Each job reads its tables from ``root`` (a folder of Parquet tables such as
``bike_trips.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velolake.operators import fleet as B
from velolake.operators import graph as G
from velolake.operators import models as M
from velolake.operators import sketches as K
from velolake.operators import stops as S
from velolake.operators import transit as X
from velolake.operators import trips as T
from velolake.session import read_table


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_trips")


def _stops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_history")


def _routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "route_history")


def monthly_ride_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rides per month and rider class, the headline series of the trip table."""
    return T.monthly_ride_counts(_trips(spark, root))


def daily_ride_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rides and riding hours per calendar day of trip start."""
    return T.daily_ride_counts(_trips(spark, root))


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Ride starts by weekday and hour of day, per rider class."""
    return T.hourly_demand_profile(_trips(spark, root))


def station_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    """Daily departures, arrivals and net flow per station, the input to rebalancing."""
    return T.station_daily_flow(_trips(spark, root))


def od_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and exact median minutes per month and origin-destination pair."""
    return T.od_pair_counts(_trips(spark, root))


def top_stations_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest start stations of every month."""
    return T.top_stations_per_month(_trips(spark, root))


def trip_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, extremes and exact median of trip durations per month and rider class."""
    return T.trip_duration_stats(_trips(spark, root))


def rideable_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each bike type in each month's rides."""
    return T.rideable_type_share(_trips(spark, root))


def round_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Round trips (ending where they started) per month and rider class."""
    return T.round_trip_share(_trips(spark, root))


def trip_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line trip distance per month and bike type."""
    return T.trip_distance_stats(_trips(spark, root))


def duplicate_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Months loaded more than once: rows, distinct rows and most copies of one row."""
    return T.duplicate_load_audit(_trips(spark, root))


def trips_one_per_ride_id(spark: SparkSession, root: str) -> DataFrame:
    """One trip row per ride id, for joins and lookups by ride."""
    return T.trips_one_per_ride_id(_trips(spark, root))


def ride_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ride ids whose rows differ, which a merge by ride id would have to resolve."""
    return T.ride_id_conflicts(_trips(spark, root))


def implausible_trips(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious rows per month and issue, the checks the load does not make."""
    return T.implausible_trips(_trips(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per month and column, to spot layout changes and broken feeds."""
    return T.null_profile(_trips(spark, root))


def rider_class_harmonize(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with one rider class over both rider vocabularies."""
    return T.rider_class_harmonize(_trips(spark, root))


def station_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of months during which each station id carried each name."""
    return T.station_name_history(_trips(spark, root))


def station_dimension_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per bike station: name, usual position, activity span and volume."""
    return T.station_dimension_latest(_trips(spark, root))


def latest_stops(spark: SparkSession, root: str) -> DataFrame:
    """Current stop catalogue: each stop's row from its most recent snapshot."""
    return S.latest_stops(_stops(spark, root))


def stop_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Stops added, removed, renamed, moved, retyped or re-parented between snapshots."""
    return S.stop_snapshot_diff(_stops(spark, root))


def stop_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 validity intervals per stop and attribute version."""
    return S.stop_scd2(_stops(spark, root))


def route_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Routes added, removed, renamed, retyped or reassigned between snapshots."""
    return S.route_snapshot_diff(_routes(spark, root))


def stop_hierarchy_roots(spark: SparkSession, root: str) -> DataFrame:
    """Every stop's top-level station per snapshot, following parent links."""
    return S.stop_hierarchy_roots(_stops(spark, root))


def orphan_parent_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stops whose parent station is absent from the same snapshot."""
    return S.orphan_parent_stations(_stops(spark, root))


def stop_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Stops per snapshot and location type."""
    return S.stop_counts_by_type(_stops(spark, root))


def route_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Routes per snapshot, agency and route type."""
    return S.route_counts_by_type(_routes(spark, root))


def duplicate_snapshot_loads(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot days appended to the stop or route table more than once."""
    return S.duplicate_snapshot_loads(_stops(spark, root), _routes(spark, root))


def approx_distinct_stations_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct start stations and ride ids per month (HyperLogLog++, 1% rsd)."""
    return K.approx_distinct_stations_month(_trips(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated duration percentiles per month and rider class in one pass."""
    return K.approx_duration_quantiles(_trips(spark, root))


def trip_sample_by_month(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of the distinct trips."""
    return K.trip_sample_by_month(_trips(spark, root))


def heavy_hitter_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Origin-destination pairs carrying at least one percent of their month's trips."""
    return K.heavy_hitter_od_pairs(_trips(spark, root))


def station_nearest_stop(spark: SparkSession, root: str) -> DataFrame:
    """Each bike station's nearest current transit stop."""
    return X.station_nearest_stop(_trips(spark, root), _stops(spark, root))


def trips_near_transit_share(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the share of trips starting within 250 m of a transit stop."""
    return X.trips_near_transit_share(_trips(spark, root), _stops(spark, root))


def station_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of stations over the weighted station-to-station trip graph."""
    return G.station_flow_pagerank(_trips(spark, root))


def station_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the trip network, labelled by their smallest station id."""
    return G.station_components(_trips(spark, root))


def station_coordinate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Learned station positions from the GPS points of trip ends."""
    return M.station_coordinate_clusters(_trips(spark, root))


def rider_class_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Predicted rider class for trips whose class is missing or unrecognised."""
    return M.rider_class_imputation(_trips(spark, root))


def station_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's departures per station from the monthly history."""
    return M.station_demand_forecast(_trips(spark, root))


def bikes_in_use_peak(spark: SparkSession, root: str) -> DataFrame:
    """The most bikes out at the same moment of each day, for sizing the fleet."""
    return B.bikes_in_use_peak(_trips(spark, root))


def station_rebalancing_need(spark: SparkSession, root: str) -> DataFrame:
    """Bikes to add to or remove from each station at each day's end."""
    return B.station_rebalancing_need(_trips(spark, root), read_table(spark, root, "docks"))


def station_service_level(spark: SparkSession, root: str) -> DataFrame:
    """How long each station had no bike or no free dock, per month."""
    return B.station_service_level(_trips(spark, root), read_table(spark, root, "docks"))
