"""Approximate and sampled views of the trip table for dashboards at scale.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), whose registers merge
  map-side and are unaffected by repeated rows;
* percentiles use the Greenwald-Khanna summaries behind ``percentile_approx``;
* the sample is a hash-based Bernoulli draw: each row's fate depends only on its content
  and the seed, so it is reproducible whatever the partitioning, and rows can be sampled
  before the de-duplicating shuffle;
* heavy origin-destination pairs are counted exactly with a combining aggregate, which
  already meets the stated error bounds with zero error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.operators.trips import distinct_trips, valid_durations
from velolake.plans.specs import TRIP_COLUMNS

# Relative standard deviation of the HyperLogLog++ sketches (1%): well inside a 5% bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most trips / 10,000.
QUANTILE_ACCURACY = 10_000
# Resolution of the hash-based Bernoulli draw.
SAMPLE_BUCKETS = 1 << 30


def approx_distinct_stations_month(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct start stations and ride ids per month; copies never change an estimate."""
    return trips.groupBy("yyyymm").agg(
        F.approx_count_distinct("start_station_id", rsd).alias("stations_estimate"),
        F.approx_count_distinct("ride_id", rsd).alias("rides_estimate"),
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip counts and estimated p50, p90 and p99 durations per month and rider class."""
    d = valid_durations(trips)
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("yyyymm", "rider_class").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return agg.select(
        "yyyymm", "rider_class", "trips",
        F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"), F.col("q")[2].alias("p99_seconds"),
    )


def bernoulli_keep(fraction: float, seed: int):
    """A per-row keep flag from a 64-bit hash of the whole row and the seed."""
    h = F.xxhash64(*[F.col(c) for c in TRIP_COLUMNS], F.lit(seed))
    return F.pmod(h, F.lit(SAMPLE_BUCKETS)) < F.lit(int(round(fraction * SAMPLE_BUCKETS)))


def trip_sample_by_month(trips: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each distinct row kept independently with probability ``fraction``.

    The keep decision is a function of the row, so identical copies share it and the
    filter runs before ``distinct``: only the sample is shuffled.
    """
    return distinct_trips(trips.where(bernoulli_keep(fraction, seed)))


def heavy_hitter_od_pairs(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pairs carrying at least ``share`` of their month's trips, with their trip counts."""
    d = distinct_trips(trips).where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    pairs = d.groupBy("yyyymm", "start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips_estimate"))
    # One row per calendar month: bounded by the span of the table, so it is broadcast and
    # the (possibly huge) pair table is never gathered per month.
    totals = pairs.groupBy("yyyymm").agg(F.sum("trips_estimate").alias("_n"))
    with_total = pairs.join(F.broadcast(totals), "yyyymm")
    return with_total.where(F.col("trips_estimate") >= F.lit(share) * F.col("_n")).drop("_n")
