"""Learned views of the trip table: station positions, rider classes, next-month demand.

All three are fitted with DataFrame aggregates (counts per feature value, per grid cell,
per month), so fitting scales with the table and no model state leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.geo import EARTH_RADIUS_M, haversine
from velolake.operators.trips import distinct_trips, duration_seconds, station_mentions, with_rider_class
from velolake.plans.specs import TRIP_COLUMNS
from velolake.session import checked_broadcast, cut_lineage

# Grid used to find the densest spot of a station's GPS points (about 22 m of latitude).
CLUSTER_CELL_DEG = 0.0002
# Points within this distance of the densest spot form the station's cluster.
CLUSTER_RADIUS_M = 60.0


def station_coordinate_clusters(trips: DataFrame) -> DataFrame:
    """A learned position per station from the GPS points of its trip ends.

    Density peak, then mean: points are snapped to a fine grid, the densest cell of each
    station seeds its cluster, and the cluster's position is the mean of the points
    within ``CLUSTER_RADIUS_M`` of that cell. The published (most frequent) coordinate
    is reported beside it with the shift between the two.
    """
    m = station_mentions(trips).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    cell = m.select(
        "station_id", "lat", "lng",
        F.floor(F.col("lat") / CLUSTER_CELL_DEG).alias("cy"), F.floor(F.col("lng") / CLUSTER_CELL_DEG).alias("cx"),
    )
    dense = cell.groupBy("station_id", "cy", "cx").agg(F.count(F.lit(1)).alias("n")).groupBy("station_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "cy", "cx")).alias("b")
    ).select(
        "station_id",
        ((F.col("b.cy") + 0.5) * CLUSTER_CELL_DEG).alias("seed_lat"),
        ((F.col("b.cx") + 0.5) * CLUSTER_CELL_DEG).alias("seed_lng"),
    )
    seeds = checked_broadcast(cut_lineage(dense))
    near = haversine(F.col("lat"), F.col("lng"), F.col("seed_lat"), F.col("seed_lng"), EARTH_RADIUS_M) <= CLUSTER_RADIUS_M
    fitted = m.join(seeds, "station_id").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(near, 1)).alias("cluster_points"),
        F.avg(F.when(near, F.col("lat"))).alias("lat"),
        F.avg(F.when(near, F.col("lng"))).alias("lng"),
    )
    published = m.groupBy("station_id", "lat", "lng").agg(F.count(F.lit(1)).alias("n")).groupBy("station_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "lat", "lng")).alias("p")
    ).select("station_id", F.col("p.lat").alias("published_lat"), F.col("p.lng").alias("published_lng"))
    out = fitted.join(published, "station_id")
    shift = haversine(F.col("lat"), F.col("lng"), F.col("published_lat"), F.col("published_lng"), EARTH_RADIUS_M)
    return out.select("station_id", "lat", "lng", "points", "cluster_points",
                      (F.col("cluster_points") / F.col("points")).alias("cluster_share"),
                      "published_lat", "published_lng", shift.alias("shift_m"))


# --- rider class imputation: categorical naive Bayes over trip features ---------------

CLASSES = ("member", "casual")
SMOOTHING = 1.0


def trip_features(trips: DataFrame) -> DataFrame:
    """Adds ``features``: an array of ``name=value`` strings describing each trip."""
    secs = duration_seconds(F.col("start_time"), F.col("end_time"))
    minutes_bucket = F.when(secs.isNull() | (secs < 0), F.lit("na")).otherwise(
        F.floor(F.log2(F.greatest(secs / 60.0, F.lit(0.5)) + 1)).cast("string"))
    weekend = F.when(F.col("start_time").isNull(), "na").otherwise((F.weekday("start_time") >= 5).cast("string"))
    round_trip = (F.col("start_station_id") == F.col("end_station_id")).cast("string")

    def feat(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + "="), F.coalesce(value.cast("string"), F.lit("na")))

    return trips.withColumn("features", F.array(
        feat("hour", F.hour("start_time")), feat("weekend", weekend), feat("minutes", minutes_bucket),
        feat("start", F.col("start_station_id")), feat("end", F.col("end_station_id")),
        feat("bike", F.col("rideable_type")), feat("round", round_trip),
    ))


def fit_rider_model(labeled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(log prior per class, log likelihood per feature value and class)."""
    counts_per_class = cut_lineage(labeled.groupBy("rider_class").agg(F.count(F.lit(1)).alias("n")))
    total = counts_per_class.agg(F.sum("n")).first()[0] or 0
    priors = counts_per_class.select("rider_class", "n", F.log(F.col("n") / F.lit(max(total, 1))).alias("log_prior"))
    counts = labeled.select("rider_class", F.explode("features").alias("f")).groupBy("f", "rider_class").agg(
        F.count(F.lit(1)).alias("k")
    )
    values = counts.select("f").distinct()
    grid = values.select("f", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("rider_class"))
    name = F.substring_index(F.col("f"), "=", 1)
    distinct_vals = counts.select(name.alias("fname"), "f").distinct().groupBy("fname").agg(F.count(F.lit(1)).alias("v"))
    lik = (
        grid.join(counts, ["f", "rider_class"], "left")
        .join(priors.select("rider_class", "n"), "rider_class")
        .withColumn("fname", name)
        .join(distinct_vals, "fname")
        .select("f", "rider_class",
                F.log((F.coalesce("k", F.lit(0)) + SMOOTHING) / (F.col("n") + SMOOTHING * F.col("v"))).alias("ll"))
    )
    return priors, cut_lineage(lik)


def predict_rider_class(rows: DataFrame, priors: DataFrame, lik: DataFrame) -> DataFrame:
    """Adds ``predicted_class`` and ``confidence`` (posterior of the predicted class).

    Rows are scored once per distinct feature vector, then joined back, so repeated
    feature combinations (most trips from a busy station) are scored once.
    """
    vectors = rows.select("features").distinct()
    scored_feats = vectors.select("features", F.explode("features").alias("f")).join(checked_broadcast(lik), "f")
    sums = scored_feats.groupBy("features", "rider_class").agg(F.sum("ll").alias("ll"))
    post = sums.join(F.broadcast(priors.select("rider_class", "log_prior")), "rider_class").select(
        "features", "rider_class", (F.col("ll") + F.col("log_prior")).alias("score")
    )
    best = post.groupBy("features").agg(
        F.max(F.struct("score", "rider_class")).alias("b"),
        F.collect_list("score").alias("scores"),
    )
    norm = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("b.score")))
    decided = best.select("features", F.col("b.rider_class").alias("predicted_class"), (F.lit(1.0) / norm).alias("confidence"))
    return rows.join(decided, "features", "left")


def rider_class_imputation(trips: DataFrame) -> DataFrame:
    """Trips whose rider class is missing or unrecognised, with a predicted class."""
    d = trip_features(with_rider_class(distinct_trips(trips)))
    priors, lik = fit_rider_model(d.where(F.col("rider_class").isNotNull()))
    todo = d.where(F.col("rider_class").isNull())
    return predict_rider_class(todo, priors, lik).select(*TRIP_COLUMNS, "predicted_class", "confidence")


def holdout_split(share: float, seed: int) -> Column:
    """A reproducible held-out flag from a hash of the whole row."""
    h = F.xxhash64(*[F.col(c) for c in TRIP_COLUMNS], F.lit(seed))
    return F.pmod(h, F.lit(1000)) < F.lit(int(share * 1000))


def rider_class_holdout_accuracy(trips: DataFrame, share: float = 0.2, seed: int = 7) -> DataFrame:
    """Accuracy of the rider-class model on a held-out share of the labelled trips."""
    d = trip_features(with_rider_class(distinct_trips(trips))).where(F.col("rider_class").isNotNull())
    test = holdout_split(share, seed)
    priors, lik = fit_rider_model(d.where(~test))
    scored = predict_rider_class(d.where(test), priors, lik)
    base = priors.orderBy(F.desc("n")).select("rider_class").first()[0]
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("predicted_class") == F.col("rider_class")).cast("double")).alias("accuracy"),
        F.avg((F.col("rider_class") == F.lit(base)).cast("double")).alias("majority_baseline"),
    )


# --- next-month demand per station ----------------------------------------------------

FORECAST_WEIGHTS = (3.0, 2.0, 1.0)


def _month_date(c: Column) -> Column:
    return F.to_date(c, "yyyyMM")


def _shift_month(yyyymm: str, k: int) -> Column:
    return F.date_format(F.add_months(_month_date(F.lit(yyyymm)), k), "yyyyMM")


def monthly_departures(trips: DataFrame) -> tuple[DataFrame, str]:
    """Departures per station and month over a complete month grid (missing months 0)."""
    d = distinct_trips(trips).where(F.col("start_station_id").isNotNull())
    counts = d.groupBy(F.col("start_station_id").alias("station_id"), "yyyymm").agg(F.count(F.lit(1)).alias("departures"))
    last = counts.agg(F.max("yyyymm")).first()[0]
    span = counts.groupBy("station_id").agg(F.min("yyyymm").alias("first"))
    grid = span.select(
        "station_id",
        F.explode(F.sequence(_month_date(F.col("first")), _month_date(F.lit(last)), F.expr("INTERVAL 1 MONTH"))).alias("m"),
    ).select("station_id", F.date_format("m", "yyyyMM").alias("yyyymm"))
    return grid.join(counts, ["station_id", "yyyymm"], "left").select(
        "station_id", "yyyymm", F.coalesce("departures", F.lit(0)).alias("departures")
    ), last


def station_demand_forecast(trips: DataFrame) -> DataFrame:
    """Next month's departures per station: a 3-month weighted average with seasonality.

    The weighted average of the last three months (weights 3, 2, 1) is scaled by the
    whole system's seasonal ratio a year earlier (the target month over the three months
    before it), when that year-ago history exists.
    """
    series, last = monthly_departures(trips)
    target = _shift_month(last, 1)
    w = Window.partitionBy("station_id").orderBy("yyyymm")
    lags = [F.lag("departures", i).over(w) for i in range(3)]
    wsum = sum(FORECAST_WEIGHTS)
    wma = sum(F.coalesce(l, F.lit(0)) * wt for l, wt in zip(lags, FORECAST_WEIGHTS)) / F.lit(wsum)
    hist = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    per_station = series.select("station_id", "yyyymm", "departures", wma.alias("wma"), hist.alias("history_months"))
    latest = per_station.where(F.col("yyyymm") == F.lit(last))
    system = series.groupBy("yyyymm").agg(F.sum("departures").alias("total"))
    year_ago = system.where(F.col("yyyymm") == _shift_month(last, -11)).select("total").first()
    before = system.where(F.col("yyyymm").between(_shift_month(last, -14), _shift_month(last, -12))).agg(
        F.avg("total"), F.count(F.lit(1))).first()
    ratio = 1.0
    if year_ago is not None and before[1] == 3 and before[0]:
        ratio = float(year_ago[0]) / float(before[0])
    return latest.select(
        "station_id", target.alias("forecast_month"),
        (F.col("wma") * F.lit(ratio)).alias("forecast_departures"),
        F.col("departures").alias("last_month_departures"), "history_months",
        F.lit(ratio).alias("seasonal_ratio"),
    )
