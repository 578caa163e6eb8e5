"""Analyses of the stop and route snapshot history.

Each weekly feed snapshot is appended whole, keyed by ``gtfs_snapshot_date``. Some days
were appended twice and a few rows were lost, so every analysis first reduces a
snapshot to one row per id. Snapshots are compared with the previous *present*
snapshot through a small date-to-next-date table, which turns "consecutive snapshots"
into an equi-join instead of a window over the whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.session import checked_broadcast, cut_lineage

STOP_ATTRS = ["stop_name", "stop_lat", "stop_lon", "location_type", "parent_station"]
ROUTE_ATTRS = ["route_short_name", "route_long_name", "route_type", "agency_id"]
DATE = "gtfs_snapshot_date"

# Kinds of change between snapshots and the attributes that reveal them.
STOP_CHANGES = {
    "renamed": ["stop_name"],
    "moved": ["stop_lat", "stop_lon"],
    "retyped": ["location_type"],
    "reparented": ["parent_station"],
}
ROUTE_CHANGES = {
    "renamed": ["route_short_name", "route_long_name"],
    "retyped": ["route_type"],
    "reassigned": ["agency_id"],
}
# Location types a rider can walk to (stop or platform, station, unspecified).
BOARDABLE_TYPES = (0, 1)


def one_per_id(history: DataFrame, key: str, attrs: list[str], scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per (snapshot, id): the first by ``attrs`` in ascending order, NULLs first.

    ``min`` over a struct orders field by field with NULLs first, and it is an algebraic
    aggregate, so repeated loads collapse map-side. ``scope`` columns (such as an agency)
    keep separate histories apart.
    """
    first = F.min(F.struct(*[F.col(a) for a in attrs])).alias("r")
    return history.groupBy(*scope, DATE, key).agg(first).select(
        *scope, DATE, key, *[F.col(f"r.{a}").alias(a) for a in attrs])


def snapshot_steps(history: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Each snapshot date with the previous and next present dates and its 1-based index."""
    dates = history.select(*scope, DATE).distinct()
    # One row per snapshot date (per scope): a handful per year, so small partitions.
    w = Window.partitionBy(*scope).orderBy(DATE) if scope else Window.orderBy(DATE)
    return dates.select(
        *scope,
        DATE,
        F.lag(DATE).over(w).alias("prev_date"),
        F.lead(DATE).over(w).alias("next_date"),
        F.row_number().over(w).alias("idx"),
    )


def _differs(attrs: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"o.{a}").eqNullSafe(F.col(f"n.{a}")) for a in attrs])


def snapshot_diff(history: DataFrame, key: str, attrs: list[str], changes: dict[str, list[str]],
                  scope: tuple[str, ...] = ()) -> DataFrame:
    """(``scope``, newer date, id, change) for each snapshot against the previous present one."""
    rows = one_per_id(history, key, attrs, scope)
    steps = checked_broadcast(cut_lineage(snapshot_steps(history, scope)))
    on = [*scope, DATE]
    new = rows.join(steps.where(F.col("prev_date").isNotNull()).select(*on), on).alias("n")
    old = (
        rows.join(steps.where(F.col("next_date").isNotNull()).select(*on, "next_date"), on)
        .drop(DATE)
        .withColumnRenamed("next_date", DATE)
        .alias("o")
    )
    cond = F.col(f"n.{key}") == F.col(f"o.{key}")
    for c in on:
        cond = cond & (F.col(f"n.{c}") == F.col(f"o.{c}"))
    j = new.join(old, cond, "full")
    in_new, in_old = F.col(f"n.{key}").isNotNull(), F.col(f"o.{key}").isNotNull()
    kinds = [F.when(in_new & ~in_old, F.lit("added")), F.when(in_old & ~in_new, F.lit("removed"))]
    kinds += [F.when(in_new & in_old & _differs(cols), F.lit(name)) for name, cols in changes.items()]
    out = j.select(
        *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in on],
        F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key),
        F.explode(F.filter(F.array(*kinds), lambda x: x.isNotNull())).alias("change"),
    )
    return out


def stop_snapshot_diff(stops: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Stops added, removed, renamed, moved, retyped or re-parented, per newer snapshot."""
    return snapshot_diff(stops, "stop_id", STOP_ATTRS, STOP_CHANGES, scope)


def route_snapshot_diff(routes: DataFrame) -> DataFrame:
    """Routes added, removed, renamed, retyped or reassigned, per newer snapshot."""
    return snapshot_diff(routes, "route_id", ROUTE_ATTRS, ROUTE_CHANGES)


def latest_stops(stops: DataFrame) -> DataFrame:
    """Each stop's row from its latest snapshot; ``still_listed`` when that is the newest one.

    ``max`` over a struct led by the date picks the latest snapshot, then the greatest
    name, coordinates (NULLs lowest), type and parent among that snapshot's rows.
    """
    latest = F.max(F.struct(F.col(DATE), *[F.col(a) for a in STOP_ATTRS])).alias("r")
    per_stop = stops.groupBy("stop_id").agg(latest).select("stop_id", "r.*")
    newest = stops.agg(F.max(DATE)).first()[0]
    return per_stop.select(
        "stop_id", *STOP_ATTRS, DATE, (F.col(DATE) == F.lit(newest)).alias("still_listed")
    )


def stop_scd2(stops: DataFrame) -> DataFrame:
    """Type-2 versions: maximal runs of consecutive snapshots with identical attributes."""
    rows = one_per_id(stops, "stop_id", STOP_ATTRS)
    steps = checked_broadcast(cut_lineage(snapshot_steps(stops)))
    indexed = rows.join(steps.select(DATE, "idx"), DATE)
    w = Window.partitionBy("stop_id").orderBy("idx")
    same_as_prev = (F.lag("idx").over(w) == F.col("idx") - 1) & reduce(
        lambda a, b: a & b, [F.lag(a).over(w).eqNullSafe(F.col(a)) for a in STOP_ATTRS]
    )
    starts = indexed.withColumn("new_version", ~F.coalesce(same_as_prev, F.lit(False)))
    runs = starts.withColumn("version", F.sum(F.col("new_version").cast("int")).over(w))
    versions = runs.groupBy("stop_id", "version").agg(
        F.min(DATE).alias("valid_from"),
        F.max("idx").alias("last_idx"),
        *[F.first(a).alias(a) for a in STOP_ATTRS],
    )
    ends = steps.select((F.col("idx") - 1).alias("last_idx"), F.col(DATE).alias("valid_to"))
    out = versions.join(ends, "last_idx", "left")
    return out.select("stop_id", *STOP_ATTRS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def orphan_parent_stations(stops: DataFrame) -> DataFrame:
    """Distinct (snapshot, stop, parent) whose parent is no stop of that snapshot."""
    refs = stops.where(F.col("parent_station").isNotNull()).select(DATE, "stop_id", "parent_station").distinct()
    ids = stops.select(DATE, F.col("stop_id").alias("parent_station")).distinct()
    return refs.join(ids, [DATE, "parent_station"], "left_anti").select(DATE, "stop_id", "parent_station")


def stop_counts_by_type(stops: DataFrame) -> DataFrame:
    """Distinct stops, and those with coordinates, per snapshot and location type."""
    has_coords = F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
    return stops.groupBy(DATE, "location_type").agg(
        F.countDistinct("stop_id").alias("stops"),
        F.countDistinct(F.when(has_coords, F.col("stop_id"))).alias("with_coordinates"),
    )


def route_counts_by_type(routes: DataFrame) -> DataFrame:
    """Distinct routes per snapshot, agency and route type (NULL a group)."""
    return routes.groupBy(DATE, "agency_id", "route_type").agg(F.countDistinct("route_id").alias("routes"))


def duplicate_snapshot_loads(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Snapshot days of either table with more rows than distinct ids."""
    def loads(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(DATE).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_ids")
        ).select(F.lit(name).alias("table_name"), DATE, "rows", "distinct_ids")

    both = loads(stops, "stop_id", "stop_history").unionByName(loads(routes, "route_id", "route_history"))
    return both.where(F.col("rows") > F.col("distinct_ids"))


def stop_hierarchy_roots(stops: DataFrame) -> DataFrame:
    """Follow ``parent_station`` links to the top within each snapshot.

    One join per link level; hierarchies are shallow (entrance, platform, station), so a
    few rounds finish. Each round's state is checkpointed to keep the plan short. The
    path walked so far is kept to recognise cycles, whose root is their smallest id.
    """
    nodes = cut_lineage(one_per_id(stops, "stop_id", STOP_ATTRS).select(DATE, "stop_id", "parent_station"))
    links = nodes.select(DATE, F.col("stop_id").alias("cur"), F.col("parent_station").alias("next"))
    state = nodes.select(
        DATE, "stop_id", F.col("stop_id").alias("cur"), F.array("stop_id").alias("path"),
        F.lit(None).cast("string").alias("root_id"), F.lit(False).alias("dangling"), F.lit(False).alias("cyclic"),
    )
    done_parts = []
    while True:  # every chain ends at a top, a missing parent or a cycle
        step = state.join(links, [DATE, "cur"], "left")
        # `next` NULL: cur is a top-level stop. Parent absent from the snapshot: dangling.
        parent_exists = links.select(DATE, F.col("cur").alias("next"), F.lit(True).alias("exists"))
        step = step.join(parent_exists, [DATE, "next"], "left")
        at_top = F.col("next").isNull()
        dangling = F.col("next").isNotNull() & F.col("exists").isNull()
        loops = F.col("next").isNotNull() & F.array_contains("path", F.col("next"))
        step = cut_lineage(step.select(
            DATE, "stop_id", "cur", "next", "path",
            F.when(at_top, "top").when(dangling, "dangling").when(loops, "cycle").alias("end"),
        ))
        finished = step.where(F.col("end").isNotNull())
        cycle_start = F.array_position("path", F.col("next"))
        on_cycle = F.slice("path", cycle_start.cast("int"), (F.size("path") - cycle_start + 1).cast("int"))
        root = F.when(F.col("end") == "cycle", F.array_min(on_cycle)).otherwise(F.col("cur"))
        done_parts.append(finished.select(
            DATE, "stop_id", root.alias("root_id"),
            (F.col("end") == "dangling").alias("dangling"), (F.col("end") == "cycle").alias("cyclic"), "path",
        ))
        state = step.where(F.col("end").isNull()).select(
            DATE, "stop_id", F.col("next").alias("cur"), F.concat("path", F.array("next")).alias("path"),
        )
        if state.isEmpty():
            break
    done = reduce(DataFrame.unionByName, done_parts)
    return done.select(
        DATE, "stop_id", "root_id",
        (F.array_position("path", F.col("root_id")) - 1).cast("int").alias("depth"),
        "dangling", "cyclic",
    )
