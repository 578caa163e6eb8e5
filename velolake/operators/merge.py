"""Merging freshly conformed trips into the trip table.

Three ways to bring new rows into the table, each a pure DataFrame function;
:mod:`velolake.jobs.deliveries` does the same in place:

* replace whole months (the idempotent backfill),
* upsert by ride id (corrected republications update rides instead of duplicating),
* drop exact copies left by repeated weekly appends.

The choices per ride id are ``max`` over a struct of the ordering keys, an aggregate
that combines map-side, so a ride id repeated many times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.plans.specs import TRIP_COLUMNS
from velolake.session import checked_broadcast, cut_lineage


def replace_months(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``existing`` in months absent from ``new`` (as stored), plus all of ``new``."""
    months = new.select("yyyymm").distinct()
    kept = existing.select(*TRIP_COLUMNS).join(checked_broadcast(cut_lineage(months)), "yyyymm", "left_anti")
    return kept.select(*TRIP_COLUMNS).unionByName(new.select(*TRIP_COLUMNS))


def best_per_ride(rows: DataFrame, *further: str) -> DataFrame:
    """One row per ride id: greatest month, latest end (NULL last), greatest start station.

    ``further`` names columns to keep beside the trip columns.
    """
    others = [c for c in TRIP_COLUMNS if c not in ("ride_id", "yyyymm", "end_time", "start_station_id")]
    best = F.max(F.struct("yyyymm", "end_time", "start_station_id", *others, *further)).alias("b")
    return rows.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(best).select(
        "ride_id", *[F.col(f"b.{c}").alias(c) for c in [*TRIP_COLUMNS, *further] if c != "ride_id"]
    ).select(*TRIP_COLUMNS, *further)


def upsert_by_ride_id(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target rows collapse to one per ride id; each source winner replaces or inserts.

    Rows without a ride id, on either side, are carried unchanged with all copies.
    """
    src = best_per_ride(source.select(*TRIP_COLUMNS))
    tgt = best_per_ride(target.select(*TRIP_COLUMNS))
    untouched = tgt.join(src.select("ride_id"), "ride_id", "left_anti")
    no_id = target.select(*TRIP_COLUMNS).where(F.col("ride_id").isNull()).unionByName(
        source.select(*TRIP_COLUMNS).where(F.col("ride_id").isNull())
    )
    return untouched.unionByName(src).unionByName(no_id)


def dedupe_exact(trips: DataFrame) -> DataFrame:
    """One row per distinct row over the 14 columns; NULLs compare equal."""
    return trips.select(*TRIP_COLUMNS).distinct()
