"""Exact medians without gathering a group into one task.

A plain exact percentile keeps every value of a group in one aggregation buffer, and a
sort-based window sorts a whole group in one task; both break when one group holds a
large share of the rows. Here an approximate quantile sketch (mergeable, map-side
partial aggregation) first brackets the middle ranks of each group in a narrow value
band; a second pass counts the rows below the band exactly and ranks only the band.
Groups whose band misses the middle (the sketch's error bound makes this rare) are
finished with a full per-group ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.session import join_null_safe

# Groups up to this many values are ranked directly by a per-group sort.
SMALL_GROUP = 200_000
# Sketch accuracy: rank error at most n / ACCURACY; the band spans four such errors.
ACCURACY = 10_000
BAND = 2.0 / ACCURACY


def _middle_ranks(n: Column) -> tuple[Column, Column]:
    """1-based ranks of the two middle values (equal for an odd count)."""
    return F.floor((n + 1) / 2), F.ceil((n + 1) / 2)


def _pick(ranked: DataFrame, keys: list[str], rank: str) -> DataFrame:
    k1, k2 = F.col("k1"), F.col("k2")
    r = F.col(rank)
    v = F.col("v")
    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(r == k1, v)) + F.max(F.when(r == k2, v))) / 2).alias("median")
    )


def exact_median(df: DataFrame, keys: list[str], value: Column, bounded_groups: bool = False,
                 small_group: int = SMALL_GROUP, size_bound: DataFrame | None = None) -> DataFrame:
    """``keys`` plus ``median``: the exact median of ``value`` per group (NULLs ignored).

    For an even count it is the mean of the two middle values. Groups with no value are
    absent. One cheap probe finds the largest group. When no group exceeds
    ``small_group`` values, each group is ranked directly (a bounded sort per group).
    Otherwise groups above it go through the sketch-and-band path, so no task ever
    sorts more than ``small_group`` values plus a band. ``bounded_groups`` says the key
    domain is small by construction (such as month by rider class), so per-group tables
    are broadcast; otherwise the joins are left to Spark, whose adaptive execution
    broadcasts them when the measured size allows. ``size_bound`` may give rows with the
    same keys whose group counts are at least those of ``df`` (such as the rows before
    de-duplication); the size probe then counts those instead of computing ``df``.
    """
    vals = df.select(*keys, value.cast("double").alias("v")).where(F.col("v").isNotNull())
    probe = vals if size_bound is None else size_bound.select(*keys)
    largest = probe.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if largest is None or largest <= small_group:
        return _ranked_median(vals, keys)
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    tagged = join_null_safe(vals, sizes, keys, broadcast=bounded_groups)
    small = _ranked_median(tagged.where(F.col("n") <= small_group).select(*keys, "v"), keys)
    large = tagged.where(F.col("n") > small_group).select(*keys, "v")
    return small.unionByName(_large_group_median(large, keys, bounded_groups))


def _ranked_median(vals: DataFrame, keys: list[str]) -> DataFrame:
    """Median by ranking every value of each (bounded) group in one window."""
    w = Window.partitionBy(*keys).orderBy("v")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    k1, k2 = _middle_ranks(n)
    ranked = vals.select(*keys, "v", F.row_number().over(w).alias("rank"), k1.alias("k1"), k2.alias("k2"))
    return _pick(ranked, keys, "rank")


def _large_group_median(vals: DataFrame, keys: list[str], bounded_groups: bool) -> DataFrame:
    lo_q, hi_q = max(0.0, 0.5 - BAND), min(1.0, 0.5 + BAND)
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [lo_q, hi_q], ACCURACY).alias("q"),
    )
    k1, k2 = _middle_ranks(F.col("n"))
    stats = stats.select(*keys, F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"), k1.alias("k1"), k2.alias("k2"))
    v = F.col("v")
    in_band = (v >= F.col("lo")) & (v <= F.col("hi"))
    bounded = join_null_safe(vals, stats, keys, broadcast=bounded_groups)
    counts = bounded.groupBy(*keys).agg(
        F.count(F.when(v < F.col("lo"), 1)).alias("below"),
        F.count(F.when(in_band, 1)).alias("band_n"),
    )
    stats = join_null_safe(stats, counts, keys, broadcast=bounded_groups)
    covered = (F.col("below") < F.col("k1")) & (F.col("below") + F.col("band_n") >= F.col("k2"))
    w = Window.partitionBy(*keys).orderBy("v")
    band = join_null_safe(vals, stats.where(covered), keys, broadcast=bounded_groups).where(in_band)
    band_ranked = band.select(*keys, "v", "k1", "k2", (F.col("below") + F.row_number().over(w)).alias("rank"))
    missed = stats.where(~covered).select(*keys, "k1", "k2")
    rest = join_null_safe(vals, missed, keys, broadcast=bounded_groups)
    rest_ranked = rest.select(*keys, "v", "k1", "k2", F.row_number().over(w).alias("rank"))
    return _pick(band_ranked, keys, "rank").unionByName(_pick(rest_ranked, keys, "rank"))
