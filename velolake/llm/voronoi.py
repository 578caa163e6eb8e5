"""Exact top-k search by inner product as a Voronoi join of queries and data.

Data vectors go to the nearest of a few pivots. Each group is summarised by its size and
radius, which bound the inner products of a query with all its members. A query is sent only
to groups whose upper bound reaches the k-th best lower bound, and compared there in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.session import cut_lineage

PIVOTS = 32
# Vectors of one group, and queries, that meet in one task.
DATA_BLOCK, QUERY_BLOCK = 20_000, 4_000
LONGEST = 2 ** 63 - 1


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, v, d``: floor of each component times ``scale``, without NULL or non-finite ones; d: length."""
    v = F.col(vector_col).cast("array<double>")
    sound = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("v"), F.size(v).alias("d"))


def choose_pivots(data: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Up to ``count`` different vectors for each vector length, drawn by hash."""
    drawn = Window.partitionBy("d").orderBy(F.xxhash64("v"), "v")
    rows = data.select("d", "v").distinct().withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= count).collect()
    return {d: np.array([r.v for r in rows if r.d == d]).reshape(-1, d) for d in {r.d for r in rows}}


def _matrix(rows: pa.RecordBatch | pd.DataFrame) -> np.ndarray:
    return np.stack(rows["v"].to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows["v"].to_numpy())


def _by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    for batch in batches:
        yield from batch.groupby("d")


def assign_groups(data: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Each data vector's nearest pivot and its distance from it."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for d, rows in _by_length(batches):
            x, p = _matrix(rows), pivots[d]
            far = (x * x).sum(1)[:, None] - 2 * x @ p.T + (p * p).sum(1)
            group = far.argmin(1)
            yield rows.assign(group=group.astype("int32"), radius=np.sqrt(((x - p[group]) ** 2).sum(1)))

    return data.mapInPandas(nearest, "id long, v array<double>, d int, group int, radius double")


def groups_needed(queries: DataFrame, pivots: dict[int, np.ndarray], summary: dict[int, np.ndarray], k: int,
                  copies: int) -> DataFrame:
    """Each query once per group that can hold one of its ``k`` best vectors.

    ``summary[d]`` has a row ``size, radius`` per pivot, and no id has more than ``copies`` rows.
    """

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for d, rows in _by_length(batches):
            q, (size, radius) = _matrix(rows), summary[d].T
            norm, away = np.sqrt((q * q).sum(1))[:, None], np.sqrt((pivots[d] ** 2).sum(1))
            # The second term covers the rounding of the bounds.
            middle, spread = q @ pivots[d].T, norm * radius + 1e-9 * norm * (away + radius)
            low = np.where(size > 0, middle - spread, -np.inf)
            order = np.argsort(-low, axis=1)
            # More than k, as the rows of the query itself may be among the members.
            enough = (np.cumsum(size[order], axis=1) >= k + copies).argmax(1)
            floor = np.take_along_axis(low, order, 1)[np.arange(len(q)), enough]
            floor = np.where(size.sum() >= k + copies, floor, -np.inf)
            at, group = np.nonzero((middle + spread >= floor[:, None]) & (size > 0))
            yield rows.iloc[at].assign(group=group.astype("int32"))

    return queries.mapInPandas(needed, "id long, v array<double>, d int, group int")


def _exact_scores(query: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers of any size; those beyond a long count as its nearest end."""
    q = [int(c) for c in query]
    return np.array([max(-LONGEST, min(LONGEST, sum(a * int(b) for a, b in zip(q, row)))) for row in data], "int64")


def _best(k: int):
    def best(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(data):
            data = data.sort_values("id")  # a stable order then puts the smaller id first among equals
            ids, x = data["id"].to_numpy(), _matrix(data)
            norms = np.sqrt((x * x).sum(1))
            for start in range(0, len(queries), 256):
                part = queries.iloc[start:start + 256]
                q = _matrix(part)
                scores = q @ x.T
                own = np.searchsorted(ids, part["id"], "left"), np.searchsorted(ids, part["id"], "right")
                for query, vector, row, first, end in zip(part["id"], q, scores, *own):
                    row[first:end] = -np.inf
                    # Sums below 2**52 are exact; of larger ones, all that rounding may have misplaced are computed again.
                    norm = np.sqrt(vector @ vector)
                    exact = norm * norms.max() < 2 ** 52
                    error = 0.0 if exact else norm * norms * (len(vector) + 2) * 2.0 ** -52
                    edge = np.partition(row - error, -k)[-k] if len(row) > k else -np.inf
                    at = np.flatnonzero((row + error >= edge) & (row > -np.inf))
                    score = row[at].astype("int64") if exact else _exact_scores(vector, x[at])
                    order = np.argsort(-score, kind="stable")[:k]
                    out += zip([query] * len(order), ids[at[order]], score[order])
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The ``k`` data vectors with the highest inner product for every query, itself excluded.

    Components count as ``floor(scale * x)``, and scores are exact whole numbers. Returns ``query_id, rank`` (from 1), ``vec_id,
    score``, ties to the smaller id. Vectors that are NULL or hold NULL or non-finite components
    take no part, nor do rows without an id; vectors meet only those of their own length. A
    repeated query row counts once, repeated data rows each; empty tables give no rows.
    """
    data = cut_lineage(scaled_vectors(vectors.where(F.col(id_col).isNotNull()), id_col, vector_col, scale))
    asked = scaled_vectors(queries.where(F.col(id_col).isNotNull()), id_col, vector_col, scale).dropDuplicates(["id", "v"])
    pivots = choose_pivots(data, PIVOTS)
    grouped = cut_lineage(assign_groups(data, pivots))
    summary = {d: np.zeros((len(p), 2)) for d, p in pivots.items()}
    for d, group, size, radius in grouped.groupBy("d", "group").agg(F.count(F.lit(1)), F.max("radius")).collect():
        summary[d][group] = size, radius
    n_queries = asked.count()
    copies = data.groupBy("id").count().agg(F.max("count")).first()[0] or 1

    # Large groups are dealt over blocks, and so are the queries that meet them.
    block = F.pmod(F.xxhash64("id"), F.lit(int(max([s[:, 0].max() for s in summary.values()], default=0)) // DATA_BLOCK + 1))
    blocks = int(max([s[:, 0].max() for s in summary.values()], default=0)) // DATA_BLOCK + 1
    rows = n_queries // QUERY_BLOCK + 1
    left = groups_needed(asked.where(F.col("d").isin(list(pivots))), pivots, summary, k, copies).select(
        "*", F.pmod(F.xxhash64("id"), F.lit(rows)).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = grouped.select("id", "v", "d", "group", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("part"), block.alias("block"))
    keys = ["d", "group", "part", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_best(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
