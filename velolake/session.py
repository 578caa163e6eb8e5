"""Session-level helpers: table locations, the shared checkpoint folder, sized broadcasts."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup side that is broadcast; above either bound a join stays a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def table_path(root: str, name: str) -> str:
    """Location of a Parquet table ``name`` under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session names none, a folder under its warehouse location is registered as
    the checkpoint folder and returned. On a cluster the executors would not share it, so there
    the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    chosen = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root, for one run's outputs and state."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of ``df`` in one aggregate; bytes are its rows as JSON text."""
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))), F.lit(0))
    rows, nbytes = df.agg(F.count(F.lit(1)), size).first()
    return int(rows), int(nbytes)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` is within both broadcast bounds."""
    rows, nbytes = measure(df)
    return rows <= max_rows and nbytes <= max_bytes


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven to be small.

    The check is one cheap job over a small lookup side (rows and bytes); above the
    bounds the join is left to Spark's shuffle join and adaptive execution.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_rows(df: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage` for many wide rows: as Parquet, they take a fraction of a checkpoint's space."""
    path = fresh_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Materialise a lookup side once; returns it and whether it may be broadcast.

    The lookup is written to the checkpoint folder, so its later uses (the size check,
    one or more joins) read it back instead of recomputing it.
    """
    kept = cut_lineage(df)
    return kept, fits_broadcast(kept, max_rows)


def small_lookup(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise a lookup side once, then mark it for broadcast if its proven size allows."""
    kept, small = materialize_small(df, max_rows)
    return F.broadcast(kept) if small else kept


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   broadcast: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (grouping keys may be NULL)."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])
