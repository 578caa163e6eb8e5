"""Documents to shards through a weighted hash tree: regions, then racks, then shards.

At every level a document draws one number per child from its key and the child's name and
takes the child with the smallest exponential arrival time, whose rate is the child's weight.
A changed weight therefore moves documents only into or out of the subtree that holds it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm.expressions import bind
from velolake.session import cut_lineage, small_lookup

# Rows numbered by one task within a shard.
SLOT_BLOCK = 5_000

Tree = Mapping[str, "Tree | tuple[int, float]"]


def even_tree(regions: int, racks: int, shards: int) -> dict:
    """A tree of equally weighted shards, numbered from 0 in tree order."""
    return {
        f"region{r}": {
            f"rack{k}": {f"shard{s}": ((r * racks + k) * shards + s, 1.0) for s in range(shards)} for k in range(racks)
        } for r in range(regions)
    }


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """``tree`` with one more shard in a region of its own, so that no other subtree changes weight."""
    return {**tree, f"region-of-shard{shard}": {"rack0": {"shard0": (shard, weight)}}}


def tree_weight(node: Tree | tuple[int, float]) -> float:
    """Sum of the shard weights below a node."""
    return node[1] if isinstance(node, tuple) else sum(map(tree_weight, node.values()))


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard number that ``key`` falls to."""
    names = sorted(name for name, child in tree.items() if tree_weight(child) > 0)
    below = [F.lit(tree[n][0]) if isinstance(tree[n], tuple) else shard_of(key, tree[n], f"{path}/{n}") for n in names]
    if len(names) == 1:
        return below[0]
    arrivals = []
    for at, name in enumerate(names):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        arrivals.append(F.struct((-F.log(uniform) / F.lit(float(tree_weight(tree[name])))).alias("t"), F.lit(at).alias("at")))

    def descend(first: Column) -> Column:
        chosen = F.when(first["at"] == 0, below[0])
        for at in range(1, len(below)):
            chosen = chosen.when(first["at"] == at, below[at])
        return chosen

    return bind(F.least(*arrivals), descend)


def number_slots(rows: DataFrame, shard_col: str, order_cols: list[str]) -> DataFrame:
    """Add ``slot``: the place of each row in its shard, gapless from 0.

    A shard is numbered in blocks drawn by hash, each small enough for one task; a block
    starts where the rows of the blocks before it end.
    """
    blocks = rows.groupBy(shard_col).count().agg(F.max("count")).first()[0] or 0
    block = F.pmod(F.xxhash64(*order_cols), F.lit(blocks // SLOT_BLOCK + 1)).cast("int")
    rows = rows.withColumn("_block", block)
    ahead = Window.partitionBy(shard_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard_col, "_block").agg(F.count(F.lit(1)).alias("n")).select(
        shard_col, "_block", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard_col, "_block").orderBy(*order_cols))
    return rows.withColumn("_place", place).join(small_lookup(starts), [shard_col, "_block"]).withColumn(
        "slot", F.col("_start") + F.col("_place") - 1).drop("_block", "_start", "_place")


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    The id alone decides the shard, so repeated ids go together, and rows without an id share
    one shard. ``size`` is the text's UTF-8 bytes plus 16; a NULL text counts as empty.
    ``grown_shard`` is the shard under ``grown``. An empty table gives no rows; other columns
    of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(
        key.alias("id"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(key, tree).cast("int").alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    placed = number_slots(cut_lineage(rows), "shard", ["id", "text_crc32", "size"])
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long"), "grown_shard")
