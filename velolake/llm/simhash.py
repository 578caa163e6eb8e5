"""Near-duplicate documents by SimHash: 64-bit fingerprints linked within a few differing bits.

Two fingerprints that differ in at most ``max_bits`` bits are cut into ``max_bits // 2 + 1``
segments; at least one segment then differs by at most one bit. Every segment is indexed once
per bit with that bit deleted, so such a pair shares an index key, and pairs that share a key
are verified by their bit distance. Keys held by very many fingerprints are not paired up:
their fingerprints meet at the points within half the distance of both, which costs a fixed
number of rows per fingerprint however large the group is. Both ways are exact.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.expressions import free_name
from velolake.operators.graph import connected_components
from velolake.session import cut_lineage, small_lookup

BITS = 64
SEED = 42
# Shingle hashes whose bits are counted at once; bounds memory for very long texts.
VOTE_ROWS = 1 << 16
# Fingerprints under one index key that are still compared pair by pair.
PAIRED_GROUP = 128


def simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = [*gaps.tolist(), len(line)][shingle - 1:] or [len(line)]
    starts = [0, *(gaps + 1).tolist()][:len(ends)]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), VOTE_ROWS):
        part = [digest(line[a:b], SEED) for a, b in zip(starts[at:at + VOTE_ROWS], ends[at:at + VOTE_ROWS])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a string column as a long; NULL and word-free texts give 0."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return hashed(text.cast("binary"))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """Bit ranges of which two fingerprints within ``max_bits`` share one up to a single bit."""
    parts = max(2, max_bits // 2 + 1)
    cuts = [BITS * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def deletion_keys(fp: Column, max_bits: int) -> Column:
    """Array of index keys of a fingerprint: each segment with each of its bits deleted in turn.

    A key holds the segment's other bits, and above them the number of the deleted bit.
    """
    keys = []
    for low, high in segments(max_bits):
        for bit in range(low, high):
            mask = ((1 << (high - low)) - 1) & ~(1 << (bit - low))
            keys.append(F.shiftrightunsigned(fp, low).bitwiseAND(F.lit(mask)) + F.lit(bit << BITS // 2))
    return F.array(*keys)


def first_shared_bit(difference: Column, max_bits: int) -> Column:
    """The deleted bit of the first key that two fingerprints with this XOR share."""
    found = F.lit(None).cast("int")
    for low, high in reversed(segments(max_bits)):
        part = F.shiftrightunsigned(difference, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        place = F.when(part == 0, low).otherwise(F.bit_count(part - 1) + low)
        found = F.when(F.bit_count(part) <= 1, place).otherwise(found)
    return found


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect the distinct values of column ``fp`` within ``max_bits`` bits.

    The links join exactly the fingerprints that pairs within the distance join, directly or
    over others; inside a large group they form a connected set, not every pair.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: groups are joined at points half way between two fingerprints")
    keys = fingerprints.select("fp", F.explode(deletion_keys(F.col("fp"), max_bits)).alias("key"))
    crowds = small_lookup(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PAIRED_GROUP).select("key"))
    few = keys.join(crowds, "key", "left_anti")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    # A pair is taken at the first key it shares; where that one is crowded, both are among the crowded below.
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(difference) <= max_bits)
        & (F.shiftrightunsigned("key", BITS // 2) == first_shared_bit(difference, max_bits))).select("a", "b")

    reach = [sum(1 << bit for bit in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(BITS), k)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in reach]
    crowded = keys.join(crowds, "key", "left_semi").select("fp").distinct()
    points = crowded.select("fp", F.explode(F.transform(F.lit(signed), lambda m: F.col("fp").bitwiseXOR(m))).alias("point"))
    # A point is reached by at most len(reach) fingerprints, so these sets are bounded.
    meeting = points.groupBy("point").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    met = meeting.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a < b").distinct()
    return pairs.unionByName(met)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_bits`` differing bits reach
    from the document, itself included. NULL, empty and word-free texts share fingerprint 0 and
    are linked like any other; repeated rows stay repeated; an empty table gives no rows. Other
    columns of ``docs`` are not read.
    """
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")))
    classes = cut_lineage(marked.groupBy("fp").agg(F.min("id").alias("first_id")))
    found = connected_components(fingerprint_links(classes.select("fp"), max_bits))
    grouped = cut_lineage(classes.join(found.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, the one with the smallest id.

    Rows are told apart by id and text, so different texts under one id are judged each for itself,
    and rows without an id come last but take part like any other. Of rows equal in both, one stays.
    See :func:`near_duplicates`.
    """
    key = free_name("row_key", docs)
    keyed = docs.withColumn(key, F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                                          F.md5(F.col(text_col).cast("binary")).alias("text")))
    found = cut_lineage(near_duplicates(keyed, key, text_col, shingle, max_bits))
    gone = found.where(~F.col(key).eqNullSafe(F.col("component_id"))).select(F.to_json(key).alias("gone")).distinct()
    kept = keyed.withColumn(key, F.to_json(key)).join(small_lookup(gone), F.col(key) == F.col("gone"), "left_anti")
    if not found.groupBy(key).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([key])
    return kept.select(*docs.columns)
