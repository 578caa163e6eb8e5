"""Tokenised documents packed into fixed-length sequences by harmonic classes.

A piece of class ``k`` is at most a ``k``-th of the sequence long, and every bin of the class
takes exactly ``k`` pieces, so bins fill independently wherever their pieces are. Documents are
cut so that each piece nearly fills its class. The few pieces left over in a class's last bin
are packed together, largest first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velolake.llm.sharding import number_slots
from velolake.session import cut_lineage, small_lookup

# Tokens a bin may waste before a document is cut instead.
SLACK = 64
# Remembered words per worker (no more are added beyond), and text bytes tokenised at once.
MEMORY, BATCH_BYTES = 100_000, 2 << 20
# Words are encoded in lines of this many, separated by a private-use character.
LINE_WORDS, MARK = 200, "\uE000"
# Such lines encoded in one call; the library's results are far larger than the ids.
LINES_AT_ONCE = 32

PIECES = "id long, start long, length int, ids_crc32 long, doc_tokens long, class int, ids binary"


def cuts(length: int, capacity: int, slack: int = SLACK) -> list[tuple[int, int]]:
    """Piece lengths of a document with the class of each."""
    out = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        per_bin = capacity // rest
        if capacity - per_bin * rest <= slack:
            out.append((rest, per_bin))
            break
        out.append((capacity // (per_bin + 1), per_bin + 1))
        rest -= capacity // (per_bin + 1)
    return out


class WordTokenizer:
    """Token ids of many texts, for lower-case vocabularies whose tokens end at white space and punctuation."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.mark = np.array(self._ids([MARK])[0], "<u4")
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _fresh(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word, encoded as lines of many words with a mark between them."""
        size, out = len(self.mark), []
        lines = [f" {MARK} ".join(words[i:i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)]
        for found in (ids for i in range(0, len(lines), LINES_AT_ONCE) for ids in self._ids(lines[i:i + LINES_AT_ONCE])):
            ids = np.array(found, "<u4")
            marked = np.ones(max(len(ids) - size + 1, 0), bool)
            for at, part in enumerate(self.mark):
                marked &= ids[at:at + len(marked)] == part
            ends = np.flatnonzero(marked)
            packed, starts = ids.tobytes(), [0, *(4 * (ends + size)).tolist()]
            out += [packed[a:b] for a, b in zip(starts, [*(4 * ends).tolist(), len(packed)])]
        return out

    def _packed(self, words: list[str]) -> list[bytes]:
        """Packed ids of distinct words; the first ones met stay in memory."""
        known = self.known
        fresh = [w for w in words if w not in known and MARK not in w]
        found = dict(zip(fresh, self._fresh(fresh)))
        for word in words:
            if MARK in word:
                found[word] = np.array(self._ids([word])[0], "<u4").tobytes()
        if len(known) < MEMORY:
            known.update(found)
        return [known[w] if w in known else found[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (one more entry for the end)."""
        # Fewer distinct words: one case, and no full stop or comma at their ends. Both leave the ids
        # alone, but for special tokens, which are only recognised as written.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))
        coded = split.flatten().dictionary_encode()
        found = self._packed(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        by_word = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), np.frombuffer(b"".join(found), "<u4"))
        placed = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])
        offsets = split.offsets.to_numpy()
        return by_word.take(coded.indices).flatten().to_numpy(), placed[offsets - offsets[0]]


@lru_cache(2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, built once per worker; Spark's tasks use the cores already."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def text_slices(batches: Iterator[pa.RecordBatch], most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most ``most`` bytes of column ``text`` each, or a single longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def cut_documents(docs: DataFrame, path: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    """Pieces of every document (columns ``id, text``), each with its harmonic class."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(path)
        for batch in text_slices(batches):
            ids, bounds = own.encode(pc.fill_null(batch["text"], ""))
            rows = []
            for doc, begin, end in zip(batch["id"].to_pylist(), bounds, bounds[1:]):
                tokens, start = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4"), 0
                for length, per_bin in cuts(len(tokens), capacity):
                    packed = tokens[start:start + length].tobytes()
                    rows.append((doc, start, length, zlib.crc32(packed), len(tokens), per_bin, packed if keep_ids else None))
                    start += length
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "class", "ids"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.mapInArrow(pieces, PIECES)


def _pack_rest(capacity: int):
    """First fit of whole pieces, largest first; the caller bounds their number."""

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "class", "slot"], ascending=[False, True, True])
        room, bins = [], []
        for length in rows["length"]:
            at = next((i for i, free in enumerate(room) if free >= length), len(room))
            if at == len(room):
                room.append(capacity)
            room[at] -= length
            bins.append(at)
        return pd.DataFrame({"class": rows["class"], "slot": rows["slot"], "bin": bins})

    return packed


def pack_documents(docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    Columns: id, ``start`` and ``length`` in tokens, ``ids_crc32`` of the piece's ids as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and with ``keep_ids`` the packed ``ids``. Every document ends with ``end_id``, so NULL and
    empty texts become one token. Repeated rows are packed each; an empty table gives no rows;
    other columns of ``docs`` are not read. ``path`` names a ``tokenizers`` vocabulary file that
    every worker has and whose tokens end at white space.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = cut_lineage(cut_documents(source, path, end_id, capacity, keep_ids))
    placed = cut_lineage(number_slots(pieces, "class", ["id", "start", "ids_crc32"]))

    before = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)  # one row per class
    classes = cut_lineage(placed.groupBy("class").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "full", F.floor(F.col("n") / F.col("class"))).withColumn("first_bin", F.coalesce(F.sum("full").over(before), F.lit(0))))
    placed = placed.join(small_lookup(classes.drop("n")), "class")
    whole = F.col("slot") < F.col("full") * F.col("class")
    in_class = placed.where(whole).withColumn("sequence_id", F.col("first_bin") + F.floor(F.col("slot") / F.col("class")))
    # Fewer pieces than its number are left in each class, so the rest is bounded by the capacity alone.
    rest = placed.where(~whole)
    bins = rest.select("class", "slot", "length", F.lit(0).alias("all")).groupBy("all").applyInPandas(
        _pack_rest(capacity), "class int, slot long, bin long")
    bins = bins.crossJoin(F.broadcast(classes.agg(F.coalesce(F.sum("full"), F.lit(0)).alias("filled"))))
    mixed = rest.join(F.broadcast(bins), ["class", "slot"]).withColumn("sequence_id", F.col("filled") + F.col("bin"))

    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "class", "slot", "sequence_id", "ids"]
    inside = Window.partitionBy("sequence_id").orderBy("class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    packed = in_class.select(columns).unionByName(mixed.select(columns)).withColumn(
        "offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return packed.select(F.col("id").alias(id_col), "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens",
                         F.col("sequence_id").cast("long"), "offset", *["ids"] * keep_ids)
