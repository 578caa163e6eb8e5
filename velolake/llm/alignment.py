"""Tokens of a byte-level and of a piece-based tokenizer aligned over the bytes of each text.

No token of either kind reaches over a blank that follows a word, so texts are cut there into
stretches, and each distinct one is encoded once per worker, many at a time. The character offsets
and byte spans that the two libraries report are the coarse cuts between stretches; inside them,
where several tokens may share a character, the tokens' own decoded bytes give exact ends. Where
tokens of both kinds end, groups of tokens match each other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from velolake.llm.bpe_stream import byte_signs
from velolake.llm.harmonic import text_slices
from velolake.session import fresh_dir, small_lookup

# Remembered stretches per worker and the longest one worth remembering.
MEMORY, MEMORABLE = 200_000, 64
# Stretches encoded as one line, and lines encoded in one call.
LINE, LINES_AT_ONCE = 200, 32
# An id pair is one number: the byte-level id above the piece id.
PIECE_BITS, PAIR_BITS = 20, 37

ALIGNED = ("row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
           "links array<struct<pair:long,n:long>>")


def stretches(text: str) -> list[str]:
    """``text`` cut at every blank that follows neither white space nor the text's start, those blanks left out."""
    out, begun = [], []
    for part in text.split(" "):
        begun.append(part)
        # A part that is empty or ends in white space, or in the sign that stands for a blank, goes on.
        if part and part[-1] != "▁" and not part[-1].isspace():
            out.append(" ".join(begun) if len(begun) > 1 else part)
            begun = []
    return [*out, " ".join(begun)] if begun else out


class Tokenizers:
    """A byte-level and a piece-based tokenizer with the bytes of their tokens, and the stretches met before."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.bytes = Tokenizer.from_file(byte_path)
        self.bytes.no_padding()
        self.bytes.no_truncation()
        self.bytes.encode_special_tokens = True
        self.pieces = pieces = SentencePieceProcessor(model_file=piece_path)
        signs = byte_signs()
        vocab = self.bytes.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for word, i in vocab.items():
            self.a_bytes[i] = bytes(signs.get(c, 0) for c in word)
        self.b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else
                        pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.vocab_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        # Every id as text after each sign that may precede it in the list of groups.
        self.a_names, self.b_names = ([f"{sign}{i}" for sign in before for i in range(len(t))]
                                      for before, t in (((",", ";", ""), self.a_bytes), ((",", "|"), self.b_bytes)))
        self.names = pa.array(self.a_names + self.b_names)
        self.known: dict[str, tuple[bytes, bytes] | None] = {"": (
            np.array(self.bytes.encode(" ", add_special_tokens=False).ids, "<i8").tobytes(),
            np.array([pieces.piece_to_id("▁")], "<i8").tobytes())}

    def encode_lines(self, lines: list[list[str]]) -> list[tuple[bytes, bytes] | None]:
        """Packed ids of both kinds for each stretch, or None where they do not spell it."""
        out: list[tuple[bytes, bytes] | None] = []
        texts = ["".join(f" {s}" for s in line) for line in lines]
        # The piece tokenizer puts the first blank there itself.
        spelled = self.pieces.encode([t[1:] for t in texts], return_type="proto", num_threads=1)
        for line, text, a, b in zip(lines, texts, self.bytes.encode_batch(texts, add_special_tokens=False), spelled):
            a_ids, b_ids = a.ids, [p.id for p in b.pieces]
            whole = text.encode()
            if b"".join([self.a_bytes[i] for i in a_ids]) != whole or b"".join([self.b_bytes[i] for i in b_ids]) != whole:
                out += self.encode_lines([[s] for s in line]) if len(line) > 1 else [None]
                continue
            a_cuts = np.searchsorted([end for _, end in a.offsets], np.cumsum([len(s) + 1 for s in line]), "right")
            b_cuts = np.searchsorted([p.end + 1 for p in b.pieces], np.cumsum([len(s.encode()) + 1 for s in line]), "right")
            packed = [(np.array(ids, "<i8").tobytes(), [0, *(8 * cuts).tolist()]) for ids, cuts in ((a_ids, a_cuts), (b_ids, b_cuts))]
            (a_all, a_at), (b_all, b_at) = packed
            out += [(a_all[i:j], b_all[k:n]) for i, j, k, n in zip(a_at, a_at[1:], b_at, b_at[1:])]
        return out

    def encode(self, parts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Packed ids of distinct stretches; the first ones met stay in memory."""
        fresh = [s for s in parts if s not in self.known]
        # One that ends in white space would run into the next.
        plain = [s for s in fresh if not s[-1].isspace() and s[-1] != "▁"]
        lines = [plain[i:i + LINE] for i in range(0, len(plain), LINE)] + [[s] for s in fresh if s[-1].isspace() or s[-1] == "▁"]
        order, found = [s for line in lines for s in line], []
        for i in range(0, len(lines), LINES_AT_ONCE):
            found += self.encode_lines(lines[i:i + LINES_AT_ONCE])
        new = dict(zip(order, found))
        if len(self.known) < MEMORY:
            self.known.update((s, ids) for s, ids in new.items() if len(s) <= MEMORABLE)
        return [new[s] if s in new else self.known[s] for s in parts]

    def align(self, texts: list[str | None], keep_groups: bool) -> dict[str, pa.Array]:
        """The columns of ``ALIGNED`` that follow from the texts."""
        cut = [stretches(t) if t else [] for t in texts]
        coded = pa.array([s for parts in cut for s in parts], pa.string()).dictionary_encode()
        ids = self.encode(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        counts = np.array([len(parts) for parts in cut])
        of_text = np.repeat(np.arange(len(cut)), counts)
        unspelled = np.array([i is None for i in ids], bool)[codes] if len(codes) else np.zeros(0, bool)
        whole = ~np.isin(np.arange(len(cut)), of_text[unspelled])
        codes, of_text = codes[whole[of_text]], of_text[whole[of_text]]

        def side(which: int) -> tuple[np.ndarray, np.ndarray]:
            packed = [i[which] if i else b"" for i in ids]
            sizes = np.array(list(map(len, packed)), np.int64) // 8
            lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), np.frombuffer(b"".join(packed), "<i8"))
            return lists.take(pa.array(codes)).flatten().to_numpy(), np.repeat(of_text, sizes[codes])

        (a, a_text), (b, b_text) = side(0), side(1)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        size = int(a_ends[-1]) + 1 if len(a) else 1
        a_at, b_at = np.zeros(size, bool), np.zeros(size, bool)
        a_at[a_ends], b_at[b_ends] = True, True
        a_last, b_last = b_at[a_ends], a_at[b_ends]
        # Between two neighbouring ends of any kind lies exactly one pair of overlapping tokens.
        ends = np.flatnonzero(a_at | b_at)
        a_link, b_link = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        keys, n = np.unique(a_text[a_link] << PAIR_BITS | a[a_link] << PIECE_BITS | b[b_link], return_counts=True)

        def per_text(of: np.ndarray) -> np.ndarray:
            return np.bincount(of, minlength=len(cut))

        links = pa.StructArray.from_arrays([pa.array(keys & ((1 << PAIR_BITS) - 1)), pa.array(n)], ["pair", "n"])
        bounds = np.concatenate([[0], np.cumsum(per_text(keys >> PAIR_BITS))]).astype("int32")
        groups = self.group_texts(a, a_last, a_text, b, b_last, b_text, len(cut))
        digests = [hashlib.sha256(g.as_buffer()).hexdigest() if g.as_buffer().size else "" for g in groups]
        return {"n_a": pa.array(per_text(a_text)), "n_b": pa.array(per_text(b_text)), "n_groups": pa.array(per_text(a_text[a_last])),
                "n_links": pa.array(per_text(a_text[a_link])), "groups_sha256": pa.array(digests, pa.string()),
                "groups": groups if keep_groups else pa.nulls(len(cut), pa.string()),
                "links": pa.ListArray.from_arrays(pa.array(bounds), links)}

    def group_texts(self, a: np.ndarray, a_last: np.ndarray, a_text: np.ndarray, b: np.ndarray, b_last: np.ndarray,
                    b_text: np.ndarray, n_texts: int) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for every text, from its tokens and which of them end a group."""
        a_first, b_first = (np.concatenate([[True], last[:-1]])[:len(last)] for last in (a_last, b_last))
        opens = np.concatenate([[True], a_text[1:] != a_text[:-1]])[:len(a)]
        a_group, b_group = np.cumsum(a_first) - 1, np.cumsum(b_first) - 1
        a_before, b_before = (np.concatenate([[0], np.cumsum(np.bincount(g))]).astype(np.int64) for g in (a_group, b_group))
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + b_before[a_group]] = a + len(self.a_bytes) * (a_first.astype(int) + opens)
        names[np.arange(len(b)) + a_before[b_group + 1]] = b + len(self.b_bytes) * b_first + len(self.a_names)
        sizes = np.bincount(a_text, minlength=n_texts) + np.bincount(b_text, minlength=n_texts)
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), self.names.take(pa.array(names)))
        return pc.binary_join(lists, "")


@lru_cache(1)
def both_tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    """The tokenizers of two vocabulary files, built once per worker; Spark's tasks use the cores already."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizers(byte_path, piece_path)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, keep_groups: bool) -> DataFrame:
    """Columns ``ALIGNED`` for every row ``row, id, text``; ``links`` counts each id pair of the document."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = both_tokenizers(byte_path, piece_path)
        for batch in text_slices(batches):
            columns = {"row": batch["row"], "id": batch["id"]} | own.align(batch["text"].to_pylist(), keep_groups)
            yield pa.record_batch(list(columns.values()), list(columns))

    return docs.mapInArrow(aligned, ALIGNED)


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_groups: bool = False) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their id pairs are.

    ``byte_path`` names a byte-level ``tokenizers`` file (A) and ``piece_path`` a ``sentencepiece``
    model with byte fallback that puts a blank before a text (B); A reads the text after a blank
    too. Every worker must have both files. Returns per row: id, ``n_a``, ``n_b``, ``n_groups``
    (between places where tokens of both end), ``n_links`` (pairs of overlapping tokens),
    ``n_best`` (links whose id pair is the most frequent one of its B id in all documents, ties
    included), ``count_sum`` (frequency of the id pair, summed over the links), ``groups_sha256``
    and with ``keep_groups`` the groups as text: ``a1,a2|b1;a3|b2,b3``.

    A text that is NULL, empty or not spelled exactly by the tokens of both has zeros and an empty
    digest. Repeated rows count and are returned each; an empty table gives no rows; other columns
    are not read.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "alignment")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    align_documents(source, byte_path, piece_path, keep_groups).write.parquet(path)
    aligned = spark.read.parquet(path)
    links = aligned.select("row", F.inline("links"))
    totals = links.groupBy("pair").agg(F.sum("n").alias("total"))
    piece = F.col("pair").bitwiseAND(F.lit((1 << PIECE_BITS) - 1))
    usual = small_lookup(totals.withColumn("piece", piece))
    most = usual.groupBy("piece").agg(F.max("total").alias("most"))  # one row per id of the vocabulary
    ranked = small_lookup(usual.join(F.broadcast(most), "piece").select("pair", "total", (F.col("total") == F.col("most")).alias("best")))
    scores = links.join(ranked, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(scores, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256", *["groups"] * keep_groups)
