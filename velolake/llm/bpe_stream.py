"""Byte-pair encoding as a streaming transducer, and the way back from ids to text.

A text's pieces are read byte by byte. For every prefix one token can end it, the one that
agrees with the token before, so the state is a chain of tokens per prefix. No token is longer
than the merge list's longest, which is the lookahead that suffices: whatever follows continues
from one of that many last prefixes, and the tokens their chains share are final and leave the
state. Two neighbouring tokens agree if no merge across their border would have come first.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions, letters, numbers, other signs and white space, as byte-level tokenizers cut texts.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# White space after another sign always starts a piece, so a text may be cut there.
CUT = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
CHUNK = 1 << 20
# Remembered pieces per worker, and the longest one worth remembering.
MEMORY, MEMORABLE = 400_000, 64
NEVER = 1 << 60


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Encoder and decoder of one byte-level vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        signs, vocab = byte_signs(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.border = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        plain = {word: i for word, i in vocab.items() if word not in self.special}
        self.ids = {bytes(signs[c] for c in word): i for word, i in plain.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.ranks[pair] = rank
            parts.setdefault(vocab[left + right], (*pair, rank))
        self.lookahead = max(map(len, self.ids))
        self.heads = {i: self._edge(i, parts, 0) for i in self.ids.values()}
        self.tails = {i: self._edge(i, parts, 1) for i in self.ids.values()}
        self.agree = lru_cache(1 << 18)(self._agree)
        self.known: dict[str, bytes] = {}
        table = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in self.ids.items():
            table[i] = token
        for content, i in self.special.items():
            table[i] = content.encode()
        self.table = pa.array(table, pa.large_binary())

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, int]]:
        """The parts a token shows at one end while it is built, each with the rank that absorbs it."""
        edge = [(token, NEVER)]
        while token in parts:
            edge.append((parts[token][side], parts[token][2]))
            token = parts[token][side]
        return edge

    def _agree(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: no merge across their border precedes their own merges.

        Of equal merges the leftmost comes first, so the left token's own merge wins a tie.
        """
        for a, absorbed_a in self.tails[left]:
            for b, absorbed_b in self.heads[right]:
                rank = self.ranks.get((a, b), NEVER)
                if rank < absorbed_a and rank <= absorbed_b and rank < NEVER:
                    return False
        return True

    def tokens(self, piece: bytes) -> Iterator[int]:
        """The ids of one piece, each given once no further byte can change it."""
        base, chain = 0, [-1]  # chain[k]: the token that ends the prefix of base + k bytes
        known, agree, lookahead = self.ids.get, self.agree, self.lookahead
        sizes = [0]
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, max(base, end - lookahead) - 1, -1):  # short tokens are the most frequent
                token = known(piece[start:end])
                if token is not None and (start == 0 or agree(chain[start - base], token)):
                    chain.append(token)
                    sizes.append(end - start)
                    break
            else:
                raise ValueError("the vocabulary lacks a token for a single byte")
            if end - base > 2 * lookahead:
                fixed = self._shared(sizes, lookahead)
                yield from self._path(chain, sizes, fixed)
                chain, sizes, base = chain[fixed:], sizes[fixed:], base + fixed
        yield from self._path(chain, sizes, len(piece) - base)

    @staticmethod
    def _shared(sizes: list[int], lookahead: int) -> int:
        """The last prefix on the chains of all of the last ``lookahead`` prefixes."""
        open_ends = set(range(len(sizes) - lookahead, len(sizes)))
        while len(open_ends) > 1:
            last = max(open_ends)
            open_ends.remove(last)
            open_ends.add(last - sizes[last])
        return open_ends.pop()

    @staticmethod
    def _path(chain: list[int], sizes: list[int], end: int) -> list[int]:
        path = []
        while end > 0:
            path.append(chain[end])
            end -= sizes[end]
        return path[::-1]

    def _packed(self, piece: str) -> bytes:
        ids = array("I", self.tokens(piece.encode())).tobytes()
        if len(piece) <= MEMORABLE:
            if len(self.known) >= MEMORY:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def _plain(self, text: str) -> Iterator[bytes]:
        known, start = self.known, 0
        while start < len(text):
            cut = CUT.search(text, start + CHUNK)
            stop = cut.start() if cut else len(text)
            yield b"".join([known.get(p) or self._packed(p) for p in PIECES.findall(text, start, stop)])
            start = stop

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; special tokens stand for themselves."""
        out, start = [], 0
        for found in self.border.finditer(text):
            out += [*self._plain(text[start:found.start()]), self.special[found[0]].to_bytes(4, "little")]
            start = found.end()
        return b"".join([*out, *self._plain(text[start:] if start else text)])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        reader, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        numbers = np.frombuffer(ids, "<u4")
        for start in range(0, len(numbers), CHUNK):
            taken = self.table.take(pa.array(numbers[start:start + CHUNK]))
            out.append(reader.decode(taken.buffers()[2] or b""))
        return "".join([*out, reader.decode(b"", final=True)])


@lru_cache(2)
def transducer(path: str) -> Transducer:
    """The transducer of a vocabulary file, built once per worker."""
    return Transducer(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of a string column, packed as little-endian unsigned 32-bit integers.

    NULL and empty texts give an empty value. ``path`` names a vocabulary file every worker has.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        own = transducer(path)
        return pa.array([own.encode(t.as_py() or "") for t in texts], pa.binary())

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The text of packed token ids; NULL and empty values give an empty text."""

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        own = transducer(path)
        return pa.array([own.decode(p.as_py() or b"") for p in packed], pa.string())

    return decoded(ids)


def round_trip(text: Column, path: str) -> Column:
    """Struct of a text's packed ``ids`` and the ``text`` they decode to, in one pass."""

    @F.arrow_udf("ids binary, text string")
    def both(texts: pa.Array) -> pa.Array:
        own = transducer(path)
        ids = [own.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())], ["ids", "text"])

    return both(text)
