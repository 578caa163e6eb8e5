"""Secrets in texts: credential patterns, and random-looking strings found by character models.

First-order Markov models over characters, one of ordinary identifiers and one of random strings
for each alphabet that keys are written in, are counted from labelled samples; every stretch of a
string is reported whose log-likelihood ratio between a random model and the ordinary one exceeds
a threshold, whatever words surround it. Texts are read once, into the strings found and the
gaps between them, from which positions follow.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.expressions import bind
from velolake.session import cut_lineage

# Kind, pattern, the group whose length counts, and its least length, in reporting order.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Digits among letters as in random strings; the form of words alone would let these pass.
MINGLED = r"(?:[0-9]++[A-Za-z]++){3}"
# Characters of random strings, the narrower alphabets first.
KEY_ALPHABETS = {
    "hex": "0123456789abcdef", "upper hex": "0123456789ABCDEF",
    "lower": ALPHABET[:26] + ALPHABET[52:62], "upper": ALPHABET[26:62],
    "mixed": ALPHABET[:62], "base64": ALPHABET[:64], "url base64": ALPHABET[:62] + "_-",
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
# Words of one case or camel case, with short numbers, joined or set apart by signs.
ORDINARY = (r"^(?:[A-Z]?[a-z]++(?:[_/=+-]?+(?:[A-Z]?+[a-z]++|[0-9]{1,4}+(?![0-9])))*+"
            r"|[A-Z]++(?:[_/=+-][A-Z]++)*+)$")
# Natural-log evidence a string needs to be reported as random.
MIN_RATIO = 12.0
# Weight of the single-character chances in those of character pairs.
BACK_OFF = 10.0
# Weight of equal chances in a random model: samples of an alphabet refine it, and none are needed.
EVEN = 1000.0
# Evidence against a random string from a character outside its alphabet.
OUTSIDE = -6.0

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
PARTS = "array<struct<start:int,end:int>>"


def at_least(length: int) -> Callable[[Column], Column]:
    """Test for strings of ``length`` characters or more."""
    return lambda value: F.length(value) >= length


def matches(text: Column, pattern: str, group: int) -> Column:
    """Struct of a pattern's matches, the counted group of each, and the gap before each."""
    every, none = F.lit(pattern), F.array().cast("array<string>")
    return F.when(text.rlike(pattern), F.struct(
        F.transform(F.regexp_extract_all(text, every, F.lit(0)), F.length).alias("lengths"),
        F.regexp_extract_all(text, every, F.lit(group)).alias("values"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
    )).otherwise(F.struct(F.array().cast("array<int>").alias("lengths"), none.alias("values"),
                          F.array().cast("array<int>").alias("gaps")))


def whole(accepted: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """The whole value as its only part where it is ``accepted``, else no part."""
    return lambda value: F.when(accepted(value), F.array(F.struct(F.lit(0).alias("start"), F.lit(None).cast("int").alias("end")))).otherwise(
        F.array().cast(PARTS))


def spans(found: Column, kind: str, rank: int, parts: Callable[[Column], Column]) -> Column:
    """Spans (code points, end exclusive) of the ``parts`` of each match; an end of NULL is the match's own."""
    steps = F.transform(found["values"], lambda v, i: F.struct(
        F.get(found["gaps"], i).alias("gap"), F.get(found["lengths"], i).alias("size"), parts(v).alias("parts")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        found_parts = F.transform(m["parts"], lambda p: F.struct(
            (begin + p["start"]).alias("start"), F.lit(rank).alias("rank"),
            (begin + F.coalesce(p["end"], m["size"])).alias("end"), F.lit(kind).alias("kind")))
        return F.struct((begin + m["size"]).alias("at"), F.concat(state["out"], found_parts.cast(SPANS)).alias("out"))

    return F.aggregate(steps, start, step, lambda state: state["out"])


def ratio_tables(samples: DataFrame) -> list[list[float]]:
    """Log-likelihood ratio of each character pair, from labelled strings, for each of ``KEY_ALPHABETS``.

    ``samples`` has ``value`` and ``random`` (boolean). A random string counts for the narrowest
    alphabet that holds it. Rare pairs of identifiers lean on how common their second character
    is. A table has one entry per pair of ``ALPHABET`` characters, whatever the number of samples.
    """
    size = len(ALPHABET)
    place = lambda c: F.instr(F.lit(ALPHABET), c) - 1
    model = F.when(~F.col("random"), "ordinary")
    for name, letters in KEY_ALPHABETS.items():
        model = model.when(F.translate("value", letters, "") == "", name)
    pairs = samples.select(model.alias("model"), F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.col("value").substr(i, F.lit(2)))).alias("pair"))
    counted = pairs.where("model is not null").groupBy("model", "pair").count().select(
        "model", (place(F.substring("pair", 1, 1)) * size + place(F.substring("pair", 2, 1))).alias("at"), "count")
    seen = {name: [0.0] * size * size for name in ["ordinary", *KEY_ALPHABETS]}
    for name, at, n in counted.where("at >= 0").collect():
        seen[name][at] += n

    firsts = {name: [sum(n[i * size:(i + 1) * size]) for i in range(size)] for name, n in seen.items()}
    total = sum(seen["ordinary"]) + size
    second = [(sum(seen["ordinary"][i::size]) + 1) / total for i in range(size)]
    ordinary = [(n + BACK_OFF * second[at % size]) / (firsts["ordinary"][at // size] + BACK_OFF) for at, n in enumerate(seen["ordinary"])]

    def ratio(name: str, at: int) -> float:
        letters = KEY_ALPHABETS[name]
        if ALPHABET[at % size] not in letters:
            return OUTSIDE
        if ALPHABET[at // size] not in letters:
            return 0.0
        return math.log((seen[name][at] + EVEN / len(letters)) / (firsts[name][at // size] + EVEN) / ordinary[at])

    return [[ratio(name, at) for at in range(size * size)] for name in KEY_ALPHABETS]


def random_stretches(value: Column, table: Column, min_ratio: float) -> Column:
    """The stretches of a string whose evidence of being random exceeds ``min_ratio``.

    Evidence is summed over character pairs. A stretch starts anew where its sum is used up, and
    ends at its highest sum once ``min_ratio`` of that is lost again.
    """
    none = F.array().cast(PARTS)
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    gains = bind(places, lambda p: F.transform(F.slice(p, 2, F.size(p)), lambda c, i: F.coalesce(
        F.get(table, F.get(p, i) * len(ALPHABET) + c), F.lit(0.0))))

    def state(at: Column, total: Column, start: Column, best: Column, end: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), total.alias("total"), start.alias("start"), best.alias("best"), end.alias("end"), out.alias("out"))

    def closed(s: Column) -> Column:
        return F.when(s["best"] > min_ratio, F.concat(s["out"], F.array(F.struct(
            s["start"].alias("start"), s["end"].alias("end"))).cast(PARTS))).otherwise(s["out"])

    def step(s: Column, gain: Column) -> Column:
        at, total = s["at"] + 1, s["total"] + gain
        return F.when((total <= 0) | (s["best"] - total >= min_ratio), state(at, F.lit(0.0), at, F.lit(0.0), at, closed(s))).when(
            total > s["best"], state(at, total, s["start"], total, at + 1, s["out"])).otherwise(
            state(at, total, s["start"], s["best"], s["end"], s["out"]))

    zero = F.lit(0)
    return F.aggregate(gains, state(zero, F.lit(0.0), zero, F.lit(0.0), zero, none), step, closed)


def own_span(value: Column, part: Column) -> Column:
    """A stretch fitted to whole words: one that it mostly covers, or lies in, is taken in, another left out."""
    inner = value.substr(part["start"] + 1, part["end"] - part["start"])
    size = lambda text, pattern: F.length(F.regexp_extract(text, pattern, 0))
    head, before = size(inner, "^[A-Za-z0-9]*"), size(value.substr(F.lit(1), part["start"]), "[A-Za-z0-9]*$")
    tail, behind = size(inner, "[A-Za-z0-9]*$"), size(value.substr(part["end"] + 1, F.length(value)), "^[A-Za-z0-9]*(?:={1,2}$)?")
    cut_head = (head < F.length(inner)) & ((before > head) | ((head == 0) & (part["start"] > 0)))
    cut_tail = (tail < F.length(inner)) & ((behind > tail) | ((tail == 0) & (part["end"] < F.length(value))))
    start = part["start"] + F.when(cut_head, size(inner, "^[A-Za-z0-9]*[+/_=-]+")).otherwise(-before)
    end = part["end"] + F.when(cut_tail, -size(inner, "[+/_=-]+[A-Za-z0-9]*$")).otherwise(behind)
    return F.struct(start.alias("start"), end.alias("end"))


def random_parts(value: Column, tables: list[Column], min_ratio: float) -> Column:
    """The parts of a string that look random by any table and hold a letter, in order and apart from each other."""
    stretches = F.concat(*[random_stretches(value, table, min_ratio) for table in tables])
    found = F.array_sort(F.transform(stretches, lambda part: own_span(value, part)))
    joined = F.aggregate(found, F.array().cast(PARTS), lambda out, p: F.when(
        F.get(out, F.size(out) - 1)["end"] > p["start"], F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
            F.get(out, F.size(out) - 1)["start"].alias("start"), F.greatest(F.get(out, F.size(out) - 1)["end"], p["end"]).alias("end"))))
    ).otherwise(F.concat(out, F.array(p))).cast(PARTS))
    return F.filter(joined, lambda p: value.substr(p["start"] + 1, p["end"] - p["start"]).rlike("[A-Za-z]"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per document: id, ``base`` and ``added`` spans, each ``start, rank, end, kind``.

    ``base`` holds the pattern matches. The models learn random strings from the distinct matched
    values of 16 characters or more that are no identifiers, and identifiers from other such
    strings that have the form of one, and add spans of kind ``random`` that hold a letter and overlap no base span. NULL texts
    count as empty; repeated rows each get a row; an empty table gives no rows; other columns of
    ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = cut_lineage(docs.select(F.col(id_col).alias("id"), *[
        matches(text, pattern, group).alias(kind) for kind, pattern, group, _ in PATTERNS],
        matches(text, CANDIDATE, 0).alias("candidates")))
    secret = F.concat(*[F.filter(F.col(kind)["values"], at_least(least)) for kind, _, _, least in PATTERNS])
    long_secret = F.filter(secret, lambda v: v.rlike(f"^{CANDIDATE}$"))
    samples = found.select(F.explode(long_secret).alias("value")).where(~F.col("value").rlike(ORDINARY)).distinct().select("value", F.lit(True).alias("random")).unionByName(
        found.select(F.explode(F.array_except(F.col("candidates")["values"], secret)).alias("value")).where(
            F.col("value").rlike(ORDINARY) & ~F.col("value").rlike(MINGLED)).select("value", F.lit(False).alias("random")))
    # As text the tables are one constant each, not one for every entry.
    tables = [F.split(F.lit(",".join(map(repr, table))), ",").cast("array<double>") for table in ratio_tables(samples)]
    base = F.concat(*[spans(F.col(kind), kind, rank, whole(at_least(least)))
                      for rank, (kind, _, _, least) in enumerate(PATTERNS)])
    added = spans(F.col("candidates"), "random", len(PATTERNS), lambda v: random_parts(v, tables, min_ratio))
    apart = F.filter("added", lambda s: ~F.exists("base", lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"])))
    return found.select("id", F.sort_array(base).alias("base"), added.alias("added")).select(
        F.col("id").alias(id_col), "base", apart.alias("added"))


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order given."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(found: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
